"""Encode texts with a SentencePiece BPE vocabulary by suffix-array matching, and decode them again.

The new words of a batch are joined to one text, whose suffixes are sorted by
their first characters. Binary search finds the range of suffixes that every
piece of the vocabulary begins, and so all places where it occurs. These places
are edges between character positions. Taken in the order of their position,
they are relaxed for all words at once: each position keeps the one piece that
the encoding of the word up to there ends with.

Which piece that is follows from pairs: merging by rank leaves two neighbours
as they are exactly if no merge across their border would come before those
that build them, and a sequence is the encoding of its text exactly if this
holds for all neighbours in it. Answers are remembered, as are words.

* Null and empty texts have no pieces. Characters that the vocabulary lacks become their UTF-8 bytes.
* Decoding gives back the text. Repeated rows get the same result.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
#: Characters of words whose pieces a task remembers, and pairs of pieces, before it starts afresh.
REMEMBERED_CHARS = 12_000_000
REMEMBERED_PAIRS = 3_000_000

_NEVER = 1 << 60
_WORDS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


class Vocabulary:
    """Pieces of a BPE model with what deciding on pairs of them needs."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = {i: model.id_to_piece(i) for i in usual}
        self.rank = {text[i]: n for n, i in enumerate(sorted(usual, key=lambda i: (-model.get_score(i), i)))}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", t) for t in text.values()):
            raise ValueError("a piece of this vocabulary crosses the border of a word")
        #: For each piece that merging its own characters yields: what stands at its left and right edge in turn, until which merge.
        self.text, self.left, self.right, self.plain = {}, {}, {}, {}
        for i in usual:
            whole, left, right, plain = self._merge(text[i])
            if whole == [text[i]]:
                self.text[i], self.left[i], self.right[i], self.plain[i] = text[i], left, right, plain

    def _merge(self, text: str) -> tuple[list[str], list[tuple[str, int]], list[tuple[str, int]], bool]:
        """Merge a text's characters by rank: the result, what stood at either edge, and whether ranks only rose."""
        parts, left, right, last, plain = list(text), [], [], -1, True
        while True:
            ranks = [self.rank.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            least = min(ranks, default=_NEVER)
            if least == _NEVER:
                return parts, [*left, (parts[0], _NEVER)], [*right, (parts[-1], _NEVER)], plain
            at = ranks.index(least)
            if at == 0:
                left.append((parts[0], least))
            if at == len(parts) - 2:
                right.append((parts[-1], least))
            plain, last = plain and least >= last, least
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def neighbours(self, a: int, b: int) -> bool:
        """Whether merging the joint text of two pieces yields just these two."""
        if not (self.plain[a] and self.plain[b]):
            return self._merge(self.text[a] + self.text[b])[0] == [self.text[a], self.text[b]]
        ends, starts, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_until), (y, y_until) = ends[i], starts[j]
            across = self.rank.get(x + y, _NEVER)
            if across < x_until and across <= y_until and across != _NEVER:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1


class Encoder:
    """Encodes texts; remembers words and pairs of pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = np.array(sorted(vocabulary.text), np.int64)
        self.lengths = np.array([len(vocabulary.text[i]) for i in self.ids.tolist()])
        self.points = np.zeros((len(self.ids), int(self.lengths.max())), np.uint32)
        for row, i in enumerate(self.ids.tolist()):
            self.points[row, : self.lengths[row]] = [ord(c) for c in vocabulary.text[i]]
        self.single = np.unique(self.points[self.lengths == 1, 0])
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.chars = 0

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        words = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.chars > REMEMBERED_CHARS:
            self.known.clear()
            self.chars = 0
        new = list(set().union(*words).difference(self.known))
        at = 0
        while at < len(new):
            end, size = at, 0
            while end < len(new) and (size < 1_000_000 or end == at):
                size += len(new[end])
                end += 1
            self.known.update(zip(new[at:end], self._encode(new[at:end])))
            self.chars += size
            at = end
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece occurs in the text: positions, and rows of pieces."""
        alphabet = np.intersect1d(text, self.single)
        code = np.searchsorted(alphabet, text) % max(1, len(alphabet))
        code = np.where(alphabet[code] == text, code + 1, 0).astype(np.uint64) if len(alphabet) else np.zeros(len(text), np.uint64)
        bits = max(1, int(len(alphabet)).bit_length())
        depth = min(64 // bits, self.points.shape[1])
        padded = np.r_[code, np.zeros(self.points.shape[1], np.uint64)]
        pack = lambda column: sum((column(k) << np.uint64(64 - bits * (k + 1)) for k in range(depth)), np.uint64(0))
        keys = pack(lambda k: padded[k : k + len(text)])
        suffixes = np.argsort(keys, kind="stable")
        keys = keys[suffixes]

        spot = np.searchsorted(alphabet, self.points) % max(1, len(alphabet))
        inside = np.arange(self.points.shape[1]) < self.lengths[:, None]
        pieces = np.where(inside & (alphabet[spot] == self.points), spot + 1, 0).astype(np.uint64) if len(alphabet) else np.zeros_like(self.points, np.uint64)
        rows = np.flatnonzero(((pieces > 0) == inside).all(axis=1))
        least = pack(lambda k: pieces[rows, k])
        open_bits = 64 - bits * np.minimum(self.lengths[rows], depth)
        most = least + ((np.uint64(1) << np.minimum(open_bits, 63).astype(np.uint64)) - np.uint64(1))
        first, last = np.searchsorted(keys, least), np.searchsorted(keys, most, side="right")
        times = last - first
        row = np.repeat(rows, times)
        place = suffixes[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
        for k in range(depth, self.points.shape[1]):  # what longer pieces have beyond the sorted characters
            fits = (self.lengths[row] <= k) | (padded[place + k] == pieces[row, k])
            row, place = row[fits], place[fits]
        return place, row

    def _fit(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether pieces may follow those before them; -1 stands for the start or an unknown character."""
        free = (before < 0) | (piece < 0)
        keys, back = np.unique(np.where(free, -1, (before << 20) | piece), return_inverse=True)
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        pairs, neighbours = self.pairs, self.vocabulary.neighbours
        found = np.ones(len(keys), bool)
        for n, key in enumerate(keys.tolist()):
            if key >= 0:
                if (fits := pairs.get(key)) is None:
                    fits = pairs[key] = neighbours(key >> 20, key & 0xFFFFF)
                found[n] = fits
        return found[back]

    def _encode(self, words: list[str]) -> list[bytes]:
        text = np.frombuffer("\0".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.r_[0, ends[:-1] + 1]
        offset = np.arange(len(text)) - np.repeat(starts, np.diff(np.r_[starts, len(text)]))
        place, row = self._edges(text)
        # Unknown characters are edges of their own, marked by row -1.
        unknown = np.flatnonzero(~np.isin(text, self.single))
        place, row = np.r_[place, unknown], np.r_[row, np.full(len(unknown), -1)]
        order = np.argsort(offset[place], kind="stable")
        place, row = place[order], row[order]
        steps = np.searchsorted(offset[place], np.arange(int(offset.max()) + 2))
        piece, length = np.where(row < 0, -1, self.ids[row]), np.where(row < 0, 1, self.lengths[row])
        last, origin = np.full(len(text) + 1, -1, np.int64), np.zeros(len(text) + 1, np.int64)
        for a, b in zip(steps[:-1], steps[1:]):
            here = place[a:b]
            fits = self._fit(last[here], piece[a:b])
            end = here[fits] + length[a:b][fits]
            last[end], origin[end] = piece[a:b][fits], here[fits]
        word, at = np.arange(len(words)), ends.copy()
        found = []
        while len(word):
            found.append((word, at, last[at]))
            at = origin[at]
            more = at > starts[word]
            word, at = word[more], at[more]
        word, at, ids = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, word))
        word, at, ids = word[order], at[order], ids[order]
        if (ids < 0).any():
            own = [[i] if i >= 0 else [self.vocabulary.bytes[b] for b in chr(text[p - 1]).encode("utf-8", "replace")] for i, p in zip(ids.tolist(), at)]
            word, ids = np.repeat(word, [len(o) for o in own]), np.array([i for o in own for i in o])
        data, cut = ids.astype("<u4").tobytes(), 4 * np.searchsorted(word, np.arange(len(words) + 1))
        return [data[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]


class Decoder:
    """What the pieces of a vocabulary stand for, joined, so that many are looked up at once."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = {i: t.replace(SPACE, " ").encode() for i, t in vocabulary.text.items()} | {i: bytes([b]) for b, i in vocabulary.bytes.items()}
        self.length = np.zeros(max(pieces) + 1, np.int64)
        self.length[list(pieces)] = [len(p) for p in pieces.values()]
        self.joined = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)
        self.start = np.cumsum(self.length) - self.length

    def texts(self, encoded: list[bytes]) -> list[bytes]:
        """The text of each sequence of ids in UTF-8."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        length = self.length[ids]
        ends = np.cumsum(length)
        data = self.joined[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[ids] - ends + length, length)].tobytes()
        cut = np.r_[0, ends][np.cumsum([0] + [len(e) // 4 for e in encoded])].tolist()
        # Each text begins with a space that encoding put there.
        return [data[a + 1 : b] for a, b in zip(cut, cut[1:])]


_remembered: dict[str, tuple[Encoder, Decoder]] = {}


def remembered(key: str, vocabulary: Broadcast) -> tuple[Encoder, Decoder]:
    """Encoder and decoder of this Python worker: the tasks it runs one after the other share what they learn."""
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = Encoder(vocabulary.value), Decoder(vocabulary.value)
    return _remembered[key]


def encode(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, n_pieces, ids_crc32, same)`` and, if asked for, ``ids``; ``same`` tells whether decoding gives the text back."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))  # as large as the vocabulary
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = remembered(key, shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                texts = part["text"].to_pylist()
                found = encoder.texts(texts)
                columns = {
                    "doc_id": part["doc_id"], "n_pieces": pa.array([len(f) // 4 for f in found], pa.int64()),
                    "ids_crc32": pa.array(list(map(zlib.crc32, found)), pa.int64()),
                    "same": pa.array([d.decode("utf-8", "replace") == (t or "") for d, t in zip(decoder.texts(found), texts)], pa.bool_()),
                }
                if with_ids:
                    columns["ids"] = pa.array([np.frombuffer(f, "<i4") for f in found], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_pieces long, ids_crc32 long, same boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))


def piece_model_file() -> str:
    """The piece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and tell whether decoding gives them back."""
    return encode(spark.read.parquet(f"{data_dir}/documents.parquet"), piece_model_file())

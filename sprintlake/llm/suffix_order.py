"""Sorting many suffixes of a text by their first bytes, shallow ones first and deep ones by blind tries.

Most suffixes differ within a few bytes. A multikey quicksort orders them to a
shallow depth: whatever is equal so far is split by its next eight bytes, all
groups at once. What is still equal then mostly has a long common prefix, which
such a sort would read again and again. Each of these groups becomes a blind
trie: a node knows only the position where its suffixes first differ, and its
branches only the byte there, so everything between two branchings is skipped.
Tries of all groups grow level by level together.
"""

from __future__ import annotations

import numpy as np

_WORD = 8
#: Up to this depth suffixes are sorted by their bytes.
SHALLOW = 2 * _WORD


def _group_starts(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(groups, prepend=-1))


def _common(windows: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """The length of the common prefix of each pair of suffixes, at most ``depth``."""
    differ = windows[a] != windows[b]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), depth)


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes that begin at ``starts``, by their first ``depth`` bytes, and the group of equal ones each belongs to.

    Both results follow the sorted order; groups are numbered upwards. The text
    must hold ``depth`` bytes from every start on, and ``depth`` must exceed
    ``SHALLOW``.
    """
    n = len(starts)
    order, group = np.arange(n), np.zeros(n, np.int64)
    if n < 2:
        return order, group
    words = np.lib.stride_tricks.sliding_window_view(text, _WORD)
    for at in range(0, SHALLOW, _WORD):
        size = np.bincount(group)
        open_ = np.flatnonzero(size[group] > 1)
        mine = order[open_]
        key = np.ascontiguousarray(words[starts[mine] + at]).view(">u8")[:, 0].astype(np.uint64)
        by = np.lexsort((key, group[open_]))
        order[open_], key = mine[by], key[by]
        new = np.zeros(n, bool)
        new[_group_starts(group)] = True
        new[open_[1:][key[1:] != key[:-1]]] = True
        group = np.cumsum(new) - 1

    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    slots = np.flatnonzero(np.bincount(group)[group] > 1)
    new = np.zeros(n, bool)
    new[_group_starts(group)] = True
    mine, trie = order[slots], group[slots]
    first = _group_starts(trie)
    leader = np.repeat(mine[first], np.diff(np.r_[first, len(mine)]))
    common = _common(windows, starts[mine], starts[leader], depth)
    while len(slots):
        first = _group_starts(trie)
        sizes = np.diff(np.r_[first, len(slots)])
        branch = np.minimum.reduceat(common, first)
        stay = np.repeat((sizes > 1) & (branch < depth), sizes)
        slots, mine, trie, leader, common = slots[stay], mine[stay], trie[stay], leader[stay], common[stay]
        if not len(slots):
            break
        at = np.repeat(branch, sizes)[stay]
        byte = text[starts[mine] + at]
        by = np.lexsort((byte, trie))
        mine, leader, common, byte = mine[by], leader[by], common[by], byte[by]
        order[slots] = mine
        split = np.r_[True, (trie[1:] != trie[:-1]) | (byte[1:] != byte[:-1])]
        new[slots[split]] = True
        trie = np.cumsum(split) - 1
        # Suffixes that went another way than the one they were compared with get a new one.
        first = np.flatnonzero(split)
        sizes = np.diff(np.r_[first, len(slots)])
        away = np.flatnonzero(common <= at[by])
        head = np.repeat(mine[first], sizes)
        leader[away] = head[away]
        common[away] = _common(windows, starts[mine[away]], starts[leader[away]], depth)
    return order, np.cumsum(new) - 1

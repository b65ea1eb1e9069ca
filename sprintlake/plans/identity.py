"""Link rows of the four feeds that describe the same athlete into one identity.

Records are the distinct rows of each feed (identical rows collapse into one
record with a row count). Names repeat, so no link between raw rows rests on
one alone:

* the historical player id after the backslash (``name\\id``) with the
  normalized name, within three draft classes, since ids repeat much later;
* normalized name, position and draft class, shared by a historical row and
  the yearly row of the same year. If several player ids share them, these are
  several athletes, and only rows with the same id are linked.

So an identity never holds two player ids or draft classes more than two years
apart. Cleaned rows have neither id nor year. One joins an identity if its
name, position, 40-yard time and round occur in that identity alone; else it
stays by itself.

Records link to the smallest record of each of their keys, never to all others,
so a very common name costs one edge per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.draft import draft_round_historical, draft_round_yearly, strip_id_suffix
from sprintlake.functions.numbers import to_double
from sprintlake.functions.text import trim_ctl
from sprintlake.operators import components
from sprintlake.sources.workspace import written_table

# Draft classes that rows with one player id and name may span.
CLASSES_PER_ID = 3


def normalize_name(c: Column | str) -> Column:
    """Lower case, punctuation removed, runs of spaces collapsed, trimmed."""
    text = F.lower(trim_ctl(c))
    text = F.regexp_replace(text, r"[.,'`\"]", "")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _records(
    df: DataFrame, feed: str, player: Column, pos: Column, year: Column, time: Column, rnd: Column, pid: Column
) -> DataFrame:
    cols = df.select(
        F.lit(feed).alias("feed"),
        player.alias("player"),
        pos.alias("pos"),
        year.cast("int").alias("year"),
        time.alias("time"),
        rnd.alias("round"),
        pid.alias("player_id"),
    )
    grouped = cols.groupBy(*cols.columns).agg(F.count(F.lit(1)).alias("rows"))
    return grouped.withColumn("name_key", normalize_name("player")).withColumn(
        "record_id",
        F.xxhash64("feed", "player", "pos", "year", "name_key", "time", "round", "player_id"),
    )


def identity_records(history: DataFrame, yearly: DataFrame, cleaned_hist: DataFrame, cleaned_yearly: DataFrame) -> DataFrame:
    """Distinct records of the four feeds with the fields the linking keys use."""
    id_part = trim_ctl(F.when(F.instr("player", "\\") > 0, F.substring_index("player", "\\", -1)))
    hist_year = trim_ctl("year")
    hist = _records(
        history,
        "historical_raw",
        strip_id_suffix("player"),
        trim_ctl("position"),
        F.when(hist_year.rlike("^[0-9]+$"), hist_year),
        to_double("sprint_40yd"),
        draft_round_historical("drafted_tm_rnd_yr"),
        F.when(id_part != "", id_part),
    )
    rows = yearly.filter(~trim_ctl("pos").eqNullSafe(F.lit("Pos")))
    year_feed = _records(
        rows,
        "yearly_raw",
        trim_ctl("player"),
        trim_ctl("pos"),
        F.col("combine_year"),
        to_double("forty_yd"),
        draft_round_yearly("drafted_tm_rnd_yr"),
        F.lit(None).cast("string"),
    )
    none_int = F.lit(None).cast("int")
    none_str = F.lit(None).cast("string")
    ch = _records(
        cleaned_hist, "historical_cleaned", F.col("player"), trim_ctl("pos"),
        none_int, to_double("forty_yd"), F.col("round"), none_str,
    )
    cy = _records(
        cleaned_yearly, "yearly_cleaned", F.col("player"), trim_ctl("pos"),
        none_int, to_double("forty_yd"), F.col("round"), none_str,
    )
    return hist.unionByName(year_feed).unionByName(ch).unionByName(cy)


def record_keys(records: DataFrame) -> DataFrame:
    """Edges ``(record_id, key)``: every key by which a raw record may be linked, as one hashed value."""
    # Names and ids are only compared, so their hashes are shuffled instead.
    player_id = F.when(F.col("player_id").isNotNull(), F.xxhash64("player_id"))
    named = records.filter((F.col("name_key") != "") & F.col("year").isNotNull()).select(
        "record_id", "year", player_id.alias("player_id"),
        F.when(player_id.isNotNull(), F.xxhash64("player_id", "name_key")).alias("person"),
        F.when(F.col("pos").isNotNull(), F.xxhash64("name_key", F.upper("pos"), "year")).alias("class"),
    )
    known = named.filter(F.col("person").isNotNull()).select("record_id", "year", "person")
    first = known.groupBy("person").agg(F.min("year").alias("first_year"))
    since_first = F.floor((F.col("year") - F.col("first_year")) / CLASSES_PER_ID)
    by_id = known.join(first, "person").select("record_id", F.xxhash64(F.lit("id"), "person", since_first).alias("key"))
    ids = named.groupBy("class").agg((F.min("player_id") < F.max("player_id")).alias("several"))
    own_id = F.when(F.col("several"), F.col("player_id"))
    by_class = named.select("record_id", "class", "player_id").join(ids, "class").select(
        "record_id", F.xxhash64(F.lit("class"), "class", own_id).alias("key")
    )
    return by_id.union(by_class)


def connected_components(edges: DataFrame, records: DataFrame) -> DataFrame:
    """Smallest record id of each record's component: ``(record_id, identity)``. Isolated records keep their own id."""
    edges = written_table(edges, "identity")
    first = edges.groupBy("key").agg(F.min("record_id").alias("first_id"))
    groups = components.connected_components(edges.join(first, "key"), "record_id", "first_id")
    found = records.select("record_id").join(groups, F.col("record_id") == F.col("node"), "left")
    return found.select("record_id", F.coalesce("component", "record_id").alias("identity"))


def link_cleaned(records: DataFrame, labels: DataFrame) -> DataFrame:
    """``(record_id, identity)`` of the cleaned records, from those of the raw ones."""
    row = F.xxhash64("name_key", F.upper("pos"), "time", F.coalesce("round", F.lit(""))).alias("row")
    usable = records.filter((F.col("name_key") != "") & F.col("time").isNotNull())
    only = (
        usable.join(labels, "record_id").select(row, "identity")
        .groupBy("row").agg(F.min("identity").alias("identity"), F.max("identity").alias("last"))
        .filter("identity = last").select("row", "identity")
    )
    cleaned = records.filter(F.col("feed").endswith("_cleaned"))
    matched = cleaned.filter((F.col("name_key") != "") & F.col("time").isNotNull()).select("record_id", row).join(only, "row")
    return cleaned.select("record_id").join(matched.select("record_id", "identity"), "record_id", "left").select(
        "record_id", F.coalesce("identity", "record_id").alias("identity")
    )


def resolve_identities(history: DataFrame, yearly: DataFrame, cleaned_hist: DataFrame, cleaned_yearly: DataFrame) -> DataFrame:
    """One row per distinct record of the four feeds with the identity it belongs to.

    Columns: identity, feed, player, pos, year, 40yd, round, player_id, rows
    (identical input rows merged into the record), identity_records (records
    sharing the identity).
    """
    records = written_table(identity_records(history, yearly, cleaned_hist, cleaned_yearly), "identity")
    raw = records.filter(F.col("feed").endswith("_raw"))
    labels = written_table(connected_components(record_keys(raw), raw), "identity")
    labels = written_table(labels.union(link_cleaned(records, labels)), "identity")
    sizes = labels.groupBy("identity").agg(F.count(F.lit(1)).alias("identity_records"))
    return records.join(labels.join(sizes, "identity"), "record_id").select(
        "identity", "feed", "player", "pos", "year", F.col("time").alias("40yd"), "round", "player_id", "rows",
        "identity_records",
    )

"""Documents with nearly the same word n-grams: an exact Jaccard self-join.

Documents are rows and hashed n-grams columns of a sparse matrix, whose product with its
own transpose counts the n-grams that two documents share. The product is worked out in
blocks of columns: each block gives a pair's overlap there, the overlaps are added up, and
pairs below the overlap that their sizes call for are discarded. Most entries of the
product are never needed, as sizes rule them out beforehand:

* Two sets can only be similar enough if they share one of their first n-grams in a
  common order. Only pairs that do enter the product. The order puts n-grams that many
  documents share last, so frequent passages rarely count as first.
* Sizes too far apart, or too few first n-grams for what two sets of such sizes must
  share there, rule a pair out before it is formed.
* Equal sets are one row. In each column all rows are first paired with a single one;
  those pairs are counted and joined to groups. After a few such turns only rows of
  different groups are left to pair. A group of a million near copies thus costs some
  million pairs, not their square.

N-grams and whole sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.common import arrow_schema, per_batch, record_batch, sent_if_small, stored, texts
from linework.llm.components import components

#: N-grams that the common order ranks by frequency; more or fewer change the speed, not the result.
RANKED = 65_536
#: A batch of documents reports an n-gram that so many of them share.
SHARED = 5
#: Turns in which rows are paired with one row of their column only, and how many such rows a large group offers.
PIVOT_TURNS = 2
PIVOTS = 16
#: Sets up to this size are one block; the columns of larger ones are cut into ``BLOCKS`` ranges of hashes.
BLOCK_SIZE = 16_384
BLOCKS = 64
#: The sets that hold an n-gram are counted up to here; the count only orders n-grams.
MOST_HOLDERS = 100_000
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, n: int) -> np.ndarray:
    """The distinct hashed word ``n``-grams of a text in ascending order; a shorter text is one n-gram."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()  # bytes: A-Z only, and white space as ASCII has it
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        grams = (grams ^ hashes[i : i + len(grams)]) * ODD[0]
        grams ^= grams >> np.uint64(32)
    return np.unique(mixed(grams).view(np.int64))


def set_name(grams: np.ndarray) -> int:
    """A 64-bit name of a set of hashed n-grams."""
    return int(mixed(grams.view(np.uint64) ^ ODD[0]).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0


def blocks(grams: np.ndarray, percent: int, most: int = BLOCK_SIZE) -> Iterator[tuple[int, np.ndarray]]:
    """A set's n-grams by block of columns; the block -1 is the whole set, if it has at most ``most``.

    A set that can be similar to both smaller and larger sets than that comes in both forms.
    """
    if len(grams) <= most:
        yield -1, grams
    if 100 * len(grams) >= percent * most:
        edges = np.arange(1 - BLOCKS // 2, BLOCKS // 2) * (2**64 // BLOCKS)
        yield from enumerate(np.split(grams, np.searchsorted(grams, edges)))


def packed(text: bytes, grams: np.ndarray) -> bytes:
    """A set as its text's words or as its hashed n-grams, whichever is shorter."""
    words = zlib.compress(b" ".join(text.lower().split()), 1)
    return b"w" + words if len(words) < grams.nbytes else b"g" + grams.tobytes()


def unpacked(form: bytes, n: int) -> np.ndarray:
    """The hashed ``n``-grams of a packed set."""
    return shingles(zlib.decompress(form[1:]), n) if form[:1] == b"w" else np.frombuffer(form[1:], np.int64)


def shared_columns(batches: Iterator[np.ndarray], most: int = MOST_HOLDERS) -> Iterator[np.ndarray]:
    """Columns of two or more different sets, from rows ``gram, name, size`` in order.

    Each set is given once a column, with the number of the column's sets, ``most`` at most.
    """
    # The last column waits for its other sets, or only its last row does once ``most`` are ``given``.
    held, given = np.zeros((0, 3), np.int64), False
    for batch in batches:
        now = np.concatenate([held, batch])
        if not len(now):
            continue
        new = np.ones(len(now), bool)
        new[1:] = (now[1:, :2] != now[:-1, :2]).any(axis=1)
        now = now[new]
        starts = np.flatnonzero(np.concatenate([[True], now[1:, 0] != now[:-1, 0]]))
        sizes = np.diff(starts, append=len(now))
        holders = np.minimum(sizes, most)
        if given:
            holders[0] = most
        out = np.column_stack([now, np.repeat(holders, sizes)])
        keep = out[:, 3] > 1
        keep[0] &= not given
        given = bool(holders[-1] == most)
        last = len(now) if given else starts[-1]
        yield out[:last][keep[:last]]
        held = now[-1:] if given else now[last:]
    if len(held) > 1:
        yield np.column_stack([held, np.full(len(held), len(held))])


def least_overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many n-grams two sets of these sizes share at least if they are similar enough."""
    return F.ceil(percent * (size_a + size_b) / (100 + percent) - 1e-6)


def groups(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every row's place among near duplicates: ``doc_id, row_key, n_shingles, component_id, stays``.

    Two documents are linked when they share at least ``percent`` of their joint n-grams;
    ``component_id`` is the smallest id reachable over links. Documents without words,
    null texts among them, are linked with nothing. ``stays`` marks one document of each
    component, the one with the smallest id. ``row_key`` is the hash of id and text, so
    repeated rows share it. Null ids count as larger than all others. Other columns are
    ignored. The overlaps of sets above ``block_size`` are counted in parts.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))

    def survey():
        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            sets = [shingles(t, n) for t in texts(batch)]
            none = [None] * len(sets)
            yield {"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "size": [len(s) for s in sets], "name": [set_name(s) for s in sets], "gram": none}
            grams, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_counts=True)
            grams, counts = grams[counts >= SHARED], counts[counts >= SHARED]
            none = [None] * len(grams)
            yield {"doc_id": none, "row_key": none, "size": counts, "name": none, "gram": grams}

        return run

    seen = stored(per_batch(rows, survey, "doc_id bigint, row_key bigint, size bigint, name bigint, gram bigint"), "shingles")
    frequent = seen.where("gram is not null").groupBy("gram").agg(F.sum("size").alias("n")).orderBy(F.desc("n"), "gram").limit(RANKED).toPandas()
    frequent = frequent.sort_values("gram")
    sets = seen.where("gram is null").select("doc_id", "row_key", F.col("size").alias("n_shingles"), "name")

    links = _links(rows, sets, frequent["gram"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), n, percent, block_size)
    labels = components(links)
    # A document without words is its own component, named by its row.
    own = F.when(F.col("n_shingles") == 0, F.col("row_key")).otherwise(F.col("name"))
    sets = sets.withColumn("node", own)
    order = F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id"), F.col("row_key"))
    first = sets.groupBy("node", F.col("n_shingles").alias("size")).agg(F.min(order).alias("first")).join(labels, "node", "left")
    first = stored(first.withColumn("component", F.struct(F.coalesce("component", "node").alias("c"), (F.col("size") == 0).alias("e"))), "firsts")
    least = first.groupBy("component").agg(F.min("first").alias("least"))
    named = stored(first.join(least, "component").select(F.col("node").alias("at"), F.col("size").alias("at_size"), "least"), "components")
    same = (F.col("node") == F.col("at")) & (F.col("n_shingles") == F.col("at_size"))
    return sets.join(named, same).select(
        "doc_id", "row_key", "n_shingles", F.col("least.doc_id").alias("component_id"), (F.col("row_key") == F.col("least.row_key")).alias("stays")
    )


def _links(rows: DataFrame, sets: DataFrame, frequent: np.ndarray, counts: np.ndarray, n: int, percent: int, block_size: int) -> DataFrame:
    """``a, b``: links between names of different sets that join the same components as all similar pairs."""
    spark = rows.sparkSession
    order = spark.sparkContext.broadcast((frequent, counts))  # RANKED numbers at most

    def firsts():
        grams, weight = order.value

        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            parts, names, sizes, lengths = [], [], [], []
            for text in texts(batch):
                found = shingles(text, n)
                if not len(found):
                    continue
                length = len(found) - -(-percent * len(found) // 100) + 1
                names.append(set_name(found))
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
                    found = found[np.argsort(np.where(grams[at] == found, weight[at], 0), kind="stable")]
                parts.append(found[:length])
                sizes.append(len(found))
                lengths.append(length)
            if parts:
                yield {"gram": np.concatenate(parts), "name": np.repeat(names, lengths), "size": np.repeat(sizes, lengths)}

        return run

    entries = "gram bigint, name bigint, size bigint"
    counted = f"{entries}, held_by bigint"
    target = arrow_schema(spark, counted)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in shared_columns(np.column_stack([c.to_numpy() for c in batch.columns]) for batch in batches):
            yield record_batch(dict(zip(target.names, rows.T, strict=True)), target)

    dealt = per_batch(rows.select("text"), firsts, entries).repartition("gram").sortWithinPartitions("gram", "name")
    # ``reach`` counts a set's columns from its most frequent one. Sets that are similar enough share
    # ``least_shared`` columns here, so the rarest of these has at least that reach in both.
    reach = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("held_by"), "gram"))
    columns = stored(dealt.mapInArrow(shared, counted).withColumn("reach", reach).drop("held_by"), "columns")

    def may_match(x: str, y: str) -> Column:
        """Whether a column can be the rarest one that two similar sets share."""
        a, b = F.col(f"{x}size"), F.col(f"{y}size")
        least_shared = least_overlap(a, b, percent) - F.ceil(percent * F.greatest(a, b) / 100 - 1e-6) + 1
        return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (F.least(f"{x}reach", f"{y}reach") >= least_shared)

    # Equal sets are one row before any join.
    one_each = stored(sets.where("n_shingles > 0").groupBy("name").agg(F.min("row_key").alias("row_key")), "names")
    column = Window.partitionBy("gram")
    tried = labels = None
    for turn in range(PIVOT_TURNS):
        # Pair every row of a column with one row of its largest group; after the first turn that row differs between columns.
        left = columns.repartition("gram").withColumns({"group": F.col("name"), "members": F.lit(1)}) if labels is None else _between_groups(columns, labels)
        choice = F.pmod("gram", F.lit(PIVOTS if turn else 1))
        pivot = F.max(F.struct("members", F.xxhash64("name", choice, F.lit(turn)).alias("draw"), "name", "size", "reach", "group")).over(column)
        paired = left.select(pivot.alias("p"), "name", "size", "reach", "group").where((F.col("p.group") != F.col("group")) & may_match("p.", ""))
        pairs = paired.select(F.least("p.name", "name").alias("a"), F.greatest("p.name", "name").alias("b")).distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        found = _similar(rows, one_each, pairs, n, percent, block_size)
        # Groups go on from those of the turn before, so new links settle in few rounds.
        tried, labels = (pairs, components(found)) if labels is None else (tried.union(pairs), components(_as_links(labels).union(found)))

    left = stored(_between_groups(columns, labels), "columns")
    x, y = left.alias("x"), left.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.name") < F.col("y.name")) & (F.col("x.group") != F.col("y.group"))
    rest = x.join(y, apart & may_match("x.", "y.")).select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct()
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    return _as_links(labels).union(_similar(rows, one_each, rest, n, percent, block_size))


def _as_links(labels: DataFrame) -> DataFrame:
    """Components as links ``a, b`` from the smallest node of each to its other nodes."""
    return labels.select(F.col("component").alias("a"), F.col("node").alias("b")).where("a <> b")


def _between_groups(columns: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns that hold rows of more than one group, with each row's ``group`` and its number of ``members``."""
    members = labels.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    labels = stored(labels.join(members, "component"), "labels")
    grouped = columns.join(labels, columns["name"] == labels["node"], "left").select(
        "gram", "name", "size", "reach", F.coalesce("component", "name").alias("group"), F.coalesce("members", F.lit(1)).alias("members")
    )
    column = Window.partitionBy("gram")
    ends = grouped.withColumns({"low": F.min("group").over(column), "high": F.max("group").over(column)})
    return ends.where("low <> high").drop("low", "high")


def _similar(rows: DataFrame, one_each: DataFrame, pairs: DataFrame, n: int, percent: int, block_size: int) -> DataFrame:
    """The pairs ``a, b`` of set names whose overlaps, added up over all blocks of columns, are large enough."""
    wanted = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()
    found = rows.select("row_key", "text").join(sent_if_small(one_each.join(wanted, "name").select("row_key")), "row_key").select("text")

    def cut():
        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            for text in texts(batch):
                grams = shingles(text, n)
                parts = [(block, packed(text, part) if block < 0 else b"g" + part.tobytes()) for block, part in blocks(grams, percent, block_size) if len(part)]
                yield {"name": [set_name(grams)] * len(parts), "size": [len(grams)] * len(parts), "block": [b for b, _ in parts], "grams": [g for _, g in parts]}

        return run

    held = stored(per_batch(found, cut, "name bigint, size bigint, block int, grams binary").dropDuplicates(["name", "block"]), "sets")
    side = lambda x: held.select(F.col("name").alias(x), F.col("size").alias(f"size_{x}"), F.col("block").alias(f"block_{x}"), F.col("grams").alias(f"grams_{x}"))
    in_blocks = F.greatest("size_a", "size_b") > block_size
    both = pairs.join(side("b"), "b").join(side("a"), "a").where((F.col("block_a") == F.col("block_b")) & ((F.col("block_a") >= 0) == in_blocks))

    def multiply():
        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            shared, form = [], None
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                if (now := x.as_py()) != form:  # the pairs of one set mostly follow each other
                    form, grams = now, unpacked(now, n)
                joint = np.sort(np.concatenate([grams, unpacked(y.as_py(), n)]), kind="stable")
                shared.append(int((joint[1:] == joint[:-1]).sum()))
            yield {"a": batch.column("a"), "b": batch.column("b"), "least": batch.column("least"), "shared": shared}

        return run

    least = least_overlap(F.col("size_a"), F.col("size_b"), percent).alias("least")
    overlaps = per_batch(both.select("a", "b", least, "grams_a", "grams_b"), multiply, "a bigint, b bigint, least bigint, shared bigint")
    return overlaps.groupBy("a", "b", "least").agg(F.sum("shared").alias("shared")).where("shared >= least").select("a", "b")


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component, all columns kept. Takes the options of ``groups``.

    Of rows that repeat both id and text one stays.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    stays = groups(docs, **options).where("stays").select(F.col("row_key").alias("kept key")).distinct()
    keyed = docs.withColumn("row key of the join", F.xxhash64(id_col, text_col))
    joined = keyed.join(stays, keyed["row key of the join"] == stays["kept key"])
    return joined.dropDuplicates(["row key of the join"]).select(*(F.col(f"`{c}`") for c in docs.columns))

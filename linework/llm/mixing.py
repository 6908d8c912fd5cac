"""Mixing sources to target weights by pivotal rounding.

Each source gets a target in words, so each of its documents has an expected number of
copies, mostly a fraction. Whole copies are taken as they are. The fractions are rounded
in pairs: at random, words move from one document of the pair to the other until one of
them is taken or left as a whole, so the source's total stays the same. Documents of like
size meet in small groups, and what each group leaves open meets in the next level of a
tree. At its top, a few documents of all sizes are settled from the longest to the
shortest, each against all shorter ones as its partner, so a source misses its target by
a short document's words.

Groups follow from the documents' ids and sizes alone and random numbers from their ids,
so a rerun on another cluster takes the same copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.common import WORD, arrow_schema, record_batch, stored
from linework.operators.order import rank_all

#: Documents for each leaf of the tree, and nodes below each higher node.
LEAF_ROWS = 512
BRANCHES = 16
#: Documents of each source that wait for the top, about.
TOP_ROWS = 128


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add the ``target`` of each row of ``source, source_size, documents``.

    The sources in code-point order, null last, get the ``weights`` in turn and share the
    sum of all sizes by them. No target exceeds ``most`` times its source's size; what is
    above is shared again by weight among the others.
    """
    turn = (F.col("place") - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    ranked = stored(rank_all(sizes, [F.col("source").asc_nulls_last()], "place").withColumn("weight", weight), "sources")
    cap, share = most * F.col("source_size"), 0.0
    while True:
        capped = cap <= share * F.col("weight")
        row = ranked.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, cap).otherwise(0.0)).alias("full"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        better = (row["all"] - row["full"]) / row["open"] if row["open"] else share
        if better <= share * (1 + 1e-12):
            return ranked.select("source", "source_size", "documents", F.least(cap, F.lit(share) * F.col("weight")).alias("target"))
        share = better


STATE = "doc_id bigint, text_hash bigint, size bigint, n_rows bigint, source_size bigint, target double, whole bigint, part double, draw double, source_hash bigint, band int, slot bigint, open boolean"


def _round_nodes(rows: DataFrame) -> DataFrame:
    """Round the fractions within each node; one document per node may stay open."""
    target = arrow_schema(rows.sparkSession, STATE)
    place = ("source_hash", "band", "slot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if not 0 < row["part"] < 1:
                    done.append(row)
                    continue
                if held and any(held[c] != row[c] for c in place):
                    done.append(held)
                    held = None
                if held:
                    held, settled = pair(held, row)
                    done.append(settled)
                else:
                    held = row
                if not 0 < held["part"] < 1:
                    done.append(held)
                    held = None
            yield _closed(done, target)
        yield _closed([held] if held else [], target)

    return rows.repartition(*place).sortWithinPartitions(*place, F.desc("size"), "doc_id", "text_hash").mapInArrow(run, STATE)


def _closed(rows: list[dict], target: pa.Schema) -> pa.RecordBatch:
    """Rows with their copies, where the fraction is 0 or 1."""
    rows = [r if 0 < r["part"] < 1 else {**r, "whole": r["whole"] + int(r["part"]), "part": 0.0, "open": False} for r in rows]
    return record_batch({n: [r[n] for r in rows] for n in target.names}, target)


def pair(a: dict, b: dict) -> tuple[dict, dict]:
    """Move words between two documents until one fraction is 0 or 1; returns the other one first."""
    words_a, words_b = a["size"] * a["n_rows"], b["size"] * b["n_rows"]
    up = min(words_a * (1 - a["part"]), words_b * b["part"])  # words that a can gain from b
    down = min(words_b * (1 - b["part"]), words_a * a["part"])
    gains = (a["draw"] + b["draw"]) % 1.0 * (up + down) < down
    moved = up if gains else -down
    part_a, part_b = a["part"] + moved / words_a, b["part"] - moved / words_b
    ends_a = abs(part_a - round(part_a)) * words_a <= abs(part_b - round(part_b)) * words_b
    settled, other = ({**a, "part": float(round(part_a))}, {**b, "part": part_b}) if ends_a else ({**b, "part": float(round(part_b))}, {**a, "part": part_a})
    return {**other, "part": min(1.0, max(0.0, round(other["part"], 12)))}, settled


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round all fractions of a source's last documents, the longest first."""
    rows = rows.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True], ignore_index=True)
    words, part, draw = (rows["size"] * rows["n_rows"]).to_numpy(float), rows["part"].to_numpy(float).copy(), rows["draw"].to_numpy()
    for i in range(len(rows)):
        rest = slice(i + 1, None)
        taken, free = words[rest] @ part[rest], words[rest] @ (1 - part[rest])
        up, down = min(words[i] * (1 - part[i]), taken), min(words[i] * part[i], free)
        if up + down > 1e-6:
            if draw[i] * (up + down) < down:
                part[i] += up / words[i]
                part[rest] *= 1 - up / taken
            else:
                part[i] -= down / words[i]
                part[rest] += (1 - part[rest]) * down / free
        part[i] = draw[i] < part[i] if 1e-9 < part[i] < 1 - 1e-9 else round(part[i])
    return rows.assign(whole=rows["whole"] + part.astype(int), part=0.0, open=False)


def copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 17,
           id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document:
    ``doc_id, text_hash, n_rows, size, source_size, target, copies``.

    ``size`` is the number of words, 0 for null and empty texts; those are never taken. A
    document is an id with a text, so rows that repeat both are taken together, ``n_rows``
    of them. A null id or source is a value like any other. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
    )
    sized = stored(sized.groupBy("doc_id", "text_hash", "source", "size").agg(F.count(F.lit(1)).alias("n_rows")), "sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(F.lit(1)).alias("documents")), weights, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    slots = F.ceil(F.col("documents") / LEAF_ROWS)
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    # Spark sends the few targets to all tasks if they are small, else it deals both sides and splits large sources.
    rows = sized.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc_id", "text_hash", "size", "n_rows", "source_size", "target",
        F.when(F.col("size") > 0, F.floor(ratio)).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, F.round(ratio - F.floor(ratio), 12)).otherwise(0.0).alias("part"),
        (F.pmod(hashed, F.lit(1 << 53)) / float(1 << 53)).alias("draw"),
        F.xxhash64("source").alias("source_hash"),
        F.floor(F.log2(F.greatest(F.col("size"), F.lit(1)).cast("double"))).cast("int").alias("band"),
        F.pmod(F.xxhash64(hashed), slots).alias("slot"),
        F.lit(True).alias("open"),
        (F.pmod(F.xxhash64(hashed, F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("documents") / TOP_ROWS))) == 0).alias("waits"),
    )
    top, rows = rows.where("waits").drop("waits"), rows.where("not waits").drop("waits")
    slots = -(-(targets.agg(F.max("documents")).first()[0] or 1) // LEAF_ROWS)
    done = []
    while True:
        level = stored(_round_nodes(rows), "rounded")
        done.append(level.where("not open"))
        rows = level.where("open").withColumn("slot", F.floor(F.col("slot") / BRANCHES))
        if slots == 1:
            break
        slots = -(-slots // BRANCHES)
    # One document of each source and order of magnitude, and those that waited.
    every = rows.unionByName(top).groupBy("source_hash").applyInPandas(settle, STATE)
    for level in done:
        every = every.unionByName(level)
    return every.select("doc_id", "text_hash", "n_rows", "size", "source_size", "target", F.col("whole").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, all columns kept. Takes the options of ``copies``."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    taken = copies(docs, **options).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "text_hash", "copies")
    same = docs[id_col].cast("bigint").eqNullSafe(taken["taken_id"]) & (F.xxhash64(docs[text_col]) == taken["text_hash"])
    return docs.join(taken, same).withColumn("copy number", F.explode(F.sequence(F.lit(1), taken["copies"]))).select(*(docs[c] for c in docs.columns))

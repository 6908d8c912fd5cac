"""The language of texts and pages from several kinds of evidence.

Bayes' rule joins four of them: how likely the text's letter triples are in a language,
the language that the markup declares, the address suffix, and what the rest of the host
is written in. How far declarations and suffixes can be trusted, and the languages of
hosts, come from grouped sums over all rows. A host with few rows leans on its domain,
and a domain on all rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.common import per_batch, sent_if_small, stored, texts

SLOTS = 1 << 14
#: Letter triples overlap, so each counts as this much of an independent sign.
TRIPLE_WEIGHT = 0.25
#: Rows of its parent that a host, domain, declaration or suffix is worth before it has rows of its own.
PRIOR_ROWS = 5.0


def triples(text: bytes) -> np.ndarray:
    """Hashed byte triples of a text in lower case, one for each place."""
    raw = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.uint32)
    return (((raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]) * np.uint32(2654435761)) >> np.uint32(18)


@dataclass(frozen=True)
class Profiles:
    """Logarithms of the triples' frequencies in each language."""

    languages: list[str]
    logs: np.ndarray  #: slot x language


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles from labelled texts, a bounded sample of them as a rule; rows without text or language take no part."""

    def make():
        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            by: dict[str, list[bytes]] = defaultdict(list)
            for text, lang in zip(texts(batch), batch.column("lang").to_pylist(), strict=True):
                by[lang].append(text)
            for lang, parts in by.items():
                counts = np.bincount(triples(b" ".join(parts)), minlength=SLOTS)
                seen = np.flatnonzero(counts)
                yield {"lang": [lang] * len(seen), "slot": seen, "n": counts[seen]}

        return run

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = per_batch(rows, make, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((SLOTS, len(languages)), 0.5)
    table[counts["slot"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return Profiles(languages, np.log(table / table.sum(axis=0)))


def identify(rows: DataFrame, profiles: Profiles, keep: Sequence[str], text_col: str = "text", declared_col: str = "declared", host_col: str = "host") -> DataFrame:
    """The columns ``keep`` with ``lang`` and its ``probability`` for every row; repeated rows stay.

    ``declared`` is a language code of the markup and ``host`` a host or another name of
    the text's origin; both may be null. Without any profile, ``lang`` is null.
    """
    count = len(profiles.languages)
    kinds = dict(rows.dtypes)
    names = [f"kept{i}" for i in range(len(keep))]
    schema = ", ".join(f"{n} {kinds[c]}" for n, c in zip(names, keep, strict=True))
    if not count:
        return rows.select(*keep, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    sent = rows.sparkSession.sparkContext.broadcast(profiles)

    def make():
        logs = sent.value.logs

        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            likely = np.stack([TRIPLE_WEIGHT * (np.bincount(triples(t), minlength=SLOTS) @ logs if len(t) > SLOTS else logs[triples(t)].sum(axis=0)) for t in texts(batch)])
            likely -= likely.max(axis=1, keepdims=True)
            chance = np.exp(likely)
            chance /= chance.sum(axis=1, keepdims=True)
            yield {**{c: batch.column(c) for c in (*names, "declared", "host")}, "likely": likely.tolist(), "chance": chance.tolist()}

        return run

    lower = lambda c: F.lower(F.coalesce(F.col(c), F.lit("")))
    chosen = rows.select(
        *(F.col(c).alias(n) for n, c in zip(names, keep, strict=True)), F.col(text_col).alias("text"),
        F.substring(lower(declared_col), 1, 2).alias("declared"), lower(host_col).alias("host"),
    )
    judged = stored(per_batch(chosen, make, f"{schema}, declared string, host string, likely array<double>, chance array<double>"), "languages")
    judged = judged.withColumns({"domain": F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0), "suffix": F.regexp_extract("host", r"\.([a-z]+)$", 1)})

    total = [F.sum(F.col("chance")[i]) for i in range(count)]
    everywhere = np.array([x or 0.0 for x in judged.agg(*total).first()]) + 1 / count
    everywhere = F.array(*(F.lit(float(x)) for x in everywhere / everywhere.sum()))

    def rates(sums: Column, parent: Column) -> Column:
        """Shares of the languages, leaning on the parent's."""
        n = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x) + PRIOR_ROWS
        return F.zip_with(sums, parent, lambda x, p: (F.greatest(x, F.lit(0.0)) + PRIOR_ROWS * p) / n)

    summed = lambda *by: judged.groupBy(*by).agg(F.array(*total).alias("sums"))
    hosts = summed("host", "domain").join(summed("domain").select("domain", rates(F.col("sums"), everywhere).alias("parent")), "domain").select("host", F.col("sums").alias("host_sums"), "parent")
    signs = {c: summed(c).select(c, rates(F.col("sums"), everywhere).alias(f"{c}_rates")) for c in ("declared", "suffix")}
    joined = judged.join(sent_if_small(hosts), "host")
    for column, table in signs.items():
        joined = joined.join(sent_if_small(table), column)
    others = F.zip_with("host_sums", "chance", lambda x, own: x - own)  # a text is no evidence for itself
    evidence = F.zip_with("likely", rates(others, F.col("parent")), lambda a, x: a + F.log(x))
    for column in signs:
        gain = F.zip_with(f"{column}_rates", everywhere, lambda x, p: F.log(x / p))
        evidence = F.when(F.col(column) == "", evidence).otherwise(F.zip_with(evidence, gain, lambda a, x: a + x))
    best = F.array_max("evidence")
    return joined.withColumn("evidence", evidence).select(
        *(F.col(n).alias(c) for n, c in zip(names, keep, strict=True)),
        F.element_at(F.array(*map(F.lit, profiles.languages)), F.array_position("evidence", best).cast("int")).alias("lang"),
        (1 / F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
    )

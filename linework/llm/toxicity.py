"""Toxic texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits or
signs that stand for letters become Latin letters, hidden characters go. An Aho-Corasick
automaton then finds the lexicon's words, word beginnings and exception phrases in one pass
over the whole text, in time proportional to its length. A finding inside an exception phrase doesn't count. The weights
found are summed, less what a harmless text of that length gathers by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.common import per_batch, texts

#: Common English insults; labelled texts add further terms and weights.
INSULTS = ("idiot", "moron", "stupid", "imbecile", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown", "dumbass", "retard", "bastard", "asshole", "bitch")
#: Harmless phrases that hold such a word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser", "pathetic fallacy")
#: Cyrillic and Greek letters that look like Latin ones, and signs used in their place.
LOOK_ALIKES = dict(zip("авеіјкмнорѕстухѵαεικνορτυχ0134578@$!", "abeijkmhopsctyxvaeikvoptuxoieastbasi", strict=True))
HIDDEN = "­​‌‍⁠﻿"
SIGNS = "\t\n\v\f\r\"#%&'()*+,-./:;<=>?[\\]^_`{|}~"
FOLD = str.maketrans({**LOOK_ALIKES, **dict.fromkeys(HIDDEN), **dict.fromkeys(SIGNS, " ")})
FULL_WIDTH = re.compile("[！-～]")
#: Exclamation marks stand for letters only where a word goes on; elsewhere they are punctuation.
CLOSING_MARKS = re.compile(r"(?<!!)!++(?![^\W_]|[@$])")
BEGINNINGS = (4, 5, 6)


def fold(text: str) -> str:
    """``text`` with one spelling for letters that look alike, and signs as spaces."""
    if not text.isascii():
        text = FULL_WIDTH.sub(lambda m: chr(ord(m[0]) - 0xFEE0), text)
    if "!" in text:
        text = CLOSING_MARKS.sub(" ", text)
    return " " + text.lower().translate(FOLD) + " "


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, and how to turn their sum into a score. A term that ends in a space is a whole word."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 4.0))
    exceptions: tuple[str, ...] = EXCEPTIONS
    per_word: float = 0.0  #: what a word of harmless text adds by chance
    threshold: float = 3.0  #: the sum at which both labels are equally likely

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(" " + term, (len(term) + 1, weight))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        if len(automaton):
            automaton.make_automaton()

        def score(text: str) -> float:
            found: dict[int, float] = {}
            spared: list[tuple[int, int]] = []
            folded = fold(text)
            for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
                start = end - length + 1
                if weight:
                    found[start] = max(weight, found.get(start, 0.0))
                else:
                    spared.append((start, end))
            spared.sort()
            total, reach, passed = 0.0, 0, 0  # exception phrases that begin before a finding, and the furthest end among them
            for start in sorted(found):
                while passed < len(spared) and spared[passed][0] <= start:
                    reach, passed = max(reach, spared[passed][1]), passed + 1
                if start >= reach:
                    total += found[start]
            return 1 / (1 + math.exp(min(50.0, self.threshold - total + self.per_word * folded.count(" "))))

        return score


def terms_of(text: str) -> set[str]:
    """Every word of a folded text, closed by a space, and its first 4, 5 and 6 letters."""
    words = set(text.split())
    return {w[:n] for w in words for n in BEGINNINGS if len(w) >= n} | {w + " " for w in words}


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", min_evidence: float = 25.0,
          max_terms: int = 5_000) -> Lexicon:
    """A lexicon from texts labelled 1 (toxic) or 0; other labels and null texts take no part.

    A word or word beginning joins the lexicon if a likelihood-ratio test links it to toxic texts
    with at least ``min_evidence``, the ``max_terms`` strongest at most. Its weight is the
    logarithm of its odds. The threshold is the one with the fewest errors on ``labelled``.
    Texts of a single label leave the built-in lexicon as it is.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    size = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(size) < 2:
        return Lexicon()

    def make():
        def count(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            seen = Counter(), Counter()
            for raw, toxic in zip(texts(batch), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic].update(terms_of(fold(raw.decode())))
            terms = list(seen[0] | seen[1])
            yield {"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]}

        return count

    clean, toxic = F.col("clean") + 0.0, F.col("toxic") + 0.0
    share = F.lit(size[1] / (size[0] + size[1]))
    both = clean + toxic
    evidence = 2 * (toxic * F.log(F.greatest(toxic, F.lit(0.5)) / (both * share)) + clean * F.log(F.greatest(clean, F.lit(0.5)) / (both * (1 - share))))
    odds = F.log((toxic + 0.5) / (size[1] + 1)) - F.log((clean + 0.5) / (size[0] + 1))
    terms = (
        per_batch(rows, make, "term string, clean bigint, toxic bigint")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("term", odds.alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") > 1) & (F.col("evidence") >= min_evidence))
        .orderBy(F.desc("evidence"), "term").limit(max_terms)
        .collect()
    )
    weights = {**Lexicon().weights, **{r["term"]: r["weight"] for r in terms}}

    first = Lexicon(weights, threshold=0.0)
    sums = score(rows, first, "toxic", text_col="text").select("toxic", "score", "n_words").toPandas()
    total = np.log(sums["score"] / (1 - sums["score"]).clip(lower=1e-300))
    harmless = sums["toxic"] == 0
    per_word = float(total[harmless].sum() / max(1, sums["n_words"][harmless].sum()))
    total = (total - per_word * sums["n_words"]).to_numpy()
    order = np.argsort(total, kind="stable")
    total, label = total[order], sums["toxic"].to_numpy()[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    edges = np.concatenate([[total[0] - 1], total, [total[-1] + 1]])
    apart = np.flatnonzero(edges[1:] > edges[:-1])  # a threshold can't part equal sums
    least = errors[apart].min()
    best = apart[errors[apart] == least]
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return Lexicon(weights, per_word=per_word, threshold=max(0.5, float(edges[widest] + edges[widest + 1]) / 2))


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, score`` for every row; a null text is empty. Other columns are ignored."""
    kind = dict(docs.dtypes)[id_col]

    def make():
        judge = lexicon.scorer()

        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            found = [(raw.count(b" ") + raw.count(b"\n") + 2, judge(raw.decode())) for raw in texts(batch)]
            yield {"id": batch.column("id"), "n_words": [n for n, _ in found], "score": [s for _, s in found]}

        return run

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return per_batch(rows, make, f"id {kind}, n_words bigint, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = lexicon.scorer()
        for batch in batches:
            yield batch.filter(pa.array([judge(t.as_py() or "") < limit for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Text probabilities by a log-bilinear neural language model.

Every word belongs to a unit: the most frequent words are units of their own, the others
share one by their last letters. The vectors of the units before a word predict the next
unit through one matrix per distance, and a softmax over all units normalises the
prediction. Within the unit a binary tree leads to the word: each fork has a vector of its
own that tells from the words before which side comes next. The most frequent words also
have a vector of their own for what follows them.

Only ``WORDS`` words have vectors, so the model that goes to all tasks has a bound. All other
words, however many the corpus holds, share a leaf of their unit's tree. What tells them
apart is counted: how often each occurs, and how often in each of 16 kinds of context, which
are the sides of four planes through what the words before predict. These counts stay in a
table and meet the texts in a join. The probabilities of all words of the vocabulary and of
one unseen word add up to 1.

The units' vectors are trained in numpy with noise-contrastive estimation. The objective needs
the words only through the counts of unit pairs, which Spark gathers from all training
texts, so training sees every text and takes the same time for any corpus. The vectors of
words and forks follow in one damped Newton step from sums over their places in all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linework.llm.common import arrow_schema, per_batch, record_batch, stored, texts

#: Ends every text; no word holds a space.
END = b" "
#: Most words that have vectors; the others meet their counts in a join.
WORDS = 65_536
#: Kinds of context by which the other words are counted, and the weight of their overall share against that in one kind.
PLANES, KINDS, OVERALL = 4, 16, 2.0
UNITS, OWN_UNITS, DISTANCES, DIMENSIONS = 128, 48, 4, 24
LETTERS = 3
TOKENS_AT_ONCE = 16_384
#: Different words and kinds that a task counts before it passes them on.
OTHERS_HELD = 300_000
#: Made-up tokens without evidence that hold back the vectors of rare words and forks.
PRIOR = 200
#: Parts of the Newton step taken, as it overshoots where the words before tell much the same.
FORK_STEP, CONTEXT_STEP = 0.5, 0.15


@dataclass(frozen=True)
class Tree:
    """Ways from the units to their leaves: the frequent words, then one leaf per unit for its other words."""

    starts: np.ndarray  #: where each leaf's way begins in ``steps``
    steps: np.ndarray  #: twice the fork's number, plus one on its right side
    forks: np.ndarray  #: fork x dimension
    bias: np.ndarray

    def log_probabilities(self, before: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Natural logarithm of each leaf's probability within its unit after ``before``."""
        out = np.empty(len(leaves))
        for at in range(0, len(leaves), TOKENS_AT_ONCE):
            now = leaves[at : at + TOKENS_AT_ONCE]
            lengths = self.starts[now + 1] - self.starts[now]
            token = np.repeat(np.arange(len(now)), lengths)
            steps = self.steps[np.arange(len(token)) + np.repeat(self.starts[now] - np.cumsum(lengths) + lengths, lengths)]
            energy = np.einsum("ij,ij->i", self.forks[steps >> 1], before[at + token]) + self.bias[steps >> 1]
            away = np.clip(np.where(steps & 1, -energy, energy), -60, 60)
            out[at : at + len(now)] = -np.bincount(token, np.log(1 + np.exp(away)), len(now))
        return out


@dataclass(frozen=True)
class Model:
    """Vectors and counts that the scoring tasks need."""

    tokens: int  #: training tokens
    types: int  #: distinct ones
    frequent: dict[bytes, int]  #: a word's place in ``counts`` and ``units``
    counts: np.ndarray
    units: np.ndarray
    endings: dict[bytes, int]  #: units of the other words by their last letters
    unit_counts: np.ndarray
    context: np.ndarray  #: distance x unit x dimension
    predicted: np.ndarray  #: unit x dimension
    own_context: np.ndarray | None = None  #: leaf x dimension, added to its unit's context at distance 1
    tree: Tree | None = None
    leaf_counts: np.ndarray | None = None
    planes: np.ndarray | None = None  #: dimension x plane; the last row holds their distances from zero
    rest: np.ndarray | None = None  #: unit x kind: tokens of the words without vectors

    def kinds(self, before: np.ndarray) -> np.ndarray:
        """The kind of context of each place."""
        return (before @ self.planes[:-1] > self.planes[-1]) @ (1 << np.arange(PLANES))

    def before(self, units: np.ndarray) -> np.ndarray:
        """What the units before each place tell of it; texts start after an end."""
        padded = np.concatenate([np.zeros(DISTANCES, units.dtype), units])
        return sum(self.context[d][padded[DISTANCES - 1 - d :][: len(units)]] for d in range(DISTANCES))

    def leaves(self, places: np.ndarray, units: np.ndarray) -> np.ndarray:
        return np.where(places >= 0, places, len(self.counts) + units)

    def log_probabilities(self, units: np.ndarray, leaves: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of each leaf's probability after the words before it; uses up ``before`` if it is given."""
        before = self.before(units) if before is None else before
        within = self.tree.log_probabilities(before, leaves)
        before[1:] += self.own_context[leaves[:-1]]
        return within + self.unit_log_probabilities(units, before)

    def unit_log_probabilities(self, units: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of each unit's probability after ``before``, by default what the units before it tell."""
        before = self.before(units) if before is None else before
        bias = np.log(np.maximum(self.unit_counts, 0.5) / max(1, self.unit_counts.sum())).astype(np.float32)
        out = np.empty(len(units), np.float32)
        for at in range(0, len(units), TOKENS_AT_ONCE):
            now = units[at : at + TOKENS_AT_ONCE]
            energy = before[at : at + len(now)] @ self.predicted.T
            energy += bias
            if np.abs(energy).max() > 60:  # beyond what single precision can raise to a power and add up
                energy -= energy.max(axis=1, keepdims=True)
            real = energy[np.arange(len(now)), now]
            out[at : at + len(now)] = real - np.log(np.exp(energy, out=energy) @ np.ones(UNITS, np.float32))
        return out


def train_vectors(pairs: np.ndarray, context_weight: float = 0.7, noise: int = 8, steps: int = 400, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Context and prediction vectors from counts of unit pairs (distance x earlier x later unit).

    Each step follows the gradient of the noise-contrastive objective over all pairs, with
    ``noise`` expected noise words, drawn by frequency, for each real one.
    ``context_weight`` damps each distance's share, as the words before tell much the same.
    """
    rng = np.random.default_rng(seed)
    distances, units, _ = pairs.shape
    vectors = [rng.normal(0, 0.1, (distances, units, DIMENSIONS)), rng.normal(0, 0.1, (units, DIMENSIONS))]
    real = pairs / max(1, pairs[0].sum())
    later = real[0].sum(axis=0)
    drawn = noise * real.sum(axis=2, keepdims=True) * later
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in vectors]
    for step in range(1, steps + 1):
        context, predicted = vectors
        # A word's energy over its frequency, less the logarithm of the number of noise words.
        is_real = 1 / (1 + np.exp(np.log(noise) - np.clip(context @ predicted.T, -20, 20)))
        slope = real * (1 - is_real) - drawn * is_real
        slopes = [slope @ predicted - 1e-7 * context, np.einsum("dhu,dhk->uk", slope, context) - 1e-7 * predicted]
        for vector, gradient, (first, second) in zip(vectors, slopes, moments, strict=True):
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            vector += 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-10)
    return (context_weight * vectors[0]).astype(np.float32), vectors[1].astype(np.float32)


def axes(moments: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances along the main axes of a distribution, and the axes as columns."""
    variance, turned = np.linalg.eigh(moments - np.outer(mean, mean))
    return np.maximum(variance, 1e-6 * max(variance.max(), 1e-6)), turned


def grow_tree(n: np.ndarray, units: np.ndarray, sums: np.ndarray, moments: np.ndarray) -> Tree:
    """Split the leaves of each unit in halves of like context until each is alone.

    ``sums`` adds up what came before each leaf's ``n`` tokens; ``moments`` are the mean
    products of its components over all tokens.
    """
    variance, turned = axes(moments, sums.sum(axis=0) / max(1, n.sum()))
    leaf = np.flatnonzero(n > 0)
    leaf = leaf[np.argsort(units[leaf], kind="stable")]
    group, sums = units[leaf], sums @ turned
    ways, forks, biases, made = [], [np.zeros((0, len(variance)))], [np.zeros(0)], 0
    while len(leaf):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(first, append=len(group))
        many = np.repeat(sizes > 1, sizes)
        leaf, sizes = leaf[many], sizes[sizes > 1]
        if not len(leaf):
            break
        first, group = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        count, total = n[leaf].astype(float), sums[leaf]
        all_n, all_sum = np.add.reduceat(count, first), np.add.reduceat(total, first)
        spread = np.add.reduceat(total**2 / count[:, None], first) - all_sum**2 / all_n[:, None]
        axis = np.argmax(spread / variance, axis=1)
        order = np.lexsort((total[np.arange(len(leaf)), axis[group]] / count, group))
        leaf, count, total = leaf[order], count[order], total[order]
        middle = np.cumsum(count) - count / 2 - np.repeat(np.cumsum(all_n) - all_n, sizes)
        right = middle >= all_n[group] / 2  # never the first of a group, always its last
        share = np.add.reduceat(count * right, first) / all_n
        slope = np.add.reduceat(total * right[:, None], first) - share[:, None] * all_sum
        fork = FORK_STEP * slope / ((all_n * share * (1 - share) + PRIOR)[:, None] * variance)
        forks.append(fork @ turned.T)
        biases.append(np.log(share / (1 - share)) - (fork * all_sum).sum(axis=1) / all_n)
        ways.append((leaf, 2 * (made + group) + right))
        made += len(sizes)
        group = 2 * group + right
    leaves = np.concatenate([np.zeros(0, np.int64), *(w[0] for w in ways)])
    steps = np.concatenate([np.zeros(0, np.int64), *(w[1] for w in ways)])
    starts = np.concatenate([[0], np.cumsum(np.bincount(leaves, minlength=len(n)))])
    return Tree(starts, steps[np.argsort(leaves, kind="stable")].astype(np.int32), np.concatenate(forks).astype(np.float32), np.concatenate(biases).astype(np.float32))


def planes_of(context: np.ndarray, unit_counts: np.ndarray) -> np.ndarray:
    """Planes across the widest axes of what the last word predicts, through the mean of all contexts."""
    share = unit_counts / max(1, unit_counts.sum())
    mean = share @ context[0]
    _, turned = axes((context[0].T * share) @ context[0], mean)
    widest = turned[:, -PLANES:]
    return np.vstack([widest, (share @ context.sum(axis=0)) @ widest]).astype(np.float32)


def add_words(rows: DataFrame, model: Model) -> tuple[Model, DataFrame]:
    """``model`` with vectors for its words, and ``word, n, kinds`` for all others, from all texts in ``rows``."""
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(model)  # at most WORDS words
    size = len(model.counts) + UNITS
    schema = "part int, leaves binary, sums binary, word binary, unit int, kind int, n bigint"
    target = arrow_schema(spark, schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        total = np.zeros((size + DIMENSIONS, 2 * DIMENSIONS), np.float32)  # the last rows hold the products
        others: Counter = Counter()
        marks = [bytes([kind]) for kind in range(KINDS)]

        def counted() -> Iterator[pa.RecordBatch]:
            names = [key[:-1] for key in others]
            none = [None] * len(names)
            yield record_batch({
                "part": none, "leaves": none, "sums": none, "word": names, "unit": [m.endings.get(w[-LETTERS:], UNITS - 1) for w in names],
                "kind": [key[-1] for key in others], "n": list(others.values()),
            }, target)
            others.clear()

        for words, owner in laid_out(batches):
            places, units = _units_of(words, m.frequent, m.units, m.endings)
            before, real = m.before(units), owner >= 0
            after = np.concatenate([m.predicted[units[1:]], np.zeros((1, DIMENSIONS), np.float32)])
            after[units == 0] = 0  # nothing follows an end
            leaves, near = m.leaves(places, units)[real], np.concatenate([before, after], axis=1)[real]
            order = np.argsort(leaves, kind="stable")
            first = np.flatnonzero(np.diff(leaves[order], prepend=-1))
            total[leaves[order][first]] += np.add.reduceat(near[order], first)
            total[size:, :DIMENSIONS] += near[:, :DIMENSIONS].T @ near[:, :DIMENSIONS]
            rare = np.flatnonzero(places < 0)
            others.update(words[i] + marks[kind] for i, kind in zip(rare.tolist(), m.kinds(before[rare]).tolist(), strict=True))
            if len(others) > OTHERS_HELD:
                yield from counted()
        yield from counted()
        seen = np.flatnonzero(total.any(axis=1))
        for part in np.unique(seen // 1024):
            some = seen[seen // 1024 == part]
            yield record_batch({"part": [part], "leaves": [some.tobytes()], "sums": [total[some].tobytes()], **dict.fromkeys(("word", "unit", "kind", "n"), [None])}, target)

    def together(tables: pa.Table) -> pa.Table:
        part = tables.column("part")[0].as_py()
        total = np.zeros((1024, 2 * DIMENSIONS))
        for leaves, sums in zip(tables.column("leaves"), tables.column("sums"), strict=True):
            total[np.frombuffer(leaves.as_py(), np.int64) - 1024 * part] += np.frombuffer(sums.as_py(), np.float32).reshape(-1, 2 * DIMENSIONS)
        return pa.table({"part": pa.array([part], pa.int32()), "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    gathered = stored(rows.mapInArrow(gather, schema), "word-contexts")
    total = np.zeros((-(-(size + DIMENSIONS) // 1024), 1024, 2 * DIMENSIONS), np.float32)
    sums = gathered.where("part IS NOT NULL").select("part", "leaves", "sums")
    for row in sums.groupBy("part").applyInArrow(together, "part int, sums binary").toLocalIterator():
        total[row["part"]] = np.frombuffer(row["sums"], np.float32).reshape(1024, -1)
    total = total.reshape(-1, 2 * DIMENSIONS)
    before, after = total[:size, :DIMENSIONS].astype(float), total[:size, DIMENSIONS:].astype(float)

    in_kind = [F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)) for kind in range(KINDS)]
    others = stored(gathered.where("word IS NOT NULL").groupBy("word", "unit").agg(F.sum("n").alias("n"), F.array(*in_kind).alias("kinds")), "other-words")
    rest = np.zeros((UNITS, KINDS))
    for row in others.groupBy("unit").agg(*[F.sum(F.col("kinds")[kind]) for kind in range(KINDS)]).collect():
        rest[row[0]] = row[1:]

    units = np.concatenate([model.units, np.arange(UNITS)])
    n = np.concatenate([model.counts, rest.sum(axis=1)])
    tree = grow_tree(n, units, before, total[size : size + DIMENSIONS, :DIMENSIONS] / max(1, n.sum()))

    share = model.unit_counts / max(1, model.unit_counts.sum())
    variance, turned = axes((model.predicted.T * share) @ model.predicted, share @ model.predicted)
    of_unit = np.zeros((UNITS, DIMENSIONS))
    np.add.at(of_unit, units, after)
    unlike = after - n[:, None] * (of_unit / np.maximum(model.unit_counts, 1)[:, None])[units]
    own = CONTEXT_STEP * (unlike @ turned / ((n + PRIOR)[:, None] * variance)) @ turned.T
    return replace(model, own_context=own.astype(np.float32), tree=tree, leaf_counts=n, rest=rest), others.drop("unit")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, ends included; words are the bytes between white space, A-Z in lower case."""

    def make():
        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            counts = Counter({END: batch.num_rows})
            for text in texts(batch):
                counts.update(text.lower().split())
            yield {"word": list(counts), "n": list(counts.values())}

        return run

    return per_batch(docs.select("text"), make, "word binary, n bigint").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of some texts in a row, and the number of each word's text in its batch.

    Ends between the texts, numbered -1, keep each from seeing the words of another. No
    group of texts goes over a batch; the last group of a batch may be empty.
    """
    for batch in batches:
        words, numbers, sizes = [], [], []
        for number, text in enumerate(texts(batch)):
            own = text.lower().split()
            words += own
            words += [END] * DISTANCES
            numbers += (number, -1)
            sizes += (len(own) + 1, DISTANCES - 1)
            if len(words) > 4 * TOKENS_AT_ONCE:
                yield words, np.repeat(numbers, sizes)
                words, numbers, sizes = [], [], []
        if words:
            yield words, np.repeat(numbers, sizes)


def _units_of(words: list[bytes], frequent: dict[bytes, int], units: np.ndarray, endings: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place among the frequent ones, or -1, and its unit."""
    places = np.fromiter(map(frequent.get, words, repeat(-1)), np.int64, len(words))
    found = units[places]
    rare = np.flatnonzero(places < 0)
    found[rare] = [endings.get(words[i][-LETTERS:], UNITS - 1) for i in rare.tolist()]
    return places, found


def most_frequent(counts: DataFrame, most: int) -> list[Row]:
    """The words with the highest counts, ``most`` at most, by falling count; words too close in count to part stay out together.

    The driver sees a histogram of the counts, with 16 bins for each doubling, and then only the chosen words.
    """
    bins = counts.groupBy(F.floor(16 * F.log2("n")).alias("bin")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("bin")).collect()
    held, least = 0, None
    for row in bins:
        held += row["words"]
        if held > most:
            break
        least = row["bin"]
    return [] if least is None else sorted(counts.where(F.floor(16 * F.log2("n")) >= least).collect(), key=lambda r: (-r["n"], r["word"]))


def learn(docs: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """A model of all texts in ``docs`` and the counts of the words without vectors. Null texts are empty."""
    spark = docs.sparkSession
    rows = docs.select(F.col(text_col).alias("text"))
    counts = stored(word_counts(rows), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = most_frequent(counts.where(F.col("word") != END), WORDS)
    words, n = [END, *(bytes(r["word"]) for r in top)], np.array([0, *(r["n"] for r in top)], np.int64)
    n[0] = (counts.where(F.col("word") == END).agg(F.sum("n")).first()[0]) or 0
    ending = F.substring("word", -LETTERS, LETTERS)
    common = counts.where(F.col("word") != END).groupBy(ending.alias("e")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "e").limit(UNITS - OWN_UNITS - 1).collect()
    endings = {bytes(r["e"]): OWN_UNITS + i for i, r in enumerate(common)}
    units = np.array([i if i < OWN_UNITS else endings.get(w[-LETTERS:], UNITS - 1) for i, w in enumerate(words)], np.int64)
    frequent = {w: i for i, w in enumerate(words)}
    sent = spark.sparkContext.broadcast((frequent, units, endings))  # at most WORDS words
    target = arrow_schema(spark, "pair bigint, n bigint")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DISTANCES * UNITS * UNITS, np.int64)
        for words, owner in laid_out(batches):
            _, found = _units_of(words, *sent.value)
            padded = np.concatenate([np.zeros(DISTANCES, np.int64), found])
            for d in range(DISTANCES):
                codes = (d * UNITS + padded[DISTANCES - 1 - d :][: len(found)]) * UNITS + found
                total += np.bincount(codes[owner >= 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield record_batch({"pair": seen, "n": total[seen]}, target)

    gathered = rows.mapInArrow(pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()  # a row per pair of units at most
    table = np.zeros(DISTANCES * UNITS * UNITS)
    table[gathered["pair"].to_numpy(np.int64)] = gathered["n"]
    table = table.reshape(DISTANCES, UNITS, UNITS)
    context, predicted = train_vectors(table)
    unit_counts = table[0].sum(axis=0)
    return add_words(rows, Model(tokens, types, frequent, n, units, endings, unit_counts, context, predicted, planes=planes_of(context, unit_counts)))


def score(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_tokens, n_known, base_score, score`` of whole texts, as decimal logarithms.

    ``base_score`` counts single words only, with one added to each count; ``score`` is the
    model's. Null texts are empty and have the end as their only token. Rows that repeat
    both id and text give one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)  # at most WORDS words
    unseen = -np.log10(model.tokens + model.types + 1)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def make():
        m = sent.value
        known = np.log1p(-1 / (m.tokens + m.types + 1)) / np.log(10)
        plus_one = np.log10(m.counts + 1.0)
        # What one token of a word adds to its share of the words without vectors: by its kind of context, and overall.
        kind_weight = np.where(m.rest > 0, 1 / (np.maximum(m.rest, 1) * (1 + OVERALL)), 0)
        weight = np.where(m.rest > 0, OVERALL / (1 + OVERALL), 1) / np.maximum(m.rest.sum(axis=1, keepdims=True), 1)

        def run(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            ids, hashes = np.asarray(batch.column("id").fill_null(0)), np.asarray(batch.column("text_hash"))
            for words, owner in laid_out(iter([batch])):
                places, units = _units_of(words, m.frequent, m.units, m.endings)
                before = m.before(units)
                usual = (places >= 0) & (m.counts[places] > 0) & (owner >= 0)
                rare = np.flatnonzero(~usual & (owner >= 0))
                in_kind = m.kinds(before[rare])
                each = m.log_probabilities(units, m.leaves(places, units), before) / np.log(10) + known
                first = int(owner[0])
                numbers = np.arange(first, int(owner.max()) + 1)
                of_text = lambda values: np.bincount(owner[usual] - first, values, len(numbers))
                text, kinds = np.concatenate([numbers, owner[rare]]), in_kind
                none = np.zeros(len(numbers))
                yield {
                    "id": pa.array(ids[text], mask=np.asarray(batch.column("id").is_null())[text]), "text_hash": hashes[text],
                    # A text's own row has a word that no text holds, so it meets no count.
                    "word": [*(b" " + x.tobytes() for x in hashes[numbers]), *(words[i] for i in rare.tolist())],
                    "tokens": np.concatenate([of_text(None), np.ones(len(rare))]).astype(np.int64),
                    "base": np.concatenate([of_text(plus_one[places[usual]]), np.zeros(len(rare))]),
                    "score": np.concatenate([of_text(each[usual]), each[rare]]),
                    "kind": np.concatenate([none, kinds]).astype(np.int32),
                    "kind_weight": np.concatenate([none, kind_weight[units[rare], kinds]]),
                    "weight": np.concatenate([none, weight[units[rare], kinds]]),
                    "rare": np.arange(len(text)) >= len(numbers),
                }

        return run

    found = per_batch(rows, make, "id bigint, text_hash bigint, word binary, tokens bigint, base double, score double, kind int, kind_weight double, weight double, rare boolean")
    joined = found.join(counts, "word", "left")
    seen = ~F.col("rare") | F.col("n").isNotNull()
    in_leaf = F.get("kinds", "kind") * F.col("kind_weight") + F.col("n") * F.col("weight")
    sums = joined.groupBy("id", "text_hash").agg(
        F.sum((~F.col("rare")).cast("int")).alias("rows"),
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.when(seen, F.col("tokens")).otherwise(0)).alias("n_known"),
        (F.sum(F.col("base") + F.log10(F.coalesce("n", F.lit(0)) + 1.0)) + F.sum("tokens") * F.lit(float(unseen))).alias("base_score"),
        F.sum(F.when(~F.col("rare"), F.col("score")).when(seen, F.col("score") + F.log10(in_leaf)).otherwise(F.lit(float(unseen)))).alias("score"),
    )
    whole = lambda c: (F.col(c) / F.col("rows")).cast("bigint").alias(c)
    return sums.select(F.col("id").alias(id_col), whole("n_tokens"), whole("n_known"), *((F.col(c) / F.col("rows")).alias(c) for c in ("base_score", "score")))

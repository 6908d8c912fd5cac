"""How the words of each source differ from the rest of its language.

Words are counted by chunks: what stands between white space. Every task counts the chunks
of its documents and keeps with each the ids of a few documents that hold it. All counts of
a chunk then meet in one place, where its text is split into terms once, however often it
occurs; its counts are joined to the terms and added up. No term reaches over white space,
so nothing is lost.

A term counts for a language if enough documents hold it. Two chunks of one document can
hold the same term, so numbers of documents can't be added. Instead, up to as many document
ids as the rule asks for travel with each chunk, and their union decides exactly.

Sources are compared on smoothed shares in integer arithmetic, so results are the same on
every cluster. All pairs of sources are compared in blocks of terms: a block is a matrix of
sources by terms, and gives one partial sum for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.common import arrow_schema, coded, pieces, record_batch, spread, stored

#: Bytes that belong to a chunk, and to a term: letters A to Z and everything beyond ASCII, in UTF-8.
CHUNK = np.array([c != 0x20 and not 0x09 <= c <= 0x0D for c in range(256)])
TERM = np.array([c > 0x7F or chr(c).isalpha() for c in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Bytes of text whose chunks are counted together, and rows whose counts are merged at once.
TEXT_BYTES = 1 << 25
ROWS = 60_000
#: Most cells of one block of the comparison (more only if a single term has more sources).
CELLS = 1 << 18
#: A word of a language: its counts by source, and some of the documents that hold it.
COUNTS = "lang string, word binary, sources array<string>, counts array<bigint>, docs array<bigint>"
SCALE = 1_000_000_000


def starts_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


class Counts:
    """Counts of numbered words by source, and the documents that hold them, merged by word.

    ``key`` numbers a word and its language, ``holder`` is such a number for each entry of ``doc``.
    """

    def __init__(self, key: np.ndarray, source: np.ndarray, n: np.ndarray, holder: np.ndarray, doc: np.ndarray, enough: int):
        order = np.lexsort((source, key))
        key, source, n = key[order], source[order], n[order]
        cells = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (source[1:] != source[:-1]))) if len(key) else starts_of(key)
        self.source, self.n = source[cells], np.add.reduceat(n, cells) if len(cells) else n
        rows = starts_of(key[cells])
        self.key, self.cells = key[cells][rows], np.append(rows, len(cells))
        order = np.lexsort((doc, holder))
        holder, doc = holder[order], doc[order]
        new = np.append(True, (holder[1:] != holder[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
        holder, doc = holder[new], doc[new]
        rows = starts_of(holder)
        place = np.arange(len(doc)) - np.repeat(rows, np.diff(np.append(rows, len(doc))))
        self.doc, holder = doc[place < enough], holder[place < enough]
        self.docs = np.append(starts_of(holder), len(holder))

    def batch(self, words: pa.Array, langs: pa.Array, sources: pa.Array, target: pa.Schema) -> pa.RecordBatch:
        listed = lambda bounds, values: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
        return record_batch({
            "lang": langs.take(pa.array(self.key % len(langs))), "word": words.take(pa.array(self.key // len(langs))),
            "sources": listed(self.cells, sources.take(pa.array(self.source))), "counts": listed(self.cells, pa.array(self.n)),
            "docs": listed(self.docs, pa.array(self.doc)),
        }, target) if len(self.key) else pa.RecordBatch.from_pylist([], target)


def count_chunks(docs: pa.RecordBatch, enough: int, target: pa.Schema) -> pa.RecordBatch:
    """The chunks of some documents: counted in each document, then added up by language and source."""
    owner, _, runs = pieces(docs["text"], CHUNK)
    chunk, chunks = coded(runs)
    held = owner * np.int64(max(len(chunks), 1)) + chunk
    del owner, runs, chunk
    held.sort()
    first = starts_of(held)
    owner, chunk, n = held[first] // max(len(chunks), 1), held[first] % max(len(chunks), 1), np.diff(np.append(first, len(held)))
    (lang, langs), (source, sources) = coded(docs["lang"]), coded(docs["source"])
    key = chunk * len(langs) + lang[owner]
    return Counts(key, source[owner], n, key, np.asarray(docs["doc"])[owner], enough).batch(chunks, langs, sources, target)


def merge(rows: pa.Table, enough: int, split: bool) -> tuple[Counts, pa.Array, pa.Array, pa.Array, int]:
    """Add up counts of equal words, after splitting each different chunk into its terms if ``split``.

    Also returns the words, languages and sources by number, and the key of the last row.
    """
    rows = rows.combine_chunks().to_batches()[0]
    (word, words), (lang, langs) = coded(rows["word"]), coded(rows["lang"])
    source, sources = coded(rows["sources"].flatten())
    sizes, holders = (np.asarray(rows[c].value_lengths()).astype(np.int64) for c in ("sources", "docs"))
    n, doc, times = np.asarray(rows["counts"].flatten()), np.asarray(rows["docs"].flatten()), np.ones(len(word), np.int64)
    if split:
        owner, _, runs = pieces(words, TERM)
        raw = LOWER[np.frombuffer(runs.buffers()[2], np.uint8)]
        term, words = coded(pa.Array.from_buffers(pa.binary(), len(runs), [None, runs.buffers()[1], pa.py_buffer(raw)]))
        # Row i holds a chunk of several terms: its counts are taken once for each of them.
        many = np.bincount(owner, minlength=int(word.max()) + 1)
        first = np.cumsum(many) - many
        taken = np.repeat(np.arange(len(word)), many[word])
        nth = np.arange(len(taken)) - np.repeat(np.cumsum(many[word]) - many[word], many[word])
        word = term[first[word[taken]] + nth]
        lang, times = lang[taken], np.ones(len(taken), np.int64)
        cell, entry = spread(sizes, taken), spread(holders, taken)
        source, n, doc, sizes, holders = source[cell], n[cell], doc[entry], sizes[taken], holders[taken]
    key = word * len(langs) + lang
    return Counts(np.repeat(key, sizes), source, n, np.repeat(key, holders), doc, enough), words, langs, sources, int(key[-1]) if len(key) else -1


def gathered(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[list[pa.RecordBatch]]:
    """Record batches in groups of at least ``least`` rows, the last one excepted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= least:
            yield held
            held = []
    if held:
        yield held


def term_counts(docs: DataFrame, enough: int = 10, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, n, lang_n, first``: counts of the terms that at least ``enough`` documents of a language hold.

    ``lang_n`` is the term's count in the whole language, ``first`` marks one row of each
    language and term. Terms are runs of letters A to Z, lower-cased, and of all characters
    beyond ASCII. Nulls in text, language and source count as empty strings. Rows with the
    same id are one document, as are those without one; each repeated row counts its words.
    """
    spark = docs.sparkSession
    target = arrow_schema(spark, COUNTS)
    kept = "lang string, source string, word binary, n bigint, lang_n bigint, first boolean"
    kept_target = arrow_schema(spark, kept)

    def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets, _ = batch["text"].buffers()
            bounds, start = np.frombuffer(offsets, np.int32)[batch["text"].offset :][: batch.num_rows + 1].astype(np.int64), 0
            while start < batch.num_rows:
                end = max(int(np.searchsorted(bounds, bounds[start] + TEXT_BYTES, "right")) - 1, start + 1)
                yield count_chunks(batch.slice(start, end - start), enough, target)
                start = end

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(batches, ROWS):
            counts, *names, _ = merge(pa.Table.from_batches(held), enough, split=True)
            yield counts.batch(*names, target)

    def keep_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for held in gathered(batches, ROWS):
            counts, *names, last = merge(pa.Table.from_batches(unfinished + held), enough, split=False)
            whole = counts.batch(*names, target)
            place = int(np.searchsorted(counts.key, last))  # rows come in order, so only the last term may go on
            unfinished = [whole.slice(place, 1)]
            yield from map(flat, (whole.slice(0, place), whole.slice(place + 1)))
        yield from map(flat, unfinished)

    def flat(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.filter(pa.array(np.asarray(rows["docs"].value_lengths()) >= enough))
        sizes, n = np.asarray(rows["sources"].value_lengths()), np.asarray(rows["counts"].flatten())
        starts = np.cumsum(sizes) - sizes
        each = np.repeat(np.arange(len(sizes)), sizes)
        first = np.zeros(len(n), bool)
        first[starts] = True
        return record_batch({
            "lang": rows["lang"].take(pa.array(each)), "source": rows["sources"].flatten(), "word": rows["word"].take(pa.array(each)),
            "n": n, "lang_n": np.add.reduceat(n, starts)[each] if len(n) else n, "first": first,
        }, kept_target)

    rows = docs.select(
        *groups_of(lang_col, source_col), F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63))).alias("doc"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    chunks = rows.mapInArrow(chunks_of, COUNTS).repartition("word").sortWithinPartitions("word")
    terms = chunks.mapInArrow(terms_of, COUNTS).repartition("lang", "word").sortWithinPartitions("lang", "word")
    return terms.mapInArrow(keep_common, kept).withColumn("word", F.col("word").cast("string")).withColumnRenamed("word", "term")


def groups_of(lang_col: str, source_col: str) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]


def share(n: Column, total: Column, types: Column) -> Column:
    """One plus the smoothed share of ``n`` in ``total``, in billionths, rounded down. Decimals keep the product exact."""
    whole = lambda c: c.cast("decimal(18,0)")
    return F.lit(1) + F.call_function("div", whole(F.lit(SCALE)) * whole(n + 2), whole(total + 2 * types))


def divergence(p: Column, q: Column) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit(docs: DataFrame, enough: int = 10, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and its telling terms.

    Part ``pair`` gives the divergence of a source from each other source of its language,
    summed over all terms that the language keeps; rank 1 is the most different. Part
    ``term`` gives the ``top`` terms that the source uses more than its language does.
    Every source that occurs takes part, also one without any term. Nulls and repeated rows
    count as in ``term_counts``; an empty table gives no rows.
    """
    counts = stored(term_counts(docs, enough, id_col, text_col, lang_col, source_col), "term-counts")
    sources = docs.select(*groups_of(lang_col, source_col)).distinct()
    totals = sources.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("types")), ["lang", "source"], "left").na.fill(0)
    languages = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("types").alias("types"), F.count(F.lit(1)).alias("sources"))
    # One row per language and source.
    totals = stored(totals.drop("types").join(languages, "lang"), "source-totals")

    shares = counts.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "types", "sources",
        share(F.col("n"), F.col("total"), F.col("types")).alias("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("types")).alias("q"),
    )
    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    pairs = source_divergence(totals, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def source_divergence(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for both directions of each pair of sources of a language."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("types") * F.col("sources") / CELLS)).cast("int")
    # Every block hears of every source of its language and the share of a term that the source lacks.
    absent = totals.where("sources > 1").select(
        "lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        F.when(F.col("types") > 0, share(F.lit(0), F.col("total"), F.col("types"))).otherwise(1).alias("p"),
    )
    cells = shares.where("sources > 1").select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "p")
    schema = "lang string, source string, item string, value bigint"
    target = arrow_schema(totals.sparkSession, schema)

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        own = np.array(block["term"].is_null())
        codes = block["source"].combine_chunks().dictionary_encode()
        names, source = codes.dictionary.to_pylist(), np.asarray(codes.indices)
        terms = block["term"].filter(pa.array(~own)).combine_chunks().dictionary_encode()
        p = np.asarray(block["p"])
        table = np.empty((len(names), len(terms.dictionary)), np.int64)
        table[source[own]] = p[own][:, None]
        table[source[~own], np.asarray(terms.indices)] = p[~own]
        out: dict[str, list] = {"source": [], "item": [], "value": []}
        for i in range(len(names) - 1):
            rest = table[i + 1 :]
            out["source"] += [names[i]] * len(rest)
            out["item"] += names[i + 1 :]
            out["value"] += ((rest - table[i]) ** 2 // (rest + table[i])).sum(axis=1).tolist()
        return pa.Table.from_batches([record_batch({"lang": [block["lang"][0].as_py()] * len(out["value"]), **out}, target)])

    sums = absent.unionByName(cells).groupBy("lang", "block").applyInArrow(compare, schema)
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return sums.select("lang", both.alias("pair"), "value").groupBy("lang", "pair").agg(F.sum("value").alias("value")).select("lang", "pair.source", "pair.item", "value")

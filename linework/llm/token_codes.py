"""Token ids in binary files with direct access to any token.

Documents are tokenized in ascending order of their id and stored as directly
addressable codes. Every token id is split into 8-bit chunks, the lowest first. Level 0
holds the first chunk of every token, level 1 the second chunk of those that have one,
and so on. A bitmap beside each level marks the tokens that continue on the next level,
and a rank directory holds the number of marks before every 512th bit, so a token's
place on the next level is found from a few bytes and no block is ever decoded.

On disk a token file is a Parquet folder with one row per *segment* (whole documents,
about 65,536 tokens), because Spark commits such folders as a whole and every storage
system that Spark knows can hold them:

* ``part, start, n_tokens``: the segment's place; ``start`` counts from the part's first token
* ``doc_ids, doc_ends``: the documents in it and the end of each, counted from the segment's first token
* ``levels, marks, ranks``: the codes

A second folder ``parts`` holds one row per part: the number of tokens before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.common import arrow_schema, per_batch, record_batch

SEGMENT_TOKENS = 1 << 16
RANK_BITS = 512
SEGMENTS = (
    "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "levels array<binary>, marks array<binary>, ranks array<binary>"
)


#: How byte-level tokenizers write a byte: visible signs of Latin-1 stand for themselves, the others for signs after U+0100.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
#: Stands before a piece that has no space before it. Texts that hold it are encoded whole.
BARE = "\x05"


class Pieces(dict):
    """Token ids of pieces of text as bytes, found by a byte-level BPE tokenizer when a piece is first looked up.

    A piece that is empty or has white space in it raises a KeyError.
    """

    #: Letters, signs, or letters with signs after them: the parts that such a tokenizer merges within.
    PARTS = re.compile(r"\x05?([^\W\d_]*)([^\w\s]*)")

    def __init__(self, tokenizer, older: dict[str, bytes]):
        super().__init__()
        self.tokenizer, self.older = tokenizer, older

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self._ids(piece)
        self[piece] = ids
        return ids

    def _ids(self, piece: str) -> bytes:
        bare = piece[:1] == BARE
        text = piece[1:] if bare else piece
        if len(text.split()) != 1 or text[0].isspace() or text[-1].isspace():
            raise KeyError(piece)
        parts = self.PARTS.fullmatch(piece)
        if not parts or parts[1] and not parts[1].isalpha():
            return np.array(self.tokenizer.encode(text if bare else " " + text, add_special_tokens=False).ids, np.uint32).tobytes()
        if parts[1] and parts[2]:
            return self[BARE * bare + parts[1]] + self[BARE + parts[2]]
        signs = text if text.isascii() and text.isprintable() else text.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(signs if bare else "Ġ" + signs)]).tobytes()


class Encoder:
    """Texts to token ids with a byte-level BPE tokenizer file of the ``tokenizers`` library.

    Such a tokenizer never merges across a line end or a single space between two visible
    characters. So the pieces between these places are encoded once and remembered.
    ``remembered`` bounds their number: when half of them are new, those that weren't used
    since the last time are forgotten. Texts with other spacing are encoded whole.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.pieces = self._renewed({})

    def _renewed(self, older: dict[str, bytes]) -> Pieces:
        pieces = Pieces(self.tokenizer, older)
        pieces["\n"] = self.whole("\n").tobytes()
        return pieces

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def ids(self, text: str) -> np.ndarray:
        """The ids that the tokenizer gives for ``text``."""
        if BARE in text:
            return self.whole(text)
        if len(self.pieces) > self.remembered // 2:
            self.pieces.older = {}  # let go of the oldest before the next ones are remembered
            self.pieces = self._renewed(self.pieces)
        try:
            return np.frombuffer(b"".join(map(self.pieces.__getitem__, (BARE + text.replace("\n", " \n " + BARE)).split(" "))), np.uint32)
        except KeyError:
            return self.whole(text)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, with what it remembers from earlier tasks."""
    return Encoder(path)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of token ids."""
    levels, marks, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append(rest.astype(np.uint8).tobytes())
        rest = rest >> 8
        goes_on = rest > 0
        bits = np.packbits(goes_on, bitorder="little")
        marks.append(bits.tobytes())
        ones = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_BITS), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
        ranks.append((np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes())
        rest = rest[goes_on]
        if not len(rest):
            return levels, marks, ranks


def unpack(levels: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All token ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level, mark in zip(reversed(levels), reversed(marks), strict=True):
        below, ids = ids, np.frombuffer(level, np.uint8).astype(np.uint32)
        if len(below):
            ids[np.unpackbits(np.frombuffer(mark, np.uint8), count=len(ids), bitorder="little").view(bool)] |= below << 8
    return ids


def token_at(levels: list[bytes], marks: list[bytes], ranks: list[bytes], i: int) -> int:
    """Token ``i`` of a segment, read without decoding any other token."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level[i] << (8 * depth)
        if not marks[depth][i >> 3] >> (i & 7) & 1:
            break
        block = i // RANK_BITS
        before = int.from_bytes(marks[depth][block * RANK_BITS // 8 : (i >> 3) + 1], "little") & ((1 << (i - block * RANK_BITS)) - 1)
        i = int.from_bytes(ranks[depth][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0) -> None:
    """Tokenize whole texts, end each document with ``end_id`` and write them by ascending id.

    A null text is empty, so its document holds the end id alone. Rows with equal ids stay
    separate documents, ordered by a hash of their text; a null id comes first. Other
    columns are ignored. An empty table gives a token file without segments.
    """
    spark = docs.sparkSession
    target = arrow_schema(spark, SEGMENTS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part = encoder(tokenizer).ids, TaskContext.get().partitionId()
        start, held, size, names = 0, [], 0, []

        def segment() -> pa.RecordBatch:
            levels, marks, ranks = pack(np.concatenate(held))
            ends = np.cumsum([len(x) for x in held])
            return record_batch({"part": [part], "start": [start], "n_tokens": [size], "doc_ids": [names], "doc_ends": [ends], "levels": [levels], "marks": [marks], "ranks": [ranks]}, target)

        end = np.array([end_id], np.uint32)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append(np.concatenate([encode_text(text.as_py() or ""), end]))
                names.append(name)
                size += len(held[-1])
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    start, held, size, names = start + size, [], 0, []
        if held:
            yield segment()

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "zstd").parquet(f"{path}/segments")
    sizes = _segments(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes.select("part", (F.sum("n").over(before) - F.col("n")).alias("before")).write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with their place in the whole file."""
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema("part int, before bigint").parquet(f"{path}/parts")
    # One row per part of the file: its size doesn't follow the number of documents or tokens.
    return _segments(spark, path).join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id, start, n_tokens, ids`` (little-endian 32-bit ids)."""
    return _decoded(spark, path, "ids binary", lambda raw: {"ids": raw})


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id, start, n_tokens, ids_crc32``."""
    return _decoded(spark, path, "ids_crc32 bigint", lambda raw: {"ids_crc32": crc32(raw)})


def _decoded(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    name = column.split()[0]

    def make():
        def decode(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("start", "doc_ids", "doc_ends", "levels", "marks")}
                ids = unpack(row["levels"], row["marks"]).astype("<u4")
                starts = [0, *row["doc_ends"][:-1]]
                yield {
                    "doc_id": row["doc_ids"],
                    "start": [row["start"] + a for a in starts],
                    "n_tokens": [b - a for a, b in zip(starts, row["doc_ends"], strict=True)],
                    name: [value(ids[a:b].tobytes())[name] for a, b in zip(starts, row["doc_ends"], strict=True)],
                }

        return decode

    rows = _placed(spark, path).select("start", "doc_ids", "doc_ends", "levels", "marks")
    return per_batch(rows, make, f"doc_id bigint, start bigint, n_tokens bigint, {column}")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame, col: str = "position") -> DataFrame:
    """``position, token`` for every wanted position of the whole file; positions outside it are left out.

    Each segment gets its wanted positions by a join on 65,536-token windows and reads only
    the bytes of those tokens.
    """
    width = F.lit(SEGMENT_TOKENS)
    segments = _placed(spark, path).where("n_tokens > 0").withColumn(
        "window", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("start") + F.col("n_tokens") - 1) / width)))
    )
    wanted = positions.select(F.col(col).cast("bigint").alias("position")).where("position >= 0").distinct()
    wanted = wanted.groupBy(F.floor(F.col("position") / width).alias("window")).agg(F.collect_list("position").alias("positions"))

    def make():
        def pick(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                at = [p for p in row["positions"] if row["start"] <= p < row["start"] + row["n_tokens"]]
                yield {"position": at, "token": [token_at(row["levels"], row["marks"], row["ranks"], p - row["start"]) for p in at]}

        return pick

    return per_batch(segments.join(wanted, "window").select("start", "n_tokens", "positions", "levels", "marks", "ranks"), make, "position bigint, token bigint")

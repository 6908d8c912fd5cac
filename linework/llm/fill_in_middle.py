"""Fill-in-the-middle training texts, cut between tokens.

A text is a row of units: a word with the white space before it, or the white space at the
end. Its middle is moved to the end and the parts are marked, so that a model learns to
write what belongs between two given parts. The cuts are drawn as ranks of units, and an
indexable skip list turns a rank into a place in the text. Every lane of the list carries
two widths for each of its nodes: how many units and how many code points it spans. From
the top lane down, nodes are passed as long as their units still fit into the rank, so
both cuts are exact whatever the texts' alphabet, and each costs a few steps a lane.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.common import per_batch

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def unit_widths(text: str) -> np.ndarray:
    """The code points of each unit of a text: white space and the word after it, or the white space at the end."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    space = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    return np.diff(np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(points)), prepend=0)


class SkipList:
    """Units in order, with express lanes whose nodes each span ``FAN`` nodes of the lane below."""

    FAN = 16

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(widths) > self.FAN:
            below = self.lanes[-1]
            starts = np.arange(0, len(widths), self.FAN)
            units, widths = (np.add.reduceat(lane, starts) for lane in below)
            self.lanes.append((units, widths))

    def place(self, rank: int) -> int:
        """The code points before unit ``rank``; for the number of units, the length of the text."""
        node = place = 0
        for units, points in reversed(self.lanes):
            node *= self.FAN
            while node < len(units) and units[node] <= rank:
                rank -= int(units[node])
                place += int(points[node])
                node += 1
        return place


def rearrange(text: str, draws: tuple[int, int, int, int], rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """``n, form, prefix_chars, middle_chars, output`` of one text.

    The first two draws give the cuts, the third whether the text is cut at all (``rate``
    in a hundred are), the fourth whether its suffix comes first (``suffix_first`` in a hundred).
    """
    widths = unit_widths(text)
    n = len(widths)
    if not n or draws[2] % 100 >= rate or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    units = SkipList(widths)
    start, end = (units.place(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``n`` counts the units, ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix, prefix, middle). The draws come from a hash of ``seed`` and the id, so
    reruns agree and rows with equal ids are cut alike; a null id is drawn like an empty
    one. A null text is empty. Empty texts and those that hold a mark stay plain, with null
    widths. Other columns are left out.
    """

    def make():
        def work(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            ids, rows = batch.column("doc_id"), []
            for doc, text in zip(batch.column("name").to_pylist(), batch.column("text"), strict=True):
                digest = hashlib.sha256(f"{seed}:{doc or ''}".encode()).digest()
                draws = tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
                rows.append(rearrange(text.as_py() or "", draws, rate, suffix_first))
            yield {"doc_id": ids, **dict(zip(("n", "form", "prefix_chars", "middle_chars", "output"), zip(*rows, strict=True), strict=True))} if rows else dict.fromkeys(("doc_id", "n", "form", "prefix_chars", "middle_chars", "output"), [])

        return work

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return per_batch(rows, make, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>")
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)

"""Passwords, access keys and other secrets in texts.

Three patterns find secrets by their looks: values assigned to a telling name, access keys
with a known beginning, and long hexadecimal strings. Other secrets are found by how badly a
tokenizer compresses them. A vocabulary learned from text spends one token on four or five
characters of what people write, but only on one or two of a random string. So every long
string of letters, digits and the signs of encoded data is tokenized, and few characters per
token give it away. Digests, UUIDs, numbers and addresses look random too but are no
secrets, and a single word in an unknown language compresses badly; these are left out first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.common import per_batch

#: How the vocabulary's authors split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
SHORTEST_VALUE = 6

#: Strings that may be random: no dots, so host names and file names fall apart.
DENSE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests of the usual lengths, UUIDs, dates with times, and plain or grouped numbers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9T+/_=-]+)"
)
ADDRESS = re.compile(r"(?:://|www\.)[^\x00-\x20\"'<>]+")
#: A string is tokenized in pieces of this length, as the time for one piece grows faster than its length.
PIECE = 400


@cache
def vocabulary(path: str):
    """The tokenizer of a ``.tiktoken`` rank file, loaded once for each Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def scanner(path: str, most_per_token: float) -> Callable[[str], list[tuple[int, int, int]]]:
    """A function that gives a text's spans as ``(start, place in KINDS, end)``, in order."""
    encode = vocabulary(path).encode_ordinary

    def is_random(found: str) -> bool:
        if KNOWN.fullmatch(found) or found.isalpha() and (found.islower() or found[1:].islower() or found.isupper()):
            return False
        return len(found) <= most_per_token * sum(len(encode(found[i : i + PIECE])) for i in range(0, len(found), PIECE))

    def scan(text: str) -> list[tuple[int, int, int]]:
        # The assigned value is measured after the match: a short one still uses up its text.
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        dense = [m for m in DENSE.finditer(text) if "@" not in (text[m.start() - 1 : m.start()], text[m.end() : m.end() + 1]) and is_random(m[0])]
        if dense:
            taken = sorted([(s, e) for s, _, e in spans] + [m.span() for m in ADDRESS.finditer(text)])
            spans += [(m.start(), 3, m.end()) for m in apart(dense, taken)]
        return sorted(spans)

    return scan


def apart(found: list[re.Match], taken: list[tuple[int, int]]) -> Iterator[re.Match]:
    """The matches that overlap none of the spans in ``taken``; both are in order of their start."""
    place = reach = 0
    for match in found:
        while place < len(taken) and taken[place][0] < match.end():
            reach = max(reach, taken[place][1])
            place += 1
        if reach <= match.start():
            yield match


def find_secrets(docs: DataFrame, ranks: str, most_per_token: float = 2.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` of every document; a span has its ``kind``, ``start`` and ``end``.

    Places count code points, ``end`` is the first one after the secret. Spans are listed by
    start, then in the order of ``KINDS``; those of different patterns may overlap, those of
    kind ``random`` overlap no other. ``ranks`` is a ``.tiktoken`` file that all executors
    can read; strings with at most ``most_per_token`` characters per token of it are random.
    A null text is empty, repeated rows stay, other columns are left out.
    """

    def make():
        scan = scanner(ranks, most_per_token)

        def work(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
            found = [scan(text.as_py() or "") for text in batch.column("text")]
            yield {"doc_id": batch.column("doc_id"), "spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]}

        return work

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return per_batch(rows, make, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")

"""Count the byte-pair tokens of texts without producing their identifiers.

A text is cut into pieces the way a byte-level tokenizer does, and each piece
starts as one symbol per byte.  A heap holds the adjacent pairs that have a
merge rule, lowest rank first; a linked list joins the symbols, so a merge
touches only its two neighbours.  Every merge removes one symbol: the number
of tokens is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import text_slices

# The split pattern that byte-level tokenizers of this kind share.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
MAX_REMEMBERED = 1_000_000
MAX_REMEMBERED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in ascending order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def count_after_merges(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair has a merge rule."""
    n = len(symbols)
    parts: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if j >= n or ranks.get((parts[i], parts[j])) != rank:
            continue  # one of the two symbols has been merged since
        parts[i], parts[j] = parts[i] + parts[j], None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((parts[i], parts[k]))) is not None:
                heapq.heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((parts[h], parts[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return n - merges


class PieceCounts(dict):
    """Token count per piece, computed on first sight; forgets all when full."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self.ranks = ranks
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))

    def __missing__(self, piece: str) -> int:
        n = count_after_merges(piece.encode().decode("latin-1").translate(self.symbols), self.ranks)
        if len(piece) <= MAX_REMEMBERED_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens by the merge rules and added tokens of a tokenizer file.

    Added tokens that occur in a text count as one token each and split it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.counts = PieceCounts({(a, b): rank for rank, (a, b) in enumerate(merges)})
        self.pieces = regex.compile(PIECES)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")

    def count(self, text: str) -> int:
        plain = self.added.split(text)
        tokens = len(plain) - 1
        for part in plain:
            tokens += sum(map(self.counts.__getitem__, self.pieces.findall(part)))
        return tokens


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    A null text counts as empty (0 tokens).  Rows are independent: repeated
    rows and null ids come back as they are.  ``tokenizer_path`` is a
    byte-level tokenizer file that every executor can open.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for rows, data, offsets in text_slices(batches, "text"):
            tokens = [counter.count(t) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(offsets[1:] - offsets[:-1]), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"],
            )

    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )

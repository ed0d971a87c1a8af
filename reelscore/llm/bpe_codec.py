"""Byte-pair encoding and decoding of texts, many pieces at a time.

A text is cut into pieces the way byte-level tokenizers do, and each distinct
piece is encoded once.  The new pieces of some megabytes of text lie side by
side as one symbol per byte.  An index maps each mergeable pair to all its
places.  The active ranks are applied in ascending order: a rank merges all
places of its pair at once, and the pairs that this breaks and makes move in
the index.  The work therefore grows with the merges, not with pieces times
rules.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import segment_sums, text_slices
from reelscore.llm.token_counts import PIECES, byte_symbols

GATHER_BYTES = 16 << 20  # text whose new pieces are encoded together
MAX_REMEMBERED = 1_000_000
MAX_REMEMBERED_BYTES = 32 << 20
GAP = -1  # stands between pieces and in place of merged symbols


class PairIndex:
    """The places of every mergeable pair among the symbols of many pieces."""

    def __init__(self, merges: Merges, symbols: np.ndarray):
        self.merges, self.symbols = merges, symbols
        self.after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.after[-1] = len(symbols) - 1  # the last symbol is a gap
        self.before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(np.arange(len(symbols) - 1, dtype=np.int32))

    def add(self, at: np.ndarray) -> None:
        """List the pairs that start at the given symbols, if a rule merges them."""
        ranks = self.merges.ranks_of(self.symbols[at], self.symbols[self.after[at]])
        known = ranks >= 0
        ranks, at = ranks[known], at[known]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        start = 0
        for rank, end in zip(ranks[np.append(0, cuts)].tolist(), [*cuts.tolist(), len(at)]):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.active, rank)
            self.places[rank].append(at[start:end])
            start = end

    def merge_all(self) -> None:
        """Apply the active ranks in ascending order until none is left."""
        symbols, after, before = self.symbols, self.after, self.before
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged = self.merges.rules[rank]
            at = np.unique(np.concatenate(self.places.pop(rank)))
            mate = after[at]
            current = (symbols[at] == left) & (symbols[mate] == right)
            at, mate = at[current], mate[current]
            if left == right and len(at) > 1:  # in a run of equal symbols, every second pair merges
                place = np.arange(len(at))
                first = np.append(True, at[1:] != mate[:-1])
                odd = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 1
                at, mate = at[~odd], mate[~odd]
            if not len(at):
                continue
            symbols[at], symbols[mate] = merged, GAP
            following = after[mate]
            after[at], before[following] = following, at
            self.add(np.concatenate([before[at], at]))


class Merges:
    """Merge rules of a byte-level tokenizer file, as arrays.

    Rules must stand in the order in which they were learned: a rule comes
    after those that make its two parts, so a merge never calls for an
    earlier rank.
    """

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        made = {}
        for rank, (a, b, merged) in enumerate(self.rules):
            if made.setdefault(merged, rank) != rank or max(made.get(a, -1), made.get(b, -1)) >= rank or a in (merged, b) and b == merged:
                raise ValueError(f"merge rule {rank} is not in the order of learning")
        self.size = max(vocabulary.values()) + 1
        keys = np.array([a * self.size + b for a, b, _ in self.rules], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, -1)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule that merges each pair, -1 where there is none."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -1
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, self._ranks[found], -1)


class PieceNumbers(dict):
    """Numbers distinct pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Codec:
    """Encodes and decodes texts by a byte-level tokenizer file.

    Strings of added tokens that occur in a text become those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.merges = Merges(spec)
        symbols = byte_symbols()
        self.byte_ids = np.array([spec["model"]["vocab"][s] for s in symbols], np.int32)
        self.pieces = regex.compile(PIECES)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        byte_of = {s: b for b, s in enumerate(symbols)}
        tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if t not in self.added}
        tokens |= {i: t.encode() for t, i in self.added.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 2)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_starts = np.cumsum([0, *map(len, table)])
        self._forget()

    def _forget(self) -> None:
        self.index = PieceNumbers()
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.remembered_bytes = 0

    def piece_numbers(self, text: str) -> list[int]:
        """The pieces of a text, as places in the list of distinct pieces."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return list(map(self.index.__getitem__, self.pieces.findall(text)))
        numbers = []
        for part in self.added_pattern.split(text):
            numbers += map(self.index.__getitem__, [part] if part in self.added else self.pieces.findall(part))
        return numbers

    def encode_new_pieces(self) -> None:
        """Encode all pieces seen for the first time since the last call."""
        new = list(islice(self.index, len(self.starts) - 1, None))
        if not new:
            return
        raw = [b"\0" if p in self.added else p.encode() for p in new]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        piece = np.repeat(np.arange(len(raw)), sizes)
        symbols = np.full(int(sizes.sum()) + len(raw), GAP, np.int32)
        symbols[np.arange(len(piece)) + piece] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        starts = np.cumsum(sizes + 1) - sizes - 1
        for i in [i for i, p in enumerate(new) if p in self.added]:
            symbols[starts[i]] = self.added[new[i]]
        PairIndex(self.merges, symbols).merge_all()
        kept = symbols != GAP
        counts = segment_sums(kept.astype(np.int64), np.append(starts, len(symbols)))
        self.ids = np.concatenate([self.ids, symbols[kept]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.remembered_bytes += int(sizes.sum())

    def ids_of(self, numbers: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of encoded pieces, and the offsets of the texts in them."""
        first, size = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[offsets]

    def forget_when_full(self) -> None:
        """Start anew once the remembered pieces take much memory."""
        if len(self.index) > MAX_REMEMBERED or self.remembered_bytes > MAX_REMEMBERED_BYTES:
            self._forget()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of token ids; unknown ids give nothing, broken characters U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self.token_starts) - 1), ids, len(self.token_starts) - 2)
        size = self.token_starts[ids + 1] - self.token_starts[ids]
        ends = np.append(0, np.cumsum(size))
        data = self.token_bytes[np.repeat(self.token_starts[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        places = ends[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(places, places[1:])]


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every whole text, without begin or end tokens.

    A null text counts as empty and has no ids.  Rows are independent:
    repeated rows and null document ids come back as they are, other columns
    are left out.  ``tokenizer_path`` is a byte-level tokenizer file that every
    executor can open.
    """

    def finish(codec: Codec, waiting: list) -> Iterator[pa.RecordBatch]:
        codec.encode_new_pieces()
        for doc_ids, numbers, offsets in waiting:
            ids, ends = codec.ids_of(np.frombuffer(numbers, np.int32), offsets)
            yield pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], names=["id", "ids"])
        codec.forget_when_full()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        waiting, size = [], 0
        for rows, data, _ in text_slices(batches, "text"):
            numbers, offsets = array("i"), [0]
            for text in rows.column(1):
                numbers.extend(codec.piece_numbers(text.as_py()))
                offsets.append(len(numbers))
            waiting.append((rows.column(0), numbers, np.array(offsets)))
            size += len(data)
            if size >= GATHER_BYTES:
                yield from finish(codec, waiting)
                waiting, size = [], 0
        yield from finish(codec, waiting)

    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {id_type}, ids array<int>").select(F.col("id").alias(id_col), "ids")


def decode_texts(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, text): the text that the token ids of every row stand for.

    Special tokens are spelled out.  Null ids count as an empty list.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = rows.column(1)
                offsets = ids.offsets.to_numpy()
                texts = codec.decode(ids.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0])
                yield pa.RecordBatch.from_arrays([rows.column(0), ids, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    known = F.filter(F.coalesce(encoded[ids_col], F.array().cast("array<int>")), lambda i: i.isNotNull())
    source = encoded.select(encoded[id_col].alias("id"), known.alias("ids"))
    id_type = source.schema["id"].dataType.simpleString()
    texts = source.mapInArrow(decode, f"id {id_type}, ids array<int>, text string")
    return texts.select(F.col("id").alias(id_col), F.col("ids").alias(ids_col), "text")

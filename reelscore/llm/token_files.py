"""Write the token ids of a corpus as word-aligned packed blocks, and read them.

Ids are packed with Simple-8b: each 64-bit word starts with a 4-bit selector
that says how many ids of which width share the other 60 bits.  Ids of over 60
bits take an escape of two words.  Every ``BLOCK_IDS`` ids a new word starts,
and the offsets of those words are stored, so blocks decode independently and
whole arrays at a time.

A stored row ("chunk") holds consecutive documents:

``shard, seq``        place in the global order
``doc_ids, lengths``  the documents and their numbers of ids
``words``             little-endian 64-bit words
``block_starts``      index of each block's first word
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.llm.batches import text_slices

# Bits per id for selectors 0 to 13; as many ids as fit share a word.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE_LOW, ESCAPE_HIGH = 14, 15  # the low 60 bits of a wide id, then its high bits
COUNTS = np.append(60 // WIDTHS, [1, 0])
PAYLOAD = np.uint64((1 << 60) - 1)
BLOCK_IDS = 1024
MAX_REMEMBERED = 1_000_000


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs most of the ids from there on.

    Blocks are rows, padded with narrow ids, so their last word may be partly
    empty.  The widest of the next n ids follows from that of fewer ids.
    """
    bits = np.frexp(ids.astype(np.float64))[1]
    width_class = np.searchsorted(WIDTHS, np.arange(66)).astype(np.uint8)
    widest = np.zeros((-(-len(ids) // BLOCK_IDS), BLOCK_IDS + COUNTS[0]), np.uint8)
    widest[np.arange(len(ids)) // BLOCK_IDS, np.arange(len(ids)) % BLOCK_IDS] = width_class[bits]
    selector, covered = np.full(widest.shape, ESCAPE_LOW, np.uint8), 1
    for s in range(len(WIDTHS) - 1, -1, -1):
        while covered < COUNTS[s]:
            ahead = min(covered, COUNTS[s] - covered)
            widest[:, :-ahead] = np.maximum(widest[:, :-ahead], widest[:, ahead:])
            covered += ahead
        selector[widest <= s] = s
    return selector[:, :BLOCK_IDS].reshape(-1)[: len(ids)].astype(np.int64)


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of non-negative ids, and the first word of each block."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    place = np.arange(n)
    block_end = np.minimum((place // BLOCK_IDS + 1) * BLOCK_IDS, n)
    selector = _selectors(ids)
    at = place[::BLOCK_IDS]
    firsts = []  # one word of every block at a time
    while len(at):
        firsts.append(at)
        ends, at = block_end[at], at + COUNTS[selector[at]]
        at = at[at < ends]
    first = np.sort(np.concatenate(firsts)) if firsts else place
    chosen = selector[first]
    slot = np.cumsum(np.where(chosen == ESCAPE_LOW, 2, 1))
    words = np.zeros(int(slot[-1]) if n else 0, np.uint64)
    slot -= np.where(chosen == ESCAPE_LOW, 2, 1)
    for s in np.unique(chosen):
        own = chosen == s
        start, out = first[own], slot[own]
        if s == ESCAPE_LOW:
            words[out] = np.uint64(s << 60) | (ids[start] & PAYLOAD)
            words[out + 1] = np.uint64(ESCAPE_HIGH << 60) | (ids[start] >> np.uint64(60))
            continue
        word = np.full(len(start), s << 60, np.uint64)
        for j in range(COUNTS[s]):
            inside = start + j < block_end[start]
            word[inside] |= ids[start[inside] + j] << np.uint64(j * WIDTHS[s])
        words[out] = word
    return words, slot[np.searchsorted(first, place[::BLOCK_IDS])]


def unpack_ids(words: np.ndarray, block_starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack_ids` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.append(block_starts[1:], len(words))
    if n:  # the last word of a block may have room for more ids than are left
        sizes = np.full(len(block_starts), BLOCK_IDS)
        sizes[-1] = n - BLOCK_IDS * (len(block_starts) - 1)
        last = ends - 1
        last = np.where(selector[last] == ESCAPE_HIGH, last - 1, last)
        counts[last] -= np.add.reduceat(counts, block_starts) - sizes
    ids = np.empty(n, np.uint64)
    to = np.cumsum(counts) - counts
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == ESCAPE_LOW:
            ids[to[own]] = (words[own] & PAYLOAD) | (words[own + 1] << np.uint64(60))
        elif s < ESCAPE_LOW:
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for j in range(COUNTS[s]):
                inside = own[counts[own] > j]
                ids[to[inside] + j] = (words[inside] >> np.uint64(j * WIDTHS[s])) & mask
    return ids


class WordIds:
    """Token ids of the pieces between white space, each encoded once.

    For tokenizers that drop white space and never join pieces across it, a
    text's ids are those of its pieces in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._reset()

    def _reset(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by ``end_id``, and ids per text."""
        if len(self.index) > MAX_REMEMBERED:
            self._reset()
        pieces = [t.split() for t in texts]
        new = list(set().union(*pieces) - self.index.keys())
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)]
        if not self.index:
            new, encoded = [b"\n", *new], [[end_id], *encoded]  # no piece holds a line break: it stands for the end
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        if new:
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
            self.ids = np.concatenate([self.ids, flat])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        for p in pieces:
            p.append(b"\n")
        per_text = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.fromiter(map(self.index.__getitem__, chain.from_iterable(pieces)), np.int64, int(per_text.sum()))
        first, size = self.starts[piece], self.starts[piece + 1] - self.starts[piece]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        per_text_ends = ends[np.cumsum(per_text) - 1]
        return ids, np.diff(np.append(0, per_text_ends))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write packed chunks by ascending id.

    A null text counts as empty: its only id is ``end_id``.  Null document ids
    come first; rows with equal ids are ordered by their text.  Documents are
    range-partitioned, so each task writes one run of the global order.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer_path)
        for seq, (rows, _, _) in enumerate(text_slices(batches, "text")):
            ids, lengths = encoder.encode(rows.column(1).cast(pa.binary()).to_pylist(), end_id)
            words, block_starts = pack_ids(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows.column(2)[0].as_py()], pa.int32()), pa.array([seq], pa.int64()),
                    pa.array([rows.column(0).to_pylist()], pa.list_(rows.column(0).type)),
                    pa.array([lengths]), pa.array([int(lengths.sum())], pa.int64()),
                    pa.array([words.astype("<u8").tobytes()], pa.binary()), pa.array([block_starts]),
                ],
                names=["shard", "seq", "doc_ids", "lengths", "n_ids", "words", "block_starts"],
            )

    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text").withColumn("shard", F.spark_partition_id())
    id_type = source.schema["id"].dataType.simpleString()
    ordered.mapInArrow(
        encode,
        f"shard int, seq bigint, doc_ids array<{id_type}>, lengths array<bigint>, n_ids bigint, "
        "words binary, block_starts array<bigint>",
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_name: str = "doc_id") -> DataFrame:
    """Decode packed chunks: one row per document with its place in the id stream.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per written file, so this running total is small at any scale.
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("seq")) - F.col("n_ids")
    starts = chunks.select("shard", "seq", inside.alias("chunk_start")).join(before, "shard")
    placed = chunks.join(starts, ["shard", "seq"]).select(
        "doc_ids", "lengths", "words", "block_starts", (F.col("shard_start") + F.col("chunk_start")).alias("start")
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "words", 1 << 20):
            for i in range(rows.num_rows):
                doc_ids, lengths, words, block_starts = (rows.column(c)[i] for c in range(4))
                sizes = lengths.values.to_numpy()
                ids = unpack_ids(np.frombuffer(words.as_py(), "<u8"), block_starts.values.to_numpy(), int(sizes.sum()))
                ids = ids.astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for n, e in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(ends - sizes + rows.column(4)[i].as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=[id_name, "start", "n_tokens", "ids_crc32"],
                )

    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(decode, f"`{id_name}` {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")

"""Exact deduplication of texts by Grace hashing.

Copies first meet inside each input partition, so a text that fills a third of
the corpus crosses the network once per partition and not once per row.  The
remaining rows are dealt out by the hash of their content.  A task keeps an
open-addressing table that compares complete contents; when the table is full,
rows with new contents go to spill files by the next bits of their hash, and
each file is then treated the same way, until everything has fitted.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import text_slices

TABLE_BYTES = 64 << 20
FAN_OUT_BITS = 4
IGNORED = r"[\x20\x09-\x0D]"


class Copies(NamedTuple):
    """Rows with the same content: the one to keep, and how many there are."""

    digest: bytes
    content: bytes
    n_chars: int
    keep_id: int | None
    size: int

    def joined(self, other: Copies) -> Copies:
        """Longest original text first, then smallest id; a null id comes last."""
        best = min(self, other, key=lambda c: (-c.n_chars, c.keep_id is None, c.keep_id or 0))
        return best._replace(size=self.size + other.size)


class ContentTable:
    """Open addressing with linear probing; equality is equality of contents."""

    def __init__(self, max_bytes: int):
        self.slots: list[Copies | None] = [None] * 1024
        self.used = self.bytes = 0
        self.max_bytes = max_bytes

    def _slot(self, row: Copies) -> int:
        mask = len(self.slots) - 1
        i = int.from_bytes(row.digest[-8:], "little") & mask
        while (held := self.slots[i]) is not None and held.content != row.content:
            i = (i + 1) & mask
        return i

    def add(self, row: Copies) -> bool:
        """Add a row; false if its content is new and the table is full."""
        i = self._slot(row)
        if (held := self.slots[i]) is not None:
            self.slots[i] = held.joined(row)
            return True
        if self.used and self.bytes + len(row.content) > self.max_bytes:
            return False
        self.slots[i] = row
        self.used += 1
        self.bytes += len(row.content) + 200
        if 2 * self.used > len(self.slots):
            held_rows = list(self)
            self.slots = [None] * (4 * len(self.slots))
            for r in held_rows:
                self.slots[self._slot(r)] = r
        return True

    def __iter__(self) -> Iterator[Copies]:
        return (r for r in self.slots if r is not None)


def _stored(file) -> Iterator[Copies]:
    file.seek(0)
    while True:
        try:
            yield Copies(*pickle.load(file))
        except EOFError:
            return


def grace_groups(rows: Iterable[Copies], max_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Copies]:
    """One record per distinct content, with memory bounded by ``max_bytes``.

    Spill files are unnamed temporary files of the task and vanish with it.
    """
    table = ContentTable(max_bytes)
    spilled: dict[int, object] = {}
    for row in rows:
        if not table.add(row):
            part = int.from_bytes(row.digest[:8], "big") >> (FAN_OUT_BITS * level) & ((1 << FAN_OUT_BITS) - 1)
            if part not in spilled:
                spilled[part] = tempfile.TemporaryFile()
            pickle.dump(tuple(row), spilled[part], protocol=pickle.HIGHEST_PROTOCOL)
    yield from table
    del table
    for file in spilled.values():
        with file:
            yield from grace_groups(_stored(file), max_bytes, (level + 1) % (64 // FAN_OUT_BITS))


_SCHEMA = "digest binary, content binary, n_chars bigint, keep_id {id}, size bigint"


def _records(groups: Iterable[Copies], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    pending: list[Copies] = []
    pending_bytes = 0
    for g in groups:
        pending.append(g)
        pending_bytes += len(g.content)
        if pending_bytes > 4 << 20 or len(pending) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*pending), schema)], schema=schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*pending), schema)], schema=schema)


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("n_chars", pa.int64()), ("keep_id", id_type), ("size", pa.int64())])


def _meet_in_partition(max_bytes: int):
    """Merge the copies within a partition; a full table is sent on and emptied."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(max_bytes)
        schema = None
        for rows, _, _ in text_slices(batches, "content"):
            schema = schema or _arrow_schema(rows.schema.field("keep_id").type)
            for row in map(Copies, *(rows.column(c).to_pylist() for c in Copies._fields)):
                if not table.add(row):
                    yield from _records(table, schema)
                    table = ContentTable(max_bytes)
                    table.add(row)
        if schema is not None:
            yield from _records(table, schema)

    return merge


def _grace(max_bytes: int):
    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema: list[pa.Schema] = []

        def rows() -> Iterator[Copies]:
            for batch, _, _ in text_slices(batches, "content"):
                if not schema:
                    schema.append(_arrow_schema(batch.schema.field("keep_id").type))
                yield from map(Copies, *(batch.column(c).to_pylist() for c in Copies._fields))

        groups = (g._replace(content=b"") for g in grace_groups(rows(), max_bytes) if g.size > 1)
        first = next(groups, None)
        if first is not None:
            yield from _records((g for gs in ([first], groups) for g in gs), schema[0])

    return group


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Group texts that are identical once white space (space, 0x09-0x0D) is deleted.

    Returns one row per input row: its id, ``keep_id`` (the row of its group
    with the most code points in the original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space.  A null text counts as empty, so all null, empty and blank texts
    form one group.  Repeated rows with the same id are all members of the
    group; each of them is ``kept`` if their id is.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    content = F.regexp_replace(text, IGNORED, "")
    source = docs.select(docs[id_col].alias("keep_id"), text.alias("text"), content.alias("content"))
    digest = F.unhex(F.sha2("content", 256))
    schema = _SCHEMA.format(id=source.schema["keep_id"].dataType.simpleString())
    groups = (
        source.select(
            digest.alias("digest"), F.col("content").cast("binary").alias("content"),
            F.length("text").cast("bigint").alias("n_chars"), "keep_id", F.lit(1).cast("bigint").alias("size"),
        )
        .mapInArrow(_meet_in_partition(table_bytes // 2), schema)
        .repartition("digest")
        .mapInArrow(_grace(table_bytes), schema)
        .select("digest", F.col("keep_id").alias("group_keep_id"), "size")
    )
    rows = source.select(F.col("keep_id").alias("id"), digest.alias("digest"))
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("group_keep_id"))
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

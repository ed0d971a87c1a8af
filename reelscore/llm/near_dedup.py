"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Texts with the same set of shingles form one class, which is compared once.
2. A class has ``HASHES`` MinHash values.  Classes that agree in a whole band
   of them are candidates.  The values also fold into an odd sketch: a bitmap
   in which each value flips one bit, so that the bits in which two sketches
   differ tell how many values differ.  Sketches far apart are dropped; what
   remains links the candidates into small clusters.
3. Within a cluster, links are confirmed on the full sets of shingles.

No step lists the pairs of a group: tasks report at most one link per class,
enough to connect what belongs together.  Groups too large for one task are
cut into blocks, and tasks compare two blocks each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import Words, mix64, text_slices
from reelscore.llm.components import connected_components
from reelscore.storage import new_work_dir, save_table

HASHES = 252
SKETCH_BITS = 1024
MISS = 1e-5  # highest chance that two classes at the threshold share no band
BLOCK_CLASSES = 4000
BLOCK_SHINGLES = 4_000_000
_SEEDS = mix64(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = (_SEEDS[:HASHES] | np.uint64(1)).astype(np.uint32), _SEEDS[HASHES:].astype(np.uint32)


def band_size(similarity: float) -> int:
    """The most values per band with which links at ``similarity`` are not missed."""
    return max((r for r in range(2, 20) if (1 - similarity**r) ** (HASHES // r) <= MISS), default=1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text."""
    words = Words(data, offsets)
    h = words.hashes()
    n = len(h)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs[: max(n - k, 0)] += h[k:] * np.uint64(2 * k + 0x9E3779B1)
    runs = mix64(runs)
    sets = []
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:  # too short for a run: the whole text is one
            places = np.arange(1, b - a + 1, dtype=np.uint64)
            sets.append(mix64(mix64(h[a:b] + places).sum(keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of a non-empty set."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    for i in range(0, len(x), 512):  # stays within the processor's cache
        h = x[i : i + 512] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, (h ^ (h >> np.uint32(15))).min(1), out=low)
    return low


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """Parity bitmap of (place, value) pairs as 64-bit words."""
    bits = mix64(values.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def sketch_limit(similarity: float) -> int:
    """Most differing bits that two sets at ``similarity`` show, with a margin of five deviations."""
    differing = HASHES * (1 - similarity) + 5 * math.sqrt(HASHES * similarity * (1 - similarity))
    share = (1 - (1 - 2 / SKETCH_BITS) ** (2 * min(differing, HASHES))) / 2
    return int(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)) / 2)


def _digest(shingles: np.ndarray) -> bytes:
    weights = mix64(shingles ^ np.uint64(0xA0761D6478BD642F))
    return shingles.sum(dtype=np.uint64).tobytes() + weights.sum(dtype=np.uint64).tobytes() + len(shingles).to_bytes(4, "little")


def _features(shingle: int, band: int):
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            sets = shingle_sets(data, offsets, shingle)
            digests, bands, sketches = [], [], []
            for s in sets:
                digests.append(_digest(s))
                if not len(s):
                    bands.append(None)
                    sketches.append(None)
                    continue
                low = min_hashes(s)
                groups = low[: HASHES // band * band].reshape(-1, band).astype(np.uint64)
                key = np.arange(len(groups), dtype=np.uint64)
                for column in groups.T:
                    key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(key.view(np.int64))
                sketches.append(odd_sketch(low).tobytes())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["id", "n_shingles", "digest", "bands", "sketch"],
            )

    return features


def _sets(shingle: int):
    """The sets of the texts that have the row's ``digest``: an id can have other texts too."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            found = shingle_sets(data, offsets, shingle)
            own = [i for i, (s, digest) in enumerate(zip(found, rows["digest"].to_pylist())) if _digest(s) == digest]
            rows = rows.select(["id", "component", "n", "sketch"]).take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([found[i].tobytes() for i in own], pa.binary())], names=[*rows.schema.names, "shingles"])

    return sets


def _find(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def _links(sketches: np.ndarray, blocks: np.ndarray, limit: int, linked: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """A link for each member that joins others, closest sketches first.

    With two blocks, pairs within one block are left to the task of that block.
    """
    parents = list(range(len(sketches)))
    two = len(np.unique(blocks)) > 1
    for i in range(1, len(sketches)):
        apart = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(1, dtype=np.int64)
        near = np.flatnonzero((apart <= limit) & (blocks[:i] != blocks[i]) if two else apart <= limit)
        for j in near[np.argsort(apart[near], kind="stable")].tolist():
            if _find(parents, i) != _find(parents, j) and linked(i, j):
                parents[_find(parents, i)] = _find(parents, j)
                yield i, j


def _linker(limit: int, percent: int | None):
    """Links within runs of rows with the same ``task``.

    Without ``percent`` close sketches are enough; with it, the sets decide.
    """

    def of_task(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        ids, blocks, sketches, shingles = zip(*rows)
        sets = [np.frombuffer(s, np.uint64) for s in shingles] if percent else []

        def confirmed(i: int, j: int) -> bool:
            if percent is None:
                return True
            a, b = sets[i], sets[j]
            if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                return False
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)

        flat = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(ids), -1)
        for i, j in _links(flat, np.array(blocks), limit, confirmed):
            yield ids[i], ids[j]

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []
        found: list[tuple[int, int]] = []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != task:
                    if len(held) > 1:
                        found.extend(of_task(held))
                    task, held = key, []
                held.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["a", "b"])
                found = []
        if len(held) > 1 and (found := list(of_task(held))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["a", "b"])

    return link


def _in_blocks(members: DataFrame, group: str, n_blocks: Column) -> DataFrame:
    """Give each pair of blocks of a group a ``task`` that gets the rows of both."""
    rows = members.withColumn("n_blocks", n_blocks).withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), "n_blocks").cast("int"))
    rows = rows.withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks").cast("int") - 1)))
    task = F.struct(F.col(group), F.least("block", "with_block").alias("i"), F.greatest("block", "with_block").alias("j"))
    return rows.withColumn("task", F.sha2(F.to_json(task), 256))


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Connect documents whose shingle sets have a similarity of at least ``percent``.

    Returns one row per input row: its id, ``n_shingles``, ``component_id``
    (the smallest id it can reach over links, itself included) and ``kept``
    (whether it is that id).  Words fold A-Z and are separated by space and
    0x09-0x0D.  A text with fewer words than a shingle has its whole sequence
    as its only shingle.  Null texts and texts without words link with
    nothing.  Ids must be integers; rows that share an id share their links,
    and rows without an id stand alone.
    """
    spark = docs.sparkSession
    similarity = percent / 100
    limit = sketch_limit(similarity)
    texts = docs.select(docs[id_col].cast("bigint").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    features = save_table(
        texts.mapInArrow(_features(shingle, band_size(similarity)), "id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"),
        new_work_dir(spark, "near-features"),
    )
    # One row per distinct set, numbered by its digest; the text is that of its smallest id.
    filled = features.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = save_table(filled.groupBy("digest").agg(F.min("id").alias("first_id")), new_work_dir(spark, "near-classes"))
    classes = filled.join(firsts.select(F.col("first_id").alias("id"), "digest"), ["id", "digest"]).dropDuplicates(["id", "digest"])
    classes = classes.select(_class().alias("id"), F.col("id").alias("first_id"), "digest", "n_shingles", "bands", "sketch")
    classes = save_table(classes, new_work_dir(spark, "near-classes"))

    # Buckets of several classes, linked by close sketches.
    placed = classes.select("id", F.explode_outer("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(shared, "bucket")
    tasks = _in_blocks(members, "bucket", F.ceil(F.col("n") / BLOCK_CLASSES)).select("task", "id", "block")
    tasks = tasks.join(classes.select("id", "sketch"), "id").select("task", "id", "block", "sketch", F.lit(None).cast("binary").alias("shingles"))
    close = tasks.repartition("task").sortWithinPartitions("task", "id").mapInArrow(_linker(limit, None), "a bigint, b bigint")
    clusters = save_table(connected_components(close), new_work_dir(spark, "near-clusters"))

    # Clusters, linked by their full sets.
    sizes = clusters.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node").groupBy("component").agg(F.sum("n_shingles").alias("n"))
    members = clusters.join(sizes, "component").withColumnRenamed("node", "id")
    members = members.join(classes.select("id", "first_id", "digest", "sketch"), "id")
    with_text = texts.withColumnRenamed("id", "first_id").join(members, "first_id").select("id", "component", "n", "sketch", "digest", "text").distinct()
    sets = with_text.mapInArrow(_sets(shingle), "id bigint, component bigint, n bigint, sketch binary, shingles binary")
    tasks = _in_blocks(sets, "component", F.ceil(F.col("n") / BLOCK_SHINGLES)).select("task", "id", "block", "sketch", "shingles")
    links = tasks.repartition("task").sortWithinPartitions("task", "id").mapInArrow(_linker(limit, percent), "a bigint, b bigint")
    # The texts of one id belong together.
    of_ids = filled.select("id", _class().alias("b"))
    several = of_ids.groupBy("id").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    links = links.unionAll(of_ids.join(several, "id").select("a", "b"))
    return _labelled(features, firsts, connected_components(links), id_col)


def _class() -> Column:
    return F.xxhash64("digest")


def _labelled(features: DataFrame, firsts: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    firsts = firsts.withColumn("node", _class())
    smallest = components.join(firsts, "node").groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    components = firsts.join(components.join(smallest, "component").select("node", "smallest_id"), "node", "left").select(
        "digest", F.coalesce("smallest_id", "first_id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        features.select("id", "n_shingles", "digest").join(components, "digest", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce(component, "id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )

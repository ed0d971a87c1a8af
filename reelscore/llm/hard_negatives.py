"""Hard negatives: rows of another label that score just below a true match.

Scores are inner products of integer vectors.  The rows are dealt out by label
and first coordinate into trees of bounded size; within a task an R-tree packs
them by sort-tile-recursive: sort by a coordinate, cut into slabs, go on with
the next coordinate inside each slab.  A box of minimum and maximum
coordinates bounds the inner products of all rows in it, coordinate by
coordinate.  Anchors search in groups: a queue holds boxes, the most promising
first, and a box is left out when, for every anchor of the group, it lies
outside the score windows or strictly below the last of the best found.

Every group of anchors meets every tree once, so cells of (tree, anchors) are
independent tasks of bounded size, and their best rows are merged by Spark.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table

TREE_ROWS = 100_000
ANCHOR_ROWS = 50_000
MIN_TREE_ROWS = 4096
LEAF_ROWS = 256
CHILDREN = 8
GROUP_ANCHORS = 64
MAX_COMPONENT = 1 << 23  # keeps sums of a thousand products within 64 bits
NEVER = np.iinfo(np.int64).max


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; short rows are filled up with zeros."""
    offsets = vectors.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _number_type(anchors: np.ndarray, rows: np.ndarray) -> type:
    """The fastest type in which every inner product, and every bound, is exact."""
    largest = int(np.abs(anchors).sum(1).max(initial=0)) * int(np.abs(rows).max(initial=0))
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def pack_leaves(vectors: np.ndarray, rows: np.ndarray, coordinates: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows into leaves of close vectors by sort-tile-recursive packing."""
    pages = -(-len(rows) // LEAF_ROWS)
    if pages <= 1 or not len(coordinates):
        yield from (rows[i : i + LEAF_ROWS] for i in range(0, len(rows), LEAF_ROWS))
        return
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    slabs = int(np.ceil(pages ** (1 / len(coordinates))))
    size = LEAF_ROWS * -(-pages // slabs)
    for i in range(0, len(rows), size):
        yield from pack_leaves(vectors, rows[i : i + size], coordinates[1:])


class RTree:
    """Boxes over packed leaves, level by level; each leaf holds one label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest_first = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if len(vectors) else np.arange(0)
        leaves = [leaf for label in np.unique(labels) for leaf in pack_leaves(vectors, np.flatnonzero(labels == label), widest_first)]
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.cumsum([0, *map(len, leaves)])
        first = self.starts[:-1]
        boxes = (
            np.minimum.reduceat(self.vectors, first), np.maximum.reduceat(self.vectors, first),
            self.labels[first], self.labels[first],
        )
        self.levels = [boxes]
        while len(boxes[0]) > CHILDREN:
            first = np.arange(0, len(boxes[0]), CHILDREN)
            boxes = tuple(f.reduceat(b, first) for f, b in zip((np.minimum, np.maximum, np.minimum, np.maximum), boxes))
            self.levels.append(boxes)

    def best(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int, same_label: bool
    ) -> Iterator[tuple[int, int, int, int]]:
        """For every anchor and score window, its ``k`` best rows of the same or of other labels.

        ``lows`` and ``highs`` hold one column per window.  Yields (place of
        the anchor, window, id, score); of equal scores, smaller ids are
        better.  A row with the anchor's id is never its match.
        """
        positive, negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
        kth = lows.copy()  # a row must score at least this to count
        found = [[[] for _ in range(lows.shape[1])] for _ in ids]
        queue: list[tuple] = []

        def fits(most: np.ndarray, least: np.ndarray) -> np.ndarray:
            return ((most[..., None] >= kth[:, None]) & (least[..., None] <= highs[:, None])).any(2)

        def push(level: int, nodes: slice) -> None:
            low, high, first_label, last_label = (b[nodes] for b in self.levels[level])
            most = positive @ high.T + negative @ low.T
            least = positive @ low.T + negative @ high.T
            own = labels[:, None]
            if same_label:
                labelled = (first_label <= own) & (own <= last_label)
            else:
                labelled = (first_label != own) | (last_label != own)
            for_anchor = labelled & fits(most, least)
            for i in np.flatnonzero(for_anchor.any(0)).tolist():
                own = for_anchor[:, i]
                heapq.heappush(queue, (-most[own, i].max(), level, nodes.start + i, own, most[:, i], least[:, i]))

        push(len(self.levels) - 1, slice(0, len(self.levels[-1][0])))
        while queue:
            _, level, node, own, most, least = heapq.heappop(queue)
            own = own & fits(most[:, None], least[:, None])[:, 0]
            if not own.any():
                continue
            if level:
                push(level - 1, slice(node * CHILDREN, min((node + 1) * CHILDREN, len(self.levels[level - 1][0]))))
                continue
            rows = slice(self.starts[node], self.starts[node + 1])
            own = np.flatnonzero(own)
            scores = vectors[own] @ self.vectors[rows].T
            near, at = np.nonzero(scores >= kth[own].min(1)[:, None])
            for a, score, row in zip(own[near].tolist(), scores[near, at].tolist(), self.ids[rows][at].tolist()):
                if row == ids[a]:
                    continue
                for w, best in enumerate(found[a]):
                    if kth[a, w] <= score <= highs[a, w]:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -row))
                        if len(best) == k:
                            kth[a, w] = best[0][0]
        for a, windows in enumerate(found):
            for w, best in enumerate(windows):
                yield from ((a, w, -row, int(score)) for score, row in best)


def _search(rows: DataFrame, anchors: DataFrame, trees: int, k: int, band: tuple[int, int] | None) -> DataFrame:
    """(anchor, target, id, score): up to ``k`` best rows of every tree per anchor and target.

    Without a band, the best rows of the anchor's own label.  With one, the
    rows of other labels that score within these percentages of a target.
    """

    def search(_, tree_rows: pa.Table, anchor_rows: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(tree_rows) and len(anchor_rows):
            columns = [t.column(c).combine_chunks() for t, names in (
                (tree_rows, ("id", "label", "vector")), (anchor_rows, ("anchor", "anchor_label", "anchor_vector"))
            ) for c in names]
            width = max(int(np.diff(c.offsets.to_numpy()).max()) for c in (columns[2], columns[5]))
            vectors, wanted = _matrix(columns[2], width), _matrix(columns[5], width)
            number = _number_type(wanted, vectors)
            tree = RTree(columns[0].to_numpy(), columns[1].to_numpy(), vectors.astype(number))
            ids, labels = columns[3].to_numpy(), columns[4].to_numpy()
            targets = anchor_rows.column("targets").to_pylist()
            by_label = np.argsort(labels, kind="stable")
            for start in range(0, len(ids), GROUP_ANCHORS):
                group = by_label[start : start + GROUP_ANCHORS]
                lows = np.full((len(group), max(len(targets[g]) for g in group)), NEVER)
                highs = -lows
                for i, g in enumerate(group):
                    for w, target in enumerate(targets[g]):
                        lows[i, w], highs[i, w] = (-NEVER, NEVER) if band is None else (-(-band[0] * target // 100), band[1] * target // 100)
                limit = NEVER if number is np.int64 else 1 << (24 if number is np.float32 else 53)
                lows, highs = (np.clip(x, -limit, limit).astype(number) for x in (lows, highs))
                for a, w, row, score in tree.best(ids[group], labels[group], wanted[group].astype(number), lows, highs, k, band is None):
                    out.append((ids[group[a]], targets[group[a]][w], row, score))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)], names=["anchor", "target", "id", "score"])

    parts = -(-anchors.count() // ANCHOR_ROWS)
    if not parts:
        return rows.sparkSession.createDataFrame([], "anchor bigint, target bigint, id bigint, score bigint")
    left = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
        F.col("id").alias("anchor"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"), "targets",
    )
    cells = left.groupBy("tree", "part").cogroup(right.groupBy("tree", "part"))
    return cells.applyInArrow(search, "anchor bigint, target bigint, id bigint, score bigint")


def _first(found: DataFrame, keys: list[str], k: int, rank: str) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn(rank, F.row_number().over(best_first)).where(F.col(rank) <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows of other labels that score almost as high as a true match.

    An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the result holds the best ``negatives`` rows of other
    labels whose score lies within ``band`` percent of the positive's score:
    (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Scores are integer inner products; ties go by id.

    ``vectors`` holds integer ids, labels and components.  Rows with a null
    id, label or vector, or with a null component take no part.  Of rows that
    share an id, the one with the smallest label, then vector, counts.
    Components are held within +-2^23, and short vectors count as filled up
    with zeros.  ``is_anchor`` picks the anchors by the columns of ``vectors``.
    """
    spark = vectors.sparkSession
    trees = max(-(-vectors.count() // TREE_ROWS), min(-(-vectors.count() // MIN_TREE_ROWS), spark.sparkContext.defaultParallelism), 1)
    bounded = F.transform(F.col(vector_col), lambda x: F.greatest(F.least(x, F.lit(MAX_COMPONENT)), F.lit(-MAX_COMPONENT)).cast("int"))
    known = vectors.where(
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    ).groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("bigint").alias("label"), bounded.alias("vector"), is_anchor.alias("is_anchor"))).alias("row")
    ).select("id", "row.*")
    ranges = known.repartitionByRange(trees, "label", F.get("vector", F.lit(0)), "id").withColumn("range", F.spark_partition_id())
    rows = save_table(ranges, new_work_dir(spark, "vector-trees"))
    anchors = rows.where("is_anchor").select("id", "label", "vector")
    # The session may cut more ranges than asked for; neighbouring ones then share a tree.
    per_tree = max(-(-((rows.agg(F.max("range")).first()[0] or 0) + 1) // trees), 1)
    rows = rows.select(F.floor(F.col("range") / per_tree).cast("int").alias("tree"), "id", "label", "vector")

    same = _search(rows, anchors.withColumn("targets", F.array(F.lit(0).cast("bigint"))), trees, positives, None)
    matches = save_table(_first(same, ["anchor"], positives, "place"), new_work_dir(spark, "positives"))
    targets = matches.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("targets"))
    near = _first(_search(rows, anchors.join(targets, "id"), trees, negatives, band), ["anchor", "target"], negatives, "rank")
    positive = matches.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("target"))
    return positive.join(near, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("target").alias("positive_score"), F.col("score").alias("negative_score"),
    )

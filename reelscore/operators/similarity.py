"""Movies that share their fans.

Two movies are as similar as their fans overlap: the viewers who like both,
divided by those who like at least one.  The pairs of movies that some viewer
likes grow much faster than the ratings, so they are never stored or moved.
Movies are dealt into blocks instead.  For every two blocks one task gets the
fans of their movies, counts the common ones, and hands on only the best few
neighbours of each movie.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table

BLOCK_FANS = 8_000_000  # so many likes of a block's movies fit well into a task, twice
COUNTED_AT_ONCE = 4_000_000
NEIGHBOURS = "item_id bigint, similar_item_id bigint, common_fans bigint, similarity double"


class _Block:
    """The movies of a block with their fans, numbered, and the movies of each fan."""

    def __init__(self, lists: pa.Table, viewers: np.ndarray):
        movies = lists["item_id"].to_numpy()
        lengths = lists["fans"].combine_chunks().value_lengths().to_numpy()
        self.ids, of_list = np.unique(movies, return_inverse=True)
        movie = np.repeat(of_list, lengths)
        viewer = np.searchsorted(viewers, _fans(lists))
        self.fans = np.bincount(movie, minlength=len(self.ids))
        self.viewer = viewer[np.argsort(movie, kind="stable")]
        self.movie = movie[np.argsort(viewer, kind="stable")]
        self.liked = np.bincount(viewer, minlength=len(viewers))
        self.first = np.cumsum(self.liked) - self.liked


def _fans(lists: pa.Table) -> np.ndarray:
    return lists["fans"].combine_chunks().flatten().to_numpy()


def _common_fans(left: _Block, right: _Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(movies of ``left``, movies of ``right``, common fans), some movies of ``left`` at a time and in their order."""
    ends = np.cumsum(left.fans)
    work = np.concatenate([[0], np.cumsum(right.liked[left.viewer])])[ends]
    start, width = 0, len(right.ids)
    while start < len(left.ids):
        done = work[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(work, done + COUNTED_AT_ONCE, side="right")))
        viewer = left.viewer[ends[start] - left.fans[start]:ends[stop - 1]]
        n = right.liked[viewer]
        place = np.arange(n.sum()) + np.repeat(right.first[viewer] - (np.cumsum(n) - n), n)
        pair = np.repeat(np.repeat(np.arange(stop - start), left.fans[start:stop]), n) * width + right.movie[place]
        if (stop - start) * width <= 4 * len(pair):
            common = np.bincount(pair)
            pair = np.flatnonzero(common)
            common = common[pair]
        else:
            pair, common = np.unique(pair, return_counts=True)
        yield start + pair // width, pair % width, common
        start = stop


def _best(left: _Block, right: _Block, n: int, min_common: int) -> Iterator[pa.RecordBatch]:
    """For each movie of ``left``, its ``n`` most similar ones of ``right``."""
    for a, b, common in _common_fans(left, right):
        real = (common >= min_common) & (left.ids[a] != right.ids[b])
        a, b, common = a[real], b[real], common[real]
        similarity = common / (left.fans[a] + right.fans[b] - common)
        starts, kept = np.flatnonzero(np.diff(a, prepend=-1)), []
        for start, stop in zip(starts, [*starts[1:], len(a)]):
            of_movie = similarity[start:stop]
            near = np.arange(start, stop)
            if len(near) > n:
                near = near[of_movie >= np.partition(of_movie, -n)[-n]]
                near = near[np.lexsort((b[near], -common[near], -similarity[near]))[:n]]
            kept.append(near)
        if kept:
            k = np.concatenate(kept)
            columns = [left.ids[a[k]], right.ids[b[k]], common[k], similarity[k]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "similar_item_id", "common_fans", "similarity"])


def _neighbours(n: int, min_common: int) -> Callable[[pa.Table], pa.Table]:
    def of_blocks(lists: pa.Table) -> pa.Table:
        viewers = np.unique(_fans(lists))
        block = lists["block"].to_numpy()
        blocks = [_Block(lists.filter(pa.array(block == i)), viewers) for i in np.unique(block)]
        # A block meets itself where it comes alone, else the other one, from both sides.
        alone = lists["one"][0] == lists["other"][0]
        sides = [(blocks[0], blocks[0])] if alone else [(blocks[0], blocks[-1]), (blocks[-1], blocks[0])] if len(blocks) > 1 else []
        schema = pa.schema([("item_id", pa.int64()), ("similar_item_id", pa.int64()), ("common_fans", pa.int64()), ("similarity", pa.float64())])
        return pa.Table.from_batches([batch for left, right in sides for batch in _best(left, right, n, min_common)], schema)

    return of_blocks


def similar_by_fans(ratings: DataFrame, n: int = 10, min_common: int = 2, block_fans: int = BLOCK_FANS) -> DataFrame:
    """The ``n`` most similar movies of each movie, best first.

    A fan rated the movie 4 or higher; repeated ratings count once, ratings
    without viewer or movie not at all.  Pairs with fewer than ``min_common``
    common fans are left out.  Ties go to more common fans, then to the
    smaller id.  A block of movies has about ``block_fans`` fans at most.
    """
    spark = ratings.sparkSession
    likes = ratings.where("rating >= 4 AND user_id IS NOT NULL AND item_id IS NOT NULL").select("user_id", "item_id")
    # A movie with too few fans has no pair at all.
    fans = likes.groupBy("item_id").agg(F.sort_array(F.collect_set("user_id")).alias("fans")).where(F.size("fans") >= min_common)
    fans = save_table(fans, new_work_dir(spark, "movie_fans"))
    total = fans.agg(F.coalesce(F.sum(F.size("fans").cast("bigint")), F.lit(0))).first()[0]
    # Two blocks a task: enough blocks to fill them evenly, and to keep all cores busy.
    blocks = max(math.ceil(total / block_fans), math.ceil(math.sqrt(4 * spark.sparkContext.defaultParallelism)))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = fans.select("item_id", "fans", block.alias("block")).select("*", other.alias("_with")).select(
        F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("other"), "block", "item_id", "fans"
    )
    near = dealt.groupBy("one", "other").applyInArrow(_neighbours(n, min_common), NEIGHBOURS)
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("common_fans"), "similar_item_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("item_id", "rank", "similar_item_id", "common_fans", "similarity")

"""Mix documents of several sources towards target weights by fair queueing.

Each source is a queue of documents in a fixed random order.  A document's
virtual finish time is the number of words its source has sent up to and
including it, divided by the source's target.  Taking documents of all sources
by ascending finish time, until the total budget is spent, interleaves the
sources in proportion to their targets.  Sources with a target above their
size go round again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
SLOT_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, keys: Sequence[str], slot: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Running total of ``value`` per ``keys`` without one task for each key.

    ``slot`` must ascend with ``order`` and take few values.  Slots are summed
    first; a row's total is that of the earlier slots plus the running total
    within its own slot, so a key is spread over as many tasks as it has slots.
    ``<name>_slot`` and ``<name>_place`` number the rows of a key in order.
    """
    slot_name, place_name = f"{name}_slot", f"{name}_place"
    rows = rows.withColumn(slot_name, slot)
    group = [*keys, slot_name]
    slots = rows.groupBy(*group).agg(F.sum(value).alias("slot_sum"))
    before = F.sum("slot_sum").over(Window.partitionBy(*keys).orderBy(slot_name)) - F.col("slot_sum")
    slots = slots.select(*[F.col(c).alias(f"of_{c}") for c in group], before.alias("sum_before"))
    in_slot = Window.partitionBy(*group).orderBy(*order)
    inside = F.sum(value).over(in_slot.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("sum_inside", inside).withColumn(place_name, F.row_number().over(in_slot))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group])
    total = (F.col("sum_before") + F.col("sum_inside")).alias(name)
    return rows.join(slots, same).select(*[c for c in rows.columns if c != "sum_inside"], total)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: (source, source_size, weight, target).

    ``sizes`` has ``source`` and ``source_size``.  Weights go to the sources by
    code point, null last, and repeat.  The budget is the sum of all sizes; a
    source gets at most ``max_passes`` times its size, and what it cannot use
    goes to the others by weight.  All sources below their limit get the same
    words per weight: the highest of the levels that result when the sources
    are taken out one by one, lowest limit per weight first.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    taken_out = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shared_by = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_passes))
        .withColumn("level", (F.sum("source_size").over(everything) - taken_out) / shared_by)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_col``, ``source``, ``size`` (words;
    null text: 0), ``source_size``, ``target`` of its source, ``copies`` (0 to
    ``max_passes``), ``taken`` (``copies`` x ``size``) and ``finish_time`` of its first copy,
    which orders the mix.  Null sources form one source.  Documents without
    words take no budget; they go along with the copies taken at their place.
    The order within a source is a hash of id and size, so reruns agree;
    repeated rows are neighbours in it and each counts on its own.
    """
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), size.alias("size"))
    rows = rows.withColumn("shuffle", F.xxhash64("id", "size", F.lit(seed)))
    # Texts are read once; everything below works on the stored sizes.
    rows = save_table(rows, new_work_dir(docs.sparkSession, "mix-sizes"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    sent = running_total(rows, ["source"], F.shiftright("shuffle", 64 - SLOT_BITS), ["shuffle", "id"], "size", "sent")
    t = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    queued = sent.join(t, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    # The same place in a later pass has the words of whole passes before it.
    finish = F.try_divide(F.col("sent") + F.col("pass") * F.col("source_size"), "target")
    copies = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
    copies = copies.withColumn("finish_time", F.coalesce(finish, F.lit(0.0)))
    # The targets add up to the budget, so it is spent close to time 1; slots widen after it.
    slot = F.floor(F.log2(F.col("finish_time") + 1) * (1 << SLOT_BITS))
    spent = running_total(copies, [], slot, ["finish_time", "source", "shuffle", "id"], "size", "spent")
    budget = rows.agg(F.sum("size").alias("budget"))
    return (
        spent.join(F.broadcast(budget))
        .groupBy("id", "source", "size", "source_size", "target", "sent_slot", "sent_place")
        .agg(F.count_if(F.col("spent") <= F.col("budget")).alias("copies"), F.min("finish_time").alias("finish_time"))
        .select(
            F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"), "finish_time",
        )
    )

"""Text quality as the perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, of
order ``ORDER``.  Its counts come from all trusted texts.  Counts, discounts
and probabilities are tables that Spark shards by n-gram, and texts look their
n-grams up by joins, so the model may outgrow any one machine.

An n-gram is two 64-bit numbers, ``high`` and ``low``: 21 bits a character,
the last three characters in ``low``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import code_points, segment_sums, text_slices
from reelscore.storage import new_work_dir, save_table

ORDER = 6
CHARACTER_BITS = 21
HELD_GRAMS = 2_000_000  # distinct n-grams a task gathers before it passes them on
CHUNK_BYTES = 32 << 20  # text that looks its n-grams up together
QUANTILE = 0.98
_START = "\n" * (ORDER - 1)
_GRAM = ["high", "low"]


def _grams(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``high`` and ``low`` of the n-grams of each text, and the texts' offsets in them."""
    c, bits = points.astype(np.uint64), np.uint64(CHARACTER_BITS)
    three = (((c[:-2] << bits) | c[1:-1]) << bits) | c[2:]
    sizes = np.diff(offsets) - ORDER + 1
    ends = np.append(0, np.cumsum(sizes))
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], sizes)
    return three[at], three[at + 3], ends


def _keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One 64-bit hash per n-gram, to tell the n-grams of a task apart."""
    return high * np.uint64(0x9E3779B97F4A7C15) + low


def _summed(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams with their summed counts."""
    keys = _keys(high, low)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return high[order[first]], low[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of the texts and their counts; an n-gram can come again in a later part."""
    parts, limit = [], HELD_GRAMS
    for _, data, offsets in text_slices(batches, "text"):
        high, low, _ = _grams(*code_points(data, offsets))
        parts.append(_summed(high, low, np.ones(len(high), np.int64)))
        if sum(len(p[0]) for p in parts) > limit:
            parts = [_summed(*map(np.concatenate, zip(*parts)))]
            if len(parts[0][0]) > HELD_GRAMS:
                yield parts.pop()
    if parts:
        yield _summed(*map(np.concatenate, zip(*parts)))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for high, low, n in _counted(batches):
        yield pa.RecordBatch.from_arrays([pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(n)], names=[*_GRAM, "n"])


def _padded(text: Column) -> Column:
    return F.concat(F.lit(_START), F.coalesce(text, F.lit("")))


def _mask(characters: int) -> Column:
    return F.lit((1 << (CHARACTER_BITS * characters)) - 1).cast("bigint")


def _suffix(size: int, name: str = "") -> list[Column]:
    """The last ``size`` characters of an n-gram."""
    high, low = F.col("high").bitwiseAND(_mask(max(size - 3, 0))), F.col("low").bitwiseAND(_mask(min(size, 3)))
    return [high.alias(f"{name}high"), low.alias(f"{name}low")]


def _context() -> list[Column]:
    """All characters of an n-gram but the last."""
    moved = F.shiftleft(F.col("high").bitwiseAND(_mask(1)), 2 * CHARACTER_BITS)
    low = F.shiftrightunsigned("low", CHARACTER_BITS).bitwiseOR(moved)
    return [F.shiftrightunsigned("high", CHARACTER_BITS).alias("context_high"), low.alias("context_low")]


def _discounts(grams: DataFrame) -> Column:
    """The discount of a count of 1, 2, and 3 or more, from the counts of counts."""
    n = grams.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    d = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) if n[k - 1] else 0.5 for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


def fit_trusted_model(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows (size, high, low, share, rest) of the n-grams of every size up to ``ORDER``.

    ``share`` is the discounted share of an n-gram among those with its
    context.  Rows with ``rest`` describe contexts: the weight they leave to
    shorter ones.  The share of size 0 is that of an unseen character.
    """
    spark = texts.sparkSession
    rows = texts.where(texts[text_col].isNotNull()).select(_padded(texts[text_col]).alias("text"))
    grams = rows.mapInArrow(_count, "high bigint, low bigint, n bigint").groupBy(_GRAM).agg(F.sum("n").alias("n"))
    levels = []
    for size in range(ORDER, 0, -1):
        counts = save_table(grams, new_work_dir(spark, "trusted-counts"))
        own = counts.select("*", _discounts(counts).alias("d"), *_context())
        contexts = own.groupBy("context_high", "context_low").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("rest"))
        share = ((F.col("n") - F.col("d")) / F.col("total")).alias("share")
        levels.append(own.join(contexts, ["context_high", "context_low"]).select(F.lit(size).alias("size"), *_GRAM, share, F.lit(None).cast("double").alias("rest")))
        levels.append(contexts.select(F.lit(size - 1), "context_high", "context_low", F.lit(None).cast("double"), "rest"))
        # How many characters continue each shorter n-gram to the left.
        grams = counts.groupBy(*_suffix(size - 1)).agg(F.count("*").alias("n"))
    unseen = 1.0 / (counts.count() + 1)
    levels.append(spark.range(1).select(F.lit(0), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(unseen), F.lit(None).cast("double")))
    return save_table(reduce(DataFrame.unionAll, levels), new_work_dir(spark, "trusted-model"), ["size"])


def gram_probabilities(grams: DataFrame, model: DataFrame) -> DataFrame:
    """Rows (high, low, p): the probability of the last character of each distinct n-gram."""
    spark = model.sparkSession
    asked = {ORDER: save_table(grams.select(_GRAM).distinct(), new_work_dir(spark, "asked-grams"))}
    for size in range(ORDER - 1, 0, -1):
        asked[size] = save_table(asked[size + 1].select(_suffix(size)).distinct(), new_work_dir(spark, "asked-grams"))
    found = model.where("size = 0 AND share IS NOT NULL").select(*_GRAM, F.col("share").alias("p"))
    for size in range(1, ORDER + 1):
        shares = model.where((F.col("size") == size) & F.col("share").isNotNull()).select(*_GRAM, "share")
        rests = model.where((F.col("size") == size - 1) & F.col("rest").isNotNull()).select(
            F.col("high").alias("context_high"), F.col("low").alias("context_low"), "rest"
        )
        shorter = found.select(F.col("high").alias("suffix_high"), F.col("low").alias("suffix_low"), F.col("p").alias("shorter_p"))
        p = F.coalesce("share", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("shorter_p")
        rows = asked[size].select("*", *_context(), *_suffix(size - 1, "suffix_")).join(shares, _GRAM, "left")
        rows = rows.join(rests, ["context_high", "context_low"], "left").join(shorter, ["suffix_high", "suffix_low"])
        found = save_table(rows.select(*_GRAM, p.alias("p")), new_work_dir(spark, "gram-probabilities"))
    return found


def _in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of a task by runs of about ``CHUNK_BYTES`` of text."""
    first, seen = TaskContext.get().partitionId() << 32, 0
    for rows, data, _ in text_slices(batches, "text"):
        chunk = pa.array(np.full(rows.num_rows, first + seen // CHUNK_BYTES))
        yield pa.RecordBatch.from_arrays([*rows.columns, chunk], names=[*rows.schema.names, "chunk"])
        seen += len(data)


def _grams_of_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            chunks = batch.column(1).to_numpy()
            starts = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1])[: len(chunks)])
            for a, b in zip(starts, [*starts[1:], len(chunks)]):
                yield int(chunks[a]), batch.slice(a, b - a)

    for chunk, own in groupby(runs(), lambda run: run[0]):
        for high, low, _ in _counted(batch for _, batch in own):
            columns = [pa.array(np.full(len(high), chunk)), pa.array(high.view(np.int64)), pa.array(low.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", *_GRAM])


def _score_chunk(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Length and log-probability of each text, given the probabilities of all their n-grams."""
    keys = _keys(*(found[c].to_numpy().view(np.uint64) for c in _GRAM))
    order = np.argsort(keys)
    keys, log_p = keys[order], np.log(found["p"].to_numpy()[order])
    parts = []
    for rows, data, offsets in text_slices(texts.to_batches(), "text"):
        high, low, ends = _grams(*code_points(data, offsets))
        sums = segment_sums(log_p[np.searchsorted(keys, _keys(high, low))], ends)
        parts.append(pa.RecordBatch.from_arrays([rows["id"], rows["lang"], pa.array(np.diff(ends)), pa.array(sums)], names=["id", "lang", "n_chars", "log_p"]))
    return pa.Table.from_batches(parts)


def score_quality(
    docs: DataFrame, model: DataFrame, unseen_trusted_ids: DataFrame, quantile: float = QUANTILE,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Perplexity per character of every whole text, against its language's threshold.

    The threshold is the given quantile over the texts of the language that
    ``unseen_trusted_ids`` names (over all of them for a language without any).
    These should be trusted texts that the model did not learn from: it finds
    the ones that it knows far more likely than others just as good.  ``kept`` is true up
    to the threshold.  Null and empty texts have no perplexity and are not
    kept.  Every row is scored by its own text, also if ids repeat or are
    missing.

    Texts look their n-grams up in chunks, each distinct n-gram of a chunk once.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("id"), docs[lang_col].alias("lang"), _padded(docs[text_col]).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    texts = save_table(source.mapInArrow(_in_chunks, f"id {id_type}, lang string, text string, chunk bigint"), new_work_dir(spark, "quality-texts"))
    grams = save_table(texts.select("text", "chunk").mapInArrow(_grams_of_chunks, "chunk bigint, high bigint, low bigint"), new_work_dir(spark, "quality-grams"))
    found = grams.join(gram_probabilities(grams, model), _GRAM).select("chunk", *_GRAM, "p")
    total = texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_score_chunk, f"id {id_type}, lang string, n_chars bigint, log_p double")
    scored = save_table(total.withColumn("perplexity", F.exp(F.try_divide(-F.col("log_p"), "n_chars"))), new_work_dir(spark, "perplexity"))
    trusted = scored.join(unseen_trusted_ids.select(unseen_trusted_ids[id_col].alias("id")).distinct(), "id", "left_semi")
    limits = trusted.groupBy(F.col("lang").alias("of_lang")).agg(F.percentile_approx("perplexity", quantile, 10000).alias("of_language"))
    overall = trusted.agg(F.percentile_approx("perplexity", quantile, 10000).alias("overall"))
    threshold = F.coalesce("of_language", "overall")
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").join(F.broadcast(overall))
        .select(
            F.col("id").alias(id_col), F.col("lang").alias(lang_col), "n_chars", "perplexity", threshold.alias("threshold"),
            F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
        )
    )

"""Language identification by multinomial naive Bayes over character n-grams.

N-grams of one to three characters are hashed into a fixed number of buckets,
so a model is a matrix of log-probabilities, one row per language, that is
small enough to broadcast however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import code_points, segment_sums, text_slices

BUCKET_BITS = 15
SIZES = (1, 2, 3)
MAX_DOCS_PER_LANGUAGE = 20_000
SCORED_BYTES = 512 << 10  # text scored at once; its n-grams take some fifty times as much memory
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray  # languages x buckets


def _ngram_buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, the bucket of the n-gram that starts at each position."""
    h = np.zeros(len(points), np.uint32)
    for n in range(1, max(SIZES) + 1):
        h = h[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1 :] + np.uint32(n)
        if n in SIZES:
            yield ((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _prepared(docs: DataFrame, text_col: str) -> Column:
    # A space on each side marks word ends and keeps neighbouring texts apart.
    return F.concat(F.lit("  "), F.lower(F.coalesce(docs[text_col], F.lit(""))), F.lit("  "))


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from the rows whose language is not null.

    At most about ``max_docs_per_language`` texts of a language are read,
    picked by a hash of their id; rarer languages are read whole.  Counting
    happens in the tasks; the driver gets languages x buckets sums.  Without
    labelled rows the model knows no language.
    """
    known = docs.where(docs[lang_col].isNotNull())
    totals = {r[0]: r[1] for r in known.groupBy(known[lang_col]).count().collect()}
    languages = sorted(totals)
    share = F.coalesce(*[F.when(known[lang_col] == k, min(1.0, max_docs_per_language / totals[k])) for k in languages], F.lit(0.0))
    picked = F.pmod(F.xxhash64(known[id_col], F.lit("language sample")), F.lit(1_000_000)) < share * 1_000_000
    place = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for rows, data, offsets in text_slices(batches, "text"):
            labels = np.array([place[k] for k in rows.column(1).to_pylist()])
            points, ends = code_points(data, offsets)
            for i in np.unique(labels):
                own = points[np.repeat(labels == i, np.diff(ends))]
                for buckets in _ngram_buckets(own):
                    sums[i] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        at = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(sums[at])], names=["lang", "bucket", "n"])

    counts = np.ones((len(languages), 1 << BUCKET_BITS))
    if languages:
        rows = known.where(picked).select(_prepared(known, text_col).alias("text"), known[lang_col].alias("lang"))
        counted = rows.mapInArrow(count, "lang bigint, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        table = counted.toArrow()
        counts[table["lang"].to_numpy(), table["bucket"].to_numpy()] += table["n"].to_numpy()
    priors = np.log(np.array([totals[k] for k in languages], float) / max(1, sum(totals.values())))
    return LanguageModel(languages, priors, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep: Iterable[str] = ()
) -> DataFrame:
    """The most probable language of every whole text and its posterior probability.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text when the model knows no language.  Columns named in ``keep``
    are passed through.  Equal posteriors go to the first language by name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    keep = list(keep)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for rows, data, offsets in text_slices(batches, "__text", SCORED_BYTES):
            points, ends = code_points(data, offsets)
            scores = np.tile(m.priors, (rows.num_rows, 1))
            for buckets in _ngram_buckets(points):
                stops = np.minimum(ends, len(buckets))
                for i, row in enumerate(m.log_probabilities):
                    scores[:, i] += segment_sums(row[buckets].astype(np.float64), stops)
            known = rows.column(rows.schema.get_field_index("__has_letter")).to_numpy(zero_copy_only=False)
            best, score = np.full(rows.num_rows, len(m.languages)), np.zeros(rows.num_rows)
            if m.languages:
                best = np.where(known, scores.argmax(1), best)
                score = np.where(known, 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[2:], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*rows.schema.names[2:], "lang_pred", "score"],
            )

    source = docs.select(
        _prepared(docs, text_col).alias("__text"),
        F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)).alias("__has_letter"),
        docs[id_col],
        *[docs[c] for c in keep],
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[2:])
    return source.mapInArrow(predict, f"{fields}, lang_pred string, score double")

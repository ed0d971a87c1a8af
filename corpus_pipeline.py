"""Prepare a training corpus: from raw documents to packed token files.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored as Parquet and read again as the documents of the next stage.  All but
the last return the columns of ``documents``; the last describes where each
document lies in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm import decontamination, language_id, mixing, near_dedup, token_files
from reelscore.sources.tables import table_path
from reelscore.storage import new_work_dir, save_table

MIN_LANGUAGE_SCORE = 0.5
END_OF_DOCUMENT = 1


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose language is a toss-up.

    The model learns from the documents that name their language; if none
    does, there is nothing to reject by and all texts with letters stay.
    """
    model = language_id.fit_language_model(docs)
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    found = language_id.identify_languages(whole, model, keep=["document"])
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Fully repeated rows stay once; documents without an id are kept.
    """
    kept = near_dedup.near_duplicates(docs, shingle=5, percent=80).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates()


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Documents without a text stay, and so do repeated rows.  Of documents that
    share an id, all go if one holds an item.
    """
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.contaminated_windows(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix in its order: documents of small sources with high weights come several times.

    Every row counts by its whole content, so rows with the same id or none
    keep their own copies.  Equal rows come as often as the mix takes all of
    them together; missing texts have no words and go along with the others.
    """
    keyed = docs.select(F.struct(F.xxhash64(*docs.columns), F.hash(*docs.columns)).alias("key"), F.struct("*").alias("document"))
    mix = mixing.mix_sources(keyed.select("key", "document.text", "document.source"), id_col="key")
    mix = mix.where("copies > 0").groupBy(F.col("key").alias("mixed")).agg(
        F.sum("copies").alias("copies"), F.min("finish_time").alias("first"), F.max(F.try_divide("source_size", "target")).alias("one_pass")
    )
    turn = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1))
    turns = mix.select("mixed", "first", "one_pass", turn.alias("pass")).select(
        "mixed", (F.col("first") + F.coalesce(F.col("pass") * F.col("one_pass"), F.lit(0.0))).alias("finish_time")
    )
    whole = keyed.dropDuplicates(["key"])
    return whole.join(turns, F.col("key") == F.col("mixed")).orderBy("finish_time", "key").select("document.*")


def packed_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents into token files and read back each one's place.

    A missing text counts as empty; every row has a place of its own.
    """
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_sources),
    ("token files", packed_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), new_work_dir(spark, "corpus"))
    return docs

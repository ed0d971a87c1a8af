"""Corpus queries over a folder of Parquet tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm import (
    bpe_codec,
    decontamination,
    exact_dedup,
    language_id,
    main_text,
    mixing,
    near_dedup,
    quality,
    token_counts,
    token_files,
    toxicity,
)
from reelscore.sources.tables import table_path
from reelscore.storage import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int):
    """A fixed fold of documents: the checksum of the id as text, modulo ``n``; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(-1))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-pair tokens of every document, and which exceed 512 tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=512)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays of all texts equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.contaminated_windows(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by a similarity of 85% or more of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _remainder(5) == 0)
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, model, keep=["held_out"])


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the packed token files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(
        _table(spark, tables_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1
    )
    return token_files.read_token_files(spark, path)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out of training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    labels = _table(spark, tables_dir, "labels").where(_remainder(3) != 1)
    model = toxicity.fit_toxicity_model(docs.where(~F.col("held_out")), labels)
    return toxicity.score_toxicity(docs, model, keep=["held_out"]).select("doc_id", "held_out", "score", "predicted", "spans")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and markup."""
    pages = _table(spark, tables_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_page_weights(pages))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good.

    A fifth of those is left out of the model and sets the thresholds.
    """
    docs = _table(spark, tables_dir, "documents")
    trusted = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    unseen = _remainder(5) == 0
    model = quality.fit_trusted_model(docs.join(trusted.where(~unseen), "doc_id", "left_semi"))
    return quality.score_quality(docs, model, trusted.where(unseen))


def document_codec_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    encoded = bpe_codec.encode_texts(_table(spark, tables_dir, "documents"), tokenizer)
    decimal = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return bpe_codec.decode_texts(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(decimal.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

"""The corpus pipeline, stage by stage and as a whole, on small made-up tables."""

import collections
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the of and that with from this have which there their would about other these people could water first after".split()
GERMAN = "der und die nicht auch eine werden haben durch wurde zwischen jahr mehr sich ueber schon wieder gegen zeit noch".split()
ITEM = " ".join(random.Random(9999).choices(ENGLISH, k=30))


def text(seed: int, n: int, vocabulary=ENGLISH) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def document_rows() -> list:
    rows = [(i, text(i, 60, GERMAN if i % 4 == 0 else ENGLISH), "de" if i % 4 == 0 else "en", ["web", "books", None][i % 3], 0) for i in range(120)]
    copies = [(200, rows[5][1], "en", "web", 0), (201, rows[7][1] + " changed", "en", "web", 0), rows[9]]
    odd = [(202, None, None, None, None), (203, "", "en", "web", 0), (204, "123 456", None, "web", 0)]
    missing_ids = [(None, text(300 + i, 50), "en", "web", 0) for i in range(3)]
    leaked = [(205, f"{text(400, 40)} {ITEM} {text(401, 40)}", "en", "web", 0)]
    return rows + copies + odd + missing_ids + leaked


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(document_rows(), SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_the_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect() if r["doc_id"] is not None)
    every = ids(docs)
    known = pipeline.known_language(spark, docs, tables)
    assert known.columns == docs.columns
    assert ids(known) == [i for i in every if i not in (202, 203, 204)] and known.where("doc_id IS NULL").count() == 3
    single = pipeline.one_of_near_duplicates(spark, docs, tables)
    assert ids(single) == [i for i in sorted(set(every)) if i not in (200, 201)]
    clean = pipeline.without_benchmark_text(spark, docs, tables)
    assert ids(clean) == [i for i in every if i != 205] and clean.where("doc_id IS NULL").count() == 3


def test_mix_counts_every_row_on_its_own(spark):
    # A small source with a high weight is taken three times; ids are missing or repeat.
    rows = [(None, text(i, 10), "en", "a", 0) for i in range(4)] + [(1, text(10 + i, 10), "en", "a", 0) for i in range(3)]
    large = [(None, text(100 + i, 40), "en", "b", 0) for i in range(60)] + [(1, text(200, 40), "en", "b", 0)]
    docs = spark.createDataFrame(rows + [rows[0]] + large, SCHEMA)
    mixed = pipeline.mixed_sources(spark, docs, "")
    taken = collections.Counter(r["text"] for r in mixed.collect())
    assert mixed.columns == docs.columns
    assert all(taken[r[1]] == (6 if r is rows[0] else 3) for r in rows)
    assert all(taken[r[1]] <= 1 for r in large)
    total = sum(len(r[1].split()) for r in rows + [rows[0]] + large)
    assert abs(sum(n * len(t.split()) for t, n in taken.items()) - total) <= 40


def test_whole_run(spark, tables, tmp_path):
    packed = pipeline.run(spark, tables)
    rows = sorted(packed.collect(), key=lambda r: r["start"])
    assert {r["doc_id"] for r in rows} <= {r[0] for r in document_rows()} - {200, 201, 202, 203, 204, 205}
    assert len({r["doc_id"] for r in rows}) > 60
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(rows, rows[1:]))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0

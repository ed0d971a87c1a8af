"""The released dataset: who is in it, its new ids, and its files read back."""

import collections
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelscore.operators.renumber import new_ids
from reelscore.plans.curation import curated_ratings
from reelscore.plans.release import dataset_release
from reelscore.schema import LANDING_SCHEMA


def as_delivered(spark, folder: str, name: str):
    """Written lines in the shape of delivered ones, byte by byte."""
    lines = [line for part in sorted(Path(folder).glob("part-*")) for line in part.read_bytes().split(b"\n")[:-1]]
    return spark.createDataFrame([(f"/{name}", i, bytearray(line)) for i, line in enumerate(lines)], LANDING_SCHEMA)


def test_new_ids_have_no_gaps_over_many_slices(spark):
    ids = spark.range(1000).select((F.col("id") % 500 * 7).alias("k")).unionAll(spark.sql("SELECT CAST(null AS bigint)"))
    got = {r["k"]: r["n"] for r in new_ids(ids, "k", "n", slice_ids=30).collect()}
    assert set(got) == {7 * i for i in range(500)} and sorted(got.values()) == list(range(1, 501))
    assert got == {r["k"]: r["n"] for r in new_ids(ids.repartition(5), "k", "n", slice_ids=30).collect()}
    assert new_ids(ids.limit(0), "k", "n").count() == 0

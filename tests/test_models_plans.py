"""Model invariants on a small fit, and plan shape checks."""

import re

import pytest
from pyspark.sql import functions as F

from reelscore.operators import features as ft
from reelscore.operators import ranking, splits
from reelscore.plans import features as pf
from reelscore.plans import splits as ps
from reelscore.schema import FEATURES
from reelscore.sources.tables import read_star
from reelscore.storage import save_table
from tests.helpers import data_dir


def test_feature_matrix_holds_the_features_in_model_order(spark):
    row = {"line_no": 7, "liked": 1} | {c: float(i) for i, c in enumerate(FEATURES)}
    shuffled = spark.createDataFrame([row | {FEATURES[3]: float("nan"), FEATURES[9]: None}, row], ", ".join(["liked int", *[f"{c} double" for c in reversed(FEATURES)], "line_no long"]))
    got = [tuple(r) for r in ft.feature_matrix(ft.sanitize(shuffled)).collect()]
    plain = [float(i) for i in range(28)]
    assert got == [(7, 1, [0.0 if i in (3, 9) else v for i, v in enumerate(plain)]), (7, 1, plain)]
    assert FEATURES[:2] == ["user_avg_rating", "user_rating_std"] and len(FEATURES) == 28


def test_plans_stay_in_the_jvm(spark):
    plan = pf.build_feature_table(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark):
    df = pf.user_profile(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_row_numbers_of_a_large_group_come_from_slices(spark):
    lines = spark.range(1, 5001).select(F.col("id").alias("line_no"), (F.col("id") % 3).alias("user_id"))
    ranked = ranking.rank_within(lines, "line_no", "user_id", out="n", slice_rows=500)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    numbering = [ln for ln in plan.splitlines() if "row_number()" in ln and "AS _own" in ln]
    assert numbering and all("_slice" in ln.split("AS _own")[1] for ln in numbering)


def test_scaled_rows_are_read_by_compiled_code(spark, tmp_path, capsys):
    t = read_star(spark, data_dir("sf0.001"))
    stored = save_table(ft.feature_table(t.ratings, t.movies, t.viewers), str(tmp_path / "features"))
    sides = splits.stratified_sides(ps.line_units(stored, str(tmp_path / "units")))
    ps.scale_with_split(sides(ft.sanitize(stored))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods

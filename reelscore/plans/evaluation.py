"""Evaluation queries over the rule-based stand-in predictions.

The two rules ('item_mean', 'user_mean') need no training, so every metric
below has an exact reference answer; trained models go through the same
operators in ``reelscore.plans.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import evaluation as ev
from reelscore.operators import features as ft
from reelscore.operators import splits as sp
from reelscore.plans.sqlparts import FEATURE_CTES
from reelscore.sources.tables import read_star
from reelscore.storage import new_work_dir, save_table

RULES = ["item_mean", "user_mean"]


def _rule_preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return ev.rule_predictions(ft.sanitize(ft.feature_table(t.ratings, t.movies, t.viewers)))


def rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in predictions of the two fixed rules for every feature row."""
    return _rule_preds(spark, tables_dir)


RULE_PREDICTIONS_CTE = FEATURE_CTES + """,
sanitized AS (SELECT line_no, liked, coalesce(movie_avg_rating, 0.0) AS m, coalesce(user_avg_rating, 0.0) AS u
              FROM feature_table),
rule_predictions AS (
  SELECT 'item_mean' AS model, line_no, liked AS label, CASE WHEN m >= 3 THEN 1 ELSE 0 END AS prediction FROM sanitized
  UNION ALL
  SELECT 'user_mean', line_no, liked, CASE WHEN u >= 3 THEN 1 ELSE 0 END FROM sanitized),
counts AS (
  SELECT model,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM rule_predictions GROUP BY model)"""

RULE_PREDICTIONS_SQL = RULE_PREDICTIONS_CTE + " SELECT * FROM rule_predictions"


def _div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) * 1.0 / ({den}) END"


ACC, PREC, REC, F1 = (
    _div("tp + tn", "tp + fp + fn + tn"), _div("tp", "tp + fp"), _div("tp", "tp + fn"), _div("2 * tp", "2 * tp + fp + fn")
)


def _metric(name: str):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return ev.metrics(_rule_preds(spark, tables_dir)).select("model", F.col(name).alias("value"))

    query.__name__ = f"prediction_{name}"
    query.__doc__ = f"{name.capitalize()} of the liked class per rule model."
    return query


prediction_accuracy = _metric("accuracy")
prediction_precision = _metric("precision")
prediction_recall = _metric("recall")
prediction_f1 = _metric("f1")

PREDICTION_ACCURACY_SQL = RULE_PREDICTIONS_CTE + f" SELECT model, {ACC} AS value FROM counts"
PREDICTION_PRECISION_SQL = RULE_PREDICTIONS_CTE + f" SELECT model, {PREC} AS value FROM counts"
PREDICTION_RECALL_SQL = RULE_PREDICTIONS_CTE + f" SELECT model, {REC} AS value FROM counts"
PREDICTION_F1_SQL = RULE_PREDICTIONS_CTE + f" SELECT model, {F1} AS value FROM counts"


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2 x 2 actual-by-predicted counts per rule model, zero cells included."""
    return ev.confusion_counts(_rule_preds(spark, tables_dir))


CONFUSION_COUNTS_SQL = RULE_PREDICTIONS_CTE + """
SELECT model, CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted,
       CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 AND p = 1 THEN fp WHEN a = 1 AND p = 0 THEN fn ELSE tp END AS n
FROM counts, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(a, p)
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per rule model."""
    return ev.classification_report(_rule_preds(spark, tables_dir))


CLASSIFICATION_REPORT_SQL = RULE_PREDICTIONS_CTE + f""",
m AS (SELECT model, tp, fp, fn, tn, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
             {PREC} AS p1, {REC} AS r1, {F1} AS f1_1,
             {_div("tn", "tn + fn")} AS p0, {_div("tn", "tn + fp")} AS r0, {_div("2 * tn", "2 * tn + fn + fp")} AS f1_0,
             {ACC} AS acc FROM counts)
SELECT model, 'Not Liked' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM m
UNION ALL SELECT model, 'Liked', p1, r1, f1_1, s1 FROM m
UNION ALL SELECT model, 'accuracy', NULL, NULL, acc, n FROM m
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM m
UNION ALL SELECT model, 'weighted avg', {_div("p0 * s0 + p1 * s1", "n")}, {_div("r0 * s0 + r1 * s1", "n")},
                 {_div("f1_0 * s0 + f1_1 * s1", "n")}, n FROM m
"""


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per rule model, in listed order."""
    return ev.model_comparison(_rule_preds(spark, tables_dir), RULES)


MODEL_COMPARISON_SQL = RULE_PREDICTIONS_CTE + f"""
SELECT model, CAST(CASE model WHEN 'item_mean' THEN 1 ELSE 2 END AS INTEGER) AS position,
       {ACC} AS accuracy, {PREC} AS precision, {REC} AS recall, {F1} AS f1 FROM counts
"""


def best_model_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule model with the greatest F1; the first listed wins a tie."""
    return ev.best_model(model_comparison(spark, tables_dir))


BEST_MODEL_CHOICE_SQL = (
    "WITH c AS (" + MODEL_COMPARISON_SQL + ") SELECT model, f1 FROM c ORDER BY f1 DESC, position LIMIT 1"
)


def _fold_preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    folds = sp.positional_folds(t.ratings.select("line_no"), 5)
    return _rule_preds(spark, tables_dir).join(folds, "line_no")


def rule_fold_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of the liked class per rule model on each positional fold."""
    return ev.fold_f1(_fold_preds(spark, tables_dir), RULES, 5)


RULE_FOLD_F1_SQL = RULE_PREDICTIONS_CTE.replace(
    "FROM rule_predictions GROUP BY model)",
    "FROM rule_predictions GROUP BY model),"
) + f"""
folds AS (SELECT line_no, CAST(floor((row_number() OVER (ORDER BY line_no) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
          FROM ratings),
fc AS (SELECT model, fold,
              count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
              count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
              count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
       FROM rule_predictions JOIN folds USING (line_no) GROUP BY model, fold),
grid AS (SELECT model, CAST(f AS INTEGER) AS fold FROM (VALUES ('item_mean'), ('user_mean')) m(model), range(1, 6) r(f))
SELECT grid.model, grid.fold, coalesce({F1}, 0.0) AS f1
FROM grid LEFT JOIN fc ON grid.model = fc.model AND grid.fold = fc.fold
"""


def fold_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population std of the five fold F1 scores per rule model."""
    return ev.score_summary(rule_fold_f1(spark, tables_dir))


FOLD_SCORE_SUMMARY_SQL = (
    "WITH s AS (" + RULE_FOLD_F1_SQL + ") SELECT model, avg(f1) AS mean, stddev_pop(f1) AS std FROM s GROUP BY model"
)


def holdout_rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the user-mean rule on the first per-user holdout (ua).

    Each user's mean rating comes from its base lines only; held-out lines
    are predicted liked when that mean is at least 3.
    """
    lines = read_star(spark, tables_dir).ratings.select("line_no", "user_id", "rating")
    sides = sp.holdout_sides(lines, {"side": (1, 10)}, 100000)
    base_mean = (
        sides.where((F.col("side") == "base") & F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.avg("rating").alias("_m"))
    )
    test = sides.where(F.col("side") == "test").join(base_mean, "user_id", "left")
    preds = test.select(
        F.lit("user_mean").alias("model"),
        F.when(F.col("rating") >= 4, 1).otherwise(0).alias("label"),
        F.when(F.col("_m") >= 3, 1).otherwise(0).alias("prediction"),
    )
    return ev.metrics(preds).select(
        F.col("rows").cast("long").alias("n"), "accuracy", "precision", "recall", "f1"
    )


HOLDOUT_RULE_EVALUATION_SQL = f"""
WITH numbered AS (
  SELECT line_no, user_id, rating,
         CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) END AS n
  FROM ratings),
cands AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS c FROM numbered WHERE n BETWEEN 1 AND 10),
sides AS (SELECT numbered.*, CASE WHEN cands.c IS NOT NULL AND cands.c <= 100000 THEN 'test' ELSE 'base' END AS side
          FROM numbered LEFT JOIN cands ON numbered.line_no = cands.line_no),
bm AS (SELECT user_id, avg(rating) AS m FROM sides WHERE side = 'base' AND user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT CASE WHEN s.rating >= 4 THEN 1 ELSE 0 END AS label, CASE WHEN bm.m >= 3 THEN 1 ELSE 0 END AS prediction
      FROM sides s LEFT JOIN bm ON s.user_id = bm.user_id WHERE s.side = 'test'),
counts AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM p)
SELECT tp + fp + fn + tn AS n, {ACC} AS accuracy, {PREC} AS precision, {REC} AS recall, {F1} AS f1 FROM counts
"""

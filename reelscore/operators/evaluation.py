"""Classification metrics from one grouped count of (label, prediction).

Every metric derives from TP, FP, FN and TN counted per group in a single
aggregate (combined map-side), so scoring a billion predictions shuffles a
handful of rows.  Liked (1) is the positive class; a zero denominator scores 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.columns import ratio_or

CLASS_NAMES = {0: "Not Liked", 1: "Liked"}


def rule_predictions(features: DataFrame) -> DataFrame:
    """Two stand-in models: 'item_mean' predicts 1 when movie_avg_rating >= 3,
    'user_mean' when user_avg_rating >= 3.  Two rows per feature row."""
    def pred(c: str):
        return F.when(F.col(c) >= 3, 1).otherwise(0)

    return features.select(
        "line_no", F.col("liked").alias("label"),
        F.explode(F.array(
            F.struct(F.lit("item_mean").alias("model"), pred("movie_avg_rating").alias("prediction")),
            F.struct(F.lit("user_mean").alias("model"), pred("user_avg_rating").alias("prediction")),
        )).alias("_p"),
    ).select("_p.model", "line_no", "label", F.col("_p.prediction").cast("int").alias("prediction"))


def outcome_counts(preds: DataFrame, by: list[str] = ("model",)) -> DataFrame:
    """TP, FP, FN, TN and the row count per group."""
    lab, pre = F.col("label"), F.col("prediction")
    return preds.groupBy(*by).agg(
        F.count_if((lab == 1) & (pre == 1)).alias("tp"),
        F.count_if((lab == 0) & (pre == 1)).alias("fp"),
        F.count_if((lab == 1) & (pre == 0)).alias("fn"),
        F.count_if((lab == 0) & (pre == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )


def _metric_columns():
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or(tp, tp + fp),
        "recall": ratio_or(tp, tp + fn),
        "f1": ratio_or(2 * tp, 2 * tp + fp + fn),
    }


def add_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 from outcome counts."""
    return counts.withColumns(_metric_columns())


def metrics(preds: DataFrame, by: list[str] = ("model",)) -> DataFrame:
    return add_metrics(outcome_counts(preds, list(by)))


def confusion_counts(preds: DataFrame, by: list[str] = ("model",)) -> DataFrame:
    """Rows per (group, actual, predicted) over {0, 1} x {0, 1}, zero cells included."""
    counts = outcome_counts(preds, list(by))
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
        for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    return counts.select(*by, F.inline(cells)).select(
        *by, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def classification_report(preds: DataFrame, by: list[str] = ("model",)) -> DataFrame:
    """Per class precision, recall, F1 and support, plus accuracy, macro and
    support-weighted averages; five rows per group."""
    c = outcome_counts(preds, list(by))
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1, f1 = ratio_or(tp, tp + fp), ratio_or(tp, tp + fn), ratio_or(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = ratio_or(tn, tn + fn), ratio_or(tn, tn + fp), ratio_or(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = ratio_or(tp + tn, n)

    def w(a, b):
        return ratio_or(a * s0 + b * s1, n)

    null = F.lit(None).cast("double")

    def row(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("row_label"), p.alias("precision"), r.alias("recall"),
            f.alias("f1"), support.cast("long").alias("support"),
        )

    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    )
    return c.select(*by, F.inline(rows))


def model_comparison(preds: DataFrame, order: list[str]) -> DataFrame:
    """One row per model with its listed ``position`` and the four metrics."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model")).cast("int")
    return metrics(preds).select(
        "model", pos.alias("position"), "accuracy", "precision", "recall", "f1"
    )


def best_model(comparison: DataFrame, metric: str = "f1") -> DataFrame:
    """The model with the greatest ``metric``; the smaller position wins a tie."""
    return comparison.orderBy(F.col(metric).desc(), F.col("position")).limit(1).select("model", metric)


def mark_best(comparison: DataFrame, metric: str = "f1") -> DataFrame:
    """Add ``best``: true for exactly the model ``best_model`` picks."""
    rank = Window.orderBy(F.col(metric).desc(), F.col("position"))
    return comparison.withColumn("best", F.row_number().over(rank) == 1)


def fold_f1(preds: DataFrame, models: list[str], k: int = 5) -> DataFrame:
    """F1 of class 1 per (model, fold 1..k); a fold with no rows scores 0."""
    scores = metrics(preds, ["model", "fold"]).select("model", "fold", "f1")
    grid = preds.sparkSession.createDataFrame(
        [(m, f) for m in models for f in range(1, k + 1)], "model string, fold int"
    )
    return grid.join(scores, ["model", "fold"], "left").select(
        "model", "fold", F.coalesce(F.col("f1"), F.lit(0.0)).alias("f1")
    )


def score_summary(scores: DataFrame, col: str = "f1", by: str = "model") -> DataFrame:
    """Mean and population std of the scores per group."""
    return scores.groupBy(by).agg(F.avg(col).alias("mean"), F.stddev_pop(col).alias("std"))

"""Standard scaling with statistics from the training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.schema import FEATURES

STATS_SCHEMA = "position int, feature string, mean double, std double"


def scaler_stats(train: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """Per feature (``position`` in model order): mean and population std over ``train``.

    One pass adds up every feature and its square, in generated code, and a
    task hands on a single row.  Values are taken relative to those of some
    row, which is read first: so the sums stay exact for constant features and
    precise for large numbers that differ little.  Missing values do not
    count; a feature without any value has null statistics, and without
    training rows there are none.  ``train`` should be a stored table.
    """
    some = train.select(*[F.col(c).cast("double") for c in feature_cols]).first()
    if some is None:
        return train.sparkSession.createDataFrame([], STATS_SCHEMA)
    sums = []
    for i, c in enumerate(feature_cols):
        offset = F.col(c).cast("double") - F.lit(some[i] or 0.0)
        sums += [F.count(c).alias(f"n{i}"), F.sum(offset).alias(f"s{i}"), F.sum(offset * offset).alias(f"q{i}")]
    rows = []
    for i, c in enumerate(feature_cols):
        mean = F.try_divide(F.col(f"s{i}"), F.col(f"n{i}"))
        variance = F.try_divide(F.col(f"q{i}"), F.col(f"n{i}")) - mean * mean
        std = F.when(mean.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0))))
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), (mean + F.lit(some[i] or 0.0)).alias("mean"), std.alias("std")
        ))
    return train.agg(*sums).select(F.inline(F.array(*rows)))


def apply_scaler(df: DataFrame, stats: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """(x - mean) / std per feature, dividing by 1 where std is 0.
    Without statistics, values stay as they are.

    ``stats`` is the table of ``scaler_stats``: one row per feature, so the
    fitted state is as small as the feature list.  Like any estimator fit,
    it is brought to the driver once and applied as literals, which keeps
    the scaling inside the generated code of the scan.
    """
    fitted = {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}
    scaled = []
    for c in feature_cols:
        mean, std = fitted.get(c, (None, None))
        mean = 0.0 if mean is None else float(mean)
        div = 1.0 if (std is None or std == 0) else float(std)
        scaled.append(((F.col(c) - F.lit(mean)) / F.lit(div)).alias(c))
    return df.select(*[c for c in df.columns if c not in feature_cols], *scaled)

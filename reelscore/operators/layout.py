"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Deal out rows by the unique ``key`` if their few files would keep most cores idle.

    ``rows`` comes straight from files.  A file with one row group is read by
    one task, and so is all that follows without a shuffle.  Tables with many
    files are left as they are.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if 2 * rows.rdd.getNumPartitions() <= cores else rows

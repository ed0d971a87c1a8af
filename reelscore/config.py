"""Session settings the jobs are designed for.

Small stored tables are broadcast without shuffling the rating lines.  Other
joins are decided at run time from measured sizes: adaptive execution
broadcasts a side whose shuffle output is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that the join stays
a sort-merge join whose skewed partitions are split across tasks.  Streaming
state lives in RocksDB, so it may exceed the executors' memory.
"""

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(builder):
    """Add ``RECOMMENDED_CONF`` to a ``SparkSession.Builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder

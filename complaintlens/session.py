"""Spark settings the jobs are designed for, and shuffle sizing for a given input size.

Nothing here is applied implicitly: jobs run under whatever session they are given.
``configure`` adds these settings to a builder for users who start their own session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024

RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions, and turn joins against small measured sides into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
    # Scan splits of about the same size as shuffle partitions.
    "spark.sql.files.maxPartitionBytes": str(256 * MB),
    # Dates are defined as UTC days everywhere.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state, if any, is kept outside the JVM's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 512 * MB, least: int = 200) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``.

    The widest shuffles (distinct counts keyed by complaint ID) move close to the input
    size, so the initial count aims at ``target_bytes`` per partition; adaptive
    execution coalesces the many small aggregate shuffles afterwards.
    """
    wanted = -(-input_bytes // target_bytes)
    return max(least, wanted)


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """``builder`` with the recommended settings (and shuffle sizing, if the input size is known)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if input_bytes is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder

"""Shuffle sizing and recommended settings."""

from pyspark.sql import SparkSession

from complaintlens import session


def test_shuffle_partitions_scale_with_input_and_stay_bounded():
    assert session.shuffle_partitions_for(0) == 200
    assert session.shuffle_partitions_for(10 * 2**40) == 10 * 2**40 // (512 * 2**20)
    assert session.shuffle_partitions_for(100 * 2**40) == 204_800


def test_configure_sets_adaptive_execution_and_utc():
    builder = session.configure(SparkSession.builder, input_bytes=2**40)
    options = builder._options
    assert options["spark.sql.adaptive.enabled"] == "true"
    assert options["spark.sql.session.timeZone"] == "UTC"
    assert options["spark.sql.shuffle.partitions"] == str(2**40 // (512 * 2**20))

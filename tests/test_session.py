"""Session helpers: job sizing and the state width used at stream start."""

from __future__ import annotations

from fleetlake.session import scale_settings, shuffle_partitions, work_dir


def test_scale_settings_follow_input_size():
    tb = 1024**4
    big = scale_settings(100 * tb, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * tb // (200 * 1024 * 1024))
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = scale_settings(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_state_width_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_work_folders_are_fresh(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and "/fleetlake/job-" in a

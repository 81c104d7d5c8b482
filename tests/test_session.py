"""Session settings: shuffle partitions sized from the bytes a job shuffles."""

from __future__ import annotations

from pedalytics.session import recommended_conf, shuffle_partitions_for

GB = 1024 ** 3
TB = 1024 ** 4


def test_partitions_follow_shuffle_size_within_bounds():
    assert shuffle_partitions_for(1 * GB) == 200  # small jobs keep the floor
    assert shuffle_partitions_for(1 * TB) == 4096  # 256 MB per task
    assert shuffle_partitions_for(100 * TB) == 100_000  # bounded map-output metadata
    assert shuffle_partitions_for(int(1.5 * TB), target_bytes=512 * 1024 ** 2) == 3072


def test_recommended_conf_sizes_or_takes_partitions():
    assert recommended_conf(shuffle_bytes=1 * TB)["spark.sql.shuffle.partitions"] == "4096"
    assert recommended_conf(64)["spark.sql.shuffle.partitions"] == "64"
    conf = recommended_conf()
    assert "spark.sql.shuffle.partitions" not in conf
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"

"""Spark session settings the jobs are written for.

On a cluster the session comes from the platform; :func:`recommended_conf`
lists the settings the jobs rely on so they can be put in the cluster's
defaults. :func:`local_session` builds a single-machine session for tests
and local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


#: Shuffle bytes one reduce task should handle: fits executor memory with room
#: for sort and hash buffers, and keeps task count in the tens of thousands at
#: tens of terabytes.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           floor: int = 200, ceiling: int = 100_000) -> int:
    """Shuffle partitions for a job that shuffles about ``shuffle_bytes``.

    One partition per ``target_bytes``, within ``[floor, ceiling]``. Adaptive
    execution merges partitions that turn out small, so erring high is cheap;
    erring low makes tasks spill. The ceiling bounds the map-output metadata
    the driver tracks (maps times reducers).
    """
    n = -(-int(shuffle_bytes) // int(target_bytes))
    return max(floor, min(ceiling, n))


def recommended_conf(shuffle_partitions: int | None = None,
                     shuffle_bytes: int | None = None) -> dict[str, str]:
    """Settings the jobs are written for.

    Give ``shuffle_partitions`` directly, or ``shuffle_bytes`` (about the
    largest shuffled input after column pruning, e.g. the order lines) to
    size them with :func:`shuffle_partitions_for`.
    """
    if shuffle_partitions is None and shuffle_bytes is not None:
        shuffle_partitions = shuffle_partitions_for(shuffle_bytes)
    conf = {
        # Runtime re-planning: coalesce small shuffle partitions, split skewed
        # join partitions (one customer places ~3 % of all orders), and turn
        # sort-merge joins into broadcasts when a side proves small at run time.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        # Parquet scans: 128 MB splits keep task memory flat at any scale.
        "spark.sql.files.maxPartitionBytes": "128m",
        # Maintenance jobs rewrite only the partitions they touch.
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "pedalytics", extra: dict[str, str] | None = None) -> SparkSession:
    b = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        b = b.config(k, v)
    b = b.config("spark.driver.memory", "8g").config("spark.sql.ansi.enabled", "true")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

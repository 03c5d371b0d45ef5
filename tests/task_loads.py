"""Per-task shuffle read metrics, collected from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_rows_per_task(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[list[int]]:
    """Run ``action`` and return the number of shuffle rows each task read, grouped by stage.

    The event log is written to ``log_dir``.
    """
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = scala_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "loads", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    scala_context.addSparkListener(listener)
    try:
        action()
        scala_context.listenerBus().waitUntilEmpty()
    finally:
        scala_context.removeSparkListener(listener)
        listener.stop()

    counts_by_stage = defaultdict(list)
    for log_file in log_dir.rglob("events_*"):
        for event in map(json.loads, log_file.read_text().splitlines()):
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                counts_by_stage[event["Stage ID"]].append(records_read)
    return list(counts_by_stage.values())

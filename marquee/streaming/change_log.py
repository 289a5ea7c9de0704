"""Streams that keep a log of what each batch taught them.

A batch reduces its rows to the few that matter per key and appends them to the log, a
plain Parquet folder. Readers combine all entries of a key with the same order-independent
aggregation. So a batch that is replayed after a failure may append its rows again without
changing any result, rows may arrive in any order, and nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_log(stream: DataFrame, learn: Callable[[DataFrame], DataFrame], log: str, checkpoint: str,
              processing_time: str | None = None) -> StreamingQuery:
    """Append ``learn(batch)`` to ``log`` for every batch of ``stream``.

    With ``processing_time`` (e.g. ``"10 minutes"``) the query keeps running; without it, it
    processes what is available and stops.
    """
    # An empty entry first, so that the log can be read before the first batch.
    learn(stream.sparkSession.createDataFrame([], stream.schema)).write.mode("append").parquet(log)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _: learn(batch).write.mode("append").parquet(log))
            .trigger(**trigger).start())


def stream_source(spark: SparkSession, path: str) -> str:
    """Path a file stream can watch: a folder as is, or a single landed file
    through a glob that matches only it (file streams watch folders)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path

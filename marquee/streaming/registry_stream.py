"""Streaming form of the movie-code upsert.

Registry batches arrive as files; all rows of one batch arrive together.
Each stream batch refuses batches that list a code twice (and records
them) and logs the rows of all others. The code table is the stored one with the
logged rows applied by the order-independent merge of ``operators.registry``: a
batch arriving late but stamped earlier never overwrites a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators import registry as OR
from marquee.streaming.change_log import start_log, stream_source

REFUSED_COLUMNS = "batch_id bigint, batch_at timestamp_ntz, rows bigint, repeated_codes array<string>"


def start_code_upsert_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                             files_per_batch: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start logging the registry batches that land under ``source``.

    Rows to apply are stored under ``table``/applied and refused batches under
    ``table``/refused. With ``processing_time`` the query keeps running; without it, it
    processes what is available and stops.
    """
    r = spark.readStream.schema(schemas.REGISTRY_ROWS)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)

    def learn(rows: DataFrame) -> DataFrame:
        # The batch is a plain read of the landed files, so using it twice
        # re-reads them rather than holding them in memory.
        OR.refused_batches(rows).write.mode("append").parquet(f"{table}/refused")
        return OR.applied_rows(rows)

    return start_log(r.parquet(stream_source(spark, source)), learn, f"{table}/applied", checkpoint, processing_time)


def current_codes(movie_code: DataFrame, table: str) -> DataFrame:
    """``movie_code`` after all registry batches logged so far under ``table``."""
    applied = movie_code.sparkSession.read.parquet(f"{table}/applied")
    return OR.code_table(OR.merge_batches(OR.initial_state(movie_code), applied))


def run_code_upsert_stream(spark: SparkSession, movie_code: DataFrame, source: str, table: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply every batch available under ``source``; returns the newest code table."""
    start_code_upsert_stream(spark, source, table, checkpoint, files_per_batch).awaitTermination()
    return current_codes(movie_code, table)


def refused_log(spark: SparkSession, table: str) -> DataFrame:
    """Every batch refused so far by the stream writing ``table``.

    A stream batch that was interrupted may have recorded its refusals twice.
    """
    return spark.read.schema(REFUSED_COLUMNS).parquet(f"{table}/refused").dropDuplicates(["batch_id"])

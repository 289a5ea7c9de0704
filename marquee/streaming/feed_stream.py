"""Streaming forms of the crawl status table, the first-sightings registry and the moves of the daily chart.

Landed feed responses arrive as files in any order, late back-fills for
early days included. All queries keep their progress in a checkpoint, so a
stopped query resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators import feed as OF
from marquee.streaming.change_log import start_log, stream_source


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed responses under ``source`` as a stream with the declared schema."""
    r = spark.readStream.schema(schemas.FEED_RESPONSES)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(stream_source(spark, source))


def _trigger(processing_time: str | None) -> dict:
    return {"processingTime": processing_time} if processing_time else {"availableNow": True}


def start_crawl_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the day-status table from responses landing under ``source``.

    Each (crawl, day) is classified where it is read and deduplicated by the
    stream's state, so a row landed twice neither adds a row nor changes a
    count. The Parquet sink commits each batch exactly once, also across
    restarts. With ``processing_time`` (e.g. ``"10 minutes"``) the query keeps
    running; without it, it processes what is available and stops.
    """
    stream = read_feed_stream(spark, source, files_per_batch)
    status = (OF.classified(stream)
              .select("crawl_id", "target_date", "status", "n_rows")
              .dropDuplicates(["crawl_id", "target_date"]))
    return (status.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**_trigger(processing_time))
            .start(table))


def run_crawl_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process every response available under ``source``; returns the table as stored."""
    start_crawl_status_stream(spark, source, table, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(table).select("crawl_id", "target_date", "status", "n_rows")


def start_first_sightings_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 files_per_batch: int | None = None,
                                 processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the registry of first sightings current from responses under ``source``.

    Each batch logs, per code, its smallest (day, position, fetch time, crawl) sighting. A
    later-arriving but earlier sighting therefore counts; arrival order never decides.
    """
    def learn(responses: DataFrame) -> DataFrame:
        return OF.earliest_candidates(OF.sighting_candidates(responses))

    return start_log(read_feed_stream(spark, source, files_per_batch), learn, table, checkpoint, processing_time)


def run_first_sightings_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Process every response available under ``source``; returns the newest registry."""
    start_first_sightings_stream(spark, source, table, checkpoint, files_per_batch).awaitTermination()
    return OF.first_sightings(spark.read.parquet(table))


def start_chart_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start logging the daily charts in the responses that land under ``source``, one row for each day and batch."""
    return start_log(read_feed_stream(spark, source, files_per_batch), OF.daily_charts, table, checkpoint, processing_time)


def run_chart_moves_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Process every response available under ``source``; returns who entered, left and returned on each day.

    Moves follow from the newest chart of every day, so a late day or a newer fetch also
    corrects the moves around it.
    """
    start_chart_stream(spark, source, table, checkpoint, files_per_batch).awaitTermination()
    return OF.chart_moves(spark.read.parquet(table))

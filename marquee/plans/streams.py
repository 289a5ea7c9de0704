"""Streaming jobs over the tables under ``root``, run to completion.

Each job streams the landed table as it stands, keeps its checkpoint and
output under a new folder of the session's work folder, and returns the
maintained table. Running a stream again with the same checkpoint and
output folders resumes it; see ``marquee.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.feed import CHART_MOVES_SQL, COLLECT_FIRST_SIGHTINGS_SQL, CRAWL_DAY_STATUS_SQL
from marquee.plans.registry import UPSERT_MOVIE_CODES_SQL
from marquee.session import run_dir
from marquee.sources.tables import read_table, table_path
from marquee.streaming.feed_stream import run_chart_moves_stream, run_crawl_status_stream, run_first_sightings_stream
from marquee.streaming.registry_stream import run_code_upsert_stream


def stream_crawl_day_status(spark: SparkSession, root: str) -> DataFrame:
    """The per-day crawl status table, maintained from a stream of responses."""
    base = run_dir(spark, "stream-crawl-status")
    return run_crawl_status_stream(spark, table_path(root, "feed_responses"),
                                   f"{base}/table", f"{base}/checkpoint")


def stream_first_sightings(spark: SparkSession, root: str) -> DataFrame:
    """The first-sightings registry, maintained from a stream of responses."""
    base = run_dir(spark, "stream-first-sightings")
    return run_first_sightings_stream(spark, table_path(root, "feed_responses"),
                                      f"{base}/table", f"{base}/checkpoint")


def stream_chart_moves(spark: SparkSession, root: str) -> DataFrame:
    """Movies entering, leaving and returning to the daily chart, from a stream of responses."""
    base = run_dir(spark, "stream-chart-moves")
    return run_chart_moves_stream(spark, table_path(root, "feed_responses"), f"{base}/table", f"{base}/checkpoint")


def stream_upsert_movie_codes(spark: SparkSession, root: str) -> DataFrame:
    """The movie code table, with registry batches applied as they stream in."""
    base = run_dir(spark, "stream-code-upsert")
    return run_code_upsert_stream(spark, read_table(spark, root, "movie_code"),
                                  table_path(root, "registry_rows"), f"{base}/table", f"{base}/checkpoint")


# Once every row has arrived, each stream's table equals its batch job's result.
STREAM_CRAWL_DAY_STATUS_SQL = CRAWL_DAY_STATUS_SQL
STREAM_FIRST_SIGHTINGS_SQL = COLLECT_FIRST_SIGHTINGS_SQL
STREAM_UPSERT_MOVIE_CODES_SQL = UPSERT_MOVIE_CODES_SQL
STREAM_CHART_MOVES_SQL = CHART_MOVES_SQL

"""Feed jobs over landed daily box-office responses under ``root``.

The ``*_SQL`` constants state in DuckDB SQL what the jobs return, over the
same tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import feed as OF
from marquee.session import run_dir, work_dir
from marquee.sources.csv_files import read_csv_layout, write_csv_layout
from marquee.sources.feed_source import land_daily_feed
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


def crawl_day_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and list length of every fetched (crawl, day)."""
    return OF.crawl_day_status(_responses(spark, root))


def feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every list entry of every successful day, in list order."""
    return OF.feed_entries(_responses(spark, root))


def crawl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """The figures a crawl run reports."""
    return OF.crawl_run_summary(_responses(spark, root))


def feed_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of the collection range still lacking a successful fetch."""
    return OF.feed_gap_days(spark, _responses(spark, root))


def daily_feed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily audience and sales per movie from the newest successful fetch of each day."""
    return OF.daily_feed_sales(_responses(spark, root))


def weekly_box_office(spark: SparkSession, root: str) -> DataFrame:
    """Weekly chart: audience, sales and rank per movie from the daily feed."""
    return OF.weekly_box_office(_responses(spark, root))


def recrawl_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges with which each crawl must be started again to fetch its failed days."""
    return OF.recrawl_ranges(_responses(spark, root))


def feed_sales_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The feed's daily figures summed per movie and month beside the stored monthly sales."""
    return OF.feed_sales_agreement(OF.daily_feed_sales(_responses(spark, root)),
                                   read_table(spark, root, "movie_sales"))


def export_registry(registry: DataFrame, folder: str, single_file: bool = False) -> tuple[str, int]:
    """Export the registry CSV (header, byte-order mark, CRLF) sorted by code.

    Each export goes to a new subfolder of ``folder`` named by its UTC time.
    ``current_registry`` reads the newest one, so it replaces the earlier ones
    for readers, while nothing already written is removed. Returns the
    export's path and the number of movies in it, counted from the written
    files.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{folder.rstrip('/')}/export={stamp}-{uuid.uuid4().hex[:8]}"
    write_csv_layout(registry.orderBy("movie_cd"), path, "registry", single_file=single_file)
    n = registry.sparkSession.read.option("header", True).csv(path).count()
    log.info("collected %d movies into %s", n, path)
    return path, n


def current_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The newest registry export under ``folder``; an export that is still being written does not count."""
    # Only file names are listed here; no file is opened.
    newest = spark.read.format("binaryFile").load(folder).agg(F.max("export")).first()[0]
    return read_csv_layout(spark, f"{folder.rstrip('/')}/export={newest}", "registry")


def collect_first_sightings(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    """The movie registry: one row per code with its first sighting.

    The job reads responses with their declared schema, classifies each day,
    drops entries without code or name, keeps each code's earliest sighting,
    exports the registry CSV (to ``export_to``, or a new folder under the
    session's work folder; each run adds a newer export) and logs the number
    of movies collected.
    """
    work_dir(spark)
    # Computed once: the export and the returned registry read the same copy.
    registry = OF.collect_first_sightings(_responses(spark, root)).checkpoint(eager=True)
    export_registry(registry, export_to or run_dir(spark, "registry-csv"))
    return registry


def run_crawl(spark: SparkSession, transport, start: str, end: str, landing: str, export_to: str,
              crawl_id: int, today=None, pause_s: float = 0.2, tasks: int | None = None) -> tuple[DataFrame, int]:
    """One crawl end to end: fetch every day from ``start`` to the earlier of
    ``end`` and yesterday, land the raw responses under ``landing``, rebuild the
    first-sightings registry from everything landed so far and export it.

    Returns the registry and the number of movies collected.
    """
    days = OF.date_spine(spark, start, end, today=today)
    land_daily_feed(spark, days, transport, crawl_id, landing, pause_s, tasks)
    landed = spark.read.schema(schemas.FEED_RESPONSES).parquet(landing).select(
        *schemas.FEED_RESPONSES.fieldNames())
    registry = OF.collect_first_sightings(landed, start.replace("-", ""), end.replace("-", ""))
    _, n = export_registry(registry, export_to)
    return registry, n


# --------------------------------------------------------------------------- DuckDB statements

# One row per (crawl, day) with the body checked as JSON.
_CLASSIFIED = """
    WITH r AS (SELECT DISTINCT ON (crawl_id, target_date) *,
                      CASE WHEN json_valid(body) THEN body END AS vb
               FROM feed_responses)
    SELECT crawl_id, target_date, fetched_at, vb,
           CASE WHEN http_status IS NULL AND lower(error) LIKE '%timeout%' THEN 'timeout'
                WHEN http_status IS NULL THEN 'request_error'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN vb IS NULL OR json_type(vb) <> 'OBJECT' THEN 'data_error'
                WHEN list_contains(json_keys(vb), 'faultInfo') THEN 'data_error'
                WHEN coalesce(json_type(vb, '$.boxOfficeResult'), '') <> 'OBJECT' THEN 'data_error'
                ELSE 'ok' END AS status
    FROM r
"""

CRAWL_DAY_STATUS_SQL = f"""
    SELECT crawl_id, target_date, status,
           CAST(CASE WHEN status = 'ok' AND json_type(vb, '$.boxOfficeResult.dailyBoxOfficeList') = 'ARRAY'
                     THEN json_array_length(vb, '$.boxOfficeResult.dailyBoxOfficeList') ELSE 0 END AS INTEGER)
             AS n_rows
    FROM ({_CLASSIFIED}) c
"""

FEED_ENTRIES_SQL = f"""
    WITH ok AS (
        SELECT crawl_id, target_date, fetched_at, vb,
               CASE WHEN json_type(vb, '$.boxOfficeResult.dailyBoxOfficeList') = 'ARRAY'
                    THEN json_array_length(vb, '$.boxOfficeResult.dailyBoxOfficeList') ELSE 0 END AS n
        FROM ({_CLASSIFIED}) c WHERE status = 'ok'),
    p AS (SELECT crawl_id, target_date, fetched_at, vb, unnest(range(0, CAST(n AS BIGINT))) AS i FROM ok)
    SELECT crawl_id, target_date, CAST(i + 1 AS INTEGER) AS position,
           json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].movieCd') AS movie_cd,
           json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].movieNm') AS movie_nm,
           json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].openDt') AS open_dt,
           json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].rank') AS rank,
           fetched_at
    FROM p
"""

COLLECT_FIRST_SIGHTINGS_SQL = f"""
    WITH e AS ({FEED_ENTRIES_SQL}),
    k AS (SELECT * FROM e WHERE length(movie_cd) > 0 AND length(movie_nm) > 0
          AND target_date BETWEEN '20260101' AND '20260730'),
    r AS (SELECT *, row_number() OVER (PARTITION BY movie_cd
                                       ORDER BY target_date, position, fetched_at, crawl_id) AS rn FROM k)
    SELECT movie_cd, movie_nm, coalesce(open_dt, '') AS open_dt, target_date AS first_collected_dt
    FROM r WHERE rn = 1 ORDER BY movie_cd
"""

CRAWL_RUN_SUMMARY_SQL = f"""
    WITH d AS ({CRAWL_DAY_STATUS_SQL}),
    e AS ({FEED_ENTRIES_SQL}),
    m AS (SELECT crawl_id, count(DISTINCT movie_cd) AS movies FROM e
          WHERE length(movie_cd) > 0 AND length(movie_nm) > 0 GROUP BY crawl_id)
    SELECT d.crawl_id,
           CAST(count(*) AS BIGINT) AS days_requested,
           CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS requests_ok,
           CAST(coalesce(sum(n_rows) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS entries,
           CAST(coalesce(any_value(m.movies), 0) AS BIGINT) AS movies_collected,
           min(target_date) AS first_day, max(target_date) AS last_day
    FROM d LEFT JOIN m ON d.crawl_id = m.crawl_id
    GROUP BY d.crawl_id
"""

FEED_GAP_DAYS_SQL = f"""
    WITH c AS ({_CLASSIFIED}),
    days AS (SELECT strftime(d, '%Y%m%d') AS target_date
             FROM generate_series(DATE '2026-01-01', DATE '2026-07-30', INTERVAL 1 DAY) t(d)),
    agg AS (SELECT target_date, count(*) FILTER (WHERE status = 'ok') AS ok_fetches, count(*) AS attempts,
                   arg_max(status, (fetched_at, crawl_id)) AS last_status
            FROM c GROUP BY target_date)
    SELECT days.target_date, CAST(coalesce(agg.attempts, 0) AS BIGINT) AS attempts, agg.last_status
    FROM days LEFT JOIN agg ON days.target_date = agg.target_date
    WHERE coalesce(agg.ok_fetches, 0) = 0
    ORDER BY days.target_date
"""

DAILY_FEED_SALES_SQL = f"""
    WITH c AS ({_CLASSIFIED}),
    newest AS (SELECT target_date, max({{'f': fetched_at, 'c': crawl_id}}) AS n FROM c
               WHERE status = 'ok' GROUP BY target_date),
    ok AS (SELECT c.crawl_id, c.target_date, c.vb,
                  CASE WHEN json_type(c.vb, '$.boxOfficeResult.dailyBoxOfficeList') = 'ARRAY'
                       THEN json_array_length(c.vb, '$.boxOfficeResult.dailyBoxOfficeList') ELSE 0 END AS len
           FROM c JOIN newest ON c.target_date = newest.target_date
                              AND c.fetched_at = newest.n.f AND c.crawl_id = newest.n.c
           WHERE c.status = 'ok'),
    p AS (SELECT target_date, vb, unnest(range(0, CAST(len AS BIGINT))) AS i FROM ok),
    e AS (SELECT target_date, i,
                 json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].movieCd') AS movie_cd,
                 json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].movieNm') AS movie_nm,
                 json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].rank') AS rank,
                 json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].salesAmt') AS sa,
                 json_extract_string(vb, '$.boxOfficeResult.dailyBoxOfficeList[' || i || '].audiCnt') AS ac
          FROM p),
    k AS (SELECT *, row_number() OVER (PARTITION BY target_date, movie_cd ORDER BY i) AS rn FROM e
          WHERE length(movie_cd) > 0 AND length(movie_nm) > 0)
    SELECT target_date, movie_cd, movie_nm,
           CASE WHEN regexp_full_match(trim(rank), '[+-]?[0-9]+') THEN TRY_CAST(trim(rank) AS INTEGER) END AS rank,
           CASE WHEN regexp_full_match(trim(sa), '[+-]?[0-9]+') THEN TRY_CAST(trim(sa) AS BIGINT) END AS sales_amount,
           CASE WHEN regexp_full_match(trim(ac), '[+-]?[0-9]+') THEN TRY_CAST(trim(ac) AS BIGINT) END AS audience_count
    FROM k WHERE rn = 1
"""

FEED_SALES_AGREEMENT_SQL = f"""
    WITH d AS ({DAILY_FEED_SALES_SQL}),
    f AS (SELECT movie_cd AS movie_id, substr(target_date, 1, 4) || '-' || substr(target_date, 5, 2) AS month,
                 CAST(count(*) AS BIGINT) AS feed_days, CAST(sum(sales_amount) AS BIGINT) AS feed_sales_amount,
                 CAST(sum(audience_count) AS BIGINT) AS feed_audience_count
          FROM d GROUP BY 1, 2),
    s AS (SELECT DISTINCT ON (movie_id, month) movie_id, month, sales_amount, audience_count FROM movie_sales)
    SELECT f.movie_id, f.month, f.feed_days, f.feed_sales_amount, s.sales_amount AS stored_sales_amount,
           f.feed_audience_count, s.audience_count AS stored_audience_count
    FROM f JOIN s ON f.movie_id = s.movie_id AND f.month = s.month
"""

RECRAWL_RANGES_SQL = f"""
    WITH f AS (SELECT DISTINCT crawl_id, CAST(try_strptime(target_date, '%Y%m%d') AS DATE) AS day
               FROM ({_CLASSIFIED}) WHERE status <> 'ok' AND try_strptime(target_date, '%Y%m%d') IS NOT NULL),
    g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY crawl_id ORDER BY day) AS INTEGER) AS stretch FROM f),
    p AS (SELECT *, (day - min(day) OVER (PARTITION BY crawl_id, stretch)) // 7 AS part FROM g)
    SELECT crawl_id, strftime(min(day), '%Y%m%d') AS start_date, strftime(max(day), '%Y%m%d') AS end_date,
           CAST(count(*) AS INTEGER) AS days
    FROM p GROUP BY crawl_id, stretch, part
"""

CHART_MOVES_SQL = f"""
    WITH c AS ({_CLASSIFIED}),
    newest AS (SELECT target_date, arg_max(vb, (fetched_at, crawl_id)) AS vb FROM c WHERE status = 'ok' GROUP BY 1),
    e AS (SELECT CAST(try_strptime(target_date, '%Y%m%d') AS DATE) AS day,
                 unnest(CASE WHEN json_type(vb, '$.boxOfficeResult.dailyBoxOfficeList') = 'ARRAY'
                             THEN CAST(json_extract(vb, '$.boxOfficeResult.dailyBoxOfficeList[*]') AS JSON[]) END) AS e
          FROM newest),
    k AS (SELECT DISTINCT day, json_extract_string(e, '$.movieCd') AS movie_cd FROM e
          WHERE day IS NOT NULL AND length(json_extract_string(e, '$.movieCd')) > 0
            AND length(json_extract_string(e, '$.movieNm')) > 0
            AND json_type(e, '$.movieCd') = 'VARCHAR' AND json_type(e, '$.movieNm') = 'VARCHAR'),
    d AS (SELECT day, row_number() OVER (ORDER BY day) AS at FROM (SELECT DISTINCT day FROM k)),
    x AS (SELECT k.movie_cd, d.day, d.at FROM k JOIN d ON k.day = d.day)
    SELECT x.day, x.movie_cd,
           CASE WHEN EXISTS (SELECT 1 FROM x y WHERE y.movie_cd = x.movie_cd AND y.at < x.at) THEN 'returned' ELSE 'entered' END AS move
    FROM x WHERE NOT EXISTS (SELECT 1 FROM x y WHERE y.movie_cd = x.movie_cd AND y.at = x.at - 1)
    UNION ALL
    SELECT d.day, x.movie_cd, 'left' FROM x JOIN d ON d.at = x.at + 1
    WHERE NOT EXISTS (SELECT 1 FROM x y WHERE y.movie_cd = x.movie_cd AND y.at = x.at + 1)
"""

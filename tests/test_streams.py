"""Streaming jobs: whole-table runs against DuckDB, and stop/resume with out-of-order arrivals."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import feed as OF
from marquee.operators import registry as OR
from marquee.plans import streams as P
from marquee.streaming.change_log import stream_source
from marquee.streaming.feed_stream import run_chart_moves_stream, run_crawl_status_stream, run_first_sightings_stream
from marquee.streaming.registry_stream import refused_log, run_code_upsert_stream
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (P.stream_crawl_day_status, P.STREAM_CRAWL_DAY_STATUS_SQL),
    (P.stream_first_sightings, P.STREAM_FIRST_SIGHTINGS_SQL),
    (P.stream_upsert_movie_codes, P.STREAM_UPSERT_MOVIE_CODES_SQL),
    (P.stream_chart_moves, P.STREAM_CHART_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, job, sql):
    root = sf_dir("odd")
    assert_matches(job(spark, root), root, sql)


def _arrivals(spark, df, order_col, pieces, landing):
    """Land ``df`` in ``pieces`` files, newest ``order_col`` first (so early days arrive late)."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(F.desc(order_col))))
    for i in range(1, pieces + 1):
        yield lambda i=i: (ranked.where(F.col("_piece") == i).drop("_piece")
                           .coalesce(1).write.parquet(f"{landing}/arrival={i}"))


def test_first_sightings_resume_out_of_order(spark, tmp_path):
    root = sf_dir("sf0.01")
    feed = spark.read.parquet(f"{root}/feed_responses.parquet")
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck")
    for land in _arrivals(spark, feed, "target_date", 3, landing):
        land()
        got = run_first_sightings_stream(spark, landing, table, ck)
    expected = OF.collect_first_sightings(feed)
    assert sorted(got.collect()) == sorted(expected.collect())
    # A rerun with nothing new changes nothing.
    again = run_first_sightings_stream(spark, landing, table, ck)
    assert sorted(again.collect()) == sorted(expected.collect())


def test_crawl_status_resume_without_repeats(spark, tmp_path):
    root = sf_dir("odd")
    feed = spark.read.parquet(f"{root}/feed_responses.parquet")
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck")
    for land in _arrivals(spark, feed, "fetched_at", 3, landing):
        land()
        got = run_crawl_status_stream(spark, landing, table, ck)
    assert sorted(got.collect()) == sorted(OF.crawl_day_status(feed).collect())


def test_code_upsert_resume_with_late_batches(spark, tmp_path):
    root = sf_dir("sf0.01")
    codes = spark.read.parquet(f"{root}/movie_code.parquet")
    reg = spark.read.parquet(f"{root}/registry_rows.parquet")
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck")
    # Whole batches per arrival, later batches first.
    batches = reg.select("batch_id", "batch_at").distinct().withColumn(
        "_piece", F.ntile(3).over(Window.orderBy(F.desc("batch_at"), F.desc("batch_id"))))
    tagged = reg.join(batches.select("batch_id", "_piece"), "batch_id")
    for i in (1, 2, 3):
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{landing}/arrival={i}")
        got = run_code_upsert_stream(spark, codes, landing, table, ck)
    expected = OR.upsert_movie_codes(codes, reg)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(r.batch_id for r in refused_log(spark, table).collect()) == \
        sorted(r.batch_id for r in OR.refused_batches(reg).collect())


def test_chart_moves_are_corrected_by_late_days_and_newer_fetches(spark, tmp_path):
    # Made-up charts: day, hour of the fetch, movie codes.
    def land(i, *charts):
        rows = [(1, f"2026010{day}", dt.datetime(2026, 2, 1, hour), 200, None, json.dumps({"boxOfficeResult": {"dailyBoxOfficeList": [
            {"movieCd": c, "movieNm": "x"} for c in codes]}})) for day, hour, codes in charts]
        spark.createDataFrame(rows, schemas.FEED_RESPONSES).write.parquet(str(tmp_path / "landing" / f"arrival={i}"))
        got = run_chart_moves_stream(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck"))
        return sorted((r["day"].day, r["movie_cd"], r["move"]) for r in got.collect())

    assert land(1, (1, 1, "AB"), (5, 1, "A"), (6, 1, "")) == [(1, "A", "entered"), (1, "B", "entered"), (5, "B", "left")]
    # A late day between the two: B stays a day longer, A drops out and comes back.
    late = [(1, "A", "entered"), (1, "B", "entered"), (3, "A", "left"), (5, "A", "returned"), (5, "B", "left")]
    assert land(2, (3, 1, "B"), (1, 1, "AB")) == late
    # A newer fetch of the first day, and an older one of the last day that changes nothing.
    assert land(3, (1, 2, "B"), (5, 0, "C")) == [(1, "B", "entered"), (5, "A", "entered"), (5, "B", "left")]


def test_stream_source_globs_a_single_file(spark, tmp_path):
    folder = str(tmp_path / "landing")
    spark.createDataFrame([(1,)], "x int").write.parquet(folder)
    assert stream_source(spark, folder) == folder
    f = sf_dir("sf0.01") + "/feed_responses.parquet"
    assert stream_source(spark, f) == f[:-1] + "[t]"

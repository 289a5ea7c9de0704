"""Feed classification and first sightings on invented responses, one per failure kind."""

from __future__ import annotations

import datetime as dt
import json

from marquee.operators import feed as OF
from marquee.schemas import FEED_RESPONSES


def _body(entries, fault=False, with_list=True):
    result = {"dailyBoxOfficeList": [
        {k: v for k, v in zip(("movieCd", "movieNm", "openDt"), e) if v is not None} for e in entries
    ]} if with_list else {}
    out = {"boxOfficeResult": result}
    if fault:
        out["faultInfo"] = {"message": "made-up fault"}
    return json.dumps(out, ensure_ascii=False)


def _responses(spark):
    # Responses made up for the test, including a body cut off on purpose.
    t = dt.datetime(2026, 2, 1, 9)
    rows = [
        (1, "20260101", t, 200, None, _body([("B", "", "2026-01-01"), ("A", "First", "2025-12-24"),
                                             ("A", "Second", "2025-12-25")])),
        (1, "20260102", t, 200, None, _body([("C", "Lost", "2026-01-02")], fault=True)),
        (1, "20260103", t, 200, None, _body([("A", "Renamed", "2025-12-24"), ("B", "Late", None)])),
        (1, "20260104", t, 200, None, _body([], with_list=False)),
        (1, "20260105", t, 200, None, "{}"),
        (1, "20260106", t, None, "timeout after 15s", None),
        (1, "20260107", t, 500, "HTTP 500", "<html>500</html>"),
        (1, "20260108", t, None, "connection reset by peer", None),
        (1, "20260109", t, 200, None, '{"boxOfficeResult": {"dailyBoxOfficeList": [{"movieCd": "D", "mo'),
        (1, "20260110", t, 200, None, '{"faultInfo": null}'),
        (1, "20260111", t, 200, None, '{"boxOfficeResult": {"dailyBoxOfficeList": null}}'),
        (1, "20260112", t, 200, None, '{"boxOfficeResult": null}'),
        (1, "20260114", t, 200, None, _body([("Q", "Trailing", "")]) + " <!-- cache -->"),
        # The same day landed twice, and a later crawl with an earlier day for code E.
        (1, "20260113", t, 200, None, _body([("E", "  ", "")])),
        (1, "20260113", t, 200, None, _body([("E", "  ", "")])),
        (2, "20260101", t + dt.timedelta(days=30), 200, None, _body([("Z", "Back-filled", "2025-11-01"),
                                                                     ("E", "Earlier", "")])),
    ]
    return spark.createDataFrame(rows, FEED_RESPONSES)


def test_day_status_and_counts(spark):
    got = {(r.crawl_id, r.target_date): (r.status, r.n_rows)
           for r in OF.crawl_day_status(_responses(spark)).collect()}
    assert got == {
        (1, "20260101"): ("ok", 3), (1, "20260102"): ("data_error", 0), (1, "20260103"): ("ok", 2),
        (1, "20260104"): ("ok", 0), (1, "20260105"): ("data_error", 0), (1, "20260106"): ("timeout", 0),
        (1, "20260107"): ("http_error", 0), (1, "20260108"): ("request_error", 0),
        (1, "20260109"): ("data_error", 0), (1, "20260110"): ("data_error", 0),
        (1, "20260111"): ("ok", 0), (1, "20260112"): ("data_error", 0), (1, "20260113"): ("ok", 1),
        (1, "20260114"): ("data_error", 0),
        (2, "20260101"): ("ok", 2),
    }


def test_first_sightings_keep_earliest_day_then_position(spark):
    got = {r.movie_cd: (r.movie_nm, r.open_dt, r.first_collected_dt)
           for r in OF.collect_first_sightings(_responses(spark)).collect()}
    assert got == {
        "A": ("First", "2025-12-24", "20260101"),
        "B": ("Late", "", "20260103"),
        "Z": ("Back-filled", "2025-11-01", "20260101"),
        "E": ("Earlier", "", "20260101"),
    }


def test_entries_keep_list_order_and_missing_fields(spark):
    rows = OF.feed_entries(_responses(spark)).where("crawl_id = 1 AND target_date = '20260103'").collect()
    got = sorted((r.position, r.movie_cd, r.movie_nm, r.open_dt) for r in rows)
    assert got == [(1, "A", "Renamed", "2025-12-24"), (2, "B", "Late", None)]


def test_run_summary_counts_successes_only(spark):
    got = {r.crawl_id: r for r in OF.crawl_run_summary(_responses(spark)).collect()}
    one = got[1]
    assert (one.days_requested, one.requests_ok, one.entries, one.movies_collected) == (14, 5, 6, 3)
    assert (one.first_day, one.last_day) == ("20260101", "20260114")


def test_gap_days_list_unfetched_and_failed_days(spark):
    gaps = {r.target_date: (r.attempts, r.last_status)
            for r in OF.feed_gap_days(spark, _responses(spark), "20260101", "20260115").collect()}
    assert gaps["20260102"] == (1, "data_error")
    assert gaps["20260106"] == (1, "timeout")
    assert gaps["20260114"] == (1, "data_error")
    assert gaps["20260115"] == (0, None)
    assert "20260101" not in gaps and "20260111" not in gaps


def test_heavily_repeated_landing_changes_nothing(spark):
    from pyspark.sql import functions as F

    from tests.conftest import sf_dir

    feed = spark.read.parquet(f"{sf_dir('sf0.01')}/feed_responses.parquet")
    hot = feed.where("http_status = 200").orderBy("crawl_id", "target_date").limit(1)
    # One landed row repeated until it is about a third of all rows.
    copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(180)))).drop("_k")
    skewed = feed.unionByName(copies).repartition(8)
    for job in (OF.crawl_day_status, OF.feed_entries):
        assert sorted(job(skewed).collect()) == sorted(job(feed).collect())
    assert sorted(OF.collect_first_sightings(skewed).collect()) == sorted(OF.collect_first_sightings(feed).collect())
    assert sorted(OF.crawl_run_summary(skewed).collect()) == sorted(OF.crawl_run_summary(feed).collect())

"""The feed fetcher with an in-process transport, and the date spine."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pytest

from marquee.operators import feed as OF
from marquee.sources.feed_source import DailyFeed, Response, fetch_daily_feed


@dataclass(frozen=True)
class ScriptedTransport:
    """Answers from a fixed script; the key is made up for the test."""

    key: str = "made-up-key-123"

    def fetch(self, target_date: str) -> Response:
        script = {
            "20260101": Response(200, '{"boxOfficeResult": {"dailyBoxOfficeList": []}}', None),
            "20260102": Response(None, None, "timeout after 15s"),
            "20260103": Response(500, "<html>500</html>", "HTTP 500"),
            "20260104": Response(None, None, f"connection refused for key={self.key}"),
        }
        return script.get(target_date, Response(404, None, "HTTP 404"))


def test_spine_caps_at_yesterday_and_guards_order(spark):
    days = OF.date_spine(spark, "20260101", "20260110", today=dt.date(2026, 1, 5))
    assert [r.target_date for r in days.collect()] == ["20260101", "20260102", "20260103", "20260104"]
    assert OF.date_spine(spark, "20260201", "20260210", today=dt.date(2026, 1, 5)).count() == 0
    with pytest.raises(ValueError):
        OF.date_spine(spark, "20260110", "20260101")


def test_fetch_lands_one_row_per_day_and_scrubs_key(spark):
    days = OF.date_spine(spark, "20260101", "20260105")
    landed = fetch_daily_feed(spark, days, ScriptedTransport(), crawl_id=7, pause_s=0.0, tasks=2)
    rows = {r.target_date: r for r in landed.collect()}
    assert sorted(rows) == ["20260101", "20260102", "20260103", "20260104", "20260105"]
    assert all(r.crawl_id == 7 for r in rows.values())
    assert "made-up-key" not in rows["20260104"].error
    status = {r.target_date: r.status for r in OF.crawl_day_status(landed).collect()}
    assert status == {"20260101": "ok", "20260102": "timeout", "20260103": "http_error",
                      "20260104": "request_error", "20260105": "http_error"}


class ScriptedFeed(DailyFeed):
    """The feed with scripted answers instead of a service."""

    @classmethod
    def name(cls) -> str:
        return "scripted_feed"

    def transport(self):
        return ScriptedTransport()


def test_feed_is_a_data_source(spark):
    spark.dataSource.register(ScriptedFeed)
    feed = spark.read.format("scripted_feed").options(start="20260101", end="20260105", crawl_id="7", tasks="2", pause="0").load()
    assert feed.rdd.getNumPartitions() == 2
    rows = {r.target_date: r for r in feed.collect()}
    assert sorted(rows) == ["20260101", "20260102", "20260103", "20260104", "20260105"]
    assert rows["20260101"].http_status == 200 and rows["20260102"].http_status is None and rows["20260101"].crawl_id == 7
    assert "made-up-key" not in rows["20260104"].error
    assert {r.status for r in OF.crawl_day_status(feed).collect()} == {"ok", "timeout", "http_error", "request_error"}
    future = spark.read.format("scripted_feed").options(start="29990101", end="29990105", pause="0").load()
    assert future.count() == 0
    with pytest.raises(Exception, match="is after end"):
        spark.read.format("scripted_feed").options(start="20260105", end="20260101").load().count()


def test_month_predicates_cover_every_row_once():
    from marquee.sources.jdbc import month_predicates

    preds = month_predicates(["2026-01", "2026-02"])
    assert preds == ["month = '2026-01'", "month = '2026-02'",
                     "month IS NULL OR month NOT IN ('2026-01', '2026-02')"]
    assert month_predicates([]) == ["1 = 1"]


def test_crawl_end_to_end(spark, tmp_path):
    import os

    from marquee.plans.feed import run_crawl

    landing, out = str(tmp_path / "landing"), str(tmp_path / "registry")
    registry, n = run_crawl(spark, ScriptedTransport(), "20260101", "20260110", landing, out,
                            crawl_id=1, today=dt.date(2026, 1, 6), pause_s=0.0, tasks=2)
    assert n == registry.count() == 0  # the scripted day with a list has no entries
    assert sorted(os.listdir(landing)) == ["crawl_id=1"]
    landed = spark.read.parquet(landing)
    assert landed.count() == 5


@dataclass(frozen=True)
class ListTransport:
    """Every day lists the same two made-up movies; day 3 renames one."""

    def fetch(self, target_date: str) -> Response:
        name = "Renamed" if target_date == "20260103" else "Alpha"
        body = ('{"boxOfficeResult": {"dailyBoxOfficeList": ['
                f'{{"movieCd": "M1", "movieNm": "{name}", "openDt": "2025-12-30"}}, '
                f'{{"movieCd": "M{target_date[-1]}", "movieNm": "Day {target_date}"}}]}}}}')
        return Response(200, body, None)


def test_crawl_registry_from_two_crawls(spark, tmp_path):
    from marquee.plans.feed import run_crawl

    landing = str(tmp_path / "landing")
    run_crawl(spark, ListTransport(), "20260103", "20260104", landing, str(tmp_path / "r1"),
              crawl_id=1, pause_s=0.0, tasks=2)
    registry, n = run_crawl(spark, ListTransport(), "20260101", "20260104", landing, str(tmp_path / "r2"),
                            crawl_id=2, pause_s=0.0, tasks=2)
    got = {r.movie_cd: (r.movie_nm, r.open_dt, r.first_collected_dt) for r in registry.collect()}
    assert got["M1"] == ("Alpha", "2025-12-30", "20260101")
    assert got["M3"] == ("Day 20260103", "", "20260103")
    assert n == 4

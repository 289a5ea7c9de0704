"""The dashboard render agrees with the separate reports, and on invented rows
reproduces hand-computed figures for every report."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import reports as R
from marquee.plans.dashboard import dashboard_render, render_dashboard
from marquee.schemas import MOVIE_MASTER, MOVIE_SALES
from tests.conftest import sf_dir

T = dt.datetime(2026, 1, 1)


def _master(spark):
    # Movies and sales made up for the test.
    rows = [
        ("M1", "Alpha", "action,drama / released", "한국"),
        ("M2", "Beta", "melo/romance / released", " 미국 "),
        ("M3", "Alpha", "drama, drama / released", "일본"),
        ("M4", " ", None, None),
        ("M5", "Gamma", "melo/romance", ""),
        ("M6", "Delta", "horror / released", "한국"),
        ("M7", "Omega", "sf / released", "미국"),
    ]
    return spark.createDataFrame(
        [(i, n, None, None, None, None, g, nat, None, T, None, T, None) for i, n, g, nat in rows], MOVIE_MASTER)


def _sales(spark):
    rows = [("M1", "2026-01", 1000, 60, 5), ("M1", "2026-02", 500, 50, 4), ("M2", "2026-01", 800, 100, 9),
            ("M3", "2026-02", 300, 30, 2), ("M4", "2026-02", 70, 7, 1), ("M5", "2026-06", 35, 3, 1),
            ("M6", "2026-07", 900, 90, 8), ("M9", "2026-03", 400, 40, 3)]
    df = spark.createDataFrame(
        [(i, "x", m, s, 0.0, 0, a, 0, sc, 0, T, None, T, None) for i, m, s, a, sc in rows],
        "movie_id string, movie_name string, month string, sales_amount bigint, sales_share double, "
        "cumulative_sales_amount bigint, audience_count bigint, cumulative_audience_count bigint, "
        "screen_count int, screening_count bigint, created_at timestamp_ntz, created_by string, "
        "updated_at timestamp_ntz, updated_by string")
    return df.select(*[df[f.name].cast(f.dataType) for f in MOVIE_SALES.fields])


@pytest.fixture
def sm(spark):
    return _sales(spark), _master(spark)


def test_hand_computed_reports(sm):
    sales, master = sm
    assert [r.month for r in R.month_list(sales).collect()] == ["2026-01", "2026-02", "2026-03", "2026-06"]
    assert [r.genre for r in R.genre_list(sales, master).collect()] == ["action", "drama", "melo", "melo/romance"]
    assert [tuple(r) for r in R.monthly_audience(sales, master).collect()] == \
        [("2026-01", 160), ("2026-02", 87), ("2026-06", 3)]
    assert [tuple(r) for r in R.nation_audience(sales, master).collect()] == \
        [("한국", 110), ("미국", 100), ("기타", 40)]
    share = [round(r.share_pct, 1) for r in R.nation_audience_share(R.nation_audience(sales, master)).collect()]
    assert share == [44.0, 40.0, 16.0]
    assert [tuple(r) for r in R.nation_sales(sales, master).collect()] == \
        [("한국", 1500), ("미국", 800), ("기타", 405)]
    assert [tuple(r) for r in R.genre_sales(sales, master).collect()] == \
        [("drama", 2100), ("action", 1500), ("melo/romance", 800), ("melo", 35)]
    k = R.dashboard_kpis(sales, master).first()
    assert (k.total_audience, k.movie_count, k.avg_sales, k.top_movie) == (250, 4, 450, "Beta")
    m4 = [r for r in R.movie_month_detail(sales, master).collect() if r.movie_id == "M4"][0]
    assert (m4.movie_name, m4.main_nation, m4.genre) == ("제목 없음", "미상", "미분류")


def test_hand_computed_filters(sm):
    sales, master = sm
    assert [tuple(r) for r in R.monthly_audience(sales, master, genres=["drama"]).collect()] == \
        [("2026-01", 60), ("2026-02", 80)]
    assert [tuple(r) for r in R.genre_sales(sales, master, genres=["drama"]).collect()] == [("drama", 2100)]
    all_listed = [r.genre for r in R.genre_list(sales, master).collect()]
    assert R.dashboard_kpis(sales, master, genres=all_listed).first().total_audience == 243
    assert R.kpis_all_genres_selected(sales, master).first().total_audience == 243
    k = R.dashboard_kpis(sales, master, months=["2026-07"]).first()
    assert (k.total_audience, k.movie_count, k.avg_sales, k.top_movie) == (0, 0, 0, "-")
    assert R.monthly_audience(sales, master, months=["2026-07"]).columns == ["month", "audience_count"]


def test_filters_never_repeat_rows(sm):
    sales, master = sm
    plain = R.movie_month_detail(sales, master, ordered=False).count()
    filtered = R.movie_month_detail(sales, master, genres=["drama", "action", "melo"], ordered=False).count()
    assert filtered <= plain


def test_render_agrees_with_reports(spark):
    root = sf_dir("sf0.01")
    page = dashboard_render(spark, root)
    sales = spark.read.parquet(f"{root}/movie_sales.parquet")
    master = spark.read.parquet(f"{root}/movie_master.parquet")
    kpi = {r.label: (r.x, r.text) for r in page.where("section = 'kpi'").collect()}
    k = R.kpis_all_genres_selected(sales, master).first()
    assert kpi["total_audience"][0] == k.total_audience
    assert kpi["top_movie"][1] == k.top_movie
    months = [r.label for r in page.where("section = 'month_option'").collect()]
    assert sorted(months) == [r.month for r in R.month_list(sales).collect()]
    total = sum(r.x for r in page.where("section = 'monthly_audience'").collect())
    assert total == k.total_audience
    nations = sum(r.x for r in page.where("section = 'nation_audience'").collect())
    assert nations == k.total_audience


def test_render_with_a_selection(sm):
    sales, master = sm
    page = render_dashboard(sales, master, months=["2026-01", " 2026-02 ", ""], genres=["drama"])
    got = {}
    for r in page.collect():
        got.setdefault(r.section, []).append(r)
    assert sorted(r.label for r in got["month_option"]) == ["2026-01", "2026-02", "2026-03", "2026-06"]
    assert sorted((r.label, r.x) for r in got["monthly_audience"]) == [("2026-01", 60.0), ("2026-02", 80.0)]
    assert [(r.label, r.x) for r in got["genre_sales"]] == [("drama", 2100.0)]
    kpi = {r.label: (r.x, r.text) for r in got["kpi"]}
    assert kpi["total_audience"][0] == 140 and kpi["movie_count"][0] == 1 and kpi["top_movie"][1] == "Alpha"
    assert sorted(r.movie_id for r in got["scatter"]) == ["M1", "M1", "M3"]

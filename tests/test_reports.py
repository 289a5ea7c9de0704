"""Dashboard reports against their DuckDB statements on the small test tables."""

from __future__ import annotations

import pytest

from marquee.plans import reports as P
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (P.month_list, P.MONTH_LIST_SQL, True),
    (P.genre_list, P.GENRE_LIST_SQL, True),
    (P.monthly_audience, P.MONTHLY_AUDIENCE_SQL, True),
    (P.nation_audience, P.NATION_AUDIENCE_SQL, False),
    (P.nation_sales, P.NATION_SALES_SQL, False),
    (P.genre_sales, P.GENRE_SALES_SQL, True),
    (P.movie_month_detail, P.MOVIE_MONTH_DETAIL_SQL, True),
    (P.dashboard_kpis, P.DASHBOARD_KPIS_SQL, False),
    (P.nation_audience_share, P.NATION_AUDIENCE_SHARE_SQL, False),
    (P.screen_audience_points, P.SCREEN_AUDIENCE_POINTS_SQL, False),
    (P.monthly_audience_any_genre, P.MONTHLY_AUDIENCE_ANY_GENRE_SQL, False),
    (P.genre_sales_selected, P.GENRE_SALES_SELECTED_SQL, False),
    (P.nation_sales_month_range, P.NATION_SALES_MONTH_RANGE_SQL, False),
    (P.kpis_all_genres_selected, P.KPIS_ALL_GENRES_SELECTED_SQL, False),
    (P.detail_months_and_genre, P.DETAIL_MONTHS_AND_GENRE_SQL, False),
    (P.genre_sales_months, P.GENRE_SALES_MONTHS_SQL, False),
    (P.audience_by_production_year, P.AUDIENCE_BY_PRODUCTION_YEAR_SQL, False),
    (P.sales_by_distributor, P.SALES_BY_DISTRIBUTOR_SQL, False),
    (P.distributor_monthly_share, P.DISTRIBUTOR_MONTHLY_SHARE_SQL, False),
    (P.genre_monthly_audience, P.GENRE_MONTHLY_AUDIENCE_SQL, False),
    (P.release_cohort_sales, P.RELEASE_COHORT_SALES_SQL, False),
    (P.uncatalogued_movies, P.UNCATALOGUED_MOVIES_SQL, False),
    (P.nation_monthly_sales, P.NATION_MONTHLY_SALES_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf, job, sql, ordered):
    root = sf_dir(sf)
    assert_matches(job(spark, root), root, sql, ordered=ordered)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_estimates_within_five_percent(spark, sf):
    from pyspark.sql import functions as F

    from marquee.operators import reports as R

    root = sf_dir(sf)
    sales = spark.read.parquet(f"{root}/movie_sales.parquet")
    master = spark.read.parquet(f"{root}/movie_master.parquet")
    exact = R.dashboard_kpis(sales, master).first().movie_count
    est = P.approx_movie_count(spark, root).first().movie_count_est
    assert abs(est - exact) <= 0.05 * exact
    exact_m = {r.month: r.n for r in R.joined_rows(sales, master).groupBy("month")
               .agg(F.count_distinct("movie_id").alias("n")).collect()}
    got = {r.month: r.movies_est for r in P.approx_monthly_movies(spark, root).collect()}
    assert set(got) == set(exact_m)
    assert all(abs(got[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)


def test_estimate_is_zero_without_rows(spark):
    from marquee.operators import reports as R

    root = sf_dir("sf0.01")
    sales = spark.read.parquet(f"{root}/movie_sales.parquet")
    master = spark.read.parquet(f"{root}/movie_master.parquet")
    empty = R.movie_month_detail(sales, master, months=["2026-07"], ordered=False)
    assert R.approx_movie_count(empty).first().movie_count_est == 0.0

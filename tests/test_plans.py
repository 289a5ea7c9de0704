"""Physical plan checks: filters reach the scan, scans read only needed columns,
reports stay in the JVM and never pair rows without a key."""

from __future__ import annotations

import pytest

from marquee.plans import feed, load, maintenance, registry, reports
from tests.conftest import sf_dir

REPORTS = [
    reports.monthly_audience, reports.nation_audience, reports.nation_sales, reports.genre_sales,
    reports.movie_month_detail, reports.dashboard_kpis, reports.genre_list,
    reports.monthly_audience_any_genre, reports.genre_sales_selected, reports.nation_sales_month_range,
    reports.kpis_all_genres_selected, reports.detail_months_and_genre, reports.genre_sales_months,
    reports.audience_by_production_year, reports.sales_by_distributor, reports.approx_monthly_movies,
    reports.distributor_monthly_share, reports.genre_monthly_audience, reports.nation_monthly_sales,
]
ALL = REPORTS + [
    reports.month_list, feed.crawl_day_status, feed.feed_entries, feed.crawl_run_summary,
    feed.feed_gap_days, registry.upsert_movie_codes, registry.registry_batch_effects,
    load.load_movie_master, load.load_movie_sales, load.load_movie_distribution,
    maintenance.validate_stored_tables, maintenance.load_join_audit, maintenance.movie_profile,
]


def physical(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def sales_scans(plan: str) -> list[str]:
    return [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "movie_sales" in ln]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_window_reaches_sales_scan(spark, job):
    plan = physical(job(spark, sf_dir("sf0.01")))
    scans = sales_scans(plan)
    assert scans, plan
    for s in scans:
        pushed = s.split("PushedFilters:")[1].split("ReadSchema:")[0]
        assert "GreaterThanOrEqual(month,2026-0" in pushed and "LessThanOrEqual(month,2026-0" in pushed, s


def test_sales_scan_reads_only_needed_columns(spark):
    plan = physical(reports.monthly_audience(spark, sf_dir("sf0.01")))
    for s in sales_scans(plan):
        read = s.split("ReadSchema:")[1]
        assert "cumulative" not in read and "created_at" not in read and "sales_share" not in read, read


@pytest.mark.parametrize("job", ALL, ids=[j.__name__ for j in ALL])
def test_no_python_udf_or_pairing_without_key(spark, job):
    plan = physical(job(spark, sf_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (bad, plan)


HOT_KEY_JOBS = [
    (feed.collect_first_sightings, "partial_min"),
    (registry.upsert_movie_codes, "partial_max"),
    (load.load_movie_master, "partial_max"),
    (load.load_movie_sales, "partial_max"),
    (reports.genre_sales, "partial_sum"),
    (feed.crawl_day_status, "partial_first"),
]


@pytest.mark.parametrize("job,partial", HOT_KEY_JOBS, ids=[j.__name__ for j, _ in HOT_KEY_JOBS])
def test_hot_keys_combine_before_the_shuffle(spark, job, partial):
    root = sf_dir("sf0.01")
    if job is registry.upsert_movie_codes:
        from marquee.operators import registry as OR
        df = OR.upsert_movie_codes(spark.read.parquet(f"{root}/movie_code.parquet"),
                                   spark.read.parquet(f"{root}/registry_rows.parquet"))
    elif job is feed.collect_first_sightings:
        from marquee.operators import feed as OF
        df = OF.collect_first_sightings(spark.read.parquet(f"{root}/feed_responses.parquet"))
    elif job is load.load_movie_master:
        from marquee.operators import conform as C
        df = C.master_rows(C.matched_catalog(spark.read.parquet(f"{root}/catalog_rows.parquet"),
                                             spark.read.parquet(f"{root}/movie_code.parquet")))
    elif job is load.load_movie_sales:
        from marquee.operators import conform as C
        df, _ = C.sales_rows(spark.read.parquet(f"{root}/chart_rows.parquet"),
                             spark.read.parquet(f"{root}/movie_master.parquet"))
    else:
        df = job(spark, root)
    plan = physical(df)
    assert partial in plan, plan


def test_feed_bodies_are_parsed_once(spark):
    from marquee.operators import feed as OF
    df = OF.collect_first_sightings(spark.read.parquet(f"{sf_dir('sf0.01')}/feed_responses.parquet"))
    plan = physical(df)
    assert plan.count("from_json(") == 1, plan


def test_window_prunes_month_partitions(spark, tmp_path):
    src = sf_dir("sf0.01")
    root = str(tmp_path / "tables")
    spark.read.parquet(f"{src}/movie_sales.parquet").write.partitionBy("month").parquet(
        f"{root}/movie_sales.parquet")
    spark.read.parquet(f"{src}/movie_master.parquet").write.parquet(f"{root}/movie_master.parquet")
    df = reports.monthly_audience(spark, root)
    plan = physical(df)
    scan = sales_scans(plan)[0]
    pruned = scan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "(month#" in pruned and ">= 2026-01" in pruned and "<= 2026-06" in pruned, scan
    expected = reports.monthly_audience(spark, src).collect()
    assert df.collect() == expected


def test_render_stores_nothing_and_sums_all_charts_at_once(spark):
    from marquee.plans.dashboard import dashboard_render

    plan = physical(dashboard_render(spark, sf_dir("sf0.01")))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    # Sales feed the two filter lists, the charts, the figures and the points; the month list needs no master.
    assert sum("movie_sales" in ln for ln in scans) == 5
    assert sum("movie_master" in ln for ln in scans) == 4
    assert "ExistingRDD" not in plan

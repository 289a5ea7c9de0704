"""Reports and load jobs on a few movies made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marquee import schemas
from marquee.operators import conform as C
from marquee.operators import feed as OF
from marquee.operators import integrity as I
from marquee.operators import reports as R
from marquee.operators import registry as OR
from marquee.plans import dashboard, load, maintenance, registry
from marquee.sources.tables import read_table, table_path, to_stored

T0 = dt.datetime(2026, 1, 1, 9)
KOREA, USA = schemas.NATION_KOREA, schemas.NATION_USA
OTHER = schemas.NATION_OTHER


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def store(name, columns, rows):
        to_stored(spark.createDataFrame(rows, columns), name, T0, "test").write.parquet(table_path(folder, name))

    store("movie_code", "movie_id string, movie_name string, release_date date", [
        ("A", "Ash", dt.date(2026, 1, 5)), ("B", "Bay", dt.date(2026, 1, 20)), ("C", "Cup", None), ("X", "Xen", None)])
    store("movie_master", "movie_id string, movie_name string, release_date date, production_year int, "
                          "genre_production_status string, main_nation string", [
        ("A", "Ash", dt.date(2026, 1, 5), 2025, "드라마,액션 / 개봉", KOREA),
        ("B", "Bay", dt.date(2026, 1, 20), 2025, "드라마 / 개봉", USA),
        ("C", "Old Cup", dt.date(2026, 2, 1), None, "공포 / 개봉", "France"),
        ("D", "B ay", dt.date(2025, 1, 1), 2024, "액션 / 개봉", KOREA)])
    store("movie_distribution", "movie_id string, movie_name string, distributor string", [
        ("A", "Ash", "P"), ("A", "Ash", "Q"), ("B", "Bay", "P")])
    store("movie_production", "movie_id string, movie_name string", [("A", "Ash"), ("B", "Bay ")])
    store("movie_sales", "movie_id string, movie_name string, month string, sales_amount bigint, audience_count bigint, screen_count int", [
        ("A", "Ash", "2026-01", 100, 10, 1), ("A", "Ash", "2026-02", 60, 6, 2), ("A", "Ash", "2026-03", 40, 4, 1),
        ("A", "Ash", "2026-04", 1000, 1, 1), ("B", "Bay", "2026-02", 240, 14, 3), ("C", "Cup", "2026-02", 100, 5, 1),
        ("C", "Cup", "", 7, 7, 7), ("X", "Xen", "2026-02", 460, 9, 1), ("Y", "Yak", "2026-07", 5, 5, 5)])
    chart = [  # month, title, release date, sales, audience
        ("2026-02", "A sh", "2026-01-05", "61", "7"), ("2026-05", "Ash", "", "5", "1"),
        ("2026-02", "Bay", "2026-01-20", "250", "15"), ("2026-03", "Bay", "", "1", "1"),
        (" ", "Ash", "", "1", "1"), ("2026-06", "Nobody", "", "1", "1"), ("2026-06", "Ash", "", "1.5", "1")]
    spark.createDataFrame([(m, "1", t, d, s, "5%", s, a, a, "1", "2", None, None, None) for m, t, d, s, a in chart],
                          "month string, rank string, movie_name string, release_date string, sales_amount string, "
                          "sales_share string, cumulative_sales_amount string, audience_count string, "
                          "cumulative_audience_count string, screen_count string, screening_count string, "
                          "main_nation string, nations string, distributors string",
                          ).write.parquet(table_path(folder, "chart_rows"))
    spark.createDataFrame([(1, 1, "B", "Bay II ", "2026-01-21", "20260101", T0), (2, 1, "A", "No", "", "20260101", T0),
                           (2, 2, "A", "No", "", "20260101", T0)], schemas.REGISTRY_ROWS).write.parquet(table_path(folder, "registry_rows"))

    def body(*entries):
        return json.dumps({"boxOfficeResult": {"dailyBoxOfficeList": [
            dict(zip(("movieCd", "movieNm", "openDt", "audiCnt", "salesAmt"), e)) for e in entries]}})

    later = T0 + dt.timedelta(days=9)
    spark.createDataFrame([
        (1, "20260101", T0, 200, None, body(("A", "Ash", "2026-01-05", "99", "99"))),
        (2, "20260101", later, 200, None, body(("A", " Ash! ", "soon", "3", "30"), ("B", "Bay", "", "5", "50"), ("A", "Ash", "", "2", "x"))),
        (3, "20260101", later + dt.timedelta(1), 500, "HTTP 500", None),
        (1, "20260104", T0, 200, None, body(("N", "New", "2026-01-04", 4, 40), (7, "Number", "", "9", "9"), ("O", {"a": 1}, "", "9", "9"))),
        (1, "20260105", T0, 200, None, body(("A", "Ash", "", "1", "10"))),
        (1, "20269999", T0, 200, None, body(("A", "Ash", "", "1", "10"))),
    ], schemas.FEED_RESPONSES).write.parquet(table_path(folder, "feed_responses"))
    return folder


@pytest.fixture(scope="module")
def tables(spark, root):
    return {name: read_table(spark, root, name) for name in schemas.SCHEMAS if name != "catalog_rows"}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reports_by_year_distributor_genre_and_nation(tables):
    sales, master, distribution = (tables[f"movie_{n}"] for n in ("sales", "master", "distribution"))
    assert rows(R.audience_by_production_year(sales, master)) == [(2025, 35, 1440, 2), (None, 5, 100, 1)]
    assert rows(R.sales_by_distributor(sales, master, distribution)) == [("P", 1440, 35, 2), ("Q", 1200, 21, 1)]
    february = R.distributor_monthly_share(sales, master, distribution).where("month = '2026-02'")
    assert rows(february) == [("2026-02", "P", 300, 400, 75.0), ("2026-02", "Q", 60, 400, 15.0)]
    february = R.genre_monthly_audience(sales, master).where("month = '2026-02'")
    assert rows(february) == [("2026-02", "공포", 5), ("2026-02", "드라마", 20), ("2026-02", "액션", 6)]
    february = R.nation_monthly_sales(sales, master).where("month = '2026-02'")
    assert set(rows(february)) == {("2026-02", KOREA, 60), ("2026-02", USA, 240), ("2026-02", OTHER, 100)}
    slider = R.nation_sales(sales.where(R.window_months_in_range("2026-02", "2026-03")), master)
    assert set(rows(slider)) == {(KOREA, 100), (USA, 240), (OTHER, 100)}
    points = R.screen_audience_points(R.movie_month_detail(sales, master, months=["2026-02"], ordered=False))
    assert (USA, "B", "2026-02", 3, 0.0014, 0.0000024) in rows(points)


def test_join_counts(tables):
    audit = I.load_join_audit(*(tables[f"movie_{n}"] for n in ("master", "distribution", "production", "sales")))
    assert rows(audit) == [(5, 4, 8)]


def test_release_cohorts_and_missing_movies(tables):
    sales, master = tables["movie_sales"], tables["movie_master"]
    assert rows(R.release_cohort_sales(sales, master)) == [("2025-01", 1, 0), ("2026-01", 2, 440), ("2026-02", 1, 100)]
    assert rows(R.uncatalogued_movies(sales, master, tables["movie_code"])) == [("X", "Xen", True, 1, 9, 460, 23.0)]


def test_slider_page(tables):
    page = dashboard.slider_page(tables["movie_sales"], tables["movie_master"], "2026-02", "2026-03", ["드라마", "액션"])
    assert set(rows(page)) == {
        ("kpi", "movie_count", 2, "2 편"), ("kpi", "total_audience", 24, "24 명"), ("kpi", "avg_sales", 113, "113 원"),
        ("kpi", "top_movie", None, "Bay"), ("monthly_audience", "2026-02", 20, None), ("monthly_audience", "2026-03", 4, None),
        ("nation_audience", KOREA, 10, "41.7%"), ("nation_audience", USA, 14, "58.3%"), ("nation_sales", KOREA, 100, None),
        ("nation_sales", USA, 240, None), ("genre_sales", "드라마", 340, None), ("genre_sales", "액션", 100, None)}
    empty = dashboard.slider_page(tables["movie_sales"], tables["movie_master"], "2026-06", "2026-06")
    assert set(rows(empty)) == {("kpi", "movie_count", 0, "0 편"), ("kpi", "total_audience", 0, "0 명"),
                                ("kpi", "avg_sales", 0, "0 원"), ("kpi", "top_movie", None, "-")}


def test_weekly_and_daily_charts(tables):
    first, second = dt.date(2025, 12, 29), dt.date(2026, 1, 5)
    weeks = {(r.week_start, r.movie_cd): (r.audience_count, r.sales_amount, r.week_rank)
             for r in OF.weekly_box_office(tables["feed_responses"]).collect()}
    assert weeks == {(first, "A"): (5, 30, 1), (first, "B"): (5, 50, 1), (first, "N"): (4, 40, 3), (second, "A"): (1, 10, 1)}
    daily = OF.daily_feed_sales(tables["feed_responses"]).where("target_date = '20260101'")
    assert rows(daily) == [("20260101", "A", " Ash! ", None, 30, 3), ("20260101", "B", "Bay", None, 50, 5)]
    agreement = OF.feed_sales_agreement(OF.daily_feed_sales(tables["feed_responses"]), tables["movie_sales"])
    assert rows(agreement) == [("A", "2026-01", 2, 40, 100, 4, 10)]


def test_feed_bodies_are_parsed_once(tables):
    for report in (OF.daily_feed_sales, OF.crawl_run_summary, OF.weekly_box_office):
        plan = report(tables["feed_responses"])._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1


def test_codes_follow_the_feed(spark, root, tmp_path):
    out = str(tmp_path / "codes")
    got = rows(registry.refresh_codes_from_feed(spark, root, snapshot_to=out))
    assert got == [("A", "Ash", dt.date(2026, 1, 5), "updated"), ("B", "Bay", None, "updated"), ("C", "Cup", None, "kept"),
                   ("N", "New", dt.date(2026, 1, 4), "inserted"), ("X", "Xen", None, "kept")]
    stored = {r.movie_id: r for r in read_table(spark, out, "movie_code").collect()}
    assert stored["A"].created_at == T0 < stored["A"].updated_at and stored["C"].updated_at == T0


def test_registry_changes_reach_every_copy(spark, root, tmp_path):
    out = str(tmp_path / "changed")
    assert rows(registry.propagate_registry_changes(spark, root, snapshot_to=out)) == sorted([
        ("movie_master", "B", None, "movie_name", "Bay", "Bay II"),
        ("movie_master", "B", None, "release_date", "2026-01-20", "2026-01-21"),
        ("movie_master", "C", None, "movie_name", "Old Cup", "Cup"),
        ("movie_master", "C", None, "release_date", "2026-02-01", None),
        ("movie_distribution", "B", "P", "movie_name", "Bay", "Bay II"),
        ("movie_production", "B", None, "movie_name", "Bay ", "Bay II"),
        ("movie_sales", "B", "2026-02", "movie_name", "Bay", "Bay II")], key=str)
    read_table(spark, root, "registry_rows").write.parquet(table_path(out, "registry_rows"))
    assert rows(registry.propagate_registry_changes(spark, out, snapshot_to=str(tmp_path / "again"))) == []
    assert {r.movie_id for r in read_table(spark, out, "movie_master").where("updated_at > created_at").collect()} == {"B", "C"}


def test_chart_load_can_be_repeated(spark, root, tmp_path):
    out = str(tmp_path / "merged")
    merged = load.merge_chart_sales(spark, root, snapshot_to=out)
    assert {(r.movie_id, r.month): (r.sales_amount, r.audience_count, r.outcome) for r in merged.collect()} == {
        ("A", "2026-01"): (100, 10, "kept"), ("A", "2026-02"): (61, 7, "replaced"), ("A", "2026-03"): (40, 4, "kept"),
        ("A", "2026-04"): (1000, 1, "kept"), ("A", "2026-05"): (5, 1, "inserted"), ("B", "2026-02"): (250, 15, "replaced"),
        ("C", "2026-02"): (100, 5, "kept"), ("C", ""): (7, 7, "kept"), ("X", "2026-02"): (460, 9, "kept"), ("Y", "2026-07"): (5, 5, "kept")}
    quarantine = spark.read.parquet(table_path(out, "quarantine"))
    assert rows(quarantine.select("movie_name", "reason")) == [
        ("Ash", C.BAD_NUMBER), ("Ash", C.BLANK_MONTH), ("Bay", C.AMBIGUOUS), ("Nobody", C.UNMATCHED)]
    for name in ("chart_rows", "movie_master"):
        spark.read.parquet(table_path(root, name)).write.parquet(table_path(out, name))
    again = load.merge_chart_sales(spark, out, snapshot_to=str(tmp_path / "again"))
    assert rows(again.drop("outcome")) == rows(merged.drop("outcome"))
    assert {r.outcome for r in again.collect()} == {"kept", "replaced"}


def test_movie_profiles(spark, root):
    assert rows(maintenance.movie_profile(spark, root)) == [
        ("A", "Ash", dt.date(2026, 1, 5), 2025, None, None, ["P", "Q"], 21, 1200, 4),
        ("B", "Bay", dt.date(2026, 1, 20), 2025, None, None, ["P"], 14, 240, 1),
        ("C", "Old Cup", dt.date(2026, 2, 1), None, None, None, [], 12, 107, 2),
        ("D", "B ay", dt.date(2025, 1, 1), 2024, None, None, [], 0, 0, 0)]


def test_codes_without_a_date_are_deleted_or_renamed(spark, root, tmp_path):
    out = str(tmp_path / "deleted")
    assert rows(maintenance.delete_movie_codes(spark, root, snapshot_to=out)) == [("C", "refused"), ("X", "deleted")]
    assert {r.movie_id for r in read_table(spark, out, "movie_code").collect()} == {"A", "B", "C"}
    out = str(tmp_path / "renamed")
    assert rows(maintenance.cascade_rekey_movies(spark, root, snapshot_to=out)) == [
        ("movie_code", "C", "RC", None), ("movie_code", "X", "RX", None), ("movie_master", "C", "RC", None)]
    assert {r.movie_id for r in read_table(spark, out, "movie_master").collect()} == {"A", "B", "RC", "D"}


def test_staged_chart_rows_keep_blank_months(spark, root):
    staged = load.conform_chart_rows(spark, root).groupBy("month").count().collect()
    assert {r["month"]: r["count"] for r in staged} == {"": 1, "2026-02": 2, "2026-03": 1, "2026-05": 1, "2026-06": 2}


def test_chart_rows_typed_summed_up_and_held_against_stored_sales(spark, root, tables):
    typed = C.conform_chart(tables["chart_rows"]).select("month", "title_key", "release_date", "sales_amount", "sales_share", "screening_count")
    assert {(*r[:4], float(r[4]), r[5]) for r in typed.collect()} == {
        ("2026-02", "Ash", dt.date(2026, 1, 5), 61, 5.0, 2), ("2026-05", "Ash", None, 5, 5.0, 2),
        ("2026-02", "Bay", dt.date(2026, 1, 20), 250, 5.0, 2), ("2026-03", "Bay", None, 1, 5.0, 2),
        ("", "Ash", None, 1, 5.0, 2), ("2026-06", "Nobody", None, 1, 5.0, 2), ("2026-06", "Ash", None, None, 5.0, 2)}
    assert rows(C.movie_chart_runs(tables["chart_rows"], tables["movie_master"])) == [("A", "Ash", "2026-02", "2026-06", 3, 1, 4)]
    assert rows(load.sales_load_conflicts(spark, root)) == [("A", "2026-02", 60, 61, 6, 7)]


def test_renames_between_batches(spark):
    batches = [T0 + dt.timedelta(days=i) for i in range(3)]
    listed = [(1, 1, "B", "Bay ", "", "20260101", batches[0]), (2, 1, "B", "Bay", " ", "20260101", batches[1]),
              (1, 2, "C", "Cup", "", "20260101", batches[0]), (2, 2, "C", "Cup", "2026-02-01", "20260101", batches[1]),
              (3, 1, "B", "Refused", "", "20260101", batches[2]), (3, 2, "B", "Twice", "", "20260101", batches[2])]
    assert rows(OR.registry_name_changes(spark.createDataFrame(listed, schemas.REGISTRY_ROWS))) == [
        ("C", 1, batches[0], "Cup", None), ("C", 2, batches[1], "Cup", dt.date(2026, 2, 1))]

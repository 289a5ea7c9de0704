"""Load and conform jobs against DuckDB, and the checked database load."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import load as P
from marquee.schemas import SCHEMAS
from marquee.sources.tables import write_snapshot
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (P.load_movie_master, P.LOAD_MOVIE_MASTER_SQL, False),
    (P.load_movie_production, P.LOAD_MOVIE_PRODUCTION_SQL, False),
    (P.load_movie_distribution, P.LOAD_MOVIE_DISTRIBUTION_SQL, False),
    (P.load_movie_sales, P.LOAD_MOVIE_SALES_SQL, False),
    (P.sales_load_conflicts, P.SALES_LOAD_CONFLICTS_SQL, False),
    (P.conform_chart_rows, P.CONFORM_CHART_ROWS_SQL, False),
    (P.chart_unmatched_titles, P.CHART_UNMATCHED_TITLES_SQL, False),
    (P.ambiguous_titles, P.AMBIGUOUS_TITLES_SQL, False),
    (P.catalog_unmatched_titles, P.CATALOG_UNMATCHED_TITLES_SQL, False),
    (P.chart_rejected_rows, P.CHART_REJECTED_ROWS_SQL, False),
    (P.movie_chart_runs, P.MOVIE_CHART_RUNS_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_job_matches_sql(spark, sf, job, sql, ordered):
    root = sf_dir(sf)
    assert_matches(job(spark, root), root, sql, ordered=ordered)


AT = dt.datetime(2026, 1, 1)


def small_root(spark, folder, **tables):
    """A folder of the input and stored tables with only the given rows."""
    for name in ("catalog_rows", "chart_rows", "movie_code", "movie_master", "movie_production", "movie_distribution", "movie_sales"):
        schema = SCHEMAS[name]
        rows = [tuple({"created_at": AT, "updated_at": AT, **r}.get(f) for f in schema.fieldNames()) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


CODE = {"movie_id": "1", "movie_name": "A B"}
CHART = {"month": "2026-02", "rank": "1", "movie_name": "AB", "sales_amount": "10", "sales_share": "1.5%", "cumulative_sales_amount": "10",
         "audience_count": "2", "cumulative_audience_count": "2", "screen_count": "1", "screening_count": "1", "distributors": "D"}


@pytest.mark.parametrize("name", ["movie_master", "movie_production", "movie_distribution", "movie_sales"])
def test_load_jobs_append_clean_rows_once(spark, tmp_path, name):
    master = [] if name == "movie_master" else [CODE]
    root = small_root(spark, tmp_path / "in", catalog_rows=[{"movie_name": "A B"}], chart_rows=[CHART], movie_code=[CODE], movie_master=master)
    warehouse = str(tmp_path / "warehouse")
    job = getattr(P, f"load_{name}")
    for _ in range(2):  # The second load finds the key of the first and is refused.
        assert job(spark, root, warehouse=warehouse).count() == 1
        stored = spark.read.parquet(f"{warehouse}/{name}.parquet").collect()
        assert [(r["movie_id"], r["created_by"]) for r in stored] == [("1", P.LOADER)]


def test_load_job_appends_nothing_when_a_rule_breaks(spark, tmp_path):
    root = small_root(spark, tmp_path / "in", catalog_rows=[{"movie_name": "A B"}], movie_code=[CODE], movie_master=[CODE])
    assert P.load_movie_master(spark, root, warehouse=str(tmp_path / "warehouse")).count() == 1
    assert not (tmp_path / "warehouse").exists()


def test_an_empty_month_cannot_name_a_partition(spark, tmp_path):
    with pytest.raises(Exception, match="month is empty"):
        write_snapshot(spark.createDataFrame([("", 1)], "month string, n int"), str(tmp_path / "t"), partition_by="month")

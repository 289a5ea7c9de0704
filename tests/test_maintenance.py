"""Rule checks, join audit, cascades and the movie profile against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import integrity as I
from marquee.plans import maintenance as P
from marquee.schemas import MOVIE_CODE, MOVIE_MASTER, MOVIE_SALES
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (P.validate_stored_tables, P.VALIDATE_STORED_TABLES_SQL),
    (P.load_join_audit, P.LOAD_JOIN_AUDIT_SQL),
    (P.cascade_delete_movies, P.CASCADE_DELETE_MOVIES_SQL),
    (P.cascade_rekey_movies, P.CASCADE_REKEY_MOVIES_SQL),
    (P.delete_movie_codes, P.DELETE_MOVIE_CODES_SQL),
    (P.movie_profile, P.MOVIE_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_maintenance_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_matches(job(spark, root), root, sql)


T = dt.datetime(2026, 1, 1)


def test_rules_refuse_and_accept(spark):
    # Rows made up for the test, each breaking or keeping one rule.
    codes = spark.createDataFrame([("M1", "a", None, T, T), ("M1", "a", None, T, T),
                                   ("M2", "ok", None, T, T), ("M3", "ok", None, T, T),
                                   ("X" * 21, "b", None, T, T)], MOVIE_CODE)
    master = spark.createDataFrame([
        ("M1", "a", None, None, 1799, None, None, None, None, T, None, T, None),
        ("M9", None, None, None, 2101, None, None, None, None, T, None, T, None),
        ("M2", "ok", None, None, 1800, None, None, None, None, T, None, T, None),
        ("M3", "ok", None, None, None, None, None, None, None, T, None, T, None),
    ], MOVIE_MASTER)
    sales = spark.createDataFrame([
        ("M1", "a", "2026-01", -5, 100.0001, 0, 0, 0, -1, 0, T, None, T, None),
        ("ZZ", "orphan", "2026-01", 1, 1.0, 0, 0, 0, 0, 0, T, None, T, None),
    ], "movie_id string, movie_name string, month string, sales_amount bigint, sales_share double, "
       "cumulative_sales_amount bigint, audience_count bigint, cumulative_audience_count bigint, "
       "screen_count int, screening_count bigint, created_at timestamp_ntz, created_by string, "
       "updated_at timestamp_ntz, updated_by string")
    sales = sales.select(*[sales[f.name].cast(f.dataType) for f in MOVIE_SALES.fields])
    got = sorted((r.table_name, r.rule, r.movie_id) for r in I.validate_tables(
        {"movie_code": codes, "movie_master": master, "movie_sales": sales}).collect())
    assert ("movie_code", "primary_key", "M1") in got
    assert ("movie_code", "length", "X" * 21) in got
    assert ("movie_master", "production_year", "M1") in got
    assert ("movie_master", "production_year", "M9") in got
    assert ("movie_master", "not_null", "M9") in got
    assert ("movie_master", "foreign_key", "M9") in got
    assert ("movie_sales", "sales_share", "M1") in got
    assert ("movie_sales", "screen_count", "M1") in got
    assert not any(r[2] in ("M2", "M3", "ZZ") for r in got)
    assert not any(r[1] == "sales_amount" for r in got)


def test_cascade_delete_leaves_sales(spark, tmp_path):
    root = sf_dir("sf0.01")
    out = str(tmp_path / "snap")
    deleted = P.cascade_delete_movies(spark, root, snapshot_to=out)
    n_master = deleted.where("table_name = 'movie_master'").count()
    before = spark.read.parquet(f"{root}/movie_master.parquet").count()
    after = spark.read.parquet(f"{out}/movie_master.parquet").count()
    assert before - after == n_master > 0
    assert deleted.where("table_name = 'movie_sales'").count() == 0


def test_rekey_refuses_a_clash_and_writes_nothing(spark, tmp_path):
    from marquee.schemas import MOVIE_DISTRIBUTION, MOVIE_PRODUCTION
    from marquee.sources.tables import CheckFailed

    root = str(tmp_path / "tables")
    spark.createDataFrame([("X", "x", None, T, T), ("RX", "rx", dt.date(2026, 1, 1), T, T)],
                          MOVIE_CODE).write.parquet(f"{root}/movie_code.parquet")
    spark.createDataFrame([], MOVIE_MASTER).write.parquet(f"{root}/movie_master.parquet")
    spark.createDataFrame([], MOVIE_DISTRIBUTION).write.parquet(f"{root}/movie_distribution.parquet")
    spark.createDataFrame([], MOVIE_PRODUCTION).write.parquet(f"{root}/movie_production.parquet")
    out = str(tmp_path / "snap")
    with pytest.raises(CheckFailed):
        P.cascade_rekey_movies(spark, root, snapshot_to=out)
    import os
    assert not os.path.exists(out)

"""Registry upsert jobs against DuckDB, and the upsert rules on invented batches."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import registry as OR
from marquee.plans import registry as P
from marquee.schemas import MOVIE_CODE, REGISTRY_ROWS
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (P.refused_registry_batches, P.REFUSED_REGISTRY_BATCHES_SQL),
    (P.upsert_movie_codes, P.UPSERT_MOVIE_CODES_SQL),
    (P.registry_batch_effects, P.REGISTRY_BATCH_EFFECTS_SQL),
    (P.registry_name_changes, P.REGISTRY_NAME_CHANGES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_job_matches_sql(spark, sf, job, sql):
    root = sf_dir(sf)
    assert_matches(job(spark, root), root, sql)


T0 = dt.datetime(2026, 1, 1, 9, 0)
T1 = dt.datetime(2026, 2, 1, 9, 0)
T2 = dt.datetime(2026, 3, 1, 9, 0)


def _codes(spark):
    # Codes and registry batches made up for the test.
    return spark.createDataFrame(
        [("A", "Old", dt.date(2025, 12, 24), T0, T0), ("K", "Kept", None, T0, T0)], MOVIE_CODE)


def _rows(spark, rows):
    return spark.createDataFrame(rows, REGISTRY_ROWS)


def test_upsert_replaces_inserts_and_keeps(spark):
    batch = _rows(spark, [
        (1, 1, "A", "New ", " ", "20260101", T1),
        (1, 2, "N", "Added", "2026-01-05", "20260105", T1),
    ])
    out = {r.movie_id: r for r in OR.upsert_movie_codes(_codes(spark), batch).collect()}
    assert (out["A"].movie_name, out["A"].release_date, out["A"].created_at, out["A"].updated_at) == \
        ("New", None, T0, T1)
    assert (out["K"].movie_name, out["K"].updated_at) == ("Kept", T0)
    assert (out["N"].release_date, out["N"].created_at, out["N"].updated_at) == \
        (dt.date(2026, 1, 5), T1, T1)


def test_batch_with_repeated_code_is_refused(spark):
    batch = _rows(spark, [
        (2, 1, "A", "Twice", "", "20260101", T1),
        (2, 2, "A", "Twice again", "", "20260101", T1),
        (3, 1, "N", "Fine", "2026-01-05", "20260105", T2),
    ])
    refused = OR.refused_batches(batch).collect()
    assert [(r.batch_id, r.rows, r.repeated_codes) for r in refused] == [(2, 2, ["A"])]
    out = {r.movie_id: r for r in OR.upsert_movie_codes(_codes(spark), batch).collect()}
    assert out["A"].movie_name == "Old" and "N" in out


def test_order_is_batch_time_not_arrival(spark):
    late_but_earlier = _rows(spark, [(5, 1, "N", "Early", "", "20260101", T1)])
    later = _rows(spark, [(4, 1, "N", "Late", "", "20260101", T2)])
    state = OR.initial_state(_codes(spark))
    state = OR.merge_batches(state, OR.applied_rows(later))
    state = OR.merge_batches(state, OR.applied_rows(late_but_earlier))
    n = {r.movie_id: r for r in OR.code_table(state).collect()}["N"]
    assert (n.movie_name, n.created_at, n.updated_at) == ("Late", T1, T2)


def test_repeating_batches_changes_nothing(spark):
    batch = _rows(spark, [(1, 1, "A", "New", "", "20260101", T1), (1, 2, "Z", "Zed", "", "20260101", T1)])
    once = OR.merge_batches(OR.initial_state(_codes(spark)), OR.applied_rows(batch))
    twice = OR.merge_batches(once, OR.applied_rows(batch))
    assert sorted(OR.code_table(once).collect()) == sorted(OR.code_table(twice).collect())


def test_batch_effects_count_inserts_then_updates(spark):
    rows = _rows(spark, [
        (1, 1, "A", "x", "", "20260101", T1), (1, 2, "N", "y", "", "20260101", T1),
        (2, 1, "N", "y2", "", "20260101", T2), (2, 2, "M", "m", "", "20260101", T2),
    ])
    got = {r.batch_id: (r.inserted, r.updated) for r in OR.registry_batch_effects(_codes(spark), rows).collect()}
    assert got == {1: (1, 1), 2: (1, 1)}


def test_upsert_job_records_refused_batches(spark, tmp_path):
    root = sf_dir("sf0.01")
    out = str(tmp_path / "upsert")
    P.upsert_movie_codes(spark, root, snapshot_to=out)
    refused = sorted(r.batch_id for r in spark.read.parquet(f"{out}/refused_batches.parquet").collect())
    expected = sorted(r.batch_id for r in P.refused_registry_batches(spark, root).collect())
    assert refused == expected and len(refused) > 0

"""CSV layouts round-trip exactly; the database load fills five valid tables and
refuses appends that break a rule."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import integrity as I
from marquee.plans.load import build_movie_database, checked_append, create_tables
from marquee.sources.csv_files import LAYOUTS, layout_schema, read_csv_layout, write_csv_layout
from marquee.sources.tables import CheckFailed, read_table
from tests.conftest import sf_dir

# Made-up rows with the awkward cases: quoted commas, doubled quotes,
# trailing and doubled spaces, an all-digit title, a single-space date.
ODD_REGISTRY = [
    ("202600000001", "Alpha, the Movie", "2026-01-05", "20260101"),
    ("202600000002", 'Say "Hi"', "2026-01-06", "20260102"),
    ("202600000003", "Trailing ", " ", "20260103"),
    ("202600000004", "1987", "", "20260104"),
    ("202600000005", "두 칸  띄움", "2025-12-24", "20260101"),
]


def _read_text(path):
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return "".join(open(os.path.join(path, f), encoding="utf-8", newline="").read() for f in parts)


@pytest.mark.parametrize("layout", sorted(LAYOUTS))
def test_layout_round_trip(spark, tmp_path, layout):
    if layout == "registry":
        df = spark.createDataFrame(ODD_REGISTRY, layout_schema(layout))
    else:
        cols = layout_schema(layout).fieldNames()
        src = "chart_rows" if "chart" in layout else "catalog_rows"
        df = spark.read.parquet(f"{sf_dir('odd')}/{src}.parquet").select(*cols)
    # The reader turns an empty field into NULL, so compare with empties as NULL.
    df = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])
    out = str(tmp_path / layout)
    write_csv_layout(df, out, layout, single_file=True)
    text = _read_text(out)
    header = ",".join(h for h, _ in LAYOUTS[layout])
    assert text.startswith("\ufeff" + header + "\r\n")
    back = read_csv_layout(spark, out, layout)
    def key(r):
        return tuple((v is None, v or "") for v in r)

    assert sorted(back.collect(), key=key) == sorted(df.collect(), key=key)


def test_database_load_fills_valid_tables(spark, tmp_path):
    wh = str(tmp_path / "wh")
    summary = {r.table_name: (r.status, r.rows) for r in build_movie_database(
        spark, sf_dir("sf0.01"), wh, now=dt.datetime(2026, 8, 1)).collect()}
    assert all(status == "loaded" and rows > 0 for status, rows in summary.values()), summary
    tables = {n: read_table(spark, wh, n) for n in summary}
    assert I.validate_tables(tables).count() == 0
    assert os.path.isdir(f"{wh}/movie_sales.parquet") and any(
        d.startswith("month=") for d in os.listdir(f"{wh}/movie_sales.parquet"))


def test_append_is_refused_when_a_rule_breaks(spark, tmp_path):
    wh = str(tmp_path / "wh")
    create_tables(spark, wh)
    rows = spark.createDataFrame([("M1", "a", None), ("M1", "b", None)],
                                 "movie_id string, movie_name string, release_date date")
    with pytest.raises(CheckFailed):
        checked_append(spark, wh, "movie_code", rows)
    assert read_table(spark, wh, "movie_code").count() == 0
    ok = spark.createDataFrame([("M1", "a", None)], "movie_id string, movie_name string, release_date date")
    stored = checked_append(spark, wh, "movie_code", ok, now=dt.datetime(2026, 1, 1))
    r = stored.first()
    assert (r.movie_id, r.created_at, r.updated_at) == ("M1", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))
    orphan = spark.createDataFrame([("M2", "x")], "movie_id string, movie_name string")
    with pytest.raises(CheckFailed):
        checked_append(spark, wh, "movie_master", orphan, parents=("movie_code",))
    again = spark.createDataFrame([("M1", "c", None)], "movie_id string, movie_name string, release_date date")
    for full in (False, True):
        with pytest.raises(CheckFailed):
            checked_append(spark, wh, "movie_code", again, full_check=full)
    ok_master = spark.createDataFrame([("M1", "a", 1800)], "movie_id string, movie_name string, production_year smallint")
    checked_append(spark, wh, "movie_master", ok_master, parents=("movie_code",))
    bad_year = spark.createDataFrame([("M1", "a", 2101)], "movie_id string, movie_name string, production_year smallint")
    with pytest.raises(CheckFailed):
        checked_append(spark, wh, "movie_production", bad_year, parents=("movie_master",))


def test_database_load_from_csv_files(spark, tmp_path):
    from marquee.operators.feed import collect_first_sightings
    from marquee.plans.feed import export_registry
    from marquee.plans.load import build_movie_database_from_csv

    root = sf_dir("sf0.01")
    registry = collect_first_sightings(spark.read.parquet(f"{root}/feed_responses.parquet"))
    registry_csv, n_codes = export_registry(registry, str(tmp_path / "registry"))
    cols = layout_schema("catalog").fieldNames()
    write_csv_layout(spark.read.parquet(f"{root}/catalog_rows.parquet").select(*cols),
                     str(tmp_path / "catalog"), "catalog")
    cols = layout_schema("final_chart").fieldNames()
    write_csv_layout(spark.read.parquet(f"{root}/chart_rows.parquet").select(*cols),
                     str(tmp_path / "chart"), "final_chart")
    wh = str(tmp_path / "wh")
    summary = {r.table_name: (r.status, r.rows) for r in build_movie_database_from_csv(
        spark, registry_csv, str(tmp_path / "catalog"), str(tmp_path / "chart"), wh,
        batch_id=1, batch_at=dt.datetime(2026, 8, 1), chart_layout="final_chart",
        now=dt.datetime(2026, 8, 1)).collect()}
    assert summary["movie_code"] == ("loaded", n_codes)
    assert all(status == "loaded" and rows > 0 for status, rows in summary.values()), summary
    tables = {n: read_table(spark, wh, n) for n in summary}
    assert I.validate_tables(tables).count() == 0

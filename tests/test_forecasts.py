"""Audience forecasts against what came next, and on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.forecasts import forecast_next_month
from marquee.sources.tables import read_tables
from tests.conftest import sf_dir

SALES = "movie_id string, month string, audience_count long, screen_count int"


@pytest.mark.parametrize("size, share", [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_forecasts_beat_repeating_the_last_month(spark, size, share):
    sales, master = read_tables(spark, sf_dir(size), "movie_sales", "movie_master")
    actual = sales.where("month = '2026-07'").select("movie_id", F.col("audience_count").alias("actual"))
    error = forecast_next_month(sales, master).join(actual, "movie_id").select(
        *[F.avg(F.abs(F.log1p(c) - F.log1p("actual"))) for c in ("audience_forecast", "audience_count")]).first()
    assert error[0] < share * error[1]


def test_later_months_change_no_forecast(spark, root_small):
    sales, master = read_tables(spark, root_small, "movie_sales", "movie_master")
    whole, cut = (forecast_next_month(s, master).orderBy("movie_id").collect() for s in (sales, sales.where("month <= '2026-06'")))
    assert whole and [tuple(r)[:2] for r in whole] == [tuple(r)[:2] for r in cut]
    assert [r[2] for r in whole] == pytest.approx([r[2] for r in cut])
    assert all(r["audience_forecast"] >= 0 for r in whole)


def test_forecasts_of_few_rows(spark):
    rows = [("a", "2026-06", 50, 3), ("b", "2026-05", 9, 1), ("c", "2026-06", 0, 0), ("no master", "2026-06", 7, 1), ("a", "2026-07", 1, 1)]
    master = spark.createDataFrame([("a",), ("b",), ("c",)], "movie_id string")
    got = {r[0]: r[1:] for r in forecast_next_month(spark.createDataFrame(rows, SALES), master).collect()}
    assert got == {"a": (50, pytest.approx(50)), "c": (0, 0.0)}
    # With a single pair of months to learn from, every movie still gets a forecast.
    one = spark.createDataFrame([*rows, ("b", "2026-06", 4, 1)], SALES)
    assert all(r["audience_forecast"] >= 0 for r in forecast_next_month(one, master).collect())
    assert forecast_next_month(one.where("false"), master).count() == 0

"""Feed jobs against their DuckDB statements, plus the registry CSV export."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marquee import schemas
from marquee.operators import feed as OF
from marquee.plans import feed as P
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (P.crawl_day_status, P.CRAWL_DAY_STATUS_SQL, False),
    (P.feed_entries, P.FEED_ENTRIES_SQL, False),
    (P.crawl_run_summary, P.CRAWL_RUN_SUMMARY_SQL, False),
    (P.feed_gap_days, P.FEED_GAP_DAYS_SQL, True),
    (P.daily_feed_sales, P.DAILY_FEED_SALES_SQL, False),
    (P.feed_sales_agreement, P.FEED_SALES_AGREEMENT_SQL, False),
    (P.recrawl_ranges, P.RECRAWL_RANGES_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, sf, job, sql, ordered):
    root = sf_dir(sf)
    assert_matches(job(spark, root), root, sql, ordered=ordered)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_first_sightings_and_export(spark, sf, tmp_path):
    root = sf_dir(sf)
    folder = str(tmp_path / "registry")
    df = P.collect_first_sightings(spark, root, export_to=folder)
    assert_matches(df, root, P.COLLECT_FIRST_SIGHTINGS_SQL, ordered=True)
    exports = sorted(os.listdir(folder))
    assert len(exports) == 1
    out = os.path.join(folder, exports[0])
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = "".join(open(os.path.join(out, f), encoding="utf-8", newline="").read() for f in parts)
    assert text.startswith("\ufeffmovieCd,movieNm,openDt,firstCollectedDt\r\n")
    lines = [ln for ln in text.split("\r\n") if ln and not ln.lstrip("\ufeff").startswith("movieCd,")]
    assert len(lines) == df.count()
    codes = [ln.split(",")[0] for ln in lines]
    assert codes == sorted(codes)


def test_readers_see_only_the_newest_export(spark, tmp_path):
    root = sf_dir("sf0.01")
    folder = str(tmp_path / "registry")
    registry = P.OF.collect_first_sightings(spark.read.parquet(f"{root}/feed_responses.parquet"))
    first, n1 = P.export_registry(registry, folder)
    assert P.current_registry(spark, folder).count() == n1
    second, n2 = P.export_registry(registry.where("movie_cd > '2'").limit(5), folder)
    assert n2 < n1 and first < second
    assert sorted(os.path.join(folder, d) for d in os.listdir(folder)) == [first, second]
    current = P.current_registry(spark, folder)
    assert current.columns == registry.columns and current.count() == n2


def test_recrawl_ranges_are_cut_after_seven_days(spark):
    # Made-up crawl: it failed from 27 January to 5 February and on 8 February, and succeeded on the 6th.
    days = [*(f"202601{d}" for d in range(27, 32)), *(f"2026020{d}" for d in (1, 2, 3, 4, 5, 8, 8)), "no date"]
    rows = [(1, d, dt.datetime(2026, 3, 1), 500, "HTTP 500", None) for d in days]
    rows += [(1, "20260206", dt.datetime(2026, 3, 1), 200, None, '{"boxOfficeResult": {}}'), (2, "20260207", dt.datetime(2026, 3, 1), None, "timeout", None)]
    got = OF.recrawl_ranges(spark.createDataFrame(rows, schemas.FEED_RESPONSES)).collect()
    assert sorted(map(tuple, got)) == [(1, "20260127", "20260202", 7), (1, "20260203", "20260205", 3), (1, "20260208", "20260208", 1),
                                       (2, "20260207", "20260207", 1)]

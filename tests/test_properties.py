"""Properties checked against plain-Python references on generated inputs.

* Applying registry batches with one aggregation equals applying them one by
  one in batch order, whatever order they are given in.
* First sightings equal a sequential scan for the earliest sighting, and do
  not depend on how the input is partitioned.
* Monthly and nation totals add up to the KPI total.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import feed as OF
from marquee.operators import registry as OR
from marquee.operators import reports as R
from marquee.schemas import FEED_RESPONSES, MOVIE_CODE, REGISTRY_ROWS
from tests.conftest import sf_dir

CODES = ["A", "B", "C", "D"]
NAMES = ["x", " x", "y ", "z"]
DATES = ["2026-01-05", "", " ", "2026-13-01", "2025-12-31"]
T0 = dt.datetime(2026, 1, 1)

batch_rows = st.lists(st.tuples(st.sampled_from(CODES), st.sampled_from(NAMES), st.sampled_from(DATES)),
                      min_size=1, max_size=4)
batches = st.lists(st.tuples(st.integers(0, 5), batch_rows), min_size=1, max_size=5)


def _parse(d: str):
    try:
        return dt.datetime.strptime(d, "%Y-%m-%d").date() if len(d) == 10 else None
    except ValueError:
        return None


def _sequential_upsert(base: dict, blist: list) -> dict:
    table = dict(base)
    order = sorted(blist, key=lambda b: (b[1], b[0]))
    for batch_id, at, rows in order:
        codes = [r[0] for r in rows]
        if len(codes) != len(set(codes)):
            continue
        for code, name, date in rows:
            created = table[code][2] if code in table else at
            table[code] = (name.strip(" "), _parse(date), created, at)
    return table


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=batches)
def test_upsert_equals_sequential_application(spark, data):
    base = {"A": ("old", None, T0, T0)}
    blist = []
    for i, (hours, rows) in enumerate(data):
        blist.append((i + 1, T0 + dt.timedelta(hours=hours), rows))
    random.Random(len(blist)).shuffle(blist)
    reg = spark.createDataFrame(
        [(b, n + 1, c, name, d, "20260101", at) for b, at, rows in blist for n, (c, name, d) in enumerate(rows)],
        REGISTRY_ROWS)
    codes = spark.createDataFrame([(k, *v) for k, v in base.items()], MOVIE_CODE)
    got = {r.movie_id: (r.movie_name, r.release_date, r.created_at, r.updated_at)
           for r in OR.upsert_movie_codes(codes, reg).collect()}
    assert got == _sequential_upsert(base, blist)


entries = st.lists(st.tuples(st.sampled_from(CODES + [""]), st.sampled_from(["n1", "n2", "", "  "])),
                   min_size=0, max_size=4)
days = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), entries), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=days)
def test_first_sightings_equal_sequential_scan(spark, data):
    import json
    rows = []
    for day, crawl, ents in data:
        body = json.dumps({"boxOfficeResult": {"dailyBoxOfficeList": [
            {"movieCd": c, "movieNm": n, "openDt": "2026-01-01"} for c, n in ents]}})
        rows.append((crawl, f"202601{day:02d}", T0 + dt.timedelta(days=crawl), 200, None, body))
    seen = {}
    for crawl, target, fetched, _, _, body in rows:
        for pos, e in enumerate(json.loads(body)["boxOfficeResult"]["dailyBoxOfficeList"], start=1):
            if e["movieCd"] and e["movieNm"]:
                key = (target, pos, fetched, crawl, e["movieNm"])
                if e["movieCd"] not in seen or key < seen[e["movieCd"]][0]:
                    seen[e["movieCd"]] = (key, e["movieNm"], target)
    expected = {c: (v[1], v[2]) for c, v in seen.items()}
    df = spark.createDataFrame(rows, FEED_RESPONSES)
    for parts in (1, 7):
        got = {r.movie_cd: (r.movie_nm, r.first_collected_dt)
               for r in OF.collect_first_sightings(df.repartition(parts)).collect()}
        assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_totals_add_up(spark, sf):
    root = sf_dir(sf)
    sales = spark.read.parquet(f"{root}/movie_sales.parquet")
    master = spark.read.parquet(f"{root}/movie_master.parquet")
    total = R.dashboard_kpis(sales, master).first().total_audience
    assert sum(r.audience_count for r in R.monthly_audience(sales, master).collect()) == total
    assert sum(r.audience_count for r in R.nation_audience(sales, master).collect()) == total
    shares = [r.share_pct for r in R.nation_audience_share(R.nation_audience(sales, master)).collect()]
    assert abs(sum(shares) - 100.0) < 1e-9


def _py_genres(gps):
    import re
    if gps is None:
        return []
    cut = re.sub(r"\s*/\s*[^/]+$", "", gps)
    return [p.strip() for p in cut.split(",") if p.strip()]


packed = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab/ ,")), max_size=14))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(packed, min_size=1, max_size=20))
def test_genre_split_matches_python(spark, values):
    from marquee.functions.genres import genre_array

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, genre_production_status string")
    got = {r.i: r.g for r in df.select("i", genre_array().alias("g")).collect()}
    assert got == {i: _py_genres(v) for i, v in enumerate(values)}

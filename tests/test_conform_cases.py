"""Title matching and conform rules on invented catalog, chart and code rows."""

from __future__ import annotations

import datetime as dt

from marquee.operators import conform as C
from marquee.schemas import CATALOG_ROWS, CHART_ROWS, MOVIE_CODE, MOVIE_MASTER

T = dt.datetime(2026, 1, 1)


def _codes(spark):
    # Codes, catalog, master and chart rows below are made up for the test.
    return spark.createDataFrame([
        ("C1", "Alpha Beta ", dt.date(2026, 1, 2), T, T),   # trailing space
        ("C2", "Twin", None, T, T), ("C3", "Twin", None, T, T),  # one title, two codes
        ("C4", "Solo", None, T, T),
        ("C5", "Pair", None, T, T),
    ], MOVIE_CODE)


def _catalog(spark):
    row = ("AlphaBeta", " ", "2024", "한국,미국", "장편", "드라마", "개봉", "감독", "")
    return spark.createDataFrame([
        row, row,                                                            # identical rows count once
        ("Twin", "Twin EN", "2020", "미국", "", "액션", "개봉", None, None),   # two codes: not loaded
        ("Solo", "Solo EN ", "abcd", "", "장편", "멜로/로맨스", "개봉예정", "", "회사"),
        ("Pair", "A", "2001", "한국", "장편", "드라마", "개봉", "", ""),
        ("Pair", "B", "2002", "한국", "장편", "드라마", "개봉", "", ""),    # two distinct catalog rows
        ("Nobody", "", "", "", "", "", "", "", ""),                         # no code
    ], CATALOG_ROWS)


def test_catalog_matching_and_master_rows(spark):
    matched = C.matched_catalog(_catalog(spark), _codes(spark))
    got = {r.movie_id: r for r in C.master_rows(matched).collect()}
    assert sorted(got) == ["C1", "C4"]
    a = got["C1"]
    assert (a.movie_name, a.movie_name_en, a.production_year, a.genre_production_status,
            a.main_nation, a.nations, a.release_date) == \
        ("Alpha Beta", None, 2024, "드라마 / 개봉", "한국", "한국,미국", dt.date(2026, 1, 2))
    s = got["C4"]
    assert (s.movie_name_en, s.production_year, s.main_nation, s.nations, s.genre_production_status) == \
        ("Solo EN", None, None, None, "멜로/로맨스 / 개봉예정")
    prod = {r.movie_id: r for r in C.production_rows(matched).collect()}
    assert (prod["C1"].director, prod["C1"].production_company) == ("감독", None)
    report = {r.title_key: r.reason for r in C.catalog_match_report(_catalog(spark), _codes(spark)).collect()}
    assert report == {"Twin": "several_codes", "Pair": "several_catalog_rows", "Nobody": "no_code"}


def _master(spark):
    return spark.createDataFrame([
        (i, n, None, None, None, None, None, None, None, T, None, T, None)
        for i, n in [("M1", "Alpha  Beta"), ("M2", "Twin"), ("M3", "Twin"), ("M4", " Gamma ")]
    ], MOVIE_MASTER)


def _chart(spark):
    def row(month, title, sales="100", share="11.4%", screens="3", dist="A  Co, B Co ,,"):
        return (month, "1", title, "2026-01-01", sales, share, sales, "10", "10", screens, "5",
                "한국", "한국", dist)
    good = row("2026-01", "AlphaBeta")
    return spark.createDataFrame([
        good, good,                                      # identical: once
        row(" 2026-02 ", "Alpha Beta"),                  # month trimmed, title spacing ignored
        row("2026-03", "Gamma"),
        row("2026-03", "Gamma ", sales="200"),           # same movie and month, different row
        row("2026-04", "Gamma", sales="-"),              # not a number
        row("2026-05", "Gamma", share="100.1%"),         # share out of range
        row("2026-06", "Gamma", screens="-1"),           # negative screens
        row("2026-01", "Twin"),                          # two master movies
        row("2026-01", "Nobody"),                        # no master movie
    ], CHART_ROWS)


def test_sales_rows_and_reasons(spark):
    accepted, rejected = C.sales_rows(_chart(spark), _master(spark))
    got = sorted((r.movie_id, r.month, r.movie_name, r.sales_amount, float(r.sales_share))
                 for r in accepted.collect())
    assert got == [("M1", "2026-01", "Alpha  Beta", 100, 11.4), ("M1", "2026-02", "Alpha  Beta", 100, 11.4)]
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["ambiguous", "bad_number", "duplicate_key", "duplicate_key", "negative_count",
                       "share_out_of_range", "unmatched"]


def test_distribution_rows_collapse_spaces(spark):
    got = sorted((r.movie_id, r.distributor) for r in C.distribution_rows(_chart(spark), _master(spark)).collect())
    assert got == [("M1", "A Co"), ("M1", "B Co"), ("M4", "A Co"), ("M4", "B Co")]


def test_unmatched_and_ambiguous_titles(spark):
    got = {r.title_key: (r.reason, r.chart_rows) for r in
           C.chart_unmatched_titles(_chart(spark), _master(spark)).collect()}
    assert got == {"Twin": ("ambiguous", 1), "Nobody": ("none", 1)}
    amb = [(r.title_key, r.n_ids, r.movie_ids) for r in C.ambiguous_titles(_codes(spark)).collect()]
    assert amb == [("Twin", 2, ["C2", "C3"])]

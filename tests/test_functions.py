"""Pure helpers: filter-list cleaning and date parsing of the spine."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.functions.text import clean_values
from marquee.functions.feed import body_keys
from marquee.operators.feed import _as_date, date_spine


def test_clean_values_strips_dedupes_and_drops_blanks():
    assert clean_values([" 드라마", "드라마", "", "  ", None, "액션 "]) == ["드라마", "액션"]
    assert clean_values(None) == [] and clean_values([]) == [] and clean_values(["", None]) == []


def test_dates_parse_both_forms_and_reject_bad_ones():
    assert _as_date("20260101") == _as_date("2026-01-01") == dt.date(2026, 1, 1)
    with pytest.raises(ValueError):
        _as_date("2026-13-01")


def test_a_body_is_one_json_object(spark):
    # Deliberately malformed feed bodies.
    bodies = ['{"a": 1}', ' {"a": 1, "a": 2}\n', '{"a": 1} {"x": 1}', '{"a": 1}, {"x": 1}', '{"a": 1}] [{"x": 1}', '[{"a": 1}]', '{"a": 1', "", None, "{}"]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = {r["i"] for r in df.where(body_keys("body").isNotNull()).collect()}
    assert got == {0, 1, 9}


def test_days_to_fetch_end_yesterday(spark):
    today = dt.date.today()
    days = [r[0] for r in date_spine(spark, today - dt.timedelta(days=3), today + dt.timedelta(days=3)).collect()]
    assert max(days) == (today - dt.timedelta(days=1)).strftime("%Y%m%d") and len(days) == 3

"""Analyses against their DuckDB statements, and against plain Python on small invented tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from math import exp, log
from statistics import median

import pytest
from pyspark.sql import functions as F

from marquee.operators import companies, titles, trends
from marquee.sources.tables import read_table
from tests.conftest import sf_dir
from tests.test_plans import physical


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_titles_match_all_pairs(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("가나다ab1") for _ in range(rng.randrange(1, 13))) for _ in range(250)] + ["aaaaaaaaa", "aaaaaaaaaaaa", "가"]
    left, right = sorted(set(words[::2])), sorted(set(words[1::2]))
    frames = [spark.createDataFrame([(w,) for w in side], "title_key string") for side in (left, right)]
    expected = {(a, b, distance(a, b)) for a in left for b in right if 3 * distance(a, b) <= max(len(a), len(b))}
    got = titles.close_titles(*frames).collect()
    assert len(expected) > 50 and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_close_long_titles_match_all_pairs(spark):
    # Made-up titles around the length up to which titles have marks, each with altered copies.
    rng = random.Random(2)
    letters = "가나다라마바사아자차🎬abcdefghi"
    left = {"".join(rng.choice(letters) for _ in range(rng.choice([15, 17, 20, 23, 24, 25, 26, 30, 36, 60]))) for _ in range(40)}
    right = set()
    for title in sorted(left):
        for edits in (1, len(title) // 4, len(title) // 3, len(title) // 3 + 1, len(title) // 2):
            altered = list(title)
            for _ in range(edits):
                at = rng.randrange(len(altered))
                altered[at:at + 1] = rng.choice([[], [rng.choice(letters)], [altered[at], rng.choice(letters)]])
            right.add("".join(altered))
    frames = [spark.createDataFrame([(w,) for w in sorted(side)], "title_key string") for side in (left, right)]
    expected = {(a, b, distance(a, b)) for a in left for b in right if 3 * distance(a, b) <= max(len(a), len(b))}
    got = titles.close_titles(*frames).collect()
    assert len(expected) > 100 and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_few_titles_are_compared(spark):
    # Made-up titles that all share a pair of characters but are hardly ever close.
    rng = random.Random(3)
    letters = [chr(ord("가") + 28 * i) for i in range(80)]
    sides = [{"".join(rng.choices(letters, k=6)) + "가나" for _ in range(1500)} for _ in range(2)]
    frames = [spark.createDataFrame([(w,) for w in sorted(side)], "title_key string") for side in sides]
    assert titles._marked_candidates(*frames).distinct().count() < 1500


def test_marks_with_one_hash_do_not_matter(spark, monkeypatch):
    # Made-up titles; every mark gets one of three hashes, so most titles meet by chance.
    marked = titles._marked
    monkeypatch.setattr(titles, "_marked", lambda *args: marked(*args).withColumn("mark", F.pmod("mark", F.lit(3))))
    frames = [spark.createDataFrame([(w,) for w in side], "title_key string") for side in (["가나다라", "abcdef", "xyz"], ["가나다마", "abcdeg", "qrstuv", "x"])]
    assert {tuple(r) for r in titles.close_titles(*frames).collect()} == {("가나다라", "가나다마", 1), ("abcdef", "abcdeg", 1)}


def test_marks_are_short_hashes(spark):
    keys, rarity = spark.createDataFrame([("가나다라",)], "title_key string"), spark.createDataFrame([("가", 9.0)], "character string, bits double")
    assert titles._marked(keys, rarity).schema["mark"].dataType.typeName() == "integer"


def test_title_history_and_audit(spark):
    # Made-up movie: stored as "Old", renamed by two batches; the later batch of equal times counts.
    at = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    code = spark.createDataFrame([("m", "Old ", None, at[0], at[0])], "movie_id string, movie_name string, release_date date, created_at timestamp_ntz, updated_at timestamp_ntz")
    rows = [(1, 1, at[3], "m", "Mid", "", ""), (2, 1, at[3], "m", "New", "", ""), (3, 1, at[5], "m", "Last", "", ""), (3, 2, at[5], "n", "Other", "", ""),
            (4, 1, at[6], "m", "Refused", "", ""), (4, 2, at[6], "m", "Refused", "", "")]
    registry = spark.createDataFrame(rows, "batch_id long, row_no int, batch_at timestamp_ntz, movie_cd string, movie_nm string, open_dt string, first_collected_dt string")
    history = titles.title_history(code, registry)
    assert sorted(((r["movie_id"], r["title"], r["valid_from"], r["valid_to"]) for r in history.collect()), key=str) == sorted(
        [("m", "Old", None, at[3]), ("m", "New", at[3], at[5]), ("m", "Last", at[5], None), ("n", "Other", at[5], None)], key=str)
    sales = [("m", "1", "Old", at[2]), ("m", "2", "Old", at[3]), ("m", "3", "N ew", at[3]), ("m", "4", "La st", at[1]), ("n", "5", "x", at[4]), ("n", "6", "x", at[5]), ("o", "7", "x", at[5])]
    audit = titles.sales_title_audit(spark.createDataFrame(sales, "movie_id string, month string, movie_name string, updated_at timestamp_ntz"), history)
    assert {r["month"]: (r["title_then"], r["state"]) for r in audit.collect()} == {
        "1": ("Old", "stale"), "2": ("New", "wrong"), "3": ("New", "stale"), "4": ("Old", "current"), "5": (None, "unknown"), "6": ("Other", "wrong"), "7": (None, "unknown")}


def test_partnerships_match_all_sets(spark):
    root = sf_dir("sf0.001")
    distribution, production = read_table(spark, root, "movie_distribution"), read_table(spark, root, "movie_production")
    movies: dict[str, set[str]] = {}
    for r in companies.company_movies(distribution, production).collect():
        movies.setdefault(r["movie_id"], set()).add(r["company_key"])
    count: dict[tuple[str, ...], int] = {}
    for names in movies.values():
        for size in range(1, len(names) + 1):
            for some in combinations(sorted(names), size):
                count[some] = count.get(some, 0) + 1
    expected = {}
    for some, n in count.items():
        if n > 1 and len(some) > 1:
            for partner in some:
                rest = tuple(x for x in some if x != partner)
                expected[",".join(rest), partner] = (n, n / count[rest])
    got = companies.company_partnerships(distribution, production).collect()
    assert len(got) == len(expected) and {(r["companies"], r["partner"]): (r["movies"], r["confidence"]) for r in got} == expected
    assert companies.company_partnerships(distribution.where("false"), production.where("false")).count() == 0


def test_common_sets_grow_within_groups(spark):
    # Made-up groups: two share four items, a third has many items that are common only one by one; the group of rows without one counts.
    wide = [f"w{i:02}" for i in range(40)]
    groups = {"a": "pqrs", "b": "pqrst", None: "pt", "wide": wide} | {w: [w] for w in wide}
    members = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items] + [("a", "p")], "group string, item string")
    got = companies.common_sets(members, 2)
    expected = {some: 2 for size in range(1, 5) for some in combinations("pqrs", size)} | {("t",): 2, ("p", "t"): 2, ("p",): 3} | {(w,): 2 for w in wide}
    assert {tuple(r["items"]): r["freq"] for r in got.collect()} == expected and got.count() == len(expected)


def test_common_sets_count_hashes_in_one_shuffle(spark, monkeypatch):
    # Made-up groups; "z" comes twice in its only group, so it is not common.
    members = spark.createDataFrame([(g, i) for g in "abc" for i in "pqr"] + [("a", "z"), ("a", "z"), ("b", "y")], "group string, item string")
    plans, checkpoint = [], type(members).checkpoint
    monkeypatch.setattr(type(members), "checkpoint", lambda df, *args: plans.append((df.columns, physical(df))) or checkpoint(df, *args))
    got = {tuple(r["items"]): r["freq"] for r in companies.common_sets(members, 2).collect()}
    assert got == {some: 3 for size in (1, 2, 3) for some in combinations("pqr", size)}
    counts = [plan for columns, plan in plans if columns == ["hash"]]
    assert len(counts) == 4 and all(plan.count("Exchange hashpartitioning(") == 1 for plan in counts)


def test_trend_breaks_with_repeated_and_odd_rows(spark):
    # Made-up sales: movies with breaks, one with every row twice, one with a single month, rows without a movie or a valid month.
    rng = random.Random(4)
    rows = [(movie, f"20{20 + t // 12}-{t % 12 + 1:02}", round(10**6 * 0.8**t * rng.uniform(0.9, 1.1)) * (40 if t == 5 else 1)) for movie in "abcd" for t in range(rng.randrange(8, 20))]
    rows += [r for r in rows if r[0] == "b"] + [("same", "2021-01", n) for n in range(1, 9)] + [("few", f"2021-0{m}", m) for m in range(1, 5)]
    odd = [(None, m, n) for _, m, n in rows if _ == "a"] + [("a", None, 5), ("a", "2021-13", 5), ("a", "2021-01", 0), ("a", "2021-02", None)]
    expected = []
    for movie in "abcd":
        points = [(12 * int(m[:4]) + int(m[5:]), log(n), m, n) for x, m, n in rows if x == movie]
        slope = median((b[1] - a[1]) / (b[0] - a[0]) for a in points for b in points if a[0] < b[0])
        level = median(y - slope * t for t, y, _, _ in points)
        spread = median(abs(y - level - slope * t) for t, y, _, _ in points)
        found = [(movie, m, n, exp(level + slope * t), 0.6745 * (y - level - slope * t) / spread) for t, y, m, n in points]
        expected += [r for r in found if abs(r[-1]) > 3.5]
    got = trends.sales_trend_breaks(spark.createDataFrame(rows + odd, "movie_id string, month string, sales_amount long")).collect()
    assert len([r for r in expected if r[0] == "b"]) >= 2 and len(got) == len(expected)
    for a, b in zip(sorted(map(tuple, got)), sorted(expected), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])

"""Conform raw catalog and chart rows into rows of the stored movie tables.

Catalog and chart rows carry no movie id; they are tied to movies by title.
Stored spellings differ in spacing, so titles match on a key with every space
removed. A key that belongs to several movies cannot be settled and is
skipped (and reported), never guessed: a sales row is never multiplied.

Matching builds a unique-title index with one aggregation per key: a count
and a ``max`` over a struct of the payload. Keys with a count of one keep
their payload. Both aggregates combine on the map side, so a title shared
by a third of all rows still costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    blank_to_null,
    collapse_spaces,
    decimal_share,
    parse_date,
    strip_ws,
    title_key,
    whole_number,
)

_MEASURE_TYPES = (
    ("sales_amount", "bigint"), ("cumulative_sales_amount", "bigint"),
    ("audience_count", "bigint"), ("cumulative_audience_count", "bigint"),
    ("screen_count", "int"), ("screening_count", "bigint"),
)

# Reasons a chart row does not become a sales row.
UNMATCHED = "unmatched"
AMBIGUOUS = "ambiguous"
BAD_NUMBER = "bad_number"
SHARE_OUT_OF_RANGE = "share_out_of_range"
NEGATIVE_COUNT = "negative_count"
BLANK_MONTH = "blank_month"
DUPLICATE_KEY = "duplicate_key"


# --------------------------------------------------------------------------- indexes


def unique_index(df: DataFrame, key: Column, *payload: str) -> DataFrame:
    """Per key: how many rows hold it (``n``) and, when exactly one, its payload columns."""
    agg = (df.select(key.alias("title_key"), *payload)
           .groupBy("title_key")
           .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*payload)).alias("_p")))
    return agg.select("title_key", "n", *[F.col(f"_p.{c}").alias(c) for c in payload])


def code_index(movie_code: DataFrame) -> DataFrame:
    """Title keys of the code table: movie_id, trimmed name and release date when unique."""
    codes = movie_code.select("movie_id", F.trim("movie_name").alias("code_name"), "release_date")
    return unique_index(codes, title_key(F.col("code_name")), "movie_id", "code_name", "release_date")


def master_index(movie_master: DataFrame) -> DataFrame:
    """Title keys of master (title trimmed, then spaces removed): id and trimmed title when unique."""
    m = movie_master.select("movie_id", F.trim("movie_name").alias("master_name"))
    return unique_index(m, title_key(F.col("master_name")), "movie_id", "master_name")


# --------------------------------------------------------------------------- catalog


def matched_catalog(catalog_rows: DataFrame, movie_code: DataFrame) -> DataFrame:
    """Catalog rows tied to exactly one code, whose key no other distinct catalog row holds."""
    cols = catalog_rows.columns
    cat = unique_index(catalog_rows.distinct(), title_key(F.col("movie_name")), *cols)
    codes = code_index(movie_code).where(F.col("n") == 1).drop("n")
    return (cat.where(F.col("n") == 1).drop("n")
            .join(codes, "title_key", "inner"))


def catalog_match_report(catalog_rows: DataFrame, movie_code: DataFrame) -> DataFrame:
    """Catalog title keys that do not load: no code, several codes, or several catalog rows."""
    cat = (catalog_rows.distinct()
           .groupBy(title_key(F.col("movie_name")).alias("title_key"))
           .agg(F.count(F.lit(1)).alias("catalog_rows")))
    codes = code_index(movie_code).select("title_key", F.col("n").alias("codes"))
    j = cat.join(codes, "title_key", "left").fillna(0, ["codes"])
    reason = (F.when(F.col("codes") == 0, F.lit("no_code"))
              .when(F.col("codes") > 1, F.lit("several_codes"))
              .when(F.col("catalog_rows") > 1, F.lit("several_catalog_rows")))
    return j.select("title_key", reason.alias("reason"), "codes", "catalog_rows").where(
        F.col("reason").isNotNull())


def _year(c: str = "production_year") -> Column:
    return whole_number(c, "smallint")


def master_rows(matched: DataFrame) -> DataFrame:
    """New movie master rows from matched catalog rows."""
    nations = blank_to_null("nations")
    return matched.select(
        "movie_id",
        F.col("code_name").alias("movie_name"),
        F.nullif(F.trim("movie_name_en"), F.lit("")).alias("movie_name_en"),
        "release_date",
        _year().alias("production_year"),
        blank_to_null("movie_type").alias("movie_type"),
        F.concat(F.col("genres"), F.lit(" / "), F.col("production_status")).alias(
            "genre_production_status"),
        F.nullif(F.trim(F.substring_index(F.col("nations"), ",", 1)), F.lit("")).alias("main_nation"),
        nations.alias("nations"),
    )


def production_rows(matched: DataFrame) -> DataFrame:
    """New movie production rows from matched catalog rows; lists stay comma-joined."""
    return matched.select(
        "movie_id",
        F.col("code_name").alias("movie_name"),
        _year().alias("production_year"),
        blank_to_null("production_status").alias("production_status"),
        blank_to_null("director").alias("director"),
        blank_to_null("production_company").alias("production_company"),
    )


# --------------------------------------------------------------------------- chart


def conform_chart(chart_rows: DataFrame) -> DataFrame:
    """Every distinct chart row typed for staging, matched or not."""
    c = chart_rows.distinct()
    return c.select(
        strip_ws("month").alias("month"),
        whole_number("rank", "int").alias("rank"),
        "movie_name",
        title_key(F.col("movie_name")).alias("title_key"),
        parse_date("release_date").alias("release_date"),
        whole_number("sales_amount").alias("sales_amount"),
        decimal_share("sales_share").alias("sales_share"),
        whole_number("cumulative_sales_amount").alias("cumulative_sales_amount"),
        whole_number("audience_count").alias("audience_count"),
        whole_number("cumulative_audience_count").alias("cumulative_audience_count"),
        whole_number("screen_count", "int").alias("screen_count"),
        whole_number("screening_count").alias("screening_count"),
        "nations",
        "distributors",
    )


def chart_with_match(chart: DataFrame, movie_master: DataFrame) -> DataFrame:
    """Chart rows with their title key's master match count ``n`` (0 when none) and,
    for a unique match, ``movie_id`` and ``master_name``."""
    idx = master_index(movie_master)
    return (chart.withColumn("title_key", title_key(F.col("movie_name")))
            .join(idx, "title_key", "left")
            .withColumn("n", F.coalesce("n", F.lit(0))))


def chart_with_dated_match(chart: DataFrame, movie_master: DataFrame) -> DataFrame:
    """Like ``chart_with_match``, but a title of several movies belongs to the one that was
    released on the chart row's date, if exactly one was."""
    master = movie_master.where("release_date is not null").select(
        "movie_id", F.trim("movie_name").alias("master_name"), "release_date")
    dated = unique_index(master, F.struct(title_key(F.col("master_name")).alias("title"), "release_date"), "movie_id", "master_name")
    dated = dated.where("n = 1").select(F.col("title_key").alias("_dated"), F.struct("movie_id", "master_name").alias("_movie"))
    key = F.struct(F.col("title_key").alias("title"), parse_date("release_date").alias("release_date"))
    rows = chart_with_match(chart, movie_master).withColumn("_key", key)
    settled = (F.col("n") > 1) & F.col("_movie").isNotNull()
    return rows.join(dated, F.col("_key") == F.col("_dated"), "left").withColumns({
        "n": F.when(settled, F.lit(1)).otherwise(F.col("n")),
        "movie_id": F.when(settled, F.col("_movie.movie_id")).otherwise(F.col("movie_id")),
        "master_name": F.when(settled, F.col("_movie.master_name")).otherwise(F.col("master_name")),
    }).drop("_key", "_dated", "_movie")


def distribution_rows(chart_rows: DataFrame, movie_master: DataFrame) -> DataFrame:
    """One row per distinct (movie, distributor) over all matched chart rows.

    Distributor lists split on commas; each name is trimmed, inner runs of
    spaces collapse to one, and blanks are dropped.
    """
    pairs = chart_rows.select("movie_name", "distributors").distinct()
    matched = chart_with_match(pairs, movie_master).where(F.col("n") == 1)
    names = F.filter(F.transform(F.split("distributors", ","), lambda d: collapse_spaces(d)),
                     lambda d: d != "")
    return (matched.select("movie_id", F.col("master_name").alias("movie_name"),
                           F.explode(names).alias("distributor"))
            .distinct())


def sales_candidates(chart_rows: DataFrame, movie_master: DataFrame,
                     match: Callable[[DataFrame, DataFrame], DataFrame] = chart_with_match) -> DataFrame:
    """Distinct chart rows with their match, typed values and the reason they are rejected
    (NULL when accepted)."""
    c = chart_rows.distinct()
    typed = c.select(
        "*",
        strip_ws("month").alias("_month"),
        *[whole_number(name, t).alias(f"_{name}") for name, t in _MEASURE_TYPES],
        decimal_share("sales_share").alias("_sales_share"),
    )
    j = match(typed, movie_master)
    bad_number = F.lit(False)
    for name, _ in _MEASURE_TYPES:
        bad_number = bad_number | F.col(f"_{name}").isNull()
    bad_number = bad_number | F.col("_sales_share").isNull()
    first_reason = (
        F.when(F.col("n") == 0, F.lit(UNMATCHED))
        .when(F.col("n") > 1, F.lit(AMBIGUOUS))
        .when(bad_number, F.lit(BAD_NUMBER))
        .when((F.col("_sales_share") < 0) | (F.col("_sales_share") > 100), F.lit(SHARE_OUT_OF_RANGE))
        .when((F.col("_screen_count") < 0) | (F.col("_screening_count") < 0), F.lit(NEGATIVE_COUNT))
        .when(F.col("_month") == "", F.lit(BLANK_MONTH))
    )
    return j.withColumn("reason", first_reason)


def sales_rows(chart_rows: DataFrame, movie_master: DataFrame,
               candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """New sales rows from chart rows, and the quarantined chart rows with a reason.

    Among rows that pass the value checks, a (movie, month) held by two or
    more distinct chart rows rejects all of them: the chart cannot say which
    one is right. Months outside any analysis window are kept. ``candidates``
    may pass in ``sales_candidates`` computed (and stored) once.
    """
    cand = candidates if candidates is not None else sales_candidates(chart_rows, movie_master)
    kept = cand.where(F.col("reason").isNull())
    payload = ["master_name", *[f"_{n}" for n, _ in _MEASURE_TYPES], "_sales_share"]
    per_key = (kept.groupBy("movie_id", F.col("_month").alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct(*payload)).alias("p")))
    accepted = per_key.where(F.col("rows") == 1).select(
        "movie_id",
        F.col("p.master_name").alias("movie_name"),
        "month",
        F.col("p._sales_amount").alias("sales_amount"),
        F.col("p._sales_share").alias("sales_share"),
        F.col("p._cumulative_sales_amount").alias("cumulative_sales_amount"),
        F.col("p._audience_count").alias("audience_count"),
        F.col("p._cumulative_audience_count").alias("cumulative_audience_count"),
        F.col("p._screen_count").alias("screen_count"),
        F.col("p._screening_count").alias("screening_count"),
    )
    dup_keys = per_key.where(F.col("rows") > 1).select(
        F.col("movie_id").alias("_dup_id"), F.col("month").alias("_dup_month"))
    raw_cols = chart_rows.columns
    duplicates = (kept.join(dup_keys, (F.col("movie_id") == F.col("_dup_id"))
                            & (F.col("_month") == F.col("_dup_month")), "left_semi")
                  .select(*raw_cols, F.lit(DUPLICATE_KEY).alias("reason")))
    rejected = cand.where(F.col("reason").isNotNull()).select(*raw_cols, "reason")
    return accepted, rejected.unionByName(duplicates)


def merge_sales(movie_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Stored sales after ``new_sales`` (of the same columns) replaced or added rows by movie and month.

    ``outcome`` is 'inserted', 'replaced' or 'kept'. Replaced rows keep who created them and when.
    """
    new = new_sales.select("movie_id", "month", F.struct(*new_sales.columns).alias("new"))
    rows = movie_sales.withColumn("stored", F.lit(True)).join(new, ["movie_id", "month"], "full")
    stored, replacing = F.col("stored").isNotNull(), F.col("new").isNotNull()

    def value(c: str) -> Column:
        takes_new = replacing & ~stored if c in ("created_at", "created_by") else replacing
        return F.when(takes_new, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c)

    outcome = F.when(~replacing, "kept").when(stored, "replaced").otherwise("inserted")
    return rows.select(*map(value, movie_sales.columns), outcome.alias("outcome"))


def chart_unmatched_titles(chart_rows: DataFrame, movie_master: DataFrame) -> DataFrame:
    """Chart title keys tied to no master movie or to several, with their row counts."""
    keys = (chart_rows.groupBy(title_key(F.col("movie_name")).alias("title_key"))
            .agg(F.count(F.lit(1)).alias("chart_rows"),
                 F.min("month").alias("first_month"), F.max("month").alias("last_month")))
    counts = master_index(movie_master).select("title_key", "n")
    j = keys.join(counts, "title_key", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    reason = F.when(F.col("n") == 0, F.lit("none")).when(F.col("n") > 1, F.lit("ambiguous"))
    return (j.where(F.col("n") != 1)
            .select("title_key", reason.alias("reason"), F.col("chart_rows").cast("bigint"),
                    "first_month", "last_month"))


def ambiguous_titles(movie_code: DataFrame) -> DataFrame:
    """Title keys held by two or more distinct movie codes, with the codes in order."""
    key = title_key(F.trim("movie_name"))
    return (movie_code.select(key.alias("title_key"), "movie_id")
            .groupBy("title_key")
            .agg(F.count_distinct("movie_id").alias("n_ids"),
                 F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
            .where(F.col("n_ids") >= 2))


def sales_load_conflicts(new_sales: DataFrame, movie_sales: DataFrame) -> DataFrame:
    """New sales rows whose (movie, month) is already stored, with both sets of figures.

    Stored rows are first narrowed to the keys of the new rows (a semi-join
    whose small side is the new keys), so the stored table is scanned but not
    shuffled as a whole.
    """
    new = new_sales.select("movie_id", "month",
                           F.col("sales_amount").alias("new_sales_amount"),
                           F.col("audience_count").alias("new_audience_count"))
    stored = (movie_sales.select("movie_id", "month",
                                 F.col("sales_amount").alias("stored_sales_amount"),
                                 F.col("audience_count").alias("stored_audience_count"))
              .join(new.select("movie_id", "month"), ["movie_id", "month"], "left_semi")
              .dropDuplicates(["movie_id", "month"]))
    return (new.join(stored, ["movie_id", "month"], "inner")
            .select("movie_id", "month", "stored_sales_amount", "new_sales_amount",
                    "stored_audience_count", "new_audience_count"))


def movie_chart_runs(chart_rows: DataFrame, movie_master: DataFrame) -> DataFrame:
    """Per master movie tied to chart rows: first and last charting month, months
    charted, best rank and the number of distinct chart rows.

    Chart rows tie to a movie as in the distribution and sales loads. Months are
    stripped of whitespace; a blank one is no month but its row still counts.
    """
    c = chart_rows.distinct().select(
        "movie_name", F.nullif(strip_ws("month"), F.lit("")).alias("m"), whole_number("rank", "int").alias("r"))
    matched = chart_with_match(c, movie_master).where(F.col("n") == 1)
    return (matched.groupBy("movie_id")
            .agg(F.first("master_name").alias("movie_name"),
                 F.min("m").alias("first_month"), F.max("m").alias("last_month"),
                 F.count_distinct("m").alias("months_charted"),
                 F.min("r").alias("best_rank"),
                 F.count(F.lit(1)).alias("chart_rows")))

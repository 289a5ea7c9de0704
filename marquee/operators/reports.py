"""Dashboard reports over stored sales joined to the movie master.

Every report starts from the same rows: sales whose month text lies inside
the analysis window (a plain range on the raw column, so it reaches the
Parquet scan), inner-joined to master on ``movie_id``. Titles, nations and
genres come from master. Months and genres can narrow the rows further:

* a month list keeps rows whose month equals a listed month exactly;
* a genre list keeps whole movies having any listed genre (never repeats a row);
* per-genre reports instead repeat each row once per genre of its movie.

Reports that group by a movie attribute (nation, genre, year, distributor)
first sum sales per movie, so the join and the explode see one row per movie
instead of one per movie and month. The sums are the same because the join
is many-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.genres import genre_array, genre_text, has_any_genre
from marquee.functions.text import clean_values, label_blank, strip_ws

START = schemas.ANALYSIS_START
END = schemas.ANALYSIS_END

_MEASURES = ("sales_amount", "audience_count", "screen_count")
_MASTER_COLS = ("movie_id", "movie_name", "genre_production_status", "main_nation", "production_year")


# --------------------------------------------------------------------------- filters


def in_window(sales: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Sales rows whose raw month text lies between ``start`` and ``end`` inclusive.

    NULL and blank months fall outside any window.
    """
    return sales.where(F.col("month").between(start, end))


def month_filter(months: Sequence[str] | None) -> Column:
    """Rows whose month equals one of the cleaned ``months``; no filter when empty."""
    cleaned = clean_values(months)
    return F.col("month").isin(cleaned) if cleaned else F.lit(True)


def genre_filter(genres: Sequence[str] | None) -> Column:
    """Rows whose movie has any of the cleaned ``genres``; no filter when empty."""
    return has_any_genre(genre_array("genre_production_status"), clean_values(genres))


def nation_group(main_nation: Column | str = "main_nation") -> Column:
    """Korea or USA when the trimmed nation says so, otherwise the 'other' group."""
    c = F.trim(F.col(main_nation) if isinstance(main_nation, str) else main_nation)
    kept = [schemas.NATION_KOREA, schemas.NATION_USA]
    return F.when(c.isin(kept), c).otherwise(F.lit(schemas.NATION_OTHER))


def category_position(c: Column | str, order: Sequence[str]) -> Column:
    """1-based position of a value in a fixed display order, 0 when absent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(v) for v in order]), col)


# --------------------------------------------------------------------------- base rows


def joined_rows(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                genres: Sequence[str] | None = None, start: str = START,
                end: str = END, require_genre: bool = False) -> DataFrame:
    """Sales in the window inner-joined to master, optionally narrowed.

    Columns: movie_id, month, the three measures and the master attributes
    (``movie_name`` is master's title). ``require_genre`` keeps only movies
    with at least one genre.
    """
    s = in_window(sales, start, end).where(month_filter(months)).select(
        "movie_id", "month", *_MEASURES)
    m = master.select(*_MASTER_COLS).where(genre_filter(genres))
    if require_genre:
        m = m.where(F.size(genre_array()) > 0)
    return s.join(m, "movie_id", "inner")


def per_movie_totals(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                     genres: Sequence[str] | None = None, start: str = START,
                     end: str = END) -> DataFrame:
    """Window sales summed per movie, then joined to master (one row per movie).

    Summing before the join shrinks the shuffle and the join to one row per
    movie; it gives the same group totals as joining first.
    """
    s = (in_window(sales, start, end).where(month_filter(months))
         .groupBy("movie_id")
         .agg(F.sum("sales_amount").alias("sales_amount"),
              F.sum("audience_count").alias("audience_count"),
              F.count(F.lit(1)).alias("rows")))
    m = master.select(*_MASTER_COLS).where(genre_filter(genres))
    return s.join(m, "movie_id", "inner")


# --------------------------------------------------------------------------- filter lists


def month_list(sales: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """Distinct stripped, non-blank sales months inside the window, ascending.

    No join: sales without a master row count here and only here.
    """
    m = strip_ws("month")
    return (sales.where(F.col("month").isNotNull())
            .select(m.alias("month"))
            .where((F.col("month") != "") & F.col("month").between(start, end))
            .distinct()
            .orderBy("month"))


def genre_list(sales: DataFrame, master: DataFrame, start: str = START,
               end: str = END) -> DataFrame:
    """Distinct genres of master movies with at least one sale in the window."""
    ids = in_window(sales, start, end).select("movie_id").distinct()
    movies = master.select("movie_id", "genre_production_status").join(ids, "movie_id", "left_semi")
    return (movies.select(F.explode(genre_array()).alias("genre"))
            .distinct()
            .orderBy("genre"))


# --------------------------------------------------------------------------- aggregates


def monthly_audience(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                     genres: Sequence[str] | None = None, start: str = START,
                     end: str = END) -> DataFrame:
    """Audience per month; months without rows are absent."""
    return (joined_rows(sales, master, months, genres, start, end).groupBy("month")
            .agg(F.sum("audience_count").cast("bigint").alias("audience_count"))
            .orderBy("month"))


def nation_from_totals(totals: DataFrame, measure: str) -> DataFrame:
    """``measure`` per nation group, in display order, from rows carrying ``main_nation``.

    The result has at most three rows, so it is sorted in one partition rather
    than range-partitioned (which would first sample it in a job of its own).
    """
    out = (totals.groupBy(nation_group().alias("nation_group"))
           .agg(F.sum(measure).cast("bigint").alias(measure)))
    return out.coalesce(1).sortWithinPartitions(category_position("nation_group", schemas.NATION_ORDER))


def _by_nation(sales: DataFrame, master: DataFrame, measure: str, months, genres,
               start: str, end: str) -> DataFrame:
    return nation_from_totals(per_movie_totals(sales, master, months, genres, start, end), measure)


def nation_audience(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                    genres: Sequence[str] | None = None, start: str = START,
                    end: str = END) -> DataFrame:
    """Audience per nation group (Korea, USA, other), in that order."""
    return _by_nation(sales, master, "audience_count", months, genres, start, end)


def nation_sales(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                 genres: Sequence[str] | None = None, start: str = START,
                 end: str = END) -> DataFrame:
    """Sales amount per nation group (Korea, USA, other), in that order."""
    return _by_nation(sales, master, "sales_amount", months, genres, start, end)


def genre_sales(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                genres: Sequence[str] | None = None, start: str = START,
                end: str = END) -> DataFrame:
    """Sales per genre, each genre credited with its movie's full sales.

    A two-genre movie counts in full under both and a repeated genre counts
    twice, so the totals are not additive. With ``genres`` only the listed
    genres are kept, so a movie's other genres disappear; movies without
    genres drop out.
    """
    return genre_sales_from_totals(per_movie_totals(sales, master, months, None, start, end), genres)


def genre_sales_from_totals(totals: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Per-genre sales from rows carrying ``genre_production_status`` and ``sales_amount``."""
    selected = clean_values(genres)
    g = genre_array()
    if selected:
        g = F.filter(g, lambda x: x.isin(selected))
    return (totals.select(F.explode(g).alias("genre"), "sales_amount")
            .groupBy("genre")
            .agg(F.sum("sales_amount").cast("bigint").alias("sales_amount"))
            .orderBy(F.desc("sales_amount"), F.asc("genre")))


def audience_by_production_year(sales: DataFrame, master: DataFrame,
                                start: str = START, end: str = END) -> DataFrame:
    """Audience, sales and distinct movies per master production year (NULL is a group)."""
    totals = per_movie_totals(sales, master, None, None, start, end)
    return (totals.groupBy("production_year")
            .agg(F.sum("audience_count").cast("bigint").alias("audience_count"),
                 F.sum("sales_amount").cast("bigint").alias("sales_amount"),
                 F.count_distinct("movie_id").alias("movie_count"))
            .orderBy(F.asc_nulls_last("production_year")))


def sales_by_distributor(sales: DataFrame, master: DataFrame, distribution: DataFrame,
                         start: str = START, end: str = END) -> DataFrame:
    """Sales and audience per distributor, each credited with its movies' full totals.

    Distributor text is taken as stored. Movies without a distribution row drop out.
    """
    totals = per_movie_totals(sales, master, None, None, start, end).select(
        "movie_id", "sales_amount", "audience_count")
    d = distribution.select("movie_id", "distributor")
    return (totals.join(d, "movie_id", "inner")
            .groupBy("distributor")
            .agg(F.sum("sales_amount").cast("bigint").alias("sales_amount"),
                 F.sum("audience_count").cast("bigint").alias("audience_count"),
                 F.count_distinct("movie_id").alias("movie_count"))
            .orderBy(F.desc("sales_amount"), "distributor"))


def distributor_monthly_share(sales: DataFrame, master: DataFrame, distribution: DataFrame,
                              start: str = START, end: str = END) -> DataFrame:
    """Per month and distributor: sales of the distributor's movies and their share
    of the month's joined sales.

    A movie counts in full for each of its distributors, so shares within a
    month need not add up to 100. The month total counts each joined row once.
    """
    rows = joined_rows(sales, master, None, None, start, end).select("movie_id", "month", "sales_amount")
    per_movie_month = rows.groupBy("movie_id", "month").agg(F.sum("sales_amount").alias("sales_amount"))
    month_total = rows.groupBy("month").agg(F.sum("sales_amount").alias("month_sales"))
    d = distribution.select("movie_id", "distributor")
    by_dist = (per_movie_month.join(d, "movie_id", "inner")
               .groupBy("month", "distributor")
               .agg(F.sum("sales_amount").alias("sales_amount")))
    return (by_dist.join(month_total, "month", "inner")
            .select("month", "distributor",
                    F.col("sales_amount").cast("bigint").alias("sales_amount"),
                    F.col("month_sales").cast("bigint").alias("month_sales"),
                    F.when(F.col("month_sales") != 0,
                           F.lit(100.0) * F.col("sales_amount") / F.col("month_sales")).alias("share_pct"))
            .orderBy("month", F.desc("sales_amount"), "distributor"))


def genre_monthly_audience(sales: DataFrame, master: DataFrame, start: str = START,
                           end: str = END) -> DataFrame:
    """Audience per month and genre, each genre credited with its movie's full audience."""
    rows = joined_rows(sales, master, None, None, start, end)
    return (rows.select("month", F.explode(genre_array()).alias("genre"), "audience_count")
            .groupBy("month", "genre")
            .agg(F.sum("audience_count").cast("bigint").alias("audience_count"))
            .orderBy("month", F.desc("audience_count"), "genre"))


def nation_monthly_sales(sales: DataFrame, master: DataFrame, start: str = START,
                         end: str = END) -> DataFrame:
    """Sales per month and nation group (Korea, USA, other)."""
    rows = joined_rows(sales, master, None, None, start, end)
    out = (rows.groupBy("month", nation_group().alias("nation_group"))
           .agg(F.sum("sales_amount").cast("bigint").alias("sales_amount")))
    return out.orderBy("month", category_position("nation_group", schemas.NATION_ORDER))


def chart_totals(rows: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """All sums a page's charts show, as (section, item, value), in one aggregation of joined rows.

    With ``genres``, 'genre_sales' has only those genres.
    """
    def entry(section: str, item: Column, measure: str) -> Column:
        return F.struct(F.lit(section).alias("section"), item.alias("item"), F.col(measure).cast("bigint").alias("value"))

    selected = clean_values(genres)
    own = F.filter(genre_array(), lambda g: g.isin(selected)) if selected else genre_array()
    entries = F.concat(
        F.array(entry("monthly_audience", F.col("month"), "audience_count"),
                entry("nation_audience", nation_group(), "audience_count"),
                entry("nation_sales", nation_group(), "sales_amount")),
        F.transform(own, lambda g: entry("genre_sales", g, "sales_amount")))
    return rows.select(F.inline(entries)).groupBy("section", "item").agg(F.sum("value").alias("value"))


def release_cohort_sales(sales: DataFrame, master: DataFrame, first_months: int = 3) -> DataFrame:
    """Per release month: its movies, and their sales in their first stored sales months.

    Movies without sales count as movies; blank sales months are ignored.
    """
    position = F.dense_rank().over(Window.partitionBy("movie_id").orderBy("month"))
    early = (sales.where(strip_ws("month") != "").select("movie_id", "sales_amount", position.alias("position"))
             .where(F.col("position") <= first_months)
             .groupBy("movie_id").agg(F.sum("sales_amount").alias("sales_amount")))
    return (master.where("release_date is not null")
            .select("movie_id", F.date_format("release_date", "yyyy-MM").alias("release_month"))
            .join(early, "movie_id", "left")
            .groupBy("release_month")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sales_amount")))


def uncatalogued_movies(sales: DataFrame, master: DataFrame, codes: DataFrame,
                        start: str = START, end: str = END) -> DataFrame:
    """Movies with sales in the window but no master row, and their share of all its sales."""
    rows = in_window(sales, start, end)
    total = rows.agg(F.sum("sales_amount")).scalar()
    movies = (rows.join(master.select("movie_id"), "movie_id", "left_anti")
              .groupBy("movie_id")
              .agg(F.max("movie_name").alias("movie_name"), F.count(F.lit(1)).alias("months"),
                   F.sum("audience_count").cast("bigint").alias("audience_count"),
                   F.sum("sales_amount").cast("bigint").alias("sales_amount")))
    return (movies.join(codes.select("movie_id", F.lit(True).alias("has_code")), "movie_id", "left")
            .withColumn("total", total)
            .select("movie_id", "movie_name", F.coalesce("has_code", F.lit(False)).alias("has_code"), "months",
                    "audience_count", "sales_amount",
                    F.when(F.col("total") != 0, F.lit(100.0) * F.col("sales_amount") / F.col("total")).alias("sales_pct")))


# --------------------------------------------------------------------------- detail and KPIs


def detail_from_rows(rows: DataFrame) -> DataFrame:
    """Labelled detail rows (unordered) from joined rows; keeps ``raw_name`` for tie breaking."""
    return rows.where(F.trim("month") != "").select(
        "month",
        "movie_id",
        label_blank("movie_name", schemas.LABEL_UNTITLED).alias("movie_name"),
        F.coalesce(F.col("screen_count").cast("bigint"), F.lit(0)).alias("screen_count"),
        F.coalesce(F.col("audience_count").cast("bigint"), F.lit(0)).alias("audience_count"),
        F.coalesce(F.col("sales_amount").cast("bigint"), F.lit(0)).alias("sales_amount"),
        label_blank("main_nation", schemas.LABEL_UNKNOWN_NATION).alias("main_nation"),
        label_blank(genre_text(), schemas.LABEL_UNCLASSIFIED).alias("genre"),
        F.col("movie_name").alias("raw_name"),
    )


def order_detail(detail: DataFrame) -> DataFrame:
    """Detail in display order: month, audience descending, raw title, movie_id."""
    return (detail.orderBy("month", F.desc("audience_count"), F.asc_nulls_last("raw_name"), "movie_id")
            .drop("raw_name"))


def movie_month_detail(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                       genres: Sequence[str] | None = None, start: str = START,
                       end: str = END, ordered: bool = True,
                       require_genre: bool = False) -> DataFrame:
    """One labelled row per joined sales row, for the scatter chart and the KPIs.

    Blank titles, nations and genres get display labels; measures are bigint
    with NULL as 0. Unordered output keeps ``raw_name`` (master's untrimmed
    title) for tie breaking by callers.
    """
    detail = detail_from_rows(joined_rows(sales, master, months, genres, start, end, require_genre))
    return order_detail(detail) if ordered else detail


def kpis(detail: DataFrame) -> DataFrame:
    """The four headline figures over detail rows (built with ``ordered=False``).

    * total_audience: sum of audience, 0 when empty;
    * movie_count: distinct display titles (equal titles of different ids count once);
    * avg_sales: sales per row, truncated toward zero; 0 when empty;
    * top_movie: display title of the single row with the largest audience,
      ties to the earliest month, then the smaller raw title, then movie_id;
      ``-`` when empty.
    """
    best = F.min(F.struct(
        (-F.col("audience_count")).alias("neg_audience"),
        F.col("month"), F.col("raw_name"), F.col("movie_id"), F.col("movie_name"),
    ))
    agg = detail.agg(
        F.coalesce(F.sum("audience_count"), F.lit(0)).cast("bigint").alias("total_audience"),
        F.count_distinct("movie_name").cast("bigint").alias("movie_count"),
        F.sum("sales_amount").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        best.alias("_best"),
    )
    return agg.select(
        "total_audience",
        "movie_count",
        F.coalesce(F.expr("_sum div nullif(_n, 0)"), F.lit(0)).cast("bigint").alias("avg_sales"),
        F.coalesce(F.col("_best.movie_name"), F.lit("-")).alias("top_movie"),
    )


def dashboard_kpis(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                   genres: Sequence[str] | None = None, start: str = START,
                   end: str = END) -> DataFrame:
    """KPIs for a month and genre selection."""
    return kpis(movie_month_detail(sales, master, months, genres, start, end, ordered=False))


def kpis_all_genres_selected(sales: DataFrame, master: DataFrame, start: str = START,
                             end: str = END) -> DataFrame:
    """KPIs when every offered genre is selected, the dashboard's default.

    Every genre of a movie with a sale in the window is offered, so selecting
    all of them keeps exactly the movies that have at least one genre; no
    genre list has to be gathered first.
    """
    return kpis(movie_month_detail(sales, master, None, None, start, end, ordered=False,
                                   require_genre=True))


def nation_audience_share(nation_audience_df: DataFrame) -> DataFrame:
    """Each positive nation group's percentage of the kept total, unrounded.

    The input holds at most one row per nation group (three rows), so the
    un-partitioned window is bounded.
    """
    kept = nation_audience_df.where(F.col("audience_count") > 0)
    total = F.sum("audience_count").over(Window.partitionBy())
    return (kept.select("nation_group", "audience_count",
                        (F.lit(100.0) * F.col("audience_count") / total).alias("share_pct"))
            .coalesce(1)
            .sortWithinPartitions(category_position("nation_group", schemas.NATION_ORDER)))


def screen_audience_points(detail: DataFrame) -> DataFrame:
    """Scatter points: screens against audience (10^4) and sales (10^8), by display nation."""
    return detail.select(
        "main_nation", "movie_id", "month", "screen_count",
        (F.col("audience_count") / F.lit(10_000)).cast("double").alias("audience_10k"),
        (F.col("sales_amount") / F.lit(100_000_000)).cast("double").alias("sales_100m"),
    )


def distinct_estimate(c: str, lg_k: int = 14) -> Column:
    """HyperLogLog estimate of distinct values of ``c`` (a DataSketches HLL sketch).

    ``lg_k`` = 14 keeps 2^14 buckets: a relative standard error of about 0.8%,
    so a 5% error bound sits beyond six standard errors, while each partial
    sketch stays a few kilobytes whatever the data size. Sketches merge, so
    per-partition and per-group partials combine on the map side.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_movie_count(detail: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct display titles; exactly 0 with no rows."""
    return detail.agg(distinct_estimate("movie_name", lg_k).alias("movie_count_est"))


def approx_monthly_movies(sales: DataFrame, master: DataFrame, start: str = START,
                          end: str = END, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct movies per month in the window."""
    rows = joined_rows(sales, master, None, None, start, end)
    return (rows.groupBy("month")
            .agg(distinct_estimate("movie_id", lg_k).alias("movies_est"))
            .orderBy("month"))


def window_months_in_range(lo: str, hi: str, start: str = START, end: str = END) -> Column:
    """Sales rows whose month is an offered month (see ``month_list``) between lo and hi.

    A row's month is offered exactly when it has no surrounding whitespace, is
    not blank and lies in the window, because the row itself then supplies it
    to the month list. So the slider range needs no lookup of the list.
    """
    m = F.col("month")
    return ((m == strip_ws(m)) & (m != "")
            & m.between(max(lo, start), min(hi, end)))

"""One dashboard render: filter lists, five reports, four KPIs and chart data.

The render returns one long table so a client fetches a single result:
``(section, label, movie_id, month, x, y, text)``. Sections:

* ``month_option`` / ``genre_option``: the filter choices (``label``);
* ``monthly_audience``: ``label`` month, ``x`` audience;
* ``nation_audience`` / ``nation_sales``: ``label`` nation group, ``x`` total;
* ``nation_share``: ``label`` nation group, ``x`` audience, ``y`` percentage;
* ``genre_sales``: ``label`` genre, ``x`` sales;
* ``kpi``: ``label`` figure name, ``x`` value or ``text`` (top movie);
* ``scatter``: ``label`` display nation, ``movie_id``, ``month``, ``x`` screens,
  ``y`` audience in units of 10^4.

Every section is built from the same filtered, joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import clean_values
from marquee.operators import reports as R
from marquee.plans.reports import SELECTED_GENRES
from marquee.sources.tables import read_table


def _rows(df: DataFrame, section: Column, label: Column | None = None, movie_id: Column | None = None,
          month: Column | None = None, x: Column | None = None, y: Column | None = None,
          text: Column | None = None) -> DataFrame:
    def s(c):
        return (c if c is not None else F.lit(None)).cast("string")

    def d(c):
        return (c if c is not None else F.lit(None)).cast("double")

    return df.select(section.alias("section"), s(label).alias("label"), s(movie_id).alias("movie_id"),
                     s(month).alias("month"), d(x).alias("x"), d(y).alias("y"), s(text).alias("text"))


def _kpi_rows(k: DataFrame) -> DataFrame:
    """The one-row KPI result as four (name, value, text) rows, from a single aggregation."""
    def item(name: str, value: Column | None, text: Column | None) -> Column:
        return F.struct(F.lit(name).alias("name"),
                        (value if value is not None else F.lit(None)).cast("double").alias("value"),
                        (text if text is not None else F.lit(None)).cast("string").alias("text"))

    return k.select(F.inline(F.array(
        item("total_audience", F.col("total_audience"), None),
        item("movie_count", F.col("movie_count"), None),
        item("avg_sales", F.col("avg_sales"), None),
        item("top_movie", None, F.col("top_movie")),
    )))


def _charts(rows: DataFrame, genres: Sequence[str] | None) -> DataFrame:
    """All chart sums, with ``share``: a nation group's percentage of the positive audience, else NULL."""
    audience = F.when((F.col("section") == "nation_audience") & (F.col("value") > 0), F.col("value"))
    # At most three rows have a share; the window sees sums, not movies.
    share = 100.0 * audience / F.sum(audience).over(Window.partitionBy("section"))
    return R.chart_totals(rows, genres).withColumn("share", share)


def render_dashboard(sales: DataFrame, master: DataFrame, months: Sequence[str] | None = None,
                     genres: Sequence[str] | None = None, all_genres: bool = False) -> DataFrame:
    """Everything one dashboard page shows for a month and genre selection.

    ``all_genres`` selects every offered genre (the page's default), which
    keeps exactly the movies that have a genre. The rows are not sorted and
    nothing is stored on the way: all chart sums come from one aggregation,
    and the figures and the points each read only the columns they need.
    """
    rows = R.joined_rows(sales, master, clean_values(months), clean_values(genres),
                         require_genre=all_genres)
    detail = R.detail_from_rows(rows)
    shares = F.when(F.col("share").isNotNull(), F.struct(F.lit("nation_share").alias("section"), "item", "value", "share"))
    charts = _charts(rows, genres).select(F.explode(F.array_compact(F.array(
        F.struct("section", "item", "value", F.lit(None).cast("double").alias("share")), shares))).alias("c")).select("c.*")
    parts = [
        _rows(R.month_list(sales), F.lit("month_option"), label=F.col("month")),
        _rows(R.genre_list(sales, master), F.lit("genre_option"), label=F.col("genre")),
        _rows(charts, F.col("section"), label=F.col("item"), x=F.col("value"), y=F.col("share")),
        _rows(_kpi_rows(R.kpis(detail)), F.lit("kpi"), label=F.col("name"), x=F.col("value"), text=F.col("text")),
        _rows(R.screen_audience_points(detail), F.lit("scatter"), label=F.col("main_nation"),
              movie_id=F.col("movie_id"), month=F.col("month"), x=F.col("screen_count"),
              y=F.col("audience_10k")),
    ]
    return reduce(DataFrame.unionByName, parts)


def dashboard_render(spark: SparkSession, root: str, months: Sequence[str] | None = None,
                     genres: Sequence[str] | None = None) -> DataFrame:
    """The page for chosen months and genres; by default every month and every offered genre."""
    sales = read_table(spark, root, "movie_sales")
    master = read_table(spark, root, "movie_master")
    return render_dashboard(sales, master, months, genres, all_genres=not clean_values(genres))


def slider_page(sales: DataFrame, master: DataFrame, first: str, last: str, genres: Sequence[str] | None = None) -> DataFrame:
    """Headline figures and chart values for the months from ``first`` to ``last``, with the texts shown.

    One row per ``section`` and ``item`` with ``value`` and ``label``. Movies need one of
    ``genres``; an empty list selects all.
    """
    rows = R.joined_rows(sales.where(R.window_months_in_range(first, last)), master, genres=genres)
    label = F.when(F.col("share").isNotNull(), F.format_string("%.1f%%", "share"))
    charts = _charts(rows, genres).select("section", "item", "value", label.alias("label"))

    def figure(name: str, unit: str) -> Column:
        return F.struct(F.lit(name).alias("item"), F.col(name).alias("value"),
                        F.concat(F.format_number(name, 0), F.lit(unit)).alias("label"))

    figures = R.kpis(R.detail_from_rows(rows)).select(F.inline(F.array(
        figure("movie_count", " 편"), figure("total_audience", " 명"), figure("avg_sales", " 원"),
        F.struct(F.lit("top_movie").alias("item"), F.lit(None).cast("bigint").alias("value"), F.col("top_movie").alias("label")))))
    return figures.select(F.lit("kpi").alias("section"), "item", "value", "label").unionByName(charts)


def dashboard_slider_page(spark: SparkSession, root: str, first: str = "2026-02", last: str = "2026-05",
                          genres: Sequence[str] | None = SELECTED_GENRES) -> DataFrame:
    """The page for a month range and chosen genres (drama and action unless given)."""
    return slider_page(read_table(spark, root, "movie_sales"), read_table(spark, root, "movie_master"), first, last, genres)

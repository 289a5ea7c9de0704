"""Dashboard report jobs: each reads the stored tables under ``root`` and returns a DataFrame.

The ``*_SQL`` constants state in DuckDB SQL what the jobs return, over the same
tables registered as views under their own names. Tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import reports as R
from marquee.sources.tables import read_table

#: Values chosen in the month and genre filters; None or an empty list selects all.
Months = Sequence[str] | None
Genres = Sequence[str] | None

# Parameters of the filtered dashboard views.
SELECTED_GENRES = ("드라마", "액션")  # drama, action
DETAIL_MONTHS = ("2026-01", "2026-05", "2026-07")
DETAIL_GENRES = ("코미디",)  # comedy
GENRE_MONTHS = ("2026-02", "2026-03")
SLIDER_RANGE = ("2026-02", "2026-04")


def _sales_master(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "movie_sales"), read_table(spark, root, "movie_master")


def month_list(spark: SparkSession, root: str) -> DataFrame:
    """Months offered by the month filter."""
    return R.month_list(read_table(spark, root, "movie_sales"))


def genre_list(spark: SparkSession, root: str) -> DataFrame:
    """Genres offered by the genre filter."""
    return R.genre_list(*_sales_master(spark, root))


def monthly_audience(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Audience per month in the analysis window."""
    return R.monthly_audience(*_sales_master(spark, root), months=months, genres=genres)


def nation_audience(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Audience per nation group."""
    return R.nation_audience(*_sales_master(spark, root), months=months, genres=genres)


def nation_sales(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Sales per nation group."""
    return R.nation_sales(*_sales_master(spark, root), months=months, genres=genres)


def genre_sales(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Sales per genre, each genre credited with its movie's full sales."""
    return R.genre_sales(*_sales_master(spark, root), months=months, genres=genres)


def movie_month_detail(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Labelled per movie and month rows."""
    return R.movie_month_detail(*_sales_master(spark, root), months=months, genres=genres)


def dashboard_kpis(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Total audience, movie count, average sales per row and top movie."""
    return R.dashboard_kpis(*_sales_master(spark, root), months=months, genres=genres)


def nation_audience_share(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Nation groups' percentage of the audience (the pie chart)."""
    return R.nation_audience_share(nation_audience(spark, root, months, genres))


def screen_audience_points(spark: SparkSession, root: str, months: Months = None, genres: Genres = None) -> DataFrame:
    """Screens against audience and sales, per display nation (the scatter chart)."""
    sales, master = _sales_master(spark, root)
    return R.screen_audience_points(R.movie_month_detail(sales, master, months=months, genres=genres, ordered=False))


def monthly_audience_any_genre(spark: SparkSession, root: str) -> DataFrame:
    """Monthly audience of movies having drama or action among their genres."""
    sales, master = _sales_master(spark, root)
    return R.monthly_audience(sales, master, genres=SELECTED_GENRES)


def genre_sales_selected(spark: SparkSession, root: str) -> DataFrame:
    """Genre sales keeping only drama and action rows."""
    sales, master = _sales_master(spark, root)
    return R.genre_sales(sales, master, genres=SELECTED_GENRES)


def nation_sales_month_range(spark: SparkSession, root: str) -> DataFrame:
    """Nation-group sales for the offered months from 2026-02 to 2026-04."""
    sales, master = _sales_master(spark, root)
    lo, hi = SLIDER_RANGE
    return R.nation_sales(sales.where(R.window_months_in_range(lo, hi)), master)


def kpis_all_genres_selected(spark: SparkSession, root: str) -> DataFrame:
    """KPIs with every offered genre selected (movies without genres drop out)."""
    return R.kpis_all_genres_selected(*_sales_master(spark, root))


def detail_months_and_genre(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows for three chosen months and the comedy genre."""
    sales, master = _sales_master(spark, root)
    return R.movie_month_detail(sales, master, months=DETAIL_MONTHS, genres=DETAIL_GENRES)


def genre_sales_months(spark: SparkSession, root: str) -> DataFrame:
    """Genre sales for 2026-02 and 2026-03 only."""
    sales, master = _sales_master(spark, root)
    return R.genre_sales(sales, master, months=GENRE_MONTHS)


def release_cohort_sales(spark: SparkSession, root: str) -> DataFrame:
    """Movies per release month and their sales in their first three sales months."""
    return R.release_cohort_sales(*_sales_master(spark, root))


def uncatalogued_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies that the reports leave out for lack of a master row, with the share of sales lost."""
    return R.uncatalogued_movies(*_sales_master(spark, root), read_table(spark, root, "movie_code"))


def audience_by_production_year(spark: SparkSession, root: str) -> DataFrame:
    """Year analysis: audience, sales and movies per production year."""
    return R.audience_by_production_year(*_sales_master(spark, root))


def sales_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Distributor analysis: sales, audience and movies per distributor."""
    sales, master = _sales_master(spark, root)
    return R.sales_by_distributor(sales, master, read_table(spark, root, "movie_distribution"))


def distributor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month and distributor: sales and share of the month's sales."""
    sales, master = _sales_master(spark, root)
    return R.distributor_monthly_share(sales, master, read_table(spark, root, "movie_distribution"))


def genre_monthly_audience(spark: SparkSession, root: str) -> DataFrame:
    """Genre trend: audience per month and genre."""
    return R.genre_monthly_audience(*_sales_master(spark, root))


def nation_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Nation trend: sales per month and nation group."""
    return R.nation_monthly_sales(*_sales_master(spark, root))


def approx_movie_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct display titles."""
    sales, master = _sales_master(spark, root)
    return R.approx_movie_count(R.movie_month_detail(sales, master, ordered=False))


def approx_monthly_movies(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct movies per month."""
    return R.approx_monthly_movies(*_sales_master(spark, root))


# --------------------------------------------------------------------------- DuckDB statements

# Rows of the dashboard: sales in the window joined to master.
JOINED_SQL = """
    SELECT s.movie_id, s.month, s.sales_amount, s.audience_count, s.screen_count,
           m.movie_name, m.genre_production_status, m.main_nation, m.production_year
    FROM movie_sales s JOIN movie_master m ON s.movie_id = m.movie_id
    WHERE s.month BETWEEN '2026-01' AND '2026-06'
"""

# Genres of a movie: cut the last slash part, split on commas, strip, drop blanks.
GENRES_SQL = """list_filter(
        list_transform(
            string_split(regexp_replace(coalesce(genre_production_status, ''), '\\s*/\\s*[^/]+$', ''), ','),
            lambda x: trim(x)),
        lambda x: x <> '')"""

NATION_GROUP_SQL = """CASE WHEN trim(main_nation, ' ') IN ('한국', '미국') THEN trim(main_nation, ' ')
                       ELSE '기타' END"""

_DETAIL = f"""
    SELECT month, movie_id,
           coalesce(nullif(trim(movie_name, ' '), ''), '제목 없음') AS movie_name,
           coalesce(CAST(screen_count AS BIGINT), 0) AS screen_count,
           coalesce(CAST(audience_count AS BIGINT), 0) AS audience_count,
           coalesce(CAST(sales_amount AS BIGINT), 0) AS sales_amount,
           coalesce(nullif(trim(main_nation, ' '), ''), '미상') AS main_nation,
           coalesce(nullif(trim(regexp_replace(genre_production_status, '\\s*/\\s*[^/]+$', ''), ' '), ''),
                    '미분류') AS genre,
           movie_name AS raw_name,
           genre_production_status
    FROM ({JOINED_SQL}) j
    WHERE trim(month, ' ') <> ''
"""


def _kpi_sql(detail: str) -> str:
    return f"""
    WITH d AS ({detail})
    SELECT CAST(coalesce(sum(audience_count), 0) AS BIGINT) AS total_audience,
           CAST(count(DISTINCT movie_name) AS BIGINT) AS movie_count,
           CAST(coalesce(sum(sales_amount) // nullif(count(*), 0), 0) AS BIGINT) AS avg_sales,
           coalesce((SELECT movie_name FROM d
                     ORDER BY audience_count DESC, month, raw_name, movie_id LIMIT 1), '-') AS top_movie
    FROM d
    """


MONTH_LIST_SQL = """
    SELECT DISTINCT trim(month) AS month FROM movie_sales
    WHERE month IS NOT NULL AND trim(month) <> '' AND trim(month) BETWEEN '2026-01' AND '2026-06'
    ORDER BY month
"""

GENRE_LIST_SQL = f"""
    WITH movies AS (
        SELECT m.genre_production_status FROM movie_master m
        WHERE EXISTS (SELECT 1 FROM movie_sales s WHERE s.movie_id = m.movie_id
                      AND s.month BETWEEN '2026-01' AND '2026-06'))
    SELECT DISTINCT unnest({GENRES_SQL}) AS genre FROM movies ORDER BY genre
"""

MONTHLY_AUDIENCE_SQL = f"""
    SELECT month, CAST(sum(audience_count) AS BIGINT) AS audience_count
    FROM ({JOINED_SQL}) j GROUP BY month ORDER BY month
"""

NATION_AUDIENCE_SQL = f"""
    SELECT {NATION_GROUP_SQL} AS nation_group, CAST(sum(audience_count) AS BIGINT) AS audience_count
    FROM ({JOINED_SQL}) j GROUP BY 1
"""

NATION_SALES_SQL = f"""
    SELECT {NATION_GROUP_SQL} AS nation_group, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
    FROM ({JOINED_SQL}) j GROUP BY 1
"""

GENRE_SALES_SQL = f"""
    WITH g AS (SELECT unnest({GENRES_SQL}) AS genre, sales_amount FROM ({JOINED_SQL}) j)
    SELECT genre, CAST(sum(sales_amount) AS BIGINT) AS sales_amount FROM g
    GROUP BY genre ORDER BY sales_amount DESC, genre
"""

MOVIE_MONTH_DETAIL_SQL = f"""
    SELECT month, movie_id, movie_name, screen_count, audience_count, sales_amount, main_nation, genre
    FROM ({_DETAIL}) d
    ORDER BY month, audience_count DESC, raw_name, movie_id
"""

DASHBOARD_KPIS_SQL = _kpi_sql(_DETAIL)

NATION_AUDIENCE_SHARE_SQL = f"""
    WITH k AS (SELECT * FROM ({NATION_AUDIENCE_SQL}) n WHERE audience_count > 0)
    SELECT nation_group, audience_count,
           CAST(100.0 AS DOUBLE) * CAST(audience_count AS DOUBLE)
             / CAST((SELECT sum(audience_count) FROM k) AS DOUBLE) AS share_pct
    FROM k
"""

SCREEN_AUDIENCE_POINTS_SQL = f"""
    SELECT main_nation, movie_id, month, screen_count,
           CAST(audience_count AS DOUBLE) / 10000 AS audience_10k,
           CAST(sales_amount AS DOUBLE) / 100000000 AS sales_100m
    FROM ({_DETAIL}) d
"""

MONTHLY_AUDIENCE_ANY_GENRE_SQL = f"""
    SELECT month, CAST(sum(audience_count) AS BIGINT) AS audience_count
    FROM ({JOINED_SQL}) j
    WHERE len(list_filter({GENRES_SQL}, lambda g: g IN ('드라마', '액션'))) > 0
    GROUP BY month
"""

GENRE_SALES_SELECTED_SQL = f"""
    WITH g AS (SELECT unnest({GENRES_SQL}) AS genre, sales_amount FROM ({JOINED_SQL}) j)
    SELECT genre, CAST(sum(sales_amount) AS BIGINT) AS sales_amount FROM g
    WHERE genre IN ('드라마', '액션') GROUP BY genre
"""

NATION_SALES_MONTH_RANGE_SQL = f"""
    WITH months AS (SELECT month FROM ({MONTH_LIST_SQL}) ml WHERE month BETWEEN '2026-02' AND '2026-04')
    SELECT {NATION_GROUP_SQL} AS nation_group, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
    FROM ({JOINED_SQL}) j WHERE month IN (SELECT month FROM months) GROUP BY 1
"""

KPIS_ALL_GENRES_SELECTED_SQL = _kpi_sql(f"""
    SELECT * FROM ({_DETAIL}) d
    WHERE list_has_any({GENRES_SQL}, (SELECT list(genre) FROM ({GENRE_LIST_SQL}) gl))
""")

DETAIL_MONTHS_AND_GENRE_SQL = f"""
    SELECT month, movie_id, movie_name, screen_count, audience_count, sales_amount, main_nation, genre
    FROM ({_DETAIL}) d
    WHERE month IN ('2026-01', '2026-05', '2026-07')
      AND len(list_filter({GENRES_SQL}, lambda g: g IN ('코미디'))) > 0
"""

GENRE_SALES_MONTHS_SQL = f"""
    WITH g AS (SELECT unnest({GENRES_SQL}) AS genre, sales_amount FROM ({JOINED_SQL}) j
               WHERE month IN ('2026-02', '2026-03'))
    SELECT genre, CAST(sum(sales_amount) AS BIGINT) AS sales_amount FROM g GROUP BY genre
"""

AUDIENCE_BY_PRODUCTION_YEAR_SQL = f"""
    SELECT production_year, CAST(sum(audience_count) AS BIGINT) AS audience_count,
           CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
           CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count
    FROM ({JOINED_SQL}) j GROUP BY production_year
"""

SALES_BY_DISTRIBUTOR_SQL = f"""
    SELECT d.distributor, CAST(sum(j.sales_amount) AS BIGINT) AS sales_amount,
           CAST(sum(j.audience_count) AS BIGINT) AS audience_count,
           CAST(count(DISTINCT j.movie_id) AS BIGINT) AS movie_count
    FROM ({JOINED_SQL}) j JOIN movie_distribution d ON j.movie_id = d.movie_id
    GROUP BY d.distributor
"""

DISTRIBUTOR_MONTHLY_SHARE_SQL = f"""
    WITH j AS ({JOINED_SQL}),
    mt AS (SELECT month, sum(sales_amount) AS month_sales FROM j GROUP BY month),
    bd AS (SELECT j.month, d.distributor, sum(j.sales_amount) AS sales_amount
           FROM j JOIN movie_distribution d ON j.movie_id = d.movie_id GROUP BY j.month, d.distributor)
    SELECT bd.month, bd.distributor, CAST(bd.sales_amount AS BIGINT) AS sales_amount,
           CAST(mt.month_sales AS BIGINT) AS month_sales,
           CASE WHEN mt.month_sales <> 0
                THEN CAST(100.0 AS DOUBLE) * CAST(bd.sales_amount AS DOUBLE) / CAST(mt.month_sales AS DOUBLE)
           END AS share_pct
    FROM bd JOIN mt ON bd.month = mt.month
"""

GENRE_MONTHLY_AUDIENCE_SQL = f"""
    WITH g AS (SELECT month, unnest({GENRES_SQL}) AS genre, audience_count FROM ({JOINED_SQL}) j)
    SELECT month, genre, CAST(sum(audience_count) AS BIGINT) AS audience_count FROM g
    GROUP BY month, genre
"""

NATION_MONTHLY_SALES_SQL = f"""
    SELECT month, {NATION_GROUP_SQL} AS nation_group, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
    FROM ({JOINED_SQL}) j GROUP BY 1, 2
"""

RELEASE_COHORT_SALES_SQL = """
    WITH ranked AS (SELECT movie_id, sales_amount, dense_rank() OVER (PARTITION BY movie_id ORDER BY month) AS p
                    FROM movie_sales WHERE trim(month) <> ''),
    early AS (SELECT movie_id, sum(sales_amount) AS s FROM ranked WHERE p <= 3 GROUP BY movie_id)
    SELECT strftime(release_date, '%Y-%m') AS release_month, count(*) AS movie_count,
           CAST(coalesce(sum(s), 0) AS BIGINT) AS sales_amount
    FROM movie_master LEFT JOIN early USING (movie_id) WHERE release_date IS NOT NULL GROUP BY 1
"""

UNCATALOGUED_MOVIES_SQL = """
    WITH w AS (SELECT * FROM movie_sales WHERE month BETWEEN '2026-01' AND '2026-06')
    SELECT movie_id, max(movie_name) AS movie_name, movie_id IN (SELECT movie_id FROM movie_code) AS has_code,
           count(*) AS months, CAST(sum(audience_count) AS BIGINT) AS audience_count,
           CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
           100.0::DOUBLE * sum(sales_amount) / nullif((SELECT sum(sales_amount) FROM w), 0) AS sales_pct
    FROM w WHERE movie_id NOT IN (SELECT movie_id FROM movie_master) GROUP BY movie_id
"""

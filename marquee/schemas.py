"""Schemas, keys and declared rules of the input and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
SH = T.ShortType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("created_at", TS), ("created_by", S), ("updated_at", TS), ("updated_by", S))

# Raw inputs as the load jobs receive them.
FEED_RESPONSES = _struct(
    ("crawl_id", L), ("target_date", S), ("fetched_at", TS),
    ("http_status", I), ("error", S), ("body", S),
)
REGISTRY_ROWS = _struct(
    ("batch_id", L), ("row_no", I), ("movie_cd", S), ("movie_nm", S),
    ("open_dt", S), ("first_collected_dt", S), ("batch_at", TS),
)
CATALOG_ROWS = _struct(
    ("movie_name", S), ("movie_name_en", S), ("production_year", S), ("nations", S),
    ("movie_type", S), ("genres", S), ("production_status", S), ("director", S),
    ("production_company", S),
)
CHART_ROWS = _struct(
    ("month", S), ("rank", S), ("movie_name", S), ("release_date", S),
    ("sales_amount", S), ("sales_share", S), ("cumulative_sales_amount", S),
    ("audience_count", S), ("cumulative_audience_count", S), ("screen_count", S),
    ("screening_count", S), ("main_nation", S), ("nations", S), ("distributors", S),
)

# Stored tables as the reports and checks read them.
MOVIE_CODE = _struct(
    ("movie_id", S), ("movie_name", S), ("release_date", D),
    ("created_at", TS), ("updated_at", TS),
)
MOVIE_MASTER = _struct(
    ("movie_id", S), ("movie_name", S), ("movie_name_en", S), ("release_date", D),
    ("production_year", SH), ("movie_type", S), ("genre_production_status", S),
    ("main_nation", S), ("nations", S), *AUDIT,
)
MOVIE_DISTRIBUTION = _struct(("movie_id", S), ("movie_name", S), ("distributor", S), *AUDIT)
MOVIE_PRODUCTION = _struct(
    ("movie_id", S), ("movie_name", S), ("production_year", SH), ("production_status", S),
    ("director", S), ("production_company", S), *AUDIT,
)
MOVIE_SALES = _struct(
    ("movie_id", S), ("movie_name", S), ("month", S), ("sales_amount", L),
    ("sales_share", T.DecimalType(7, 4)), ("cumulative_sales_amount", L),
    ("audience_count", L), ("cumulative_audience_count", L), ("screen_count", I),
    ("screening_count", L), *AUDIT,
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_responses": FEED_RESPONSES,
    "registry_rows": REGISTRY_ROWS,
    "catalog_rows": CATALOG_ROWS,
    "chart_rows": CHART_ROWS,
    "movie_code": MOVIE_CODE,
    "movie_master": MOVIE_MASTER,
    "movie_distribution": MOVIE_DISTRIBUTION,
    "movie_production": MOVIE_PRODUCTION,
    "movie_sales": MOVIE_SALES,
}

STORED_TABLES = ("movie_code", "movie_master", "movie_distribution", "movie_production", "movie_sales")

# Primary keys of the stored tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "movie_code": ("movie_id",),
    "movie_master": ("movie_id",),
    "movie_distribution": ("movie_id", "distributor"),
    "movie_production": ("movie_id",),
    "movie_sales": ("movie_id", "month"),
}

# Child table -> parent table of each declared foreign key (sales has none).
FOREIGN_KEYS: dict[str, str] = {
    "movie_master": "movie_code",
    "movie_distribution": "movie_master",
    "movie_production": "movie_master",
}

# Declared NOT NULL columns.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "movie_code": ("movie_id", "movie_name", "created_at", "updated_at"),
    "movie_master": ("movie_id", "movie_name", "created_at", "updated_at"),
    "movie_distribution": ("movie_id", "movie_name", "distributor", "created_at", "updated_at"),
    "movie_production": ("movie_id", "movie_name", "created_at", "updated_at"),
    "movie_sales": (
        "movie_id", "movie_name", "month", "sales_amount", "sales_share",
        "cumulative_sales_amount", "audience_count", "cumulative_audience_count",
        "screen_count", "screening_count", "created_at", "updated_at",
    ),
}

# VARCHAR(n) limits, counted in characters.
LENGTH_LIMITS: dict[str, int] = {
    "movie_id": 20,
    "month": 7,
    "movie_type": 50,
    "genre_production_status": 100,
    "main_nation": 100,
    "production_status": 100,
    "movie_name_en": 300,
    "nations": 300,
    "director": 300,
    "distributor": 300,
    "production_company": 500,
    "created_by": 100,
    "updated_by": 100,
}

# Inclusive value ranges; NULL passes.
YEAR_RANGE = (1800, 2100)
SHARE_RANGE = (0, 100)

# Dashboard defaults: the analysis window and the display labels.
ANALYSIS_START = "2026-01"
ANALYSIS_END = "2026-06"
# Nation groups, in display order: Korea, USA, other.
NATION_KOREA = "한국"
NATION_USA = "미국"
NATION_OTHER = "기타"
NATION_ORDER = (NATION_KOREA, NATION_USA, NATION_OTHER)
# Labels for a blank title, nation and genre: "untitled", "unknown", "unclassified".
LABEL_UNTITLED = "제목 없음"
LABEL_UNKNOWN_NATION = "미상"
LABEL_UNCLASSIFIED = "미분류"

# The crawler's collection range (yyyyMMdd, inclusive).
COLLECT_START = "20260101"
COLLECT_END = "20260730"

"""CSV layouts of the registry, chart and catalog files, and the registry export.

Every layout is read with a declared all-text schema (columns by position;
the header row is skipped), so a header in Korean, a byte-order mark or a
changed column order never reaches the column names. Values are typed
afterwards by the conform jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Header of each layout as written in the files, with our column name.
REGISTRY_HEADER = (
    ("movieCd", "movie_cd"), ("movieNm", "movie_nm"), ("openDt", "open_dt"),
    ("firstCollectedDt", "first_collected_dt"),
)
# Monthly chart: month, rank, title, release date, sales, share, cumulative sales,
# audience, cumulative audience, screens, screenings, main nation, nations, distributors.
RAW_CHART_HEADER = (
    ("월", "month"), ("순위", "rank"), ("영화명", "movie_name"), ("개봉일", "release_date"),
    ("매출액", "sales_amount"), ("점유율", "sales_share"), ("누적매출액", "cumulative_sales_amount"),
    ("관객수", "audience_count"), ("누적관객수", "cumulative_audience_count"),
    ("스크린수", "screen_count"), ("상영횟수", "screening_count"), ("대표국적", "main_nation"),
    ("국적", "nations"), ("배급사", "distributors"),
)
# The final chart drops the main nation and calls the nation list "production countries".
FINAL_CHART_HEADER = tuple(
    ("제작국가", "nations") if ours == "nations" else (h, ours)
    for h, ours in RAW_CHART_HEADER if ours != "main_nation"
)
# Catalog: title, English title, production year, nations, type, genres, status,
# directors, production companies.
CATALOG_HEADER = (
    ("영화명", "movie_name"), ("영화명(영문)", "movie_name_en"), ("제작연도", "production_year"),
    ("제작국가", "nations"), ("유형", "movie_type"), ("장르", "genres"),
    ("제작상태", "production_status"), ("감독", "director"), ("제작사", "production_company"),
)

LAYOUTS = {
    "registry": REGISTRY_HEADER,
    "raw_chart": RAW_CHART_HEADER,
    "final_chart": FINAL_CHART_HEADER,
    "catalog": CATALOG_HEADER,
}

BOM = "\ufeff"  # byte-order mark written before the first header name


def layout_schema(layout: str) -> T.StructType:
    return T.StructType([T.StructField(ours, T.StringType(), True) for _, ours in LAYOUTS[layout]])


def read_csv_layout(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read CSV files of ``layout`` as text columns with our names.

    Quoted commas and doubled quotes are honoured; LF and CRLF both end a
    line. An empty field reads as NULL. A file whose header is not the layout's
    fails the read.
    """
    names = T.StructType([T.StructField(header, T.StringType(), True) for header, _ in LAYOUTS[layout]])
    return (spark.read.schema(names)
            .option("header", True)
            .option("enforceSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .csv(path)
            .toDF(*layout_schema(layout).fieldNames()))


def write_csv_layout(df: DataFrame, path: str, layout: str, single_file: bool = False) -> str:
    """Write ``df`` (our column names) as CSV with the layout's header.

    Each part file starts with a byte-order mark before the header and ends
    lines with CRLF; values are written untrimmed, empty strings stay empty
    and quotes are doubled. The rows keep the order of ``df``; a single file
    is opt-in because it funnels the write through one task. ``path`` must
    not exist yet: nothing already stored is ever removed.
    """
    header = LAYOUTS[layout]
    cols = [df[ours].alias((BOM + h) if i == 0 else h) for i, (h, ours) in enumerate(header)]
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("emptyValue", "")
     .option("lineSep", "\r\n")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))
    return path

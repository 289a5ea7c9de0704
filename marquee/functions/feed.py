"""Expressions that read a landed daily box-office feed response.

A successful body is a JSON object ``{"boxOfficeResult": {"dailyBoxOfficeList":
[...]}}``. Anything else -- an HTML error page, a body cut off mid-text, a
``faultInfo`` object (even beside a list), ``{}`` or a result that is not an
object -- is a data error. All parsing stays in the JVM: ``json_object_keys``
tells a JSON object apart from everything else, ``from_json`` reads the list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Day outcomes.
OK = "ok"
TIMEOUT = "timeout"
REQUEST_ERROR = "request_error"
HTTP_ERROR = "http_error"
DATA_ERROR = "data_error"

# Codes and names are read as variants, which tell a text from a number or an object.
ENTRY = T.StructType([
    *[T.StructField(name, T.VariantType()) for name in ("movieCd", "movieNm")],
    *[T.StructField(name, T.StringType()) for name in ("openDt", "rank", "salesAmt", "audiCnt")],
])
BODY = T.StructType([
    T.StructField("boxOfficeResult", T.StructType([
        T.StructField("dailyBoxOfficeList", T.ArrayType(ENTRY, True), True),
    ]), True),
])


def body_keys(body: Column | str = "body") -> Column:
    """Top-level keys of the body; NULL unless it is a JSON object.

    ``json_object_keys`` reads the first value only. That the body holds nothing
    else shows when it is put into an array, which must then have one element;
    the second array catches a body that closes the first one itself.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("[["), b, F.lit("]]"))) == 1
    return F.when(alone & closed, F.json_object_keys(b))


def parsed_body(body: Column | str = "body") -> Column:
    """The body read against the feed schema (a struct)."""
    return F.from_json(F.col(body) if isinstance(body, str) else body, BODY)


def day_status(http_status: Column, error: Column, keys: Column, parsed: Column) -> Column:
    """Outcome of one fetched day."""
    return (
        F.when(http_status.isNull() & F.lower(error).contains("timeout"), F.lit(TIMEOUT))
        .when(http_status.isNull(), F.lit(REQUEST_ERROR))
        .when(http_status != 200, F.lit(HTTP_ERROR))
        .when(
            keys.isNull()
            | F.array_contains(keys, "faultInfo")
            | parsed.getField("boxOfficeResult").isNull(),
            F.lit(DATA_ERROR),
        )
        .otherwise(F.lit(OK))
    )


def _entry(e: Column) -> Column:
    def is_named(value: Column) -> Column:
        return (F.schema_of_variant(value) == "STRING") & (F.length(value.cast("string")) > 0)

    return F.struct(
        e["movieCd"].cast("string").alias("movie_cd"),
        e["movieNm"].cast("string").alias("movie_nm"),
        e["openDt"].alias("open_dt"),
        e["rank"].alias("rank"),
        e["salesAmt"].alias("sales_amt"),
        e["audiCnt"].alias("audi_cnt"),
        F.coalesce(is_named(e["movieCd"]) & is_named(e["movieNm"]), F.lit(False)).alias("named"),
    )


def entry_list(parsed: Column) -> Column:
    """The day's entries; empty when the list is missing or JSON null.

    ``named`` marks entries whose code and name are both non-empty texts.
    """
    entries = parsed.getField("boxOfficeResult").getField("dailyBoxOfficeList")
    return F.transform(F.coalesce(entries, F.array().cast(T.ArrayType(ENTRY))), _entry)

"""Typed reading and checked writing of the movie tables.

Tables are Parquet folders (or single files) named after the table under a
root folder. Every read declares its schema, so a file with a drifted type
fails loudly instead of being reinterpreted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schemas.SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.SCHEMAS[name])


def audit_columns(now: dt.datetime | Column | None = None, user: str | None = None,
                  with_users: bool = True) -> dict[str, Column]:
    """Audit columns for new rows: both stamps ``now`` (default: the local clock)."""
    if now is None:
        ts = F.localtimestamp()
    elif isinstance(now, Column):
        ts = now
    else:
        ts = F.lit(now).cast("timestamp_ntz")
    cols = {"created_at": ts, "updated_at": ts}
    if with_users:
        cols["created_by"] = F.lit(user).cast("string")
        cols["updated_by"] = F.lit(user).cast("string")
    return cols


def to_stored(df: DataFrame, name: str, now: dt.datetime | Column | None = None,
              user: str | None = None) -> DataFrame:
    """Cast new rows to a stored table's schema and add audit columns.

    Measures the rows leave out default to 0, as the table declares.
    """
    schema = schemas.SCHEMAS[name]
    audit = audit_columns(now, user, with_users="created_by" in schema.fieldNames())
    zero_default = {"sales_amount", "sales_share", "cumulative_sales_amount", "audience_count",
                    "cumulative_audience_count", "screen_count", "screening_count"}
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
        elif f.name in audit:
            c = audit[f.name]
        elif name == "movie_sales" and f.name in zero_default:
            c = F.lit(0)
        else:
            c = F.lit(None)
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


class CheckFailed(RuntimeError):
    """Raised when new rows break a declared rule; nothing is written."""


def append_checked(new_rows: DataFrame, path: str, violations: DataFrame,
                   partition_by: str | None = None,
                   on_refuse: Callable[[DataFrame], None] | None = None) -> str:
    """Append ``new_rows`` to the table at ``path`` only if ``violations`` is empty.

    ``violations`` is computed by the caller (for example, the violations the
    new rows would add to the stored ones). Only a sample of at most 20
    violations reaches the Spark driver for the error message.
    Returns the table path.
    """
    sample = violations.limit(20).collect()
    if sample:
        if on_refuse is not None:
            on_refuse(violations)
        raise CheckFailed(f"append to {path} refused; first violations: {sample}")
    _write(new_rows, path, "append", partition_by)
    return path


def _write(df: DataFrame, path: str, mode: str, partition_by: str | None) -> None:
    """Write ``df``; with ``partition_by``, rows of a partition are gathered in few files first.

    An empty text cannot be told from NULL in a partition's name, so it fails the write.
    """
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    value = F.col(partition_by)
    named = F.when(value == "", F.raise_error(F.lit(f"{partition_by} is empty and names a partition"))).otherwise(value)
    df.withColumn(partition_by, named).hint("rebalance", partition_by).write.mode(mode).partitionBy(partition_by).parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new table version at a path that must not exist yet."""
    _write(df, path, "errorifexists", partition_by)
    return path

"""Copy the five movie tables out of a relational database into Parquet.

Tables kept in PostgreSQL (schema ``movie_info``) are read over JDBC with
their declared schemas. The sales table, the only large one, is read as one
query per month range so executors pull it in parallel; the other tables are
split on ``movie_id`` ranges when bounds are given. Needs the database's JDBC
driver on the Spark classpath (for PostgreSQL, ``org.postgresql:postgresql``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources.tables import table_path


def month_predicates(months: Sequence[str], column: str = "month") -> list[str]:
    """One WHERE clause per month, plus one for rows outside the list (NULL included)."""
    quoted = [m.replace("'", "''") for m in months]
    preds = [f"{column} = '{m}'" for m in quoted]
    listed = ", ".join(f"'{m}'" for m in quoted)
    preds.append(f"{column} IS NULL OR {column} NOT IN ({listed})" if quoted else "1 = 1")
    return preds


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    schema_name: str = "movie_info", months: Sequence[str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read one stored table over JDBC and cast it to its declared schema.

    With ``months`` (sales only) each month is its own partition, and a last
    partition holds every other row, so no row is lost or read twice.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    table = f"{schema_name}.{name}"
    if months:
        df = spark.read.jdbc(url, table, predicates=month_predicates(months), properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    target = schemas.SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def copy_tables_to_parquet(spark: SparkSession, url: str, properties: dict[str, str], out_root: str,
                           months: Sequence[str] = (), schema_name: str = "movie_info") -> list[str]:
    """Copy the five tables into ``out_root/<table>.parquet`` (sales partitioned by month)."""
    written = []
    for name in schemas.STORED_TABLES:
        df = read_jdbc_table(spark, url, name, properties, schema_name,
                             months if name == "movie_sales" else None)
        w = df.write.mode("errorifexists")
        if name == "movie_sales":
            w = w.partitionBy("month")
        path = table_path(out_root, name)
        w.parquet(path)
        written.append(path)
    return written

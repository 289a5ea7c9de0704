"""Table maintenance and lookup jobs: rule checks, join audit, cascades, movie profile.

Changing jobs never modify a table in place: they write new snapshots of the
tables they change (under the session's work folder unless told otherwise)
and leave ``movie_sales`` untouched. The ``*_SQL`` constants state in DuckDB
SQL what the jobs return.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import integrity as I
from marquee.session import run_dir
from marquee.sources.tables import CheckFailed, read_table, write_snapshot

log = logging.getLogger(__name__)


def _stored(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def validate_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the declared rules across the five stored tables."""
    return I.validate_tables(_stored(spark, root, *schemas.STORED_TABLES))


def load_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """The three child-against-master join counts."""
    t = _stored(spark, root, "movie_master", "movie_distribution", "movie_production", "movie_sales")
    return I.load_join_audit(t["movie_master"], t["movie_distribution"], t["movie_production"],
                             t["movie_sales"])


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], to: str | None) -> str:
    """Write new snapshots of several tables as concurrent Spark jobs."""
    base = to or run_dir(spark, "snapshot")
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for f in [pool.submit(write_snapshot, df, f"{base}/{name}.parquet") for name, df in tables.items()]:
            f.result()
    return base


def cascade_delete_movies(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """Delete master movies without a release date, with their distribution and
    production rows; sales stay. New snapshots of the three tables are written."""
    t = _stored(spark, root, "movie_master", "movie_distribution", "movie_production")
    ids = t["movie_master"].where(F.col("release_date").isNull()).select("movie_id")
    deleted, kept = I.cascade_delete(ids, t["movie_master"], t["movie_distribution"], t["movie_production"])
    _write_all(spark, kept, snapshot_to)
    return deleted


def cascade_rekey_movies(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """Give codes without a release date the id 'R' + old id, in code, master,
    distribution and production; sales keep the old ids.

    The re-keyed tables must keep unique keys; otherwise nothing is written
    and ``CheckFailed`` is raised.
    """
    t = _stored(spark, root, "movie_code", "movie_master", "movie_distribution", "movie_production")
    mapping = (t["movie_code"].where(F.col("release_date").isNull())
               .select(F.col("movie_id").alias("old_movie_id"),
                       F.concat(F.lit("R"), F.col("movie_id")).alias("new_movie_id")))
    changed, rekeyed = I.cascade_rekey(mapping, t)
    # A key repeated only after the change must carry one of the new ids.
    new_ids = mapping.select(F.col("new_movie_id").alias("movie_id"))
    clashes = [I.primary_key_violations(n, df).join(new_ids, "movie_id", "left_semi")
               for n, df in rekeyed.items()]
    created = clashes[0]
    for d in clashes[1:]:
        created = created.unionByName(d)
    sample = created.limit(20).collect()
    if sample:
        raise CheckFailed(f"re-keying would repeat keys: {sample}")
    _write_all(spark, rekeyed, snapshot_to)
    return changed


def delete_movie_codes(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """Delete codes without a release date unless master still references them."""
    t = _stored(spark, root, "movie_code", "movie_master")
    selected = t["movie_code"].where(F.col("release_date").isNull()).select("movie_id")
    outcome, codes = I.delete_codes(selected, t["movie_code"], t["movie_master"])
    _write_all(spark, {"movie_code": codes}, snapshot_to)
    return outcome


def movie_profile(spark: SparkSession, root: str) -> DataFrame:
    """Movie lookup: each master movie with production facts, distributors and lifetime totals.

    Children are reduced to one row per movie before joining, and all joins
    are on ``movie_id``, so master is shuffled once and the partitioning is
    reused by every join.
    """
    t = _stored(spark, root, "movie_master", "movie_production", "movie_distribution", "movie_sales")
    prod = (t["movie_production"].select("movie_id", "director", "production_company")
            .dropDuplicates(["movie_id"]))
    dist = (t["movie_distribution"].groupBy("movie_id")
            .agg(F.array_sort(F.collect_set("distributor")).alias("distributors")))
    sales = (t["movie_sales"].groupBy("movie_id")
             .agg(F.sum("audience_count").alias("total_audience"),
                  F.sum("sales_amount").alias("total_sales"),
                  F.count(F.lit(1)).alias("sales_months")))
    m = t["movie_master"].select("movie_id", "movie_name", "release_date", "production_year")
    j = m.join(prod, "movie_id", "left").join(dist, "movie_id", "left").join(sales, "movie_id", "left")
    return j.select(
        "movie_id", "movie_name", "release_date", "production_year", "director", "production_company",
        F.coalesce("distributors", F.array().cast("array<string>")).alias("distributors"),
        F.coalesce("total_audience", F.lit(0)).cast("bigint").alias("total_audience"),
        F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce("sales_months", F.lit(0)).cast("bigint").alias("sales_months"),
    )


# --------------------------------------------------------------------------- DuckDB statements


def _row_rules(table: str, cols: list[str]) -> str:
    other = {"movie_distribution": "distributor", "movie_sales": "month"}.get(table)
    other_sql = f"CAST({other} AS VARCHAR)" if other else "CAST(NULL AS VARCHAR)"
    checks = []
    if "production_year" in cols:
        checks.append("CASE WHEN production_year NOT BETWEEN 1800 AND 2100 THEN 'production_year' END")
    if "sales_share" in cols:
        checks.append("CASE WHEN sales_share < 0 OR sales_share > 100 THEN 'sales_share' END")
    for c in ("screen_count", "screening_count"):
        if c in cols:
            checks.append(f"CASE WHEN {c} < 0 THEN '{c}' END")
    for c in schemas.NOT_NULL[table]:
        checks.append(f"CASE WHEN {c} IS NULL THEN 'not_null' END")
    for c, n in schemas.LENGTH_LIMITS.items():
        if c in cols:
            checks.append(f"CASE WHEN length({c}) > {n} THEN 'length' END")
    arr = "list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)"
    return (f"SELECT '{table}' AS table_name, unnest({arr}) AS rule, movie_id, {other_sql} AS other_key "
            f"FROM {table}")


def _pk(table: str) -> str:
    keys = schemas.PRIMARY_KEYS[table]
    other = f"CAST({keys[1]} AS VARCHAR)" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS rule, movie_id, {other} AS other_key "
            f"FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1")


def _fk(child: str, parent: str) -> str:
    other = "CAST(distributor AS VARCHAR)" if child == "movie_distribution" else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{child}' AS table_name, 'foreign_key' AS rule, movie_id, {other} AS other_key "
            f"FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.movie_id = c.movie_id)")


VALIDATE_STORED_TABLES_SQL = "\nUNION ALL\n".join(
    [_pk(t) for t in schemas.STORED_TABLES]
    + [_row_rules(t, schemas.SCHEMAS[t].fieldNames()) for t in schemas.STORED_TABLES]
    + [_fk(c, p) for c, p in schemas.FOREIGN_KEYS.items()]
)

LOAD_JOIN_AUDIT_SQL = """
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM movie_distribution d
            RIGHT JOIN movie_master m ON d.movie_id = m.movie_id) AS dist_master_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM movie_master m
            LEFT JOIN movie_production p ON m.movie_id = p.movie_id) AS master_production_rows,
           (SELECT CAST(count(*) AS BIGINT) FROM movie_master m
            LEFT JOIN movie_sales s ON m.movie_id = s.movie_id) AS master_sales_rows
"""

CASCADE_DELETE_MOVIES_SQL = """
    WITH ids AS (SELECT DISTINCT movie_id FROM movie_master WHERE release_date IS NULL)
    SELECT 'movie_master' AS table_name, movie_id, CAST(NULL AS VARCHAR) AS distributor
    FROM movie_master WHERE movie_id IN (SELECT movie_id FROM ids)
    UNION ALL
    SELECT 'movie_distribution', movie_id, distributor
    FROM movie_distribution WHERE movie_id IN (SELECT movie_id FROM ids)
    UNION ALL
    SELECT 'movie_production', movie_id, CAST(NULL AS VARCHAR)
    FROM movie_production WHERE movie_id IN (SELECT movie_id FROM ids)
"""

CASCADE_REKEY_MOVIES_SQL = """
    WITH m AS (SELECT movie_id AS old_id, 'R' || movie_id AS new_id FROM movie_code WHERE release_date IS NULL)
    SELECT 'movie_code' AS table_name, t.movie_id AS old_movie_id, m.new_id AS movie_id,
           CAST(NULL AS VARCHAR) AS distributor
    FROM movie_code t JOIN m ON t.movie_id = m.old_id
    UNION ALL
    SELECT 'movie_master', t.movie_id, m.new_id, CAST(NULL AS VARCHAR)
    FROM movie_master t JOIN m ON t.movie_id = m.old_id
    UNION ALL
    SELECT 'movie_distribution', t.movie_id, m.new_id, t.distributor
    FROM movie_distribution t JOIN m ON t.movie_id = m.old_id
    UNION ALL
    SELECT 'movie_production', t.movie_id, m.new_id, CAST(NULL AS VARCHAR)
    FROM movie_production t JOIN m ON t.movie_id = m.old_id
"""

DELETE_MOVIE_CODES_SQL = """
    SELECT DISTINCT c.movie_id,
           CASE WHEN EXISTS (SELECT 1 FROM movie_master m WHERE m.movie_id = c.movie_id)
                THEN 'refused' ELSE 'deleted' END AS outcome
    FROM movie_code c WHERE c.release_date IS NULL
"""

MOVIE_PROFILE_SQL = """
    WITH p AS (SELECT DISTINCT ON (movie_id) movie_id, director, production_company FROM movie_production),
    d AS (SELECT movie_id, list_sort(list(DISTINCT distributor)) AS distributors
          FROM movie_distribution GROUP BY movie_id),
    s AS (SELECT movie_id, sum(audience_count) AS a, sum(sales_amount) AS t, count(*) AS n
          FROM movie_sales GROUP BY movie_id)
    SELECT m.movie_id, m.movie_name, m.release_date, m.production_year, p.director, p.production_company,
           coalesce(d.distributors, CAST([] AS VARCHAR[])) AS distributors,
           CAST(coalesce(s.a, 0) AS BIGINT) AS total_audience,
           CAST(coalesce(s.t, 0) AS BIGINT) AS total_sales,
           CAST(coalesce(s.n, 0) AS BIGINT) AS sales_months
    FROM movie_master m LEFT JOIN p ON m.movie_id = p.movie_id
         LEFT JOIN d ON m.movie_id = d.movie_id LEFT JOIN s ON m.movie_id = s.movie_id
"""

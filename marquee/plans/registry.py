"""Registry jobs: refused batches, the code-table upsert and its per-batch effects.

The ``*_SQL`` constants state in DuckDB SQL what the jobs return.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import registry as OR
from marquee.operators.feed import first_sightings, sighting_candidates
from marquee.session import run_dir
from marquee.sources.tables import read_table, table_path, write_snapshot

log = logging.getLogger(__name__)


def refused_registry_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches an upsert refuses because they list one code twice."""
    return OR.refused_batches(read_table(spark, root, "registry_rows"))


def upsert_movie_codes(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """Apply every registry batch to the stored code table.

    Batches that list a code twice are refused and recorded (batch id, time,
    rows and repeated codes) in ``refused_batches.parquet``; the new table is
    written as ``movie_code.parquet``, both in a new folder (``snapshot_to`` or
    one under the work folder). The result is returned from the snapshot, so
    readers see exactly what was stored.
    """
    codes, registry = read_table(spark, root, "movie_code"), read_table(spark, root, "registry_rows")
    base = snapshot_to or run_dir(spark, "movie-code-upsert")
    write_snapshot(OR.refused_batches(registry), f"{base}/refused_batches.parquet")
    result = OR.upsert_movie_codes(codes, registry)
    path = write_snapshot(result, f"{base}/movie_code.parquet")
    return spark.read.schema(result.schema).parquet(path)


def refresh_codes_from_feed(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """The code table brought up to date from the landed feed, with what happened to each code.

    The new table is written as ``movie_code.parquet`` in a new folder (``snapshot_to`` or one
    under the work folder); the numbers of inserted and updated codes are logged.
    """
    seen = first_sightings(sighting_candidates(read_table(spark, root, "feed_responses")))
    codes = OR.refresh_codes(read_table(spark, root, "movie_code"), seen)
    path = write_snapshot(codes, table_path(snapshot_to or run_dir(spark, "movie-code-refresh"), "movie_code"))
    stored = spark.read.schema(codes.schema).parquet(path)
    log.info("codes by change: %s", dict(stored.groupBy("change").count().collect()))
    return stored.select("movie_id", "movie_name", "release_date", "change")


def propagate_registry_changes(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """Apply the registry batches, then renew every stored copy of a title or release date.

    Returns one row per replaced value. New snapshots of the five tables and the refused
    batches go to a new folder (``snapshot_to`` or one under the work folder).
    """
    base = snapshot_to or run_dir(spark, "registry-changes")
    codes = upsert_movie_codes(spark, root, snapshot_to=base)
    changes = []
    for name, other_key in (("movie_master", F.lit(None).cast("string")), ("movie_distribution", F.col("distributor")),
                            ("movie_production", F.lit(None).cast("string")), ("movie_sales", F.col("month"))):
        renewed = OR.with_code_values(read_table(spark, root, name), codes)
        path = write_snapshot(renewed, table_path(base, name))
        changes.append(spark.read.schema(renewed.schema).parquet(path).select(
            F.lit(name).alias("table_name"), "movie_id", other_key.alias("other_key"), F.inline("replaced")))
    return reduce(DataFrame.unionByName, changes)


def registry_batch_effects(spark: SparkSession, root: str) -> DataFrame:
    """Codes inserted and updated by each applied batch."""
    return OR.registry_batch_effects(read_table(spark, root, "movie_code"),
                                     read_table(spark, root, "registry_rows"))


def registry_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rename and release-date history of codes that changed between registry batches."""
    return OR.registry_name_changes(read_table(spark, root, "registry_rows"))


# --------------------------------------------------------------------------- DuckDB statements

_ROWS = """
    SELECT batch_id, batch_at, movie_cd AS movie_id, trim(movie_nm, ' ') AS movie_name,
           CASE WHEN regexp_full_match(open_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(open_dt, '%Y-%m-%d') AS DATE) END AS release_date
    FROM registry_rows
"""

APPLIED_ROWS_SQL = f"""
    SELECT * FROM ({_ROWS}) r
    WHERE batch_id NOT IN (SELECT batch_id FROM registry_rows GROUP BY batch_id, movie_cd
                           HAVING count(*) > 1)
"""

REFUSED_REGISTRY_BATCHES_SQL = """
    WITH rep AS (SELECT batch_id, movie_cd FROM registry_rows GROUP BY batch_id, movie_cd
                 HAVING count(*) > 1),
    stats AS (SELECT batch_id, min(batch_at) AS batch_at, count(*) AS rows FROM registry_rows
              GROUP BY batch_id)
    SELECT s.batch_id, s.batch_at, CAST(s.rows AS BIGINT) AS rows,
           list_sort(list(r.movie_cd)) AS repeated_codes
    FROM stats s JOIN rep r ON s.batch_id = r.batch_id
    GROUP BY s.batch_id, s.batch_at, s.rows
"""

UPSERT_MOVIE_CODES_SQL = f"""
    WITH a AS ({APPLIED_ROWS_SQL}),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY batch_at DESC, batch_id DESC) AS rn,
                      min(batch_at) OVER (PARTITION BY movie_id) AS first_at
               FROM a),
    latest AS (SELECT * FROM ranked WHERE rn = 1)
    SELECT coalesce(l.movie_id, b.movie_id) AS movie_id,
           CASE WHEN l.movie_id IS NOT NULL THEN l.movie_name ELSE b.movie_name END AS movie_name,
           CASE WHEN l.movie_id IS NOT NULL THEN l.release_date ELSE b.release_date END AS release_date,
           CASE WHEN b.movie_id IS NOT NULL THEN b.created_at ELSE l.first_at END AS created_at,
           CASE WHEN l.movie_id IS NOT NULL THEN l.batch_at ELSE b.updated_at END AS updated_at
    FROM movie_code b FULL JOIN latest l ON b.movie_id = l.movie_id
"""

REGISTRY_BATCH_EFFECTS_SQL = f"""
    WITH a AS ({APPLIED_ROWS_SQL}),
    firsts AS (SELECT movie_id, arg_min(batch_id, (batch_at, batch_id)) AS batch_id FROM a
               WHERE movie_id NOT IN (SELECT movie_id FROM movie_code) GROUP BY movie_id),
    ins AS (SELECT batch_id, count(*) AS inserted FROM firsts GROUP BY batch_id),
    tot AS (SELECT batch_id, count(*) AS n FROM a GROUP BY batch_id)
    SELECT tot.batch_id, CAST(coalesce(ins.inserted, 0) AS BIGINT) AS inserted,
           CAST(tot.n - coalesce(ins.inserted, 0) AS BIGINT) AS updated
    FROM tot LEFT JOIN ins ON tot.batch_id = ins.batch_id
"""

REGISTRY_NAME_CHANGES_SQL = f"""
    WITH a AS ({APPLIED_ROWS_SQL}),
    v AS (SELECT movie_id FROM a GROUP BY movie_id
          HAVING count(DISTINCT {{'n': movie_name, 'd': release_date}}) > 1)
    SELECT movie_id, batch_id, batch_at, movie_name, release_date
    FROM a WHERE movie_id IN (SELECT movie_id FROM v)
"""

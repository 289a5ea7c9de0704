"""Load jobs: conform registry, catalog and chart inputs into the five movie tables.

Each ``load_*`` job returns the conformed new rows. ``checked_append``
checks what an append adds against the declared rules and appends only when
every check passes; ``build_movie_database`` (from tables) and
``build_movie_database_from_csv`` (from files) run the whole load in
dependency order into a warehouse folder. The ``*_SQL`` constants state in
DuckDB SQL what the jobs return.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import conform as C
from marquee.operators import integrity as I
from marquee.operators import registry as OR
from marquee.session import run_dir, work_dir
from marquee.sources.csv_files import read_csv_layout
from marquee.sources.tables import (
    CheckFailed,
    append_checked,
    empty_table,
    read_table,
    table_path,
    to_stored,
    write_snapshot,
)

log = logging.getLogger(__name__)

LOADER = "marquee"


def _once(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the checkpoint folder; the check and the caller read that copy."""
    work_dir(spark)
    return rows.checkpoint(eager=True)


def _stored_in(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` in ``folder``; without rows if nothing was stored there yet."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, name)


def append_if_clean(spark: SparkSession, root: str, name: str, new_rows: DataFrame, parents: tuple[str, ...] = (),
                    warehouse: str | None = None, report_to: str | None = None) -> bool:
    """Append ``new_rows`` with audit columns to table ``name`` of ``warehouse`` if no rule breaks.

    The rows are checked against the tables under ``root`` and what the warehouse
    already holds: keys, references, ranges, NOT NULL and lengths. The violations are
    written as a report (``report_to`` or a new folder under the work folder); if there
    is one, nothing is appended. ``warehouse`` is a new folder under the work folder
    unless given. Returns whether the rows were appended.
    """
    warehouse = warehouse or run_dir(spark, "warehouse")
    stamped = to_stored(new_rows, name, None, LOADER)
    stored = read_table(spark, root, name).unionByName(_stored_in(spark, warehouse, name))
    violations = I.append_violations(name, stored, stamped, {p: read_table(spark, root, p) for p in parents})
    report = write_snapshot(violations, report_to or run_dir(spark, f"{name}-append-check"))
    found = spark.read.parquet(report)
    if not found.isEmpty():
        log.warning("append to %s refused; violations are in %s", name, report)
        return False
    append_checked(stamped, table_path(warehouse, name), found, partition_by="month" if name == "movie_sales" else None)
    return True


def load_movie_master(spark: SparkSession, root: str, report_to: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """New master rows: catalog rows tied by title to exactly one movie code.

    Catalog titles that match no code, several codes or several catalog rows
    are written as a report (``report_to`` or a new folder under the work
    folder). The rows are appended to ``warehouse`` if every check passes.
    """
    catalog, codes = read_table(spark, root, "catalog_rows"), read_table(spark, root, "movie_code")
    write_snapshot(C.catalog_match_report(catalog, codes), report_to or run_dir(spark, "catalog-match-report"))
    rows = _once(spark, C.master_rows(C.matched_catalog(catalog, codes)))
    append_if_clean(spark, root, "movie_master", rows, ("movie_code",), warehouse=warehouse)
    return rows


def load_movie_production(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """New production rows for the same matched catalog rows, appended to ``warehouse``
    if every check passes."""
    matched = C.matched_catalog(read_table(spark, root, "catalog_rows"), read_table(spark, root, "movie_code"))
    rows = _once(spark, C.production_rows(matched))
    append_if_clean(spark, root, "movie_production", rows, ("movie_master",), warehouse=warehouse)
    return rows


def load_movie_distribution(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The movie-to-distributor bridge from chart rows tied to one master movie,
    appended to ``warehouse`` if every check passes."""
    rows = _once(spark, C.distribution_rows(read_table(spark, root, "chart_rows"),
                                            read_table(spark, root, "movie_master")))
    append_if_clean(spark, root, "movie_distribution", rows, ("movie_master",), warehouse=warehouse)
    return rows


def load_movie_sales(spark: SparkSession, root: str, quarantine_to: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """New sales rows from chart rows tied to one master movie.

    Rejected chart rows go, with their reason, to a quarantine table
    (``quarantine_to`` or a new folder under the work folder). The new rows are
    appended to ``warehouse``, partitioned by month, if every check passes.
    """
    chart, master = read_table(spark, root, "chart_rows"), read_table(spark, root, "movie_master")
    work_dir(spark)
    # Typed and matched once; the quarantine and the accepted rows both read this copy.
    cand = C.sales_candidates(chart, master).checkpoint(eager=True)
    accepted, rejected = C.sales_rows(chart, master, candidates=cand)
    write_snapshot(rejected, quarantine_to or run_dir(spark, "sales-quarantine"))
    append_if_clean(spark, root, "movie_sales", accepted, warehouse=warehouse)
    return accepted


def merge_chart_sales(spark: SparkSession, root: str, snapshot_to: str | None = None) -> DataFrame:
    """Sales after loading the chart rows over them: figures of the same movie and month are
    replaced, new ones added, so a repeated load changes nothing.

    A title of several movies is settled by release date. The new ``movie_sales`` and the
    ``quarantine`` of chart rows left out, with reasons, go to a new folder (``snapshot_to``
    or one under the work folder). The sales are partitioned by a copy of the month, because
    a stored month may be empty, which no partition name can say.
    """
    base = snapshot_to or run_dir(spark, "sales-merge")
    chart, master = read_table(spark, root, "chart_rows"), read_table(spark, root, "movie_master")
    candidates = _once(spark, C.sales_candidates(chart, master, C.chart_with_dated_match))
    accepted, rejected = C.sales_rows(chart, master, candidates=candidates)
    write_snapshot(rejected, table_path(base, "quarantine"))
    merged = C.merge_sales(read_table(spark, root, "movie_sales"), to_stored(accepted, "movie_sales", None, LOADER))
    path = write_snapshot(merged.withColumn("sales_month", F.nullif("month", F.lit(""))), table_path(base, "movie_sales"),
                          partition_by="sales_month")
    return spark.read.schema(merged.schema).parquet(path).select(
        "movie_id", "month", "movie_name", "sales_amount", "sales_share", "cumulative_sales_amount", "audience_count",
        "cumulative_audience_count", "screen_count", "screening_count", "outcome")


def conform_chart_rows(spark: SparkSession, root: str, staging_to: str | None = None) -> DataFrame:
    """Every distinct chart row typed, written as a staging table.

    It is partitioned by a copy of the month, because a month may be blank, which no
    partition name can say.
    """
    staged = C.conform_chart(read_table(spark, root, "chart_rows"))
    path = write_snapshot(staged.withColumn("chart_month", F.nullif("month", F.lit(""))),
                          staging_to or run_dir(spark, "chart-staging"), partition_by="chart_month")
    return spark.read.schema(staged.schema).parquet(path).select(*staged.columns)


def chart_unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Chart titles tied to no master movie or to several."""
    return C.chart_unmatched_titles(read_table(spark, root, "chart_rows"), read_table(spark, root, "movie_master"))


def ambiguous_titles(spark: SparkSession, root: str) -> DataFrame:
    """Code titles that collide once spaces are ignored."""
    return C.ambiguous_titles(read_table(spark, root, "movie_code"))


def movie_chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per movie tied to chart rows: its charting run and best rank."""
    return C.movie_chart_runs(read_table(spark, root, "chart_rows"), read_table(spark, root, "movie_master"))


def catalog_unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalog title keys that do not load, with the reason: no code, several codes,
    or several distinct catalog rows."""
    return C.catalog_match_report(read_table(spark, root, "catalog_rows"), read_table(spark, root, "movie_code"))


def chart_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct chart rows that do not become sales rows, each with its reason."""
    _, rejected = C.sales_rows(read_table(spark, root, "chart_rows"), read_table(spark, root, "movie_master"))
    return rejected


def sales_load_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """New chart-derived sales rows whose movie and month are already stored."""
    accepted, _ = C.sales_rows(read_table(spark, root, "chart_rows"), read_table(spark, root, "movie_master"))
    return C.sales_load_conflicts(accepted, read_table(spark, root, "movie_sales"))


# --------------------------------------------------------------------------- checked appends


def checked_append(spark: SparkSession, warehouse: str, name: str, new_rows: DataFrame,
                   now: dt.datetime | None = None, parents: tuple[str, ...] = (),
                   full_check: bool = False) -> DataFrame:
    """Append ``new_rows`` to table ``name`` in ``warehouse`` with audit columns,
    after checking keys, references, ranges, NOT NULL and lengths of the
    stored plus new rows. Raises ``CheckFailed`` and writes nothing when any
    rule breaks. Returns the stored table after the append.

    By default only what the append adds is checked (the stored rows passed
    when they were appended); ``full_check`` re-validates the whole table.
    The new rows are computed once and checkpointed to the session's
    checkpoint folder; the check and the append both read that copy.
    """
    work_dir(spark)
    stamped = to_stored(new_rows, name, now, LOADER).checkpoint(eager=True)
    stored = read_table(spark, warehouse, name)
    parent_tables = {p: read_table(spark, warehouse, p) for p in parents}
    if full_check:
        tables = {name: stored.unionByName(stamped), **parent_tables}
        violations = I.validate_tables(tables).where(F.col("table_name") == name)
    else:
        violations = I.append_violations(name, stored, stamped, parent_tables)
    append_checked(stamped, table_path(warehouse, name), violations,
                   partition_by="month" if name == "movie_sales" else None)
    return read_table(spark, warehouse, name)


def create_tables(spark: SparkSession, warehouse: str) -> None:
    """Create the five stored tables, empty, in ``warehouse`` (as concurrent jobs)."""
    def create(name: str) -> None:
        w = empty_table(spark, name).write.mode("errorifexists")
        if name == "movie_sales":
            w = w.partitionBy("month")
        w.parquet(table_path(warehouse, name))

    with ThreadPoolExecutor(max_workers=len(schemas.STORED_TABLES)) as pool:
        for f in [pool.submit(create, n) for n in schemas.STORED_TABLES]:
            f.result()


def build_movie_database(spark: SparkSession, inputs: str, warehouse: str,
                         now: dt.datetime | None = None) -> DataFrame:
    """Create the five tables in ``warehouse`` and fill them from the registry,
    catalog and chart tables under ``inputs``; see ``build_movie_database_from``."""
    return build_movie_database_from(
        spark, read_table(spark, inputs, "registry_rows"), read_table(spark, inputs, "catalog_rows"),
        read_table(spark, inputs, "chart_rows"), warehouse, now)


def build_movie_database_from_csv(spark: SparkSession, registry_csv: str, catalog_csv: str, chart_csv: str,
                                  warehouse: str, batch_id: int, batch_at: dt.datetime,
                                  chart_layout: str = "raw_chart",
                                  now: dt.datetime | None = None) -> DataFrame:
    """The same load from CSV files: a registry file (applied as one batch),
    a catalog file and monthly chart files in the raw or final chart layout."""
    reg = read_csv_layout(spark, registry_csv, "registry").select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(None).cast("int").alias("row_no"),
        "movie_cd", "movie_nm", "open_dt", "first_collected_dt",
        F.lit(batch_at).cast("timestamp_ntz").alias("batch_at"))
    catalog = read_csv_layout(spark, catalog_csv, "catalog")
    chart = read_csv_layout(spark, chart_csv, chart_layout)
    if "main_nation" not in chart.columns:
        chart = chart.withColumn("main_nation", F.lit(None).cast("string"))
    chart = chart.select(*schemas.CHART_ROWS.fieldNames())
    return build_movie_database_from(spark, reg, catalog, chart, warehouse, now)


def build_movie_database_from(spark: SparkSession, registry: DataFrame, catalog: DataFrame,
                              chart: DataFrame, warehouse: str,
                              now: dt.datetime | None = None) -> DataFrame:
    """Create the five tables in ``warehouse`` and fill them from registry rows,
    catalog rows and chart rows, in dependency order:

    1. movie codes, by applying every registry batch to an empty code table;
    2. master, from catalog rows tied to one code;
    3. production (same matches), distribution and sales (chart rows tied to
       one master, rejected sales rows quarantined), run concurrently.

    Each step appends only if the rules hold over stored plus new rows; a
    refused step is reported and the later steps still see the earlier tables.
    Returns ``(table_name, status, rows)`` read back from the warehouse.
    """
    work_dir(spark)
    create_tables(spark, warehouse)

    def step(name: str, rows_fn, parents: tuple[str, ...] = ()) -> str:
        try:
            checked_append(spark, warehouse, name, rows_fn(), now, parents)
            return "loaded"
        except CheckFailed as err:
            log.warning("%s not loaded: %s", name, err)
            return "refused"

    status = {"movie_code": step("movie_code", lambda: OR.code_table(
        OR.merge_batches(OR.initial_state(empty_table(spark, "movie_code")), OR.applied_rows(registry))))}
    codes = read_table(spark, warehouse, "movie_code")
    matched = C.matched_catalog(catalog, codes).checkpoint(eager=True)
    status["movie_master"] = step("movie_master", lambda: C.master_rows(matched), ("movie_code",))
    master = read_table(spark, warehouse, "movie_master")

    def sales_step() -> str:
        cand = C.sales_candidates(chart, master).checkpoint(eager=True)
        accepted, rejected = C.sales_rows(chart, master, candidates=cand)
        write_snapshot(rejected, f"{warehouse}/_quarantine/movie_sales")
        return step("movie_sales", lambda: accepted)

    # Production, distribution and sales depend only on master: run them as
    # concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {
            "movie_production": pool.submit(step, "movie_production", lambda: C.production_rows(matched),
                                            ("movie_master",)),
            "movie_distribution": pool.submit(step, "movie_distribution",
                                              lambda: C.distribution_rows(chart, master), ("movie_master",)),
            "movie_sales": pool.submit(sales_step),
        }
        status.update({name: f.result() for name, f in futures.items()})

    counts = [read_table(spark, warehouse, n).select(
        F.lit(n).alias("table_name"), F.lit(status[n]).alias("status"))
        for n in schemas.STORED_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name", "status").agg(F.count(F.lit(1)).alias("rows"))


def load_movie_database(spark: SparkSession, root: str) -> DataFrame:
    """Build a fresh movie database from the raw inputs under ``root``."""
    return build_movie_database(spark, root, run_dir(spark, "warehouse"))


# --------------------------------------------------------------------------- DuckDB statements

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"


def _num(c: str, t: str = "BIGINT") -> str:
    return _NUM.format(c=c, t=t)


_CATALOG_MATCH = """
    WITH cat AS (SELECT DISTINCT * FROM catalog_rows),
    ck AS (SELECT replace(movie_name, ' ', '') AS k, * FROM cat),
    cu AS (SELECT * FROM ck WHERE k IN (SELECT k FROM ck GROUP BY k HAVING count(*) = 1)),
    codes AS (SELECT replace(trim(movie_name, ' '), ' ', '') AS k, movie_id,
                     trim(movie_name, ' ') AS code_name, release_date FROM movie_code),
    cou AS (SELECT * FROM codes WHERE k IN (SELECT k FROM codes GROUP BY k HAVING count(*) = 1))
"""

LOAD_MOVIE_MASTER_SQL = _CATALOG_MATCH + f"""
    SELECT cou.movie_id, cou.code_name AS movie_name,
           nullif(trim(cu.movie_name_en, ' '), '') AS movie_name_en,
           cou.release_date,
           {_num('cu.production_year', 'SMALLINT')} AS production_year,
           CASE WHEN trim(cu.movie_type, ' ') <> '' THEN cu.movie_type END AS movie_type,
           cu.genres || ' / ' || cu.production_status AS genre_production_status,
           nullif(trim(split_part(cu.nations, ',', 1), ' '), '') AS main_nation,
           CASE WHEN trim(cu.nations, ' ') <> '' THEN cu.nations END AS nations
    FROM cu JOIN cou ON cu.k = cou.k
"""

LOAD_MOVIE_PRODUCTION_SQL = _CATALOG_MATCH + f"""
    SELECT cou.movie_id, cou.code_name AS movie_name,
           {_num('cu.production_year', 'SMALLINT')} AS production_year,
           CASE WHEN trim(cu.production_status, ' ') <> '' THEN cu.production_status END AS production_status,
           CASE WHEN trim(cu.director, ' ') <> '' THEN cu.director END AS director,
           CASE WHEN trim(cu.production_company, ' ') <> '' THEN cu.production_company END AS production_company
    FROM cu JOIN cou ON cu.k = cou.k
"""

_MASTER_MATCH = """
    mk AS (SELECT replace(trim(movie_name, ' '), ' ', '') AS k, movie_id,
                  trim(movie_name, ' ') AS master_name FROM movie_master),
    mc AS (SELECT k, count(*) AS n FROM mk GROUP BY k),
    mu AS (SELECT mk.* FROM mk JOIN mc ON mk.k = mc.k WHERE mc.n = 1)
"""

LOAD_MOVIE_DISTRIBUTION_SQL = f"""
    WITH {_MASTER_MATCH},
    d AS (SELECT mu.movie_id, mu.master_name, unnest(string_split(c.distributors, ',')) AS part
          FROM chart_rows c JOIN mu ON replace(c.movie_name, ' ', '') = mu.k)
    SELECT DISTINCT movie_id, master_name AS movie_name,
           regexp_replace(trim(part, ' '), ' {{2,}}', ' ', 'g') AS distributor
    FROM d WHERE trim(part, ' ') <> ''
"""

_SALES_TYPED = f"""
    WITH {_MASTER_MATCH},
    c AS (SELECT DISTINCT * FROM chart_rows),
    t AS (SELECT c.*, mu.movie_id, mu.master_name, coalesce(mc.n, 0) AS n, trim(c.month) AS m,
                 {_num('c.sales_amount')} AS sa, {_num('c.cumulative_sales_amount')} AS csa,
                 {_num('c.audience_count')} AS ac, {_num('c.cumulative_audience_count')} AS cac,
                 {_num('c.screen_count', 'INTEGER')} AS sc, {_num('c.screening_count')} AS sgc,
                 TRY_CAST(regexp_replace(c.sales_share, '%$', '') AS DECIMAL(7, 4)) AS sh
          FROM c LEFT JOIN mc ON replace(c.movie_name, ' ', '') = mc.k
                 LEFT JOIN mu ON replace(c.movie_name, ' ', '') = mu.k),
    kept AS (SELECT * FROM t WHERE n = 1
             AND sa IS NOT NULL AND csa IS NOT NULL AND ac IS NOT NULL AND cac IS NOT NULL
             AND sc IS NOT NULL AND sgc IS NOT NULL AND sh IS NOT NULL
             AND sh BETWEEN 0 AND 100 AND sc >= 0 AND sgc >= 0 AND m <> ''),
    u AS (SELECT * FROM kept WHERE (movie_id, m) IN (SELECT (movie_id, m) FROM kept GROUP BY movie_id, m
                                                      HAVING count(*) = 1))
"""

LOAD_MOVIE_SALES_SQL = _SALES_TYPED + """
    SELECT movie_id, master_name AS movie_name, m AS month, sa AS sales_amount, sh AS sales_share,
           csa AS cumulative_sales_amount, ac AS audience_count, cac AS cumulative_audience_count,
           sc AS screen_count, sgc AS screening_count
    FROM u
"""

SALES_LOAD_CONFLICTS_SQL = _SALES_TYPED + """,
    s AS (SELECT DISTINCT ON (movie_id, month) movie_id, month, sales_amount, audience_count FROM movie_sales)
    SELECT u.movie_id, u.m AS month, s.sales_amount AS stored_sales_amount, u.sa AS new_sales_amount,
           s.audience_count AS stored_audience_count, u.ac AS new_audience_count
    FROM u JOIN s ON u.movie_id = s.movie_id AND u.m = s.month
"""

CATALOG_UNMATCHED_TITLES_SQL = """
    WITH cat AS (SELECT replace(movie_name, ' ', '') AS title_key, count(*) AS catalog_rows
                 FROM (SELECT DISTINCT * FROM catalog_rows) c GROUP BY 1),
    codes AS (SELECT replace(trim(movie_name, ' '), ' ', '') AS k, count(*) AS n FROM movie_code GROUP BY 1),
    j AS (SELECT cat.title_key, CAST(coalesce(codes.n, 0) AS BIGINT) AS codes,
                 CAST(cat.catalog_rows AS BIGINT) AS catalog_rows
          FROM cat LEFT JOIN codes ON cat.title_key = codes.k)
    SELECT title_key,
           CASE WHEN codes = 0 THEN 'no_code' WHEN codes > 1 THEN 'several_codes'
                ELSE 'several_catalog_rows' END AS reason,
           codes, catalog_rows
    FROM j WHERE codes <> 1 OR catalog_rows > 1
"""

CHART_REJECTED_ROWS_SQL = _SALES_TYPED + """,
    r AS (SELECT *, CASE WHEN n = 0 THEN 'unmatched' WHEN n > 1 THEN 'ambiguous'
                         WHEN sa IS NULL OR csa IS NULL OR ac IS NULL OR cac IS NULL OR sc IS NULL
                              OR sgc IS NULL OR sh IS NULL THEN 'bad_number'
                         WHEN sh < 0 OR sh > 100 THEN 'share_out_of_range'
                         WHEN sc < 0 OR sgc < 0 THEN 'negative_count'
                         WHEN m = '' THEN 'blank_month' END AS reason
          FROM t)
    SELECT month, rank, movie_name, release_date, sales_amount, sales_share, cumulative_sales_amount,
           audience_count, cumulative_audience_count, screen_count, screening_count, main_nation,
           nations, distributors, reason
    FROM r WHERE reason IS NOT NULL
    UNION ALL
    SELECT month, rank, movie_name, release_date, sales_amount, sales_share, cumulative_sales_amount,
           audience_count, cumulative_audience_count, screen_count, screening_count, main_nation,
           nations, distributors, 'duplicate_key'
    FROM kept WHERE (movie_id, m) NOT IN (SELECT (movie_id, m) FROM u)
"""

CONFORM_CHART_ROWS_SQL = f"""
    SELECT trim(month) AS month, {_num('rank', 'INTEGER')} AS rank, movie_name,
           replace(movie_name, ' ', '') AS title_key,
           CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
           {_num('sales_amount')} AS sales_amount,
           TRY_CAST(regexp_replace(sales_share, '%$', '') AS DECIMAL(7, 4)) AS sales_share,
           {_num('cumulative_sales_amount')} AS cumulative_sales_amount,
           {_num('audience_count')} AS audience_count,
           {_num('cumulative_audience_count')} AS cumulative_audience_count,
           {_num('screen_count', 'INTEGER')} AS screen_count,
           {_num('screening_count')} AS screening_count,
           nations, distributors
    FROM (SELECT DISTINCT * FROM chart_rows) c
"""

CHART_UNMATCHED_TITLES_SQL = f"""
    WITH {_MASTER_MATCH},
    ck AS (SELECT replace(movie_name, ' ', '') AS title_key, count(*) AS chart_rows,
                  min(month) AS first_month, max(month) AS last_month
           FROM chart_rows GROUP BY 1)
    SELECT ck.title_key, CASE WHEN coalesce(mc.n, 0) = 0 THEN 'none' ELSE 'ambiguous' END AS reason,
           CAST(ck.chart_rows AS BIGINT) AS chart_rows, ck.first_month, ck.last_month
    FROM ck LEFT JOIN mc ON ck.title_key = mc.k
    WHERE coalesce(mc.n, 0) <> 1
    ORDER BY ck.title_key
"""

AMBIGUOUS_TITLES_SQL = """
    SELECT replace(trim(movie_name, ' '), ' ', '') AS title_key,
           CAST(count(DISTINCT movie_id) AS BIGINT) AS n_ids,
           list_sort(list(DISTINCT movie_id)) AS movie_ids
    FROM movie_code GROUP BY 1 HAVING count(DISTINCT movie_id) >= 2
    ORDER BY title_key
"""

MOVIE_CHART_RUNS_SQL = f"""
    WITH {_MASTER_MATCH},
    c AS (SELECT DISTINCT * FROM chart_rows),
    m AS (SELECT mu.movie_id, mu.master_name, nullif(trim(c.month), '') AS mo, {_num('c.rank', 'INTEGER')} AS r
          FROM c JOIN mu ON replace(c.movie_name, ' ', '') = mu.k)
    SELECT movie_id, any_value(master_name) AS movie_name, min(mo) AS first_month, max(mo) AS last_month,
           CAST(count(DISTINCT mo) AS BIGINT) AS months_charted, min(r) AS best_rank,
           CAST(count(*) AS BIGINT) AS chart_rows
    FROM m GROUP BY movie_id
"""

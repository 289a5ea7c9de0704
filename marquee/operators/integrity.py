"""Declared table rules as Spark jobs, and the changes that must respect them.

Parquet enforces no keys, references, checks, NOT NULL or lengths, so each
declared rule is a job that returns violation rows
``(table_name, rule, movie_id, other_key)``. ``other_key`` holds the second
key column of a composite key (distributor or month). Range, NOT NULL and
length rules run together in one scan per table; keys and references need
an aggregation or an anti-join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas

VIOLATION_COLUMNS = ("table_name", "rule", "movie_id", "other_key")


def _other_key(name: str) -> Column:
    keys = schemas.PRIMARY_KEYS[name]
    return F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")


def primary_key_violations(name: str, df: DataFrame) -> DataFrame:
    """One row per key value held by more than one row."""
    keys = list(schemas.PRIMARY_KEYS[name])
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                      F.col("movie_id"), _other_key(name).alias("other_key"))


def foreign_key_violations(name: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    """One row per child row whose movie_id has no parent row."""
    orphans = child.join(parent.select("movie_id").distinct(), "movie_id", "left_anti")
    return orphans.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                          F.col("movie_id"), _other_key(name).alias("other_key"))


def row_rule_violations(name: str, df: DataFrame) -> DataFrame:
    """Range, NOT NULL and length violations of one table, found in a single scan.

    A plain OR of the rule predicates filters the rows first, so the list of
    broken rules is built only for the few rows that break one.
    """
    cols = set(df.columns)
    rules: list[tuple[Column, str]] = []
    lo, hi = schemas.YEAR_RANGE
    if "production_year" in cols:
        rules.append((~F.col("production_year").between(lo, hi), "production_year"))
    if "sales_share" in cols:
        s_lo, s_hi = schemas.SHARE_RANGE
        rules.append(((F.col("sales_share") < s_lo) | (F.col("sales_share") > s_hi), "sales_share"))
    for c in ("screen_count", "screening_count"):
        if c in cols:
            rules.append((F.col(c) < 0, c))
    for c in schemas.NOT_NULL[name]:
        if c in cols:
            rules.append((F.col(c).isNull(), "not_null"))
    for c, limit in schemas.LENGTH_LIMITS.items():
        if c in cols:
            rules.append((F.length(c) > limit, "length"))
    any_broken = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for cond, _ in rules])
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for cond, rule in rules]))
    return (df.where(any_broken)
            .select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"),
                    F.col("movie_id"), _other_key(name).alias("other_key")))


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the declared rules across the given stored tables.

    Foreign keys are checked where both child and parent are given; sales
    has no foreign key. Valid tables give no rows.
    """
    parts = []
    for name, df in tables.items():
        parts.append(primary_key_violations(name, df))
        parts.append(row_rule_violations(name, df))
    for child, parent in schemas.FOREIGN_KEYS.items():
        if child in tables and parent in tables:
            parts.append(foreign_key_violations(child, tables[child], tables[parent]))
    return reduce(DataFrame.unionByName, parts).select(*VIOLATION_COLUMNS)


def append_violations(name: str, stored: DataFrame, new: DataFrame,
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations an append of ``new`` to ``stored`` would add.

    Stored rows already met the rules when they were appended, so only the
    new rows are checked: their range, NOT NULL and length rules, their
    references, and their keys -- repeated among themselves or already
    stored. Only key columns of the stored table are read, so the cost
    follows the size of the append, not of the table.
    """
    keys = list(schemas.PRIMARY_KEYS[name])
    within = primary_key_violations(name, new)
    # Stored keys stream through a semi-join against the (small) new keys;
    # only the clashing keys are deduplicated.
    clash = (stored.select(*keys)
             .join(new.select(*keys).distinct(), keys, "left_semi")
             .distinct()
             .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                     F.col("movie_id"), _other_key(name).alias("other_key")))
    parts = [within, clash, row_rule_violations(name, new)]
    parent = schemas.FOREIGN_KEYS.get(name)
    if parent and parents and parent in parents:
        parts.append(foreign_key_violations(name, new, parents[parent]))
    return reduce(DataFrame.unionByName, parts).select(*VIOLATION_COLUMNS).distinct()


def load_join_audit(master: DataFrame, distribution: DataFrame, production: DataFrame,
                    sales: DataFrame) -> DataFrame:
    """The three join counts run beside a load.

    * distribution right-joined to master: one row per distributor, or one for
      a master with none;
    * master left-joined to production;
    * master left-joined to sales, all months.

    Children are counted per movie before the join, so a movie with many
    rows adds one row to the join, and orphans add nothing.
    """
    def per_movie(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))

    j = (master.select("movie_id")
         .join(per_movie(distribution, "d"), "movie_id", "left")
         .join(per_movie(production, "p"), "movie_id", "left")
         .join(per_movie(sales, "s"), "movie_id", "left"))
    return j.agg(
        F.sum(F.coalesce("d", F.lit(1))).cast("bigint").alias("dist_master_rows"),
        F.sum(F.coalesce("p", F.lit(1))).cast("bigint").alias("master_production_rows"),
        F.sum(F.coalesce("s", F.lit(1))).cast("bigint").alias("master_sales_rows"),
    ).select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
               for c in ("dist_master_rows", "master_production_rows", "master_sales_rows")])


def cascade_delete(ids: DataFrame, master: DataFrame, distribution: DataFrame,
                   production: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete master movies ``ids`` (a ``movie_id`` column) and their child rows.

    Returns the deleted rows ``(table_name, movie_id, distributor)`` and the
    new master, distribution and production tables. Sales are never touched.
    """
    ids = ids.select("movie_id").distinct()
    gone_m = master.join(ids, "movie_id", "left_semi")
    gone_d = distribution.join(ids, "movie_id", "left_semi")
    gone_p = production.join(ids, "movie_id", "left_semi")
    deleted = (gone_m.select(F.lit("movie_master").alias("table_name"), "movie_id",
                             F.lit(None).cast("string").alias("distributor"))
               .unionByName(gone_d.select(F.lit("movie_distribution").alias("table_name"),
                                          "movie_id", "distributor"))
               .unionByName(gone_p.select(F.lit("movie_production").alias("table_name"), "movie_id",
                                          F.lit(None).cast("string").alias("distributor"))))
    kept = {
        "movie_master": master.join(ids, "movie_id", "left_anti"),
        "movie_distribution": distribution.join(ids, "movie_id", "left_anti"),
        "movie_production": production.join(ids, "movie_id", "left_anti"),
    }
    return deleted, kept


def cascade_rekey(mapping: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change movie ids by ``mapping`` (``old_movie_id``, ``new_movie_id``) in the code,
    master, distribution and production tables; sales keep their ids.

    Returns the changed rows ``(table_name, old_movie_id, movie_id, distributor)``
    and the re-keyed tables.
    """
    m = mapping.select(F.col("old_movie_id").alias("movie_id"), "new_movie_id")
    changed, rekeyed = [], {}
    for name in ("movie_code", "movie_master", "movie_distribution", "movie_production"):
        if name not in tables:
            continue
        df = tables[name]
        hit = df.join(m, "movie_id", "inner")
        dist = F.col("distributor") if name == "movie_distribution" else F.lit(None).cast("string")
        changed.append(hit.select(F.lit(name).alias("table_name"),
                                  F.col("movie_id").alias("old_movie_id"),
                                  F.col("new_movie_id").alias("movie_id"),
                                  dist.alias("distributor")))
        cols = df.columns
        rekeyed[name] = (df.join(m, "movie_id", "left")
                         .withColumn("movie_id", F.coalesce("new_movie_id", "movie_id"))
                         .select(*cols))
    return reduce(DataFrame.unionByName, changed), rekeyed


def delete_codes(selected: DataFrame, movie_code: DataFrame,
                 master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete codes ``selected`` (a ``movie_id`` column) unless master still references them.

    Returns ``(movie_id, outcome)`` with outcome 'deleted' or 'refused', and
    the new code table. Sales neither block nor change.
    """
    sel = selected.select("movie_id").distinct()
    # Only master rows of selected codes matter; narrow master before deduplicating.
    referenced = (master.select("movie_id").join(sel, "movie_id", "left_semi")
                  .distinct().withColumn("_ref", F.lit(True)))
    outcome = (sel.join(referenced, "movie_id", "left")
               .select("movie_id",
                       F.when(F.col("_ref"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome")))
    deleted = outcome.where(F.col("outcome") == "deleted").select("movie_id")
    return outcome, movie_code.join(deleted, "movie_id", "left_anti")

"""Registry batches applied to the movie code table as upserts.

Batches apply in ``batch_at`` order, then ``batch_id``. A batch naming one
code twice is refused whole. A known code takes the name and release date
of the last batch that lists it (even a NULL date), keeps ``created_at`` and
gets that batch's time as ``updated_at``; a new code is created at the time
of the first batch that lists it.

Because every field follows "last batch wins" and creation follows "first
batch wins", applying the batches one after another equals one aggregation
per code: ``max`` and ``min`` over ``(batch_at, batch_id)``. That needs no
ordering of the batches, combines on the map side (a code listed by every
batch costs one partial row per task), and gives the same table whatever
order batches arrive in -- which the streaming form relies on. Applying the
same batches again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import parse_date

# Internal columns of the code table state kept between stream batches.
IN_BASE = "_in_base"
VERSION = "_version"


def batch_rows(registry_rows: DataFrame) -> DataFrame:
    """Registry rows typed as code-table rows; the first-seen date is dropped."""
    return registry_rows.select(
        "batch_id", "batch_at", "row_no",
        F.col("movie_cd").alias("movie_id"),
        F.trim("movie_nm").alias("movie_name"),
        parse_date("open_dt").alias("release_date"),
    )


def refused_batches(registry_rows: DataFrame) -> DataFrame:
    """Batches that list a code on two or more rows, with the repeated codes."""
    repeated = (registry_rows.groupBy("batch_id", "movie_cd").count()
                .where(F.col("count") > 1)
                .groupBy("batch_id")
                .agg(F.array_sort(F.collect_list("movie_cd")).alias("repeated_codes")))
    stats = registry_rows.groupBy("batch_id").agg(
        F.min("batch_at").alias("batch_at"), F.count(F.lit(1)).alias("rows"))
    return (stats.join(repeated, "batch_id", "inner")
            .select("batch_id", "batch_at", "rows", "repeated_codes")
            .orderBy("batch_id"))


def applied_rows(registry_rows: DataFrame) -> DataFrame:
    """Typed rows of the batches that are not refused."""
    refused = (registry_rows.groupBy("batch_id", "movie_cd").count()
               .where(F.col("count") > 1).select("batch_id").distinct())
    return batch_rows(registry_rows.join(refused, "batch_id", "left_anti"))


def latest_per_code(rows: DataFrame) -> DataFrame:
    """Per code: the values of its last batch and the time of its first."""
    return rows.groupBy("movie_id").agg(
        F.max(F.struct(F.col("batch_at"), F.col("batch_id"), F.col("movie_name"),
                       F.col("release_date"))).alias("last"),
        F.min("batch_at").alias("first_at"),
    )


def initial_state(movie_code: DataFrame) -> DataFrame:
    """The stored code table as upsert state: every row is known, none versioned."""
    return movie_code.select(
        "movie_id", "movie_name", "release_date", "created_at", "updated_at",
        F.lit(True).alias(IN_BASE),
        F.lit(None).cast("struct<batch_at:timestamp_ntz,batch_id:bigint>").alias(VERSION),
    )


def merge_batches(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply applied batch rows to upsert state (see ``initial_state``).

    A row of ``rows`` wins over the state when its batch is later than the
    batch that last wrote the code, so late-arriving earlier batches never
    overwrite later ones. Codes of the stored table keep ``created_at``;
    other codes take the earliest batch time seen.
    """
    latest = latest_per_code(rows)
    j = state.join(latest, "movie_id", "full")
    last_ver = F.struct(F.col("last.batch_at").alias("batch_at"),
                        F.col("last.batch_id").alias("batch_id"))
    newer = F.col("last").isNotNull() & (F.col(VERSION).isNull() | (last_ver > F.col(VERSION)))
    in_base = F.coalesce(F.col(IN_BASE), F.lit(False))
    return j.select(
        "movie_id",
        F.when(newer, F.col("last.movie_name")).otherwise(F.col("movie_name")).alias("movie_name"),
        F.when(newer, F.col("last.release_date")).otherwise(F.col("release_date")).alias("release_date"),
        F.when(in_base, F.col("created_at"))
         .when(F.col("created_at").isNull(), F.col("first_at"))
         .when(F.col("first_at").isNull(), F.col("created_at"))
         .otherwise(F.least("created_at", "first_at")).alias("created_at"),
        F.when(newer, F.col("last.batch_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        in_base.alias(IN_BASE),
        F.when(newer, last_ver).otherwise(F.col(VERSION)).alias(VERSION),
    )


def code_table(state: DataFrame) -> DataFrame:
    """The movie code table of an upsert state."""
    return state.select("movie_id", "movie_name", "release_date", "created_at", "updated_at")


def upsert_movie_codes(movie_code: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """The code table after applying every acceptable registry batch."""
    return code_table(merge_batches(initial_state(movie_code), applied_rows(registry_rows)))


def refresh_codes(movie_code: DataFrame, sightings: DataFrame) -> DataFrame:
    """The code table after taking in first sightings of the feed as one batch.

    ``change`` is 'inserted', 'updated' (listed again, even if nothing differs) or 'kept'.
    """
    now = F.localtimestamp()
    batch = sightings.select(
        F.col("movie_cd").alias("movie_id"),
        F.struct(F.trim("movie_nm").alias("name"), parse_date("open_dt").alias("date")).alias("seen"))
    seen, known = F.col("seen").isNotNull(), F.col("created_at").isNotNull()
    return movie_code.join(batch, "movie_id", "full").select(
        "movie_id",
        F.when(seen, F.col("seen.name")).otherwise(F.col("movie_name")).alias("movie_name"),
        F.when(seen, F.col("seen.date")).otherwise(F.col("release_date")).alias("release_date"),
        F.coalesce("created_at", now).alias("created_at"),
        F.when(seen, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(~seen, "kept").when(known, "updated").otherwise("inserted").alias("change"))


def with_code_values(table: DataFrame, movie_code: DataFrame) -> DataFrame:
    """``table`` with its copies of title and release date taken from each movie's code.

    ``replaced`` lists the fields that differed, with old and new value as text. Rows without
    a code stay as they are.
    """
    valid = movie_code.select("movie_id", F.struct(F.trim("movie_name").alias("movie_name"), "release_date").alias("valid"))
    copied = [c for c in ("movie_name", "release_date") if c in table.columns]

    def difference(c: str) -> Column:
        old, new = F.col(c), F.col(f"valid.{c}")
        return F.when(F.col("valid").isNotNull() & ~old.eqNullSafe(new), F.struct(
            F.lit(c).alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))

    values = {c: F.when(F.col("valid").isNotNull(), F.col(f"valid.{c}")).otherwise(F.col(c)) for c in copied}
    values["updated_at"] = F.when(F.size("replaced") > 0, F.localtimestamp()).otherwise(F.col("updated_at"))
    rows = table.join(valid, "movie_id", "left").withColumn("replaced", F.array_compact(F.array(*map(difference, copied))))
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in table.columns], "replaced")


def registry_batch_effects(movie_code: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Per applied batch: codes it inserted and codes it updated.

    A code is inserted by the first applied batch that lists it, unless the
    stored table already held it; every other listing is an update.
    """
    rows = applied_rows(registry_rows).select("batch_id", "batch_at", "movie_id")
    new_codes = rows.join(movie_code.select("movie_id"), "movie_id", "left_anti")
    inserting = (new_codes.groupBy("movie_id")
                 .agg(F.min(F.struct("batch_at", "batch_id")).alias("first"))
                 .groupBy(F.col("first.batch_id").alias("batch_id"))
                 .agg(F.count(F.lit(1)).alias("inserted")))
    totals = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return (totals.join(inserting, "batch_id", "left")
            .select("batch_id",
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                    (F.col("rows") - F.coalesce("inserted", F.lit(0))).cast("bigint").alias("updated"))
            .orderBy("batch_id"))


def registry_name_changes(registry_rows: DataFrame) -> DataFrame:
    """Every applied batch row of codes whose trimmed name or release date differs
    between applied batches, in batch order: a code's rename history."""
    rows = applied_rows(registry_rows).select("movie_id", "batch_id", "batch_at", "movie_name", "release_date")
    changed = (rows.groupBy("movie_id")
               .agg(F.count_distinct(F.struct("movie_name", "release_date")).alias("variants"))
               .where(F.col("variants") > 1)
               .select("movie_id"))
    return (rows.join(changed, "movie_id", "left_semi")
            .orderBy("movie_id", "batch_at", "batch_id"))

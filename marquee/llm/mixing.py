"""Mix sources to target weights by weighted fair queueing.

Every source gets a share of the total budget by its weight. Its documents, in a
fixed random order, queue up with a virtual finish time: the words of the source up
to and including the document, divided by the source's target. In the order of these
times all sources progress at their own rates and reach their targets together, at
time 1. The mix is that order, cut where the total budget is used up. A source with a
target above its size queues up again, at most ``MAX_REPEATS`` times in all.

Running sums over a source or over the whole queue are taken in two steps, within
buckets of limited size and over the totals of the buckets, so that a source that
holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir

MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)
ROWS_PER_BUCKET = 20_000
_KEY_RANGE = 1 << 40


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Targets for rows (``source``, ``source_size``), one for each source.

    Sources in the order of their code points, null last, take the weights in turn.
    Targets add up to the total size. None exceeds ``MAX_REPEATS`` times its source's
    size; what is cut off goes to the others by weight. That means one common level
    ``target / weight`` for all sources but the capped ones, and the capped ones are
    those with the lowest caps for their weight.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    by_cap = every.orderBy("cap_level", "place")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    place = F.pmod(F.col("place") - 1, F.lit(len(weights)))
    ranked = (sizes.withColumn("place", F.row_number().over(by_name))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
              .withColumn("cap", F.lit(MAX_REPEATS) * F.col("source_size"))
              .withColumn("cap_level", F.col("cap") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
              .withColumn("rest_weight", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("level", F.col("rest") / F.col("rest_weight")))
    fits = F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "place", "level"))
    return ranked.withColumn("common", F.min(fits).over(every)["level"]).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("common") * F.col("weight")).alias("target"))


def _running_sum(rows: DataFrame, value: str, groups: list[str], bucket: str, order: list[str], out: str) -> DataFrame:
    """Add the sum of ``value`` up to each row, by ``bucket`` and then ``order``, within ``groups``.

    Groups must not hold nulls.
    """
    keys = [*groups, bucket]
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("bucket_sum"))
    earlier = Window.partitionBy(*(groups or [F.lit(0)])).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(out, F.sum(value).over(inside)).join(offsets, keys)
            .withColumn(out, F.col(out) + F.col("offset")).drop("offset"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``text``; the result has ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (both of its source) and ``copies``,
    0 to ``MAX_REPEATS``, with a row for every input row. Null texts and texts without
    words have size 0 and are never taken. A null source is a source of its own. The
    result depends only on the rows, not on their order or partitions.
    """
    work_dir(documents.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source_key")
    rows = documents.select(
        "doc_id", "source", key, count_words(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(_KEY_RANGE)).alias("draw")).checkpoint()
    buckets = 1 + rows.count() // ROWS_PER_BUCKET
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights).select(key, "source_size", "target")

    drawn = rows.withColumn("bucket", F.floor(F.col("draw") * F.lit(buckets) / F.lit(_KEY_RANGE)))
    queued = _running_sum(drawn, "size", ["source_key"], "bucket", ["draw", "doc_id", "size"], "upto")
    queued = queued.join(targets, "source_key").select(
        "doc_id", "source_key", "size", "source_size", "target", "draw", "upto").checkpoint()

    # Of repeated rows with one id, each has a place of its own in the queue, given by "upto".
    copies = queued.where("size > 0 and target > 0").select(
        "doc_id", "source_key", "size", "draw", "upto",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
                              lambda k: (k * F.col("source_size") + F.col("upto")) / F.col("target"))).alias("finish"))
    # Words are spread evenly over the time up to 1, so equal steps of time make equal buckets.
    copies = copies.withColumn("step", F.floor(F.least(F.col("finish"), F.lit(2.0)) * F.lit(buckets)))
    budget = rows.agg(F.sum("size").alias("budget"))
    # Copies in steps that begin with the budget used up are never taken. Most finish after time 2, in one step.
    earlier = Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    last = (copies.groupBy("step").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .join(F.broadcast(budget), F.col("before") < F.col("budget")).agg(F.max("step").alias("last")))
    copies = copies.join(F.broadcast(last), F.col("step") <= F.col("last")).drop("last")
    order = ["finish", "draw", "source_key", "doc_id", "size"]
    taken = (_running_sum(copies, "size", [], "step", order, "total")
             .join(F.broadcast(budget), F.col("total") <= F.col("budget"))
             .groupBy("source_key", "upto", "doc_id").agg(F.count(F.lit(1)).alias("copies")))
    return (queued.join(taken.withColumnRenamed("doc_id", "taken_id"),
                        (queued["source_key"] == taken["source_key"]) & (queued["upto"] == taken["upto"])
                        & queued["doc_id"].eqNullSafe(F.col("taken_id")) & (queued["size"] > 0), "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("copies", F.lit(0)).cast("int").alias("copies")))

"""Titles that do not match exactly: the closest master titles, and which title was valid when.

Close titles have most of their characters in common, in the same order. Each title gets
marks: its rarest characters in title order, with every choice of as many left out as close
titles may differ in. Two close titles share a mark, and marks are so long that few others do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from marquee.functions.text import title_key
from marquee.operators.conform import chart_unmatched_titles
from marquee.operators.registry import applied_rows

#: Two titles are close if this many times their distance is at most the length of the longer one.
CLOSENESS = 3
#: A mark is complete when its characters would meet by chance once in 2 to this power, or when it has so many.
MARK_BITS, MARK_CHARACTERS = 32, 7
#: Longer titles would have too many marks. They are compared with all titles of a similar length.
MARKED_LENGTH = 24
#: Comparing long titles takes long for few rows, so it is spread over this many tasks, and titles of one length over groups.
LONG_TITLE_TASKS, LONG_TITLE_GROUPS = 48, 16


@F.udf(ArrayType(StringType()), useArrow=True)
def _marks(characters: str, places: list[int], bits: list[float]) -> list[str]:
    """The marks of a title, given its characters from the rarest on, their places in the title and their bits."""
    places, bits = list(places), list(bits)
    marks, size = set(), len(characters)
    begun = [(0, size // CLOSENESS, 0.0, ())]
    while begun:
        at, spare, weight, taken = begun.pop()
        while at < size and weight < MARK_BITS and len(taken) < MARK_CHARACTERS:
            if spare:
                begun.append((at + 1, spare - 1, weight, taken))
            weight += bits[at]
            taken += ((places[at], characters[at]),)
            at += 1
        marks.add("".join([c for _, c in sorted(taken)]))
    return list(marks)


def _characters(keys: DataFrame) -> DataFrame:
    return keys.select("title_key", F.posexplode(F.split("title_key", "")).alias("place", "character"))


def _marked(keys: DataFrame, rarity: DataFrame) -> DataFrame:
    """``title_key``, ``mark`` (as a hash of 32 bits) of all titles that are not too long for marks.

    A title has dozens of marks, so they are kept short. Marks with one hash by chance are as
    rare as complete marks that meet by chance, and cost one more comparison of titles.

    The longer of two close titles, of length ``m``, has at most ``m / 3`` characters that the
    other lacks, and the other, of length ``n``, at most ``n / 3``. Taken from the rarest on, their
    common characters are therefore among the choices of both.
    """
    bits = F.coalesce("bits", F.lit(float(MARK_BITS)))
    rare = F.struct(-bits, "character", "place", bits.alias("bits"))
    ranked = (_characters(keys.where(F.length("title_key") <= MARKED_LENGTH)).join(F.broadcast(rarity), "character", "left")
              .groupBy("title_key").agg(F.array_sort(F.collect_list(rare)).alias("c")))
    marks = _marks(F.array_join("c.character", ""), F.col("c.place"), F.col("c.bits"))
    return ranked.select("title_key", F.explode(marks).alias("mark")).select("title_key", F.hash("mark").alias("mark"))


def _marked_candidates(keys: DataFrame, others: DataFrame) -> DataFrame:
    """``title_key``, ``other_key``: titles that share a mark, once for each that they share."""
    counts = _characters(others).groupBy("character").agg(F.count(F.lit(1)).alias("n"))
    rarity = counts.crossJoin(counts.agg(F.sum("n").alias("all"))).select("character", F.log2(F.col("all") / F.col("n")).alias("bits"))
    return _marked(keys, rarity).join(_marked(others, rarity).withColumnRenamed("title_key", "other_key"), "mark").select("title_key", "other_key")


def _pairs(key: Column) -> Column:
    """The different pairs of neighbouring characters as hashes, edges included."""
    edged = F.concat(F.lit("\u0001"), key, F.lit("\u0002"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(key) + 1), lambda i: F.hash(F.substring(edged, i, F.lit(2)))))


def _long_candidates(keys: DataFrame, others: DataFrame) -> DataFrame:
    """``title_key``, ``other_key``, ``similar``: titles of which the longer is too long for marks, and if they share enough pairs.

    An edit changes two pairs at most. So each of two close titles has all its pairs but
    ``2 * m / 3`` in common with the other, where the longer one has ``m`` characters.
    """
    length, least, spread = F.length("title_key"), MARKED_LENGTH - MARKED_LENGTH // CLOSENESS, ["other_length", "group"]
    lengths = F.sequence(length - F.floor(length / CLOSENESS).cast("int"), length + F.floor(length / (CLOSENESS - 1)).cast("int"))
    left = (keys.where(length > least).select("title_key", length.alias("length"), _pairs(F.col("title_key")).alias("pairs"))
            .withColumn("other_length", F.explode(lengths))
            .where(F.greatest("length", "other_length") > MARKED_LENGTH)
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(LONG_TITLE_GROUPS - 1)))))
    right = others.where(length > least).select(F.col("title_key").alias("other_key"), length.alias("other_length"), _pairs(F.col("title_key")).alias("other_pairs"),
                                                F.pmod(F.hash("title_key"), F.lit(LONG_TITLE_GROUPS)).alias("group"))
    changed = 2 * F.floor(F.greatest("length", "other_length") / CLOSENESS)
    shared = F.size(F.array_intersect("pairs", "other_pairs"))
    return (left.repartition(LONG_TITLE_TASKS, *spread).join(right.repartition(LONG_TITLE_TASKS, *spread), spread)
            .select("title_key", "other_key", (shared >= F.greatest(F.size("pairs"), F.size("other_pairs")) - changed).alias("similar")))


def close_titles(keys: DataFrame, others: DataFrame) -> DataFrame:
    """``title_key``, ``other_key``, ``distance`` for all close pairs of two tables that hold each title once.

    The distance is the number of characters to insert, delete or replace.
    """
    longer = F.greatest(F.length("title_key"), F.length("other_key"))

    def close(candidates: DataFrame, similar: Column) -> DataFrame:
        similar = (CLOSENESS * F.abs(F.length("title_key") - F.length("other_key")) <= longer) & similar
        distance = F.when(similar, F.levenshtein("title_key", "other_key"))
        return candidates.select("title_key", "other_key", distance.alias("distance")).where(CLOSENESS * F.col("distance") <= longer)

    return close(_marked_candidates(keys, others), F.lit(True)).distinct().unionByName(close(_long_candidates(keys, others), F.col("similar")))


def suggest_title_matches(chart_rows: DataFrame, movie_master: DataFrame) -> DataFrame:
    """For each chart title without a master movie, the movies with the closest title; ties are all listed."""
    wanted = chart_unmatched_titles(chart_rows, movie_master).where("reason = 'none'").select("title_key", "chart_rows")
    movies = movie_master.select("movie_id", F.trim("movie_name").alias("movie_name"), title_key("movie_name").alias("other_key")).where("other_key <> ''")
    close = close_titles(wanted.where("title_key <> ''"), movies.select(F.col("other_key").alias("title_key")).distinct())
    best = close.withColumn("least", F.min("distance").over(Window.partitionBy("title_key"))).where("distance = least")
    return (best.join(movies, "other_key").join(wanted, "title_key")
            .select("title_key", "movie_id", "movie_name", "distance", "chart_rows"))


def title_history(movie_code: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """``movie_id``, ``title``, ``valid_from``, ``valid_to``: one row per code and period with one title source.

    The stored title holds from the beginning (``valid_from`` is null), then that of each
    applied registry batch from its time on; the last one has no end. Of batches with the
    same time, the largest id counts.
    """
    batches = (applied_rows(registry_rows).groupBy("movie_id", F.col("batch_at").alias("valid_from"))
               .agg(F.max_by("movie_name", "batch_id").alias("title")))
    stored = movie_code.select("movie_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.trim("movie_name").alias("title"))
    following = F.lead("valid_from").over(Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("valid_from")))
    return stored.unionByName(batches).select("movie_id", "title", "valid_from", following.alias("valid_to"))


def sales_title_audit(movie_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Each sales row with the title valid at its last update, the title of today, and what that says of its own.

    ``current``: it is the title of today, spaces aside; ``stale``: it was right when
    written; ``unknown``: no title was known then; else ``wrong``.
    """
    s, h = movie_sales.select("movie_id", "month", "movie_name", "updated_at"), history.withColumnRenamed("movie_id", "code")
    then = h.select("code", F.col("title").alias("title_then"), "valid_from", "valid_to")
    valid = ((F.col("movie_id") == F.col("code")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("updated_at")))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("updated_at"))))
    now = history.where("valid_to is null").select("movie_id", F.col("title").alias("title_now"))
    own = title_key("movie_name")
    state = (F.when(own == title_key("title_now"), "current").when(own == title_key("title_then"), "stale")
             .when(F.col("title_then").isNull(), "unknown").otherwise("wrong"))
    return s.join(then, valid, "left").join(now, "movie_id", "left").select("movie_id", "month", "movie_name", "title_then", "title_now", state.alias("state"))

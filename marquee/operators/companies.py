"""Distributors and producers: one directory for all spellings, and who works with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import title_key

#: Company forms that are written or left out at will: (주), ㈜, 주식회사 (stock company), (유) and 유한책임회사 (limited).
COMPANY_FORMS = r"\(주\)|㈜|주식회사|\(유\)|유한책임회사"
MIN_MOVIES = 2


def company_key(spelling: Column) -> Column:
    """The name without spaces and company forms; if nothing else remains, only without spaces."""
    plain = title_key(spelling)
    short = F.regexp_replace(plain, COMPANY_FORMS, "")
    return F.when(short != "", short).otherwise(plain)


def company_movies(distribution: DataFrame, production: DataFrame) -> DataFrame:
    """``movie_id``, ``spelling``, ``company_key``, ``role`` for every company in the comma lists of both tables."""
    def listed(table: DataFrame, column: str, role: str) -> DataFrame:
        names = table.select("movie_id", F.explode(F.split(column, ",")).alias("spelling")).select("movie_id", F.trim("spelling").alias("spelling"))
        return names.where("spelling <> ''").select("movie_id", "spelling", company_key(F.col("spelling")).alias("company_key"), F.lit(role).alias("role"))

    return listed(distribution, "distributor", "distributed").union(listed(production, "production_company", "produced"))


def company_directory(distribution: DataFrame, production: DataFrame, sales: DataFrame) -> DataFrame:
    """Per company: its spellings, the movies it distributed and produced, and the sales of those it distributed.

    A movie counts in full for each of its distributors, so sales do not add up over companies.
    """
    roles = company_movies(distribution, production)
    movies = roles.groupBy("company_key", "role", "movie_id").agg(F.lit(1).alias("one"))
    per_movie = sales.groupBy("movie_id").agg(F.sum("sales_amount").alias("sales_amount"))
    totals = (movies.join(per_movie, "movie_id", "left").groupBy("company_key")
              .agg(F.count_if(F.col("role") == "distributed").alias("distributed"), F.count_if(F.col("role") == "produced").alias("produced"),
                   F.coalesce(F.sum(F.when(F.col("role") == "distributed", F.col("sales_amount"))), F.lit(0)).cast("bigint").alias("sales_amount")))
    spellings = roles.groupBy("company_key").agg(F.array_sort(F.collect_set("spelling")).alias("spellings"))
    return spellings.join(totals, "company_key").select("company_key", "spellings", "distributed", "produced", "sales_amount")


def common_sets(members: DataFrame, least: int) -> DataFrame:
    """``items``, ``freq``: each set of items that at least ``least`` groups have in common, in order.

    ``members`` has one row for each ``group`` and ``item``. Sets grow by one item at a
    time: two common sets of a group that differ only in their last item make the next
    one. So every step is a join and a count by set, and no task holds all groups or sets.
    """
    held = members.select("group", F.array("item").alias("items"))
    found = held.select("items").where("false")
    while True:
        # Most sets are in one group only, and their hashes are enough to drop them. The count at the end is exact.
        likely = held.groupBy(F.xxhash64("items").alias("hash")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("hash").checkpoint()
        if likely.isEmpty():
            return found.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least).checkpoint()
        start = F.slice("items", F.lit(1), F.size("items") - 1).alias("start")
        common = (held.join(likely, F.xxhash64("items") == F.col("hash"), "left_semi").groupBy("group", start)
                  .agg(F.array_sort(F.collect_set(F.element_at("items", -1))).alias("ends")).checkpoint())
        found = found.union(common.select(F.explode("ends").alias("end"), "start").select(F.concat("start", F.array("end"))))
        held = (common.select("group", "start", "ends", F.posexplode("ends").alias("at", "end"))
                .select("group", "start", "end", F.explode(F.slice("ends", F.col("at") + 2, F.size("ends"))).alias("next"))
                .select("group", F.concat("start", F.array("end", "next")).alias("items")))


def company_partnerships(distribution: DataFrame, production: DataFrame, min_movies: int = MIN_MOVIES) -> DataFrame:
    """Sets of companies and a further one that work on at least ``min_movies`` common movies.

    ``confidence`` is the share of the set's movies that also have the partner.
    """
    movies = company_movies(distribution, production).select(F.col("movie_id").alias("group"), F.col("company_key").alias("item"))
    sets = common_sets(movies, min_movies)
    larger = sets.where(F.size("items") > 1).select(F.col("freq").alias("movies"), "items", F.explode("items").alias("partner")).select(
        F.array_remove("items", F.col("partner")).alias("items"), "partner", "movies")
    return larger.join(sets, "items").select(F.array_join("items", ",").alias("companies"), "partner", "movies", (F.col("movies") / F.col("freq")).alias("confidence"))

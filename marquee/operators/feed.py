"""Daily feed jobs: classify fetched days, flatten lists, keep first sightings.

A landed response row is ``(crawl_id, target_date, fetched_at, http_status,
error, body)``. The same day may be fetched by many crawls, and a row may be
landed twice (both copies are identical). Bodies are the bulky column, so
every job parses them where they are read and shuffles only the small
derived columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import feed as FF
from marquee.functions.text import parse_date, whole_number

_DAY_KEY = ("crawl_id", "target_date")


def classified(responses: DataFrame) -> DataFrame:
    """Responses with ``status``, ``n_rows`` and the parsed entry list, one row per landed row."""
    keys = FF.body_keys("body")
    parsed = FF.parsed_body("body")
    with_parsed = responses.select(
        "crawl_id", "target_date", "fetched_at", "http_status", "error",
        keys.alias("_keys"), parsed.alias("_parsed"))
    status = FF.day_status(F.col("http_status"), F.col("error"), F.col("_keys"), F.col("_parsed"))
    entries = FF.entry_list(F.col("_parsed"))
    return with_parsed.select(
        "crawl_id", "target_date", "fetched_at",
        status.alias("status"),
        F.when(status == FF.OK, entries).alias("entries"),
    ).withColumn("n_rows", F.coalesce(F.size("entries"), F.lit(0)).cast("int"))


def crawl_day_status(responses: DataFrame) -> DataFrame:
    """One row per (crawl_id, target_date): outcome and list length.

    Copies landed twice are identical, so deduplicating the small projected
    rows is enough; the body never crosses the shuffle.
    """
    return (classified(responses)
            .select(*_DAY_KEY, "fetched_at", "status", "n_rows")
            .dropDuplicates(list(_DAY_KEY))
            .select(*_DAY_KEY, "status", "n_rows"))


def _exploded(responses: DataFrame) -> DataFrame:
    """One row per list element of every 'ok' day (copies of a landed row included).

    ``entries`` is NULL unless the day is 'ok', and the outer explode keeps
    the filter on the generated position above the explode: a filter on the
    status or an inferred non-empty-list filter would be pushed below the
    parsing projection and parse each body again.
    """
    c = classified(responses)
    e = c.select(*_DAY_KEY, "fetched_at", F.posexplode_outer("entries").alias("pos", "e"))
    return e.where(F.col("pos").isNotNull()).select(
        *_DAY_KEY, "fetched_at",
        (F.col("pos") + 1).cast("int").alias("position"), "e.*")


def feed_entries(responses: DataFrame) -> DataFrame:
    """One row per list element of every 'ok' day, before any filtering, in list order."""
    return (_exploded(responses)
            .select(*_DAY_KEY, "position", "movie_cd", "movie_nm", "open_dt", "rank", "fetched_at")
            .dropDuplicates([*_DAY_KEY, "position"]))


def kept_entries(entries: DataFrame) -> DataFrame:
    """Entries whose code and name are non-empty texts; whitespace-only values pass."""
    return entries.where("named")


def sighting_candidates(responses: DataFrame, start: str = schemas.COLLECT_START,
                        end: str = schemas.COLLECT_END) -> DataFrame:
    """Kept entries of 'ok' days in the collection range, ready for ``first_sightings``."""
    r = responses.where(F.col("target_date").between(start, end))
    return kept_entries(_exploded(r))


_SIGHTING = ("target_date", "position", "fetched_at", "crawl_id", "movie_nm", "open_dt")


def earliest_candidates(candidates: DataFrame) -> DataFrame:
    """The one candidate of each code that ``first_sightings`` would choose, with the columns it chooses by."""
    return candidates.groupBy("movie_cd").agg(F.min(F.struct(*_SIGHTING)).alias("b")).select("movie_cd", "b.*")


def first_sightings(candidates: DataFrame) -> DataFrame:
    """One row per movie code: the entry of the earliest day, then position,
    then fetch time, then crawl.

    The choice is a ``min`` over a struct ordered by those keys, which Spark
    combines on the map side, so a code seen on every day of every crawl
    costs one partial row per task rather than one sort of all its rows.
    Duplicated rows cannot change a minimum, so no deduplication is needed.
    """
    return earliest_candidates(candidates).select(
        "movie_cd", "movie_nm", F.coalesce("open_dt", F.lit("")).alias("open_dt"), F.col("target_date").alias("first_collected_dt"))


def collect_first_sightings(responses: DataFrame, start: str = schemas.COLLECT_START,
                            end: str = schemas.COLLECT_END) -> DataFrame:
    """The movie registry from landed responses, sorted by code."""
    return first_sightings(sighting_candidates(responses, start, end)).orderBy("movie_cd")


def crawl_run_summary(responses: DataFrame) -> DataFrame:
    """Per crawl run: days asked, successful requests, entries and distinct movies kept.

    Each day keeps the short list of its codes, so days and codes are counted in one aggregation.
    """
    codes = F.transform(F.filter("entries", lambda e: e["named"]), lambda e: e["movie_cd"])
    days = classified(responses).select(*_DAY_KEY, "status", "n_rows", codes.alias("codes")).dropDuplicates(list(_DAY_KEY))
    listed = days.select(*_DAY_KEY, "status", "n_rows", F.posexplode_outer("codes").alias("pos", "movie_cd"))
    first = F.coalesce("pos", F.lit(0)) == 0
    ok = first & (F.col("status") == FF.OK)
    return (listed.groupBy("crawl_id")
            .agg(F.count_if(first).alias("days_requested"),
                 F.count_if(ok).alias("requests_ok"),
                 F.coalesce(F.sum(F.when(ok, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("entries"),
                 F.count_distinct("movie_cd").alias("movies_collected"),
                 F.min("target_date").alias("first_day"),
                 F.max("target_date").alias("last_day"))
            .orderBy("crawl_id"))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               today: dt.date | None = None) -> DataFrame:
    """The days to fetch: like ``day_list``, but none after yesterday.

    ``today`` is the current date unless given.
    """
    yesterday = (today or dt.date.today()) - dt.timedelta(days=1)
    return day_list(spark, start, end).where(F.col("target_date") <= yesterday.strftime("%Y%m%d"))


def day_list(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One ``target_date`` (yyyyMMdd) per day from ``start`` to ``end``, inclusive.

    A start after the end, or a date that does not parse, is an error.
    """
    s = _as_date(start)
    e = _as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("d"))
            .select(F.date_format("d", "yyyyMMdd").alias("target_date")))


def _as_date(v: dt.date | str) -> dt.date:
    if isinstance(v, dt.date):
        return v
    text = str(v).strip()
    fmt = "%Y%m%d" if len(text) == 8 else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def feed_gap_days(spark: SparkSession, responses: DataFrame,
                  start: str = schemas.COLLECT_START, end: str = schemas.COLLECT_END) -> DataFrame:
    """Days of the range with no successful fetch: attempts and the latest outcome."""
    # Bodies of other days are not read.
    in_range = F.col("target_date").between(*(day.replace("-", "") for day in (start, end)))
    days = crawl_day_status_with_time(responses.where(in_range))
    per_day = days.groupBy("target_date").agg(
        F.count_if(F.col("status") == FF.OK).alias("ok_fetches"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "crawl_id", "status")).alias("last"),
    )
    spine = day_list(spark, start, end)
    return (spine.join(per_day, "target_date", "left")
            .where(F.coalesce("ok_fetches", F.lit(0)) == 0)
            .select("target_date",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last.status").alias("last_status"))
            .orderBy("target_date"))


def crawl_day_status_with_time(responses: DataFrame) -> DataFrame:
    """``crawl_day_status`` plus the fetch time of the day."""
    return (classified(responses)
            .select(*_DAY_KEY, "fetched_at", "status", "n_rows")
            .dropDuplicates(list(_DAY_KEY)))


def newest_entries(responses: DataFrame) -> DataFrame:
    """Per ``target_date``, the kept entries of its newest successful fetch (then the larger crawl).

    The choice is one aggregate over whole lists, so each body is parsed once and
    a day landed many times sends one list per task.
    """
    fetch = F.when(F.col("status") == FF.OK, F.struct("fetched_at", "crawl_id"))
    days = classified(responses).groupBy("target_date").agg(F.max_by("entries", fetch).alias("entries"))
    return kept_entries(days.select("target_date", F.posexplode("entries").alias("pos", "e"))
                        .select("target_date", "pos", "e.*"))


def daily_feed_sales(responses: DataFrame) -> DataFrame:
    """Per day and movie code, the feed's own figures from the newest successful fetch.

    One row per code (the smaller list position if a code is listed twice) with
    rank, title, sales and audience as whole numbers (NULL when not a number).
    """
    best = F.min(F.struct("pos", "movie_nm", "rank", "sales_amt", "audi_cnt")).alias("b")
    return (newest_entries(responses).groupBy("target_date", "movie_cd").agg(best)
            .select("target_date", "movie_cd",
                    F.col("b.movie_nm").alias("movie_nm"),
                    F.col("b.rank").try_cast("int").alias("rank"),
                    F.col("b.sales_amt").try_cast("bigint").alias("sales_amount"),
                    F.col("b.audi_cnt").try_cast("bigint").alias("audience_count"))
            .orderBy("target_date", "rank", "movie_cd"))


def weekly_box_office(responses: DataFrame) -> DataFrame:
    """Per week (named by its Monday) and movie code: audience, sales and rank by audience.

    Days count by their newest successful fetch. A code listed twice on a day adds both
    entries; a figure that is no whole number adds 0. Equal audiences share a rank.
    """
    def total(figure: str) -> Column:
        return F.sum(F.coalesce(whole_number(figure), F.lit(0))).cast("bigint")

    monday = F.trunc(parse_date("target_date", "yyyyMMdd"), "week")
    weeks = (newest_entries(responses).withColumn("week_start", monday).where("week_start is not null")
             .groupBy("week_start", "movie_cd")
             .agg(F.max("movie_nm").alias("movie_name"), total("audi_cnt").alias("audience_count"),
                  total("sales_amt").alias("sales_amount")))
    return weeks.withColumn("week_rank", F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("audience_count"))))


def daily_charts(responses: DataFrame) -> DataFrame:
    """Per day with a successful fetch: its newest one and the distinct movie codes of its chart."""
    codes = F.array_distinct(F.transform(F.filter("entries", lambda e: e["named"]), lambda e: e["movie_cd"]))
    chart = F.struct("fetched_at", "crawl_id", F.coalesce(codes, F.array().cast("array<string>")).alias("codes"))
    return (classified(responses).select("target_date", F.when(F.col("status") == FF.OK, chart).alias("chart"))
            .groupBy("target_date").agg(F.max("chart").alias("chart")).where("chart is not null").select("target_date", "chart.*"))


def chart_moves(charts: DataFrame) -> DataFrame:
    """Per day and movie that changed: ``entered`` (never charted before), ``returned`` or ``left``.

    ``charts`` has rows of ``daily_charts``; of several for a day, the newest fetch counts.
    Each chart is compared with that of the latest earlier day that has one.
    """
    newest = (charts.groupBy("target_date").agg(F.max(F.struct("fetched_at", "crawl_id", "codes")).alias("c"))
              .select(parse_date("target_date", "yyyyMMdd").alias("day"), F.col("c.codes").alias("codes"))
              .where(F.col("day").isNotNull() & (F.size("codes") > 0)))
    # One row for each calendar day, so one task can number them all.
    days = Window.orderBy("day")
    numbered = newest.select("day", "codes", F.row_number().over(days).alias("at"), F.lead("day").over(days).alias("next_day"))
    own = Window.partitionBy("movie_cd").orderBy("at")
    listed = numbered.select("day", "at", "next_day", F.explode("codes").alias("movie_cd")).withColumns(
        {"before": F.lag("at").over(own), "after": F.lead("at").over(own)})
    came = F.when(F.col("before").isNull(), "entered").when(F.col("before") < F.col("at") - 1, "returned")
    went = F.when(F.col("next_day").isNotNull() & (F.col("after").isNull() | (F.col("after") > F.col("at") + 1)), "left")
    moves = F.array(F.struct("day", came.alias("move")), F.struct(F.col("next_day").alias("day"), went.alias("move")))
    return listed.select("movie_cd", F.inline(moves)).where("move is not null").select("day", "movie_cd", "move")


def recrawl_ranges(responses: DataFrame, longest: int = 7) -> DataFrame:
    """Per crawl, its failed days as the fewest ranges of consecutive days, none longer than ``longest``.

    Days that the crawl fetched or did not ask for are in no range, and neither are texts
    that are no date.
    """
    failed = (crawl_day_status(responses).where(F.col("status") != FF.OK)
              .select("crawl_id", parse_date("target_date", "yyyyMMdd").alias("day")).where("day is not null").distinct())
    number = F.unix_date("day")
    # Consecutive days keep their distance from their rank, so that distance names the stretch.
    own = Window.partitionBy("crawl_id").orderBy("day")
    stretches = failed.select("crawl_id", "day", (number - F.row_number().over(own)).alias("stretch"))
    first = F.min("day").over(Window.partitionBy("crawl_id", "stretch"))
    parts = stretches.withColumn("part", F.floor(F.datediff("day", first) / longest))
    return (parts.groupBy("crawl_id", "stretch", "part")
            .agg(F.date_format(F.min("day"), "yyyyMMdd").alias("start_date"), F.date_format(F.max("day"), "yyyyMMdd").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .select("crawl_id", "start_date", "end_date", "days"))


def feed_sales_agreement(daily: DataFrame, movie_sales: DataFrame) -> DataFrame:
    """Per movie and month, the feed's daily figures summed beside the stored monthly ones.

    ``daily`` is ``daily_feed_sales``; months are the ``yyyy-MM`` of the feed
    days and must equal the stored month text. Only pairs present on both
    sides are listed. Stored rows are narrowed to the feed's keys first.
    """
    feed = (daily.groupBy(F.col("movie_cd").alias("movie_id"),
                          F.concat_ws("-", F.substring("target_date", 1, 4),
                                      F.substring("target_date", 5, 2)).alias("month"))
            .agg(F.count(F.lit(1)).alias("feed_days"),
                 F.sum("sales_amount").cast("bigint").alias("feed_sales_amount"),
                 F.sum("audience_count").cast("bigint").alias("feed_audience_count")))
    stored = (movie_sales.select("movie_id", "month",
                                 F.col("sales_amount").alias("stored_sales_amount"),
                                 F.col("audience_count").alias("stored_audience_count"))
              .join(feed.select("movie_id", "month"), ["movie_id", "month"], "left_semi")
              .dropDuplicates(["movie_id", "month"]))
    return (feed.join(stored, ["movie_id", "month"], "inner")
            .select("movie_id", "month", "feed_days", "feed_sales_amount", "stored_sales_amount",
                    "feed_audience_count", "stored_audience_count"))

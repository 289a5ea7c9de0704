"""Monthly sales that break their movie's own trend, by medians that single outliers cannot move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_MONTHS = 5
MIN_SPREAD = 1e-9
MAX_SCORE = 3.5
#: Makes the median distance of normally distributed values comparable with their standard deviation.
NORMAL_SHARE = 0.6745


def sales_trend_breaks(sales: DataFrame) -> DataFrame:
    """Sales rows far off the line through their movie's months, on a logarithmic scale.

    The slope is the median over all pairs of the movie's months, and so is the level. The
    score is the distance from the line in units of the usual distance. Movies with fewer
    than five months of positive sales, or all on one line, are left out.
    """
    month = F.split("month", "-")
    rows = sales.where(F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$") & (F.col("sales_amount") > 0)).select(
        "movie_id", (12 * F.get(month, F.lit(0)).cast("int") + F.get(month, F.lit(1)).cast("int")).alias("t"),
        F.ln("sales_amount").alias("y"), "month", "sales_amount")
    # A movie has one row for each calendar month at most, so all its rows fit one task.
    own = Window.partitionBy("movie_id")
    rows = (rows.withColumn("n", F.row_number().over(own.orderBy("t")))
            .withColumn("months", F.count(F.lit(1)).over(own)).where(F.col("months") >= MIN_MONTHS))
    earlier = rows.select("movie_id", F.col("n").alias("n0"), F.col("t").alias("t0"), F.col("y").alias("y0"))
    # The join leaves a movie's pairs together, so a window takes them movie by movie; grouping would sort the pairs of all movies.
    # Each row also meets itself: that pair has no slope and stands for the row from then on.
    slope = F.when(F.col("t0") < F.col("t"), (F.col("y") - F.col("y0")) / (F.col("t") - F.col("t0")))
    lines = rows.join(earlier, "movie_id").where("n0 <= n").withColumn("slope", F.median(slope).over(own)).where("n0 = n")
    lines = lines.withColumn("level", F.median(F.col("y") - F.col("slope") * F.col("t")).over(own))
    lines = lines.withColumn("line", F.col("level") + F.col("slope") * F.col("t"))
    lines = lines.withColumn("spread", F.median(F.abs(F.col("y") - F.col("line"))).over(own)).where(F.col("spread") >= MIN_SPREAD)
    return (lines.select("movie_id", "month", "sales_amount", F.exp("line").alias("expected_sales"),
                         (NORMAL_SHARE * (F.col("y") - F.col("line")) / F.col("spread")).alias("score"))
            .where(F.abs("score") > MAX_SCORE))

"""Next month's audience of the movies now showing, learnt from how movies ran so far."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.reports import END

#: What a forecast is made from: audience and screens of the month, the movie's usual audience, and its months so far.
FEATURES = ("audience", "screens", "usual", "age")


def forecast_next_month(sales: DataFrame, master: DataFrame, last_month: str = END) -> DataFrame:
    """(``movie_id``, ``audience_count``, ``audience_forecast``) for the master movies with sales in ``last_month``.

    A linear regression on a logarithmic scale learns from every pair of consecutive
    months of a movie, up to ``last_month``; later rows are never read. The forecast holds
    for movies that still show. Without any such pair, the audience is expected to stay.
    """
    month = F.split("month", "-")
    rows = sales.where((F.col("month") <= last_month) & F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")).select(
        "movie_id", "month", "audience_count", (12 * month[0].cast("int") + month[1].cast("int")).alias("t"),
        F.log1p(F.greatest("audience_count", F.lit(0))).alias("audience"), F.log1p(F.greatest("screen_count", F.lit(0))).alias("screens"))
    # A movie has one row for each calendar month at most, so all its rows fit one task.
    own = Window.partitionBy("movie_id").orderBy("t")
    rows = rows.select("*", F.avg("audience").over(own).alias("usual"), F.log(F.row_number().over(own)).alias("age"),
                       F.when(F.lead("t").over(own) == F.col("t") + 1, F.lead("audience").over(own)).alias("next"))
    known = rows.where("next is not null")
    expected = F.col("audience")
    if not known.isEmpty():
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
        model = LinearRegression(labelCol="next", regParam=1e-4).fit(vectors)
        expected = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return (rows.where(F.col("month") == last_month).join(master.select("movie_id").distinct(), "movie_id", "left_semi")
            .select("movie_id", "audience_count", F.greatest(F.expm1(expected), F.lit(0.0)).alias("audience_forecast")))

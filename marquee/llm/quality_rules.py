"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Every rule rejects a document when some share (symbols, capitals, repeats ...) is
too high. The cutoffs are chosen separately for each stratum, such as a language,
from documents with a quality label, in two ways:

- together: all cutoffs get stricter in step, each in proportion to the share that is
  doubtful for its rule, and the documents that any of them rejects are tested against
  the whole limit. This needs few labels.
- alone: each rule has its own cutoff, tested against its part of the limit. This needs
  many labels, but one rule that good documents often break does not hold up the others.

Both ways go from the mildest cutoff to the strictest, on a fixed scale:

- a cutoff stays certified while an exact binomial test shows, from the good
  documents it would reject, that its false rejection rate is below the limit;
- no cutoff stricter than the first that fails is certified, so trying many needs no
  correction; the error level is split over ways, rules and strata (Bonferroni);
- of the certified cutoffs, those that best part bad documents from good ones are used.

With probability ``1 - error`` all rules together therefore reject at most
``max_false_rejects`` of the good documents of every stratum. A stratum with too few
labels gets no cutoff and only the base rules reject its documents: with the default
limits that is below 102 good labels for one stratum, 148 for four and 254 for a hundred.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_FALSE_REJECTS = 0.03
ERROR = 0.05

#: Cutoffs lie on a scale of so many steps from 0 to 1.
STEPS = 200
#: Share of the error level that is spent on testing all rules together.
TOGETHER_ERROR = 0.9
#: Cutoffs of all rules together lie on a scale of so many steps up to the doubtful shares.
DOUBT_STEPS = 20
#: Of certified cutoffs, a stricter one must find so many more bad documents for each good one it loses.
BAD_PER_GOOD = 10
#: Cutoffs are sent to every task up to this many strata, else joined by stratum.
MAX_BROADCAST_STRATA = 10_000

#: Rule name: (count that may be too high, count that it is a share of).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "bangs": ("n_bangs", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}
#: Steps from which a share is doubtful: 2% symbols, 10% bangs or echoes, 30% of the others.
DOUBTFUL = {"symbols": 4, "capitals": 60, "bangs": 20, "echoes": 20, "repeats": 60, "dup_lines": 60}


def base_failed(stats: Column) -> Column:
    """Too short, or mostly repeated passages; ``stats`` is a struct of text statistics."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def _steps(stats: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    share = stats[part] / F.greatest(stats[whole], F.lit(1))
    return F.least(F.ceil(share * STEPS), F.lit(STEPS)).cast("int")


def _doubt(stats: Column) -> Column:
    """How far the worst share of a document goes, in proportion to what is doubtful for its rule."""
    return F.greatest(*[F.floor(_steps(stats, r) * DOUBT_STEPS / DOUBTFUL[r]) for r in RULES]).cast("int")


def _broken(stats: Column, cutoffs: dict[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(_steps(stats, r) >= c, F.lit(r)) for r, c in cutoffs.items()]), lambda r: r.isNotNull())


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), from the largest term downwards; 1 from the mean on."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return total


@F.pandas_udf(T.DoubleType())
def _binomial_tail(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return pd.Series([binomial_tail(*x) for x in zip(k, n, p)], dtype="float64")


def certified_cutoffs(labelled: DataFrame, max_false_rejects: float = MAX_FALSE_REJECTS,
                      error: float = ERROR) -> DataFrame:
    """One row for each stratum with labels: ``stratum`` and a cutoff for each rule.

    ``labelled`` has ``stratum`` (null is a stratum of its own), ``stats`` and
    ``good`` (boolean; rows with null are left out). Documents that fail the base
    rules are left out too, as no cutoff decides them. A rule rejects shares from its
    cutoff up; a null cutoff, or a stratum without a row, rejects nothing.
    """
    rows = labelled.where(F.col("good").isNotNull() & ~base_failed(F.col("stats")))
    tests = [F.struct(F.lit(r).alias("rule"), _steps(F.col("stats"), r).alias("level")) for r in RULES]
    tests.append(F.struct(F.lit("together").alias("rule"), _doubt(F.col("stats")).alias("level")))
    levels = rows.select("stratum", "good", F.explode(F.array(*tests)).alias("x")).groupBy("stratum", "x.rule", "x.level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    n_strata = max(1, levels.select("stratum").distinct().count())
    of_rule = Window.partitionBy("stratum", "rule")
    from_here = of_rule.orderBy(F.desc("level"))
    tried = (levels.withColumn("good_lost", F.sum("good").over(from_here))
             .withColumn("bad_found", F.sum("bad").over(from_here))
             .withColumn("all_good", F.sum("good").over(of_rule)))
    together = F.col("rule") == "together"
    chance = _binomial_tail("good_lost", "all_good", F.when(together, max_false_rejects).otherwise(max_false_rejects / len(RULES)))
    allowed = F.when(together, error * TOGETHER_ERROR).otherwise(error * (1 - TOGETHER_ERROR) / len(RULES)) / n_strata
    gain = F.col("bad_found") - BAD_PER_GOOD * F.col("good_lost")
    certified = tried.where((chance <= allowed) & (gain > 0))
    best = certified.groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "level"))["level"].alias("cutoff"))

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if n_strata <= MAX_BROADCAST_STRATA else table

    def cutoff(rule: str) -> Column:
        return F.max(F.when(F.col("rule") == rule, F.col("cutoff")))

    ways = best.groupBy(F.col("stratum").alias("of")).agg(
        F.struct(*[cutoff(r).alias(r) for r in RULES]).alias("alone"),
        F.struct(*[F.ceil(cutoff("together") * DOUBTFUL[r] / DOUBT_STEPS).cast("int").alias(r) for r in RULES]).alias("together"))

    def gain_of(way: str) -> Column:
        rejected = F.size(_broken(F.col("stats"), {r: F.col(way)[r] for r in RULES})) > 0
        return F.count_if(rejected & ~F.col("good")) - BAD_PER_GOOD * F.count_if(rejected & F.col("good"))

    chosen = rows.join(small(ways), F.col("stratum").eqNullSafe(F.col("of"))).groupBy("stratum").agg(
        F.when(gain_of("together") >= gain_of("alone"), F.first("together")).otherwise(F.first("alone")).alias("cutoffs"))
    return small(chosen.select("stratum", "cutoffs.*"))


def judge(documents: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken`` (names of broken rules) and ``kept`` to every row.

    ``documents`` has ``stratum`` and ``stats``; other columns pass through.
    """
    names = {r: f"cutoff_of_{r}" for r in RULES}
    cut = cutoffs.select(F.col("stratum").alias("cutoff_stratum"), *[F.col(r).alias(c) for r, c in names.items()])
    joined = documents.join(cut, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left")
    return (joined.withColumn("base_failed", base_failed(F.col("stats")))
            .withColumn("broken", _broken(F.col("stats"), {r: F.col(c) for r, c in names.items()}))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
            .drop("cutoff_stratum", *names.values()))

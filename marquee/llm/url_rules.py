"""Judge URLs by host and path rules with a sort-merge range join.

Hosts are written from the top-level domain down, so that a host and all its subdomains
start with the same key and a rule covers one interval of keys. URLs and rules are
dealt to tasks by key ranges and sorted together; a sweep over the sorted rows keeps the
stack of the intervals that are open at the current key, one inside the other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: URLs drawn for each task to choose where the key ranges start. They decide the load only, not the result.
SPLIT_SAMPLE = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: After every character that a key can hold.
_AFTER = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``www.example.com`` becomes ``com/example/www/``. No host holds a slash."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, stack = None, []
    for batch in batches:
        rules, verdicts = [], []
        for row in batch.itertuples():
            if row.part != part:
                part, stack = row.part, []
            while stack and not row.host_key.startswith(stack[-1][0]):
                stack.pop()
            if row.rule is not None:
                if not stack or stack[-1][0] != row.host_key:
                    stack.append((row.host_key, []))
                stack[-1][1].append((len(row.rule), row.verdict == "block", row.path, row.rule, row.verdict))
                continue
            best = max((r for _, own in stack for r in own if row.path.startswith(r[2])), default=(0, 0, 0, None, None))
            rules.append(best[3])
            verdicts.append(best[4])
        urls = batch[batch["rule"].isna()]
        if len(urls):
            yield urls.assign(rule=rules, verdict=verdicts)[["page_id", "host", "path", "rule", "verdict"]]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row for each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its
    host and all subdomains if the path starts with the rule's path. Of fitting rules,
    the longest as text wins, then ``block``. Without one, ``rule`` is null and ``default``
    holds. A url that is null or has no ``://`` has an empty host and path. Rules with a
    null are left out. A task holds the rules of one host and its parents.
    """
    spark = pages.sparkSession
    # Rows of one host are ordered by a hash, so that a host with very many pages can be split.
    urls = pages.select("page_id", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"))
    urls = urls.withColumn("host_key", host_key(F.col("host"))).withColumn(
        "key", F.concat("host_key", F.lit("\t"), F.hex(F.xxhash64("page_id", "path"))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = urls.select("key").orderBy(F.xxhash64("key")).limit(SPLIT_SAMPLE * parts).toPandas()["key"].sort_values().tolist()
    starts = drawn[SPLIT_SAMPLE::SPLIT_SAMPLE]

    def part_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(starts, k)).astype("int32")

    part = F.pandas_udf(part_of, "int")
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").distinct()
    known = known.withColumn("host_key", host_key(F.col("host")))
    # A rule goes to every task whose key range meets the rule's interval.
    known = known.select(
        F.explode(F.sequence(part(F.col("host_key")), part(F.concat("host_key", F.lit(_AFTER))))).alias("part"),
        F.lit(None).cast(urls.schema["page_id"].dataType).alias("page_id"), "host", "path", "host_key",
        F.col("host_key").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    rows = urls.select(part(F.col("key")).alias("part"), "page_id", "host", "path", "host_key", "key",
                       F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).unionByName(known)
    swept = rows.repartition(parts, "part").sortWithinPartitions("part", "key").mapInPandas(
        _sweep, f"page_id {urls.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))

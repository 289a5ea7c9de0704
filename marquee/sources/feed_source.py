"""Fetch the daily box-office feed, one request per day, and land the raw responses.

Days come from a date spine and are spread over tasks; each task fetches its
days through a transport and yields one raw response row per day:
``(crawl_id, target_date, fetched_at, http_status, error, body)``. Nothing
is parsed here -- classification is a separate, repeatable job over the
landed rows -- so a rerun task only refetches, and the landed table is the
one record of what the service said.

The feed can also be read as a Spark data source, by name and options:

    spark.dataSource.register(DailyFeed)
    spark.read.format("daily_feed").options(start="20260101", end="20260131", url="https://...", key="...").load()

The request rate is a budget for the whole crawl: with ``n`` tasks each
pauses ``n`` times the per-request pause, so the service sees the same rate
as a single serial crawler. The service key travels in the request URL, so
it is scrubbed from every stored error text.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from marquee import schemas

# The fetch function and transports run on executors; ship this module's code
# with the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Response:
    http_status: int | None
    body: str | None
    error: str | None


@dataclass(frozen=True)
class HttpTransport:
    """GET ``url`` with the service ``key`` and ``targetDt``; no retry."""

    url: str
    key: str
    timeout_s: float = 15.0

    def fetch(self, target_date: str) -> Response:
        query = urllib.parse.urlencode({"key": self.key, "targetDt": target_date})
        try:
            with urllib.request.urlopen(f"{self.url}?{query}", timeout=self.timeout_s) as r:
                return Response(r.status, r.read().decode("utf-8", "replace"), None)
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return Response(e.code, body, f"HTTP {e.code}")
        except TimeoutError:
            return Response(None, None, f"timeout after {self.timeout_s:g}s")
        except (urllib.error.URLError, OSError) as e:
            reason = getattr(e, "reason", e)
            if isinstance(reason, TimeoutError) or "timed out" in str(reason):
                return Response(None, None, f"timeout after {self.timeout_s:g}s")
            return Response(None, None, str(reason).replace(self.key, "***"))


@dataclass(frozen=True)
class FolderTransport:
    """Serves bodies saved earlier under ``<folder>/target_date=<yyyyMMdd>/`` (the layout
    of a text write partitioned by ``target_date``); a missing day is a 404.

    The folder must be readable from every executor (a shared mount).
    """

    folder: str

    def fetch(self, target_date: str) -> Response:
        day_dir = os.path.join(self.folder, f"target_date={target_date}")
        try:
            parts = sorted(f for f in os.listdir(day_dir) if f.startswith("part-"))
        except FileNotFoundError:
            return Response(404, None, "HTTP 404")
        except OSError as e:
            return Response(None, None, str(e))
        body = "".join(open(os.path.join(day_dir, f), encoding="utf-8").read() for f in parts)
        return Response(200, body.rstrip("\n"), None)


def _response_row(transport, crawl_id: int, day: str) -> tuple:
    """One raw response as a row, with the service key scrubbed from its error text."""
    r = transport.fetch(day)
    key = getattr(transport, "key", None)
    error = r.error.replace(key, "***") if r.error and key else r.error
    return crawl_id, day, dt.datetime.now(), r.http_status, error, r.body


@dataclass
class DayGroup(InputPartition):
    """Consecutive days that one task fetches."""

    days: tuple[str, ...]


class FeedReader(DataSourceReader):
    def __init__(self, transport, start: dt.date, end: dt.date, crawl_id: int, tasks: int, pause_s: float):
        self.transport, self.crawl_id, self.tasks, self.pause_s = transport, crawl_id, tasks, pause_s
        self.days = [f"{start + dt.timedelta(i):%Y%m%d}" for i in range((end - start).days + 1)]

    def partitions(self) -> list[DayGroup]:
        size = max(1, -(-len(self.days) // self.tasks))
        return [DayGroup(tuple(self.days[i:i + size])) for i in range(0, len(self.days), size)] or [DayGroup(())]

    def read(self, partition: DayGroup) -> Iterator[tuple]:
        for day in partition.days:
            yield _response_row(self.transport, self.crawl_id, day)
            time.sleep(self.pause_s * self.tasks)


class DailyFeed(DataSource):
    """The daily feed from ``start`` to ``end`` (``yyyyMMdd``, inclusive), one raw response for each day.

    Days after yesterday are not asked for. Options: ``url`` and ``key`` of the service, or
    ``folder`` with responses saved earlier (see ``FolderTransport``); ``crawl_id`` (0),
    ``tasks`` (8 groups of consecutive days, fetched side by side) and ``pause`` (0.2 s
    for each request of the whole crawl). Every read fetches anew, so land the result first.
    """

    @classmethod
    def name(cls) -> str:
        return "daily_feed"

    def schema(self) -> StructType:
        return schemas.FEED_RESPONSES

    def transport(self):
        if "folder" in self.options:
            return FolderTransport(self.options["folder"])
        return HttpTransport(self.options["url"], self.options["key"])

    def reader(self, schema: StructType) -> FeedReader:
        start, end = (dt.datetime.strptime(self.options[o], "%Y%m%d").date() for o in ("start", "end"))
        if start > end:
            raise ValueError(f"start {start} is after end {end}")
        return FeedReader(self.transport(), start, min(end, dt.date.today() - dt.timedelta(1)), int(self.options.get("crawl_id", 0)),
                          int(self.options.get("tasks", 8)), float(self.options.get("pause", 0.2)))


def fetch_daily_feed(spark: SparkSession, days: DataFrame, transport, crawl_id: int,
                     pause_s: float = 0.2, tasks: int | None = None) -> DataFrame:
    """Raw responses for every ``target_date`` of ``days``, fetched in ``tasks`` parallel tasks."""
    n = tasks or max(1, min(spark.sparkContext.defaultParallelism, 8))
    per_task_pause = pause_s * n
    cols = schemas.FEED_RESPONSES.fieldNames()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for day in pdf["target_date"]:
                rows.append(_response_row(transport, crawl_id, day))
                if per_task_pause:
                    time.sleep(per_task_pause)
            out = pd.DataFrame(rows, columns=cols)
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return days.select("target_date").repartition(n).mapInPandas(fetch, schemas.FEED_RESPONSES)


def land_daily_feed(spark: SparkSession, days: DataFrame, transport, crawl_id: int, landing: str,
                    pause_s: float = 0.2, tasks: int | None = None) -> DataFrame:
    """Fetch and append the raw responses of one crawl under ``landing``; returns what was landed."""
    fetched = fetch_daily_feed(spark, days, transport, crawl_id, pause_s, tasks)
    path = f"{landing.rstrip('/')}/crawl_id={crawl_id}"
    fetched.write.mode("errorifexists").parquet(path)
    landed = spark.read.schema(schemas.FEED_RESPONSES).parquet(path)
    return landed.select(*schemas.FEED_RESPONSES.fieldNames())

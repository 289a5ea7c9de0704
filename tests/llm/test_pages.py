"""Archives round trip and URL rules against plain Python."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F

from marquee.llm import url_rules, warc
from marquee.session import run_dir

PAGE = "page_id long, url string, html string, host string"


def test_archives_round_trip(spark):
    same = "x" * 120
    html = ["a\r\n\r\nWARC/1.1\r\nb" * 20, None, "\r\n\r\nWARC/1.\r\n\r\n", "\r\n\r\n", same, same, "short", "short", "é" * 70_000, ""]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y", h, "z") for i, h in enumerate(html)], PAGE)
    path = run_dir(spark, "archives")
    warc.write_archives(pages, path)
    records = warc.read_records(spark, path)
    assert records.count() == 3 * len(html)
    got = warc.assemble_captures(records).collect()
    assert len(got) == len(html)
    for r in got:
        i = int(r["response"]["record_id"].split(":")[-1][:-1])
        payload = (html[i] or "").encode()
        assert r["response"]["digest"] == hashlib.sha256(payload).hexdigest()
        assert r["response"]["payload_bytes"] == len(payload)
        assert r["response"]["record_type"] == ("revisit" if i == 5 else "response")
        assert r["response"]["refers_to"] == ("<urn:capture:response:4>" if i == 5 else None)
        assert r["request"]["record_id"] == f"<urn:capture:request:{i}>" and r["metadata"]["block"] == b"charset: utf-8\r\n"
        if i != 5:
            assert r["response"]["block"].partition(b"\r\n\r\n")[2] == payload


def test_captures_without_partners_and_repeated_records(spark):
    pages = spark.createDataFrame([(1, None, "a", None), (None, "u", "b", None)], PAGE)
    path = run_dir(spark, "archives")
    warc.write_archives(pages, path)
    records = warc.read_records(spark, path)
    alone = warc.assemble_captures(records.union(records).where("record_type = 'response'")).collect()
    assert [(r["request"], r["metadata"]) for r in alone] == [(None, None)]


def test_url_rules_match_every_rule_tried_in_turn(spark):
    hosts = ["example.com", "a.example.com", "notexample.com", "com", "b.a.example.com", "example.org", "com,x", "a,example.com", "example,a.com", ""]
    paths = ["", "/", "/de", "/de/", "/de/x?/en/", "/en/x#/de/"]
    urls = [f"HTTP://{h.upper()}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme", "://", "http://example.com/de/\nx"]
    rules = [("com", "/", "block"), ("example.com", "/de/", "allow"), ("a.example.com", "", "block"), ("example.com", "/de/", "block"), ("org", "/en/", "block")]
    pages = spark.createDataFrame([(i, u, None, "clash") for i, u in enumerate(urls * 3)], PAGE)
    got = url_rules.judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")).collect()
    assert sorted(r["page_id"] for r in got) == list(range(3 * len(urls)))
    for r in got:
        rest = (urls * 3)[r["page_id"]] or ""
        rest = rest.split("://", 1)[1] if "://" in rest else ""
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best[2], best[3])
    assert url_rules.judge_urls(pages.where("false"), pages.select("host", F.lit("").alias("path"), F.lit("block").alias("verdict"))).count() == 0

"""Whole corpus jobs ``job(spark, root) -> DataFrame`` over the tables under a folder.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``pages`` has
``page_id``, ``url`` and ``html``; ``labels`` has ``doc_id`` and ``quality``; ``benchmark``
has ``item_id`` and ``text``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (decontamination, language_id, license_scan, mixing, near_duplicates, personal_data,
                         quality_model, quality_rules, token_counts, url_rules, warc, whitening)
from marquee.llm.text_statistics import text_statistics
from marquee.session import run_dir, work_dir

#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A document counts as good from this score on.
GOOD_SCORE = 0.3
#: The tokenizer for token counts, in the folder that TOKENIZER_DIR names, and the longest context in tokens.
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0, by the checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC transactions and list what the archives hold for each page."""
    path = run_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, with_block=False))

    def page(record: str) -> Column:
        return F.regexp_extract(record, r":(-?[0-9]+)>$", 1).try_cast("long")

    return captures.select(
        page("response.record_id").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        page("response.refers_to").alias("refers_to"), F.col("response.url").alias("url"),
        F.col("request.record_id").alias("request_id"), F.col("metadata.record_id").alias("metadata_id"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every page by the rules for hosts and paths."""
    rules = spark.range(1).select(F.explode(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in zip(("host", "path", "verdict"), rule)]) for rule in PAGE_RULES])).alias("r"))
    return url_rules.judge_urls(_table(spark, root, "pages"), rules.select("r.*"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with family, probability and confirmation."""
    return license_scan.scan(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = _table(spark, root, "documents").withColumn("held_out", _fold(F.col("doc_id"), 4) == 2)
    fitted = language_id.fit(documents.where("not held_out").select(F.col("doc_id").alias("id"), "text", "lang"))
    found = documents.select("doc_id", "held_out", language_id.identify(F.col("text"), fitted).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _benchmark(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "benchmark").select("item_id", F.col("text").alias("question"), F.lit("").alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return decontamination.find_items(_table(spark, root, "documents"), _benchmark(spark, root))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85% common shingles of three words."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def _cutoffs(stats: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = stats.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    return quality_rules.certified_cutoffs(labelled)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules of its language."""
    work_dir(spark)
    stats = _table(spark, root, "documents").select(
        "doc_id", F.col("lang").alias("stratum"), text_statistics(F.col("text")).alias("stats")).checkpoint()
    judged = quality_rules.judge(stats, _cutoffs(stats, _table(spark, root, "labels")))
    return judged.select("doc_id", *[f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", "broken")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    work_dir(spark)
    stats = _table(spark, root, "documents").select(
        "doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), text_statistics(F.col("text")).alias("stats")).checkpoint()
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    forest = quality_model.fit(stats.where("not held_out").join(labels, "doc_id").withColumnRenamed("doc_id", "id"))
    scored = stats.select("doc_id", "held_out", quality_model.score(F.col("stats"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the pattern-based spans, and all spans."""
    found = _table(spark, root, "documents").select("doc_id", personal_data.find_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = token_counts.count_tokens(_table(spark, root, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four leading principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, root, "embeddings"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the quality rules of their language. Null and empty texts fail them."""
    work_dir(spark)
    stats = docs.select("doc_id", F.col("lang").alias("stratum"), text_statistics(F.col("text")).alias("stats")).checkpoint()
    cutoffs = _cutoffs(stats, _table(spark, root, "labels"))
    # The counts are made again instead of joined: that is cheaper than shuffling all texts.
    # The document is one struct meanwhile, so that its columns can have any name.
    rows = docs.select(F.struct("*").alias("document"), F.col("lang").alias("stratum"), text_statistics(F.col("text")).alias("stats"))
    return quality_rules.judge(rows, cutoffs).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: 80% common shingles of five words.

    A document is known by its id: rows that share one are kept or dropped together, and
    rows with a null id are kept.
    """
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark item, those with null texts among them.

    Texts are known by their digest, so ids may be null or repeated.
    """
    digest = F.md5(F.col("text").cast("binary")).alias("doc_id")
    found = decontamination.find_items(docs.select(digest, "text"), _benchmark(spark, root)).select("doc_id").distinct()
    return docs.select(digest, F.struct("*").alias("document")).join(found, "doc_id", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in all texts and bring their lengths up to date."""
    masked = docs.withColumn("text", personal_data.mask(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each is taken. An earlier column of that name is replaced.

    A document is known by its id, source and text, so ids may be null or repeated. Rows
    that agree in all three are each taken as often as the one of them taken most.
    """
    docs = docs.drop("copies")
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text")).alias("doc_id")
    copies = mixing.mix(docs.select(key, "source", "text")).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(key, F.struct("*").alias("document"))
    return rows.join(copies, "doc_id").select("document.*", "copies")

"""Find benchmark items in training documents with a BM25 index of the items.

The items are the indexed side and every passage of every document is a query. Scores
are scaled so that an item scores 1 against itself; all items above ``MIN_SCORE`` are
retrieved with block-max WAND. The items are numbered and cut into blocks; from the
highest score of each term in each block follows the best score that a passage can reach
there. Only blocks where it reaches the threshold are searched, from pivot to pivot.
Retrieved items are confirmed by the shingles that the document shares with the item's
question and answer.

The index is split into shards of limited size. They are built and sent to all tasks one
after the other; every document is held against every shard. So no process holds more
than one shard, however large the benchmark.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Texts, buffers, shingles
from marquee.session import run_dir, work_dir

#: Items are indexed in parts of about this many words, so that a part fits into a passage.
PART_WORDS = 48
#: Passages are twice this long and start at every multiple of it.
STRIDE = 64
MIN_SCORE = 0.6
SHINGLE = 5
MIN_OVERLAP = 0.5
K1, B = 1.2, 0.75
#: Largest number of postings in a shard; an item is never split over shards.
SHARD_POSTINGS = 1_000_000
#: Blocks of a shard; more give closer bounds but cost more for each word of a document.
BLOCKS = 32


class Index:
    """One shard: postings by term, and the word hashes of each item for the confirmation."""

    def __init__(self, postings: pd.DataFrame, items: pd.DataFrame):
        self.items = [(r.item_id, *(next(buffers([t])).word_hashes(any_case=True) for t in (r.question, r.answer)))
                      for r in items.itertuples()]
        place = {key: i for i, key in enumerate(items["item_key"])}
        parts = postings[["item_key", "part"]].drop_duplicates().sort_values(["item_key", "part"])
        self.item_of_part = [place[k] for k in parts["item_key"]]
        number = {key: i for i, key in enumerate(parts.itertuples(index=False, name=None))}
        postings = postings.assign(at=[number[k] for k in zip(postings["item_key"], postings["part"])],
                                   word=postings["term"].to_numpy(np.int64).view(np.uint64))
        self.block_size = max(1, -(-len(parts) // BLOCKS))
        self.terms, word = np.unique(postings["word"], return_inverse=True)
        #: Highest score of each term in each block.
        self.tops = np.zeros((BLOCKS, len(self.terms)), np.float32)
        np.maximum.at(self.tops, (postings["at"] // self.block_size, word), postings["score"])
        #: Of each term, the parts that hold it, in order, and their scores.
        ordered = postings.assign(word=word).sort_values(["word", "at"])
        self.lists = [(g["at"].tolist(), g["score"].tolist()) for _, g in ordered.groupby("word")]

    def search(self, terms: np.ndarray, block: int, least: float) -> dict[int, float]:
        """Parts of a block that score at least ``least`` for a set of terms, by WAND."""
        found: dict[int, float] = {}
        start, end = block * self.block_size, (block + 1) * self.block_size
        cursors = []
        for term, top in zip(terms.tolist(), self.tops[block, terms].tolist()):
            if top > 0:
                parts, scores = self.lists[term]
                at = bisect_left(parts, start)
                cursors.append([parts[at], at, top, parts, scores])
        while True:
            cursors.sort(key=itemgetter(0))
            bound, pivot = 0.0, -1
            while bound < least:
                pivot += 1
                if pivot == len(cursors):
                    return found
                bound += cursors[pivot][2]
            part = cursors[pivot][0]
            if cursors[0][0] == part:
                score = sum(c[4][c[1]] for c in cursors if c[0] == part)
                if score >= least:
                    found[part] = score
                part += 1
            for c in cursors:
                if c[0] < part:
                    c[1] = bisect_left(c[3], part, c[1])
                    c[0] = c[3][c[1]] if c[1] < len(c[3]) else end
            cursors = [c for c in cursors if c[0] < end]

    def matches(self, t: Texts) -> Iterator[tuple[int, dict]]:
        """(text, match) for every confirmed item of each text, once per text and item."""
        words = t.word_hashes(any_case=True)
        if not len(self.terms) or not len(words):
            return
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == words)
        if not len(known):
            return
        term, text = term[known], t.word_text[known]
        place = known - t.first_word[text]
        # Place of the same term's last occurrence in the text: a passage counts each term once.
        order = np.argsort(text * len(self.terms) + term, kind="stable")
        earlier = np.full(len(known), -1)
        same = (text[order][1:] == text[order][:-1]) & (term[order][1:] == term[order][:-1])
        earlier[order[1:][same]] = place[order[:-1][same]]
        block = place // STRIDE
        base = np.append(0, np.cumsum(t.n_words // STRIDE + 2))[:-1][text]
        # Passage p of a text covers its blocks of words p - 1 and p. Bounds are summed for each block of items.
        bounds = np.zeros((BLOCKS, int((t.n_words // STRIDE + 2).sum())), np.float32)
        tops, runs = np.take(self.tops, term, axis=1), np.flatnonzero(np.diff(base + block, prepend=-1))
        for later, passage in ((0, base + block + 1), (1, base + block)):
            new = earlier < (block - later) * STRIDE
            bounds[:, passage[runs]] += np.add.reduceat(tops * new, runs, axis=1)
        owner = np.repeat(np.arange(t.n), t.n_words // STRIDE + 2)
        starts = np.searchsorted(owner, np.arange(t.n))
        best: dict[tuple[int, int], float] = {}
        for items, passage in np.argwhere(bounds >= MIN_SCORE - 1e-4):
            i = int(owner[passage])
            at = t.first_word[i] + (passage - starts[i] - 1) * STRIDE
            a, b = np.searchsorted(known, (max(at, t.first_word[i]), min(at + 2 * STRIDE, t.first_word[i + 1])))
            for part, score in self.search(np.unique(term[a:b]), items, MIN_SCORE).items():
                key = i, self.item_of_part[part]
                best[key] = max(score, best.get(key, 0.0))
        for (i, item), score in best.items():
            item_id, question, answer = self.items[item]
            own = words[t.first_word[i]:t.first_word[i + 1]]
            shares = [_overlap(own, part) for part in (question, answer)]
            if all(s is None or s >= MIN_OVERLAP for s in shares):
                yield i, {"item_id": item_id, "score": score, "question_overlap": shares[0], "answer_overlap": shares[1]}


def _overlap(document: np.ndarray, part: np.ndarray) -> float | None:
    """Share of the part's shingles that the document has; None for a part without words."""
    if not len(part):
        return None
    width = min(SHINGLE, len(part))
    there = shingles(document, np.zeros(len(document)), width)[0]
    return float(np.isin(np.unique(shingles(part, np.zeros(len(part)), width)[0]), there).mean())


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the words of each part of each item."""
    for batch in batches:
        for key, text in zip(batch["item_key"], batch["text"]):
            words = next(buffers([text])).word_hashes(any_case=True)
            if len(words):
                n_parts = max(1, round(len(words) / PART_WORDS))
                for part, own in enumerate(np.array_split(words, n_parts)):
                    term, times = np.unique(own, return_counts=True)
                    yield pd.DataFrame({"item_key": key, "part": part, "term": term.view(np.int64), "times": times, "size": len(own)})


def build_indexes(items: DataFrame) -> Iterator[Index]:
    """Index ``items``, with ``item_id``, ``question`` and ``answer``, in shards of limited size, each built when it is asked for.

    Null and empty fields have no words. An item without words matches nothing. Rows
    that are repeated, or share an id, are indexed once for each different text.
    """
    work_dir(items.sparkSession)
    items = items.select("item_id", *[F.coalesce(F.col(c).cast("binary"), F.lit(b"")).alias(c) for c in ("question", "answer")]).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "question", "answer"))
    text = F.concat("question", F.lit(b"\n"), "answer").alias("text")
    counted = items.select("item_key", text).mapInPandas(
        _terms, "item_key long, part long, term long, times long, size long").checkpoint()
    totals = counted.select("item_key", "part", "size").distinct().agg(
        F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean")).first()
    found = counted.groupBy("term").agg(F.count(F.lit(1)).alias("found"))
    rarity = F.log1p((F.lit(totals["n"]) - F.col("found") + 0.5) / (F.col("found") + 0.5))
    weight = rarity * F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B + B * F.col("size") / F.lit(totals["mean"])))
    weighted = counted.join(found, "term").withColumn("weight", weight)
    own = weighted.groupBy("item_key", "part").agg(F.sum("weight").alias("own"))
    shards = 1 + counted.count() // SHARD_POSTINGS
    shard = F.pmod("item_key", F.lit(shards))
    scored = weighted.join(own, ["item_key", "part"]).select(
        "item_key", "part", "term", (F.col("weight") / F.col("own")).alias("score")).checkpoint()
    for i in range(shards):
        yield Index(scored.where(shard == i).toPandas(), items.where(shard == i).toPandas())


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each row of ``documents`` (``doc_id``, ``text``) and item found in it.

    Columns: ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` (null
    for a part without words). Both ids can have any type. Nothing is found in a null or
    empty text. Repeated documents give repeated rows.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "benchmark-items")
    match = f"item_id {items.schema['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"

    def search(sent: Broadcast) -> Column:
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = sent.value
            for batch in batches:
                found: list[list[dict]] = []
                for t in buffers(batch):
                    here: list[list[dict]] = [[] for _ in range(t.n)]
                    for i, match in index.matches(t):
                        here[i].append(match)
                    found += here
                yield pd.Series(found, dtype=object)

        return F.pandas_udf(run, f"array<struct<{match.replace(' ', ':').replace(',:', ',')}>>")(F.col("text").cast("binary"))

    for number, index in enumerate(build_indexes(items)):
        sent = spark.sparkContext.broadcast(index)
        (documents.select("doc_id", F.explode(search(sent)).alias("match")).select("doc_id", "match.*")
         .write.parquet(f"{folder}/shard={number}"))
        sent.destroy()
    return spark.read.parquet(folder).drop("shard")

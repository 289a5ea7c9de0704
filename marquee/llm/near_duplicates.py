"""Groups of near-duplicate documents: similarity sketches, banding, exact confirmation.

Two documents are linked if the Jaccard similarity of their sets of word shingles
reaches a threshold. Links are found in four steps.

1. Every set is condensed by fast similarity sketching. In each round, all elements
   are thrown into hashed bins, and a bin keeps the smallest value of the first round
   that reached it. The number of rounds is bounded and every bin is filled in the end.
   Two sketches agree in a bin with a probability equal to the similarity, and the number
   of agreeing bins is concentrated at least as well as with independent hash functions.
2. Documents with equal sets become one node. Nodes that agree in all bins of a band
   share a bucket.
3. In every bucket, all nodes are compared with the one that shares most buckets. Copies
   of one text are connected this way with one comparison for each copy.
4. Where a bucket still holds several components, its nodes are grouped by their rarest
   shingles: linked nodes share one of them, while pages made from one template differ
   there. Small groups list their pairs of different components, each pair once. In
   large ones, the nodes outside the main component are compared with the
   others, block by block: a block holds a limited number of shingles, and the common
   shingles of all pairs of two blocks are one matrix product. So any two nodes of a
   bucket are in one component or shown not to be linked.

All comparisons use the full sets. The only loss is a linked pair that shares no bucket,
with a probability below ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Texts, buffers, mix, seeds, shingles
from marquee.session import work_dir

BINS = 256
MISSED = 1e-5
#: Shingles in a block, and in the part of it that is multiplied at once.
BLOCK_SHINGLES = 1 << 16
_COLUMNS = 1 << 12
_ROUND_SHIFT = 54
#: Shingles are counted by so many of their first bits, to tell rare ones.
_SLOT_BITS = 20
#: Up to this size, a group's candidates are listed as pairs of ids; in larger ones, blocks of sets meet.
_LISTED = 64


def banding(percent: int) -> tuple[int, int]:
    """(rows, bands): the longest bands with which a pair at the threshold is missed rarely enough."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** rows)))
        if rows * bands <= BINS:
            return rows, bands
    raise ValueError(f"a threshold of {percent}% needs longer sketches")


def shingle_sets(t: Texts, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; A-Z count as a-z.

    A text with fewer words than ``width`` has its whole sequence as one shingle.
    """
    words = t.word_hashes(any_case=True)
    values, at = shingles(words, t.word_text, width)
    bounds = np.searchsorted(t.word_text[at], np.arange(t.n + 1))
    sets = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
    for i in np.flatnonzero((t.n_words > 0) & (t.n_words < width)):
        own = words[t.first_word[i]:t.first_word[i + 1]]
        sets[i] = shingles(own, np.zeros(len(own)), len(own))[0]
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set, which must not be empty."""
    out = np.full((len(sets), BINS), np.iinfo(np.uint64).max)
    flat = out.ravel()
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    salt = seeds(2 * BINS, start=5000)
    for step in range(2 * BINS):
        open_sets = (out >> np.uint64(_ROUND_SHIFT) > step).any(axis=1)
        if not open_sets.any():
            break
        if not open_sets.all():
            held = open_sets[owner]
            owner, values = owner[held], values[held]
        hashed = mix(values ^ salt[step])
        # In the second half of the rounds, everything goes into one bin after the other.
        bins = (hashed & np.uint64(BINS - 1)).astype(np.int64) if step < BINS else step - BINS
        np.minimum.at(flat, owner * BINS + bins, np.uint64(step << _ROUND_SHIFT) | hashed >> np.uint64(64 - _ROUND_SHIFT))
    return out


def _signatures(text: Column, width: int, rows: int, bands: int) -> Column:
    """Struct of the set's size, its digest, and a key for each band."""
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [pd.DataFrame({"n": [], "digest": [], "bands": []})]
            for t in buffers(batch):
                sets = shingle_sets(t, width)
                full = [i for i, s in enumerate(sets) if len(s)]
                drawn = sketches([sets[i] for i in full])
                grouped = drawn[:, :rows * bands].reshape(-1, bands, rows)
                keys = mix((grouped * seeds(rows, start=7000)).sum(2, dtype=np.uint64) + seeds(bands, start=8000))
                digest: list[bytes | None] = [None] * t.n
                held: list[np.ndarray | None] = [None] * t.n
                for i, own in zip(full, keys.view(np.int64)):
                    digest[i], held[i] = blake2b(sets[i].tobytes(), digest_size=16).digest(), own
                parts.append(pd.DataFrame({"n": [len(s) for s in sets], "digest": pd.Series(digest, dtype=object),
                                           "bands": pd.Series(held, dtype=object)}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    return F.pandas_udf(sign, "n long, digest binary, bands array<long>")(text.cast("binary"))


def _full_sets(text: Column, width: int) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s.view(np.int64) for t in buffers(batch) for s in shingle_sets(t, width)], dtype=object)

    return F.pandas_udf(run, "array<long>")(text.cast("binary"))


def common_counts(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Intersection sizes of all sets of one block with all of another; each block is its sets end to end."""
    both = np.intersect1d(a, b)
    (row_a, col_a), (row_b, col_b) = ((np.repeat(np.arange(len(size)), size)[held], np.searchsorted(both, values[held]))
                                      for values, size in ((a, size_a), (b, size_b)) for held in [np.isin(values, both)])
    total = np.zeros((len(size_a), len(size_b)), np.float32)
    for start in range(0, len(both), _COLUMNS):
        parts = []
        for row, col, n in ((row_a, col_a, len(size_a)), (row_b, col_b, len(size_b))):
            held = (col >= start) & (col < start + _COLUMNS)
            part = np.zeros((n, _COLUMNS), np.float32)
            part[row[held], col[held] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def rare_first(sets: list[np.ndarray], levels: np.ndarray, percent: int) -> tuple[list[np.ndarray], list[int]]:
    """The shingles of each set of which every linked set shares one, rarest first, and how many suffice for larger sets.

    All sets are put in one order. Two linked sets of x >= y shingles have at least
    ``percent * (x + y) / (100 + percent)`` in common, so the first shingles of both
    must have one in common: as many as that number leaves out, and one more.
    """
    firsts, short = [], []
    for s in sets:
        n = len(s)
        order = np.lexsort((s, levels[s.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)]))
        firsts.append(s[order[:n + 1 + -percent * n // 100]])
        short.append(n + 1 + -2 * percent * n // (100 + percent))
    return firsts, short


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(node, n, shingle, short) for the rarest shingles of every set of ``n``; ``short`` marks those that suffice for larger sets.

    How common a shingle is, is counted by its first bits over all sets. The order is
    exact for any counts; good ones keep the shingles of templates out.
    """
    counts = (sets.select(F.explode("shingles").alias("s")).groupBy(F.shiftrightunsigned("s", 64 - _SLOT_BITS).alias("slot"))
              .agg(F.log2(F.count(F.lit(1))).cast("tinyint").alias("level")).toArrow())
    levels = np.zeros(1 << _SLOT_BITS, np.int8)
    levels[counts["slot"].to_numpy()] = counts["level"].to_numpy()

    def pick(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            firsts, short = rare_first(list(batch), levels, percent)
            yield pd.DataFrame({"firsts": pd.Series(firsts, dtype=object), "short": pd.Series(short, dtype="int64")})

    picked = F.pandas_udf(pick, "firsts array<long>, short long")("shingles")
    return (sets.select("node", F.size("shingles").alias("n"), picked.alias("x"))
            .select("node", "n", "x.short", F.posexplode("x.firsts").alias("place", "shingle"))
            .select("node", "n", "shingle", (F.col("place") < F.col("short")).alias("short")))


def _across(labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that share a bucket; ``labelled`` has bucket, node, component."""
    # The only pair of a bucket of two has been compared.
    split = (labelled.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("size > 2 and low < high"))
    open_nodes = labelled.join(split, "bucket", "left_semi").select("node", "component").distinct()
    rare = _rare_shingles(sets, percent).join(open_nodes, "node").checkpoint()
    parts = rare.groupBy("shingle", "component").agg(
        F.count(F.lit(1)).alias("size"), F.bool_or("short").alias("short"),
        *[F.bit_xor(F.xxhash64("node", "short", F.lit(k))).alias(f"members{k}") for k in (0, 1)])
    groups = (parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("parts"), F.bool_or("short").alias("short"), F.bit_xor("members0").alias("members0"),
                                           F.bit_xor("members1").alias("members1"), F.max(F.struct("size", "component"))["component"].alias("main"),
                                           F.sum("size").alias("size"))
              .where("parts > 1 and short").checkpoint())
    listed = rare.join(groups.where(F.col("size") <= _LISTED).select("shingle"), "shingle")
    a, b = (listed.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "component", "short")]) for side in "ab")
    pairs = (a.join(b, "shingle").where("node_a < node_b and component_a <> component_b and (short_a or short_b)")
             .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())

    # Of large groups with the same sets, one is enough.
    large = (groups.where(F.col("size") > _LISTED).groupBy("members0", "members1")
             .agg(F.min(F.struct("shingle", "main")).alias("x")).select("x.*"))
    rows = rare.drop("n").join(large, "shingle").join(sets, "node").withColumn("size", F.size("shingles"))
    blocks = rows.groupBy("shingle").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    rows = (rows.join(blocks, "shingle").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("slices", F.ceil(F.sqrt("blocks"))).checkpoint())

    def in_blocks(some: DataFrame, side: str) -> DataFrame:
        held = some.groupBy("shingle", "meets_all", "block", "slices").agg(F.collect_list(F.struct("node", "component", "size", "shingles")).alias("x"))
        # All blocks of one side meet those of the other in as many tasks as there are slices.
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)) if side == "a" else F.pmod("block", "slices")
        return held.select("shingle", "meets_all", part.alias("slice"), *[F.col(f"x.{c}").alias(f"{c}_{side}") for c in ("node", "component", "size")],
                           F.flatten("x.shingles").alias(f"shingles_{side}"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                common = common_counts(r.shingles_a, r.size_a, r.shingles_b, r.size_b)
                linked = 100 * common >= percent * (r.size_a[:, None] + r.size_b[None, :] - common)
                i, j = np.nonzero(linked & (r.component_a[:, None] != r.component_b[None, :]))
                yield pd.DataFrame({"a": r.node_a[i], "b": r.node_b[j]})

    # One of two sets has the shingle among those that suffice, so the others need not meet each other.
    outside = rows.where("component <> main").withColumn("meets_all", F.col("short"))
    others = rows.withColumn("meets_all", F.explode(F.when(F.col("short"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    met = in_blocks(outside, "a").join(in_blocks(others, "b"), ["shingle", "meets_all", "slice"]).drop("shingle", "meets_all", "slice")
    return _confirmed(pairs, sets, percent).union(met.mapInPandas(compare, "a long, b long"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    united = F.size("set_a") + F.size("set_b") - common
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(100 * common >= percent * united).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node it is connected with.

    Large-star and small-star steps alternate until no link changes: neighbours are
    attached to the smallest node around, so chains halve in length. Each step is a
    minimum by node and a join, so a node with very many links is no bottleneck.
    """
    work_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if ``100 * intersection >= percent * union`` for their sets of
    shingles of ``width`` words. ``component_id`` is the smallest id connected through
    links; ``kept`` marks the document with that id. A text that is null or has no word
    has no shingle and no link. Rows with the same id count as one document; rows with a
    null id are kept and linked with nothing.
    """
    work_dir(documents.sparkSession)
    rows, bands = banding(percent)
    signed = (documents.select("doc_id", _signatures(F.col("text"), width, rows, bands).alias("s"))
              .select("doc_id", "s.*").checkpoint())
    classes = (signed.where("digest is not null and doc_id is not null")
               .groupBy("digest").agg(F.min("doc_id").alias("node")))
    nodes = (signed.withColumnRenamed("doc_id", "node").join(classes, ["node", "digest"])
             .dropDuplicates(["node", "digest"]).select("node", "bands"))

    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = placed.join(sizes, "bucket").checkpoint()
    candidates = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    sets = (documents.select(F.col("doc_id").alias("node"), "text").join(candidates, "node", "left_semi")
            .select("node", _full_sets(F.col("text"), width).alias("shingles")).checkpoint())

    centres = (shared.join(candidates, "node").groupBy("bucket")
               .agg(F.max(F.struct("weight", "node"))["node"].alias("centre")))
    stars = (shared.join(centres, "bucket").where("node <> centre")
             .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())
    links = _confirmed(stars, sets, percent).checkpoint()

    found = components(links)
    labelled = (shared.join(found, "node", "left")
                .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    more = _across(labelled, sets, percent)
    found = components(links.union(more))

    of_class = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(of_class, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))

"""Group the spelling variants of the words in a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found with k-d trees over letter counts:

1. One edit changes the letter counts by two in sum at most (a replaced letter) or by one
   (an inserted or deleted letter). So a word's partners lie in a small box around its own
   counts, among the words of the same length or of one letter less.
2. For every length, a k-d tree over a bounded sample of the words cuts the space of letter
   counts into cells. A word is stored in one cell and looked up in every cell that its box
   reaches. A cell with very many words is dealt out in blocks, and all of them are searched.
3. Within a block, a smaller k-d tree leads each word to the few words with similar counts.
   The order of the letters then decides.

A rare word is taken as a variant of its most frequent near word, which may be a variant
itself; the last word of such a chain is the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_dir

WORD = r"[A-Za-zÀ-ÿ]+"
#: Letters are counted in so many classes, by code point. Merging letters only brings words closer.
CLASSES = 32
#: Words drawn to lay out the cells (about), cells for each length at most, and words in a block. They decide the load, not the result.
SAMPLE = 1 << 16
MAX_CELLS = 1 << 10
BLOCK_WORDS = 1 << 14
#: Words in a leaf of the tree within a block, and pairs or letters compared at once.
LEAF_WORDS = 128
_PAIRS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word``, ``n``: the words of all texts that are long and frequent enough."""
    words = documents.select(F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def letters_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a word in each row."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """One row for each word: how many of its letters fall into each class."""
    places = np.arange(len(letters))[:, None] * CLASSES + letters % CLASSES
    return np.bincount(places.ravel(), minlength=len(letters) * CLASSES).reshape(-1, CLASSES)


def packed(counts: np.ndarray) -> np.ndarray:
    """Counts as two bits for each class: 00, 01, or 11 from two on.

    So the bits in which two words differ are at most the sum of their differences.
    """
    bits = (counts > 0) + 2 * (counts > 1)
    return (bits.astype(np.uint64) << (2 * np.arange(CLASSES, dtype=np.uint64))).sum(1, dtype=np.uint64)


@dataclass
class Node:
    """A part of the space of letter counts: counts of class ``axis`` up to ``at`` go left."""

    cell: int = 0
    axis: int = 0
    at: int = 0
    left: Node | None = None
    right: Node | None = None


def grow(points: np.ndarray, cells: int) -> Node:
    """A k-d tree with at most ``cells`` leaves, numbered from 0, each with about as many of ``points``."""
    leaves = 0

    def split(points: np.ndarray, room: int) -> Node:
        nonlocal leaves
        if room > 1 and len(points) > 1:
            # Of all cuts between two counts, the one that comes closest to halves.
            below = np.array([(points <= at).mean(0) for at in range(int(points.max()))]).reshape(-1, CLASSES)
            if below.size:
                at, axis = np.unravel_index(np.abs(below - 0.5).argmin(), below.shape)
                left = points[:, axis] <= at
                if 0 < left.sum() < len(left):
                    half = room // 2
                    return Node(axis=int(axis), at=int(at), left=split(points[left], half), right=split(points[~left], room - half))
        leaves += 1
        return Node(cell=leaves - 1)

    return split(points, cells)


def reached(tree: Node, points: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """(point, cell) for every cell that a point reaches by counting ``more`` letters more and ``fewer`` fewer, at most."""
    found: list[tuple[np.ndarray, int]] = []

    def visit(node: Node, rows: np.ndarray, up: np.ndarray, down: np.ndarray, moved: dict[int, np.ndarray]) -> None:
        if not len(rows):
            return
        if node.left is None:
            found.append((rows, node.cell))
            return
        own = points[rows, node.axis]
        # By how much the count of a class had to change to come this far.
        before = moved.get(node.axis, np.zeros(len(rows), np.int64))
        for child, now in ((node.left, np.minimum(before, np.maximum(before, 0) + np.minimum(node.at - own, 0))),
                           (node.right, np.maximum(before, node.at + 1 - own))):
            now_up, now_down = up + np.maximum(now, 0) - np.maximum(before, 0), down - np.minimum(now, 0) + np.minimum(before, 0)
            held = (now_up <= more) & (now_down <= fewer)
            visit(child, rows[held], now_up[held], now_down[held], {k: v[held] for k, v in moved.items()} | {node.axis: now[held]})

    none = np.zeros(len(points), np.int64)
    visit(tree, np.arange(len(points)), none, none, {})
    return (np.concatenate([np.empty(0, np.int64), *[rows for rows, _ in found]]),
            np.repeat(np.array([cell for _, cell in found], np.int64), [len(rows) for rows, _ in found]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the same row differ by one letter; those of ``a`` are as long as those of ``b`` or one letter longer."""
    width = b.shape[1]
    if a.shape[1] == width:
        return (a != b).sum(1) == 1
    start = np.logical_and.accumulate(a[:, :width] == b, axis=1).sum(1)
    end = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(1)
    return start + end >= width


def _alike(keys: np.ndarray) -> list[np.ndarray]:
    """The places of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []


class Block:
    """Words of one length, to be searched for near words."""

    def __init__(self, words: list[str]):
        self.letters = letters_of(words)
        counts = letter_counts(self.letters)
        self.codes = packed(counts)
        self.tree = grow(counts, -(-len(words) // LEAF_WORDS))
        at, cells = reached(self.tree, counts, 0, 0)
        self.leaves = {int(cells[part[0]]): at[part] for part in _alike(cells)}

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all pairs one edit apart. ``queries`` have the words' length or one letter more."""
        letters = letters_of(queries)
        counts = letter_counts(letters)
        codes = packed(counts)
        more = int(letters.shape[1] == self.letters.shape[1])
        rows, cells = reached(self.tree, counts, more, 1)
        out = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for part in _alike(cells):
            held = self.leaves.get(int(cells[part[0]]), rows[:0])
            for some in np.split(rows[part], range(_PAIRS // max(len(held), 1) + 1, len(part), _PAIRS // max(len(held), 1) + 1)):
                i, j = np.nonzero(np.bitwise_count(codes[some][:, None] ^ self.codes[held][None, :]) <= more + 1)
                step = _PAIRS // letters.shape[1] + 1
                for start in range(0, len(i), step):
                    q, w = some[i[start:start + step]], held[j[start:start + step]]
                    good = one_edit(letters[q], self.letters[w])
                    out.append((q[good], w[good]))
        return tuple(np.concatenate(x) for x in zip(*out))


def _layout(words: DataFrame) -> dict[int, Node]:
    """A tree of cells for each length, from a sample of the words."""
    total = words.count()
    one_in = F.lit(-(-total // SAMPLE) or 1)
    drawn = words.where(F.pmod(F.xxhash64("word"), one_in) == 0).select("word").toPandas()["word"]
    per_word = total / max(len(drawn), 1) / BLOCK_WORDS
    return {int(length): grow(letter_counts(letters_of(own.tolist())), min(MAX_CELLS, 1 + int(len(own) * per_word)))
            for length, own in drawn.groupby(drawn.str.len())}


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every word with each of its near words; ``words`` has distinct ``word`` and ``n``."""
    trees = _layout(words)
    whole = Node()

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                points = letter_counts(letters_of(own["word"].tolist()))
                # Stored in its own cell; asked in all cells within reach, of its own length and one less.
                for size, more, fewer, asks in ((length, 0, 0, False), (length, 1, 1, True), (length - 1, 0, 1, True)):
                    at, cell = reached(trees.get(size, whole), points, more, fewer)
                    yield own.iloc[at].assign(length=size, cell=cell, asks=asks)

    placed = words.select("word", "n").mapInPandas(places, "word string, n long, length int, cell int, asks boolean")
    stored = placed.where("not asks")
    blocks = stored.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = (placed.join(blocks, ["length", "cell"])
            .select("word", "n", "length", "cell", "asks", F.explode(F.when(F.col("asks"), every).otherwise(F.array(own_block))).alias("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, words, counts, block = None, [], [], None
        for batch in batches:
            for place, group in batch.groupby(["length", "cell", "block"], sort=False):
                if place != now:
                    now, words, counts, block = place, [], [], None
                # The stored words come first.
                held, asking = group[~group["asks"]], group[group["asks"]]
                words += held["word"].tolist()
                counts += held["n"].tolist()
                if len(asking) and block is None:
                    block = Block(words)
                    names, numbers = np.array(words, object), np.array(counts)
                for length, some in asking.groupby(asking["word"].str.len()):
                    q, w = block.near(some["word"].tolist())
                    left, left_n = some["word"].to_numpy()[q], some["n"].to_numpy()[q]
                    yield pd.DataFrame({"word": left, "near": names[w], "near_n": numbers[w]})
                    # Words of one length ask each other. Otherwise only the longer word asks.
                    if length != place[0]:
                        yield pd.DataFrame({"word": names[w], "near": left, "near_n": left_n})

    return (rows.repartition("length", "cell", "block").sortWithinPartitions("length", "cell", "block", "asks")
            .mapInPandas(search, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: the end of the chain that starts with each ``word`` and its ``form``. Each step doubles the reach."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """One row for each word of at least ``min_length`` letters that occurs ``min_count`` times in the texts.

    Words are runs of Latin letters (up to U+00FF); A-Z count as a-z. Returns ``word``;
    ``form``, its most frequent near word (of equally frequent ones, the first by code
    points), if that is at least ``times`` as frequent, else null; ``root``, the last word
    when forms are followed from the word on; ``n``, ``n_near`` and ``form_n``: occurrences
    of the word, its near words, and occurrences of its form. Null texts have no words.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    work_dir(documents.sparkSession)
    words = word_counts(documents, min_length, min_count).checkpoint()
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(best_n >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), best_n.alias("form_n"))).alias("f"))
             .select("word", "f.form", "n", "n_near", "f.form_n").checkpoint())
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Quality classifier: gradient-boosted trees over text statistics.

The trees are grown on histograms of binned features, in numpy on the Spark driver,
from a bounded sample of labelled rows. They are complete binary trees stored as
flat arrays, so scoring a batch of documents is a few array look-ups per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About so many labelled rows are used for training; more are thinned out by a hash of their id.
MAX_TRAINING_ROWS = 50_000
BINS = 64

#: Feature name: (count, count it is divided by).
FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "n_words"),
    "bangs": ("n_bangs", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "variety": ("n_distinct_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}


def features(stats: Column) -> Column:
    """Feature vector of a struct of text statistics; defined for empty texts too."""
    ratios = [stats[a] / F.greatest(stats[b], F.lit(1)) for a, b in FEATURES.values()]
    return F.array(*ratios, F.log1p(stats["n_words"]))


@dataclass(frozen=True)
class Forest:
    """Complete trees of one depth: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
         smoothing: float = 5.0) -> Forest:
    """Fit a forest to rows ``x`` with labels ``y`` of 0 and 1.

    Without rows, every score is 0.5; with one label only, all scores lean to it.
    """
    inner = 2 ** depth - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if len(y) == 0:
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    n_features = x.shape[1]
    cell = binned + np.arange(n_features) * BINS
    total = np.full(len(y), start)
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (n_features * BINS) + cell).ravel()
            g, h = (np.bincount(at, np.repeat(v, n_features), width * n_features * BINS)
                    .reshape(width, n_features, BINS) for v in (gradient, weight))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = (left_g ** 2 / (left_h + smoothing) + (all_g - left_g) ** 2 / (all_h - left_h + smoothing)
                    - all_g ** 2 / (all_h + smoothing))
            best = gain.reshape(width, -1).argmax(1)
            for i, b in enumerate(best):
                f, cut = divmod(int(b), BINS)
                if gain[i, f, cut] > 1e-6 and cut < len(edges[f]):
                    feature[t, first + i], threshold[t, first + i] = f, edges[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + smoothing)
        total += leaf[t, at]
    return Forest(feature, threshold, leaf, start)


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit to rows with ``id``, ``stats`` and ``label``; other labels than 0 and 1 are left out."""
    rows = labelled.where(F.col("label").isin(0, 1))
    n = rows.count()
    if n > max_rows:
        scale = 1 << 30
        rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(scale)) < int(scale * max_rows / n))
    got = rows.select(features(F.col("stats")).alias("x"), F.col("label").cast("int").alias("y")).toPandas()
    x = np.array(got["x"].tolist(), float).reshape(len(got), len(FEATURES) + 1)
    return grow(x, got["y"].to_numpy(float))


def score(stats: Column, forest: Forest) -> Column:
    """Probability, from 0 to 1, that a document with these statistics has label 1."""
    @F.pandas_udf("double")
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.array(x.tolist(), float).reshape(len(x), len(FEATURES) + 1)))

    return apply(features(stats))

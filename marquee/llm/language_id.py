"""Language identification with Bloom filters that answer for all languages at once.

A filter slot holds one bit for each language. Looking up an n-gram combines its slots
by AND, which leaves the bits of all languages that contain the n-gram. A text is
judged by how many of its n-grams each language contains, less the number that the
filter would report by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import BUFFER_BYTES, mix, seeds

UNKNOWN = "und"
#: Training uses about so many documents of a language; more are thinned out by a hash of their id.
MAX_TRAINING_DOCS = 3_000
#: An n-gram belongs to a language if at least this share of its training documents has it.
MIN_DOC_SHARE = 0.01
GRAM = 5
LOOKUPS = 3
SLOTS_PER_GRAM = 16

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = ord(" ")
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``GRAM`` bytes, one around each byte that is not an ASCII non-letter, and their text's index."""
    gap = b" " * GRAM
    raw = _FOLD[np.frombuffer(gap + gap.join(texts) + gap, np.uint8)]
    ends = np.cumsum([len(t) + GRAM for t in texts])
    at = np.flatnonzero(raw[1:1 - GRAM] != ord(" "))
    value = np.zeros(len(at), np.uint64)
    for k in range(GRAM):
        value = value << np.uint64(8) | raw[at + k].astype(np.uint64)
    return value, np.searchsorted(ends, at + 1, side="right")


def _in_buffers(texts: pd.Series) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1]) + GRAM
        if size >= BUFFER_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[w]`` holds the bits of languages ``64w`` to ``64w + 63``; ``chance`` is each one's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(languages: list[str], values: np.ndarray, language: np.ndarray) -> LanguageFilter:
        size = 1 << max(10, int(SLOTS_PER_GRAM * len(values)).bit_length())
        slots = np.zeros((1 + (len(languages) - 1) // 64, size), np.uint64)
        for at in _places(values, size):
            np.bitwise_or.at(slots, (language // 64, at), np.uint64(1) << (language % 64).astype(np.uint64))
        filled = [np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return LanguageFilter(languages, slots, np.array(filled) ** LOOKUPS)

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and the share of its n-grams that the language contains."""
        values, owner = grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        places = _places(values, self.slots.shape[1])
        hits = np.empty((len(self.languages), len(texts)))
        for w, slots in enumerate(self.slots):
            held = np.bitwise_and.reduce([slots[at] for at in places])
            for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                sums = np.append(0, np.cumsum(held >> np.uint64(i % 64) & np.uint64(1)))
                hits[i] = np.diff(sums[bounds].astype(np.int64))
        chance = self.chance[:, None]
        share = (hits / np.maximum(total, 1) - chance) / np.maximum(1 - chance, 1e-9)
        return share.argmax(0), np.clip(share.max(0), 0, 1)


def _places(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [(mix(values * seed) & np.uint64(size - 1)).astype(np.int64) for seed in seeds(LOOKUPS)]


def fit(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageFilter | None:
    """Learn from rows with ``id``, ``text`` and ``lang``; rows with a null are left out.

    Languages are kept in the order of their frequency, which settles ties. Without
    rows there is nothing to learn and the result is None.
    """
    rows = labelled.dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))
    scale = 1 << 30
    place = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    share = F.array(*[F.lit(int(scale * min(1, max_docs / counts[lang]))) for lang in languages])
    sample = (rows.withColumn("language", place[F.col("lang")])
              .where(F.pmod(F.xxhash64("id"), F.lit(scale)) < share[F.col("language")])
              .select("language", F.col("text").cast("binary").alias("text")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                for held in _in_buffers(texts):
                    value, owner = grams(held)
                    pairs = np.unique(np.stack([value.astype(np.int64), owner]), axis=1)
                    value, docs = np.unique(pairs[0], return_counts=True)
                    yield pd.DataFrame({"language": language, "gram": value, "docs": docs})

    counted = sample.mapInPandas(count, "language int, gram long, docs long")
    sizes = [min(max_docs, counts[lang]) for lang in languages]
    least = F.array(*[F.lit(MIN_DOC_SHARE * n) for n in sizes])
    # A document has few enough different n-grams that those found in 1% of documents fit into memory.
    common = (counted.groupBy("language", "gram").agg(F.sum("docs").alias("docs"))
              .where(F.col("docs") >= least[F.col("language")]).select("language", "gram").toPandas())
    return LanguageFilter.build(languages, common["gram"].to_numpy(np.int64).view(np.uint64),
                                common["language"].to_numpy(np.int64))


def identify(text: Column, fitted: LanguageFilter | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    nothing was learned. A text in an unknown script gets a learned language with score 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if fitted is None:
        return unknown

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = [np.empty(0, int)], [np.empty(0)]
            for held in _in_buffers(batch):
                b, s = fitted.judge(held)
                best.append(b)
                score.append(s)
            yield pd.DataFrame({"lang": [fitted.languages[i] for i in np.concatenate(best)],
                                "score": np.concatenate(score)})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.pandas_udf(judge, "lang string, score double")(text.cast("binary"))).otherwise(unknown)

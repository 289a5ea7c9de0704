"""Counts that describe the form of a document: words, symbols, repeats and case.

``text_statistics(text)`` is a column expression; one pass over the text yields
every count. A null text counts as an empty one, for which all counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.words import Texts, buffers, mix, repeated, shingles

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words",
          "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_bangs", "n_lines")
WINDOW = 8

_BYTES = np.arange(256)
_CHAR_START = (_BYTES & 0xC0) != 0x80
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_MARK = np.isin(_BYTES, list(b".,;:?!"))
_SPACE = np.isin(_BYTES, list(b"\t\n\v\f\r "))


def count(t: Texts) -> dict[str, np.ndarray]:
    """All counts of each text of a buffer."""
    out = {"n_words": t.n_words,
           "word_chars": t.per_text((_CHAR_START & ~_SPACE)[t.raw]),
           "n_symbols": t.per_text(_SYMBOL[t.raw]),
           "n_upper": t.per_text(_UPPER[t.raw]),
           "n_digits": t.per_text(_DIGIT[t.raw]),
           "n_marks": t.per_text(_MARK[t.raw]),
           "n_bangs": t.per_text(t.raw == ord("!"))}
    salt = mix(np.arange(t.n, dtype=np.uint64))

    line_ends = np.flatnonzero(t.raw == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    full = np.searchsorted(t.word_starts, line_starts) < np.searchsorted(t.word_starts, line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = np.searchsorted(t.ends, line_starts, side="right")
    keys = t.hash_spans(line_starts, line_ends) ^ salt[line_text]
    _, first = np.unique(keys, return_index=True)
    out["n_lines"] = np.bincount(line_text, minlength=t.n)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_text[first], minlength=t.n)

    words = t.word_hashes()
    windows, at = shingles(words, t.word_text, WINDOW)
    at = at[repeated(windows ^ salt[t.word_text[at]])]
    step = np.zeros(len(words) + 1, np.int64)
    step[at] += 1
    step[at + WINDOW] -= 1
    out["n_repeat_words"] = t.per_text_of_words(np.cumsum(step[:-1]) > 0)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (t.word_text[1:] == t.word_text[:-1])
    out["n_echo_words"] = t.per_text_of_words(same)
    keys = np.sort((words ^ salt[t.word_text]) >> np.uint64(20) | t.word_text.astype(np.uint64) << np.uint64(44))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    out["n_distinct_words"] = t.per_text_of_words(new)
    return out


def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        parts = [pd.DataFrame(count(t), columns=list(COUNTS)) for t in buffers(texts)]
        yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=list(COUNTS), dtype="int64")


def text_statistics(text: Column) -> Column:
    """A struct of the counts named in ``COUNTS``.

    - ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in windows of 8 words that occur twice or more
    - ``n_echo_words``: words equal to the word before; ``n_distinct_words``: different words
    - ``n_upper``, ``n_digits``, ``n_marks``, ``n_bangs``: A-Z, 0-9, ``.,;:?!`` and ``!``
    - ``n_lines``: lines with a word
    """
    kind = ", ".join(f"{name} long" for name in COUNTS)
    # Else Spark may count once more, in a second Python process of each task, to filter by a count.
    return F.pandas_udf(_statistics, kind).asNondeterministic()(text.cast("binary"))

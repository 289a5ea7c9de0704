"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marquee.llm import spelling

DOC = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, times):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * n else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("block,leaf", [(spelling.BLOCK_WORDS, spelling.LEAF_WORDS), (20, 3)])
def test_variants_match_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = random.Random(11)
    base = ["straße", "colour", "anagram", "nagaram", "grandeÿ", "aaaaaa", "x" * 300]
    words = Counter()
    for word in base:
        words[word] += 1000
        for _ in range(40):
            other = word
            for _ in range(rng.choice([1, 1, 2, 3])):
                i = rng.randrange(len(other) + 1)
                other = other[:i] + rng.choice(["", "a", "é", "r"]) + other[i + rng.randrange(2):]
            words[other] += rng.choice([2, 3, 30, 90])
    # All orders of the same letters share one place in the trees.
    words.update({"".join(rng.sample("abcdefg", 7)): 2 for _ in range(80)})
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in words.items()] + [None, "", "12 - ?", "once-only"]
    rows = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], DOC)
    got = spelling.spelling_variants(rows, min_length=5, min_count=2, times=3).collect()
    counts = {w: n for w, n in words.items() if len(w) >= 5}
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == expected(counts, 3)
    assert len(got) == len(counts)


def test_no_words(spark):
    rows = spark.createDataFrame([(1, None, "", 0), (2, "short words", "", 0)], DOC)
    assert spelling.spelling_variants(rows).count() == 0
    assert spelling.spelling_variants(rows.where("false")).count() == 0

"""Token counts against the tokenizer itself. The vocabularies lie in the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from marquee.llm import token_counts

DOC = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("common", [token_counts.MAX_COMMON, 40, 0])
def test_counts_equal_the_tokenizer(spark, path, monkeypatch, common):
    monkeypatch.setattr(token_counts, "MAX_COMMON", common)
    rng = random.Random(3)
    parts = ["the", " of", "  ", "\n", "\n\n", "'s", "'sa", "12", "é", "漢字", "𑓀", "\U00011de0", "<|endoftext|>", "<|", "x" * 50, "!?", "\t", "\0", " ", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "a" * 20_000, "=" * 90, "=" * 90, " ".join(f"word{i % 977}" for i in range(50_000))]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOC)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(rows, path).collect()}
    assert [got[i]["n_tokens"] for i in range(len(texts))] == expected(path, texts)
    assert [got[i]["n_bytes"] for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_repeated_and_null_ids_keep_their_rows(spark, path):
    rows = spark.createDataFrame([(None, "one two", None), (1, "one", None), (1, "one", None), (1, None, None)], DOC)
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(rows, path).collect())
    assert got == [(0, 7, 2), (1, 0, 0), (1, 3, 1), (1, 3, 1)]
    assert token_counts.count_tokens(rows.where("false"), path).count() == 0


def test_pieces_are_cut_as_the_library_does(path):
    with open(path, encoding="utf-8") as f:
        pieces = token_counts.Pieces(f.read())
    for code in [*range(0x250), *range(0x2010, 0x205F), 0x20AC]:
        text = f"a{chr(code)}a1{chr(code)} {chr(code)}!{chr(code)}{chr(code)} b"
        cut = [text[a:b] for _, (a, b) in pieces.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert token_counts._OTHER.search(text) is None and pieces.cut(text) == (cut, 0)


def test_other_kinds_of_tokenizers_are_refused(path):
    with open(os.path.join(os.path.dirname(path), "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            token_counts.Pieces(f.read())

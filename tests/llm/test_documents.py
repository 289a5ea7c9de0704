"""Operators on whole texts against plain Python, on small invented rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (decontamination, language_id, license_scan, mixing, near_duplicates, personal_data,
                         quality_model, quality_rules)
from marquee.llm.text_statistics import text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, source string, extra string"
LONG = " ".join(f"w{i % 977}" for i in range(60_000))


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def expected_counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeat = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeat))


def test_text_statistics_match_plain_python(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["ab", "é", " ", "\n", "#", " ", "\t", "Z", "a b c d e f g h ", "x\n"]) for _ in range(rng.randrange(60)))
             for _ in range(300)] + ["", " ", "\n\n", "a", "a a a a a a a a a"]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = documents(spark, texts).select("text", text_statistics(F.col("text")).alias("s")).select("text", *[f"s.{n}" for n in names]).collect()
    assert all(tuple(r)[1:] == expected_counts(r["text"]) for r in got)
    null = documents(spark, [None, LONG]).select(text_statistics(F.col("text")).alias("s")).collect()
    assert [r["s"]["n_words"] for r in null] == [0, 60_000]


def test_filtering_by_counts_does_not_count_again(spark):
    few = documents(spark, ["one two", "three"]).select("text", text_statistics(F.col("text")).alias("s")).where("s.n_words > 1")
    assert few._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["text"] for r in few.collect()] == ["one two"]


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert quality_rules.binomial_tail(1, 100, 0.05) == pytest.approx(0.95 ** 100 + 100 * 0.05 * 0.95 ** 99)


def test_quality_rules_certify_only_with_enough_labels(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    noisy = " ".join(f"word{i}###" for i in range(30))
    texts, good = [clean] * 40 + [noisy] * 5, [True] * 40 + [False] * 5
    few = documents(spark, texts).select("doc_id", F.lit("en").alias("stratum"), text_statistics(F.col("text")).alias("stats"))
    few = few.withColumn("good", F.array(*map(F.lit, good))[F.col("doc_id").cast("int")])
    assert quality_rules.certified_cutoffs(few).count() == 0
    many = few.crossJoin(spark.range(60)).drop("id")
    kept = quality_rules.judge(few, quality_rules.certified_cutoffs(many)).groupBy("good", "kept").count().collect()
    assert {(r["good"], r["kept"]) for r in kept} == {(True, True), (False, False)}
    unseen = quality_rules.judge(few.withColumn("stratum", F.lit(None).cast("string")), quality_rules.certified_cutoffs(many))
    assert unseen.where("not kept").count() == 0


def test_quality_rules_certify_small_strata(spark):
    # Made-up texts: four languages with 150 good documents each, and one document of symbols or echoes in ten.
    clean = " ".join(f"word{i}" for i in range(30))
    bad = [" ".join(f"word{i}###" for i in range(30)), " ".join(["word"] * 7 + [f"w{i} w{i} w{i}" for i in range(20)])]
    texts = [clean] * 150 + bad * 8
    few = documents(spark, texts).select("doc_id", (F.col("doc_id") < 150).alias("good"), text_statistics(F.col("text")).alias("stats"))
    labelled = few.crossJoin(spark.createDataFrame([("aa",), ("bb",), ("cc",), (None,)], "stratum string"))
    judged = quality_rules.judge(labelled, quality_rules.certified_cutoffs(labelled))
    got = {(r["stratum"], r["good"], r["kept"]): r["count"] for r in judged.groupBy("stratum", "good", "kept").count().collect()}
    assert got == {(s, g, g): 150 if g else 16 for s in ("aa", "bb", "cc", None) for g in (True, False)}


def test_a_common_rule_does_not_hold_up_the_others(spark):
    # Made-up counts: good documents often have symbols, bad ones have many capitals.
    stats = {"n_words": 100, "word_chars": 500, "n_lines": 1} | {c: 0 for c in ("n_bangs", "n_echo_words", "n_repeat_words", "n_dup_lines")}
    rows = spark.range(4000).select(
        F.lit("aa").alias("stratum"), (F.col("id") % 10 > 0).alias("good"),
        F.struct(*[F.lit(v).alias(k) for k, v in stats.items()], F.when(F.col("id") % 10 == 1, 100).otherwise(0).alias("n_symbols"),
                 F.when(F.col("id") % 10 == 0, 200).otherwise(20).alias("n_upper")).alias("stats"))
    assert quality_rules.judge(rows, quality_rules.certified_cutoffs(rows)).where("good != kept").count() == 0


def test_forest_learns_and_handles_empty_input():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    forest = quality_model.grow(x[:3000], y[:3000])
    assert ((forest.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert quality_model.grow(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]
    assert len(forest.score(x[:0])) == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["tok", "miro", "sal", "vent"], "bb": ["grund", "schaf", "licht", "bein"], "cc": ["été", "ñandú", "çava"]}
    rows = [(" ".join(rng.choices(words[k], k=12)), k) for k in words for _ in range(60)]
    train = documents(spark, [t for t, _ in rows], lang=[k for _, k in rows]).withColumnRenamed("doc_id", "id")
    fitted = language_id.fit(train)
    tests = [*((" ".join(rng.choices(words[k], k=9)), k) for k in words for _ in range(20)), (None, "und"), ("", "und"), ("12 -- 7", "und")]
    got = documents(spark, [t for t, _ in tests], lang=[k for _, k in tests]).select("lang", language_id.identify(F.col("text"), fitted).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in got)
    assert language_id.fit(train.where("false")) is None


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return sets, label


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    base = [[f"t{rng.randrange(900)}" for _ in range(120)] for _ in range(4)]
    texts = [None, "", " \n", "one", "One", "one two", "one two", LONG, LONG + " end"]
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 2, 4, 8])):
            words[rng.randrange(len(words))] = f"e{rng.randrange(6)}"
        texts.append(" ".join(words))
    sets, label = brute_components(texts, 3, 85)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i]["kept"] == (i == c) for i, c in enumerate(label))
    assert near_duplicates.near_duplicates(documents(spark, texts).where("false")).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(120)]
    texts = []
    for i in range(250):
        words = list(template)
        for k in range(rng.choice([1, 2, 3, 4, 5])):
            words[rng.randrange(len(words))] = f"own{i}x{k}"
        texts.append(" ".join(words))
    _, label = brute_components(texts, 3, 85)
    assert 2 < len(set(label)) < 250
    got = dict(near_duplicates.near_duplicates(documents(spark, texts), 3, 85).select("doc_id", "component_id").collect())
    assert [got[i] for i in range(len(texts))] == label


def test_linked_sets_share_a_rare_shingle():
    rng = np.random.default_rng(2)
    pool = rng.integers(-2**62, 2**62, 60)
    sets = [np.sort(rng.permutation(pool)[:rng.integers(1, 60)]) for _ in range(400)]
    for percent in (80, 85, 100):
        firsts, short = near_duplicates.rare_first(sets, rng.integers(0, 5, 1 << 20).astype(np.int8), percent)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                common = len(np.intersect1d(a, b))
                if 100 * common >= percent * (len(a) + len(b) - common):
                    small, large = (i, j) if len(a) <= len(b) else (j, i)
                    assert np.isin(firsts[small][:short[small]], firsts[large]).any()


def test_sketches_estimate_similarity_and_fill_every_bin():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 900).astype(np.uint64)
    a, b, single = np.sort(pool[:800]), np.sort(pool[100:]), pool[:1]
    drawn = near_duplicates.sketches([a, b, single])
    assert (drawn != np.iinfo(np.uint64).max).all()
    assert abs((drawn[0] == drawn[1]).mean() - 700 / 900) < 0.1


def test_benchmark_items_are_found_once_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    words = [f"q{i}" for i in range(400)]
    questions = [" ".join(rng.choices(words, k=k)) for k in (12, 40, 300)] + ["", None]
    items = spark.createDataFrame([(i, q, None) for i, q in enumerate(questions)] * 2, "item_id long, question string, answer string")
    noise = [" ".join(rng.choices(words, k=500)) for _ in range(20)]
    texts = [noise[0] + "\n" + questions[0].upper() + " " + noise[1], questions[1] + " " + questions[1], LONG + " " + questions[2], None, "", *noise]
    got = decontamination.find_items(documents(spark, texts), items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 1), (2, 2)]
    assert decontamination.find_items(documents(spark, texts), items.where("false")).count() == 0
    assert decontamination.find_items(documents(spark, texts).where("false"), items).count() == 0


def exhaustive_matches(texts, items):
    """(text, item) for every item with a passage of enough BM25 score and enough common shingles, all pairs tried."""
    d = decontamination
    parts = []
    for item, question in enumerate(items):
        words = question.split()
        parts += [(item, Counter(map(str, own)), len(own)) for own in np.array_split(words, max(1, round(len(words) / d.PART_WORDS)))]
    found_in = Counter(w for _, own, _ in parts for w in own)
    mean = sum(size for *_, size in parts) / len(parts)

    def weight(word, times, size):
        rarity = math.log1p((len(parts) - found_in[word] + 0.5) / (found_in[word] + 0.5))
        return rarity * times * (d.K1 + 1) / (times + d.K1 * (1 - d.B + d.B * size / mean))

    weights = [(item, {w: weight(w, n, size) for w, n in own.items()}) for item, own, size in parts]

    def windows(words):
        return {tuple(words[i:i + d.SHINGLE]) for i in range(len(words) - d.SHINGLE + 1)}

    for i, text in enumerate(texts):
        words = text.split()
        passages = [set(words[max(0, at - d.STRIDE):at + d.STRIDE]) for at in range(0, len(words) + d.STRIDE, d.STRIDE)]
        for item in {item for item, own in weights for p in passages
                     if sum(w for word, w in own.items() if word in p) >= d.MIN_SCORE * sum(own.values())}:
            wanted = windows(items[item].split())
            if len(wanted & windows(words)) >= d.MIN_OVERLAP * len(wanted):
                yield i, item


def test_benchmark_items_in_several_shards_match_an_exhaustive_search(spark, monkeypatch):
    rng = random.Random(12)
    vocabulary = [f"v{i}" for i in range(300)]
    questions = [" ".join(rng.choices(vocabulary, k=rng.randrange(8, 120))) for _ in range(60)]
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(1, 300))
        leaked = rng.choice(questions).split()
        for _ in range(rng.randrange(0, 1 + len(leaked) // 10)):
            leaked[rng.randrange(len(leaked))] = "changed"
        texts.append(" ".join(words + leaked[:rng.choice([len(leaked), rng.randrange(len(leaked))])] + words[:40]))
    monkeypatch.setattr(decontamination, "SHARD_POSTINGS", 1000)
    items = spark.createDataFrame([(f"item {i}", q, None) for i, q in enumerate(questions)], "item_id string, question string, answer string")
    assert len(list(decontamination.build_indexes(items))) > 3
    got = decontamination.find_items(documents(spark, texts), items).select("doc_id", "item_id").collect()
    expected = {(i, f"item {item}") for i, item in exhaustive_matches(texts, questions)}
    assert 50 < len(expected) < 150 and sorted(map(tuple, got)) == sorted(expected)


def base_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_personal_data_matches_the_patterns():
    rng, anchors = random.Random(6), personal_data._anchors()
    for _ in range(20_000):
        text = "".join(rng.choice("a@.1234+- (é%5") for _ in range(rng.randrange(40)))
        assert [s for s in personal_data.spans(text, anchors) if s[0] in personal_data.BASE_KINDS] == base_spans(text)


def test_personal_data_cues_and_masks(spark):
    # All credentials and accounts are made up for the test.
    texts = ["écris à a.b@c.org!", "IBAN DE89 3704 0044 0532 0130 00.", 'password = "abc12345"', "the secret token of clean prose",
             "ftp://me:pw1@host/x", "Account no. 1234-5678", None, ""]
    got = [r["m"] for r in documents(spark, texts).select(personal_data.mask(F.col("text")).alias("m")).collect()]
    assert got == ["écris à [EMAIL]!", "IBAN [IBAN].", 'password = "[SECRET]"', "the secret token of clean prose",
                   "ftp://[LOGIN]@host/x", "Account no. [ACCOUNT]", None, ""]


def test_licence_notices(spark):
    prose = "The driver went home and the public was under the mountain."
    texts = [f"{prose}\nLicensed under the Apache License, Version 2.0.\n{prose}", "released under the MIT license", prose, None, "", LONG]
    texts += [f"{prose} {i}" for i in range(50)]
    got = license_scan.scan(documents(spark, texts)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"], r["confirmed"]) for r in got} == {(0, 1, "Apache-2.0", True), (1, 0, "MIT", True)}


def test_licence_notices_in_all_wordings(spark):
    texts = [t for ts in license_scan.NOTICES.values() for t in ts]
    families = [f for f, ts in license_scan.NOTICES.items() for _ in ts]
    prose = [f"The driver went home and the public was under the mountain. {i}" for i in range(50)]
    got = license_scan.scan(documents(spark, texts + prose)).collect()
    assert {r["doc_id"]: r["family"] for r in got} == dict(enumerate(families))


def test_licence_notices_in_wordings_of_their_own(spark):
    # Notices made up for the test; none of the wordings is among the trained ones.
    notices = {
        "// SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Everything in this folder may be used under the Apache License,\nVersion 2.0, a copy of which is enclosed.": "Apache-2.0",
        "# This library is free software; you can redistribute it under the\n# terms of the GNU General Public License as published.": "GPL",
        "All photos on this page are licensed under CC BY-SA 4.0.": "CC-BY-SA",
        "SPDX-License-Identifier: BSL-1.0": "unknown", "Distributed under the Boost Software License, Version 1.0.": "unknown",
        "Made available under the terms of the Eclipse Public License 2.0.": "unknown",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "unknown",
        "Use of the product is governed by the vendor's software license agreement.": "unknown"}
    prose = ["Her license to drive a bus was renewed in May.", "The public may visit the source of the river.", "The court granted him permission to leave.",
             "A copy of the letter was distributed among the members of the club.", "This version of the story is free of errors."]
    rng = random.Random(3)
    prose += [" ".join(rng.choices("the a public driver work of under went home and city was free this is to in".split(), k=30)) for _ in range(200)]
    got = license_scan.scan(documents(spark, [*notices, *prose])).collect()
    assert {r["doc_id"]: r["family"] for r in got} == dict(enumerate(notices.values()))
    assert len(got) == len(notices) and all(0.5 <= r["probability"] <= 1 for r in got)


def test_sharpness_is_that_of_the_best_likelihood(spark):
    # Scores that are three times too sure: of those 95% sure (odds of e to the 3), only 73% (odds of e) are right.
    rows = [(0.0 if i < 73 else 1.0, 1.0, [3.0, 0.0]) for i in range(100)]
    by = license_scan._sharpness(spark.createDataFrame(rows, "label double, weight double, scores array<double>"))
    assert by == min(license_scan.SHARPNESS, key=lambda b: abs(b - 3))


def test_licence_evidence_may_be_spread_over_many_words(spark):
    names = ["ordinary text", *license_scan.NAMES]

    def weights(family, weight):
        return [weight if n == family else 0.0 for n in names]

    text = license_scan.NOTICES["MIT"][-1]
    table = [(None, [0.0] + [-8.0] * (len(names) - 1)), ("apache", weights("Apache-2.0", 12.0))]
    table += [(w, weights("MIT", 0.9)) for w in sorted(set(re.findall(r"\w+", text.lower())))]
    got = license_scan.scan(documents(spark, [text, "Permission is granted."]), spark.createDataFrame(table, "gram string, families array<double>"))
    assert [(r["doc_id"], r["family"]) for r in got.collect()] == [(0, "MIT")]


def test_mix_reaches_targets(spark):
    rng = random.Random(8)
    source = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(3000)]
    docs = documents(spark, ["w " * rng.randrange(1, 30) for _ in source] + [None, ""], source=[*source, "a", "a"])
    got = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(source) + 2
    total = sum(r["size"] for r in got)
    for name in ("a", "b", "c", None):
        own = [r for r in got if r["source"] == name]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) < 60
        assert own[0]["source_size"] == sum(r["size"] for r in own) and own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
    assert sum({r["source"]: r["target"] for r in got}.values()) == pytest.approx(total)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got} and max(again.values()) <= 3
    assert mixing.mix(docs.where("false")).count() == 0


def test_targets_above_the_cap_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 780.0, None: 0.0}


def test_checksum_of_no_spans_is_that_of_the_empty_text(spark, root_small):
    from marquee.llm.jobs import personal_data_spans
    empty = hashlib.sha256(b"").hexdigest()
    rows = personal_data_spans(spark, root_small).collect()
    assert all((r["base_sha256"] == empty) == (r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] == 0) for r in rows)


def test_stages_pass_on_columns_of_any_name(spark, tmp_path):
    from marquee.llm import jobs
    rng = random.Random(9)
    prose = [" ".join(rng.choices([f"word{i}" for i in range(3000)], k=90)) for _ in range(6)]
    texts = [*prose, prose[0], prose[1] + " end", None, "", "too short", "again and again " * 40]
    kind = DOC.replace("extra", "stratum") + ", stats int, kept int, copies int, cutoff_stratum int, component_id int, size int, n_chars long"
    docs = spark.createDataFrame([(i, t, None if i == 2 else "en", None if i == 3 else "a", f"s{i}", *[i] * 6, len(t or "")) for i, t in enumerate(texts)], kind)
    spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose[5]), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    before = {r["doc_id"]: r.asDict() for r in docs.collect()}
    kept = {jobs.drop_low_quality: {*range(8)}, jobs.drop_near_duplicates: {*range(12)} - {6, 7},
            jobs.drop_benchmark_leaks: {*range(12)} - {5}, jobs.mask_personal_data: {*range(12)}}
    for stage, ids in kept.items():
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert {r["doc_id"]: r.asDict() | {"n_chars": 0} for r in got.collect()} == {i: before[i] | {"n_chars": 0} for i in ids}
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    mixed = jobs.mix_sources(spark, docs, str(tmp_path)).collect()
    assert mixed and all({**r.asDict(), "copies": 0} == {**before[r["doc_id"]], "copies": 0} and 1 <= r["copies"] <= 3 for r in mixed)


def test_source_mix_takes_documents_by_row_and_not_by_id(spark, tmp_path):
    from marquee.llm import jobs
    texts = [f"text number {i}" for i in range(40)] + ["", None]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 10, F.lit(7)))
    mixed = jobs.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copies"]
    assert sorted((r["text"], r["copies"]) for r in mixed.collect()) == sorted((t, 1) for t in texts[:40])

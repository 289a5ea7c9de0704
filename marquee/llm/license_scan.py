"""Find licence notices in documents and name their family.

A logistic regression over the words and word pairs of a paragraph tells ordinary text,
the licence families and all other licences apart. It is trained on the wordings below
and on a bounded sample of the corpus as ordinary text. Its probabilities are calibrated
on held-out paragraphs, among them notices of licences whose names were not trained: the
sharpness of the model is set to what fits those best. A notice that belongs to no family
with enough probability is reported as ``unknown``.

The model is a table of weights, applied with SQL functions. A prediction counts as
confirmed if the paragraph also repeats enough of a known notice of that family.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import work_dir

#: A notice of no trained family.
UNKNOWN = "unknown"
_TEXT = "ordinary text"
#: About so many paragraphs of the corpus serve as examples of ordinary text.
MAX_ORDINARY = 3_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.5
#: Paragraphs of the corpus with such words may be notices and are no examples of ordinary text.
MAYBE_NOTICE = "licen[cs]|copyright|spdx|hereby|permission|permitted|redistribut|warrant|royalt"
#: Little of it is L1, so that similar wordings count by all the words they share.
REGULARISATION, L1_SHARE = 0.0005, 0.1
#: The weights are divided by one of these numbers, from half to eight times as cautious.
SHARPNESS = [2 ** (i / 4) for i in range(-4, 13)]

#: Ways to name a licence in a notice.
PHRASES = ["Released under the {}.", "Licensed under the {}.", "This project is licensed under the terms of the {}.", "SPDX-License-Identifier: {}",
           "Distributed under the {}; see the file LICENSE.", "The source code is available under the {}.", "License: {}",
           "This work is made available under the {}."]
#: Names of each family's licences.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0", "Apache Software License"],
    "MIT": ["MIT License", "MIT licence", "MIT", "MIT/Expat license"],
    "GPL": ["GNU General Public License, version 3", "GNU GPL", "GPL-3.0-or-later", "GPLv2 license", "GPL-2.0-only"],
    "LGPL": ["GNU Lesser General Public License", "LGPL-2.1-or-later", "GNU LGPL version 3", "LGPL license"],
    "BSD": ["BSD 3-Clause License", "BSD-2-Clause", "BSD license", "simplified BSD license"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL-2.0", "Mozilla Public License, v. 2.0", "MPL 2.0 license"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-4.0", "CC BY 3.0 license"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC-BY-SA-4.0", "CC BY-SA 3.0 license"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC-BY-NC-4.0", "CC BY-NC 3.0 license"],
    "CC0": ["CC0 1.0 Universal", "CC0-1.0", "CC0 public domain dedication", "CC0 license"],
    UNKNOWN: ["Artistic License 2.0", "zlib License", "Zlib", "Academic Free License 3.0", "Microsoft Public License", "MS-PL", "SIL Open Font License 1.1",
              "OFL-1.1", "European Union Public Licence 1.2", "EUPL-1.2", "Python Software Foundation License", "PSF-2.0", "license agreement of the vendor",
              "Server Side Public License", "same license as the original", "Common Development and Distribution License", "Open Data Commons license",
              "commercial license of the company", "Business Source License", "WTFPL"],
}
#: Usual wordings of licence notices that are more than a phrase and a name.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "This project is released under the Apache 2.0 license."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "Released under the GNU GPL version 2 or later."],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License.",
             "You can redistribute this library under the terms of the GNU Lesser General Public License, version 2.1."],
    "BSD": ["Distributed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    UNKNOWN: ["This software is provided as is, without any express or implied warranty. Permission is granted to anyone to use this software for any purpose.",
              "Permission to use, copy, modify and distribute this software and its documentation for any purpose and without fee is hereby granted.",
              "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software covered by this license to use, reproduce, display, distribute, execute, and transmit the software.",
              "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, for any purpose, commercial or non-commercial, and by any means.",
              "Copying and distribution of this file, with or without modification, are permitted in any medium without royalty.",
              "Permission to copy and distribute this document in any medium, with or without fee, is granted.",
              "Use of this software is subject to the license agreement between you and the vendor.",
              "By installing this product you accept the terms of the end user license agreement.",
              "You may use, reproduce and distribute the software only as the accompanying license allows.",
              "This program and the accompanying materials are made available under the terms of the license."],
}
#: Ordinary sentences that share words with notices.
ORDINARY = ["The driver lost his license after the accident.", "This work is under review by the public.", "She renewed her driving license in the spring.",
            "He may use the file at any time.", "The terms of the contract are free of charge.", "The general public is free to visit the library.",
            "A new version of this program was released in the spring.", "The source of the river lies under the mountain.",
            "A fishing license is required at the lake.", "The bar was closed because it had no license to sell beer.",
            "The city granted permission to build the house.", "Permission to enter the park is granted by the office.",
            "The company licensed the technology to a rival.", "The software is available in the shop.", "They study at MIT and at the University of California.",
            "The common agreement was signed by both sides.", "An Apache helicopter was released to the museum.", "The commission attributed the loss to creative accounting.",
            "Copies of the report were distributed to the public.", "The work was made available to all members.", "The project is under way."]
#: A line of some length that breaks off within a sentence goes on in the next line, behind a comment sign.
_WRAPPED = r"\n(?<=[^\r\n]{20}[^\r\n.!?:;]\r?\n)[ \t]*(?:#+|\*+|//+|--+|;+)?[ \t]*(?=\S)"


def _grams(text: Column) -> Column:
    """Distinct lower-case words and pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def paragraphs(documents: DataFrame) -> DataFrame:
    """Lines of each text, wrapped ones joined, numbered from 0, with their grams; a null text has none."""
    lines = F.split(F.regexp_replace("text", _WRAPPED, " "), "\n")
    return (documents.select("doc_id", F.posexplode(lines).alias("paragraph", "line"))
            .select("doc_id", "paragraph", _grams(F.col("line")).alias("grams")))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")).alias("x")).select("x.*")


def _notices(spark: SparkSession) -> DataFrame:
    """(family, held, weight, grams) for all wordings.

    ``held`` marks those for calibration, with names of their own for other licences. A full
    wording weighs as much as a name in all phrases. Together, notices weigh about as much
    as the ordinary text of the corpus.
    """
    rows = [{"family": f, "line": t, "held": False, "weight": 6.0 * len(PHRASES)} for f, ts in NOTICES.items() for t in ts]
    rows += [{"family": _TEXT, "line": t, "held": i % 4 == 3, "weight": 6.0} for i, t in enumerate(ORDINARY)]
    rows += [{"family": f, "line": phrase.format(name), "weight": 6.0, "held": i % 4 == 3 if f == UNKNOWN else (i + k) % 4 == 3}
             for f, names in NAMES.items() for i, name in enumerate(names) for k, phrase in enumerate(PHRASES)]
    return _table(spark, rows, "family string, line string, held boolean, weight double").select("family", "held", "weight", _grams(F.col("line")).alias("grams"))


def _sharpness(scored: DataFrame) -> float:
    """The divisor of all scores with which held-out paragraphs have the best likelihood; needs ``label``, ``weight``, ``scores``."""
    tried = scored.select("label", "weight", "scores", F.explode(F.array(*map(F.lit, SHARPNESS))).alias("by"))
    top = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp((x - top) / F.col("by")))
    loss = F.log(total) - (F.col("scores")[F.col("label").cast("int")] - top) / F.col("by")
    best = tried.groupBy("by").agg(F.sum(F.col("weight") * loss).alias("loss")).orderBy("loss", "by").first()
    return best["by"]


def fit(documents: DataFrame, max_ordinary: int = MAX_ORDINARY) -> DataFrame:
    """Weights (``gram``, ``families``): how far a gram speaks for each family against ordinary text.

    ``families`` is in the order of ordinary text and ``NAMES``. Only grams of notices have
    weights. The row with the null gram is the weight of no gram.
    """
    spark = documents.sparkSession
    work_dir(spark)
    notices = _notices(spark)
    scale = 1 << 30
    share = min(1.0, max_ordinary / max(1, documents.count()))
    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < int(scale * share))
    # One paragraph of each drawn document, unless it might be a notice itself.
    ordinary = (paragraphs(some.select("doc_id", F.substring_index("text", "\n", 1).alias("text")))
                .where(~F.exists("grams", lambda g: g.rlike(MAYBE_NOTICE)))
                .select(F.lit(_TEXT).alias("family"), (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 3).alias("held"), F.lit(1.0).alias("weight"), "grams"))
    label = F.array_position(F.array(*map(F.lit, [_TEXT, *NAMES])), F.col("family")).cast("double") - 1
    # Numbers alone tell versions, not licences. The rows are few, so one task fits them fastest.
    telling = F.filter("grams", lambda g: ~g.rlike("^[0-9 ]+$"))
    rows = notices.unionByName(ordinary).withColumn("label", label).withColumn("grams", telling).repartition(1).checkpoint()
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(rows.where((F.col("family") != _TEXT) & ~F.col("held")))
    rows = vectors.transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=REGULARISATION, elasticNetParam=L1_SHARE, maxIter=60, family="multinomial").fit(rows.where("not held"))
    by = _sharpness(model.transform(rows.where("held")).select("label", "weight", vector_to_array("rawPrediction").alias("scores")))
    table, bias = model.coefficientMatrix.toArray() / by, model.interceptVector.toArray() / by
    against = [(None, bias - bias[0]), *((g, table[:, i] - table[0, i]) for i, g in enumerate(vectors.vocabulary) if table[:, i].any())]
    return _table(spark, [{"gram": g, "families": w.tolist()} for g, w in against], "gram string, families array<double>")


def scan(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """One row for each paragraph that reads like a licence notice.

    Columns: ``doc_id``, ``paragraph`` (number from 0), ``family``, ``probability`` (of the
    family; for ``unknown``, that it is a notice at all), ``template_share`` (largest share of
    a known notice's grams in the paragraph) and ``confirmed``. Null and empty texts have no
    notices. Only paragraphs whose grams could outweigh ordinary text are scored.
    """
    weights = fit(documents) if weights is None else weights
    names = [_TEXT, *NAMES]
    table = weights.collect()
    bias = next(r["families"] for r in table if r["gram"] is None)
    known = weights.where("gram is not null")
    # No family can score more than the best weight of every gram and the best weight of no gram.
    best_weights = {r["gram"]: max(r["families"]) for r in table if r["gram"] is not None and max(r["families"]) > 0}
    # Weights are rounded up by a quarter at most, so that a gram is looked up in a few sets.
    steps: dict[int, list[str]] = {}
    for gram, weight in best_weights.items():
        steps.setdefault(math.ceil(math.log(weight, 1.25)), []).append(gram)

    def weight_of(gram: Column) -> Column:
        return F.coalesce(*[F.when(gram.isin(*grams), 1.25 ** step) for step, grams in steps.items()], F.lit(0.0))

    at_most = F.aggregate(F.filter("grams", lambda g: g.isin(*best_weights)), F.lit(0.0), lambda a, g: a + weight_of(g))
    # All families together must reach the weight of ordinary text.
    rows = paragraphs(documents).where(at_most + max(bias[1:]) > -math.log(len(NAMES)) - 1e-6)
    found = rows.select("doc_id", "paragraph", F.xxhash64("grams").alias("line"), "grams", F.explode("grams").alias("gram"))
    sums = [F.sum(F.col("families")[i]).alias(f"w{i}") for i in range(len(names))]
    scored = found.join(F.broadcast(known), "gram").groupBy("doc_id", "paragraph", "line").agg(F.first("grams").alias("grams"), *sums)
    odds = F.array(*[F.exp(F.least(F.col(f"w{i}") + bias[i], F.lit(500.0))) for i in range(len(names))])
    scored = scored.select("doc_id", "paragraph", "grams", odds.alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    families = F.array(*[F.struct((F.col("odds")[i] / total).alias("p"), F.lit(n).alias("family"))
                         for i, n in enumerate(names) if n not in (_TEXT, UNKNOWN)])
    best = scored.select("doc_id", "paragraph", "grams", (1 - F.col("odds")[0] / total).alias("notice"), F.array_max(families).alias("best")).where(
        F.col("notice") >= MIN_PROBABILITY)
    sure = F.col("best.p") >= MIN_PROBABILITY
    named = best.select("doc_id", "paragraph", "grams", F.when(sure, F.col("best.family")).otherwise(UNKNOWN).alias("family"),
                        F.when(sure, F.col("best.p")).otherwise(F.col("notice")).alias("probability"))
    notices = _notices(documents.sparkSession).where(F.col("family") != _TEXT).groupBy("family").agg(F.collect_list("grams").alias("notices"))
    repeated = F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("grams"))) / F.size(n))
    return (named.join(F.broadcast(notices), "family")
            .select("doc_id", "paragraph", "family", "probability", F.array_max(repeated).alias("template_share"))
            .withColumn("confirmed", F.col("template_share") >= MIN_TEMPLATE_SHARE))

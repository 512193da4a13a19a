"""Licence notices in texts.

A passage is classified by multinomial logistic regression over its words and
word pairs. The model is fitted on templates of common notices, whole and with
words left out, and on sentences that mention licences without granting one. Its
probabilities are tempered on notices that it never saw, and a passage that no
family clearly claims, or that says it is not under a licence, is unknown. A claim counts only if the passage also contains most
of a template of that family, whatever else it says.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.llm.columns import let
from vitals.llm.tables import stored

UNKNOWN = "unknown"
#: Usual short notices of each licence family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.", "SPDX-License-Identifier: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "bsd": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.", "SPDX-License-Identifier: BSD-3-Clause"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "eclipse": ["Licensed under the Eclipse Public License 2.0.", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.", "SPDX-License-Identifier: EPL-2.0"],
    "cc-by": ["CC BY 4.0", "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["CC BY-SA 4.0", "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["CC BY-NC 4.0", "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["CC BY-ND 4.0", "Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["CC BY-NC-SA 4.0", "Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["CC BY-NC-ND 4.0", "Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc0": ["Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part of this work may be reproduced without permission."],
}
#: Sentences about licences that grant none.
OTHERS = [
    "The driver must carry a valid license at all times.",
    "A fishing license costs ten pounds a year.",
    "The new version of the public library opens in May.",
    "She asked for permission to use the source of the river.",
    "He worked for free and had no conditions.",
    "Which license should I choose for my project?",
    "The software license expires next month.",
    "The copyright office is closed on Monday.",
    "They were granted a licence to sell wine.",
    "The apache helicopter landed near the creative commons garden.",
]
#: Notices that are not learnt from, on which the confidence is set.
HELD_BACK = {
    "apache": "Distributed under the terms of the Apache License 2.0",
    "mit": "The code is available under the MIT License",
    "gpl": "Distributed under the GNU General Public License v3",
    "lgpl": "Distributed under the GNU Lesser General Public License v3",
    "agpl": "Distributed under the GNU Affero General Public License v3",
    "bsd": "The code is available under the BSD License",
    "mozilla": "Distributed under the Mozilla Public License 2.0",
    "eclipse": "Distributed under the Eclipse Public License",
    "cc-by": "Text available under the Creative Commons Attribution License",
    "cc-by-sa": "Text available under the Creative Commons Attribution-ShareAlike License",
    "cc-by-nc-sa": "Text available under CC BY-NC-SA",
    "cc-by-nd": "Text available under CC BY-ND",
    "proprietary": "Copyright 2020. All rights are reserved.",
    UNKNOWN: "Renew your driving licence before the end of the month",
}
#: Words that turn a notice into its opposite.
DENIED = r"(?i)\b(?:not|never|no longer|isn't|aren't|wasn't)\s+(?:\w+\s+){0,3}(?:licen[sc]ed|released|distributed|available|covered|published)\b"
#: A line without any of these words is not taken for a notice.
ANCHORS = ("cc by", "cc-by", "cc0", "creative commons", "licens", "licenc", "copyright", "rights", "permission", "permitted", "redistribut", "public domain")
#: Stands between a line's number and its text.
MARK = "\x01"
#: Where a passage ends in numbered lines: before and after a blank line, and after a line that ends a sentence.
PASSAGE_END = r"""\n(?=[0-9]+\x01\s*(?:\n|$))|(?<=[\x01.!?:;]["')\]]{0,2}[ \t\r]{0,9})\n"""


def _tokens(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _grams(words: list[str]) -> set[str]:
    return {*words, *(" ".join(p) for p in zip(words, words[1:]))}


def fit_licences(rounds: int = 300, copies: int = 12, seed: int = 1) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """``(classes, weights, bias)``: the weight of each word and word pair for each class, unknown last."""
    rnd, classes = random.Random(seed), [*TEMPLATES, UNKNOWN]
    thinned = lambda words: [w for w in words if rnd.random() > 0.15]
    texts = [(_tokens(t), i) for i, c in enumerate(TEMPLATES) for t in TEMPLATES[c]] + [(_tokens(t), len(TEMPLATES)) for t in OTHERS]
    rows = [(w, c) for w, c in texts for w in (w, *(thinned(w) for _ in range(copies)))]
    held = [(_tokens(t), classes.index(c)) for c, t in HELD_BACK.items()]
    vocabulary = {g: i for i, g in enumerate(sorted(set().union(*(_grams(w) for w, _ in texts))))}

    def table(rows: list) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(rows), len(vocabulary)))
        for i, (words, _) in enumerate(rows):
            x[i, [vocabulary[g] for g in _grams(words) if g in vocabulary]] = 1
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1)), np.eye(len(classes))[[c for _, c in rows]]

    def probabilities(score: np.ndarray) -> np.ndarray:
        e = np.exp(score - score.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    x, y = table(rows)
    weights, bias = np.zeros((len(vocabulary), len(classes))), np.zeros(len(classes))
    for _ in range(rounds):
        gap = (y - probabilities(x @ weights + bias)) / len(rows)
        weights += 20 * (x.T @ gap) - 1e-3 * weights
        bias += 2 * gap.sum(axis=0)
    x, y = table(held)
    loss = lambda t: -np.log((probabilities((x @ weights + bias) * t) * y).sum(axis=1) + 1e-12).mean()
    heat = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
    return classes, {g: (weights[i] * heat).tolist() for g, i in vocabulary.items()}, (bias * heat).tolist()


def licence_notices(docs: DataFrame, least: float = 0.5, contained: float = 0.75) -> DataFrame:
    """Every line or wrapped passage that reads like a licence notice.

    Returns ``doc_id``, ``line`` (its number from 0), ``family``, ``probability``
    and ``notice``. ``family`` is ``unknown`` where no family reaches ``least``,
    or where less than ``contained`` of the words and word pairs of each of the
    family's templates is there. Lines are judged alone first. Where none of a
    wrapped passage has a family but the whole has, the passage is one notice, at
    its first line with a word on licences. A null or empty text has none,
    repeated rows have theirs each time, a null ``doc_id`` stays null, other
    columns are left out, and an empty table gives no rows.
    """
    found = stored(_candidates(docs), "licence-lines")
    notices = found.select("notice").union(found.select("passage")).distinct()
    scored = stored(_classified(notices, least, contained), "licence-families")
    known = scored.where(F.col("family") != UNKNOWN)
    named = found.select("passage", "notice").distinct().join(known, "notice", "left_semi").select("passage").distinct()
    whole = known.join(named.withColumnRenamed("passage", "notice"), "notice", "left_anti").select(F.col("notice").alias("passage"), F.struct("family", "probability", "notice").alias("whole"))
    judged = found.join(scored, "notice", "left").join(whole, "passage", "left").where("whole is null or line = first_line")
    best = lambda c, otherwise: F.coalesce(F.col(f"whole.{c}"), F.col(c), F.lit(otherwise)).alias(c)
    return judged.select("doc_id", "line", best("family", UNKNOWN), best("probability", 0.0), best("notice", ""))


def _candidates(docs: DataFrame) -> DataFrame:
    """Each line with a word on licences: ``doc_id``, ``line``, ``notice``, its ``passage`` and that one's ``first_line``."""
    anchors = "(?i)" + "|".join(ANCHORS)
    numbered = F.array_join(F.transform(F.split("text", "\n"), lambda x, i: F.concat(i.cast("string"), F.lit(MARK), x)), "\n")
    passages = F.filter(F.split(numbered, PASSAGE_END), lambda x: x.rlike(anchors))
    found = docs.where(F.col("text").rlike(anchors)).select("doc_id", F.explode(passages).alias("passage"))
    number = lambda x: F.substring_index(x, MARK, 1)
    line = lambda x: F.struct(number(x).cast("int").alias("line"), x.substr(F.char_length(number(x)) + 2, F.char_length(x)).alias("notice"))
    found = found.select("doc_id", F.transform(F.split("passage", "\n"), line).alias("lines"))
    found = found.select("doc_id", F.array_join("lines.notice", "\n").alias("passage"), F.filter("lines", lambda x: x.notice.rlike(anchors)).alias("lines"))
    return found.select("doc_id", "passage", F.get("lines.line", F.lit(0)).alias("first_line"), F.inline("lines"))


def _classified(notices: DataFrame, least: float, contained: float) -> DataFrame:
    """``notice``, ``family`` and ``probability`` of different texts, without those that have no known word."""
    classes, weights, bias = fit_licences()
    words = F.array_remove(F.split(F.lower("notice"), "[^a-z0-9]+"), "")
    pairs = lambda w: F.array_compact(F.transform(w, lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1))))
    grams = F.array_distinct(let(words, lambda w: F.concat(w, pairs(w))))
    templates = [(family, sorted(_grams(_tokens(t)))) for family in TEMPLATES for t in TEMPLATES[family]]
    there = [F.when(F.size(F.array_intersect("grams", F.array(*map(F.lit, t)))) >= contained * len(t), F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, t)).alias("grams"))) for family, t in templates]
    notices = notices.select("notice", grams.alias("grams")).withColumn("there", F.array_compact(F.array(*there)))
    # Beside a template, the other words of a long passage say nothing about the family.
    telling = F.when(F.size("there") > 0, F.array_intersect("grams", F.flatten("there.grams"))).otherwise(F.col("grams"))

    model = notices.sparkSession.createDataFrame(list(weights.items()), "gram string, weights array<double>")
    scored = notices.select("notice", F.col("there.family").alias("families"), F.explode(telling).alias("gram")).join(model, "gram")
    total = [F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(len(classes))]
    scored = scored.groupBy("notice").agg(F.first("families").alias("families"), F.count("*").alias("n"), *total)
    odds = F.array(*(F.exp(F.col(f"w{i}") / F.sqrt("n") + b) for i, b in enumerate(bias)))
    share = let(odds, lambda o: F.transform(o, lambda x: x / F.aggregate(o, F.lit(0.0), lambda a, y: a + y)))
    scored = scored.withColumn("shares", share).withColumn("probability", F.array_max("shares"))
    scored = scored.withColumn("family", F.array(*map(F.lit, classes))[F.array_position("shares", F.col("probability")).cast("int") - 1])
    sure = (F.col("probability") >= least) & F.array_contains("families", F.col("family")) & ~F.col("notice").rlike(DENIED)
    return scored.select("notice", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "probability")

"""Licence notices in documents, paragraph by paragraph.

A logistic regression over sparse word and word-pair counts tells licence
families from one another and from everything else. It is trained on the
standard notices below, whole and shortened at either end, against sentences
that only sound like them and a bounded sample of the collection's own
paragraphs. It judges every paragraph, by the words and pairs that these notices
and sentences have. A paragraph stays unknown below a probability that hardly any
such text reached in samples held back from training. What is left is compared with the
family's notices word pair by word pair, which confirms it or not.

Everything runs on DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SAMPLE = 500  # documents whose first paragraphs are samples of unknown text
HELD_BACK_SHARE = 0.99  # of held-back unknown texts that stay below the limit
HIGHEST_LIMIT = 0.9
CONFIRMED = 0.6  # share of a paragraph's word pairs that the family's notices must hold

# The usual short notices of each licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without permission.",
    ),
}
# What short notices call each licence.
NAMES = {
    "apache": ("the Apache License 2.0", "Apache-2.0"),
    "bsd": ("the BSD License", "the BSD 3-Clause License"),
    "cc-by": ("CC BY 4.0", "CC-BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("CC BY-NC 4.0", "CC-BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "cc-by-sa": ("CC BY-SA 4.0", "CC-BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "gpl": ("the GNU GPL, version 3", "the GPL v3", "GPLv3", "the GNU General Public License"),
    "mit": ("the MIT License", "MIT terms"),
    "mpl": ("the MPL 2.0", "the Mozilla Public License 2.0"),
}
NOTICES = {family: (*notices, *(f"{verb} under {name}." for name in NAMES.get(family, ())
                                for verb in ("Licensed", "Released", "Distributed", "Published", "Available")))
           for family, notices in NOTICES.items()}
# Sentences with the same words that grant or reserve nothing.
NEAR_MISSES = (
    "He lost his driving license on the way to work.",
    "The fishing licence costs ten pounds a year and is valid for one lake.",
    "Workers fight for their rights in every general election.",
    "The table was reserved for all guests at eight.",
    "She asked for permission to use the public library.",
    "An apache helicopter landed near the river.",
    "The museum shows the work of a free artist under glass.",
    "Version 2.0 of the report is in the file.",
    "Copyright law is taught in the third year.",
    "All the general terms of this work were met.",
    "Students at MIT released the results on Monday.",
    "The software may be bought by any person with a license plate.",
)
# Paragraphs with one of these may be notices, so they are no samples of unknown text.
DOUBTFUL = (r"(?i)licen[cs]|copyright|rights|permission|permitted|creative commons|cc[ -]by"
            r"|\b(?:gnu|[al]?gpl\w*|mpl|bsd|apache|mozilla)\b|(?-i:\bMIT\b)")
WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"


@dataclass
class Model:
    families: list[str]
    classifier: LogisticRegressionModel
    least: float  # probability from which a family counts


def vocabulary() -> list[str]:
    """All words and word pairs of the notices and near misses."""
    terms = set()
    for sentence in (*(n for notices in NOTICES.values() for n in notices), *NEAR_MISSES):
        words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", sentence.lower())
        terms.update(words, map(" ".join, zip(words, words[1:])))
    return sorted(terms)


def word_pairs(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))


def with_features(paragraphs: DataFrame) -> DataFrame:
    """``paragraph`` with ``pairs`` and which words and pairs of the vocabulary it has."""
    words = F.regexp_extract_all(F.lower("paragraph"), F.lit(f"({WORD})"))
    split = paragraphs.withColumn("words", words).withColumn(
        "pairs", F.when(F.size("words") > 1, word_pairs(F.col("words"))).otherwise(F.array().cast("array<string>")))
    known = CountVectorizerModel.from_vocabulary(vocabulary(), inputCol="terms", outputCol="features").setBinary(True)
    return known.transform(split.withColumn("terms", F.concat("words", "pairs"))).drop("terms", "words")


def labelled_samples(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``paragraph``, ``family`` and ``held_back``: notices, near misses and the collection's own text."""
    rows = []
    for family, notices in [*NOTICES.items(), (UNKNOWN, NEAR_MISSES)]:
        for notice in notices:
            words = notice.split()
            spare = len(words) // 5
            for start in range(spare + 1):
                for end in range(spare + 1 - start):
                    rows.append((" ".join(words[start:len(words) - end]), family, (start + end) % 3 == 2))
    # A share of all texts by hash comes first, each text once, so that only a few are sorted.
    share = min(1.0, 4 * sample / max(docs.count(), 1))
    own = (docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
           .where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("hash"), F.lit(1_000_000_000)) < int(share * 1_000_000_000)))
           .select("hash", F.substring_index("text", "\n", 1).alias("paragraph")).distinct()
           .where(~F.col("paragraph").rlike(DOUBTFUL))
           .orderBy("hash", "paragraph").limit(sample)
           .select("paragraph", F.lit(UNKNOWN).alias("family"), (F.pmod("hash", F.lit(3)) == 2).alias("held_back")))
    return docs.sparkSession.createDataFrame(rows, "paragraph string, family string, held_back boolean").union(own)


def fit(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Model:
    """Train on the labelled samples and set the limit for unknown on those held back."""
    families = [UNKNOWN, *NOTICES]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    samples = with_features(labelled_samples(docs, text, sample)).withColumn("label", number.cast("double")).coalesce(1).cache()
    classifier = LogisticRegression(family="multinomial", regParam=0.0005, maxIter=25).fit(
        samples.where("NOT held_back"))
    strongest = F.array_max(F.slice(vector_to_array("probability"), 2, len(NOTICES)))
    reached = classifier.transform(samples.where("held_back AND label = 0")).agg(
        F.percentile(strongest, F.lit(HELD_BACK_SHARE))).first()[0]
    samples.unpersist()
    return Model(families, classifier, min(HIGHEST_LIMIT, max(0.5, (reached or 0.0) + 0.01)))


def find_licenses(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence notice: ``doc_id``, ``paragraph_no`` (from 0),
    ``family``, ``probability``, ``confirmed`` and the ``paragraph``.

    Documents without a notice, NULL and empty texts have no row.
    """
    lines = (docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")))
             .select("doc_id", F.col("pos").alias("paragraph_no"), F.col("col").alias("paragraph"))
             .where("paragraph <> ''"))
    scored = model.classifier.transform(with_features(lines))
    # As a table of one row, else the filter below would classify every paragraph several times.
    scored = scored.select("doc_id", "paragraph_no", "paragraph", "pairs", F.inline(F.array(F.struct(
        F.col("prediction").cast("int").alias("family_no"), F.array_max(vector_to_array("probability")).alias("probability")))))
    family = F.get(F.array(*map(F.lit, model.families)), F.col("family_no"))
    notices = F.create_map(*(x for name, pairs in notice_pairs(docs.sparkSession).items() for x in (F.lit(name), F.array(*map(F.lit, pairs)))))
    shared = F.size(F.array_intersect("pairs", notices[F.col("family")])) / F.size(F.array_distinct("pairs"))
    return (scored.where((F.col("family_no") > 0) & (F.col("probability") >= model.least)).withColumn("family", family)
            .select("doc_id", "paragraph_no", "family", "probability",
                    F.coalesce(shared >= CONFIRMED, F.lit(False)).alias("confirmed"), "paragraph"))


def notice_pairs(spark: SparkSession) -> dict[str, list[str]]:
    """The word pairs of each family's notices."""
    notices = spark.createDataFrame([(f, n) for f, all_of in NOTICES.items() for n in all_of], "family string, paragraph string")
    rows = with_features(notices).select("family", F.explode("pairs").alias("pair")).distinct().collect()
    return {family: sorted(r["pair"] for r in rows if r["family"] == family) for family in NOTICES}

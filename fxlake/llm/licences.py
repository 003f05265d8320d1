"""Licence statements in documents, found by a trained paragraph classifier, in DataFrame operations only.

A sparse logistic regression over word n-grams tells licence families from ordinary text. It learns from the statements below
and from the ordinary paragraphs of all documents; half of these are kept aside to calibrate how sure it must be. A
named family must also share enough words with one of its statements; what passes only the first test is `unknown`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.storage import stored

#: How each family is usually stated. Order gives the class numbers; 0 is no licence.
STATEMENTS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the Apache License Version 2.0",
                   "Released under the Apache 2.0 license", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "Released under the BSD 3-Clause License",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
              "Licensed under the Creative Commons Attribution License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work",
            "Released into the public domain under CC0 1.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Licensed under the GPL v3", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["under the terms of the GNU Lesser General Public License", "Licensed under the LGPL, version 2.1"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License", "Licensed under the MPL 2.0"],
    "proprietary": ["All rights reserved", "Copyright by the author, all rights reserved"],
}
FAMILIES = list(STATEMENTS)
UNKNOWN = "unknown"
#: All ordinary text together weighs at most as much as this many paragraphs, or a large collection would outweigh the statements.
ORDINARY_WEIGHT = 5000
_TERMS = "SELECT *, concat(words, pairs) AS terms FROM __THIS__"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its number, from 0), text and words of every line that has a word."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "text"))
    return lines.withColumn("words", _words(F.col("text"))).filter(F.size("words") > 0)


def _statements(spark: SparkSession) -> DataFrame:
    """class, text and words of each statement."""
    rows = [F.struct(F.lit(FAMILIES.index(family) + 1.0).alias("class"), F.lit(text).alias("text"))
            for family, texts in STATEMENTS.items() for text in texts]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*").withColumn("words", _words(F.col("text")))


def _ordinary(docs: DataFrame) -> DataFrame:
    """The paragraphs that don't speak of rights at all."""
    return paragraphs(docs).filter(~F.lower("text").rlike(r"licen|copyright|public domain|spdx|rights\s+reserved"))


def fit_licence_model(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the certainty that 99.9 percent of the ordinary paragraphs set aside stay below.

    Every paragraph of `docs` counts. Those with the same terms are learned as one row with their number as its weight.
    """
    docs = docs.filter("text is not null").select("doc_id", "text")
    statements = _statements(docs.sparkSession)
    # A statement also occurs amid other words, so each is learned with a few ordinary beginnings and ends, too.
    around = (_ordinary(docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(16)).orderBy(F.xxhash64("text")).limit(8)
              .select(F.slice("words", 1, 6).alias("around")))
    amid = statements.crossJoin(F.broadcast(around)).select("class", F.concat("around", "words", "around").alias("words"))
    pairs, terms = NGram(n=2, inputCol="words", outputCol="pairs"), SQLTransformer(statement=_TERMS)
    # Only words and pairs that some statement has can speak for a licence; ordinary text shows how much each says.
    vocabulary = terms.transform(pairs.transform(statements)).select(F.explode("terms").alias("term")).distinct().orderBy("term")
    features = PipelineModel([pairs, terms, CountVectorizerModel.from_vocabulary(
        [row[0] for row in vocabulary.collect()], "terms", "features").setBinary(True)])
    ordinary = stored(features.transform(_ordinary(docs)).groupBy("features", (F.xxhash64("text") % 2 == 0).alias("learned"))
                      .agg(F.count(F.lit(1)).alias("n")), "ordinary-paragraphs")
    total = ordinary.filter("learned").agg(F.sum("n")).first()[0] or 1
    learned = (features.transform(statements.select("class", "words").unionByName(amid)).select("class", "features", F.lit(3.0).alias("weight"))
               .unionByName(ordinary.filter("learned").select(F.lit(0.0).alias("class"), "features",
                                                              (F.col("n") * min(1.0, ORDINARY_WEIGHT / total)).alias("weight"))))
    classifier = LogisticRegression(labelCol="class", weightCol="weight", regParam=0.002, maxIter=60, family="multinomial").fit(
        stored(learned, "licence-training"))
    # Rounded up, so that the percentile keeps a bounded number of values.
    aside = classifier.transform(ordinary.filter("not learned")).select(
        (F.ceil((1 - vector_to_array("probability")[0]) * 1e6) / 1e6).alias("p"), "n")
    sure = aside.agg(F.percentile("p", 0.999, F.col("n"))).first()[0]
    return PipelineModel([*features.stages, classifier]), max(0.5, sure or 0.0)


def licence_statements(docs: DataFrame, model: PipelineModel, certainty: float, overlap: float = 0.6) -> DataFrame:
    """The licence statements among the paragraphs of (doc_id, text); other columns are ignored.

    Returns doc_id, paragraph, text, family, probability (that it states a licence) and template_overlap: the share of a
    statement's words that the paragraph has, for the closest statement of the likeliest family. Below `overlap` the
    family is `unknown`. Null and empty texts have no paragraphs; repeated documents each get their rows.
    """
    scored = model.transform(paragraphs(docs)).withColumn("p", vector_to_array("probability"))
    likeliest = F.array_position(F.slice("p", 2, len(FAMILIES)), F.array_max(F.slice("p", 2, len(FAMILIES)))).cast("int")
    templates = (_statements(docs.sparkSession).groupBy(F.col("class").cast("int").alias("likeliest"))
                 .agg(F.collect_list(F.array_distinct("words")).alias("templates")))  # one row for each family
    found = (scored.filter(1 - F.col("p")[0] >= certainty).withColumn("likeliest", likeliest)
             .join(F.broadcast(templates), "likeliest")
             .withColumn("template_overlap", F.array_max(F.transform(
                 "templates", lambda t: F.size(F.array_intersect(t, "words")) / F.size(t)))))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("likeliest"))
    return found.select("doc_id", "paragraph", "text", F.when(F.col("template_overlap") >= overlap, family).otherwise(UNKNOWN).alias("family"),
                        (1 - F.col("p")[0]).alias("probability"), "template_overlap")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return licence_statements(docs, *fit_licence_model(docs))

"""Licence notices in documents, by family.

A logistic regression over word n-grams, trained on the notices below, names the
family of each paragraph that speaks of licences. A notice of no family that it
knows is ``unknown``: its probability stays under a level set on such notices. A named family must also
share most words with one of its templates. Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN, NONE = "unknown", "none"
SIMILARITY = 0.7
# Usual notices of each family, in the words of the licences or of their stewards' instructions.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0", "Released under the AGPL version 3 license."],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "You may not use this file except in compliance with the Apache License."],
    "BSD": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC0": ["Released under the CC0 1.0 license.", "Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright under Creative Commons Zero.", "SPDX-License-Identifier: CC0-1.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0", "This program is free software: you can redistribute it under the terms of the GNU General Public License."],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0", "Released under the LGPL version 3 license."],
    "MIT": ["Released under the MIT License.", "SPDX-License-Identifier: MIT", "Licensed under the MIT license.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."],
    "MPL": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0", "Licensed under the Mozilla Public License 2.0."],
}
# Notices that name no listed family, and sentences that only use the words.
OTHER = {
    UNKNOWN: ["All rights reserved. No license is granted.", "Licensed under the terms of the vendor agreement.", "Released under a proprietary license.", "Copyright by the author. Permission of the publisher is required.", "This work is licensed under the house license, version 1.", "Use of this text is subject to the license of the archive."],
    NONE: ["He lost his driving license last week.", "The shop needs a license to sell wine.", "The warranty covers repairs for two years.", "She asked for permission to leave early.", "The poet took some license with the facts.", "A fishing license costs ten dollars."],
}
# Every notice has one of these words or names, so text without them is not looked at further.
SPEAKS_OF_LICENCES = r"(?i)licen[cs]e|copyright|permission|redistribution|public domain|warranty"
NAMES_A_LICENCE = r"\b(?:[AL]?GPL|MIT|Apache|BSD|CC[ -]BY|CC0|MPL|SPDX|Creative Commons|(?:General|Mozilla) Public)\b"
# A passage ends at a blank line, or at a line that ends a sentence.
PASSAGE_END = r"[.!?:;]\s*$"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def notices(spark: SparkSession) -> DataFrame:
    """``family``, ``label`` (its number), ``words`` and ``checked`` (kept for calibration) of all examples."""
    families = [*NOTICES, *OTHER]
    rows = [F.struct(F.lit(name).alias("family"), F.lit(float(families.index(name))).alias("label"), F.lit(text).alias("text"), F.lit(i % 3 == 2 and name == UNKNOWN).alias("checked")) for name, texts in (NOTICES | OTHER).items() for i, text in enumerate(texts)]
    return spark.range(1).select(F.inline(F.array(*rows))).select("family", "label", _words("text").alias("words"), "checked")


def trained(examples: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which a family counts.

    It learns from each notice and from copies that lack a word which several
    families use, so that the words that tell families apart count most.
    """
    used = examples.where("NOT checked").select("label", "words")
    common = used.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.countDistinct("label").alias("n")).where("n > 2").agg(F.collect_list("word").alias("common"))
    lacking = F.explode(F.array_append(F.array_distinct(F.array_intersect("words", "common")), F.lit("")))
    copies = used.join(F.broadcast(common)).select("label", "words", lacking.alias("gap")).select("label", F.array_remove("words", F.col("gap")).alias("words"))
    stages = [NGram(n=2, inputCol="words", outputCol="pairs")]
    stages += [HashingTF(numFeatures=1024, binary=True, inputCol=c, outputCol=f"{c}_found") for c in ("words", "pairs")]
    stages += [VectorAssembler(inputCols=["words_found", "pairs_found"], outputCol="features"), LogisticRegression(regParam=0.002, maxIter=40)]
    model = Pipeline(stages=stages).fit(copies)
    level = predicted(model, examples.where("checked")).agg(F.max("probability")).first()[0]
    return model, min(0.9, max(0.4, level or 0.0))


def predicted(model: PipelineModel, paragraphs: DataFrame) -> DataFrame:
    """Add the likeliest listed ``family``, its ``probability``, and whether plain text (``prose``) is likelier than a notice."""
    names, n = F.array(*map(F.lit, NOTICES)), len(NOTICES)
    p = paragraphs.drop("family").transform(model.transform).withColumn("p", vector_to_array("probability"))
    p = p.withColumns({"listed": F.slice("p", 1, n), "prose": F.col("p")[n + 1] > 0.5})
    p = p.withColumn("probability", F.array_max("listed"))
    return p.withColumn("family", names[(F.array_position("listed", F.col("probability")) - 1).cast("int")])


def license_notices(documents: DataFrame) -> DataFrame:
    """Licence notices of each document, looked for in lines and in passages.

    A passage is a run of lines up to a blank one or to the end of a sentence. Where none of its lines
    is a notice of a known family, but all of them together are, the notice is the passage.

    ``documents``: ``doc_id``, ``text``. Returns one row per document: ``doc_id``, ``licenses`` (the
    different families in order, with ``unknown`` for unlisted ones) and ``notices`` (``line_no``
    of its first line, from 0, ``family``, ``probability``, ``similarity`` to the closest template). Documents without a
    notice, null and empty texts have empty lists. Rows that share a doc_id share their notices.
    """
    spark = documents.sparkSession
    examples = notices(spark)
    model, level = trained(examples)
    speaks = lambda text: F.col(text).rlike(SPEAKS_OF_LICENCES) | F.col(text).rlike(NAMES_A_LICENCE)
    split = documents.where(speaks("text")).select("doc_id", F.xxhash64("text").alias("row"), F.split("text", "\n").alias("lines"))
    ends = F.filter(F.transform("lines", lambda x, i: F.when(x.rlike(PASSAGE_END) | ~x.rlike(r"\S"), i)), lambda i: i.isNotNull())
    ends = F.array_distinct(F.concat(ends, F.array(F.size("lines") - 1)))
    bounds = F.transform(ends, lambda end, i: F.struct(F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1).alias("start"), end.alias("end")))
    passages = split.select("doc_id", "row", "lines", F.explode(bounds).alias("at")).select("doc_id", "row", F.col("at.start").alias("passage"), F.slice("lines", F.col("at.start") + 1, F.col("at.end") - F.col("at.start") + 1).alias("lines"))
    passages = passages.withColumn("whole", F.array_join("lines", " ")).where(speaks("whole"))
    texts = F.transform("lines", lambda x, i: F.struct((F.col("passage") + i).alias("line_no"), x.alias("line"), F.lit(False).alias("joined")))
    whole = F.array(F.struct(F.col("passage").alias("line_no"), F.col("whole").alias("line"), F.lit(True).alias("joined")))
    texts = passages.select("doc_id", "row", "passage", F.inline(F.when(F.size("lines") > 1, F.concat(texts, whole)).otherwise(texts))).where(speaks("line"))
    found = predicted(model, texts.select("doc_id", "row", "passage", "line_no", "joined", F.col("line").rlike(SPEAKS_OF_LICENCES).alias("speaks"), _words("line").alias("words")))
    templates = examples.where(~F.col("family").isin(*OTHER)).groupBy("family").agg(F.collect_list("words").alias("templates"))
    shared = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "words")) / F.size(F.array_distinct(t))))
    confirmed = found.join(F.broadcast(templates), "family").withColumn("similarity", shared)
    sure = (F.col("probability") > level) & (F.col("similarity") >= SIMILARITY)
    in_passage = Window.partitionBy("doc_id", "row", "passage")
    judged = confirmed.withColumn("sure", sure).where("sure OR (speaks AND NOT prose)")
    judged = judged.withColumns({"by_line": F.max(F.expr("sure AND NOT joined")).over(in_passage), "by_passage": F.max(F.expr("sure AND joined")).over(in_passage)})
    kept = judged.where("joined = (by_passage AND NOT by_line)").withColumn("family", F.when(F.col("sure"), F.col("family")).otherwise(UNKNOWN))
    notice = F.struct("line_no", "family", "probability", "similarity")
    by_document = kept.groupBy("doc_id").agg(F.sort_array(F.collect_set("family")).alias("licenses"), F.sort_array(F.collect_list(notice)).alias("notices"))
    joined = documents.select("doc_id").alias("d").join(by_document.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")), "left")
    return joined.select("d.doc_id", *(F.coalesce(c, F.from_json(F.lit("[]"), by_document.schema[c].dataType)).alias(c) for c in ("licenses", "notices")))

"""License scan by diagonal voting.

Rolling word hashes of every text are joined to the positions where the license
templates have the same words.  Matches of one passage share the offset between
text and template, its diagonal, so the votes per diagonal show where a template
stands, even with words changed in between.  Neighbouring diagonals are merged to
bridge inserted or missing words, and the spans found are verified by how much of
the template they hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.tables import read_table, settled
from martworks.llm.word_grams import count_words, same_words, word_grams, words_of


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    gram: int  # words per hash
    phrase: bool = False  # a phrase counts only where all its words stand together


# Names of licenses, and the wording of their usual notices.
TEMPLATES = [
    Template("mit", "mit license", 2, True),
    Template("apache", "apache license", 2, True),
    Template("gpl", "general public license", 3, True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", 3),
    Template("apache", "you may not use this file except in compliance with the License", 3),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU", 3),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", 3),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", 3),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", 3),
    Template("cc-by", "licensed under a Creative Commons Attribution", 3),
    Template("cc-by-nc", "licensed under CC BY-NC", 3),
]
SLACK = 4
COVERAGE = 0.6


def template_positions(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """One row per template position: its hash, the template's number, text and number of hashes."""
    rows = [(k, t.label, t.text, t.gram, t.phrase) for k, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, text string, size int, phrase boolean")
    table = table.withColumn("words", words_of(F.col("text")))
    grams = word_grams(table, sorted({t.gram for t in templates})).where("length = size")
    return grams.select(
        "gram", "size", "template", "label", "phrase",
        F.col("at").alias("place"), F.expr("size(words) - size + 1").alias("places"), F.col("words").alias("wording"),
    )


def license_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", templates: list[Template] = TEMPLATES) -> DataFrame:
    """Verified template spans: ``id``, ``label``, ``phrase``, ``first``, ``last`` (words from 0) and ``coverage``."""
    positions = template_positions(docs.sparkSession, templates)
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    matches = (
        word_grams(texts, sorted({t.gram for t in templates}))
        .join(F.broadcast(positions), "gram")  # as many rows as the templates have words
        .where("length = size AND " + same_words("slice(words, at + 1, size)", "slice(wording, place + 1, size)"))
        .select("id", "template", "label", "phrase", "places", "size", "at", "place")
    )
    diagonals = matches.groupBy("id", "template", "label", "phrase", "places", "size", F.expr("at - place").alias("diagonal")).agg(
        F.min("at").alias("first"), F.max(F.expr("at + size - 1")).alias("last"), F.collect_set("place").alias("held")
    )
    order = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > SLACK)
    merged = (
        diagonals.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(order))
        .groupBy("id", "template", "label", "phrase", "places", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_list("held")).alias("held"))
    )
    coverage = F.size(F.array_distinct("held")) / F.col("places")
    return (
        merged.withColumn("coverage", coverage)
        .where(F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE))
        .select("id", "label", "phrase", "first", "last", "coverage")
    )


def license_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", templates: list[Template] = TEMPLATES) -> DataFrame:
    """One row per document with its license phrases and notices.

    ``n_base`` counts the places of license names, ``first_word`` and ``last_word``
    are the smallest and largest start among them (NULL without any), and
    ``base_labels`` their licenses; ``labels`` adds those of notices and ``score`` is
    the best coverage of a template.  A NULL text has no words.  Rows that repeat an
    id share the spans of all its rows.
    """
    spans = settled(license_spans(docs, id_col=id_col, text_col=text_col, templates=templates)).distinct()
    own = F.when(F.col("phrase"), F.col("first"))
    found = spans.groupBy("id").agg(
        F.count(own).alias("n_base"),
        F.min(own).cast("long").alias("first_word"),
        F.max(own).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    rows = docs.select(F.col(id_col).alias("own_id"), count_words(F.col(text_col)).alias("n_words"))
    return rows.join(found, F.col("own_id").eqNullSafe(F.col("id")), "left").select(
        F.col("own_id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def run_license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document of a corpus for license names and notices."""
    return license_report(read_table(spark, folder, "documents"))

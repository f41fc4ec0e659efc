"""License notices inside documents.

Phrases that name a license are counted where their words stand side by side. Longer
notices are found by diagonal voting: every run of four words of every document is joined
to the positions where the notices have it, and each match votes for the diagonal
"position in the text minus position in the notice". A copied notice puts its votes on one
diagonal, or on a few neighbouring ones if words were added or left out; these are merged.
Parts that follow each other in both the text and the notice are one span, and a span
counts if it holds enough of the notice.

Everything is built from SQL functions; the notices are small and broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.sql_words import NOT_ALNUM, lower_ascii, split_words, with_run_hashes

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common license notices, by label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
           "was not distributed with this file, You can obtain one at",
}
RUN = 4
#: Diagonals at most this far apart belong to one part of a notice.
MOST_SHIFT = 4
#: Most words between two parts of one span, as a share of the notice's runs.
MOST_GAP = 0.5
#: Share of a notice's runs that a span must hold.
LEAST_SHARE = 0.5


def phrase_places(words: Column) -> Column:
    """``(at, label)`` of every place where a phrase's words stand side by side."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        matches = lambda word, i: reduce(
            Column.__and__, [F.coalesce(F.get(words, i + k) == p, F.lit(False)) for k, p in enumerate(parts[1:], 1)], word == parts[0])
        marked = F.transform(words, lambda word, i: F.when(matches(word, i), F.struct(i.alias("at"), F.lit(label).alias("label"))))
        return F.filter(marked, lambda m: m.isNotNull())

    return F.concat(*(places(p, label) for p, label in PHRASES.items()))


def notice_runs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """``(run, notice, notice_at, runs)`` of every run of words in the notices."""
    texts = spark.createDataFrame(list(notices.items()), "notice string, text string")
    hashed = with_run_hashes(texts.select("notice", split_words(lower_ascii(F.col("text")), NOT_ALNUM).alias("words")), 2)
    return hashed.select("notice", F.size("runs_4").alias("runs"), F.posexplode("runs_4").alias("notice_at", "run"))


def notice_spans(worded: DataFrame, notices: dict[str, str]) -> DataFrame:
    """``(row_key, notice, first_word, last_word, share)`` of every notice found in ``row_key, words``."""
    # The outer form keeps Spark from filtering on, and so computing again, what is exploded.
    runs = with_run_hashes(worded.select("row_key", "words"), 2).select("row_key", F.posexplode_outer("runs_4").alias("at", "run"))
    votes = (runs.join(F.broadcast(notice_runs(worded.sparkSession, notices)), "run")
             .groupBy("row_key", "notice", "runs", (F.col("at") - F.col("notice_at")).alias("diagonal"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("notice_at").alias("held")))
    along = Window.partitionBy("row_key", "notice").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MOST_SHIFT, F.lit(True))
    parts = (votes.withColumn("opens", far.cast("int")).withColumn("part", F.sum("opens").over(along))
             .groupBy("row_key", "notice", "runs", "part")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                  F.array_distinct(F.flatten(F.collect_list("held"))).alias("held")))
    onward = Window.partitionBy("row_key", "notice").orderBy("first", "part")
    before = lambda column: F.lag(column).over(onward)
    follows = ((F.col("first") > before("last")) & (F.array_min("held") > before(F.array_max("held")))
               & (F.col("first") - before("last") - RUN <= MOST_GAP * F.col("runs")))
    return (parts.withColumn("opens", (~F.coalesce(follows, F.lit(False))).cast("int"))
            .withColumn("span", F.sum("opens").over(onward))
            .groupBy("row_key", "notice", "runs", "span")
            .agg(F.min("first").alias("first_word"), (F.max("last") + RUN - 1).alias("last_word"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"))
            .withColumn("share", F.col("held") / F.col("runs")).where(F.col("share") >= LEAST_SHARE)
            .select("row_key", "notice", "first_word", "last_word", "share"))


def scan(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of every row of ``documents``.

    ``score`` is 1 where a phrase names a license, else the largest share of a notice
    found, else 0. Null and empty texts have no words and no labels; repeated rows each
    give a row.
    """
    worded = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                              lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    worded = worded.select("doc_id", "row_key", F.contains("text", F.lit("license")).alias("likely"),
                           split_words(F.col("text"), NOT_ALNUM).alias("words"))
    found = (notice_spans(worded, notices or NOTICES).groupBy("row_key")
             .agg(F.collect_set("notice").alias("notices"), F.max("share").alias("share")))
    empty = F.array().cast("array<string>")
    based = (worded.withColumn("places", F.when(F.col("likely"), phrase_places(F.col("words"))))
             .select("doc_id", "row_key", F.size("words").cast("long").alias("n_words"),
                     F.transform("places", lambda p: p["at"]).alias("at"),
                     F.coalesce(F.transform("places", lambda p: p["label"]), empty).alias("labels")))
    return based.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.size("labels").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"), F.array_max("at").cast("long").alias("last_word"),
        _joined(F.col("labels")).alias("base_labels"),
        _joined(F.concat("labels", F.coalesce("notices", empty))).alias("labels"),
        F.when(F.size("labels") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))

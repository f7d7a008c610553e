"""Find license statements: known phrases, and text close to a known notice.

Phrases are counted wherever their words stand consecutively.  Notices are found
by a set-similarity join of the corpus's text blocks with a list of notice texts.
A block is a line, or a run of consecutive words about as long as the notice,
which may span line breaks, since notices are often wrapped.  It matches when it
holds at least ``CONTAINMENT`` of a notice's distinct words.
The join is exact.  Words are ordered by how many documents hold them, rarest
first.  A match needs k words of a notice with n, so it must share one of the
notice's n - k + 1 rarest (prefix filter), and stand in a document with k words of
the notice at all (length filter).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagelens.llm.texts import count_words, let, spaced_words
from engagelens.workspace import Workspace

CONTAINMENT = 0.9
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences of public license notices, with the label each one stands for.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
]


def search_words(text: Column) -> Column:
    """``spaced_words`` in lower case, for comparing with ASCII phrases.

    The Kelvin sign is the one character beyond ASCII whose lower case is an
    ASCII letter; it is set apart so that it never reads as a ``k``.
    """
    return F.lower(F.replace(spaced_words(text), F.lit("K"), F.lit("å")))


def phrase_places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of a phrase, and the word index of its first and last."""
    held = words.contains(f" {phrase} ")
    before = F.substring_index(words, f" {phrase} ", 1)
    after = F.substring_index(words, f" {phrase} ", -1)
    spaces = lambda part: F.length(F.regexp_replace(part, "[^ ]+", "")).cast("long")
    return (F.when(held, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0).cast("long"),
            F.when(held, spaces(before)),
            F.when(held, count_words(words) - spaces(after) - len(phrase.split())))


def scan_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word and base_labels.

    Without a phrase the places are null and the labels empty; so for null texts.
    """
    words = F.col("words")
    found = [(label, *phrase_places(words, phrase)) for phrase, label in phrases.items()]
    none = F.lit(None).cast("long")
    return docs.select("doc_id", search_words(F.col("text")).alias("words")).select(
        "doc_id", count_words(words).alias("n_words"), sum((n for _, n, _, _ in found), F.lit(0)).alias("n_base"),
        F.least(none, none, *[first for _, _, first, _ in found]).alias("first_word"),
        F.greatest(none, none, *[last for _, _, _, last in found]).alias("last_word"),
        F.array_distinct(F.array_compact(F.array(*[F.when(n > 0, label) for label, n, _, _ in found])))
        .alias("base_labels"))


def notice_words(notices: list[tuple[str, str]]) -> list[list[str]]:
    """Lower-case words of each notice in order."""
    return ["".join(c if c.isalnum() else " " for c in text.lower()).split() for _, text in notices]


def most_shared(word: Column) -> Column:
    """Most distinct words of a notice in one block of a document around ``word``.

    Blocks are the document's lines and its runs of ``span`` words.  A run is only
    tried where the words within reach of ``word`` hold enough of the notice.
    """
    shared = lambda block: F.size(F.array_intersect(block, F.col("notice_words")))
    lines = F.transform(F.split("text", "\n"), lambda line: shared(F.split(search_words(line), " ")))
    span = F.col("span")
    runs = lambda near: F.when(shared(near) >= F.col("need"), F.array_max(F.transform(
        F.sequence(F.lit(1), F.size(near)), lambda i: shared(F.slice(near, i, span)))))
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w == word, i + 1)))
    around = F.transform(places, lambda i: let(
        F.slice("words", F.greatest(i - span + 1, F.lit(1)), F.least(i, span) + span - 1), runs))
    return F.greatest(F.array_max(lines), F.array_max(around))


def match_notices(docs: DataFrame, workspace: Workspace, notices: list[tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Every notice that some block of a document holds enough of: doc_id, notice, label, score.

    ``score`` is the largest share of the notice's words found in one block.  The
    frequencies that are collected and the index that is broadcast have one entry
    per notice word.
    """
    spark, texts = docs.sparkSession, notice_words(notices)
    vocabulary = sorted(set().union(*texts))
    words = F.split(search_words(F.col("text")), " ")
    literals = lambda values: F.array(*[F.lit(v) for v in values])
    counts = {r.word: r.n for r in docs.select(F.explode(F.array_intersect(words, literals(vocabulary))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per notice word at most
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    entries = []
    for number, text in enumerate(texts):
        ordered = sorted(set(text), key=rank.get)
        need, span = math.ceil(containment * len(ordered)), math.ceil(len(text) / containment)
        entries += [(w, number, notices[number][0], ordered, need, span)
                    for w in ordered[:len(ordered) - need + 1]]
    index = spark.createDataFrame(entries, "word string, notice int, label string, notice_words array<string>, "
                                           "need int, span int")
    prefix = literals(sorted({e[0] for e in entries}))
    candidates = (docs.select("doc_id", "text", words.alias("words"))
                  .withColumn("word", F.explode(F.array_intersect("words", prefix)))
                  .join(F.broadcast(index), "word")
                  .where(F.size(F.array_intersect("words", "notice_words")) >= F.col("need")))
    found = (candidates.select("doc_id", "notice", "label", "need", F.size("notice_words").alias("size"),
                               F.explode(F.array(most_shared(F.col("word")))).alias("shared"))
             .where("shared >= need").groupBy("doc_id", "notice", "label")
             .agg(F.max(F.col("shared") / F.col("size")).alias("score")))
    return workspace.write(found, "notices")


def scan(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """One row per document with its phrase counts and all license labels.

    ``score`` is 1 where a phrase stands, else the best share of a notice, else 0.
    """
    notices = (match_notices(docs, workspace).groupBy("doc_id")
               .agg(F.collect_set("label").alias("more"), F.max("score").alias("best")))
    labels = F.sort_array(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return (scan_phrases(docs).join(notices, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))

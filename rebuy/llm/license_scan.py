"""Finding license notices: phrases, and an exact containment join with templates.

A text block matches a template if it holds at least ``CONTAINMENT`` of the
template's distinct words. Words are ordered by how many documents hold them,
rarest first. A matching block must then hold one of the template's first few
words (prefix), enough words at all (length), and enough of them behind the first
common one (position); only blocks that pass are compared.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.llm.storage import stored

CONTAINMENT = 0.8
#: Blocks of ``2 * STEP`` words start every ``STEP`` words, so any passage of up to
#: ``STEP`` words lies within one.
STEP = 48

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as the licenses word them, by label. Short ones that a phrase covers are
#: left out: few words meet by chance too.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The words with a blank before, between and behind them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS, " ")), F.lit(" "))


def _n_words(spaced: Column) -> Column:
    """Blanks less one; a text without words is two blanks."""
    return F.when(spaced == "  ", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("bigint")


def _phrase_places(spaced: Column, phrase: str) -> Column:
    """Number of places of ``phrase``, and the first and last word where it
    starts; null if it is absent."""
    parts = F.split(spaced, f"(?<= ){phrase}(?= )")
    blanks = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    last = _n_words(spaced) - len(phrase.split()) - (blanks(F.element_at(parts, -1)) - 1)
    found = F.struct((F.size(parts) - 1).cast("bigint").alias("n"), (blanks(parts[0]) - 1).cast("bigint").alias("first"), last.cast("bigint").alias("last"))
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), found)


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Licenses named or quoted in each document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (smallest and largest word where one starts; null without),
    ``base_labels`` and ``labels`` (of the phrases; of phrases and templates; sorted
    and comma-joined), and ``score``: 1 if a phrase was found, else the highest
    containment of a matching template, else 0. A null text has no words. Rows with
    one ``doc_id`` share their templates. Templates have at most ``STEP`` words.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), _spaced(F.col("text")).alias("spaced"))
    spark = documents.sparkSession
    spelled = spark.createDataFrame(templates, "label string, text string").select("label", F.array_distinct(F.split(F.trim(_spaced(F.col("text"))), " ")).alias("tokens")).collect()
    vocabulary = sorted({t for row in spelled for t in row.tokens})

    places = [_phrase_places(F.col("spaced"), phrase).alias(f"place{k}") for k, phrase in enumerate(phrases)]
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.split("spaced", " "))
    base = stored(texts.select("doc_id", _n_words(F.col("spaced")).alias("n_words"), *places, held.alias("held")), "license_words")

    counted = {r.word: r["count"] for r in base.select(F.explode("held").alias("word")).groupBy("word").count().collect()}  # the templates' words
    order = sorted(vocabulary, key=lambda word: (counted.get(word, 0), word))
    rank = {word: k for k, word in enumerate(order)}
    needed = [(row.label, sorted(row.tokens, key=rank.get), math.ceil(containment * len(row.tokens) - 1e-9)) for row in spelled]
    index = [(tokens[k], k, label, tokens, n) for label, tokens, n in needed for k in range(len(tokens) - n + 1)]
    table = spark.createDataFrame(index, "word string, place int, label string, tokens array<string>, needed int")

    # Bound to a name inside, so that a text's words are gathered once for all templates.
    enough = F.exists(F.array(held), lambda h: reduce(lambda a, b: a | b, (F.size(F.array_intersect(h, F.array(*map(F.lit, tokens)))) >= n for _, tokens, n in needed)))
    words = texts.where(enough).select("doc_id", F.split(F.trim("spaced"), " ").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(STEP))
    blocks = words.select("doc_id", F.explode(F.transform(starts, lambda at: F.array_intersect(F.array(*map(F.lit, order)), F.slice("words", at, 2 * STEP)))).alias("block"))
    met = blocks.where(F.size("block") > 0).distinct().select("doc_id", "block", F.posexplode("block").alias("at", "word")).join(F.broadcast(table), "word")
    behind = F.least(F.size("tokens") - F.col("place"), F.size("block") - F.col("at"))
    share = F.size(F.array_intersect("tokens", "block")) / F.size("tokens")
    close = met.where((F.size("block") >= F.col("needed")) & (behind >= F.col("needed"))).where(F.size(F.array_intersect("tokens", "block")) >= F.col("needed"))
    matches = close.groupBy(F.col("doc_id").alias("matched")).agg(F.collect_set("label").alias("more"), F.max(share).alias("share"))

    found = [F.col(f"place{k}") for k in range(len(phrases))]
    own = F.array_compact(F.array(*(F.when(place.isNotNull(), F.lit(label)) for place, label in zip(found, phrases.values()))))
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.join(matches, F.col("doc_id") == F.col("matched"), "left").select(
        "doc_id", "n_words", sum((F.coalesce(place["n"], F.lit(0)) for place in found), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.array(*(place["first"] for place in found))).alias("first_word"), F.array_max(F.array(*(place["last"] for place in found))).alias("last_word"),
        text(own).alias("base_labels"), text(F.concat(own, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(own) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))

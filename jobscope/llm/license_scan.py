"""Licence notices in texts: a positional index of rare licence words.

Every template is a licence notice as a list of words.  Its rarest words (highest
inverse document frequency over the templates) are the index: a rare word found in a
text, less the word's place in the template, gives the place where the notice would
start.  Places that collect the template's rare words are checked word by word: the
key phrase must stand there in full, and the share of template words found in place is
the match's score.

All of it is built-in Spark expressions over one row, so a scan needs no shuffle; the
index is a constant of a few dozen entries.  Words are runs of ASCII letters and digits
and of any non-ASCII characters, with A-Z lower-cased.  A missing text counts as empty:
no words, no labels, score 0.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.quality_rules import bound, free_name

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice.  ``key`` is the part that must stand in the text word for word;
    the other words only add to the score.  ``base`` marks the plain phrases."""

    label: str
    text: str
    key: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_start(self) -> int:
        key, words = self.key.split(), self.words
        return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


#: The plain phrases, and the customary notices of common licences in lower case.
TEMPLATES = (
    Template("mit", "under the mit license", "under the mit license", base=True),
    Template("apache-2", "apache license version 2", "apache license version 2", base=True),
    Template("cc-by-nc", "cc by nc", "cc by nc", base=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met",
             "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with "
             "or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software "
             "foundation", "gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free "
             "software foundation", "gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free "
             "software foundation", "gnu affero general public license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license",
             "creative commons attribution sharealike"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial license",
             "creative commons attribution noncommercial"),
    Template("cc0", "dedicated to the public domain under the cc0 1 0 universal dedication", "cc0 1 0 universal"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)


def rare_words(templates: tuple[Template, ...], per_template: int = 2) -> dict[str, list[tuple[int, int]]]:
    """The index: for each template the rarest words of its key phrase, as
    ``word -> [(template number, place in the template)]``."""
    seen_in = Counter(w for t in templates for w in set(t.words))
    index: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        first = template.key_start
        places = range(first, first + len(template.key.split()))
        idf = {i: math.log(len(templates) / seen_in[template.words[i]]) for i in places}
        for i in sorted(places, key=lambda i: (-idf[i], i))[:per_template]:
            index.setdefault(template.words[i], []).append((number, i))
    return index


def plain_words(text: Column) -> Column:
    """The text in lower case with single spaces between, before and after its words."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    spaced = F.regexp_replace(lowered, SEPARATORS, " ")
    return F.concat(F.lit(" "), F.trim(spaced), F.lit(" "))


def matches(plain: Column, templates: tuple[Template, ...], per_template: int = 2) -> Column:
    """Verified places of templates: an array of structs (template, start, score)."""
    index = rare_words(templates, per_template)
    needed = Counter(number for postings in index.values() for number, _ in postings)
    postings = F.create_map(*[x for word, places in index.items() for x in (F.lit(word), F.array(*[
        F.struct(F.lit(t).alias("t"), F.lit(i).alias("i")) for t, i in places]))])
    table = F.array(*[F.struct(
        F.array(*map(F.lit, t.words)).alias("words"), F.lit(t.key_start).alias("key_start"),
        F.lit(len(t.key.split())).alias("key_size"), F.lit(needed[n]).alias("needed"))
        for n, t in enumerate(templates)])

    def verify(words: Column, constants: Column) -> Column:
        rare = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*index), F.struct(
            w.alias("w"), i.alias("i")))), lambda x: x.isNotNull())
        starts = F.flatten(F.transform(rare, lambda x: F.transform(
            F.element_at(constants["postings"], x["w"]),
            lambda p: F.struct(p["t"].alias("t"), (x["i"] - p["i"]).alias("start")))))

        def whole(order: Column) -> Column:
            """Keep a place once, where its last rare word completes the template's count."""
            return F.filter(order, lambda s, k: (
                F.coalesce(F.get(order, k + 1) != s, F.lit(True)) &
                (F.get(order, k - F.get(constants["table"], s["t"])["needed"] + 1) == s)))

        def score(place: Column) -> Column:
            template = F.get(constants["table"], place["t"])
            hits = F.transform(template["words"], lambda w, i: (
                F.coalesce(F.get(words, place["start"] + i) == w, F.lit(False))))
            key = F.slice(hits, template["key_start"] + 1, template["key_size"])
            share = F.size(F.filter(hits, lambda hit: hit)) / F.size(hits)
            return F.when(F.forall(key, lambda hit: hit), F.struct(
                place["t"].alias("template"), place["start"].cast("long").alias("start"),
                share.alias("score")))

        return F.array_compact(F.transform(bound(F.sort_array(starts), whole), score))

    constants = F.struct(postings.alias("postings"), table.alias("table"))
    rarest = [min((w for w, places in index.items() if any(t == n for t, _ in places)),
                  key=lambda w: (len(index[w]), -len(w))) for n in range(len(templates))]
    possible = F.lit(False)
    for word in dict.fromkeys(rarest):
        possible = possible | plain.contains(f" {word} ")
    found = bound(constants, lambda c: bound(F.split(F.trim(plain), " "), lambda w: verify(w, c)))
    return F.when(possible, found).otherwise(F.array().cast("array<struct<template:int,start:bigint,score:double>>"))


def scan_licenses(docs: DataFrame, text: str = "text", out: str = "license",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add the struct column ``out``: n_words, n_base, first_word, last_word, base_labels,
    labels (comma-joined, sorted), score and the matches themselves.

    A notice is found once per place where it stands, overlapping ones included.  All
    other columns stay; a column already called ``out`` is replaced."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != out]
    plain = free_name(docs, "_plain")
    spaced = docs.select(*rest, F.explode(F.array(plain_words(F.col(f"`{text}`")))).alias(plain))
    found = spaced.select(*rest, F.explode(F.array(F.struct(
        F.when(F.trim(plain) == "", 0).otherwise(
            F.char_length(plain) - F.char_length(F.translate(plain, " ", "")) - 1)
        .cast("long").alias("n_words"),
        matches(F.col(plain), templates).alias("matches")))).alias(out))
    labels = F.array(*[F.lit(t.label) for t in templates])
    base_numbers = [n for n, t in enumerate(templates) if t.base]
    whole = F.col(f"`{out}`")["matches"]
    base = F.filter(whole, lambda m: m["template"].isin(*base_numbers))

    def named(found_at: Column) -> Column:
        names = F.transform(found_at, lambda m: F.get(labels, m["template"]))
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.withColumn(out, F.struct(
        F.col(f"`{out}`")["n_words"].alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        named(base).alias("base_labels"), named(whole).alias("labels"),
        F.coalesce(F.array_max(F.transform(whole, lambda m: m["score"])), F.lit(0.0)).alias("score"),
        whole.alias("matches")))

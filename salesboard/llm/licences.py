"""Licence scan over a positional index of rare words.

Each template is a line that grants a licence, with a key phrase it must
hold. It is indexed by the two words of that phrase that the fewest documents
hold.
A text's indexed words give the places where a template may start; places
that both words agree on are verified by the key phrase.

Words are runs of ASCII letters, digits and characters outside ASCII, in
lower case. A null text has none. All work is in built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.codecs import let

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    line: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.line.split()

    @property
    def key_at(self) -> int:
        words, key = self.words, self.key.split()
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


#: Names of licences; the whole name is its own key.
NAMES = tuple(
    Template(label, name, name)
    for label, name in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
)

#: Lines that grant a licence.
GRANTS = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
)


def words(text: Column) -> Column:
    # Of the characters outside ASCII, only the Kelvin sign has an ASCII letter as its lower case.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lower, NOT_WORD), "")


def document_counts(df: DataFrame, templates: Sequence[Template], text: str = "text") -> dict[str, int]:
    """How many texts hold each word of the key phrases."""
    vocabulary = F.array(*(F.lit(word) for word in sorted({word for template in templates for word in template.key.split()})))
    held = df.select(F.explode(F.array_intersect(words(F.col(text)), vocabulary)).alias("word"))
    return {row.word: row["count"] for row in held.groupBy("word").count().collect()}  # a row for each of those words at most


def _standing(text_words: Column, start: Column, phrase: Sequence[str], at: int) -> list[Column]:
    """For each word of a phrase, whether it stands in its place when the template begins at ``start``."""
    return [F.coalesce(F.get(text_words, start + at + k) == word, F.lit(False)) for k, word in enumerate(phrase)]


def scan(df: DataFrame, templates: Sequence[Template], counts: Mapping[str, int], text: str = "text", into: str = "licences") -> DataFrame:
    """The rows with a struct of ``n_words`` and ``found``, an array of (template, start, share).

    template is the position in ``templates``, start the word where the
    template begins (below 0 if its first words are cut off), and share the
    part of its words that stand in their places.
    """
    postings = []
    for template in templates:
        places = enumerate(template.key.split(), template.key_at)
        postings.append(sorted(places, key=lambda place: (counts.get(place[1], 0), place[1]))[:2])
    indexed = sorted({word for places in postings for _, word in places})

    def find(w: Column, hits: Column) -> Column:
        found = []
        for number, (template, places) in enumerate(zip(templates, postings, strict=True)):
            starts = [F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - at) for at, word in places]
            verified = F.filter(
                F.array_intersect(*starts), lambda start: reduce(and_, _standing(w, start, template.key.split(), template.key_at))
            )
            in_place = lambda start: sum((x.cast("int") for x in _standing(w, start, template.words, 0)), F.lit(0))
            found.append(
                F.transform(
                    verified,
                    lambda start: F.struct(
                        F.lit(number).alias("template"), start.alias("start"), (in_place(start) / len(template.words)).alias("share")
                    ),
                )
            )
        return F.concat(*found)

    none = F.array().cast("array<struct<template:int,start:int,share:double>>")

    def look_up(w: Column) -> Column:
        hits = F.filter(F.transform(w, lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda h: h["word"].isin(indexed))
        found = F.when(F.arrays_overlap(w, F.array(*map(F.lit, indexed))), let(hits, lambda h: find(w, h))).otherwise(none)
        return F.struct(F.size(w).alias("n_words"), found.alias("found"))

    return df.withColumn(into, let(words(F.col(text)), look_up))

"""License notices found by exact phrases and by an exact set-similarity join with notice templates."""

from __future__ import annotations

import json
import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases and the label that their occurrence gives.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Terms that are also written as two words.
SPACED = {"NonCommercial": "Non Commercial", "NoDerivatives": "No Derivatives", "ShareAlike": "Share Alike"}

#: Labels and customary notices of widespread licenses, and the words that name each license, in every
#: spelling.  Licenses with nearly the same notice are listed too, so that none is taken for another.
TEMPLATES = [
    ("agpl-3.0", "This work is licensed under the GNU Affero General Public License, version 3", "affero general public"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *(
        (f"cc-by{label}-4.0", f"This work is licensed under a Creative Commons {'-'.join(terms)} 4.0 International License",
         *map(" ".join, product(*((term.lower(), SPACED.get(term, term).lower()) for term in terms))))
        for label, terms in [
            ("", ["Attribution"]),
            ("-nc", ["Attribution", "NonCommercial"]),
            ("-nc-nd", ["Attribution", "NonCommercial", "NoDerivatives"]),
            ("-nc-sa", ["Attribution", "NonCommercial", "ShareAlike"]),
            ("-nd", ["Attribution", "NoDerivatives"]),
            ("-sa", ["Attribution", "ShareAlike"]),
        ]
    ),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "general public"),
    ("lgpl-3.0", "This work is licensed under the GNU Lesser General Public License, version 3", "lesser general public"),
    ("mit", "Released under the MIT License", "mit"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
]


def lowered(text: Column) -> Column:
    """Lower case for matching ASCII words; the two letters that would turn into ASCII ones are set aside first."""
    kept = F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.lower(F.coalesce(kept, F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def phrase_starts(found: Column, phrase: str) -> Column:
    """Word positions, from 0, at which the words of ``phrase`` stand consecutively."""
    first, *rest = phrase.split()

    def fits(i: Column) -> Column:
        same = F.get(found, i) == first
        for k, word in enumerate(rest, 1):
            same = same & (F.get(found, i + k) == word)
        return same

    # positions are only tried where every word of the phrase occurs
    present = F.array_contains(found, first)
    for word in rest:
        present = present & F.array_contains(found, word)
    return F.when(present, F.filter(F.sequence(F.lit(0), F.size(found) - 1), fits)).otherwise(F.array().cast("array<int>"))


def phrase_matches(docs: DataFrame, text_column: str = "text", phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """``docs`` with ``n_words`` and ``phrase_hits``, an array of ``start`` (word position) and ``label``.

    A null text has no words.  Input columns of these names are replaced.
    """
    split = docs.withColumn("license_words", words(lowered(F.col(text_column))))

    def labelled(phrase: str, label: str) -> Column:
        starts = phrase_starts(F.col("license_words"), phrase)
        return F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    hits = [labelled(phrase, label) for phrase, label in phrases]
    return split.withColumns({
        "n_words": F.size("license_words").cast("long"), "phrase_hits": F.concat(*hits),
    }).drop("license_words")


def template_matches(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    templates: list[tuple[str, ...]] = TEMPLATES, percent: int = 80,
) -> DataFrame:
    """Every place where at least ``percent`` % of a template's distinct words stand close together.

    Close means within twice the template's length in words; line breaks don't matter, as notices are
    often wrapped.  One row per place and template: the id, ``line`` (from 0) on which the notice
    begins, ``label``, ``containment`` (0 to 1) and ``block``, the words there in lower case.  Null and
    empty texts have no words; a row that occurs more than once gives its matches once.

    The places are found by a set-similarity join between the templates and windows of the text.  A template's
    words are ordered by how many documents hold them, rarest first.  A window that shares ``need`` of
    ``size`` words with it must share one of the first ``size - need + 1``: only the surroundings of those are
    joined (prefix filter).  They must hold ``need`` different words (length filter), and from the rarest shared word on the template must
    still have ``need`` words (positional filter).

    What is left is verified exactly.  A template may list names of its license.  One of them must stand in
    the window, and not as part of a longer name of another license; the notice's words that lead up to the
    name only count before it, and the notice's first number, its version, must be among the words.
    """
    split = docs.select(
        F.col(id_column).alias("owner"),
        F.transform(F.split(lowered(F.col(text_column)), "\n"), words).alias("by_line"),
    )
    vocabulary = sorted({w for _, *texts in templates for text in texts for w in re.findall(WORD, text.lower())})
    if not vocabulary:
        return split.select(
            F.col("owner").alias(id_column), F.lit(0).alias("line"), F.lit("").alias("label"),
            F.lit(0.0).alias("containment"), F.lit("").alias("block"),
        ).limit(0)
    counted = (
        docs.select(F.explode(F.array_intersect(words(lowered(F.col(text_column))), F.array(*map(F.lit, vocabulary)))).alias("token"))
        .groupBy("token").count()
    )
    # at most one row for each word of the templates
    held = {r["token"]: r["count"] for r in counted.collect()}
    anchors = _anchors(templates, percent, held)
    # a window around a prefix word may begin a span before it, and the best one over the same name a span earlier
    places = _surroundings(split, sorted({a["token"] for a in anchors}), 2 * max(a["span"] for a in anchors))

    def stands(name: Column, start: Column) -> Column:
        return (start >= 1) & (F.slice("around", F.greatest(F.lit(1), start), F.size(name)) == name)

    def shared(start: Column) -> Column:
        span = F.slice("around", start, F.col("span"))
        count = F.size(F.array_intersect(F.slice("around", start, F.col("begin") - start), "lead")) + F.size(F.array_intersect(span, "rest"))
        return F.when(F.size(F.array_intersect(span, "version")) == F.size("version"), count).otherwise(0)

    near = F.slice("around", F.greatest(F.lit(1), F.col("at") - F.col("span") + 1), 2 * F.col("span") - 1)
    # the template's words from the rarest one that stands near, in order of their rarity
    first = F.array_min(F.transform(F.array_intersect("ordered", near), lambda w: F.array_position("ordered", w)))
    candidates = (
        places.join(F.broadcast(_anchor_table(docs.sparkSession, anchors)), "token")
        .where(F.size(F.array_distinct(near)) >= F.col("need"))
        .where(F.size("ordered") - first + 1 >= F.col("need"))
        .where(F.size(F.array_intersect("ordered", near)) >= F.col("need"))
    )
    within = F.sequence(F.greatest(F.lit(1), F.col("at") - F.col("span") + 1), F.least(F.size("around"), F.col("at") + F.col("span") - 1))
    named = F.when(F.size("name") == 0, F.array("at")).otherwise(F.filter(within, lambda i: stands(F.col("name"), i)))
    # of all spans over the name, that with the most template words; of equal ones the last, which begins with such a word
    starts = F.sequence(F.greatest(F.lit(1), F.col("begin") + F.greatest(F.size("name"), F.lit(1)) - F.col("span")), F.col("begin"))
    best = F.array_max(F.transform(starts, lambda i: F.struct(shared(i).alias("shared"), i.alias("start"))))
    return (
        candidates.withColumn("begin", F.explode(named))
        .where(~F.exists("longer", lambda other: stands(other["name"], F.col("begin") - other["offset"])))
        .withColumn("best", best)
        .where(F.col("best.shared") >= F.col("need"))
        .select(
            F.col("owner").alias(id_column), F.get("lines", F.col("best.start") - 1).alias("line"), "label",
            (F.col("best.shared") / F.size("ordered")).alias("containment"),
            F.array_join(F.slice("around", F.col("best.start"), F.col("span")), " ").alias("block"),
        )
        .distinct()
    )


def _surroundings(split: DataFrame, anchors: list[str], reach: int) -> DataFrame:
    """Each occurrence of an anchor word: ``token``, the words less than ``reach`` away, their lines, and its place ``at`` among them."""
    listed = F.array(*map(F.lit, anchors))
    numbered = split.select(
        "owner", F.flatten("by_line").alias("tokens"),
        F.flatten(F.transform("by_line", lambda found, i: F.array_repeat(i, F.size(found)))).alias("lines"),
    )

    def surrounding(i: Column) -> Column:
        first = F.greatest(F.lit(0), i - reach + 1)
        near = lambda name: F.slice(name, first + 1, F.lit(2 * reach - 1)).alias("around" if name == "tokens" else name)
        return F.struct(F.get("tokens", i).alias("token"), near("tokens"), near("lines"), (i - first + 1).alias("at"))

    positions = F.filter(F.sequence(F.lit(0), F.size("tokens") - 1), lambda i: F.get("tokens", i).isin(anchors))
    places = F.when(F.arrays_overlap("tokens", listed), F.transform(positions, surrounding))
    return numbered.select("owner", F.inline(places))


def _anchors(templates: list[tuple[str, ...]], percent: int, held: dict[str, int]) -> list[dict]:
    """For each prefix word of each template, and each name of its license, what a window must hold."""
    named = [(label, re.findall(WORD, text.lower()), [name.split() for name in dict.fromkeys(names)]) for label, text, *names in templates]
    every = [name for _, _, names in named for name in names]
    anchors = []
    for label, notice, names in named:
        ordered = sorted(set(notice), key=lambda word: (held.get(word, 0), word))
        need = -(-percent * len(ordered) // 100)
        for token, name in product(ordered[:len(ordered) - need + 1], names or [[]]):
            lead = set(notice[:notice.index(name[0])]) if name and name[0] in notice else set()
            anchors.append({
                "label": label, "need": need, "span": 2 * len(notice), "token": token, "name": name, "ordered": ordered,
                "lead": sorted(lead), "rest": sorted(set(notice) - lead), "version": [w for w in notice if w.isdigit()][:1] if name else [],
                "longer": [
                    {"offset": i, "name": other} for other in every if name and len(other) > len(name)
                    for i in range(len(other) - len(name) + 1) if other[i:i + len(name)] == name
                ],
            })
    return anchors


ANCHOR = """array<struct<label: string, need: int, span: int, token: string, name: array<string>, ordered: array<string>,
    lead: array<string>, rest: array<string>, version: array<string>, longer: array<struct<offset: int, name: array<string>>>>>"""


def _anchor_table(spark: SparkSession, anchors: list[dict]) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(anchors)), ANCHOR)))

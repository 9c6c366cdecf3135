"""Detect licence notices by ordered signature rules.

A rule is a regular expression over normalized words, a label and a priority. The rules are hand-written per
licence and allow for the forms that versions and wordings take ("GPLv3", "GPL-3.0-only", "GPL version 3"). A
keyword gates each family: a text without it never meets the family's patterns. Detections overlap (an "apache
license version 2" also reads as "apache license"): what lies inside a longer detection is dropped, and of two
neighbours that overlap in part the less important one. All of it is Spark SQL functions.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.common import UPPER, read_table, running

# The phrases that count as plain evidence, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
PHRASE_PRIORITY = 100

# Families: gate keyword, label, templates, and what their fields range over. A field may also fill the keyword and the label.
GNU = [("gpl", "general"), ("lgpl", "lesser general"), ("lgpl", "library general"), ("agpl", "affero general"), ("gfdl", "free documentation")]
VERSION = "(?:version |ver |v ?)?"
FAMILIES = [
    ("gnu", "{k}-{v}", ["gnu {n} (?:public )?licen[cs]e(?: as published by the free software foundation)?(?: either)? " + VERSION + "{v}(?: 0)?"], {"kn": GNU, "v": ["1", "2", "2 1", "3"]}),
    ("gnu", "{k}", ["gnu {n} (?:public )?licen[cs]e"], {"kn": GNU}),
    ("{n} public", "{k}-{v}", ["{n} public licen[cs]e (?:version |ver |v ?){v}(?: 0)?"], {"kn": GNU[:4], "v": ["1", "2", "2 1", "3"]}),
    ("{k}", "{k}-{v}", ["{k} ?" + VERSION + "{v}(?: 0)?(?: only| or later| or newer| or any later version)?"], {"k": ["gpl", "lgpl", "agpl", "gfdl"], "v": ["1", "2", "2 1", "3"]}),
    ("{k}", "{k}", ["(?:under|by) the {k}", "{k} licen[cs]ed?"], {"k": ["gpl", "lgpl", "agpl", "gfdl"]}),
    ("cc", "cc-{k}", ["cc {k} " + VERSION + "[1-4] [05](?: international| unported| generic| [a-z][a-z])?", "licen[cs]ed under (?:a |the )?cc {k}"],
     {"k": ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]}),
    ("creative commons", "cc-{k}", ["creative commons {n} (?:" + VERSION + "[1-4] [05] ?)?(?:international |unported |generic )?(?:public )?licen[cs]e", "creative commons {n} " + VERSION + "[1-4] [05](?: international| unported| generic)?"],
     {"kn": [("by", "attribution"), ("by sa", "attribution share ?alike"), ("by nd", "attribution no ?deriv(?:ative)?s(?: works)?"), ("by nc", "attribution non ?commercial"),
             ("by nc sa", "attribution non ?commercial share ?alike"), ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?")]}),
    ("cc0", "cc0", ["cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"], {}),
    ("apache", "apache-{v}", ["apache (?:software )?licen[cs]e " + VERSION + "{v}(?: [01])?", "apache " + VERSION + "{v}(?: [01])?(?: licen[cs]ed?)?"], {"v": ["1", "2"]}),
    ("apache", "apache", ["apache (?:software )?licen[cs]ed?"], {}),
    ("asl", "apache-2", ["asl ?" + VERSION + "2(?: 0)?"], {}),
    ("mit", "mit", ["(?:the )?mit(?: x11| expat)? (?:style )?licen[cs]ed?", "licen[cs]e(?: identifier)? mit", "licen[cs]ed under (?:the )?mit"], {}),
    ("permission is hereby granted", "mit", ["permission is hereby granted free of charge to any person obtaining a copy(?: of this software and associated documentation files)?"], {}),
    ("permission to use copy modify", "isc", ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"], {}),
    ("bsd", "bsd-{v}", ["bsd (?:{v}|{n}) clause(?: licen[cs]e)?", "(?:{v}|{n}) clause bsd(?: licen[cs]e)?"], {"vn": [("0", "zero"), ("1", "one"), ("2", "two"), ("3", "three"), ("4", "four")]}),
    ("bsd", "bsd-{v}", ["{n} bsd licen[cs]e"], {"vn": [("2", "simplified"), ("2", "freebsd"), ("3", "new"), ("3", "revised"), ("3", "modified"), ("4", "original")]}),
    ("bsd", "bsd", ["bsd (?:style |like )?licen[cs]ed?"], {}),
    ("redistribution and use", "bsd", ["redistribution and use in source and binary forms with or without modification are permitted"], {}),
    ("{k}", "{k}-{v}", ["{k} ?" + VERSION + "{v}"], {"k": ["mpl", "epl", "eupl", "cddl", "osl", "afl"], "v": ["1 0", "1 1", "1 2", "2 0", "2 1", "3 0"]}),
    ("{n}", "{k}-{v}", ["{n} licen[cs]e " + VERSION + "{v}"],
     {"kn": [("mpl", "mozilla public"), ("epl", "eclipse public"), ("eupl", "european union public"), ("cddl", "common development and distribution"), ("osl", "open software"), ("afl", "academic free")],
      "v": ["1 0", "1 1", "1 2", "2 0", "2 1", "3 0"]}),
    ("{n}", "{k}", ["{n} licen[cs]e(?: " + VERSION + "[0-9](?: [0-9])?)?"],
     {"kn": [("mpl", "mozilla public"), ("epl", "eclipse public"), ("eupl", "european union public"), ("cddl", "common development and distribution"), ("osl", "open software"), ("afl", "academic free"),
             ("artistic", "artistic"), ("bsl-1", "boost software"), ("isc", "isc"), ("zlib", "zlib(?: libpng)?"), ("openssl", "openssl"), ("php", "php"), ("psf", "python software foundation"),
             ("postgresql", "postgresql"), ("ms-pl", "microsoft public"), ("ms-rl", "microsoft reciprocal"), ("apsl", "apple public source"), ("ofl", "sil open font"), ("odbl", "open database"),
             ("odc-by", "open data commons attribution"), ("pddl", "public domain dedication and"), ("ncsa", "university of illinois ncsa open source"), ("x11", "x11"), ("json", "json"),
             ("vim", "vim"), ("w3c", "w3c software(?: notice and)?"), ("sspl", "server side public"), ("busl", "business source"), ("elastic", "elastic"), ("cpl", "common public"),
             ("ipl", "ibm public"), ("lppl", "latex project public"), ("qpl", "q public"), ("sleepycat", "sleepycat"), ("zpl", "zope public"), ("ogl", "open government"),
             ("mulan", "mulan (?:psl|permissive software)"), ("blue-oak", "blue oak model"), ("ecl", "educational community"), ("unicode", "unicode(?: inc)?"), ("beerware", "beer ?ware"), ("upl", "universal permissive")]}),
    ("wtfpl", "wtfpl", ["wtfpl"], {}),
    ("unlicense", "unlicense", ["(?:the )?unlicense(?: org)?"], {}),
    ("public domain", "public-domain", ["(?:released|dedicated|placed|put) (?:in ?to|to|in) the public domain", "this (?:work|file|software|code|text) is in the public domain"], {}),
    ("all rights reserved", "proprietary", ["copyright .{1,80}? all rights reserved", "all rights reserved"], {}),
]
OPTIONAL = r"\(\?:[^()]*\)\?"


def rules() -> list[tuple[str, str, str, int]]:
    """(keyword, pattern, label, priority) of every rule; what asks for more words is more important."""
    out = [(phrase, phrase, label, PHRASE_PRIORITY) for phrase, label in PHRASES.items()]
    for keyword, label, templates, fields in FAMILIES:
        for values in product(*fields.values()):
            filled = {}
            for names, value in zip(fields, values):
                filled |= dict(zip(names, value)) if isinstance(value, tuple) else {names: value}
            dashed = {k: v.replace(" ", "-") for k, v in filled.items()}
            for template in templates:
                pattern = template.format(**filled) if fields else template
                gate = re.split(r" ?\(", keyword.format(**filled))[0].removesuffix(" ?ware")
                out.append((gate, pattern, label.format(**dashed), len(re.sub(OPTIONAL, "", pattern).split())))
    return list(dict.fromkeys(out))


def normalized(text: Column) -> Column:
    """The words, lower-cased in A-Z, each with a space before it, and one space at the end. Everything that
    is ASCII but no letter or digit separates words."""
    low = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), low, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _n_words(text: Column) -> Column:
    """Words of a piece of normalized text, counted by their spaces."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _whole(pattern: Column) -> Column:
    """The pattern where it begins and ends with a word."""
    return F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))


def _starts(words: Column, pattern: Column) -> Column:
    """The number of the first word of each match, from 0, with the match's length in words."""
    whole = _whole(pattern)
    parts = F.arrays_zip(F.split(words, whole, -1).alias("before"), F.regexp_extract_all(words, whole, F.lit(0)).alias("match"))
    sizes = F.transform(parts, lambda p: F.struct((_n_words(p["before"]) + F.coalesce(_n_words(p["match"]), F.lit(0))).alias("end"), _n_words(p["match"]).alias("size")))
    places = running(sizes, lambda before, own: F.struct((before["end"] + own["end"]).alias("end"), own["size"].alias("size")))
    return F.transform(F.filter(places, lambda p: p["size"].isNotNull()), lambda p: F.struct((p["end"] - p["size"] - 1).alias("start"), p["end"].alias("end")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Return per detection that stands: doc_id, label, priority, start and end (words from 0, end exclusive).

    A null or empty text has none. doc_id names a document; repeated rows give their detections once. Extra
    columns are left out, and an empty table gives an empty one."""
    spark = docs.sparkSession
    table = spark.createDataFrame(rules(), "keyword string, pattern string, label string, priority int")
    # Keywords whose patterns all ask for the word license are looked up only in texts that have it.
    always = {keyword for keyword, pattern, _, _ in rules() if " licen" not in re.sub(OPTIONAL, "", f" {pattern}")}
    words = docs.select("doc_id", normalized(F.col("text")).alias("words"))
    present = lambda keywords: F.array(*[F.when(F.col("words").contains(f" {k}"), F.lit(k)) for k in sorted(keywords)])
    named = F.when(F.col("words").contains(" licen"), present({r[0] for r in rules()} - always)).otherwise(F.array().cast("array<string>"))
    gated = words.select("doc_id", "words", F.explode(F.array_compact(F.concat(present(always), named))).alias("keyword"))
    found = gated.join(F.broadcast(table), "keyword").where(F.regexp_like("words", _whole(F.col("pattern"))))
    found = found.select("doc_id", "label", "priority", F.inline(_starts(F.col("words"), F.col("pattern")))).distinct()
    by_place = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), F.desc("priority"), "label").rowsBetween(Window.unboundedPreceding, -1)
    longest = found.withColumn("reach", F.max("end").over(by_place)).where("reach IS NULL OR end > reach").drop("reach")
    # Both starts and ends now rise from one detection to the next.
    beside = Window.partitionBy("doc_id").orderBy("start")
    before, after = F.lag(F.struct("end", "priority")).over(beside), F.lead(F.struct("start", "priority")).over(beside)
    placed = longest.withColumns({"before": before, "after": after})
    weaker = "(before.end > start AND before.priority > priority) OR (after.start < end AND after.priority > priority)"
    return placed.where(f"NOT coalesce({weaker}, false)").drop("before", "after")


def license_report(docs: DataFrame) -> DataFrame:
    """Return per row doc_id, n_words, the plain phrases' n_base, first_word, last_word and base_labels, all
    labels, and score: the share of the evidence that a full notice has, from 0 (none) to 1 (a plain phrase)."""
    words = docs.select("doc_id", normalized(F.col("text")).alias("words"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    hits = {label: F.when(F.col("words").contains(f" {phrase} "), _starts(F.col("words"), F.lit(phrase))).otherwise(none) for phrase, label in PHRASES.items()}
    base = words.select("doc_id", (_n_words(F.col("words")) - 1).cast("long").alias("n_words"),
                        F.transform(F.concat(*hits.values()), lambda s: s["start"].cast("long")).alias("starts"),
                        F.array_compact(F.array(*[F.when(F.size(h) > 0, F.lit(label)) for label, h in hits.items()])).alias("own"))
    more = find_licenses(docs).groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("priority").alias("priority"))
    score = F.when(F.size("own") > 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.coalesce(F.col("priority"), F.lit(0)) / 10.0))
    return base.join(more, "doc_id", "left").select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"), F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        F.array_join(F.array_sort("own"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("own", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licence notices of all documents."""
    return license_report(read_table(spark, folder, "documents"))

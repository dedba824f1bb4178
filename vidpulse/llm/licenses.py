"""License notices in documents.

Texts are read as overlapping windows of 5-word shingles, with windows about
as long as the notices looked for. A window's MinHash values, one per band,
retrieve the notices it may hold; exact containment of their shingles then
decides. Notices shorter than a shingle are looked up as whole word sequences,
and SPDX license expressions are read as such.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, let, lookup_side, split_words

SHINGLE = 5
# A window that holds a notice to 80 % shares over 0.26 of their joint
# shingles, so one of 24 single-value bands agrees with probability
# 1 - 0.74 ** 24 > 0.999.
BANDS = 24

# In notices of at most this many shingles every number counts, as it tells versions apart.
SHORT_TEXT = 64

# Full texts, one file a license.
TEXTS = Path(__file__).with_name("license_texts")
FAMILIES = {"GPL": "GPL", "LGPL": "GPL", "BSD": "BSD", "CC0": "CC"}


def gnu_header(name: str, version: str) -> str:
    """The notice that the GNU licenses ask for at the start of a file."""
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


# (license, family, notice): notices as authors write them, and full texts.
NOTICES = [
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "GPL", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "GPL", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "GPL", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("MPL-2.0", "MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "CC", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "CC", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "CC", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "GPL", gnu_header("GNU General Public License", "2")),
    ("GPL-3.0", "GPL", gnu_header("GNU General Public License", "3")),
    ("LGPL-2.1", "GPL", gnu_header("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", "GPL", gnu_header("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", "GPL", gnu_header("GNU Affero General Public License", "3")),
    ("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                             "compliance with the License. You may obtain a copy of the License at"),
    ("all-rights-reserved", "reserved", "All rights reserved."),
    *[(path.stem, FAMILIES.get(path.stem.split("-")[0], path.stem.split("-")[0]), path.read_text()) for path in sorted(TEXTS.glob("*.txt"))],
]


def plain_words(text: Column) -> Column:
    """The lower-cased runs of letters and digits."""
    return split_words(F.lower(text), r"^\p{L}\p{N}")


def run_hashes(words: Column, length: int, holding: Column | None = None) -> Column:
    """Hashes of all runs of ``length`` words in text order, or of those that
    have the word ``holding``. Fewer words give none."""
    runs = F.sequence(F.lit(0), F.size(words) - length)
    if holding is not None:
        runs = F.filter(runs, lambda i: F.array_contains(F.slice(words, i + 1, length), holding))
    each = F.transform(runs, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, each).otherwise(F.array().cast("array<bigint>"))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all 5-word runs, in text order. Fewer than five words give none."""
    return let(plain_words(text), lambda words: run_hashes(words, SHINGLE))


def minhashes(shingles: Column) -> Column:
    """One value per band: the smallest hash after XOR with the band's own
    random word."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda band: let(F.xxhash64(F.lit("band"), band), lambda word: F.array_min(
                           F.transform(shingles, lambda h: h.bitwiseXOR(word)))))


def notice_table(notices: DataFrame) -> DataFrame:
    """Notices with their distinct shingles, for each of its numbers the shingles
    of which one must be found, and size class: the power of two at or above
    the number of shingles."""
    parts = F.array_distinct(shingle_hashes(F.col("notice")))
    numbers = let(plain_words(F.col("notice")), lambda words: F.transform(
        F.array_distinct(F.filter(words, lambda w: w.rlike("^[0-9]"))), lambda w: run_hashes(words, SHINGLE, holding=w)))
    return (notices.withColumn("parts", parts).filter(F.size("parts") > 0)
            .withColumn("needed", F.when(F.size("parts") <= SHORT_TEXT, numbers).otherwise(F.array().cast("array<array<bigint>>")))
            .withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("parts")))).cast("int")))


def short_notices(docs: DataFrame, notices: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, license, share, at)`` of the notices with fewer words than a
    shingle that occur word for word; ``at`` is minus the first word. Null
    texts and notices match nothing; repeated rows give repeated matches."""
    short = notices.select("license", plain_words(F.col("notice")).alias("words")).withColumn("n", F.size("words")).filter(
        (F.col("n") > 0) & (F.col("n") < SHINGLE))
    by_length = F.coalesce(*[F.when(F.col("n") == n, F.get(run_hashes(F.col("words"), n), F.lit(0))) for n in range(1, SHINGLE)])
    known = landed(short.select("license", "n", by_length.alias("run")).distinct(), "short-notices")
    every = known.agg(F.collect_set("run").alias("run")).scalar()
    lengths = [r["n"] for r in known.select("n").distinct().collect()]  # at most four
    if not lengths:
        return docs.limit(0).select(F.col(id_col).alias("id"), F.lit("").alias("license"), F.lit(1.0).alias("share"), F.lit(0).cast("long").alias("at"))
    runs = let(plain_words(F.col(text_col)), lambda words: F.array(*[run_hashes(words, n) for n in lengths]))
    read = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("runs")).filter(F.arrays_overlap("runs", every))
    met = read.select("id", "runs", F.explode(F.array_intersect("runs", every)).alias("run")).join(lookup_side(known), "run")
    return met.select("id", "license", F.lit(1.0).alias("share"), (1 - F.array_position("runs", F.col("run"))).cast("long").alias("at"))


def spdx_licenses(docs: DataFrame, notices: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, license, share, at)`` of the licenses in ``notices`` that SPDX
    license expressions name; ``at`` is minus the number of words before the
    first expression. ``-only``, ``-or-later`` and ``+`` are left off; other
    identifiers, exceptions and null texts give nothing."""
    every = notices.agg(F.collect_set("license").alias("license")).scalar()
    tag = "SPDX-License-Identifier:"
    text = F.col(text_col)
    listed = F.regexp_extract_all(text, F.lit(tag + r"[ \t]*([^\r\n]*)"), F.lit(1))
    plain = F.regexp_replace(F.array_join(listed, " "), r"\bWITH +\S+", " ")
    names = F.transform(split_words(plain, "^A-Za-z0-9.+-"), lambda n: F.regexp_replace(n, r"(-only|-or-later|\+)?\.?$", ""))
    before = F.size(plain_words(F.substring_index(text, tag, 1)))
    return docs.filter(F.contains(text, F.lit(tag))).select(
        F.col(id_col).alias("id"), F.explode(F.array_intersect(names, every)).alias("license"), F.lit(1.0).alias("share"), (-before).cast("long").alias("at"))


def scan_licenses(docs: DataFrame, notices: DataFrame, min_containment: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, license, containment, first_word)`` for each license a document
    names: the best share of a notice's shingles found in one window, and
    where that window starts.

    ``notices`` has ``license``, ``family`` and ``notice``. Versions of one
    notice differ by a few words, so a match is left out when all that was
    found of it also belongs to a notice of another license in its family of
    which more was found. Windows with too few shingles of any notice are left
    out before the bands. In a short notice every number must be found, so that
    one version is not taken for another. Null texts and notices match nothing; repeated ids are one document; an empty
    table gives no rows.
    """
    known = landed(notice_table(notices.withColumn("number", F.xxhash64("license", "notice"))), "notices")
    every = known.select(F.explode("parts").alias("h")).agg(F.collect_set("h").alias("h")).scalar()
    read = docs.select(F.col(id_col).alias("id"), shingle_hashes(F.col(text_col)).alias("h"))
    read = read.filter(F.arrays_overlap("h", every)).withColumn("own", F.array_intersect("h", every))

    def windows(span: Column) -> Column:
        # Windows start a quarter of the span apart and are that much longer.
        step = F.greatest(F.floor(span / 4), F.lit(1)).cast("int")
        starts = F.sequence(F.lit(0), F.size("h") - 1, step)
        size = F.when(span == 1, 1).otherwise(span + step)
        cut = F.transform(starts, lambda s: F.struct(span.alias("span"), s.alias("first"), F.slice("h", s + 1, size).alias("parts")))
        return F.when(F.size("own") > least(span), cut).otherwise(F.slice(cut, 1, 0))

    def least(span: Column) -> Column:
        # A notice has more than half as many shingles as its span.
        return min_containment * span / 2

    # A few powers of two, whatever the number of notices.
    spans = F.array(*[F.lit(r["span"]) for r in known.select("span").distinct().collect()]).cast("array<int>")
    cut = (read.select("id", "own", F.explode(F.flatten(F.transform(spans, windows))).alias("w")).select("id", "own", "w.*")
           .filter(F.size(F.array_intersect("own", "parts")) > least(F.col("span"))))
    banded = cut.select("id", "span", "first", "parts", F.posexplode(minhashes(F.col("parts"))).alias("band", "value"))
    keys = known.select("license", "family", "number", "span", "needed", F.col("parts").alias("notice"),
                        F.posexplode(minhashes(F.col("parts"))).alias("band", "value"))
    met = banded.join(lookup_side(landed(keys, "notice-bands")), ["span", "band", "value"])
    met = met.select("id", "license", "family", "number", "notice", "needed", "first", F.array_intersect("notice", "parts").alias("found"))
    share = F.size("found") / F.size("notice")
    best = (met.withColumn("share", share).filter((F.col("share") >= min_containment) & F.forall("needed", lambda runs: F.arrays_overlap(runs, F.col("found")))).groupBy("id", "family", "number")
            .agg(F.max(F.struct("share", (-F.col("first")).cast("long").alias("at"), "license", "found", "notice")).alias("m")))
    family = best.groupBy("id", "family").agg(F.collect_list("m").alias("all"))
    own = F.filter("all", lambda x: ~F.exists("all", lambda y: (y["license"] != x["license"]) & (F.size(y["found"]) > F.size(x["found"]))
                                              & (F.size(F.array_except(x["found"], y["notice"])) == 0)))
    named = family.select("id", F.explode(own).alias("x")).select("id", "x.license", "x.share", "x.at")
    every_match = named.unionByName(short_notices(docs, notices, id_col, text_col)).unionByName(spdx_licenses(docs, notices, id_col, text_col))
    return (every_match.groupBy("id", "license").agg(F.max(F.struct("share", "at")).alias("m"))
            .select("id", "license", F.col("m.share").alias("containment"), (-F.col("m.at")).alias("first_word")))

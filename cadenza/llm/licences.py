"""Licences by canonical digest: texts that are, word for word, a known licence or licence notice.

Case, punctuation, copyright lines and equivalent spellings do not change what a licence says, so they
are removed before hashing. The digest of every whole text, and of every whole line in it, is joined
with the digests of known licence texts and of the usual one-line notices.

Defined results: NULL and empty texts, and texts of punctuation or copyright lines alone, match
nothing; a notice repeated in a document counts once, with its number of occurrences.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import MAX_BROADCAST_ROWS

# One-line notices: what precedes a licence's name, and the names in use.
NOTICE_OPENINGS = ("Licensed under", "Released under", "This work is licensed under", "Distributed under", "SPDX-License-Identifier:")
LICENCE_NAMES = {
    "MIT": ("the MIT License", "MIT"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache-2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPL-2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPL-3.0"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL-2.0"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "BSD-3-Clause"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0"),
}

# Spellings that mean the same, in lower case.
EQUIVALENT = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-infringement": "noninfringement",
    "and/or": "and or",
    "&": " and ",
    "https:": "http:",
    "copyright owner": "copyright holder",
    "per cent": "percent",
}
_COPYRIGHT_LINE = r"^[\x20\t*#/;-]*(?i:copyright\b.*(?:\d{4}|<year>|\(c\)|©)|\(c\)|©|all rights reserved)"


def canonical_lines(text: str | Column) -> Column:
    """Each line's lower-case words in one spelling, joined by single spaces; lines without any are dropped."""

    def canonical(line: Column) -> Column:
        spelled = F.lower(line)
        for spelling, common in EQUIVALENT.items():
            spelled = F.replace(spelled, F.lit(spelling), F.lit(common))
        words = F.trim(F.regexp_replace(spelled, r"[^\p{L}\p{N}]+", " "))
        return F.when(line.rlike(_COPYRIGHT_LINE), "").otherwise(words)

    return F.array_remove(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), canonical), "")


def known_licences(spark: SparkSession) -> DataFrame:
    """(license_id, form, text) of the licence texts in this package and the usual notices."""
    texts = [(f.name.removesuffix(".txt"), "text", f.read_text("utf-8")) for f in files(__package__).joinpath("licence_texts").iterdir()]
    notices = [(i, "notice", f"{o} {n}") for i, names in LICENCE_NAMES.items() for n in names for o in NOTICE_OPENINGS]
    return spark.createDataFrame(sorted(texts) + notices, "license_id string, form string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, license_id, form, whole_document, occurrences) of every known licence in a document.

    ``known`` may bring more licences, as (license_id, form, text).
    """
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (
        known.select("license_id", "form", canonical_lines("text").alias("lines"))
        .where(F.size("lines") > 0)
        .select("license_id", "form", F.md5(F.array_join("lines", " ")).alias("digest"))
        .distinct()
    )
    if digests.count() <= MAX_BROADCAST_ROWS:
        digests = F.broadcast(digests)
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("unit")))
    units = F.concat(whole, F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit"))))
    found = (
        docs.select("doc_id", canonical_lines("text").alias("lines"))
        .where(F.size("lines") > 0)
        .select("doc_id", F.explode(units).alias("u"))
        .select("doc_id", "u.whole", F.md5("u.unit").alias("digest"))
        .join(digests, "digest")
    )
    return found.groupBy("doc_id", "license_id", "form").agg(
        F.max("whole").alias("whole_document"), F.greatest(F.lit(1), F.count_if(~F.col("whole"))).cast("long").alias("occurrences")
    )

"""Licence statements in documents, by canonical digests. Built-in functions only."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Widely used licence notices: SPDX id and text. Full texts lie in the folder license_texts.
KNOWN_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Titles that copies of a licence carry above or below their copyright lines, if any.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
#: Where the instructions begin that some copies of a licence leave out.
APPENDICES = {
    "Apache-2.0": ["END OF TERMS AND CONDITIONS", "APPENDIX: How to apply"],
    "GPL-2.0-only": ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"],
    "GPL-3.0-only": ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"],
    "LGPL-2.1-only": ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"],
}

#: Spellings that mean the same, after lower-casing and stripping punctuation.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "released under": "licensed under",
    "distributed under": "licensed under",
    "available under": "licensed under",
    "creative commons attribution": "cc by",
    "non commercial": "noncommercial",
    "noncommercial": "nc",
    "sharealike": "sa",
    "version": "v",
    "organisation": "organization",
    "favour": "favor",
}
#: More of them, which only matter in whole licences.
EQUIVALENT_IN_WHOLE = {
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "and or": "and",
    "https": "http",
    "www": "",
}
#: Where licences name their holder: what stands before and after the name.
HOLDERS = [
    ("neither the name of", "nor the names of (?:(?:its|their|any|the) )?contributors"),
    ("software is provided by", "as is"),
    ("as is and", "disclaims all warranties"),
    ("in no event shall", "be liable"),
]
#: A copyright statement up to the end of its line, or to the licence that follows on the same line. Lines
#: of running text can begin with the word, too.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?![\s-]+(?:notices?|holders?|owners?|licen[cs]es?|laws?|interests?|statements?|"
    r"disclaimer|treaty|permission|related|and|or|on|in|is|the software|the library)\b)|\(c\)(?!\s+(?:you|if|any|to)\b)|©)"
    r"[^\n]*?(?=\n|\z|permission is hereby granted|permission to use, copy|redistribution and use in)"
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts as a table (license_id, text), one row for each form in use."""
    return spark.createDataFrame([*KNOWN_NOTICES, *_full_texts()], "license_id string, text string")


def _full_texts() -> list[tuple[str, str]]:
    """Each full licence with and without its title, item numbers, appendix and 'All rights reserved'."""
    texts = []
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = [text, *(text[: text.index(start)] for start in APPENDICES.get(name, []))]
        if name in TITLES:
            forms.append(re.sub(r"(?m)^\d\. ", "", text))
            forms = [f"{title}\n{rights}\n{form}" for title in ["", *TITLES[name]] for rights in ("", "All rights reserved.") for form in forms]
        texts += [(name, form) for form in dict.fromkeys(forms)]
    return texts


def canonical(text: Column) -> Column:
    """A text without what may differ between copies of one licence; line ends stay.

    Lower case; lines that begin with a copyright statement emptied; everything but letters and
    digits turned into single spaces; equivalent spellings replaced.
    """
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    return _respelled(text, EQUIVALENT)


def whole(canonical_text: Column) -> Column:
    """A canonical text as one line that doesn't depend on line breaks or on who holds the rights."""
    text = F.concat(F.lit(" "), _joined(canonical_text), F.lit(" "))
    # Again, for those that a line break parted.
    text = _respelled(text, {k: v for k, v in EQUIVALENT.items() if " " in k} | EQUIVALENT_IN_WHOLE)
    for before, after in HOLDERS:
        text = F.regexp_replace(text, f" {before} (?:[^ ]++ ){{1,20}}?{after} ", f" {before} ")
    return _joined(text)


def _respelled(text: Column, spellings: dict[str, str]) -> Column:
    for spelling, common in spellings.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {common} " if common else " "))
    return text


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Which known licence texts every row of ``docs`` (doc_id, text) is or holds.

    The canonical form of each whole text, and of each of its lines, is hashed (for the whole text
    without regard to line breaks and to the holder's name), and the digests are joined to those of ``licenses`` (license_id, text). Only digests leave the scan, and each task
    sums up its documents before the shuffle.

    Returns doc_id, license_id string (of the licence that the whole text is, the first in order if
    several have the same text; NULL if none) and notices array<string> (distinct ids of the
    licences that make up a line, sorted). NULL and empty texts hold none. Repeated rows each get
    their result. Other columns are left aside.
    """
    known = licenses.select("license_id", canonical(F.col("text")).alias("canonical"))
    known = known.select("license_id", F.explode(F.array(_part("canonical", True), _part("canonical", False))).alias("part"))
    known = known.select("license_id", "part.*").where("license_id is not null and digest is not null").distinct()
    lines = F.filter(F.transform(F.split("canonical", "\n"), _joined), lambda line: line != "")
    parts = F.concat(
        F.array(_part("canonical", True)),
        F.transform(F.array_distinct(lines), lambda line: F.struct(_digest(line).alias("digest"), F.lit(False).alias("whole"))),
    )
    hashed = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", canonical(F.coalesce("text", F.lit(""))).alias("canonical")
    ).select("row", "doc_id", F.explode(parts).alias("part"))
    return (
        hashed.select("row", "doc_id", "part.*")
        .join(known, ["digest", "whole"], "left")
        # The whole text always has a row, so no document is lost here.
        .where("whole or license_id is not null")
        .groupBy("row", "doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"),
        )
        .drop("row")
    )


def _part(column: str, is_whole: bool) -> Column:
    """The digest of a canonical text as a whole, or as one line."""
    text = F.col(column)
    return F.struct(_digest(whole(text) if is_whole else _joined(text)).alias("digest"), F.lit(is_whole).alias("whole"))


def _joined(text: Column) -> Column:
    """The words of a canonical text, parted by single spaces."""
    return F.trim(F.regexp_replace(text, r"\s++", " "))


def _digest(text: Column) -> Column:
    return F.when(text != "", F.sha2(text, 256))

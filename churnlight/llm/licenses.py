"""Detect known licenses by the digest of their canonical text, using only Spark SQL functions.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers
and copyright lines are ignored, and equivalent spellings are normalized. Besides the full text,
each whole paragraph and line is looked up, to catch license notices in documents that are not
licenses themselves. Matching is exact: one extra word, such as "not", prevents a match.
"""

from __future__ import annotations

import tomllib
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.llm.columns import digest, text_or_empty
from churnlight.llm.keyed import BROADCAST_KEYS
from churnlight.sources.scratch import materialize

# Maps spelling variants, with spaces removed, to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Templates for license notices and for the titles of license texts. {} is the license name.
NOTICE_TEMPLATES = ["SPDX-License-Identifier: {}", "License: {}"] + [
    f"{subject} {verb} under {article} {{}}"
    for subject in (
        "",
        "This work is",
        "This project is",
        "This software is",
        "This file is",
    )
    for verb in ("licensed", "released", "distributed", "available")
    for article in ("", "the", "a", "the terms of the")
]
TITLE_TEMPLATES = ["", "{}", "The {}"]

# Patterns for lowercased text. A copyright line needs a symbol, a year or a year placeholder, so
# that a sentence that happens to wrap before "copyright notice" is not stripped.
_LINE_PREFIX_PATTERN = r"(?md)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PREFIX_PATTERN = (
    r"copyright\h*+(?:\(c\)|©|\d{4}|[<\[{](?:year|yyyy))|(?:\(c\)|©)\h*+\d{4}"
)
COPYRIGHT_LINE_PATTERN = (
    rf"(?:{_COPYRIGHT_PREFIX_PATTERN})(?:.*(all rights reserved))?.*"
)
LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{1,4})[.)](?=\h)"
ALL_RIGHTS_RESERVED = "allrightsreserved"


def canonical_lines(text: Column | str) -> Column:
    """Normalize text to lowercase letters and digits, preserving line breaks."""
    lines = F.regexp_replace(F.lower(text_or_empty(text)), r"\r\n?", "\n")
    # Keep "all rights reserved" at the end of a copyright line as a line of its own.
    lines = F.regexp_replace(
        lines,
        f"{_LINE_PREFIX_PATTERN}(?:{COPYRIGHT_LINE_PATTERN}|{LIST_MARKER_PATTERN})",
        "$1",
    )
    return F.regexp_replace(
        F.replace(lines, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def canonical_digest(lines: Column) -> Column:
    """Return the digest of ``canonical_lines`` output, ignoring line breaks and spelling variants."""
    text = F.replace(lines, F.lit("\n"), F.lit(""))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    # Strip "all rights reserved" before the license terms, where it is part of the copyright line.
    return digest(
        F.regexp_replace(text, f"^(.{{0,80}}?){ALL_RIGHTS_RESERVED}(?=.)", "$1")
    )


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``digest`` for the texts and notices in ``known_licenses.toml``."""
    catalog = tomllib.loads(
        files(__package__).joinpath("known_licenses.toml").read_text("utf-8")
    )

    def to_string_array(values: list[str]) -> Column:
        return F.lit(values).cast("array<string>")

    entries = [
        F.struct(
            F.lit(name).alias("license"),
            to_string_array([name, f"{name} License", *entry.get("names", [])]).alias(
                "names"
            ),
            to_string_array(entry.get("texts", [])).alias("texts"),
            to_string_array(entry.get("digests", [])).alias("digests"),
        )
        for name, entry in catalog.items()
    ]
    licenses = spark.range(0, 1, 1, 1).select(F.inline(F.array(*entries)))
    license_names = licenses.withColumn("name", F.explode("names"))
    notices = license_names.withColumn("text", F.explode(F.lit(NOTICE_TEMPLATES)))
    bodies = license_names.withColumn("body", F.explode("texts"))
    titled_bodies = bodies.withColumn("title", F.explode(F.lit(TITLE_TEMPLATES)))
    templates = notices.select("license", "name", "text").union(
        titled_bodies.select("license", "name", F.concat("title", F.lit("\n"), "body"))
    )
    text = F.replace("text", F.lit("{}"), F.col("name"))
    computed = templates.select(
        "license", canonical_digest(canonical_lines(text)).alias("digest")
    )
    precomputed = licenses.select(
        "license", F.explode(F.transform("digests", lambda d: F.unhex(d)))
    )
    return computed.union(precomputed).distinct()


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``license`` and ``digest`` for a folder of license files, each named after its license."""
    texts = spark.read.text(folder, wholetext=True)
    return texts.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        canonical_digest(canonical_lines("value")).alias("digest"),
    )


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``licenses`` and ``whole_text_license`` for each input row.

    ``whole_text_license`` is the license matching the full text (the first by name if several
    match), or null. ``licenses`` holds only that license if there is one, and otherwise the sorted
    licenses matched by paragraphs and lines. ``known_licenses`` has the columns ``license`` and
    ``digest`` and defaults to the result of ``load_known_licenses``.

    Null, empty and copyright-only texts have no license. Texts are not truncated. Duplicate rows
    and null ids are preserved, empty input yields no rows, and other columns are ignored. Only one
    small row per document is shuffled.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    known_licenses = materialize(
        known_licenses.select("license", "digest").dropna().distinct()
    )
    if known_licenses.count() <= BROADCAST_KEYS:
        known_licenses = F.broadcast(known_licenses)

    lines = canonical_lines("text").alias("lines")
    # Count duplicate rows per partition, so that a single task never has to explode all of them.
    content_key = F.struct(digest("text"), F.spark_partition_id()).alias("content")
    texts = docs.select("doc_id", content_key, lines)
    parts = F.concat(F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n"))
    # Prepend a null sentinel so that every input row is counted, even if nothing matches.
    parts = F.posexplode(F.concat(F.array(F.lit(None)), F.array_distinct(parts)))
    passages = texts.select("doc_id", "content", parts.alias("place", "passage"))
    is_sentinel = F.col("place") == 0
    is_whole_text = F.col("place") == 1
    digests = passages.filter(is_sentinel | F.col("passage").rlike("[^\n]")).select(
        "doc_id", "content", "place", canonical_digest(F.col("passage")).alias("digest")
    )
    joined = digests.join(known_licenses, "digest", "left")
    matches = joined.filter(is_sentinel | F.col("license").isNotNull())
    doc_licenses = matches.groupBy("doc_id", "content").agg(
        F.count_if(is_sentinel).alias("copies"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min(F.when(is_whole_text, F.col("license"))).alias("whole_text_license"),
    )
    with_duplicates = doc_licenses.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    whole_text_license = F.col("whole_text_license")
    licenses = F.when(whole_text_license.isNull(), F.col("licenses")).otherwise(
        F.array(whole_text_license)
    )
    return with_duplicates.select(
        "doc_id", licenses.alias("licenses"), whole_text_license
    )

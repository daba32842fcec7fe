"""Detect licenses by the digest of their canonical text, using only built-in Spark functions.

The canonical form follows the SPDX License List Matching Guidelines.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
    xxhash64,
)

from tripledger.functions.evaluation import evaluate_once
from tripledger.llm.license_texts import (
    EQUIVALENT_SPELLINGS,
    LONG_TEXT_DIGESTS,
    known_texts,
)
from tripledger.llm.staging import staged
from tripledger.operators.keys import adaptive_lookup

# "Copyright" must be followed by a symbol, year or placeholder, since a wrapped clause may start
# with the bare word. "(c)" alone requires a year, since it is also used as a list marker.
COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\r\n©]*?(?:copyright:?[ \t]*(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*(?:\d{4}|copyright\b)).*"
    r"(?:\R[^\p{L}\p{N}\r\n]*all rights reserved[^\p{L}\p{N}\r\n]*$)?"
)
BULLET_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\r\n]*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]+(?=\p{L})"
)

# Two spaces, so adjacent spelling variants don't share a delimiter and all get replaced.
SEPARATOR = "  "


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of `text` after normalizing case, whitespace and spelling and removing
    punctuation, list markers and copyright lines. The result is null if no words remain.
    """
    body = regexp_replace(
        regexp_replace(lower(text), COPYRIGHT_LINE_PATTERN, ""), BULLET_PATTERN, ""
    )
    padded = concat(lit(" "), replace(body, lit("&"), lit(" and ")), lit(" "))
    words = regexp_replace(padded, r"[^\p{L}\p{N}]+", SEPARATOR)

    def pad_phrase(phrase: str) -> Column:
        return lit(f" {phrase.replace(' ', SEPARATOR)} ")

    def compute_digest(cleaned: Column) -> Column:
        canonical = reduce(
            lambda acc, pair: replace(acc, *map(pad_phrase, pair)),
            EQUIVALENT_SPELLINGS.items(),
            cleaned,
        )
        has_variant = cleaned.rlike(
            f"  (?:{'|'.join(EQUIVALENT_SPELLINGS).replace(' ', SEPARATOR)}) "
        )
        return when(
            cleaned != SEPARATOR,
            sha2(when(has_variant, canonical).otherwise(cleaned), 256),
        )

    return transform(array(words), compute_digest)[0]


def build_catalogue(licenses_df: DataFrame) -> DataFrame:
    """Build a (`license_id`, `digest`) catalogue from (`license_id`, `text`) rows."""
    return licenses_df.select(
        "license_id", evaluate_once(canonical_digest(col("text"))).alias("digest")
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue. To add custom licenses, union it with the output of `build_catalogue`."""

    def create_license_df(rows: Iterable[tuple[str, str]], value_col: str) -> DataFrame:
        entries = from_json(lit(json.dumps(list(rows))), "array<array<string>>")
        return spark.tvf.explode(entries).selectExpr(
            "col[0] AS license_id", f"col[1] AS {value_col}"
        )

    return build_catalogue(create_license_df(known_texts(), "text")).union(
        create_license_df(LONG_TEXT_DIGESTS.items(), "digest")
    )


def scan_licenses(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Match each (`doc_id`, `text`) against a (`license_id`, `digest`) catalogue, in full and line by line.

    Returns `doc_id`, the full text's `digest`, `license_id` (the license matching the full text,
    or null) and `licenses` (a sorted array of all full-text and full-line matches). A license does
    not match if its wording differs after normalization or if it is only quoted within a line.

    Null, empty and copyright-only texts have no digest and no license. Catalogue entries that share
    a digest resolve to the smallest `license_id`. Long texts are hashed without truncation.
    Duplicate rows produce one result, null `doc_id`s are kept, and empty input gives empty output.
    """
    catalogue_df = (
        known_licenses(docs_df.sparkSession) if catalogue_df is None else catalogue_df
    )
    digests_df = staged(
        catalogue_df.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    )
    # Part 0 is the full text; the remaining parts are its lines.
    parts = posexplode(
        array_prepend(split(coalesce("text", lit("")), "\n"), col("text"))
    )
    candidates_df = (
        docs_df.select(
            "doc_id", "text", evaluate_once(xxhash64("text")).alias("version")
        )
        .select("doc_id", "version", parts.alias("part", "content"))
        .select(
            "doc_id",
            "version",
            "part",
            evaluate_once(canonical_digest(col("content"))).alias("digest"),
        )
        .filter("part = 0 OR digest IS NOT NULL")
    )
    return (
        adaptive_lookup(candidates_df, digests_df, ["digest"])
        .filter("part = 0 OR license_id IS NOT NULL")
        .groupBy("doc_id", "version")
        .agg(
            expr("max(if(part = 0, digest, NULL)) AS digest"),
            expr("max(if(part = 0, license_id, NULL)) AS license_id"),
            expr("sort_array(collect_set(license_id)) AS licenses"),
        )
        .drop("version")
    )

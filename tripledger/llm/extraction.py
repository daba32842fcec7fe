"""Main text extraction from web pages using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    expr,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract,
    xxhash64,
)

from tripledger.errors import InvalidArgument
from tripledger.llm.arrays import Batches, iter_key_groups
from tripledger.llm.page_outline import Outline
from tripledger.llm.staging import staged
from tripledger.llm.wrappers import extract_main_texts
from tripledger.operators.keys import adaptive_lookup

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, *, group_pages: int = 128, group_bytes: int = 8 << 20
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a single space.
    Large hosts are salted into groups of at most roughly `group_pages` pages and `group_bytes` bytes. Each
    group induces its own wrapper, so every page contributes and no task has to hold an entire large host.

    Null HTML, or HTML without an article, gives empty text. Long pages are not truncated. Pages
    without a host are treated as one host. The only page of a host or layout has nothing to be
    compared with, so extraction falls back to its own markup and block weights; ties go to the first
    block. Every row gets a result, and duplicate rows get the same one. Empty input gives empty output.
    """
    if group_pages < 1 or group_bytes < 1:
        raise InvalidArgument("group_pages and group_bytes must be positive")
    host_hash = xxhash64(
        regexp_extract(lower(coalesce("url", lit(""))), HOST_PATTERN, 1)
    )
    rows = pages.select(
        "page_id",
        "url",
        coalesce("html", lit("")).alias("html"),
        host_hash.alias("host"),
    )
    group_fraction = greatest(octet_length("html") / group_bytes, lit(1 / group_pages))
    large_hosts = staged(
        rows.groupBy("host")
        .agg(ceil(F.sum(group_fraction)).alias("groups"))
        .filter("groups > 1")
    )
    salted_key = expr(
        "xxhash64(host, pmod(xxhash64(page_id, url), coalesce(groups, 1)))"
    )
    return (
        adaptive_lookup(rows, large_hosts, ["host"])
        .select("page_id", "url", "html", salted_key.alias("group"))
        .repartition("group")
        .sortWithinPartitions("group", "page_id", "url", "html")
        .mapInArrow(
            _extract,
            rows.select("page_id", "url").schema.toNullable().add("text", "string"),
        )
    )


def _extract(batches: Batches) -> Iterator[pa.RecordBatch]:
    for group in iter_key_groups(batches, "group"):
        encoded_html = group["html"].dictionary_encode()
        texts = extract_main_texts(
            [Outline.of(html) for html in encoded_html.dictionary.to_pylist()]
        )
        yield group.select(["page_id", "url"]).append_column(
            "text", pa.array(texts).take(encoded_html.indices)
        )

"""Quality rules: per-document text metrics and detection of boilerplate lines repeated within a host.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripledger.functions.evaluation import evaluate_once
from tripledger.llm.staging import staged
from tripledger.llm.words import WHITE_SPACE, WORD_PATTERN
from tripledger.operators.keys import lookup, adaptive_lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for quality checks and boilerplate detection.

    A line is boilerplate if it appears in more than `max_line_documents` documents of its host,
    regardless of host size. Short lines such as "Yes." (up to `short_line_chars`, excluding
    whitespace) recur by chance in proportion to host size, so they must also appear in more than
    `max_line_share` of the host's documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_share: float = 0.005
    max_removed_percent: int = 50
    short_line_chars: int = 9


def with_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    host: str = "source",
    output: str = "quality",
) -> DataFrame:
    """Add or replace the struct column `output` with quality results for each row's `text`. Fields:

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by trigrams that occur more than once in the text;
    - `base_failed`: too few words, or too many repeated words;
    - `n_removed_lines`, `removed_chars` (counted like `word_chars`), and `clean_text` without those lines;
    - `depleted`: the share of boilerplate exceeds the threshold;
    - `kept`: neither `base_failed` nor `depleted`.

    Line matching ignores case and whitespace and treats all numbers as equal. Duplicate texts and
    duplicate rows count as one document per host; dropping them is left to deduplication, which
    keeps one copy. All input rows are returned. Rows with a null `host` are grouped as one host.
    Null text is measured as empty, fails the checks and stays null. A value exactly at a threshold
    passes. Texts are never truncated. Empty input gives empty output.
    """
    # Joining on the version hash alone would be skewed by heavily duplicated texts. The key is
    # computed before the join so that text is shuffled only if the caller uses it downstream.
    id_hash = xxhash64("doc_id").alias("identity")
    version_hash = xxhash64(host, "text").alias("version")
    keyed_metrics = struct(
        id_hash,
        version_hash,
        _compute_text_metrics(coalesce("text", lit(""))).alias("measures"),
    )
    metrics_df = docs.withColumn(output, evaluate_once(keyed_metrics))
    boilerplate_df = _find_boilerplate_lines(
        docs.select(id_hash, version_hash, xxhash64(host).alias("host"), "text"),
        thresholds,
    )
    joined_df = metrics_df.join(
        boilerplate_df,
        [
            metrics_df[output][key] == boilerplate_df[key]
            for key in ("identity", "version")
        ],
        "left",
    )

    metrics = metrics_df[output]["measures"]
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    removed_chars = coalesce(boilerplate_df["removed_chars"], lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    exceeds_boilerplate_limit = (
        100 * removed_chars > thresholds.max_removed_percent * metrics["word_chars"]
    )
    quality = struct(
        f"{output}.measures.*",
        base_failed.alias("base_failed"),
        coalesce(array_size(boilerplate_df["removed"]), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        _remove_lines(metrics_df["text"], boilerplate_df["removed"]).alias(
            "clean_text"
        ),
        exceeds_boilerplate_limit.alias("depleted"),
        (~base_failed & ~exceeds_boilerplate_limit).alias("kept"),
    )
    return joined_df.withColumn(output, quality).drop(
        *(boilerplate_df[name] for name in boilerplate_df.columns)
    )


def _find_boilerplate_lines(
    docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line numbers and their total character count for each document that has any."""
    stripped_text = regexp_replace("text", f"[{WHITE_SPACE}&&[^\\n]]+", "")
    lines = staged(
        docs.select(
            "identity",
            "version",
            "host",
            posexplode(split(stripped_text, "\n")).alias("number", "line"),
        )
        .filter("line <> ''")
        .withColumn("chars", length("line"))
        .withColumn(
            "line", xxhash64("host", regexp_replace(lower("line"), "[0-9]+", "0"))
        )
    )
    host_doc_counts = lines.groupBy("host").agg(
        count_distinct("version").alias("host_documents")
    )
    candidate_lines = (
        lines.groupBy("line", "host")
        .agg(
            count_distinct("version").alias("documents"),
            F.min("chars").alias("shortest"),
        )
        .filter(col("documents") > thresholds.max_line_documents)
    )
    boilerplate_lines = lookup(candidate_lines, host_doc_counts, ["host"]).filter(
        (col("shortest") > thresholds.short_line_chars)
        | (col("documents") > thresholds.max_line_share * col("host_documents"))
    )
    return (
        adaptive_lookup(
            lines, staged(boilerplate_lines.select("line")), ["line"], "left_semi"
        )
        .groupBy("identity", "version")
        .agg(collect_set(struct("number", "chars")).alias("found"))
        .selectExpr(
            "identity",
            "version",
            "found.number AS removed",
            "aggregate(found.chars, 0L, (total, chars) -> total + chars) AS removed_chars",
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""
    offsets = range(REPEAT_WINDOW)
    ngrams = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: struct(
            xxhash64(*(words[start + offset] for offset in offsets)).alias("key"),
            start.alias("at"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (get(sorted_ngrams, index - 1).key == ngram.key) | (
                get(sorted_ngrams, index + 1).key == ngram.key
            )

        positions = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: array(*(ngram.at + offset for offset in offsets)),
        )
        return size(array_distinct(flatten(positions)))

    return _let(sort_array(ngrams), count_covered_words)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        _let(split(text, "\n"), join_remaining_lines)
    )

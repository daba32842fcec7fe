"""Small test corpora and related helpers. All words and texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": ["ka", "rk", "sto", "vik", "ul", "dr", "ø", "hal"],
    "south": ["mi", "la", "no", "que", "ra", "ción", "es", "bi"],
    "east": ["жи", "ва", "ко", "ст", "ль", "ра", "ни", "че"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  leading and trailing  ",
    "tabs\tand\nlines\r\nand no-break\x1cseparators\x85",
    "ÀÉÎ ß İ 梦 🙂🙂 é \x00 ▁marker",
    "it's 12345 o'clock <|endoftext|> isn't it<|endoftext|>",
    "x" * 3000,
    "a b " * 40,
]

# Column names used internally by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "version",
    "host",
    "identity",
    "removed",
    "digest",
    "bucket",
    "shard",
    "block",
    "count",
    "score",
    "held_out",
    "kept",
    "quality",
    "language",
    "ids",
    "group",
    "row",
    "n_tokens",
    "component_id",
    "_",
    "odd.name",
)


def words(count: int, seed: object, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object, language: str = "north") -> str:
    return " ".join(words(word_count, seed, language))


def documents(
    spark: SparkSession,
    texts: list,
    lang: str | None = "north",
    source: str | None = "site",
) -> DataFrame:
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def reference_components(node_ids, edges) -> dict:
    component_ids = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids

"""Strict JSON parsing on top of `from_json`, which is too permissive on its own."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
)

from tripledger.functions.evaluation import evaluate_once

_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|[-+.0-9eE]++)\z)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse `text` into the struct column `output_col` using `fields_ddl`, or null if it is invalid.

    The input must be valid UTF-8 and exactly one JSON object whose fields match their types or are
    null. Only `string` fields coerce any JSON value; validate those with `are_json_strings`.

    `from_json` ignores trailing content. To detect it, the input is wrapped in an array followed by
    a sentinel holding its hash. The sentinel is the second element only after one complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))
    schema = f"items array<struct<{fields_ddl}, _seal string>>, corrupt string"
    is_valid = expr("_json.corrupt IS NULL") & (
        expr("get(_json.items, 1)._seal") == sentinel
    )
    return (
        df.withColumn(
            "_json",
            when(is_valid_utf8(text), from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn(
            output_col, evaluate_once(when(is_valid, expr("get(_json.items, 0)")))
        )
        .drop("_json")
    )


def are_json_strings(
    string_cols: Iterable[str], text: Column, fields_ddl: str
) -> Column:
    """Return whether `string_cols`, parsed from `text` using `fields_ddl`, were strings in the source JSON.

    Few values look as if they were coerced from another JSON type. Only those rows are parsed
    again, with variant fields in place of strings to preserve the original types.
    """
    maybe_coerced = exists(
        array(*string_cols), lambda value: value.rlike(_NON_STRING_PATTERN)
    )
    as_strings, as_variants = (
        to_json(from_json(text, schema), {"ignoreNullFields": "false"})
        for schema in (fields_ddl, re.sub(r" string\b", " variant", fields_ddl))
    )
    return when(maybe_coerced, as_strings == as_variants).otherwise(True)


def variant_to_long(value: Column) -> Column:
    """Cast a numeric variant to bigint, truncating toward zero and clamping on overflow; null if not numeric."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    nearest_limit = when(value.try_cast("double") > 0, 2**63 - 1).otherwise(-(2**63))
    return when(is_number, coalesce(value.try_cast("bigint"), nearest_limit))

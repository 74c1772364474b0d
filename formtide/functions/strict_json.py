"""Strict, browser-compatible JSON parsing and serialization.

Spark's built-in parser parses each input once, regardless of size. However, it rejects valid JSON
that has duplicate keys or exceeds its limits on nesting depth or the length of numbers, keys and
strings. It also corrupts lone surrogates. Only those inputs fall back to a Python UDF.
"""

import json
import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from formtide.functions.exact_json import replace_lone_surrogates, parse_json

# Random token that is not expected to appear in any input.
_SENTINEL = secrets.token_hex(16)

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SURROGATE_PATTERN = r"\\u[dD][89a-fA-F]"
_BACKSLASH_OR_PAIR_PATTERN = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F]"
_FLAG_FIELDS = ("parsed", "is_object", "is_null", "has_other_types")

# Control character escapes that contain a hex letter, which Spark writes in uppercase.
_HEX_LETTER_ESCAPES = (
    "000b",
    "000e",
    "000f",
    "001a",
    "001b",
    "001c",
    "001d",
    "001e",
    "001f",
)


def with_json_fields(
    rows: DataFrame, text_col: str, keys: Sequence[str], alias: str
) -> DataFrame:
    """Add a struct of ``parsed``, ``is_object``, ``is_null``, ``has_other_types`` and ``strings``.

    ``parsed`` is true if the text is exactly one JSON value. ``strings`` holds the string value of
    each requested top-level key, or null if it has none. ``has_other_types`` is true if any of
    those keys has a non-null, non-string value. For duplicate keys, the last value is used.

    Each input is parsed only once, however many downstream columns and filters use the struct.
    """
    text = col(text_col)
    document = col("_document")
    native_result = col("_reading")
    parsed_df = rows.select(
        "*", _prevent_inlining(_parse_with_sentinel(text)).alias("_document")
    )
    extracted_df = parsed_df.select(
        *rows.columns,
        _prevent_inlining(_build_parse_result(text, document, keys)).alias("_reading"),
    )
    needs_fallback = when(native_result.parsed, _has_lone_surrogate(text)).otherwise(
        _looks_like_json(text)
    )
    fallback_result = _parse_with_udf(when(needs_fallback, text), keys)
    return extracted_df.select(
        *rows.columns,
        _prevent_inlining(coalesce(fallback_result, native_result)).alias(alias),
    )


def extract_string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given string fields of a payload written by ``encode_payload`` into a struct."""
    return from_json(text, StructType([StructField(key, StringType()) for key in keys]))


def encode_payload(fields: Column) -> Column:
    """Serialize a struct of non-null strings to JSON, byte-identical to what a browser would post.

    While escapes are lowercased, escaped backslashes are masked with NUL, which cannot appear in
    JSON text. This preserves literal values that only look like escape sequences.
    """
    encoded = to_json(fields)
    backslash = lit(r"\\")
    placeholder = lit("\0")
    normalized = replace(encoded, backslash, placeholder)
    for digits in _HEX_LETTER_ESCAPES:
        normalized = replace(
            normalized, lit(rf"\u{digits.upper()}"), lit(rf"\u{digits}")
        )
    return when(
        encoded.contains(r"\u"), replace(normalized, placeholder, backslash)
    ).otherwise(encoded)


def _prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so that the Spark optimizer cannot inline it."""
    return explode(array(value))


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` as the first element of a JSON array, followed by the sentinel.

    Spark's parser ignores trailing content after a value. The sentinel is the second element only
    if the text is exactly one JSON value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL}"]')))


def _build_parse_result(text: Column, document: Column, keys: Sequence[str]) -> Column:
    is_parsed = try_variant_get(document, "$[1]", "string").eqNullSafe(_SENTINEL)
    members = {key: variant_get(document, f'$[0]["{key}"]', "variant") for key in keys}
    types = {key: when(is_parsed, schema_of_variant(members[key])) for key in keys}
    strings = (
        when(types[k] == "STRING", members[k].cast("string")).alias(k) for k in keys
    )
    type_mismatches = (
        dtype.isin("STRING", "VOID").eqNullSafe(False) for dtype in types.values()
    )
    flags = (
        is_parsed,
        is_parsed & text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{"),
        is_parsed & text.rlike(rf"\A{_WHITESPACE_PATTERN}n"),
        reduce(or_, type_mismatches),
    )
    flag_columns = (flag.alias(name) for name, flag in zip(_FLAG_FIELDS, flags))
    return struct(*flag_columns, struct(*strings).alias("strings"))


def _looks_like_json(text: Column) -> Column:
    """Check whether text could be valid JSON, ruling out error pages and most truncated input."""
    return text.rlike(rf'\A{_WHITESPACE_PATTERN}[-0-9"\[{{]') & text.rlike(
        rf'[0-9"\]}}]{_WHITESPACE_PATTERN}\z'
    )


def _has_lone_surrogate(text: Column) -> Column:
    return text.contains(r"\u") & regexp_replace(
        text, _BACKSLASH_OR_PAIR_PATTERN, ""
    ).rlike(_SURROGATE_PATTERN)


def _parse_with_udf(text: Column, keys: Sequence[str]) -> Column:
    strings_type = pa.struct([(key, pa.string()) for key in keys])
    result_type = pa.struct(
        [*((flag, pa.bool_()) for flag in _FLAG_FIELDS), ("strings", strings_type)]
    )

    def parse_text(text: str) -> tuple:
        try:
            document = _parse_at_any_depth(text)
        except ValueError:
            return False, False, False, False, {}
        is_object = isinstance(document, dict)
        members = {
            k: document[k] for k in keys if is_object and document.get(k) is not None
        }
        strings = {
            k: replace_lone_surrogates(v)
            for k, v in members.items()
            if isinstance(v, str)
        }
        return True, is_object, document is None, len(strings) < len(members), strings

    @arrow_udf(from_arrow_type(result_type))
    def parse_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_numpy(zero_copy_only=False)
        return pa.array(
            [None if text is None else parse_text(text) for text in texts], result_type
        )

    return parse_batch(text)


def _parse_at_any_depth(text: str) -> object:
    try:
        # NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them.
        return json.loads(text, parse_int=float, parse_constant=int)
    except RecursionError:
        return parse_json(text)

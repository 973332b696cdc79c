"""Parse JSON documents while preserving the raw text of their values.

Spark's JSON functions reformat numbers (``12.50`` becomes ``12.5``), don't distinguish ``0`` from
``"0"``, and ignore content after the closing brace. The text layer needs all of that information, so a
non-recursive regex tokenizes the input, and counting start and end tokens tracks nesting to any depth.
Spark's parser is still used to decode strings and validate the structure of brackets and keys.
As a fast path, one regex extracts the fields of documents nested no deeper than an array of flat objects.

Spark's parser fails at a nesting depth of 1,000, a 1,000-character number or a 50,000-character key.
Such documents are accepted if all their tokens are valid and their brackets are balanced.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.members import format_member_list
from tallyhouse.functions.text import is_full_match

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_BARE_SCALAR = rf"{_STRING}|{_NUMBER}|true|false|null"
_SCALAR = rf"(?:{_BARE_SCALAR}){_SPACE}"
_EMPTY_CONTAINER = rf"\[{_SPACE}\]|\{{{_SPACE}\}}"
_FLAT_VALUE = (
    rf"{_BARE_SCALAR}|\[{_SPACE}{_SCALAR}(?:,{_SPACE}{_SCALAR})*+\]|{_EMPTY_CONTAINER}"
)
_NAME = rf"{_STRING}{_SPACE}:{_SPACE}"
_VALUE_END = rf"{_SPACE}(?:,(?!{_SPACE}(?:[\]}}]|\z))|(?=[\]}}])|\z)"
_OUTER_BRACKET = rf"\A{_SPACE}\[(?!{_SPACE}\])"
# A token is a flat inner value or an opening bracket (each with its key, if any), or a closing bracket.
# Each match is anchored to the end of the previous one and quantifiers don't backtrack, so matching is linear.
_TOKEN = rf"\G(?:{_OUTER_BRACKET}|{_SPACE}(?:{_NAME})?+(?:(?:{_FLAT_VALUE}){_VALUE_END}|[\[{{])|[\]}}]{_VALUE_END})"

_FLAT_FIELD = rf"{_SPACE}{_NAME}(?:{_FLAT_VALUE}){_SPACE}"
_FLAT_OBJECT = rf"\{{{_FLAT_FIELD}(?:,{_FLAT_FIELD})*+\}}"
_FLAT_OBJECTS = (
    rf"\[{_SPACE}{_FLAT_OBJECT}{_SPACE}(?:,{_SPACE}{_FLAT_OBJECT}{_SPACE})*+\]"
)
# A top-level field that needs no depth tracking. Group 1 captures the key and value, group 2 only the value.
_SHALLOW_FIELD = (
    rf"\G(?:\A{_SPACE}\{{|(?!\A),){_SPACE}({_NAME}({_FLAT_VALUE}|{_FLAT_OBJECT}|{_FLAT_OBJECTS}))"
    rf"{_SPACE}(?=,|\}}{_SPACE}\z)"
)

_MAX_PARSER_DEPTH = 1000
_LONG_NUMBER = rf'\A(?:{_STRING}|[^"\d]++|[\d.eE+-]{{1,999}}+(?![\d.eE]))*+\d'
_TOO_LONG_FOR_PARSER = rf'{_LONG_NUMBER}|\A{_SPACE}(?={_NAME})"[^"]{{50000}}'

_EMPTY_VALUE = rf"null|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|{_EMPTY_CONTAINER}"
_STRING_ARRAY = rf"\[(?:{_SPACE}{_STRING}{_SPACE},?)++\]"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a single-element array so ``value`` is evaluated once, however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _tokenize(text: Column, open_bracket: str) -> Column:
    """Return a struct of ``tokens`` and the token indices at which values start and end.

    Returns null unless the text is a single value that starts with ``open_bracket`` and has only valid tokens.
    """

    def index_tokens(tokens: Column) -> Column:
        indices = F.transform(tokens, lambda _, index: index)
        starts = F.filter(
            indices,
            lambda index: ~tokens[index].startswith("]")
            & ~tokens[index].startswith("}"),
        )
        ends = F.filter(
            indices,
            lambda index: ~tokens[index].endswith("[") & ~tokens[index].endswith("{"),
        )
        is_fully_tokenized = F.octet_length(F.array_join(tokens, "")) == F.octet_length(
            text
        )
        return F.when(
            is_fully_tokenized,
            F.struct(
                tokens.alias("tokens"), starts.alias("begun"), ends.alias("ended")
            ),
        )

    def validate_single_value(tokenized: Column) -> Column:
        is_balanced = F.array_size(tokenized["begun"]) == F.array_size(
            tokenized["ended"]
        )
        return F.when(
            is_balanced & (F.array_size(_value_starts_within_depth(tokenized, 0)) == 1),
            tokenized,
        )

    tokens = F.when(
        text.rlike(rf"\A{_SPACE}\Q{open_bracket}\E"),
        F.regexp_extract_all(text, F.lit(_TOKEN), 0),
    )
    return _evaluate_once(_evaluate_once(tokens, index_tokens), validate_single_value)


def _value_starts_within_depth(tokenized: Column, depth: int) -> Column:
    """Return the start indices of values nested at most ``depth`` levels deep."""
    return F.filter(
        tokenized["begun"],
        lambda index, n: (n <= depth)
        | (F.get(tokenized["ended"], n - depth - 1) < index),
    )


def _extract_members(tokenized: Column, with_names: bool = True) -> Column:
    """Return the raw text of each field or element of a tokenized value."""

    def join_tokens(start: Column, end: Column) -> Column:
        tokens = F.transform(
            F.sequence(start, end), lambda index: tokenized["tokens"][index]
        )
        return F.when(start == end, tokenized["tokens"][start]).otherwise(
            F.array_join(tokens, "")
        )

    def is_member_end(index: Column, n: Column) -> Column:
        next_start = F.coalesce(
            F.get(tokenized["begun"], n + 2), F.array_size(tokenized["tokens"]) - 1
        )
        return next_start > index

    starts = F.filter(_value_starts_within_depth(tokenized, 1), lambda index: index > 0)
    content_pattern = rf"(?s)\A{_SPACE}{'' if with_names else _NAME}(.*[^, \t\r\n])"
    ends = F.filter(tokenized["ended"], is_member_end)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.regexp_extract(
            join_tokens(start, end), content_pattern, 1
        ),
    )


def _fields(body: Column, with_names: bool) -> Column:
    """Return ``field_names`` and ``field_texts`` in reverse order, or null if ``body`` is not a valid JSON object.

    The shallow regex has matched the entire document if it finds as many fields as Spark's parser finds keys.
    """

    def validate_field_count(fields: Column) -> Column:
        match_count = F.array_size(fields["field_texts"])
        return F.when(
            (match_count > 0) & (match_count == F.array_size(fields["field_names"])),
            fields,
        )

    texts = F.regexp_extract_all(body, F.lit(_SHALLOW_FIELD), 1 if with_names else 2)
    shallow_fields = _evaluate_once(
        _reverse_fields(F.json_object_keys(body), texts), validate_field_count
    )
    return F.coalesce(shallow_fields, _parse_fields_any_depth(body, with_names))


def _reverse_fields(names: Column, texts: Column) -> Column:
    return F.struct(
        F.reverse(names).alias("field_names"), F.reverse(texts).alias("field_texts")
    )


def _parse_fields_any_depth(body: Column, with_names: bool) -> Column:
    def parse_tokens(tokenized: Column) -> Column:
        is_too_deep = F.array_size(
            _value_starts_within_depth(tokenized, _MAX_PARSER_DEPTH - 1)
        ) < F.array_size(tokenized["begun"])
        exceeds_parser_limits = is_too_deep | F.exists(
            tokenized["tokens"], lambda token: token.rlike(_TOO_LONG_FOR_PARSER)
        )
        fallback_names = F.transform(
            _extract_members(tokenized),
            lambda member: decode_json_string(F.regexp_extract(member, _STRING, 0)),
        )
        names = F.coalesce(
            F.json_object_keys(body), F.when(exceeds_parser_limits, fallback_names)
        )
        return F.when(
            tokenized.isNotNull(),
            _reverse_fields(names, _extract_members(tokenized, with_names)),
        )

    return _evaluate_once(
        _evaluate_once(_tokenize(body, "{"), parse_tokens),
        lambda fields: F.when(fields["field_names"].isNotNull(), fields),
    )


@lru_cache(maxsize=2)
def _parse_body_fields(_context: SparkContext, with_names: bool) -> Column:
    """Return the fields of ``body`` as a single-element array, or an empty array if it is malformed.

    This lets a generator drop malformed rows, whereas a filter would be pushed down and parse each body twice.
    Cached per SparkContext because building the expression takes about a thousand JVM calls.
    """
    return F.array_compact(F.array(_fields(F.col("body"), with_names)))


def _get_last_field(name: Column | str, names: Column, texts: Column) -> Column:
    return F.get(texts, (F.array_position(names, name) - 1).cast("int"))


def with_json_fields(df: DataFrame, keep_broken: bool = False) -> DataFrame:
    """Add the top-level fields of ``body``, dropping rows where it is not a single valid JSON object.

    ``field_names`` holds the keys and ``field_texts`` the raw values, both in reverse order. With
    ``keep_broken``, malformed rows are kept with null in both columns.
    """
    generator = F.inline_outer if keep_broken else F.inline
    return df.select(
        "*",
        generator(_parse_body_fields(df.sparkSession.sparkContext, with_names=False)),
    )


def drop_json_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rewrite ``body`` on one line without the given top-level fields. Rows without a valid JSON object are dropped."""
    fields = F.zip_with(
        "field_names",
        "field_texts",
        lambda name, text: F.when(~name.isin(*names), text),
    )
    document = F.concat(F.lit("{"), F.array_join(F.reverse(fields), ", "), F.lit("}"))
    single_line = F.replace(
        F.replace(document, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    parsed = df.select(
        "*", F.inline(_parse_body_fields(df.sparkSession.sparkContext, with_names=True))
    )
    return parsed.withColumn("body", single_line).select(*df.columns)


def field_text(name: Column | str) -> Column:
    """Return a field's raw value from the output of :func:`with_json_fields`. Duplicate keys use the last value."""
    return _get_last_field(name, F.col("field_names"), F.col("field_texts"))


def decode_json_string(literal: Column) -> Column:
    """Decode a JSON string literal, using the parser only if it contains an escape sequence."""
    parsed = F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>")[0]
    return F.when(literal.contains("\\"), parsed).otherwise(
        F.replace(literal, F.lit('"'))
    )


def field_values(document: Column, *names: str) -> Column:
    """Extract the named fields as a struct of text. Strings are decoded, nulls stay null and other values stay raw."""

    def extract_value(fields: Column, name: str) -> Column:
        text = _get_last_field(name, fields["field_names"], fields["field_texts"])
        return (
            F.when(text.startswith('"'), decode_json_string(text))
            .when(text != "null", text)
            .alias(name)
        )

    return _evaluate_once(
        _fields(document, with_names=False),
        lambda fields: F.struct(*(extract_value(fields, name) for name in names)),
    )


def elements(text: Column) -> Column:
    """Return the raw elements of a JSON array, or null if the text is not an array."""
    return _evaluate_once(
        _tokenize(text, "["), lambda tokenized: _extract_members(tokenized)
    )


def json_type(text: Column) -> Column:
    """Infer the type of a JSON value from its first character."""
    first_char = F.substring(text, 1, 1)
    return (
        F.when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def as_plain_text(text: Column) -> Column:
    """Convert a raw JSON value to the text layer's format.

    Missing, null, false, zero and empty values become ``''``, true becomes ``True``, and string arrays
    become ``[a, b]``. Other arrays and objects are serialized as JSON with sorted keys, and numbers are
    unchanged. All single quotes are removed.
    """
    plain_text = (
        F.when(text.startswith('"'), decode_json_string(text))
        .when(text.isNull() | is_full_match(text, _EMPTY_VALUE), "")
        .when(text == "true", "True")
        .when(
            is_full_match(text, _STRING_ARRAY),
            format_member_list(F.from_json(text, "array<string>")),
        )
        .when(
            text.rlike(r"\A[\[{]"), F.coalesce(F.to_json(F.try_parse_json(text)), text)
        )
        .otherwise(text)
    )
    return F.replace(plain_text, F.lit("'"), F.lit(""))

"""Parse and validate scoring requests: JSON objects that list one customer's ``transactions``.

Spark's JSON parser is too permissive for validation. It coerces ``true`` and nested objects to strings, reformats
numbers, and ignores trailing content after the first value. Every string and number in a request body is therefore
first rewritten as a string with a marker prefix. A marked value is a valid scalar with its original text preserved,
and anything else has the wrong type. All of this runs in the JVM as per-row expressions.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.expressions import evaluate_once
from txnscore.functions.times import parse_time
from txnscore.functions.values import parse_number, parse_whole
from txnscore.schema import (
    HEADER_NAMES,
    REQUEST_TYPES,
    TIME_COL,
    to_ddl,
    require_columns,
)
from txnscore.sizing import spread

# Required fields for every entry in a request.
NUMBER_FIELDS = {
    "amount": parse_number,
    "transaction_value": parse_number,
    "country_code": parse_whole,
}
TEXT_FIELDS = (
    "provider_id",
    "pricing_strategy",
    "product_category",
    "channel_id",
    TIME_COL,
)

_MARKER = "~"
_MARKED_FIELD_NAMES = {
    name: _MARKER + HEADER_NAMES[name] for name in (*NUMBER_FIELDS, *TEXT_FIELDS)
}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"?'
_JSON_NUMBER = r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_ENVELOPE_SCHEMA = f"parts array<struct<`{_MARKER}transactions`: string, is_last: boolean>>, corrupt string"
_ENTRIES_SCHEMA = (
    f"array<struct<{to_ddl(dict.fromkeys(_MARKED_FIELD_NAMES.values(), 'string'))}>>"
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag, a rejection ``reason``, and the typed ``entries`` of each accepted request.

    One invalid entry rejects the whole request. The reason is the first match among ``bad_body``, ``empty_list``,
    ``missing_field``, ``bad_type`` and ``bad_time``. Numeric fields accept numeric strings, and string fields accept
    numbers.
    """
    require_columns(requests, REQUEST_TYPES, "Reading scoring requests")
    parsed_df = (
        spread(requests)
        .withColumn(
            "_list", evaluate_once(_extract_transactions_json(F.col("request_body")))
        )
        .withColumn("_sent", F.from_json("_list", _ENTRIES_SCHEMA))
        .withColumn("_scalars", F.transform("_sent", _extract_scalar_fields))
        .withColumn("_typed", F.transform("_scalars", _parse_fields))
    )
    reason = (
        F.when(F.isnull("_list"), "bad_body")
        .when(F.col("_list") == "[]", "empty_list")
        .when(
            F.isnull("_sent") | _any_null("_sent", _MARKED_FIELD_NAMES.values()),
            "missing_field",
        )
        .when(
            _any_null("_scalars", TEXT_FIELDS) | _any_null("_typed", NUMBER_FIELDS),
            "bad_type",
        )
        .when(_any_null("_typed", [TIME_COL]), "bad_time")
    )
    validated_df = parsed_df.withColumn(
        "_outcome", evaluate_once(F.struct(reason.alias("reason"), "_typed"))
    )
    is_accepted = F.col("_outcome.reason").isNull()
    return validated_df.select(
        *requests.columns,
        is_accepted.alias("accepted"),
        "_outcome.reason",
        F.when(is_accepted, F.col("_outcome._typed")).alias("entries"),
    )


def _extract_transactions_json(body: Column) -> Column:
    """Return ``transactions`` as marked JSON, or null unless the body is a single object and the field is an array."""
    marked_body = F.regexp_replace(
        body, f"(?s){_JSON_STRING}|{_JSON_NUMBER}", f'"{_MARKER}$1$2"'
    )
    # The sentinel's key is unmarked, so a body cannot forge it. It is at index 1 only if the body is exactly one value.
    envelope = F.concat(F.lit('{"parts":['), marked_body, F.lit(',{"is_last":true}]}'))

    def extract_transactions(parsed: Column) -> Column:
        transactions_json = F.get(parsed["parts"], 0)[f"{_MARKER}transactions"]
        is_well_formed = (
            parsed["corrupt"].isNull() & F.get(parsed["parts"], 1)["is_last"]
        )
        return F.when(
            is_well_formed & transactions_json.startswith("["), transactions_json
        )

    return F.transform(
        F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)),
        extract_transactions,
    )[0]


def _extract_scalar_fields(sent: Column) -> Column:
    """Strip the marker prefix from an entry's fields. Values that are neither strings nor numbers become null."""

    def strip_marker(value: Column) -> Column:
        return F.when(
            value.startswith(_MARKER), F.substr(value, F.lit(len(_MARKER) + 1))
        )

    return F.struct(
        *[
            strip_marker(sent[marked_name]).alias(name)
            for name, marked_name in _MARKED_FIELD_NAMES.items()
        ]
    )


def _parse_fields(scalars: Column) -> Column:
    """Parse an entry's numeric and timestamp fields. Unparseable values become null."""
    fields = {name: scalars[name] for name in _MARKED_FIELD_NAMES}
    fields |= {
        name: parse(fields[name])
        for name, parse in (NUMBER_FIELDS | {TIME_COL: parse_time}).items()
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _any_null(entries_col: str, fields: Iterable[str]) -> Column:
    return F.exists(
        entries_col,
        lambda entry: reduce(or_, [entry[name].isNull() for name in fields]),
    )

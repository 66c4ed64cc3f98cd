"""Missing-value handling, numeric parsing and type inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscore.functions.expressions import as_column

# Strings treated as missing values in input files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

INFERRED_TYPES = ("bigint", "double", "string")

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.0+)?\z"


def is_finite(number: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null."""
    return F.abs(as_column(number).cast("double")) < float("inf")


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return F.when(is_finite(number), as_column(number))


def is_present(text: Column) -> Column:
    """Return whether a raw field is not null, empty or a missing-value token."""
    return text.isNotNull() & ~text.isin(*MISSING_TOKENS)


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a finite double. Anything else, including whitespace-padded input, returns null."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole(text: Column, kind: str = "bigint") -> Column:
    """Parse a string such as ``701``, ``701.0`` or ``7.01e2`` as an integer. Fractions and overflow return null."""
    number = text.try_cast("double")
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_WHOLE_NUMBER_PATTERN), integer_part.try_cast(kind)).when(
        text.rlike(_NUMBER_PATTERN) & (number % 1 == 0), number.try_cast(kind)
    )


def parse_field(text: Column, kind: str) -> Column:
    """Parse a raw field as the given SQL type. Missing or invalid values return null."""
    if kind == "double":
        return parse_number(text)
    if kind in ("int", "bigint"):
        return parse_whole(text, kind)
    return F.when(is_present(text), text).try_cast(kind)


def type_rank(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type for a field. Missing values rank as ``double``."""
    return (
        F.when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 0)
        .when(~is_present(text) | text.rlike(_NUMBER_PATTERN), 1)
        .otherwise(2)
    )


def inferred_type(max_rank: Column) -> Column:
    """Return a column's type name from its maximum ``type_rank``, defaulting to ``string`` if it has no rows."""
    return F.coalesce(F.get(F.lit(list(INFERRED_TYPES)), max_rank), F.lit("string"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

"""Typed parsing of raw export fields.

Each function maps a string column to its typed value, or null when the text
is a missing-value token or does not have the expected form. Nothing here
raises, so malformed records can be routed to quarantine instead of failing a
whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the exports.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

_INTEGER = r"^[+-]?[0-9]+$"
_AMOUNT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar date, optionally followed by a space or T and a time of day with
# up to six fraction digits. The cast afterwards rejects impossible instants.
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


_BLANKS = " \t\r\n\f\u000b"


def strip_blanks(col: Column) -> Column:
    """The text without leading and trailing blanks."""
    return F.btrim(col, F.lit(_BLANKS))


def is_null_token(col: Column) -> Column:
    """True when the field is absent or one of the missing-value tokens."""
    return col.isNull() | strip_blanks(col).isin(*NULL_TOKENS)


def null_if_token(col: Column) -> Column:
    """The text unchanged unless it is a missing-value token."""
    return F.when(~is_null_token(col), col)


def null_if_exact_token(col: Column) -> Column:
    """The text unchanged unless it equals a missing-value token, blanks
    included: ``"NA"`` is missing, ``" NA "`` is text."""
    return F.when(~col.isin(*NULL_TOKENS), col)


def parse_integer(col: Column) -> Column:
    text = strip_blanks(col)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_amount(col: Column) -> Column:
    """Money with at most two decimals; thousands separators make it null."""
    text = strip_blanks(col)
    return F.when(text.rlike(_AMOUNT), text.try_cast("decimal(18,2)"))


def parse_double(col: Column) -> Column:
    """A plain or scientific decimal number: '4', '4.0' and '4e0' alike."""
    text = strip_blanks(col)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_flag(col: Column) -> Column:
    """1, 1.0 or True give 1; 0, 0.0 or False give 0 (any case); else null."""
    text = F.lower(strip_blanks(col))
    return (
        F.when(text.isin("1", "1.0", "true"), F.lit(1))
        .when(text.isin("0", "0.0", "false"), F.lit(0))
        .cast("int")
    )


def parse_instant(col: Column) -> Column:
    """A zone-less instant in ISO form, or null for any other text.

    Zone offsets, slashes, words and impossible dates such as February 30 are
    rejected rather than guessed at.
    """
    text = strip_blanks(col)
    return F.when(
        text.rlike(_INSTANT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    )

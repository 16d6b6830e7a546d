"""Decoding of report measure cells.

Report cells hold numbers, suppression tokens that stand for a bound, missing
spellings, or stray text. Cells are matched whole, exactly and untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as a missing value: the default NA strings of common CSV
# readers, plus the suppression mark '*'.
MISSING_SPELLINGS = [
    "", "NA", "N/A", "NULL", "NaN", "nan", "n/a", "null", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "-NaN", "-nan", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN", "*",
]

# Suppression tokens and the number each one stands for.
TOKEN_VALUES = {
    ">95%": 95.0, "> 95": 95.0,
    "<5%": 5.0, "<=5%": 5.0,
    "< 10": 10.0, "<=10%": 10.0,
    "<=20%": 20.0,
    "<=50%": 50.0, ">=50%": 50.0,
    ">=80%": 80.0,
}

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"



def is_number(text: Column) -> Column:
    """Whether the whole text is a plain number; a line break after it is not part of one."""
    return text.rlike(NUMBER_PATTERN[:-1] + r"\z")


KIND_NUMBER = "number"
KIND_TOKEN = "token"
KIND_MISSING = "missing"
KIND_UNDECODABLE = "undecodable"


def _token_map() -> Column:
    pairs = []
    for token, value in TOKEN_VALUES.items():
        pairs += [F.lit(token), F.lit(value)]
    return F.create_map(*pairs)


def measure_kind(raw: Column) -> Column:
    """'number', 'token', 'missing' or 'undecodable' for a raw cell."""
    return (
        F.when(raw.isNull() | raw.isin(MISSING_SPELLINGS), F.lit(KIND_MISSING))
        .when(raw.isin(list(TOKEN_VALUES)), F.lit(KIND_TOKEN))
        .when(is_number(raw), F.lit(KIND_NUMBER))
        .otherwise(F.lit(KIND_UNDECODABLE))
    )


def measure_value(raw: Column) -> Column:
    """The decoded number of a cell; NULL for missing and undecodable cells."""
    return (
        F.when(raw.isNull() | raw.isin(MISSING_SPELLINGS), F.lit(None).cast("double"))
        .when(raw.isin(list(TOKEN_VALUES)), _token_map()[raw])
        .when(is_number(raw), raw.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def strict_measure_value(raw: Column, what: str) -> Column:
    """Like :func:`measure_value`, but an undecodable cell fails the job.

    The check is part of the expression, so it fires only for rows that reach
    the point where the value is computed, e.g. rows kept by earlier joins.
    """
    undecodable = raw.isNotNull() & ~raw.isin(MISSING_SPELLINGS) \
        & ~raw.isin(list(TOKEN_VALUES)) & ~is_number(raw)
    message = F.concat(F.lit(f"undecodable {what} value: '"), raw, F.lit("'"))
    return F.when(undecodable, F.raise_error(message).cast("double")) \
        .otherwise(measure_value(raw))


def code_bigint(raw: Column) -> Column:
    """A report or directory code as bigint; NULL when it is not an integer."""
    return F.when(raw.rlike(r"^[+-]?[0-9]+\z"), raw.try_cast("bigint"))

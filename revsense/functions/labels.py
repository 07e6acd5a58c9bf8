"""Column expressions for ratings, labels and numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsense.config import LABEL_NAMES, NULL_TOKENS, UNKNOWN_LABEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The number syntax Python's float() accepts (without digit underscores):
# decimal and exponent forms, and the words inf, infinity and nan.
_PY_FLOAT = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))$"

# Whitespace stripped around a number.
_EDGE_SPACE = r"^[\s\x1c-\x1f\x85\p{Z}]+|[\s\x1c-\x1f\x85\p{Z}]+$"


def parse_number(c: Column | str) -> Column:
    """The number a string spells, surrounding whitespace ignored, else null.

    NaN and infinities count as numbers, as they do for Python's ``float``.
    """
    trimmed = F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_PY_FLOAT), trimmed.try_cast("double"))


def parse_finite(c: Column | str) -> Column:
    """Like ``parse_number`` but null for NaN and the infinities."""
    value = parse_number(c)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def label_from_score(score: Column | str) -> Column:
    """0.0 below 3 stars, 1.0 at 3, 2.0 above; null score gives null."""
    s = _col(score)
    return (F.when(s.isNull() | F.isnan(s.cast("double")), F.lit(None).cast("double"))
            .when(s < 3, F.lit(0.0)).when(s == 3, F.lit(1.0)).otherwise(F.lit(2.0)))


def label_name(label: Column | str) -> Column:
    """'negative', 'neutral' or 'positive' for 0, 1 or 2; anything else 'unknown'."""
    lab = _col(label).cast("double")
    expr = F.when(lab == 0.0, F.lit(LABEL_NAMES[0.0]))
    expr = expr.when(lab == 1.0, F.lit(LABEL_NAMES[1.0])).when(lab == 2.0, F.lit(LABEL_NAMES[2.0]))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))


def score_name(score: Column | str) -> Column:
    """Sentiment name a star rating implies; 'unknown' for a null rating."""
    return F.when(_col(score).isNull(), F.lit(UNKNOWN_LABEL)).otherwise(
        label_name(label_from_score(score)))


def is_missing(c: Column | str, is_string: bool) -> Column:
    """True for null and, for strings, for the export's null tokens."""
    col = _col(c)
    if is_string:
        return col.isNull() | col.isin(list(NULL_TOKENS))
    return col.isNull()

"""Column-valued filters.

Each function returns a ``Column`` so filters compose with ``&`` and ``|``
and stay inside Catalyst, where they are pushed into the Parquet scan.  All
follow SQL three-valued logic: a comparison with NULL is unknown, and an
unknown filter drops the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.labels import NUMERIC_CODE_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_equal(tests: Mapping[str, object]) -> Column:
    """AND of column-equals-literal tests, e.g. ``{'PRSN_GNDR_ID': 'MALE'}``."""
    return reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in tests.items()])


def not_equal(col: str | Column, value: object) -> Column:
    """Inequality; a NULL value fails the test."""
    return _col(col) != F.lit(value)


def one_of(col: str | Column, values: Iterable[object]) -> Column:
    """Membership in a literal list; NULL fails."""
    return _col(col).isin(list(values))


def none_of(col: str | Column, values: Iterable[object]) -> Column:
    """Non-membership in a literal list; NULL fails as well."""
    return ~_col(col).isin(list(values))


def any_column_in(cols: Iterable[str], values: Iterable[object]) -> Column:
    """True when any of the columns holds a listed value, whatever the others hold."""
    values = list(values)
    return reduce(lambda a, b: a | b, [F.col(c).isin(values) for c in cols])


def is_present(col: str | Column) -> Column:
    """Keeps non-NULL values."""
    return _col(col).isNotNull()


def contains_text(col: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; NULL fails."""
    return _col(col).contains(text)


def is_numeric_code(col: str | Column) -> Column:
    """True when a label is a numeric code such as '98' or ' 97 '; NULL gives NULL."""
    return _col(col).rlike(NUMERIC_CODE_PATTERN)


def is_not_numeric(col: str | Column) -> Column:
    """True for NULL and for labels that are not numeric codes."""
    c = _col(col)
    return c.isNull() | ~c.rlike(NUMERIC_CODE_PATTERN)


def is_real_label(col: str | Column) -> Column:
    """True for a non-NULL label that is not a numeric code."""
    c = _col(col)
    return c.isNotNull() & ~c.rlike(NUMERIC_CODE_PATTERN)

"""Scalar column functions shared by validation, staging and the star schema.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldspark import catalog as C

# Shapes a source value must have before it may be cast. Spark's casts are more
# lenient than the source contract (they accept `2024`, `2024-1-5`, timestamps
# without an offset, `NaN`), so the shape is checked first.
INTEGER_SHAPE = r"^\s*[+-]?\d+\s*$"
DECIMAL_SHAPE = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"

_BLANK = r"(?U)^\s*$"
_OUTER_SPACE = r"(?U)^\s+|\s+$"

NULL_TOKEN = "__null__"
KEY_SEPARATOR = "||"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: str | Column) -> Column:
    """Source text with a missing value read as the empty string."""
    return F.coalesce(col_or(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for empty or white-space-only text (Unicode white space included)."""
    return text(c).rlike(_BLANK)


def strip(c: str | Column) -> Column:
    """Remove outer white space of any kind, as a Python `str.strip` would.

    Text that begins and ends with a printable ASCII character has none, which is quicker to see than to search for.
    """
    v = col_or(c)
    bare = F.substring(v, 1, 1).between("!", "~") & F.substring(v, -1, 1).between("!", "~")
    return F.when(bare, v).otherwise(F.regexp_replace(v, _OUTER_SPACE, ""))


def clean_text(c: str | Column, upper: bool = False) -> Column:
    """Trim, turn empty into NULL and optionally upper-case."""
    v = F.nullif(strip(c), F.lit(""))
    return F.upper(v) if upper else v


def checked_value(c: str | Column, type_name: str) -> Column:
    """Typed value of source text that has its declared shape, NULL otherwise: one regex, one cast.

    Decimals are read at full precision here; they only narrow to their
    declared scale when staged.
    """
    v = text(c)
    if type_name == C.INTEGER:
        return F.when(v.rlike(INTEGER_SHAPE), F.trim(v).try_cast("bigint"))
    if type_name in (C.MONEY, C.MEASURE):
        return F.when(v.rlike(DECIMAL_SHAPE), F.trim(v).try_cast("decimal(38,10)"))
    if type_name == C.DATE:
        return F.when(v.rlike(DATE_SHAPE), v.try_cast("date"))
    if type_name == C.TIMESTAMP:
        return F.when(v.rlike(TIMESTAMP_SHAPE), v.try_cast("timestamp"))
    raise ValueError(f"unknown type {type_name}")


def is_valid_value(c: str | Column, type_name: str) -> Column:
    """Whether non-empty source text matches its declared type."""
    if type_name == C.STRING:
        return F.lit(True)
    return checked_value(c, type_name).isNotNull()


def spark_type(type_name: str) -> str:
    return {
        C.STRING: "string",
        C.INTEGER: "bigint",
        C.MONEY: "decimal(18,2)",
        C.MEASURE: "decimal(18,6)",
        C.DATE: "date",
        C.TIMESTAMP: "timestamp",
    }[type_name]


def parse(c: str | Column, type_name: str) -> Column:
    """Typed value of raw source text, NULL when empty or of the wrong shape."""
    v = text(c)
    if type_name == C.STRING:
        return v
    if type_name in (C.DATE, C.TIMESTAMP):
        return checked_value(v, type_name)
    return F.when(checked_value(v, type_name).isNotNull(), strip(v).try_cast(spark_type(type_name)))


def safe_cast(c: str | Column, type_name: str) -> Column:
    """Clean text and cast it to its declared type; NULL when it does not fit."""
    return cast_clean(clean_text(c), type_name)


def cast_clean(c: str | Column, type_name: str) -> Column:
    """Cast text that is clean already to its declared type; NULL when it does not fit."""
    v = col_or(c)
    if type_name == C.STRING:
        return v
    if type_name in (C.DATE, C.TIMESTAMP):
        return checked_value(v, type_name)
    return F.when(checked_value(v, type_name).isNotNull(), v.try_cast(spark_type(type_name)))


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 hex of the values as text joined by `||`, NULL written as `__null__`."""
    parts = [F.coalesce(col_or(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole-second difference in hours; NULL if either end is NULL."""
    return (F.unix_seconds(col_or(end)) - F.unix_seconds(col_or(start))).cast("double") / F.lit(3600.0)


def safe_divide(n: str | Column, d: str | Column) -> Column:
    """n / d as a double, NULL when d is 0 or NULL."""
    return F.try_divide(col_or(n).cast("double"), col_or(d).cast("double"))


def as_of_literal(as_of: str | datetime) -> Column:
    """A reporting time as a timestamp literal (always a parameter, never the clock)."""
    if isinstance(as_of, datetime):
        as_of = as_of.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.lit(as_of).cast("timestamp")


def sla_outcome(status: str | Column, done: str | Column, due: str | Column, as_of: Column) -> Column:
    """Met, missed or not yet decided (NULL) for one deadline at the reporting time."""
    done_c, due_c = col_or(done), col_or(due)
    return (
        F.when(col_or(status) == "CANCELLED", F.lit(None).cast("boolean"))
        .when(done_c.isNotNull(), done_c <= due_c)
        .when(as_of > due_c, F.lit(False))
    )


def month_start(c: str | Column) -> Column:
    return F.trunc(col_or(c), "month")


def count_if(cond: Column) -> Column:
    """Number of rows where the condition holds (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

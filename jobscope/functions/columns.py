"""Column rules shared by the cleaning jobs and the reports.

Every helper returns a native Spark ``Column`` so expressions stay inside
whole-stage code generation; nothing here calls back into Python per row.
Strict conversions raise through ``raise_error`` instead of relying on the
session's ANSI setting, so a bad value fails the job in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope import datasets as ds

# Raw field values that mean "missing" in the CSV-born inputs.
NULL_TOKENS = ("NULL", "null", "")

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Unicode white space, for trimming and collapsing free text (Java regex syntax).
_WS = r"(?U)\s"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of ``tokens``; the value otherwise."""
    c = as_col(c)
    return F.when(~c.isin(*tokens), c)


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(c.cast("string"), F.lit("NULL"))))


def to_integer(c: str | Column, what: str = "value") -> Column:
    """Integer rule: exact decimal text (spaces and exponents allowed), rounded half
    away from zero.  Text that is not a number, or beyond 64 bits, fails the job."""
    c = as_col(c)
    d = c.try_cast("decimal(38,0)")
    fits = d.isNotNull() & (d >= F.lit(LONG_MIN)) & (d <= F.lit(LONG_MAX))
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(fits, d.cast("bigint"))
        .otherwise(_fail(f"{what} is not a 64-bit integer: ", c).cast("bigint"))
    )


def integer_rule_sql(column: str, what: str | None = None) -> str:
    """The integer rule as Spark SQL text, for report views defined in SQL."""
    what = what or column
    d = f"try_cast({column} AS DECIMAL(38,0))"
    return (
        f"CASE WHEN {column} IS NULL THEN CAST(NULL AS BIGINT) "
        f"WHEN {d} BETWEEN {LONG_MIN} AND {LONG_MAX} THEN CAST({d} AS BIGINT) "
        f"ELSE CAST(raise_error(concat('{what} is not a 64-bit integer: ', {column})) AS BIGINT) END"
    )


def to_double(c: str | Column, what: str = "value") -> Column:
    """Numeric text as a double; text that is not a number fails the job."""
    c = as_col(c)
    d = c.try_cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(d.isNotNull(), d)
        .otherwise(_fail(f"{what} is not a number: ", c).cast("double"))
    )


# Text accepted as a boolean, compared after trimming and lower-casing.
TRUE_WORDS = ("1", "t", "true", "y", "yes", "on")
FALSE_WORDS = ("0", "f", "false", "n", "no", "off")


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(as_col(c), rf"^{_WS}+|{_WS}+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Collapse runs of Unicode white space to one space and trim the ends."""
    return strip_ws(F.regexp_replace(as_col(c), rf"{_WS}+", " "))


def to_boolean(c: str | Column, what: str = "value") -> Column:
    """General text-to-boolean (case and surrounding spaces ignored); unknown text fails."""
    c = as_col(c)
    t = F.lower(strip_ws(c))
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(_fail(f"{what} is not a boolean: ", c).cast("boolean"))
    )


def decimal_flag(c: str | Column) -> Column:
    """Exactly ``1.0`` is true and ``0.0`` false; every other value is NULL."""
    c = as_col(c)
    return F.when(c == "1.0", F.lit(True)).when(c == "0.0", F.lit(False)).otherwise(
        F.lit(None).cast("boolean"))


def from_epoch_millis(c: str | Column, what: str = "value") -> Column:
    """Epoch-millisecond text as a timestamp without zone, independent of the session zone."""
    ms = to_integer(c, what)
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def json_member_present(doc: str | Column, member: str) -> Column:
    """True when the document has a top-level member of exactly that name, even JSON null."""
    return F.variant_get(as_col(doc), f"$.{member}", "variant").isNotNull()


def json_text(doc: str | Column, member: str) -> Column:
    """A top-level member as text; JSON null and a missing member give NULL."""
    return variant_text(F.variant_get(as_col(doc), f"$.{member}", "variant"))


def variant_text(value: str | Column) -> Column:
    """A variant as text: string content, shortest decimal number text, or JSON text of an
    object or array.  JSON null gives NULL.

    Numbers written with an exponent are doubles; those between 1e-38 and 1e38 are spelled
    out, others keep the exponent."""
    text = F.variant_get(as_col(value), "$", "string")
    size = F.abs(text.try_cast("double"))
    digits = (F.when(size == 0, F.lit("0")).when(size >= 1e20, text.try_cast("decimal(38,0)").cast("string"))
              .when(size >= 1, text.try_cast("decimal(38,18)").cast("string")).otherwise(text.try_cast("decimal(38,38)").cast("string")))
    plain = F.when(digits.contains("."), F.regexp_replace(digits, r"\.?0+$", "")).otherwise(digits)
    return F.when(F.schema_of_variant(as_col(value)) == "DOUBLE", F.coalesce(plain, text)).otherwise(text)


def json_document(record: str | Column) -> Column:
    """The record as a variant document, or NULL unless it is exactly one JSON value.

    Spark's parser stops after the first value.  Text that follows it would have to be
    valid both as a further array element and as a further object member, which no text is."""
    record = as_col(record)
    element = F.try_parse_json(F.concat(F.lit("["), record, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), record, F.lit("}")))
    return F.when(element.isNotNull(), F.variant_get(member, "$.v", "variant"))


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(as_col(c), scale)


def convert(kind: str, c: Column, what: str) -> Column:
    """Typed value of one raw text field under a conversion kind of ``jobscope.datasets``."""
    if kind == ds.TEXT:
        return c
    if kind == ds.INTEGER:
        return to_integer(c, what)
    if kind == ds.DOUBLE:
        return to_double(c, what)
    if kind == ds.EPOCH_MS:
        return from_epoch_millis(c, what)
    if kind == ds.FLAG:
        return decimal_flag(c)
    if kind == ds.BOOLEAN:
        return to_boolean(c, what)
    raise ValueError(f"unknown conversion kind {kind!r}")


def skill_code(c: str | Column) -> Column:
    """Skill code with surrounding white space removed and upper-cased."""
    return F.upper(strip_ws(c))

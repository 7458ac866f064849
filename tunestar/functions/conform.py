"""Coercion of raw values to the declared staging types.

Every loaded and inserted value passes through here.  Text loses trailing
blanks (U+0020 only) and must fit its declared width in UTF-8 bytes; whole
number columns must be whole and fit their range; ``decimal(18,0)`` columns
lose their fraction, cut toward zero by default or rounded half away from
zero.  A value that does not fit stops the job with ``raise_error``, so a
bad load writes nothing.

The checks live inside each column's expression: they run wherever the
column is computed, inside whole-stage code generation, with no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import specs
from tunestar.specs import TableSpec

CUT = "cut"
ROUND = "round"

DECIMAL_LIMIT = 10**18
BIGINT_MIN, BIGINT_MAX = -(2**63), 2**63 - 1


def fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


def checked(value: Column, bad: Column, message: str) -> Column:
    """``value``, or stop the job with ``message`` where ``bad`` holds."""
    return F.when(bad, fail(message)).otherwise(value)


def cut_fraction(x: Column) -> Column:
    """Drop the fraction, toward zero: -0.7 gives 0, -12.9 gives -12."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def round_half_away(x: Column) -> Column:
    """Round to whole, halves away from zero: 200.5 gives 201, -0.5 gives -1."""
    return F.round(x, 0)


def _as_number(c: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(numeric value, 'not a number' flag) of a column of any input type.

    Text is parsed as an exact decimal so that quoted numbers and numbers
    written with a fraction keep their value.
    """
    if isinstance(dtype, T.StringType):
        parsed = F.trim(c).try_cast("decimal(38,18)")
        return parsed, c.isNotNull() & parsed.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        finite = ~F.isnan(c) & (F.abs(c) < F.lit(1e30))
        return F.when(finite, c), c.isNotNull() & ~finite
    return c, F.lit(False)


def _whole_in_range(c: Column, dtype: T.DataType, lo: int, hi: int, target: str, where: str) -> Column:
    num, nan = _as_number(c, dtype)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        not_whole = F.lit(False)
    else:
        not_whole = num != F.floor(num)
    out_of_range = (num < F.lit(lo)) | (num > F.lit(hi))
    value = F.when(~nan & ~not_whole & ~out_of_range, num).cast(target)
    value = checked(value, nan, f"{where}: not a number")
    value = checked(value, num.isNotNull() & not_whole, f"{where}: not a whole number")
    return checked(value, num.isNotNull() & out_of_range, f"{where}: out of range")


def _decimal(c: Column, dtype: T.DataType, fraction: str, where: str) -> Column:
    num, nan = _as_number(c, dtype)
    whole = cut_fraction(num) if fraction == CUT else round_half_away(num)
    too_big = F.abs(num) >= F.lit(DECIMAL_LIMIT)
    value = F.when(~too_big, whole).cast(specs.DECIMAL)
    value = checked(value, nan, f"{where}: not a number")
    return checked(value, num.isNotNull() & too_big, f"{where}: out of range")


def _text(c: Column, dtype: T.DataType, width: int | None, where: str) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # A number given for a text column is taken by its text.
        c = F.when(c == F.floor(c), c.cast("bigint").cast("string")).otherwise(c.cast("string"))
    value = F.rtrim(c.cast("string"))
    if width is None:
        return value
    return checked(value, F.octet_length(value) > F.lit(width), f"{where}: too wide (over {width} bytes)")


def conform_column(c: Column, dtype: T.DataType, column: specs.Column, table: str, fraction: str = CUT) -> Column:
    """One column coerced to its declared type, with its checks."""
    where = f"{table}.{column.name}"
    if column.type == specs.STRING:
        out = _text(c, dtype, column.width, where)
    elif column.type == specs.SMALLINT:
        out = _whole_in_range(c, dtype, specs.SMALLINT_MIN, specs.SMALLINT_MAX, "smallint", where)
    elif column.type == specs.BIGINT:
        out = _whole_in_range(c, dtype, BIGINT_MIN, BIGINT_MAX, "bigint", where)
    elif column.type == specs.DECIMAL:
        out = _decimal(c, dtype, fraction, where)
    elif column.type == specs.TIMESTAMP:
        out = c.cast("timestamp_ntz")
    else:
        raise ValueError(f"no coercion for {column.type}")
    return out.alias(column.name)


def conform(df: DataFrame, spec: TableSpec, fraction: str = CUT) -> DataFrame:
    """Rows of ``df`` coerced to ``spec``'s columns, in table order.

    Columns are matched by name; a column absent from ``df`` is NULL.  Other
    columns of ``df`` (such as the delivering file) are dropped.
    """
    if fraction not in (CUT, ROUND):
        raise ValueError("fraction must be 'cut' or 'round'")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for column in spec.columns:
        if column.name in types:
            out.append(conform_column(F.col(f"`{column.name}`"), types[column.name], column, spec.name, fraction))
        else:
            out.append(F.lit(None).cast(column.type).alias(column.name))
    return df.select(*out)


def conform_staging_events(raw: DataFrame, fraction: str = CUT) -> DataFrame:
    """Log records to ``staging_events`` rows."""
    return conform(raw, specs.STAGING_EVENTS, fraction)


def conform_staging_songs(raw: DataFrame, fraction: str = CUT) -> DataFrame:
    """Catalog records to ``staging_songs`` rows."""
    return conform(raw, specs.STAGING_SONGS, fraction)


def require_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Stop the job on a NULL in a required column of ``spec``.

    The check is part of each required column's expression, so it runs as
    the rows are written and a failing insert writes nothing.
    """
    required = set(spec.required)
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in required:
            c = checked(c, c.isNull(), f"{spec.name}.{name}: NULL in a NOT NULL column").alias(name)
        cols.append(c)
    return df.select(*cols)


def column_problem(c: Column, dtype: T.DataType, column: specs.Column) -> Column:
    """Label of the first check ``c`` fails for its declared type, else NULL.

    The same checks as :func:`conform_column`, reported instead of raised,
    for tolerant loads that set bad records aside.
    """
    if column.type == specs.STRING:
        if column.width is None:
            return F.lit(None).cast("string")
        text = F.rtrim(c.cast("string"))
        return F.when(F.octet_length(text) > F.lit(column.width), F.lit("too wide"))
    num, nan = _as_number(c, dtype)
    if column.type == specs.DECIMAL:
        return F.when(nan, F.lit("not a number")).when(F.abs(num) >= F.lit(DECIMAL_LIMIT), F.lit("out of range"))
    if column.type in (specs.SMALLINT, specs.BIGINT):
        lo, hi = (specs.SMALLINT_MIN, specs.SMALLINT_MAX) if column.type == specs.SMALLINT else (BIGINT_MIN, BIGINT_MAX)
        return (
            F.when(nan, F.lit("not a number"))
            .when(num != F.floor(num), F.lit("not whole"))
            .when((num < F.lit(lo)) | (num > F.lit(hi)), F.lit("out of range"))
        )
    return F.lit(None).cast("string")


def first_problem(df: DataFrame, spec: TableSpec) -> Column:
    """The first failing check over ``spec``'s columns present in ``df``, in column order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    checks = [column_problem(F.col(f"`{c.name}`"), types[c.name], c) for c in spec.columns if c.name in types]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")

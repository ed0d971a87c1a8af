"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation.  Division goes through
``try_divide`` because ANSI mode raises on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def liked_flag(rating: ColumnOrName = "rating", threshold: int = 4) -> Column:
    """1 when the rating is at least ``threshold``, else 0; a null rating gives 0."""
    return F.when(_col(rating) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def gender_code(gender: ColumnOrName = "gender", mapping: dict[str, int] | None = None) -> Column:
    """Map gender codes to numbers by exact match; anything unmapped is null.

    The default maps ``M`` to 1 and ``F`` to 0.  Case and surrounding spaces
    matter: ``'m'`` or ``' M'`` are unmapped.
    """
    mapping = {"M": 1, "F": 0} if mapping is None else mapping
    expr = None
    for code, value in mapping.items():
        cond = _col(gender) == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.cast("int")


def set_flag(flag: ColumnOrName) -> Column:
    """1 when a 0/1 flag is set, 0 when it is 0 or null."""
    return F.when(_col(flag) == F.lit(1), F.lit(1)).otherwise(F.lit(0))


def ratio_or(num: ColumnOrName, den: ColumnOrName, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is 0 or null."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def is_missing(c: ColumnOrName) -> Column:
    """True for a null cell or a floating-point NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c.cast("double"))


def is_infinite(c: ColumnOrName) -> Column:
    """True for +Inf or -Inf; false for null and NaN."""
    d = _col(c).cast("double")
    return F.coalesce(F.abs(d) == F.lit(float("inf")), F.lit(False))


def clean_number(c: ColumnOrName) -> Column:
    """The value as a double, with null, NaN, +Inf and -Inf replaced by 0.0."""
    d = _col(c).cast("double")
    # One test is enough, as NaN counts as greater than infinity.  Many such columns
    # make one method, which the JVM compiles only while it is short.
    return F.when(F.abs(d) < F.lit(float("inf")), d).otherwise(F.lit(0.0))


def floor_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Exact ``floor(a / b)`` of two integer columns with ``b > 0``.

    The quotient is taken in floating point and then corrected by one step,
    so it is exact for operands far beyond the range of the data.  Null when
    ``b`` is 0 or null.
    """
    a, b = _col(a).cast("long"), _col(b).cast("long")
    q0 = F.floor(F.try_divide(a.cast("double"), b.cast("double"))).cast("long")
    return (
        F.when(b <= 0, F.lit(None).cast("long"))
        .when(q0 * b > a, q0 - 1)
        .when((q0 + 1) * b <= a, q0 + 1)
        .otherwise(q0)
    )

"""Column expressions.

Spark 4 runs with ANSI semantics by default: a zero divisor or a bad cast fails the job. The
helpers here give null instead, per expression, without touching the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double; null when either side is null or the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


# A plain decimal integer literal, optionally signed, with white space around it.
INTEGER_LITERAL = r"^\s*([+-]?[0-9]+)\s*$"


def strict_int(text: ColumnOrName) -> Column:
    """The int a text spells when it is a plain integer literal; null otherwise (never fails).

    Fractions, exponents, empty text and out-of-range numbers give null.
    """
    t = _col(text)
    digits = F.regexp_extract(t, INTEGER_LITERAL, 1)
    return F.when(t.rlike(INTEGER_LITERAL), digits.try_cast("int"))


def recode_outcome(text: ColumnOrName, mapping: dict[str, int] | None = None) -> Column:
    """Exact, case- and space-sensitive recode of outcome text; other text via ``strict_int``.

    The default mapping is the campaign outcome's: yes to 1 and no to 2.
    """
    mapping = {"yes": 1, "no": 2} if mapping is None else mapping
    t = _col(text)
    expr = None
    for key, code in mapping.items():
        cond = t == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(strict_int(t)) if expr is not None else strict_int(t)


def hash_fraction(key: ColumnOrName, salt: str = "42", buckets: int = 10000) -> Column:
    """A repeatable bucket in ``[0, buckets)`` for a key.

    The first 8 hex digits of ``md5('<salt>:<key>')`` read as an unsigned number, modulo
    ``buckets``. It depends on the key alone, never on partitioning or row order, so copies of
    a key always land in the same bucket and a rerun splits the same way.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def in_part(key: ColumnOrName, fraction: float, salt: str = "42") -> Column:
    """True for keys whose hash bucket falls in the first ``fraction`` of the buckets."""
    return hash_fraction(key, salt) < F.lit(int(round(fraction * 10000)))


def guarded_corr(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Pearson correlation over rows where both are non-null, as an aggregate.

    Null when fewer than two such rows exist or either side is constant there; it never
    fails on a zero variance.
    """
    x, y = _col(a).cast("double"), _col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def total_of(*arrays: ColumnOrName) -> Column:
    """Sum of the non-null elements of the appended arrays; a null array counts as empty; 0 when
    nothing is left."""
    parts = [F.coalesce(_col(a), F.array().cast("array<int>")) for a in arrays]
    joined = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.aggregate(
        joined, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint")
    )


def tail_sum(array: ColumnOrName, n: int = 2) -> Column:
    """Sum of the last ``n`` positions of an array (the whole array when shorter).

    Null elements add 0, and a null or empty array sums to 0.
    """
    a = F.coalesce(_col(array), F.array().cast("array<int>"))
    start = F.greatest(F.size(a) - F.lit(n - 1), F.lit(1))
    tail = F.slice(a, start, F.lit(n))
    return F.aggregate(
        tail, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint")
    )


def is_palindrome(text: ColumnOrName) -> Column:
    """True when a string equals its reverse by code points; case and spaces count; null stays
    null."""
    t = _col(text)
    return t == F.reverse(t)

"""Column expressions shared by the operators; all run inside the JVM and whole-stage codegen."""

from tessera.functions.columns import (
    guarded_corr,
    hash_fraction,
    in_part,
    is_palindrome,
    recode_outcome,
    safe_ratio,
    strict_int,
    tail_sum,
    total_of,
)

__all__ = [
    "guarded_corr",
    "hash_fraction",
    "in_part",
    "is_palindrome",
    "recode_outcome",
    "safe_ratio",
    "strict_int",
    "tail_sum",
    "total_of",
]

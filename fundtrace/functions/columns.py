"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtrace.functions import codes


def normalize_code(c: Column | str) -> Column:
    """Upper-case an industry code; a missing code becomes the text ``NAN``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(col), F.lit(codes.MISSING_CODE))


def any_null(*cols: str) -> Column:
    """True when any of the columns is null."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def in_list(c: Column | str, values: Iterable[str]) -> Column:
    """Exact membership that is never null: a null value is not a member."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(list(values)), F.lit(False))


def type_filter(valid_types, clean_codes: bool = False) -> Column | None:
    """Filter on ``Type`` for a preset name or list; ``None`` keeps all rows.

    Matching is exact. With ``clean_codes`` both the row's type and the list are
    trimmed (and the list's stray commas dropped) before matching, so ``'15'``,
    ``'15 '`` and ``'18L'`` count as their listed forms.
    """
    types = codes.type_list(valid_types)
    if types is None:
        return None
    if clean_codes:
        return in_list(F.trim(F.col("Type")), codes.cleaned_types(types))
    return in_list("Type", types)


def is_null_token(c: Column | str) -> Column:
    """True for text the source reader reads as missing (never null itself)."""
    return in_list(c, codes.NULL_TOKENS)


def null_tokens_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_null_token(col), F.lit(None).cast("string")).otherwise(col)


def starts_with(c: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test that is false, not null, for a null value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.startswith(prefix), F.lit(False))


def name_key(c: Column | str) -> Column:
    """Upper case, outer white space removed, inner runs of white space made one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def money_sum(c: str = "amount") -> Column:
    """Sum of a decimal money column, nulls ignored, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))

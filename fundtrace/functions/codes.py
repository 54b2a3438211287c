"""Code lists that decide which money counts.

The values below are data, not logic: transaction types as they appear in the
source files (most two-digit types are padded with one trailing space), the
industry codes that must stay out of overall totals, and the 527 expenditure
codes that concern candidates. They are kept exactly as the tabulation has
always used them, quirks included: ``'18L,'`` carries a stray comma, so type
``18L`` never matches, and ``'19'`` and ``'32'`` are unpadded, so ``'19 '`` never
matches either. Matching is always exact.
"""

from __future__ import annotations

# Transaction types counted as money given in support of a recipient (71 values,
# in the order the tabulation lists them).
SUPPORT_TYPES: tuple[str, ...] = (
    "10 ", "10J", "11 ", "11J", "12 ", "13 ", "15 ", "15C", "15E", "15J", "15Z",
    "16C", "16F", "16G", "16H",
    "18G", "18H", "18J", "18K", "18L,", "18U", "19", "19J", "21Y", "22H", "22Y", "22Z", "23Y",
    "24C", "24E", "24F", "24G", "24H", "24I", "24T", "24K", "24P", "24R", "24Z", "28L", "29 ",
    "30 ", "30T", "30K", "30G", "30J", "30F", "31 ", "31T", "31K", "31G", "31J", "31F",
    "32", "32T", "32K", "32G", "32J", "32F",
    "40 ", "40Y", "40T", "40Z", "41 ", "41Y", "41T", "41Z", "42 ", "42Y", "42T", "42Z",
)

# Transaction types for money spent against a candidate.
OPPOSE_TYPES: tuple[str, ...] = ("24A", "24N")

# Loan types; they are already part of the support list.
LOAN_TYPES: tuple[str, ...] = ("16C", "16F", "16G", "16H")

# The comparison list of all spending types (68 values): the support list
# without the loans, plus nonfederal type '20 '.
COMPARISON_TYPES: tuple[str, ...] = (
    "10 ", "10J", "11 ", "11J", "12 ", "13 ", "15 ", "15C", "15E", "15J", "15Z",
    "18G", "18H", "18J", "18K", "18L,", "18U", "19", "19J", "20 ", "21Y", "22H", "22Y", "22Z", "23Y",
    "24C", "24E", "24F", "24G", "24H", "24I", "24T", "24K", "24P", "24R", "24Z", "28L", "29 ",
    "30 ", "30T", "30K", "30G", "30J", "30F", "31 ", "31T", "31K", "31G", "31J", "31F",
    "32", "32T", "32K", "32G", "32J", "32F",
    "40 ", "40Y", "40T", "40Z", "41 ", "41Y", "41T", "41Z", "42 ", "42Y", "42T", "42Z",
)

# Named type lists, as accepted by ``type_list``.
TYPE_PRESETS: dict[str, tuple[str, ...]] = {
    "support": SUPPORT_TYPES,
    "oppose": OPPOSE_TYPES,
    "loans": LOAN_TYPES,
    "comparison": COMPARISON_TYPES,
}

# 527 expenditure codes that count toward candidates: contributions and campaign
# expenses. R20 and R40 are state and local money and do not count.
CANDIDATE_EXPEND_CODES: tuple[str, ...] = ("C10", "C30", "R00", "R10", "R30", "R35", "R50")

# Industry codes left out of an overall sanity total because the money they
# carry would be counted twice (candidate, party, joint-fund and internal codes).
DO_NOT_AGGREGATE: tuple[str, ...] = (
    "Z1000", "Z1100", "Z1200", "Z1300", "Z1400",
    "Z4100", "Z4200", "Z4300", "Z4400", "Z4500",
    "Z5000", "Z5100", "Z5200", "Z5300",
    "Z9000", "Z9100", "Z9500", "Z9600",
    "Z9700", "Z9800",
    "Z9999",
)

# Prefix of party industry codes, and of candidate ids.
PARTY_CODE_PREFIX = "Z5"
CANDIDATE_PREFIX = "N"

# Text the source reader treats as a missing value (exact, case-sensitive).
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "None", "#N/A", "<NA>",
)

# Industry written for a missing code in PAC and individual gifts.
MISSING_CODE = "NAN"

# Election cycles for which source data exists.
FIRST_CYCLE = 1990
LAST_CYCLE = 2016


def type_list(valid_types: str | tuple[str, ...] | list[str] | None) -> tuple[str, ...] | None:
    """Resolve a preset name or an explicit list; ``None`` keeps every type."""
    if valid_types is None:
        return None
    if isinstance(valid_types, str):
        return TYPE_PRESETS[valid_types]
    return tuple(valid_types)


def cleaned_types(types: tuple[str, ...]) -> tuple[str, ...]:
    """A type list repaired for matching trimmed types: blanks and stray commas removed."""
    out = []
    for t in types:
        c = t.strip().rstrip(",").strip()
        if c not in out:
            out.append(c)
    return tuple(out)


def check_cycle(year: int) -> int:
    """Return the cycle for ``year`` or raise ``ValueError`` when no data exists for it."""
    y = int(year)
    if y < FIRST_CYCLE or y > LAST_CYCLE or y % 2 == 1:
        raise ValueError(f"Campaign-finance data is not available for {year}")
    return y

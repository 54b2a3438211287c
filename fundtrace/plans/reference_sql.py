"""Reference SQL for the reports, in DuckDB dialect, over the source tables by name.

Each ``sql/<report>.sql`` file holds the final SELECT of one report; the shared
steps of the tabulation live in ``sql/tabulation_ctes.sql`` and are prefixed as
CTEs. The SQL restates what each report returns in plain relational terms, so a
second engine can check the Spark jobs on the same tables.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

from fundtrace.functions import codes

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("tabulation_ctes",)


def _literal_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


PLACEHOLDERS = {
    "{support_types}": _literal_list(codes.SUPPORT_TYPES),
    "{oppose_types}": _literal_list(codes.OPPOSE_TYPES),
    "{loan_types}": _literal_list(codes.LOAN_TYPES),
    "{comparison_types}": _literal_list(codes.COMPARISON_TYPES),
    "{do_not_aggregate}": _literal_list(codes.DO_NOT_AGGREGATE),
    "{expend_codes}": _literal_list(codes.CANDIDATE_EXPEND_CODES),
    "{null_tokens}": _literal_list(codes.NULL_TOKENS),
}


def _fill(text: str) -> str:
    for k, v in PLACEHOLDERS.items():
        text = text.replace(k, v)
    return text


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    ctes = (SQL_DIR / "tabulation_ctes.sql").read_text()
    # Drop comment lines of the shared file so the WITH clause starts cleanly.
    ctes = "\n".join(line for line in ctes.splitlines() if not line.lstrip().startswith("--"))
    return _fill("WITH " + ctes + "\n" + body)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)

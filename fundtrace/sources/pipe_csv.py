"""The source files' text dialect: comma-separated, fields quoted with ``|``.

A field may start with blanks, which are skipped. A field that then starts with
``|`` is quoted: it ends at the next ``|`` that is not doubled, ``||`` inside it
stands for one ``|``, commas and backslashes inside it are literal, and only
blanks may follow the closing ``|``. Any other field runs to the next comma and
is kept exactly as written. Empty fields, quoted or not, are null. Text is
ISO-8859-1.

Splitting is done with built-in regular-expression functions, so it runs inside
whole-stage code generation on the executors: a line is first checked against
the whole-line grammar, then its fields are extracted in one pass. Each line is
handled on its own, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENCODING = "ISO-8859-1"

_BLANKS = "[ ]*+"
_QUOTED = r"\|(?:[^|]|\|\|)*+\|" + _BLANKS
_UNQUOTED = r"(?!\|)[^,]*+"
_FIELD = _BLANKS + "(?:" + _QUOTED + "|" + _UNQUOTED + ")"

# A line whose fields all follow the grammar; \z so that nothing may trail. The
# possessive repeat keeps lines with very many fields from exhausting the stack.
LINE_PATTERN = "^" + _FIELD + "(?:," + _FIELD + r")*+\z"

# One field per match once a comma is put in front of the line: the comma, the
# skipped blanks, then the raw field text (quoted with its pipes, or unquoted).
FIELD_PATTERN = "," + _BLANKS + "(" + r"\|(?:[^|]|\|\|)*+\|" + "|" + "[^,]*+" + ")"


def decode_line(c: Column | str = "value") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.decode(col, ENCODING)


def split_fields(text: Column) -> Column:
    """The field values of a well-formed line, in order; empty fields are null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit("||"), F.lit("|"))
        value = F.when(x.startswith("|"), inner).otherwise(x)
        return F.nullif(value, F.lit(""))

    return F.transform(raw, unquote)


def with_fields(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``fields``, ``n_fields`` and ``malformed`` for the text in ``text_col``."""
    ok = F.col(text_col).rlike(LINE_PATTERN)
    return (
        df.withColumn("malformed", ~ok)
        .withColumn("fields", F.when(ok, split_fields(F.col(text_col))))
        .withColumn("n_fields", F.when(ok, F.size("fields").cast("int")))
    )


def scan_pipe_csv(raw_lines: DataFrame) -> DataFrame:
    """Every non-empty physical line split into fields, with a malformed flag."""
    lines = raw_lines.where(F.length("value") > 0)
    parsed = with_fields(lines.select("path", "line_no", decode_line("value").alias("text")))
    return parsed.select("path", "line_no", "fields", "n_fields", "malformed")


def count_lines(raw_lines: DataFrame) -> DataFrame:
    """Physical lines per file, blank ones included, and how many are zero-length."""
    return raw_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.length("value") == 0).alias("n_blank")
    )

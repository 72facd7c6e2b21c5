"""Rules that turn landed text cells into typed values.

Every raw weather, delivery and limits row arrives as text. A cell becomes a value only when its whole
text is a well-formed number or ISO date; anything else becomes null, and a failed cell never removes
its row. All rules are native Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction).
# White space around it is ignored; thousands separators, units and words are not numbers.
DECIMAL_TEXT = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*$"

# A calendar date written exactly as YYYY-MM-DD; impossible dates such as 2023-02-29 still fail.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding `text` exactly (control characters as \\u escapes)."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 32:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def quote_name(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


# Characters a plain decimal may contain, surrounding white space included.
NUMBER_CHARACTERS = "0123456789.+- \t\n\r\f"


def number_sql(col_sql: str) -> str:
    """SQL text of the number rule applied to the SQL expression `col_sql`.

    Text made only of digits, point, sign and white space is handed to the cast, which accepts exactly
    a signed decimal with surrounding white space and rejects every other arrangement of those
    characters; this equals the DECIMAL_TEXT pattern and is cheaper than a regular expression.
    """
    return (
        f"CASE WHEN translate({col_sql}, {sql_string(NUMBER_CHARACTERS)}, '') = '' "
        f"THEN try_cast({col_sql} AS DOUBLE) END"
    )


def date_sql(col_sql: str) -> str:
    """SQL text of the date rule applied to the SQL expression `col_sql`."""
    return f"CASE WHEN {col_sql} RLIKE {sql_string(ISO_DATE_TEXT)} THEN try_cast({col_sql} AS DATE) END"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Double from a decimal text, ignoring surrounding white space; null for any other text."""
    if isinstance(c, str):
        return F.expr(number_sql(quote_name(c)))
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """Date from a valid 'YYYY-MM-DD' text; null for empty, impossible or other layouts."""
    if isinstance(c, str):
        return F.expr(date_sql(quote_name(c)))
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))

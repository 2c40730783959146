"""Text rules: white space, stripping and strict date reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters plus the separators U+001C..U+001F: the set
# that Python's str.strip() removes. Java's \s covers only ASCII, so the class
# is spelled out once and used for splitting and stripping alike.
WHITESPACE_CLASS = (
    "[\\u0009-\\u000D\\u001C-\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (the class above)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def strict_date(col: Column) -> Column:
    """Read text as a date only if it is exactly ``yyyy-MM-dd`` and a real day."""
    return F.when(col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(col, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))

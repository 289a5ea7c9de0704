"""Text, number and date expressions for dirty CSV and feed values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware leading/trailing whitespace, as Python's str.strip() sees it.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding whitespace of any kind (tabs, newlines, spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def title_key(c: Column | str) -> Column:
    """Matching key of a title: every U+0020 space removed, case and punctuation kept."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """The value as given, or NULL when it is empty or only spaces."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def label_blank(c: Column | str, label: str) -> Column:
    """Trim spaces; NULL or empty becomes ``label``."""
    return F.coalesce(F.nullif(F.trim(_col(c)), F.lit("")), F.lit(label))


def collapse_spaces(c: Column | str) -> Column:
    """Trim spaces and turn each inner run of spaces into one space."""
    return F.regexp_replace(F.trim(_col(c)), " {2,}", " ")


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Parse a whole number; NULL when empty, not a number or out of range."""
    return _col(c).try_cast(type_name)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date; NULL when blank or not a date."""
    return F.try_to_date(_col(c), fmt)


def decimal_share(c: Column | str) -> Column:
    """A percentage such as ``11.4%`` as decimal(7,4); NULL when empty, not a number or too large."""
    return F.regexp_replace(_col(c), "%$", "").try_cast("decimal(7,4)")


def clean_values(values: Iterable[str | None] | None) -> list[str]:
    """The stripped values of a filter list, each once and in the order given, without blanks.

    An empty result means "no filter" to every caller.
    """
    kept: dict[str, None] = {}
    for value in values or ():
        text = "" if value is None else value.strip()
        if text:
            kept[text] = None
    return list(kept)

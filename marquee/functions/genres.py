"""Genre expressions over the packed ``genre_production_status`` field.

The field packs a comma list of genres and a production status as
``genre1,genre2 / status``. A genre may itself contain a slash
(``melo/romance``), so only the last slash part is cut: ``a/b / x`` gives
``a/b`` while a bare ``a/b`` gives ``a``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import strip_ws

# The last slash with its surrounding whitespace and a slash-free, non-empty tail.
STATUS_SUFFIX = r"\s*/\s*[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_text(gps: Column | str = "genre_production_status") -> Column:
    """The genre part of the packed field, still comma-joined; NULL stays NULL."""
    return F.regexp_replace(_col(gps), STATUS_SUFFIX, "")


def genre_array(gps: Column | str = "genre_production_status") -> Column:
    """Genres of a movie as an array: split on commas, stripped, blanks dropped.

    A repeated genre stays repeated, so per-genre totals credit it twice.
    NULL gives an empty array.
    """
    parts = F.split(F.coalesce(genre_text(gps), F.lit("")), ",")
    stripped = F.transform(parts, lambda g: strip_ws(g))
    return F.filter(stripped, lambda g: g != "")


def has_any_genre(genres: Column, selected: Sequence[str]) -> Column:
    """True when at least one element of ``genres`` is in ``selected`` (exact match)."""
    if not selected:
        return F.lit(True)
    return F.exists(genres, lambda g: g.isin(list(selected)))

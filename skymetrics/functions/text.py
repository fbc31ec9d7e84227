"""Text helpers: white-space folding, display labels and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode White_Space characters, spelled out: a plain character class is far
# cheaper for the regex engine than Unicode-aware \s.
WHITE_SPACE = "[\\t\\n\\x0B\\f\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def collapse_spaces(text: Column | str) -> Column:
    """Trim and turn every run of (Unicode) white space into one space."""
    folded = F.regexp_replace(_col(text), WHITE_SPACE + "+", " ")
    return F.trim(folded)


def normalize_condition(text: Column | str) -> Column:
    """Condition text compared without regard to case or spacing."""
    return F.lower(collapse_spaces(text))


def field_label_text(name: str) -> str:
    """Display label of a field: underscores as spaces, only the first letter upper case."""
    spaced = name.replace("_", " ")
    return spaced[:1].upper() + spaced[1:].lower()


def field_label(name: Column | str) -> Column:
    """Column form of :func:`field_label_text` (not ``initcap``, which capitalises every word)."""
    spaced = F.replace(_col(name), F.lit("_"), F.lit(" "))
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 30)))

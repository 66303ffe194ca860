"""String helpers for blank checks, comma-separated lists and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: the space and all ASCII control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def unpadded(text: Column | str) -> Column:
    """Trim leading and trailing `TRIM_CHARS`."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty after trimming. Never returns null."""
    return ~F.regexp_like(text, F.lit(r"[^\x00-\x20]")).eqNullSafe(True)


def split_list_items(text: Column | str) -> Column:
    """Split `a, b` or `[a, b]` into distinct, trimmed, non-empty items."""
    unbracketed = F.regexp_replace(text, r"(?s)^\[(.*)\]\z", "$1")
    return F.array_distinct(
        F.array_remove(F.transform(F.split(unbracketed, ","), unpadded), "")
    )


def extract_words(text: Column | str) -> Column:
    """Extract tokens of ASCII letters, digits and underscores, preserving order and case.

    Lowercase after tokenizing, never before: the Kelvin sign and the dotted capital I lowercase
    to ASCII letters, which would merge the tokens they separate.
    """
    return F.regexp_extract_all(text, F.lit(r"\w+"), 0)


def parse_list(text: str | None) -> list[str] | None:
    """Parse a comma-separated job parameter, returning `None` if it has no items."""
    return [item.strip() for item in (text or "").split(",") if item.strip()] or None

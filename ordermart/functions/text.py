"""Label normalization and handling of null or empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Fast path: most labels are already title-case ASCII, and checking is far cheaper than converting.
_MAY_NEED_RECASING = r"\P{ASCII}|(?<![A-Za-z])[a-z]|[A-Za-z][A-Z]"
# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_OUTER_WHITESPACE = r"(?U)\A\s+|(?<!\s)\s+\z"


def is_non_empty(text: Column | str) -> Column:
    """Return whether `text` is neither null nor empty. The result is never null."""
    return F.coalesce(text, F.lit("")) != ""


def non_empty_or(text: Column | str, fallback: Column | str) -> Column:
    """Return `text`, or `fallback` unchanged if `text` is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), fallback)


def or_unknown(label: Column | str) -> Column:
    """Replace nulls with 'Unknown'. Empty strings are preserved."""
    return F.coalesce(label, F.lit(UNKNOWN))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and no-break spaces that `trim` misses."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters: 'e-bike 3d kits' becomes 'E-Bike 3D Kits'.

    `initcap` only treats spaces as word boundaries, so each run is temporarily prefixed with one.
    """
    padded = F.regexp_replace(text, f"{_CASED}+", " $0")
    title_cased = F.regexp_replace(F.initcap(padded), f" (?={_CASED})", "")
    return F.coalesce(
        F.when(F.rlike(text, F.lit(_MAY_NEED_RECASING)), title_cased), text
    )


def clean_category(category: Column | str) -> Column:
    """Normalize a category to its canonical form for reporting."""
    return title_case(strip_whitespace(or_unknown(category)))

"""Text cleaning: strip white space at both ends and title-case runs of letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped at both ends of a text value: the Unicode White_Space characters
# plus the four information separators U+001C to U+001F. The same class is valid in
# Java and RE2 regular expressions.
STRIP_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A value splits into maximal runs of letters (any script) and runs of anything else.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_text(col: Column | str) -> Column:
    """Remove white space and U+001C..U+001F from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{STRIP_CLASS}+|{STRIP_CLASS}+$", "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Characters that are not letters stay as they are, so "o'neil-smith" gives
    "O'Neil-Smith" (Spark's ``initcap`` would give "O'neil-smith").
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def clean_name(col: Column | str) -> Column:
    """Strip, then title-case: the normal form used for person names."""
    return title_case(strip_text(col))


def normalise_label(col: Column | str) -> Column:
    """Trim spaces and lower-case: the normal form of class labels and product names."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))

"""Expressions over search terms, file titles and site codes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from qrelmill.defaults import PROJECT_PREFIX

# Code point ranges of Unicode whitespace. Spark's `trim` removes only U+0020.
_WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code_point)
    for first, last in _WHITESPACE_RANGES
    for code_point in range(first, last + 1)
)


def normalize_term(text: Column | str) -> Column:
    """Lowercase and trim a text, preserving inner whitespace, accents and Unicode normalization form."""
    return F.btrim(F.lower(text), F.lit(WHITESPACE))


def fold_term(term: Column | str) -> Column:
    """Normalize a term for loose matching: apply NFKC, lowercase, collapse whitespace and trim."""

    @F.pandas_udf("string")
    def nfkc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return F.trim(F.regexp_replace(F.lower(nfkc(term)), f"[{WHITESPACE}]+", " "))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric tokens in a text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    length = F.length(text)
    is_quoted = text.startswith('"') & text.endswith('"') & (length >= 2)
    return F.when(is_quoted, F.substring(text, 2, length - 2)).otherwise(text)


def language_of_site(site: Column | str) -> Column:
    """Return a site code's language prefix, or the whole code if it contains no project name."""
    return F.substring_index(site, PROJECT_PREFIX, 1)


def fingerprint(*text_cols: Column | str) -> Column:
    """Return a 128-bit hash of the text columns, to shuffle instead of the full strings."""
    return F.unhex(F.md5(F.to_json(F.array(*text_cols))))

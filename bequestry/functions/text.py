"""Matching, parsing and normalization of manually entered text.

The donor database's collation ignores case and trailing spaces, and its category values are only
consistent under that collation. Leading spaces, tabs and non-breaking spaces are significant.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bequestry.functions.logic import any_of

UNKNOWN_REGION = "UNKNOWN"
PHONE_DIGITS = 10

_DATABASE_COLLATION = "UTF8_LCASE_RTRIM"
_YEAR_PATTERN = r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"


def normalize_for_collation(text: Column | str) -> Column:
    """Lowercase text and strip trailing spaces to match the database collation."""
    return F.lower(F.rtrim(text))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check if text is in ``values``, ignoring case and trailing spaces. Nulls propagate."""
    return F.collate(text, _DATABASE_COLLATION).isin(list(values))


def mentions(text: Column | str, words: Iterable[str]) -> Column:
    """Check if text contains any of ``words`` as a case-insensitive substring."""
    lowercase_text = F.lower(text)
    return any_of(lowercase_text.contains(word.lower()) for word in words)


def listed_year_count(text: Column | str) -> Column:
    """Count the distinct years from 1900 to 2099 in the text, regardless of delimiter."""
    years = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_YEAR_PATTERN), 0)
    return F.size(F.array_distinct(years))


def estimate_year_count(text: Column | str) -> Column:
    """Estimate the year count from text length, assuming 4-digit years and 1-char delimiters."""
    return F.length(text) / 5 + 0.2


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if the digit count is wrong."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) == PHONE_DIGITS, digits)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    address = F.lower(F.trim(email))
    return F.when(address.contains("@"), address)


def normalize_region_code(text: Column | str, length: int | None = None) -> Column:
    """Normalize a country, state or postal code for grouping, truncating to ``length`` if given."""
    code = F.upper(F.trim(text))
    return F.when(code != "", code.substr(1, length) if length else code).otherwise(
        UNKNOWN_REGION
    )

"""Parse single-line station addresses, normally formatted as 'street, SUBURB STATE postcode'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns that define a station's suburb and postcode.
SUBURB_PATTERN = r",\s*(.+?)\s+(?:NSW|TAS|ACT)\s+\d{4}\s*$"
POSTCODE_PATTERN = r"(\d{4})\s*$"


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if there is no match. Only LF counts as a line terminator."""
    return F.get(F.regexp_extract_all(text, F.lit(f"(?d){pattern}"), 1), 0)


def suburb(address: Column) -> Column:
    """Extract the text between the first comma and the state, without normalising it."""
    return regexp_extract_or_null(address, SUBURB_PATTERN)


def extract_postcode(address: Column) -> Column:
    return regexp_extract_or_null(address, POSTCODE_PATTERN)


def normalise_text(text: Column) -> Column:
    """Convert to upper case, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.upper(text), r"[\s\xa0]+", " "))


def extract_last_segment(text: Column) -> Column:
    """Extract the text after the last comma, ignoring trailing commas and spaces."""
    return F.trim(F.substring_index(F.rtrim(text, F.lit(", ")), ",", -1))

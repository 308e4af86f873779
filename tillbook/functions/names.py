"""Cleaning and normalization of manually entered names and codes."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER_CODE = "-"

_UNSAFE_NAME_PATTERN = "[^A-Za-z0-9 -]|^$"
_MAX_PART_LENGTH = 80


def clean_code(code: Column) -> Column:
    """Return the code unchanged, or null if it is the placeholder, empty or all spaces."""
    return F.when((code != PLACEHOLDER_CODE) & (F.trim(code) != ""), code)


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces and trim the name."""
    lowered = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowered, "[ \t\n\N{NO-BREAK SPACE}]+", " "))


def sanitize_file_name_part(name: Column) -> Column:
    """Convert ``name`` to a readable, portable file name part. The result may not be unique."""
    return F.left(
        F.regexp_replace(name, _UNSAFE_NAME_PATTERN, "+"), F.lit(_MAX_PART_LENGTH)
    )


def folder_name(name: str) -> str:
    """Apply the rules of ``sanitize_file_name_part`` to a Python string."""
    return re.sub(_UNSAFE_NAME_PATTERN, "+", name)[:_MAX_PART_LENGTH]

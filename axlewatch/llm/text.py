"""Column expressions for normalizing, hashing and tokenizing text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    split,
    translate,
    xxhash64,
)

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def text_or_empty(col_name: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col_name, lit(""))).alias(col_name)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_column(text: Column) -> Column:
    """Split ``text`` into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def tokenize_string(text: str) -> list[str]:
    """Tokenize a Python string, such as a config value, the same way as :func:`tokenize_column`."""
    return re.findall(f"[^{re.escape(_SEPARATORS)}]+", text.translate(_TO_LOWER))

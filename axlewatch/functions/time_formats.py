"""Parse timezone-naive timestamps in ISO format or a custom format such as ``dd.MM.yyyy HH:mm``.

Each format is compiled to a regex that must match the whole field. Matching text is rewritten in
ISO order, and a single cast validates the date and time. All formats are therefore equally strict:
they allow surrounding spaces, a ``T`` in place of the space before the hour, and fractional seconds
of any length, which are truncated to microseconds.
"""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    lit,
    lower,
    make_dt_interval,
    overlay,
    regexp_replace,
    upper,
    when,
)

# Name of the default log timestamp format.
ISO = "ISO"

_ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# Maps Spark datetime pattern symbols to (field name, regex).
_FORMAT_FIELDS = {
    "yyyy": ("year", r"(?!0000)\d{4}"),
    "yy": ("year", r"\d\d"),
    "MMM": ("month", f"(?i:{'|'.join(_MONTHS)})"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "hh": ("hour", "0[1-9]|1[0-2]"),
    "h": ("hour", "0?[1-9]|1[0-2]"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d(?:\.\d+)?"),
    "a": ("half", "(?i:[AP]M)"),
}

# Matches a quoted literal, seconds with an optional fraction, a run of one letter, or a character.
_FORMAT_TOKEN_PATTERN = re.compile(
    r"'([^']*)'|(ss)(?:\.S+|\[\.S+\])?|(([A-Za-z])\4*)|( (?=[Hh]))|([^\[\]'])|."
)


def parse_timestamp(text: Column, time_format: str = ISO) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, returning null if invalid or not a full format match."""
    regex, symbols = _compile_format(time_format)
    if time_format == ISO:
        return when(text.rlike(regex), text.try_cast("timestamp_ntz"))
    year, month, day, hour, minute, second = (
        f"${{{field}}}" if field in symbols else "0"
        for field in ("year", "month", "day", "hour", "minute", "second")
    )
    century = "20" * (symbols["year"] == "yy")
    iso = regexp_replace(
        text, regex, f"{century}{year}-{month}-{day} {hour}:{minute}:{second}"
    )
    if symbols["month"] == "MMM":
        month_number = find_in_set(lower(iso.substr(6, 3)), lit(",".join(_MONTHS)))
        iso = overlay(iso, month_number.cast("string"), 6, 3)
    timestamp = iso.try_cast("timestamp_ntz")
    if "half" in symbols:
        is_pm = upper(regexp_replace(text, regex, "${half}")) == "PM"
        is_twelve = regexp_replace(text, regex, "${hour}") == "12"
        timestamp += make_dt_interval(
            hours=12 * (is_pm.cast("int") - is_twelve.cast("int"))
        )
    return when(text.rlike(regex), timestamp)


@cache
def _compile_format(time_format: str) -> tuple[str, dict[str, str]]:
    """Compile a format to a regex and a mapping from each field name to its pattern symbol."""
    regex_parts, symbols = [], {}
    for token in _FORMAT_TOKEN_PATTERN.finditer(
        _ISO_PATTERN if time_format == ISO else time_format
    ):
        quoted, seconds, symbol, _, hour_separator, literal = token.groups()
        field, regex = _FORMAT_FIELDS.get(seconds or symbol, (None, None))
        if field and field not in symbols:
            symbols[field] = seconds or symbol
            regex_parts.append(f"(?<{field}>{regex})")
        elif hour_separator:
            regex_parts.append("[ T]")
        elif quoted or literal:
            regex_parts.append(re.escape(quoted or literal))
        else:
            raise ValueError(
                f"time format {time_format!r} cannot have {token[0]!r} there"
            )
    if not {"year", "month", "day"} <= symbols.keys():
        raise ValueError(f"time format {time_format!r} needs a year, a month and a day")
    if ("half" in symbols) != (symbols.get("hour") in ("h", "hh")):
        raise ValueError(
            f"time format {time_format!r} must have both 'h' and 'a', or neither"
        )
    return rf"\A *{''.join(regex_parts)} *\z", symbols

"""Column expressions for decoding CSV lines, splitting them into fields and parsing numbers."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    floor,
    from_csv,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Accepted number formats. A plain cast would also accept Java literals such as ``1f``.
_NUMBER_PATTERN = r"\A *[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity|nan)) *\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
# A cast only disagrees with _NUMBER_PATTERN on control characters, or on d, f, n or x after a
# digit, decimal point or sign, as in ``1f``, ``0x1p3`` and ``-nan``. Characters are enumerated
# because Java's regex engine matches explicit lists fastest.
_CAST_SAFE_LINE_PATTERN = (
    r"\A(?>[0123456789.,: -]+|[^dfnxDFNX\x00-\x1f]|(?<![\d.+-])[dfnxDFNX])*+\z"
)
# Matches lines where quotes only enclose whole fields with no embedded commas or quotes.
_REDUNDANT_QUOTES_PATTERN = r'\A(?>[^"]+|(?<![^,])"[^",]*"(?![^,]))*+\z'

# cp1252 is ISO 8859-1 except for these bytes, five of which it leaves undefined.
_CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))

# Sentinel characters that cannot occur in cp1252 text.
_FIELD_MARK = "␟"
_END_MARK = "␃"
_NUL_MARK = "␀"


def decode_cp1252(content: Column) -> Column:
    """Decode cp1252 bytes, replacing undefined ones with U+FFFD. Spark lacks this charset."""
    text = decode(content, "ISO-8859-1")
    latin1 = _CP1252_SPECIFIC_BYTES.decode("latin-1")
    cp1252 = _CP1252_SPECIFIC_BYTES.decode("cp1252", "replace")
    is_ascii = octet_length(text) == octet_length(content)
    return when(is_ascii, content.cast("string")).otherwise(
        translate(text, latin1, cp1252)
    )


def lower_cp1252(text: Column) -> Column:
    """Lowercase cp1252 text. Avoids ``F.lower``, which takes seconds to load its Unicode tables."""
    charset = bytes(range(256)).decode("cp1252", "ignore")
    uppercase = "".join(char for char in charset if char != char.lower())
    return translate(text, uppercase, uppercase.lower())


def has_quotes(line: Column) -> Column:
    return line.contains('"')


def count_commas(line: Column) -> Column:
    """Count the commas in a line, quoted or not. The field count is at most this plus one."""
    return octet_length(line) - octet_length(replace(line, lit(",")))


class FieldSplitter(NamedTuple):
    """Splits variable-width CSV lines using ``from_csv``, which needs column limits up front.

    Lines containing quotes must have at most ``commas`` commas. For lines with more than ``width``
    fields, at least ``width + 1`` are returned so that callers can detect the extra fields.
    """

    width: int
    commas: int

    def fields(self, line: Column) -> Column:
        """Split a line into fields.

        Enclosing quotes are stripped, doubled quotes are unescaped and backslashes are preserved.
        """
        return (
            when(~has_quotes(line), split(line, ","))
            .when(
                line.rlike(_REDUNDANT_QUOTES_PATTERN),
                split(replace(line, lit('"')), ","),
            )
            .when(line.isNotNull(), self._unquoted(line))
        )

    def _unquoted(self, line: Column) -> Column:
        names = [f"_{index}" for index in range(self.width + 2)]
        schema = ", ".join(f"{name} string" for name in names)
        options = {"escape": '"', "maxColumns": str(max(self.commas, self.width) + 3)}
        # from_csv may drop NULs, so replace them with a placeholder. It also returns null for both
        # empty and missing fields, so append a sentinel field to mark the end of the line.
        nul, placeholder = lit("\0"), lit(_NUL_MARK)
        marked_line = concat(replace(line, nul, placeholder), lit(f",{_END_MARK}"))

        def extract_fields(row: Column) -> Column:
            joined = array_join(array(*(row[name] for name in names)), _FIELD_MARK, "")
            # If the line was truncated inside quotes, the sentinel is part of the last field.
            for terminator in (f"{_FIELD_MARK}{_END_MARK}", f",{_END_MARK}"):
                joined = substring_index(joined, terminator, 1)
            return split(replace(joined, placeholder, nul), _FIELD_MARK)

        return transform(array(from_csv(marked_line, schema, options)), extract_fields)[
            0
        ]


def null_if_missing(field: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def is_cast_safe(line: Column) -> Column:
    """Check whether a plain cast is enough to validate numbers in the line's unquoted fields."""
    return line.rlike(_CAST_SAFE_LINE_PATTERN)


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column, number_type: str) -> Column:
    """Parse ``text`` as ``number_type``, returning null if it is not a valid number."""
    return when(is_number(text), text.try_cast(number_type))


def parse_whole_number(text: Column, integer_type: str) -> Column:
    """Parse a whole number such as ``7`` or ``7.0``, returning null if invalid or out of range."""
    decimal_value = parse_number(text, "decimal(38, 18)")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type)).when(
        decimal_value == floor(decimal_value), decimal_value.try_cast(integer_type)
    )


def is_integer(text: Column) -> Column:
    """Check whether ``text`` is an optionally signed digit string that fits in a ``bigint``."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()

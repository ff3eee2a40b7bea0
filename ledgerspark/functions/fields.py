"""SQL expressions that decode raw CSV lines and parse their fields into typed values.

Spark's CSV reader tolerates stray quotes, padded numbers and excess decimal places. A ledger load must
reject these and report the line, so these expressions are strict and return null for malformed input.
"""

import codecs
import re

from ledgerspark.functions import text_literal

# Field values treated as null.
MISSING = ("", "NA", "N/A", "NaN", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"\r\n]++|"")*+'
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE = r"([0-9]{1,2})([./-])([0-9]{1,2})\2(" + _YEAR + ")"


def matches(text: str, pattern: str) -> str:
    """Build a predicate that is true when ``text`` fully matches the Java regular expression."""
    anchored = text_literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def decode(raw: str, encoding: str) -> str:
    """Decode bytes as UTF-8 or a single-byte code page, returning null if they are invalid in that encoding."""
    if codecs.lookup(encoding).name == "utf-8":
        return f"try_validate_utf8(CAST({raw} AS string))"
    code_page = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if not all(code_page):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte encoding")
    char_map = {
        chr(byte): char for byte, char in enumerate(code_page) if char != chr(byte)
    }
    latin1_chars = text_literal("".join(char_map))
    target_chars = text_literal("".join(char_map.values()))
    text = f"translate(decode({raw}, 'ISO-8859-1'), {latin1_chars}, {target_chars})"
    return f"IF(contains({text}, '\N{REPLACEMENT CHARACTER}'), NULL, {text})"


def strip_carriage_return(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into fields without outer quotes, returning null if malformed. Inner quotes remain escaped."""
    separator = re.escape(delimiter)
    unquoted_text = rf'[^"\r\n{separator}]*+'
    field_pattern = f'(?>"{_QUOTED_TEXT}"|{unquoted_text})'
    well_formed = matches(line, f"{field_pattern}(?:{separator}{field_pattern})*+")
    content_pattern = text_literal(
        f'"?+((?<="){_QUOTED_TEXT}|{unquoted_text})"?+{separator}'
    )
    return rf"""CASE
        WHEN NOT (contains({line}, '"') OR contains({line}, '\r') OR contains({line}, '\n'))
            THEN split({line}, {text_literal(separator)})
        WHEN {well_formed}
            THEN regexp_extract_all(concat({line}, {text_literal(delimiter)}), {content_pattern}, 1)
    END"""


def unescape_quotes(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def missing_to_null(field: str) -> str:
    return f"IF({field} IN {MISSING}, NULL, {field})"


def parse_date(field: str, day_first: bool = False) -> str:
    """Parse an ISO date (``2018-01-31``), or a day-first date (``31.1.2018``) separated by ``.``, ``-`` or ``/``."""
    if day_first:
        iso = f"regexp_replace({field}, {text_literal(_DAY_FIRST_DATE)}, '$4-$3-$1')"
        return f"IF({matches(field, _DAY_FIRST_DATE)}, try_cast({iso} AS date), NULL)"
    return f"IF({matches(field, _ISO_DATE)}, try_cast({field} AS date), NULL)"


def parse_value(field: str, data_type: str, day_first: bool = False) -> str:
    """Parse a field as the SQL ``data_type``, returning null if it is malformed or needs rounding or trimming."""
    if data_type == "string":
        return unescape_quotes(field)
    if data_type == "date":
        return parse_date(field, day_first)
    if data_type in ("int", "bigint"):
        pattern = "-?[0-9]++"
    elif decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        pattern = rf"-?0*[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
    else:
        raise ValueError(f"Extracts cannot hold values of type {data_type}")
    return f"IF({matches(field, pattern)}, try_cast({field} AS {data_type}), NULL)"

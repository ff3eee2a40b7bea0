"""Tests for strict CSV parsing. All input lines are synthetic, and many are deliberately malformed."""

from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest

from ledgerspark.functions import fields, text_literal
from tests.support import day


def evaluate(spark, expression, values):
    table = (
        spark.createDataFrame(pa.table({"x": values}))
        .selectExpr("x", f"{expression} AS y")
        .toArrow()
    )
    return dict(zip(table["x"].to_pylist(), table["y"].to_pylist()))


def reference_split(line):
    if "\r" in line:
        return None
    raw_fields = [""]
    for char in line:
        if char == ";" and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    unquoted_fields = [
        (
            raw[1:-1]
            if len(raw) > 1 and raw[0] == raw[-1] == '"'
            else raw.replace('"', "\r")
        )
        for raw in raw_fields
    ]
    if any(
        "\r" in field or '"' in field.replace('""', "") for field in unquoted_fields
    ):
        return None
    return [field.replace('""', '"') for field in unquoted_fields]


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a;"\r', repeat=length)
    ]
    split_expr = f"transform({fields.split_fields('x', ';')}, f -> {fields.unescape_quotes('f')})"
    assert evaluate(spark, split_expr, lines) == {
        line: reference_split(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'a""' * 200_000 + '";b', '"a";' * 200_000, '"' + "a;" * 200_000]
    field_counts = evaluate(
        spark, f"array_size({fields.split_fields('x', ';')})", lines
    )
    assert [field_counts[line] for line in lines] == [2, 200_001, None]


@pytest.mark.parametrize(
    ("kind", "day_first", "good", "bad"),
    [
        (
            "int",
            False,
            {"-0": 0, "0" * 30 + "7": 7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1.0", "-"],
        ),
        (
            "bigint",
            False,
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1L", "1e3", "١", "1\n"],
        ),
        (
            "decimal(18,2)",
            False,
            {
                "12.5": Decimal("12.50"),
                "-00" + "9" * 16 + ".99": -Decimal("9999999999999999.99"),
            },
            ["1.234", "1.230", "1.", ".5", "1,5", "1" + "0" * 16, "1e2", "--1"],
        ),
        (
            "date",
            False,
            {
                "0001-01-01": day("0001-01-01"),
                "2020-02-29": day("2020-02-29"),
                "1582-10-10": day("1582-10-10"),
            },
            [
                "0000-01-01",
                "2018-02-29",
                "2018-1-1",
                "2018-01-01T",
                "2018",
                "01.01.2018",
            ],
        ),
        (
            "date",
            True,
            {
                "1.2.2018": day("2018-02-01"),
                "01/02/2018": day("2018-02-01"),
                "31-12-9999": day("9999-12-31"),
            },
            [
                "1.2-2018",
                "1.2.18",
                "31.4.2018",
                "1.13.2018",
                "0.1.2018",
                "1.1.0000",
                "2018-01-01",
                "1 1 2018",
            ],
        ),
    ],
)
def test_parse_value_returns_null_instead_of_coercing_invalid_values(
    spark, kind, day_first, good, bad
):
    parsed = evaluate(spark, fields.parse_value("x", kind, day_first), [*good, *bad])
    assert parsed == good | dict.fromkeys(bad)


@pytest.mark.parametrize(
    "encoding", ["windows-1252", "windows-1251", "latin-1", "utf-8"]
)
def test_decoding_matches_python(spark, encoding):
    def reference_decode(raw):
        try:
            return raw.decode(encoding)
        except UnicodeDecodeError:
            return None

    samples = [bytes([65, byte]) for byte in range(256)] + [
        "Счёт €𝔁".encode(),
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ]
    assert evaluate(spark, fields.decode("x", encoding), samples) == {
        raw: reference_decode(raw) for raw in samples
    }


def test_encodings_with_multibyte_line_endings_are_rejected():
    with pytest.raises(ValueError, match="single-byte"):
        fields.decode("x", "utf-16")


def test_text_literal_round_trips_special_characters(spark):
    text = "it's \\u0041 \\n ${env:HOME} 100%_\n\x00 Ж𝔁 \\"
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text

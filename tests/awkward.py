"""Generate a small random ledger with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted extract lines.
"""

import random
from datetime import date, datetime, time, timedelta

from ledgerspark import schema
from ledgerspark.sources.extracts import EXTRACTS, LOOKUP_LINES, Extract, LineTables

HOT_ACCOUNT_KEY = 7
ACCOUNT_KEYS = [-(2**63), -5, 0, *range(1, 34), 2**40, 2**63 - 1]
AMOUNTS = [
    None,
    "0",
    "-3.5",
    "0.01",
    "10",
    "10",
    "12.5",
    "99.99",
    "250",
    "1234.56",
    "70000",
]
CURRENCY_KEYS = [1, 2, 3, 4, 5]
LEDGER_NUMBERS = [30102, 30110, 40702, 47422, 301]
FAR_FUTURE = date(9999, 12, 31)

_VALID_TEXT = [
    "А",
    "П",
    "036",
    "€ ",
    'a"b',
    "x;y",
    " ",
    "ж,",
    "810",
    "30102810000000000007",
    "𝔁",
]
_MALFORMED_FIELDS = [
    *(
        '"',
        'a"b',
        '"a"b',
        "1\r2",
        "1\n",
        " 1",
        "+1",
        "1e3",
        "1.",
        ".5",
        "1.234567891",
        "١",
        "9" * 19,
        "NULL",
    ),
    *(
        "31.02.2018",
        "1.1-2018",
        "01.01.0000",
        "2018-1-1",
        "2018-02-30",
        "0000-01-01",
        "x" * 200,
        "a;b;c,d,e",
    ),
]


def generate_edge_case_ledger(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    tables = {
        schema.POSTINGS.name: _generate_postings(rng),
        schema.SNAPSHOTS.name: _generate_snapshots(rng),
        schema.ACCOUNTS.name: _generate_accounts(rng),
        schema.CURRENCIES.name: [
            (key, start, end, "036", rng.choice(["USD", "€", None]))
            for key in [*CURRENCY_KEYS[1:], 9]
            for start, end in _generate_versions(rng, 2, open_ends=True)
        ],
        schema.RATES.name: [
            (
                start,
                end,
                key,
                rng.choice(
                    [
                        None,
                        "1",
                        "0",
                        "-2",
                        *(f"{rng.uniform(0, 70):.8f}" for _ in range(9)),
                    ]
                ),
            )
            for key in CURRENCY_KEYS[2:]
            for start, end in _generate_versions(rng, 4 * key - 6, open_ends=True)
        ],
        schema.CHART.name: _generate_chart(rng),
        schema.AUDIT_LOG.name: _generate_audit_log(rng),
    }
    line_ids = iter(range(-20, 10**6, 3))
    for extract in EXTRACTS:
        line_table = LineTables.line_table(extract)
        for file_name, line in _generate_extract_lines(rng, extract):
            content = [line]
            if line_table == LOOKUP_LINES:
                invalid_byte = (
                    b"\x81"
                    if file_name.startswith("undecodable") and rng.random() < 0.3
                    else b""
                )
                content = [
                    extract.table.name,
                    line.encode(extract.encoding, "replace") + invalid_byte,
                ]
            tables.setdefault(line_table.name, []).append(
                (next(line_ids), file_name, *content)
            )
    tables[LOOKUP_LINES.name] += [
        (next(line_ids), "good0.csv", "md_branch_d", line) for line in (b"KEY", b"1")
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_day(rng: random.Random) -> date:
    frequent_days = [
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2018, 1, 15),
        date(2018, 1, 31),
        date(2018, 3, 31),
    ]
    return (
        rng.choice(frequent_days)
        if rng.random() < 0.5
        else date(2017, 11, 25) + timedelta(7 * rng.randrange(20))
    )


def _generate_versions(
    rng: random.Random, max_versions: int, open_ends: bool = False
) -> list[tuple[date, date | None]]:
    """Generate validity intervals that may be contiguous, overlapping, nested, separated by gaps or inverted."""
    versions = {}
    start = date(2017, 11, 1) + timedelta(rng.choice([0, 0, 30, 61, 100]))
    for _ in range(rng.randint(max_versions // 2, max_versions) or 1):
        end = start + timedelta(rng.choice([-2, -1, 0, 5, 12, 30, 30, 90]))
        versions[start] = rng.choice(
            [end] * 12 + [FAR_FUTURE, None if open_ends else end]
        )
        start = max(
            start + timedelta(1),
            rng.choice([end + timedelta(1)] * 2 + [start + timedelta(9)]),
        )
    return list(versions.items())


def _generate_postings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(330):
        credit_key, debit_key = rng.choice(ACCOUNT_KEYS), (
            HOT_ACCOUNT_KEY if rng.random() < 0.34 else rng.choice(ACCOUNT_KEYS)
        )
        amount, oper_date = rng.choice(AMOUNTS), _generate_day(rng)
        if {credit_key, debit_key} & {30, 31}:
            oper_date = min(oper_date, date(2018, 1, 30))
        rows.append(
            (
                oper_date,
                credit_key,
                debit_key,
                amount,
                rng.choice([amount] * 4 + AMOUNTS[:4]),
            )
        )
    rows = [row for row in rows if 32 not in row[1:3]]
    rows += [
        (_generate_day(rng), debit_key, credit_key, debit, credit)
        for _, credit_key, debit_key, credit, debit in rows[:30]
    ]
    rows += [(date(2018, 1, 15), 2, HOT_ACCOUNT_KEY, "10", "10")] * 120 + [
        (_generate_day(rng), HOT_ACCOUNT_KEY, 2, "10", "10") for _ in range(40)
    ]
    rows += [(date(2018, 1, 20), 3, 4, "1234567890123456.78", "1234567890123456.77")]
    rows += [(date(1901, 2, 3), 1, 2, "1", "1"), (date(9018, 1, 1), 2, 3, "1", "1")]

    def generate_received_at(oper_date: date) -> datetime | None:
        delay = timedelta(
            days=rng.choice([-1, 0, 0, 0, 1, 17, 45]),
            microseconds=rng.choice([0, 45_296_000_001]),
        )
        return (
            None
            if rng.random() < 0.1
            else datetime.combine(oper_date, time.min) + delay
        )

    return [(*row, generate_received_at(row[0])) for row in rows]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    days = [
        date(2017, 11, 30),
        date(2017, 12, 31),
        date(2018, 1, 15),
        date(2018, 2, 28),
    ]
    return [
        (on_date, key, rng.choice([None, *CURRENCY_KEYS]), rng.choice(AMOUNTS))
        for key in [*ACCOUNT_KEYS, 500]
        for on_date in days
        if rng.random() < 0.6
    ]


def _generate_accounts(rng: random.Random) -> list[tuple]:
    def generate_attributes() -> tuple:
        number = rng.choice(
            [f"{ledger}810{rng.randrange(10**12):012}" for ledger in LEDGER_NUMBERS] * 3
            + ["301", ""]
        )
        side = rng.choice(["А", "П"] * 5 + ["A", "п", " ", ""])
        return (
            number,
            side,
            rng.choice(CURRENCY_KEYS),
            rng.choice(["643", "810", "840", "036"]),
        )

    rows = [
        (date(2017, 7, 1), date(2018, 3, 31), 1, "30102810000000000001", "А", 1, "643")
    ]
    for key in ACCOUNT_KEYS:
        attributes = generate_attributes()
        for start, end in _generate_versions(rng, 4) if key not in (11, 12, 13) else []:
            attributes = attributes if rng.random() < 0.7 else generate_attributes()
            rows.append((start, end, key, *attributes))
    return rows


def _generate_chart(rng: random.Random) -> list[dict]:
    return [
        {
            "ledger_account": number,
            "start_date": start,
            "end_date": end,
            "chapter": rng.choice(["А", "А", "Б", "", None]),
            "section_number": rng.choice([3, 4, None]),
            "ledger1_account": rng.choice([number // 100, None]),
            "ledger_account_name": rng.choice(['Счета "лоро"; прочие ', None]),
            "characteristic": rng.choice(["А", "П", "A", None]),
            "is_rub_only": rng.choice([0, 1, None]),
        }
        for number in [*LEDGER_NUMBERS, 99999]
        for start, end in _generate_versions(rng, 3, open_ends=True)
    ]


def _generate_audit_log(rng: random.Random) -> list[tuple]:
    messages = [
        *(
            None,
            "",
            "N/A",
            " NA",
            "118 строк",
            "1234567890123 строк, 5 строк",
            "7  строк, 08 строк",
            "3 Строк",
        ),
        *(
            "Расчет готов",
            "x\nРасчет",
            'Отчет\r\nэкспортирован в "a\\b"',
            " Загрузка данных",
            'a,"b"\\\r',
            "#",
        ),
    ]
    rows = []
    for _ in range(60):
        start = datetime.combine(
            _generate_day(rng), time(23, 59, 59, rng.choice([0, 999_999]))
        )
        table_name = rng.choice(
            ["ft_posting_f", "dm.dm_f101_round_f", "dm_f101_round_f", "NULL"]
        )
        rows.append(
            (
                start,
                start,
                rng.choice(["0", "-1.5", "0.000001", "12"]),
                table_name,
                rng.choice(messages),
            )
        )
    return rows + rows[:10]


def _generate_extract_lines(
    rng: random.Random, extract: Extract
) -> list[tuple[str, str]]:
    """Generate valid files with duplicate keys and lines, and files with one malformed field or header."""

    def quote_field(text: str) -> str:
        needs_quotes = '"' in text or extract.delimiter in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else text
        )

    def generate_value(field: schema.Field) -> str:
        if not field.required and rng.random() < 0.2:
            return rng.choice(["", "NA", "N/A", "NaN", "NULL"])
        if field.type == "date":
            d = rng.choice([date(2017, 11, 1), date(2017, 12, 31), date(2018, 1, 15)])
            sep = rng.choice("./-")
            return (
                f"{d.day}{sep}{d.month:0{rng.choice([1, 2])}}{sep}{d.year}"
                if extract.day_first
                else str(d)
            )
        if field.type == "string":
            return rng.choice(
                [text for text in _VALID_TEXT if len(text) <= field.max_length]
            )
        if field.name == "ledger_account":
            return rng.choice(["30102", "30102", "55555"])
        return rng.choice(
            ["10", "10.00", "-0", "0012.5"]
            if "decimal" in field.type
            else ["2", "3", "007"]
        )

    lines = []
    for name in [
        "good2",
        "good0",
        "Good3",
        "good1",
        "empty",
        "undecodable",
        *(f"spoiled{n}" for n in range(24)),
    ]:
        fields = [
            field
            for field in extract.table.fields
            if field.required or rng.random() < 0.7
        ]
        rng.shuffle(fields)
        rows = [
            [
                rng.choice([str.upper, str.title, str.lower])(field.name)
                for field in fields
            ]
        ]
        rows += [
            [generate_value(field) for field in fields]
            for _ in range({"g": 14, "e": 0}.get(name.lower()[0], 2))
        ]
        rows = [[quote_field(text) for text in row] for row in rows + rows[1:4]]
        if name.startswith("spoiled"):
            row = rng.choice(rows)
            row[rng.randrange(len(row))] = rng.choice([*_MALFORMED_FIELDS, row[0]])
        if len(rows) > 1 and not fields[-1].required:
            rows[-1].pop()
        line_ending = rng.choice(["", "\r"])
        lines += [
            (f"{name}.csv", extract.delimiter.join(row) + line_ending)
            for row in [*rows, []]
        ]
    return lines

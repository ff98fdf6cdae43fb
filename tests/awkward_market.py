"""Edge-case market data for the tests. All names, prices and corrupted lines are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
PRICE_HEADER = "Date,Open,High,Low,Close,Volume"
RATE_HEADER = "Date,Policy_Rate,Rate_Change,Change_Type,Basis_Points"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

BAD_DATES = (
    None,
    "",
    "n/a",
    "2021-02-30",
    "2021-13-01",
    "2021-1-05",
    "2021-01-5 ",
    " 2021-01-05",
    "2021-01-05\n",
    "2021-01-05T00:00:00",
    "20210105",
    "0000-01-05",
    "\N{FULLWIDTH DIGIT TWO}021-01-05",
)

# Symbol, market, sector, start date, number of days and days between bars.
SYMBOL_HISTORY_SPECS = (
    ("IDX001", "AAA", None, "2019-12-02", 1800, 1),
    ("LONG1", "AAA", "Tools", "2019-12-02", 1800, 3),
    ("LONG2", "AAA", "Tools", "2020-01-02", 1750, 2),
    ("LONG3", "AAA", "Tools", "2021-06-01", 1200, 4),
    ('Q,"T"\n ', "AAA", "Tools", "2020-01-02", 1700, 5),
    ("", "AAA", "", "2020-01-02", 1700, 6),
    ("EIGHTH", "ÉTH", "Tools ", "2020-01-02", 1750, 3),
    ("THIN", "ÉTH", "tools", "2020-01-20", 1700, 41),
    ("FLAT", "AAA", "Tools", "2020-01-02", 1700, 4),
    ("NULLS", "AAA", "Food, Drink", "2021-01-04", 200, 5),
    ("ONE", "AAA", "Food, Drink", "2020-03-16", 1, 1),
    ("TWO", "AAA", "Food, Drink", "2020-02-20", 25, 20),
    ("SHORT", "ÉTH", "Food, Drink", "2020-02-03", 110, 2),
    ("STILL", "STL", "Food, Drink", "2020-01-02", 1700, 7),
    ("NORATES", "ZZZ", "Tools", "2020-01-02", 400, 7),
    ("NOMARKET", None, "Tools", "2020-01-02", 400, 7),
    ("EARLY", "AAA", "Tools", "2018-03-01", 90, 3),
)


def tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every input table."""
    rng = random.Random(7)
    instruments = [
        (s, f'"{s}", Inc.', market, sector, "a\r\nb")
        for s, market, sector, *_ in SYMBOL_HISTORY_SPECS
    ]
    return {
        "daily_prices": _generate_feed_rows(rng),
        "policy_rates": _generate_rate_rows(rng),
        "instruments": [*instruments, ("UNPRICED", None, "AAA", "Tools", None)],
        "price_corrections": _generate_correction_rows(),
        "price_file_lines": _lines(_PRICE_FILES, rng),
        "rate_file_lines": _lines(_RATE_FILES, rng),
        "chart_markers": [
            (5, "AAA", date(2020, 3, 1), "loses the tie"),
            (9, "AAA", date(2020, 3, 1), " wins, the tie "),
            (2, "AAA", date(2022, 7, 9), ""),
            (3, "AAA", date(2031, 1, 1), "after all prices"),
            (4, "ÉTH", date(1990, 1, 1), "before all prices"),
        ],
    }


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    messages = []
    for symbol, _, _, start_date, num_days, step in (
        *SYMBOL_HISTORY_SPECS,
        ("long1", None, None, "2020-01-02", 99, 3),
    ):
        price_level = rng.uniform(20, 3000)
        for offset in range(0, num_days, step):
            day = date.fromisoformat(start_date) + timedelta(offset)
            is_suspended = symbol == "LONG2" and 400 < offset < 520
            if is_suspended or (day.weekday() > 4 and num_days > 30):
                continue
            price_level *= math.exp(rng.gauss(0, 0.04 if offset % 500 < 90 else 0.01))
            close = {"FLAT": 12.34, "NULLS": None}.get(symbol, round(price_level, 2))
            if symbol not in ("FLAT", "NULLS", "ONE", "TWO") and rng.random() < 0.02:
                close = rng.choice([None, NAN, INF, -INF, 0.0, -1.5, close * 10])
            volume = (
                None
                if symbol == "THIN"
                else rng.choice([None, -1, 0, 2**40, offset, offset])
            )
            if rng.random() < 0.1:
                messages.append((day, symbol, day.isoformat(), 1.0, 1.0, 1.0, 1.0, 1))
            prices = [rng.choice([close, close, NAN, None, 5.0]) for _ in range(3)]
            sent_date = day + timedelta(rng.choice([0, 0, 0, 1, 2, 400]))
            messages.append(
                (sent_date, symbol, day.isoformat(), *prices, close, volume)
            )
    messages += [
        (date(2021, 1, 5), symbol, bad_date, 1.0, 1.0, 2.0, -3.0, -4)
        for symbol in ("LONG1", "UNPRICED")
        for bad_date in BAD_DATES
    ]
    messages.sort(key=lambda message: message[0])
    rows = [
        (
            3 * index - 50,
            *values,
            datetime(sent.year, sent.month, sent.day, 23, 59, 59, 999999),
        )
        for index, (sent, *values) in enumerate(messages)
    ]
    rows += rng.choices(rows, k=300)
    rng.shuffle(rows)
    return rows


def _generate_rate_rows(rng: random.Random) -> list[tuple]:
    month_starts = [
        date(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)
    ]
    emergency_dates = [date(2020, 3, 15), date(2021, 8, 31), date(2024, 2, 29)]
    rows = []
    for market, unit in (("AAA", 0.01), ("ÉTH", 0.125), ("STL", 0.0), ("NOBODY", 0.01)):
        rate = 1.5
        for day in sorted(month_starts + (emergency_dates if unit else [])):
            if day in (date(2021, 8, 1), date(2022, 5, 1)):
                continue
            steps = (
                [-75, -51, -50, -25, -24, -3, 0, 0, 0, 25, 26]
                if unit < 0.1
                else range(-3, 4)
            )
            change = round(
                unit * (min(steps) if day in emergency_dates else rng.choice(steps)), 3
            )
            rate = round(rate + change, 3)
            change_type = (
                "Cut" if change < -0.05 else "Hike" if change > 0.05 else "Hold"
            )
            values = [
                rate,
                change,
                "Emergency Cut" if day.day > 1 else change_type,
                round(100 * change),
            ]
            if rng.random() < 0.15:
                field_index = rng.randrange(4)
                invalid_values = [
                    [None, NAN],
                    [None, INF],
                    [None, "cut", "Cut ", ""],
                    [None],
                ][field_index]
                values[field_index] = rng.choice(invalid_values)
            rows.append((market, day, *values))
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_correction_rows() -> list[tuple]:
    def make_correction(correction_id, symbol, day, close=None, is_delete=False):
        values = (close, close, close, close, None if is_delete else 10)
        issued_at = datetime(2025, 1, 1) + timedelta(correction_id)
        return (
            correction_id,
            symbol,
            date.fromisoformat(day),
            is_delete,
            *values,
            issued_at,
            None,
        )

    return [
        make_correction(2, "IDX001", "2020-01-31", 77.0),
        make_correction(2, "IDX001", "2020-01-31", 77.0),
        make_correction(1, "IDX001", "2020-01-31", is_delete=True),
        make_correction(3, "IDX001", "2020-06-30", 5.0),
        make_correction(4, "IDX001", "2020-06-30", is_delete=True),
        make_correction(5, "IDX001", "2020-07-04", NAN),
        make_correction(6, "ONE", "2020-03-16", is_delete=True),
        make_correction(7, "TWO", "2020-02-20", is_delete=True),
        make_correction(8, "LONG2", "2021-04-15", 50.0),
        make_correction(9, "NEW", "2020-01-01", None),
        make_correction(10, "LONG3", "1999-01-01", is_delete=True),
    ]


_PRICE_FILES = {
    ("IDX001", "b.csv"): [
        f"{BYTE_ORDER_MARK}{PRICE_HEADER}\r",
        "2020-01-02,1,2.5,-3,4.25,100\r",
        "2020-01-02,1,2.5,-3,4.26,101",
        '"2020-01-03","1","2","3","4",""',
        "2020-01-06,,,,,",
        "",
        "\r",
        PRICE_HEADER,
        "2020-01-07,1,2,3,4",
        "2020-01-07,1,2,3,4,5,",
        '2020-01-07,1,2,3,"4,5",6',
        '2020-01-07,1,"2,3,4,5',
        '2020-01-07,1,2,3,4"4",5',
        "2020-02-30,x,2,3,4,5",
        ",1,2,3,4,5",
        "2020-01-08,1e3,2,3,4,5",
        "2020-01-08,1.,2,3,4,5",
        "2020-01-08,+1,2,3,4,5",
        "2020-01-08, 1,2,3,4,5",
        "2020-01-08,1,2,3,NaN,5",
        "2020-01-08,1,2,3,4,5.0",
        "2020-01-08,1,2,3,4,5\r\r",
        "2020-01-08,1,2,3,4,1234567890123456789",
        "2020-01-11,1,2,3,-0.0,-123456789012345678",
        "# " + 'a "long", comment ' * 3000,
    ],
    ("IDX001", "a.csv"): [PRICE_HEADER, "2020-01-02,9,9,9,9,9", "2020-01-09,9,9,9,9,9"],
    ("IDX001", "é.csv"): [PRICE_HEADER, "2020-01-09,8,8,8,8,8"],
    ("IDX001", "z.csv"): [
        "Date;Close",
        "2020-01-02;7",
        PRICE_HEADER,
        "2020-01-02,7,7,7,7,7",
    ],
    ("LONG1", "a.csv"): [PRICE_HEADER],
    ("LONG1", "blank.csv"): ["", PRICE_HEADER, "word"],
    ("FILEONLY", "c.csv"): [PRICE_HEADER, "2020-01-02,1,1,1,1,1"],
    ("FILEONLY", "d.csv"): ['"A,B",,A,A', "1,2020-01-01,,1.5", "2,2020-02-30,,2"],
}

_RATE_FILES = {
    ("AAA", "1.csv"): [
        RATE_HEADER,
        "2019-12-01,2,-0.25,Cut,-25",
        "2020-02-01,1.25,0,Hold,0",
        '2022-05-01,-0.5,-0.1,"Cut, at last",-10',
        "2022-06-01,,,,",
        "2022-07-01,1,1,Hike,1234567890",
    ],
    ("AAA", "2.csv"): [
        f"{BYTE_ORDER_MARK}{RATE_HEADER}",
        "2020-02-01,1.3,0.05, hike ,5\r",
    ],
    ("STL", "1.csv"): ["Date,Rate", "2020-02-01,9,9,Hike,900"],
    ("ZZZ", "1.csv"): [
        RATE_HEADER,
        "2020-02-01,3,0,Hold,0",
        "2020-03-01,2.5,-0.5,Cut,-50",
    ],
}


def _lines(files: dict[tuple[str, str], list[str]], rng: random.Random) -> list[tuple]:
    rows = [
        (file_name, owner, line_no, text)
        for (owner, file_name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]

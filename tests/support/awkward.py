"""Generate a small dataset of edge cases that commonly break jobs.

All data, including the malformed names, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyarrow import parquet

from tests.support.frames import create_arrow_table
from tillbook import schemas

SITES = [
    "Online Counter",
    "007",
    "7",
    "",
    "north",
    "North",
    "North ",
    'a/b=c%20:"é"\n',
    "__HIVE_DEFAULT_PARTITION__",
    "long " * 80,
]
ITEMS = [
    "Cash",
    "cash",
    "Cash ",
    "Wash",
    "Wsh",
    "Ws",
    "W",
    "",
    " ",
    "NULL",
    "Voucher",
    "Voucher\N{NO-BREAK SPACE}\tPlus",
    "voucher plux",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Car \N{AUTOMOBILE}",
    "Car \N{FULLWIDTH TILDE}",
    'Wax, 12" pad\\',
    "two\r\nlines\n\nGLT,",
    "Card Settlement - Visa and Mas tercard",
    "Card Settlement - Visa and Mas others",
    None,
]
CODES = [
    "1099",
    "1099",
    "2164",
    "2164",
    "4000",
    "4000.0",
    "4,1",
    " - ",
    "-",
    "",
    " ",
    None,
]
FLAGS = ["x", "x", "X", "x ", None, None]
AMOUNTS = [
    "0.005",
    "0.015",
    "0.025",
    "0.004",
    "0.02",
    "5",
    "5",
    "12.5",
    "2500",
    "9999999999.9999",
]
FIRST_DAY = date(2017, 10, 1)

TABLES = {
    "sales_lines": schemas.SALES_LINES,
    "item_map": schemas.ITEM_MAP,
    "site_map": schemas.SITE_MAP,
    "map_edits": schemas.MAP_EDITS,
    "stored_journal": schemas.JOURNAL,
    "drop_files": schemas.FILE_ARCHIVE,
    "month_books": schemas.FILE_ARCHIVE,
    "lookup_books": schemas.FILE_ARCHIVE,
    "edited_files": schemas.FILE_ARCHIVE,
    "upload_files": schemas.UPLOAD_ARCHIVE,
}


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write every table as Parquet. Tables with no rows supplied are written empty."""
    for name, schema in TABLES.items():
        parquet.write_table(
            create_arrow_table(schema, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_dataset(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    pick = rng.choice
    row_numbers = rng.sample(range(1, 500), 40)
    names = [
        "a",
        "_b",
        ".c",
        "d:e",
        "[f]*+%41",
        "~$g",
        "Sales Entry h",
        "sub/i",
        "k=v/j",
        "_k=v",
    ]
    return write_tables(
        data_dir,
        sales_lines=_generate_sales_lines(rng),
        item_map=[
            (row, pick(ITEMS), pick(CODES), pick(FLAGS)) for row in row_numbers[:26]
        ],
        site_map=[(row, pick([*SITES, None]), pick(CODES)) for row in row_numbers[26:]],
        map_edits=_generate_map_edits(rng),
        stored_journal=_generate_stored_journal(rng),
        drop_files=[
            (f"{name}-2017.xlsx", "2017-12-01", b"?" * pick([0, 3])) for name in names
        ],
    )


def _amount(rng: random.Random) -> Decimal:
    return Decimal(rng.choice(AMOUNTS)) * rng.choice([1, -1])


def _nightly_timestamp(day: date, offset_days: int) -> datetime:
    return datetime(day.year, day.month, day.day, 2, 30) + timedelta(offset_days)


def _generate_sales_lines(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    weekly_site_days = [
        (SITES[1], FIRST_DAY + timedelta(days)) for days in range(0, 77, 7)
    ]
    dates = [FIRST_DAY + timedelta(days) for days in range(27, 37)] + [
        date(1999, 12, 31)
    ]
    lines = []
    site_days = weekly_site_days + [(pick(SITES), pick(dates)) for _ in range(60)]
    for file_idx, (site, day) in enumerate(site_days):
        sales = [(pick(ITEMS), _amount(rng)) for _ in range(rng.randint(1, 4))]
        sales.append(("Cash", -sum(amount for _, amount in sales)))
        sales += pick(
            [[], [sales[0]], [("Wash", 5)], [("Wash", -5)], [("Free", 0), ("Ws", None)]]
        )
        keys = [(site, _nightly_timestamp(day, 0))] * len(sales)
        mismatched_keys = [
            (site, None),
            (None, None),
            (None, _nightly_timestamp(day, 0)),
        ]
        mismatched_keys += [
            (site, _nightly_timestamp(day, 1)),
            (f"{site}?", _nightly_timestamp(day, 0)),
        ]
        if file_idx % 4 == 0:
            keys[0] = mismatched_keys[file_idx % len(mismatched_keys)]
        for copy_idx in range(pick([1, 1, 1, 1, 1, 2, 3])):
            name, received_at = f"file {file_idx}{'é' * copy_idx}", _nightly_timestamp(
                day, pick([-1, 1, 1, 9, 20])
            )
            line_numbers = rng.sample(
                [-7, 0, 1, 2, 3, 16_383, 16_384, 2**40], len(sales)
            )
            lines += [
                (name, line_no, *key, *sale, received_at, pick(CODES))
                for line_no, key, sale in zip(line_numbers, keys, sales)
            ]
    return lines


def _generate_map_edits(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    edit_types = ["set", "set", "set", "delete", "comment", "SET"]
    times = [_nightly_timestamp(FIRST_DAY, days) for days in (8, 29, 30, 31, 45)]
    edits = [
        (
            edit_id,
            pick(times),
            pick(edit_types),
            pick([*ITEMS, "New"]),
            pick(CODES),
            pick(FLAGS),
        )
        for edit_id in rng.sample(range(1000), 45)
    ]
    return edits + edits[:5]


def _generate_stored_journal(rng: random.Random) -> list[tuple]:
    pick = rng.choice
    dates = [
        date(2017, 8, 30),
        date(2017, 8, 31),
        date(2017, 10, 29),
        date(2017, 11, 1),
    ]
    line_keys = [
        (0, "old", 1),
        (0, "old", 20_000),
        (0, "Old", 1),
        (0, None, None),
        (0, "old", None),
    ]
    line_keys += [(leg, None, None) for leg in (1, 2, 3, 4, 5, 7)] + [(3, "by hand", 1)]

    def pick_period(day: date) -> str:
        """Return the day's period, simulating a manual move to another period for a few rows."""
        return "2017-09" if rng.random() < 0.1 else f"{day:%Y-%m}"

    return [
        (site, pick_period(day), day, *line_key, pick(["1", "01", 'a"b', None]))
        + (pick(["1099", "2164", "4000", None]), pick(ITEMS), pick(FLAGS))
        + (pick([_amount(rng), _amount(rng), _amount(rng), 0]),)
        for site in SITES
        for day in rng.sample(dates, 3)
        for line_key in rng.sample(line_keys, rng.randint(1, 9))
    ]

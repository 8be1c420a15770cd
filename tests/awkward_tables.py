"""Generate small source tables covering the edge cases that the jobs must handle.

All data is synthetic, including the names, phone numbers, identity numbers and malformed text.
Values are drawn from short lists, so ties, duplicates, boundary values, dangling references and cycles are common.
Any non-key value may be null, including array elements and struct fields.
"""

import random
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.sources.schemas import SCHEMAS

NAMES = [
    "Ana",
    "ana",
    " Ana",
    "Ana ",
    "Ána",
    "Ána",
    "O'Neil",
    "a\\b",
    "",
    "Ａ",
    "\U0001f600" * 40,
    "x" * 41,
]
AMOUNTS = [
    0.0,
    -0.0,
    0.125,
    -0.125,
    1.0,
    2.375,
    7.0,
    19.99,
    20.0,
    50.0,
    1e17,
    float("nan"),
    float("inf"),
]
SALARIES = [
    "-100.10",
    "0",
    "0.10",
    "30000",
    "30000.03",
    "69999.99",
    "70000",
    "70000.01",
    "99999999.99",
]
GRADES = [
    "-1.0",
    "-0.1",
    "0.0",
    "4.9",
    "5.0",
    "6.0",
    "7.3",
    "8.0",
    "9.1",
    "10.0",
    "10.0",
    "10.1",
    "99.9",
]
SECTION_IDS = [
    "1",
    "1",
    "1",
    "3",
    "03",
    " 3 ",
    "10",
    "2",
    "12345",
    "WEB",
    "3\n",
    "٣",
    "",
]
COURSE_TYPES = [
    "Compulsory",
    "Compulsory",
    "Elective",
    "Elective",
    "Free",
    "Free",
    "compulsory",
    "Free ",
]
PHONES = ["456-0100", "456", "456-0101", " 456-0102", "555-0103", ""]
IDENTITY_NUMBERS = [
    "10.000.000",
    "10.000.001",
    "007",
    " 42 ",
    "999999999",
    "1234567890",
    "12\n",
    "+5",
    "",
    "١",
]
DATES = [
    *("2019-03-27", " 27/03/2019 ", "29/02/2020", "1900-01-01", "31/12/2099"),
    *(
        "29/02/1900",
        "2019-3-27",
        "1899-12-31",
        "2100-01-01",
        "2019-03-27\n",
        "2019",
        "03/27/2019",
        "",
    ),
]
CREDITS = [
    *("60", " 120 ", "120.0", "075.25", "-0.04", "-999.94", "999.949", "0" * 45 + "61"),
    *(
        "120." + "0" * 45 + "1",
        "59." + "9" * 45,
        "999.95",
        "9" * 45,
        "1e2",
        "70,5",
        "70.",
        ".5",
        "+70",
        "n/a",
        "",
    ),
]
TIMES = [
    datetime(2020, 5, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 6, 1),
]


class NullableRandom(random.Random):
    """A random generator with helpers that inject nulls and duplicates."""

    def one(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def decimal(self, values):
        value = self.one(values)
        return None if value is None else Decimal(value)

    def maybe(self, factory: Callable):
        return None if self.random() < 0.1 else factory()

    def some(self, factory: Callable, max_size: int = 5):
        return self.maybe(
            lambda: [self.maybe(factory) for _ in range(self.randint(0, max_size))]
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = NullableRandom(seed)
    return {
        **_generate_trade_rows(rng),
        **_generate_university_rows(rng),
        **_generate_power_grid_rows(rng),
        **_generate_price_list_rows(rng),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per source table. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_parquet_file(
            data_dir / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return str(data_dir)


def write_parquet_file(path: Path, table: str, rows: list[tuple | dict]) -> None:
    """Write rows to a Parquet file with a source table's schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _generate_trade_rows(rng: NullableRandom) -> dict:
    draw = rng.one
    nation_keys = [0, 1, 2, 3, 3, 3, 4, 99]
    products = [
        "blue ring",
        "blue ring",
        "Blue ring",
        "red bolt",
        "red ring",
        "redwood nut",
        "blue",
    ]
    brands = ["Brand#1", "Brand#3", "Brand#03", "Brand#10", "Brand#x"]
    return {
        "region": [(key, f"REGION_{key}") for key in range(3)],
        "nation": [(key, f"NATION_{key}", key % 2) for key in range(6)],
        "customer": [
            (
                key,
                draw(NAMES),
                draw(nation_keys),
                draw(AMOUNTS),
                draw(["BUILDING", "building", "MACHINERY"]),
            )
            for key in range(40)
        ],
        "supplier": [
            (key, draw(NAMES), draw(nation_keys), draw(AMOUNTS)) for key in range(20)
        ],
        "part": [
            (
                key,
                draw(products),
                draw(brands),
                draw(["STANDARD", "PROMO"]),
                draw(range(30)),
                draw(AMOUNTS),
            )
            for key in range(30)
        ],
        "orders": [
            (
                key,
                draw(range(42)),
                draw("FOP"),
                draw(AMOUNTS),
                draw(TIMES),
                draw(["1-URGENT", "5-LOW"]),
            )
            for key in range(120)
        ],
        "lineitem": rng.with_copies(
            [
                (rng.randrange(124), draw(range(32)), draw(range(21)), draw(range(4)))
                + tuple(draw(AMOUNTS) for _ in range(4))
                + (draw("ANR"), draw("FO"), draw(TIMES))
                for _ in range(300)
            ]
        ),
    }


def _generate_university_rows(rng: NullableRandom) -> dict:
    draw = rng.one
    departments = ["General Studies", "", *(f"Dept {number}" for number in range(10))]
    department_refs = [*departments, *departments[:3] * 6, "general studies"]
    course_ids = [f"C-{number}" for number in range(40)]
    course_refs = [*course_ids[:25], "c-1"]
    staff_refs = range(1, 63)
    cities = ["Vela", "vela", "Vela ", "Orin", ""]
    sections = [
        (
            draw(course_refs),
            draw(SECTION_IDS),
            draw(["Fall", "Spring", "fall"]),
            draw([2019, 2020, 2023, 2024]),
        )
        for _ in range(160)
    ]

    def make_row_image():
        return draw(NAMES), draw(department_refs), rng.decimal(SALARIES)

    def draw_manager_id(key: int):
        return rng.choice(
            [
                key - 1,
                key - 1,
                key - 1,
                key // 2,
                key,
                None,
                None,
                rng.choice(staff_refs),
            ]
        )

    return {
        "department": [
            (
                name,
                draw(NAMES),
                rng.choice([None, draw(staff_refs)]),
                rng.decimal(SALARIES),
                rng.decimal(SALARIES),
            )
            for name in departments
        ],
        "instructor": [
            (
                key,
                *make_row_image(),
                draw_manager_id(key),
                draw(["PROF", "VISIT", "LECT", "LECT", "TUTOR", "prof"]),
                draw(NAMES),
            )
            + (
                draw([date(1999, 12, 31), date(2000, 1, 1), date(2010, 7, 4)]),
                draw(cities),
            )
            for key in range(1, 61)
        ],
        "instructor_changes": rng.with_copies(
            [
                (
                    key * 3,
                    rng.choice(TIMES),
                    rng.choice(["insert", "update", "update", "delete", "Delete"]),
                )
                + (
                    rng.randrange(20, 70),
                    rng.maybe(make_row_image),
                    rng.maybe(make_row_image),
                )
                for key in range(-10, 110)
            ]
        ),
        "project": [
            (
                key,
                draw(["Active", "Active", "active", "Active ", "Planned", "Paused"]),
                draw(range(-1, 6)),
            )
            for key in range(20)
        ],
        "participates": rng.with_copies(
            [
                (
                    key * 2,
                    rng.choice(TIMES),
                    rng.choice(["insert", "update"]),
                    draw(range(21)),
                    draw(range(45, 63)),
                )
                + (rng.decimal(SALARIES),)
                for key in range(300)
            ]
        ),
        "student": [
            (
                key,
                draw(NAMES),
                draw(department_refs),
                draw([*range(1, 50), 99]),
                draw(IDENTITY_NUMBERS),
                draw(PHONES),
            )
            + (draw(["1 Elm", "1 elm", "1 Elm\n", "", f"{key} Oak"]), draw(cities))
            + (draw(["XA", "XB", "xb", "X", "XYZ", "ZZ"]), draw(DATES), draw(CREDITS))
            for key in range(1, 201)
        ],
        "course": [
            (
                key,
                draw(["Closing Seminar", *NAMES]),
                draw(department_refs),
                draw(COURSE_TYPES),
                draw([-6, 3, 2**31 - 1]),
            )
            + (rng.some(lambda: rng.choice([*course_refs, *course_ids]), 2),)
            for key in course_ids
        ],
        "teaches": rng.with_copies(
            [(draw(range(35, 63)), *rng.choice(sections[:130])) for _ in range(300)]
        ),
        "takes": rng.with_copies(
            [
                (
                    draw(range(205)),
                    *rng.choice(sections),
                    rng.decimal(GRADES),
                    draw(TIMES),
                )
                for _ in range(700)
            ]
            + [
                (
                    draw(range(9)),
                    *rng.choice(sections[:9]),
                    rng.decimal(GRADES),
                    draw(TIMES),
                )
                for _ in range(230)
            ]
        ),
    }


def _generate_power_grid_rows(rng: NullableRandom) -> dict:
    draw = rng.one
    stations = [
        f"{prefix}{number}"
        for prefix in ("M", "m", " M", "P", "M" * 14)
        for number in range(12)
    ]
    producers = [
        f"{prefix}{number}" for prefix in ("C", "c", "Ç") for number in range(15)
    ]
    consumption = ["-5", "0", "10", "20000", "20000.01"]

    def make_delivery():
        waste = draw([None, None, None, 10, 10, 10, 25000, 25000, 25001, 30000, 30001])
        return (
            draw(producers),
            draw([-1, 0, 0, 5, 2**31 - 1]),
            draw([date(2024, 1, 1)]),
            draw(range(4)),
            waste,
        )

    def make_line():
        return draw(range(3)), rng.decimal(consumption)

    def make_holding():
        return (
            draw(["Cora", "cora", " Cora", "Cima", "Dune"]),
            draw([50, 51, 90]),
            draw([-1, 25000, 2**31 - 1]),
        )

    def make_zone():
        location = (
            draw(["S1", "S2", "s1"]),
            draw([f"Z{number}" for number in range(9)]),
            draw(NAMES),
        )
        return *location, *(rng.decimal(consumption) for _ in range(4))

    chain_edges = [(key, key + 1) for key in range(60, 80)]
    random_edges = [(rng.randrange(-2, 60), rng.randrange(-2, 61)) for _ in range(80)]
    return {
        "estacion": [
            (
                name,
                draw([-1, 0, 300, 301, 800, 801, 999, 1000, 2**31 - 1]),
                rng.some(make_delivery),
            )
            for name in stations
        ],
        "red_distribucion": [
            (
                key,
                draw([*stations[::2], "unknown"]),
                rng.decimal(["-1", "124999.99", "125000", "200000"]),
            )
            + (rng.some(make_line), rng.some(make_holding), rng.some(make_zone))
            for key in range(100)
        ],
        "envia_energia": rng.with_copies(
            [
                (*edge, draw([-3, 0, 16000, 16001, 20000]))
                for edge in [*chain_edges, *random_edges, (85, 85)]
            ]
        ),
    }


def _generate_price_list_rows(rng: NullableRandom) -> dict:
    cities = ["Puerto Velisa", "Puerto Velisa", "puerto velisa", "Orin"]
    products = ["Zapatos", "Zapatos ", "Gorra"]
    return {
        "price_list": [
            (key, *map(rng.one, (range(9), cities, products, [-1, 0, 60, 75])))
            for key in range(80)
        ]
    }

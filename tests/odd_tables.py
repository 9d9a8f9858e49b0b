"""Small synthetic test tables with many edge cases and deliberately malformed rows.

Low airport and date cardinality makes ties, duplicates and connections frequent. The data is
skewed: one route accounts for a third of all flights.
"""

import datetime
import math
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airtally.queries.dataset import TABLES
from tests.support import build_csv_text, build_zip_archive

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_AIRPORTS = ["HUB", *(f"A{index:02d}" for index in range(12))]
_CARRIERS = [f"C{index:02d}" for index in range(12)]
_EDGE_CASE_CODES = [None, "", "hub", "c01~(1)", "A01~", "X-9", "A_B", "K=1"]
_EDGE_CASE_CODES += ["qéz", "\U0001f6eb", "\uff21", "T\t"]
_EDGE_CASE_DATES = [
    (2008, 2, 30),
    (2007, 2, 29),
    (2008, 13, 1),
    (2008, 0, 0),
    (0, 1, 1),
    (1, 1, 1),
    (1582, 10, 10),
    (9999, 12, 31),
    (10000, 1, 1),
    (None, 1, 1),
    (2008, None, 1),
    (2008, 1, 2**31 - 1),
    (2008, 12, 31),
    (2009, 1, 2),
]
_EDGE_CASE_TIMES = [None, -1, 975, 2401, 9999, 2**31 - 1, -(2**31)]
_EDGE_CASE_DELAYS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    1440.0,
    2.5,
    -2.5,
    3.5,
    -0.5,
    0.125,
]
_EDGE_CASE_NUMBERS = [
    "NA",
    "12,00",
    "07:05",
    "1.5d",
    "0x1p3",
    "\t7",
    "7\t",
    "\uff11\uff12",
    ".",
    "-",
]
_EDGE_CASE_NUMBERS += ["+3", "1.5E1", ".5", "5.", "007"]
_EDGE_CASE_NUMBERS += ["1e999", "2147483648", "2147483647.5", "-2147483648.5"]
_START_TIME = datetime.datetime(2009, 3, 2, 9, tzinfo=datetime.UTC)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    flights = [_random_flight(rng) for _ in range(2500)]
    flights += [
        (2008, 2, 28, 4, "C 1", "HUB", " A01 ", 900, -99.0, -99.0),
        *flights[:60],
    ]
    lines = [_random_flight_line(rng) for _ in range(1500)]
    file_names = [
        "a_2008_1.csv.txt",
        "b 2008.txt",
        "2008.TXT",
        "c_2007.txt",
        "d_2008.txt___00001",
    ]
    message_lines = [rng.choice([*lines[:900], None]) for _ in range(1200)] + [
        lines[0]
    ] * 400
    message_lines += [_random_flight_line(rng) for _ in range(200)]
    return {
        "flights": flights,
        "flight_lines": [
            (file_names[n % 5], n // 5 + 1, line) for n, line in enumerate(lines)
        ],
        "flight_messages": [
            (n % 3, n // 3, _random_timestamp(rng), None, line)
            for n, line in enumerate(message_lines)
        ],
        "flight_archives": [
            (
                f"in/{n}.zip",
                _random_timestamp(rng),
                build_zip_archive({f"m{n % 3}.csv": build_csv_text(*lines[n::20])}),
            )
            for n in range(6)
        ],
        "csv_files": [
            (f"in/{n}.csv", build_csv_text(*lines[n::50], width=37 + n))
            for n in range(4)
        ],
        "origin_requests": [(n, _random_input_code(rng)) for n in range(100)],
        "route_requests": [
            (n, _random_input_code(rng), _random_input_code(rng)) for n in range(300)
        ],
        "trip_requests": [
            (
                n,
                _random_input_code(rng),
                _random_input_code(rng),
                _random_input_code(rng),
                _random_request_date(rng),
            )
            for n in range(500)
        ],
        "load_runs": [_random_load_run(rng, n) for n in range(40)],
        "load_lines": [
            (rng.randrange(44), n + 1, _random_load_line(rng)) for n in range(600)
        ],
    }


def write(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every table as a Parquet file. Tables missing from `tables` are written empty."""
    for name, column_types in TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in column_types.items()
            }
        )
        records = [
            dict(zip(column_types, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_inject_edge_case(rng: random.Random, value, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else value


def _random_date(rng: random.Random) -> datetime.date:
    start_date = rng.choice([datetime.date(2007, 12, 28), datetime.date(2008, 2, 25)])
    return start_date + datetime.timedelta(days=rng.randrange(9))


def _random_flight(rng: random.Random) -> tuple:
    route = ("HUB", "A00") if rng.random() < 1 / 3 else rng.choices(_AIRPORTS, k=2)
    dep_time = rng.choice(
        [0, 20, 30, 700, 730, 731, 1159, 1200, 1201, 1800, 2345, 2400]
    )
    return (
        *_maybe_inject_edge_case(
            rng, _random_date(rng).timetuple()[:3], _EDGE_CASE_DATES
        ),
        _maybe_inject_edge_case(rng, rng.randint(1, 7), [None, 0, 9, -1, 10, 11]),
        *(
            _maybe_inject_edge_case(rng, code, _EDGE_CASE_CODES)
            for code in (rng.choice(_CARRIERS), *route)
        ),
        _maybe_inject_edge_case(rng, dep_time, _EDGE_CASE_TIMES),
        *(
            _maybe_inject_edge_case(rng, rng.randint(-4, 12) * 2.5, _EDGE_CASE_DELAYS)
            for _ in range(2)
        ),
    )


def _random_flight_line(rng: random.Random) -> str:
    fields = ["" if value is None else str(value) for value in _random_flight(rng)]
    position = rng.choice([0, 1, 2, 3, 7, 8, 8, 9, 9])
    fields[position] = _maybe_inject_edge_case(
        rng, fields[position], _EDGE_CASE_NUMBERS
    )
    line = " ".join(fields) + " "
    truncated_line = " ".join(fields[: rng.randrange(4, 11)])
    malformed_lines = [
        "",
        truncated_line,
        truncated_line,
        f"{line}more 2 ",
        f" {line}",
        "\t".join(fields),
    ]
    return _maybe_inject_edge_case(rng, line, malformed_lines)


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    """Pick from timestamps covering window boundaries and gaps of exactly or just over a minute."""
    seconds = rng.choice([0, 4.999999, 5, 65, 125.000001, 170, 400, 459, 519, 580])
    return _START_TIME + datetime.timedelta(seconds=seconds)


def _random_input_code(rng: random.Random) -> str | None:
    code = _maybe_inject_edge_case(
        rng,
        rng.choice([*_AIRPORTS, "HUB", "HUB", "A00"]),
        [*_EDGE_CASE_CODES, "NONE", " "],
    )
    return code and rng.choice(
        [code, code.lower(), f"\t{code}\r\n", f" {code}\u3000\u0085"]
    )


def _random_request_date(rng: random.Random) -> datetime.date | None:
    edge_cases = [
        None,
        datetime.date(1, 1, 1),
        datetime.date(9999, 12, 31),
        datetime.date(2008, 12, 31),
    ]
    return _maybe_inject_edge_case(rng, _random_date(rng), edge_cases)


def _random_load_run(rng: random.Random, load_id: int) -> tuple:
    ranking_tables = [
        "top_carriers_by_origin",
        "top_destinations_by_origin",
        "top_carriers_by_route",
    ]
    target = rng.choice([*ranking_tables, "arrival_delay_by_route"])
    edge_cases = ["trips", None, target.upper()]
    return (
        load_id,
        _maybe_inject_edge_case(rng, target, edge_cases),
        rng.random() < 0.15,
        _random_timestamp(rng),
    )


def _random_load_line(rng: random.Random) -> str:
    key = rng.choice(["HUB", "hub", "HUB_A00", "A_B_C", "A_", "_B", *_AIRPORTS])
    items = ["A=1.5", "n0~(1)=-2e1", "~=3", "=4", "B", "C=1=2", "D=NaN", "E=", "F G=0"]
    ranking = rng.choice([" ", "  ", "\x0b"]).join(
        rng.choices(items, k=rng.randrange(5))
    )
    value = rng.choice([ranking, ranking, "-3.25", rng.choice(_EDGE_CASE_NUMBERS)])
    return rng.choice(
        [f"{key}\t{value}", f"  {key}   {value} \r", f"{key}\n{value}\n", ""]
    )

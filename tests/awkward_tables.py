"""Small test tables of edge-case values. All records, corrupt lines and malformed messages are synthetic."""

import json
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from roadlake.schema import FIELDS, SOURCE_NAMES
from roadlake.sources.tables import TABLE_TYPES, table_path
from tests.helpers import START, arrow_table

ADDRESSES = [
    *(
        None,
        "",
        " ",
        "None",
        "nan",
        "-",
        "12",
        "5.0",
        "12, RUE Orvamont",
        "rue  orvamont",
        "12 14 rue 8 Mai",
    ),
    *(
        'allée "Bis"; ter',
        "ALLÉE rue rue",
        "a\\b\t,c",
        "cœur d’îlot 😀",
        "٣ avenue",
        '{"x":1}',
        '"',
        "x " * 900,
    ),
]
TIME_STRINGS = [
    None,
    "",
    "09:30",
    "930",
    "5",
    "9h30",
    "12:30:45",
    "2400",
    "1260",
    "2359",
    "midi",
    "930.0",
    "٩",
]
DEPARTMENTS = [
    "75",
    "75",
    "75",
    "93",
    "01",
    "1",
    "2A",
    "2a",
    None,
    "",
    "a/b=c%",
    "05.0",
]
CODES = ["1", "1", "2", "3", "5", "-1", None, "", " 1", "1.0", "é"]
YEARS = [2015, 2015, 2016, 2017, 2019, None, 5]
# Paris, the intersection of the equator and the prime meridian, and both sides of the antimeridian.
BASE_COORDINATES = [
    (48.85, 2.31),
    (48.85, 2.31),
    (0.0, 0.0),
    (-16.5, 179.9994),
    (-16.5, -179.9994),
    (89.9993, 10.0),
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (None, 2.0),
    (math.nan, 2.0),
    (45.0, math.inf),
    (0.0, 0.0),
    (-0.0, 11.25),
]
EDGE_CASE_COORDINATES += [
    (90.0, 180.0),
    (-90.0, -180.0),
    (45.0, 0.0),
    (442.9, 3.0),
    (2.5e-7, 1.25e7),
]
NUMERIC_STRINGS = [
    None,
    "",
    "nan",
    "None",
    "-",
    "1d",
    "1e3",
    "4.5.6",
    "5.",
    ".5",
    " 7,25 ",
    "+3",
    "-0.9",
]


def _random_accident(rng: random.Random) -> dict:
    lat, lon = rng.choice(BASE_COORDINATES)
    jitter = rng.choice([0, 0.0006, 0.0006, 0.003, 0.05])
    point = (
        round(lat + rng.uniform(-jitter, jitter), 6),
        round(lon + rng.uniform(-jitter, jitter), 6),
    )
    lat, lon = rng.choice(EDGE_CASE_COORDINATES) if rng.random() < 0.2 else point
    return {
        "num_acc": str(rng.randrange(10 ** rng.choice([2, 3]))),
        "an": rng.choice(YEARS),
        "mois": rng.choice([1, 1, 2, 12, 13, None]),
        "jour": rng.choice([*range(32), None]),
        "hrmn": rng.choice(TIME_STRINGS),
        **{name: rng.choice(CODES) for name in ("lum", "agg", "inter", "atm")},
        "col": "3",
        "com": rng.choice([None, "5", "5.0", "75056", "2A004", "", "-1"]),
        "adr": rng.choice(ADDRESSES),
        "gps": rng.choice(["M", "M", "m", "G", None, None]),
        "lat": lat,
        "lon": lon,
        "dep": rng.choice(DEPARTMENTS),
    }


def _random_raw_row(rng: random.Random) -> dict:
    row = {name: str(value) for name, value in _random_accident(rng).items()}
    row[rng.choice(FIELDS)] = rng.choice([None, "nan", ""])
    row[rng.choice(["mois", "jour", "lat", "lon"])] = rng.choice(
        [*NUMERIC_STRINGS, "2147483648"]
    )
    if row["dep"] == "2A":
        row |= {"lat": None, "gps": "None"}
    return row | {
        "folder_year": rng.choice([2015, 2016]),
        "file_name": f"batch-{rng.randrange(3)}.parquet",
    }


def _lines(rng: random.Random) -> list[tuple]:
    standard_columns = list(SOURCE_NAMES.values())
    layouts = {
        "caracteristique-1.csv": (",", standard_columns),
        "caracteristique-é %=.csv": (";", standard_columns[::-1]),
        "caracteristique-long.csv": (
            ";",
            [*standard_columns, "Num_Acc", "LAT", "a.b", 'q"`', ""],
        ),
        "caracteristique-.csv": (",", ["adr", "an"]),
        "caracteristique-one.csv": (",", ["Num_Acc"]),
        "caracteristique-1.csv.bak": (",", standard_columns),
        "_notice.txt": (",", ["text"]),
    }
    rows = [("caracteristique-header.csv", 1, ";".join(standard_columns))]
    for file_name, (delimiter, columns) in layouts.items():
        header = delimiter.join(
            '"' + name.replace('"', '""') + '"' if rng.random() < 0.3 else name
            for name in columns
        )
        lines = [header]
        for _ in range(60):
            record = {
                SOURCE_NAMES[name]: value
                for name, value in _random_accident(rng).items()
                if value is not None
            }
            values = [
                str(record.get(name, rng.choice(["", " ", "#x"]))) for name in columns
            ]
            line = delimiter.join(
                '"' + v.replace('"', '""') + '"' if rng.random() < 0.4 else v
                for v in values
            )
            malformed = [
                line[: len(line) // 2],
                "",
                "  ",
                header,
                line + delimiter,
                '""' + line,
                delimiter * (len(columns) - 1),
            ]
            lines.append(rng.choice(malformed) if rng.random() < 0.25 else line)
        start = rng.choice([1, 1, 40])
        rows += [(file_name, start + 2 * i, line) for i, line in enumerate(lines)]
    return rows


def _random_messages(rng: random.Random) -> list[tuple]:
    unreadable = [
        None,
        "",
        " \t\n",
        "null",
        "42",
        '"text"',
        "[]",
        '[{"an":1}]',
        "{'an':1}",
        '{"an":1} x',
        "{}{}",
    ]
    payloads = []
    for _ in range(500):
        record = {
            SOURCE_NAMES[name]: value for name, value in _random_accident(rng).items()
        }
        record = {
            key: value
            for key, value in record.items()
            if value == value and value != math.inf
        }
        record[rng.choice([*record, "extra"])] = rng.choice(
            [None, 930.0, 7, True, [1, "a"], {"k": 1}, "48,5"]
        )
        payload = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        edge_cases = [*unreadable, "{}", payload[:30], f" {payload}\n", *payloads[-9:]]
        payloads.append(rng.choice(edge_cases) if rng.random() < 0.3 else payload)
    # Generate bursts around noon and midnight, including gaps of exactly five seconds.
    time_offsets = [
        timedelta(hours=12 * rng.randrange(1, 4), seconds=2.5 * rng.randrange(-60, 60))
        for _ in payloads
    ]
    return [
        (rng.choice([0, 0, 7]), 3 * i, START + time_offsets[i], payload)
        for i, payload in enumerate(payloads)
    ]


def _random_search(rng: random.Random, search_id: int) -> dict:
    def choice_or_none(*values):
        return rng.choice(values) if rng.random() < 0.3 else None

    box = {
        "south": choice_or_none(0.0, 48.85, -1e9),
        "north": choice_or_none(48.851, -16.5, math.inf),
    }
    return {
        "search_id": search_id,
        "deps": choice_or_none([], [None], ["75", "75", None], ["2a", ""], ["01"]),
        "an_from": choice_or_none(2016, 0),
        "an_to": choice_or_none(2015, 2017),
        "hour_from": choice_or_none(9, -5, 30),
        "hour_to": choice_or_none(0, 12, 99),
        "words": choice_or_none(
            "", " - ", "RUE rue", "allée rue x", "allee", "12 cœur", "hour 9"
        ),
        "box": choice_or_none(
            box
            | {"west": choice_or_none(0.0, 170.0), "east": choice_or_none(2.31, -170.0)}
        ),
    }


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate edge-case rows for each table, keyed by table name."""
    rng = random.Random(seed)
    accidents = [
        _random_accident(rng) | {"grav": rng.choice([1, 2, 3, 4, -1, None])}
        for _ in range(1200)
    ]
    # Add rows on and just outside each boundary of the compound search.
    boundary_row = {
        "dep": "93",
        "gps": "M",
        "an": 2018,
        "hrmn": "1959",
        "lat": 48.8,
        "lon": 2.45,
        "adr": "1,ALLÉE x",
    }
    overrides = [
        {},
        {"an": 2019},
        {"hrmn": "2000"},
        {"lat": 48.79999},
        {"lon": math.nan},
        {"adr": "ruelle"},
    ]
    accidents += [
        boundary_row | override | {"num_acc": f"corner {i}"}
        for i, override in enumerate(overrides)
    ]
    raw_rows = [_random_raw_row(rng) for _ in range(400)]
    return {
        "accidents": list({row["num_acc"]: row for row in accidents}.values()),
        "raw_zone": raw_rows + raw_rows[:30],
        "yearly_lines": sorted(_lines(rng), key=lambda _: rng.random()),
        "topic_messages": _random_messages(rng),
        "saved_searches": [_random_search(rng, search_id) for search_id in range(120)],
    }


def write_tables(folder, rows_by_table: dict[str, list]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, types in TABLE_TYPES.items():
        pq.write_table(
            arrow_table(types, rows_by_table.get(name, [])), table_path(folder, name)
        )
    return str(folder)

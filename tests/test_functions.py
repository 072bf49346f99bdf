"""Test column expressions against hand-computed cases and Python's standard library parsers.

The malformed inputs are synthetic.
"""

import csv
import json
import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from roadlake.functions import clock, csv_text, geo, json_text, numbers, text
from tests.helpers import make_df, collect_rows


def evaluate(spark, function, values, data_type="string"):
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, {"x": data_type}, [(v,) for v in values]).select(
                function(col("x"))
            )
        )
    ]


CASES = {
    clock.normalize_year: {
        "2019": 2019,
        "2019.0": 2019,
        "2019,9": 2019,
        "5": 5,
        None: 0,
        "abc": 0,
        "9" * 11: 0,
    },
    clock.normalize_clock: {
        "9:30": "0930",
        "930.0": "0930",
        "5": "0005",
        None: "0000",
        "12:30:45": "123045",
    },
    clock.derive_hour: {
        "9:30": 9,
        "2359": 23,
        "123045": 12,
        "2400": None,
        "1260": None,
        "midi": 0,
        None: None,
    },
    clock.prefix_hour: {
        "09:30": 9,
        "930": 93,
        "9:30": None,
        "5": 5,
        "": None,
        " 5": None,
        "5\n": None,
    },
    text.pad_code: {
        "5": "0005",
        "5.0": "0005",
        "75056": "75056",
        "2A004": "2A004",
        None: "0000",
    },
    text.restore_code: {
        "05.0": "05",
        "-1.0": "-1",
        "2A.0": "2A.0",
        ".0": ".0",
        " ": " ",
        "nan": None,
        "NaN": "NaN",
    },
    text.words: {
        "L'Église, 12": ["l", "église", "12"],
        " - ": [],
        "a_b²": ["a", "b"],
        "İz": ["i̇z"],
        None: None,
    },
    text.street_name: {
        "12, RUE Orvamont": "rue orvamont",
        "1 2 8b 9": "8b 9",
        "12-14": None,
        "": None,
    },
    numbers.parse_number: {
        "48,75": 48.75,
        " -1.5 ": -1.5,
        "1d": None,
        "1e3": None,
        "5.": None,
        "1\n": None,
    },
    numbers.parse_integer: {
        "-0.9": 0,
        " +7,5": 7,
        "2147483647.99999999999": 2147483647,
        "2147483648": None,
    },
    numbers.integer_code: {"-1": -1, "007": 7, "1.0": None, "1234567890": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == list(CASES[function].values())


def test_local_time_ignores_daylight_saving(spark):
    schema = {"an": "int", "mois": "int", "jour": "int", "hrmn": "string"}
    rows = [
        (2020, 3, 29, "2:30"),
        (2020, 2, 29, "5"),
        (2019, 2, 29, "5"),
        (5, 1, 1, "5"),
        (2020, 1, 1, "2460"),
    ]
    paris_session = spark.newSession()
    paris_session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    timestamps = collect_rows(
        make_df(paris_session, schema, rows).select(
            clock.derive_timestamp(*map(col, schema))
        )
    )
    assert timestamps == [
        (datetime(2020, 3, 29, 2, 30),),
        (datetime(2020, 2, 29, 0, 5),),
        *[(None,)] * 3,
    ]


def test_plain_notation_round_trips_exactly(spark):
    rng = random.Random(1)
    values = [0.0, 5e-324, 1e7, 1.7976931348623157e308]
    values += [rng.uniform(-10, 10) * 10.0 ** rng.randint(-25, 25) for _ in range(500)]
    assert (
        evaluate(
            spark,
            lambda x: numbers.parse_number(numbers.to_plain_notation(x)),
            values,
            "double",
        )
        == values
    )


def geohash_by_bisection(lat, lon, length):
    bounds, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for bit_index in range(5 * length):
        interval = bounds[bit_index % 2]
        value = (lon, lat)[bit_index % 2]
        midpoint = sum(interval) / 2
        code = 2 * code + (value >= midpoint)
        interval[value < midpoint] = midpoint
    return "".join(
        geo.GEOHASH_ALPHABET[code >> 5 * i & 31] for i in reversed(range(length))
    )


@pytest.mark.parametrize("length", [1, 4, 7, 12])
def test_geohash_matches_bisection_including_near_cell_boundaries(spark, length):
    rng = random.Random(length)
    boundaries = [
        (
            180 * rng.randrange(1, 512) / 512 - 90,
            360 * rng.randrange(1, 512) / 512 - 180,
        )
        for _ in range(99)
    ]
    boundaries.append((0.0, 0.0))
    points = [(90.0, 180.0), (-90.0, -180.0), (57.64911, 10.40744), *boundaries]
    points += [
        (math.nextafter(lat, -99), math.nextafter(lon, -999)) for lat, lon in boundaries
    ]
    geohashes_df = make_df(spark, {"lat": "double", "lon": "double"}, points).select(
        geo.geohash(col("lat"), col("lon"), length)
    )
    assert collect_rows(geohashes_df) == [
        (geohash_by_bisection(*point, length),) for point in points
    ]
    assert geohash_by_bisection(57.64911, 10.40744, 5) == "u4pru"


@pytest.mark.parametrize("mark", ";,")
def test_csv_splitting_matches_strict_parser(spark, mark):
    def parse_strict(line):
        try:
            return next(csv.reader([line], delimiter=mark, strict=True))
        except csv.Error:
            return None

    rng = random.Random(2)
    lines = [
        "".join(rng.choices('a;,"" \\é', k=rng.randint(1, 9))) for _ in range(3000)
    ]
    lines.append('"' + 'x""' * 30_000 + '"' + mark * 30_000)
    actual = evaluate(
        spark,
        lambda x: transform(csv_text.split_fields(x, lit(mark)), csv_text.unquote),
        lines,
    )
    assert actual == [parse_strict(line) for line in lines]


def read_json_field(spark, payloads):
    values = evaluate(spark, lambda x: json_text.json_fields(x, ["an"]), payloads)
    return ["unreadable" if value is None else value["an"] for value in values]


def test_json_values_preserve_original_notation(spark):
    expected = {
        '{"an":201900000001.0}': "201900000001.0",
        '{"an" : 48.80 }': "48.80",
        '{"an":-1E+3}': "-1E+3",
        '{"an":-0}': "-0",
        '{"an":true}': "true",
        '{"an":1,"an":null}': None,
        '{"AN":1}': None,
        '{"\\u0061\\u006e":1.50}': "1.50",
        '{"an":"x\\":1.50}"}': 'x":1.50}',
        '{"an":":1.50"}': ":1.50",
        '{"an": {"an": 1, "b": [2, "c"]}}': '{"an":1,"b":[2,"c"]}',
        '{"an":[1.50, 1e2, "3.0", {"k1": -0.0}]}': '[1.50,1e2,"3.0",{"k1":-0.0}]',
        '{"an":[1.50]}': "[1.50]",
        '{"an":[01]}': "unreadable",
        '{"an":{1:2}}': "unreadable",
        '{"x":{"an":2},"an":1.50}': "1.50",
        '{"an":NaN}': "unreadable",
        '{"an":1}] {"an":2}': "unreadable",
        '{"an":1},{"an":2}': "unreadable",
    }
    assert read_json_field(spark, expected) == list(expected.values())


def test_malformed_json_detection_matches_strict_parser(spark):
    def is_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    payloads = []
    for _ in range(5000):
        characters = list(
            rng.choice(
                ['{"an":-1.50,"x":"a\\"b"}', ' {"x":[1,{"y":null}], "an": 20}\n', "{}"]
            )
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [*"{}[]\":,\\'0.-e/ \t\f", ""]
            )
        payloads.append("".join(characters))
    expected = [is_object(payload) for payload in payloads]
    assert 300 < sum(expected) < 4000
    assert evaluate(spark, json_text.is_json_object, payloads) == expected
    assert [
        value != "unreadable" for value in read_json_field(spark, payloads)
    ] == expected

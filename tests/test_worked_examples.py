"""Query tests on small inputs with ties and nulls, checked against hand-computed results."""

import math
from datetime import timedelta

import pytest

from roadlake.operators.audit import audit_topic_delivery
from roadlake.plans.listing import named_queries
from roadlake.schema import SOURCE_NAMES
from tests.awkward_tables import write_tables
from tests.helpers import START, assert_same_rows, make_messages_df

# Corners of the geohash cells 0000000, u000000 and zzzzzzz.
SOUTH = dict(lat=-90.0, lon=-180.0)
MIDDLE = dict(lat=45.0, lon=0.0)
NORTH = dict(lat=90.0, lon=180.0)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, accidents=(), **tables):
        accident_rows = [
            {"num_acc": str(i), **row} for i, row in enumerate(accidents, 1)
        ]
        return named_queries()[name](
            spark, write_tables(tmp_path, {"accidents": accident_rows, **tables})
        )

    return run_query


def make_line_rows(**files):
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [
        (f"caracteristique-{name}.csv", line_no, line)
        for name, line_no, line in numbered_lines
    ]


def test_detect_file_layouts(run):
    standard_header = ",".join(SOURCE_NAMES.values())
    variant_header = (
        ";".join(name for name in SOURCE_NAMES.values() if name not in ("gps", "int"))
        + ';"an";x'
    )
    lines = make_line_rows(
        a=[standard_header],
        b=[variant_header, "1" + ";" * 15, "", variant_header, "2;3", '"4' + ";" * 15],
    )
    expected = [(",", 16, "", 0, True, 0, 0), (";", 16, "int,gps", 2, False, 3, 2)]
    assert_same_rows(
        run("detect_file_layouts", yearly_lines=lines).drop("file_name"), expected
    )


def test_conform_columns_by_position(run):
    lines = make_line_rows(
        a=["an,Num_Acc" + ",x" * 15, "2019, 7" + "," * 14 + "75,dropped"],
        b=["an;Num_Acc", "2019;", "1"],
    )
    df = run("conform_columns_by_position", yearly_lines=lines).select(
        "by_position", "num_acc", "an", "dep"
    )
    assert_same_rows(df, [(True, "2019", " 7", "75"), (False, None, "2019", None)])


@pytest.mark.parametrize("offsets_per_block", [1, 2, 1000])
def test_audit_topic_delivery(spark, offsets_per_block):
    initial_df = make_messages_df(spark, [(10, "{}"), (3, None), (10, "{}"), (4, None)])
    messages_df = initial_df.union(
        make_messages_df(spark, [(9, "[]"), (11, "[]")], first_offset=8)
    )
    assert_same_rows(
        audit_topic_delivery(messages_df, offsets_per_block),
        [(0, 6, 0, 9, 4, 3, 7_000_000, 4, 2)],
    )


def test_audit_raw_files(run):
    rows = [
        ("1", "2019.0", "0", "0"),
        ("1.0", "2018", "-1,5", "2"),
        ("nan", None, "91", "2"),
        ("2", "2019", "x", "2"),
    ]
    raw_rows = [
        dict(zip(("num_acc", "an", "lat", "lon"), row), folder_year=2019, file_name="f")
        for row in rows
    ]
    expected = [(4, 2, 2, 1, 2, 1)]
    assert_same_rows(
        run("audit_raw_files", raw_zone=raw_rows).drop("folder_year", "file_name"),
        expected,
    )


def test_reconcile_topic_with_file(run):
    payloads = [
        '{"Num_Acc":1,"an":5}',
        '{"Num_Acc":1}',
        '{"Num_Acc":2,"adr":"Rue","an":6}',
        '{"Num_Acc":9}',
        "{}",
    ]
    messages = [
        dict(topic_partition=0, msg_offset=i, sent_at=START, payload=text)
        for i, text in enumerate(payloads)
    ]
    messages.append(
        messages[2]
        | dict(
            msg_offset=9,
            sent_at=START - timedelta(1),
            payload='{"Num_Acc":2,"adr":"rue"}',
        )
    )
    df = run(
        "reconcile_topic_with_file",
        [dict(lat=math.nan, grav=1), dict(adr="rue"), {}],
        topic_messages=messages,
    )
    expected = [
        ("1", "same", 2, None),
        ("2", "changed", 2, "an,adr"),
        ("3", "file_only", 0, None),
    ]
    assert_same_rows(df, [*expected, ("9", "topic_only", 1, None)])


def test_null_profile(run):
    raw_rows = [
        dict(an="0", lat=lat, hrmn="0000") for lat in (None, "", "None", "1d", "4,5")
    ]
    df = run("null_profile_by_year", raw_zone=raw_rows).where(
        "column_name IN ('lat', 'hrmn')"
    )
    assert_same_rows(df, [(0, "lat", 5, 1, 2, 1, 0.8), (0, "hrmn", 5, 0, 0, 0, 0.0)])


def test_feature_correlations(run):
    accidents = [
        dict(an=an, atm=atm, mois=1)
        for an, atm in [(1, "1"), (2, "3"), (3, "2"), (4, "2.0"), (None, "1")]
    ]
    df = run("feature_correlations", accidents).where(
        "feature_a = 'an' AND feature_b IN ('atm', 'lat', 'mois')"
    )
    assert_same_rows(
        df, [("an", "atm", 3, 0.5), ("an", "lat", 0, None), ("an", "mois", 4, None)]
    )


def test_category_associations(run):
    accidents = [
        dict(agg=agg, atm=atm, dep="75")
        for agg, atm in ["aa", "aa", "ab", "bb", (None, "c")]
    ]
    df = run("category_associations", accidents).where(
        "feature_a = 'agg' AND feature_b IN ('atm', 'dep')"
    )
    assert_same_rows(
        df,
        [
            ("agg", "atm", 4, 2, 2, 4 / 3, math.sqrt(1 / 3)),
            ("agg", "dep", 4, 2, 1, None, None),
        ],
    )


def test_top_terms(run):
    df = run("top_terms", [dict(dep=dep) for dep in [*"zzabcdefghiZ", None]])
    expected = [("dep", 1, "z", 2, 2 / 12, 1, 1)]
    expected += [
        ("dep", rank, term, 1, 1 / 12, 1, 1) for rank, term in enumerate("Zabcdefgh", 2)
    ]
    assert_same_rows(df, expected)


def test_department_year_histogram(run):
    df = run(
        "department_year_histogram", [dict(an=an) for an in (2005, 2006, 2006, 5, None)]
    )
    expected = [
        (2005, 1, 0.2, None),
        (2006, 2, 0.4, 1.0),
        (2007, 0, 0.0, -1.0),
        (None, 2, 0.4, None),
    ]
    assert_same_rows(
        df.drop("dep"), expected + [(an, 0, 0.0, None) for an in range(2008, 2021)]
    )


def test_weekday_hour_histogram(run):
    sunday = dict(an=2020, mois=3, jour=1, hrmn="930")
    df = run(
        "weekday_hour_histogram",
        [*[sunday | dict(grav=grav) for grav in (4, 1, -1)], sunday | dict(mois=13)],
    )
    assert df.count() == 169
    assert_same_rows(
        df.where("n_rows > 0"), [(7, 9, 3, 1, 0.5), (None, None, 1, 0, None)]
    )


def test_severity_by_conditions(run):
    df = run(
        "severity_by_conditions",
        [dict(lum="1", grav=4), dict(lum="1", grav=1), dict(grav=-1)],
    )
    expected = [
        ("all", None, 3, 2, 1, 0.5, 2.5),
        ("lum", "1", 2, 2, 1, 0.5, 2.5),
        ("lum", None, 1, 0, 0, None, None),
    ]
    assert df.count() == 12
    assert_same_rows(
        df.where("grouped_by IN ('all', 'lum')").drop("atm", "agg"), expected
    )


def test_hotspots_overall_and_by_department(run):
    accidents = [
        MIDDLE | dict(dep="b", grav=4),
        MIDDLE | dict(dep="a"),
        NORTH,
        SOUTH,
        dict(lat=0.0, lon=0.0),
    ]
    expected = [
        (1, "u000000", 2, 1, "a"),
        (2, "0000000", 1, 0, None),
        (3, "zzzzzzz", 1, 0, None),
    ]
    assert_same_rows(
        run("top_hotspots", accidents).drop("centre_lat", "centre_lon"), expected
    )
    expected = [(dep, 1, "u00000", 1, 1.0) for dep in "ab"] + [
        (None, 1, "000000", 1, 0.5),
        (None, 2, "zzzzzz", 1, 0.5),
    ]
    assert_same_rows(
        run("department_hotspots", accidents).drop("centre_lat", "centre_lon"), expected
    )


def test_persistent_hotspots(run):
    accidents = [MIDDLE | dict(an=an) for an in (5, 2010, 2011, 2011, None)] + [
        SOUTH | dict(an=an) for an in (5, 2010)
    ]
    assert_same_rows(
        run("persistent_hotspots", accidents), [("u00000", 3, 5, 2011, 2, 1, 4)]
    )


def test_imputed_coordinates_create_false_hotspot_on_dashboard(run):
    raw_rows = [
        dict(dep="1", lat="90", lon="180", hrmn="0930"),
        dict(dep="1", lat="-90", lon="-180"),
        *[dict(dep="1")] * 2,
    ]
    expected = [
        (1, "s00000", 2, 0, 1.0, True),
        (2, "000000", 1, 1, 0.0, False),
        (3, "zzzzzz", 1, 1, 0.0, False),
    ]
    assert_same_rows(run("false_hotspots", raw_zone=raw_rows), expected)
    cells = [
        ("s000", 2, 0.5, 0.0, 0.0),
        ("0000", 1, 0.25, -90.0, -180.0),
        ("zzzz", 1, 0.25, 90.0, 180.0),
    ]
    other_panels = [
        ("hour", "9", 1, 0.25, None, None),
        ("dep", "1", 4, 1.0, None, None),
    ]
    assert_same_rows(
        run("refresh_dashboard", raw_zone=raw_rows),
        [("heatmap", *cell) for cell in cells] + other_panels,
    )


def test_worst_streets(run):
    addresses = [
        ("12, RUE  Été", 2019, 4),
        ("rue-été", 2019, 1),
        ("rue 12", None, 1),
        ("7 b", 5, 1),
        ("12", 5, 4),
    ]
    df = run(
        "worst_streets",
        [dict(adr=adr, an=an, grav=grav) for adr, an, grav in addresses] + [{}],
    )
    assert_same_rows(
        df.drop("dep"),
        [(1, "rue été", 2, 1, 1), (2, "b", 1, 0, 1), (3, "rue 12", 1, 0, 0)],
    )


def test_zone_centres(run):
    df = run(
        "accident_zone_centres",
        [dict(lat=float(lat), lon=1.0) for lat in (10, 20, 30, 40, 50, 15, 50)] + [{}],
    )
    expected = [(1, 12.5, 2), (2, 20.0, 1), (3, 30.0, 1), (4, 40.0, 1), (5, 50.0, 2)]
    assert_same_rows(df.select("zone_no", "centre_lat", "n_rows"), expected)


def test_saved_searches(run):
    accidents = [
        *[MIDDLE | dict(an=2019, adr="Rue de la Paix")] * 10,
        NORTH | dict(an=5, dep="75", hrmn="5"),
        {},
    ]
    conditions = [
        {},
        dict(an_to=6),
        dict(box=dict(west=0.5)),
        dict(words="PAIX rue", deps=[]),
        dict(words="?"),
    ]
    conditions += [
        dict(an_from=2020, an_to=2018),
        dict(deps=[None, "75"], hour_to=0),
        dict(an_from=6, an_to=2018),
    ]
    searches = [
        dict(search_id=i, **condition) for i, condition in enumerate(conditions)
    ]
    expected_hits = [
        (11, "1,10,11,2,3"),
        (1, "11"),
        (1, "11"),
        (10, "1,10,2,3,4"),
        (0, ""),
        (0, ""),
        (1, "11"),
        (0, ""),
    ]
    df = run("run_saved_searches", accidents, saved_searches=searches)
    assert_same_rows(df, [(i, *hits) for i, hits in enumerate(expected_hits)])


def test_address_ranking(run):
    accidents = [
        dict(adr=adr) for adr in ("rue a", "Rue rue", "b rue", "c d", "-", None)
    ]
    searches = [dict(search_id=1, words="rue RUE"), dict(search_id=2)]
    df = run("rank_address_matches", accidents, saved_searches=searches)
    idf = math.log(1 + 1.5 / 3.5)
    expected = [(1, "2", idf * 2 / 3.2), (2, "1", idf / 2.2), (3, "3", idf / 2.2)]
    assert_same_rows(df.select("hit_rank", "num_acc", "score"), expected)


def test_approx_distinct_rollup_returns_grand_total_for_empty_input(run):
    assert_same_rows(run("approx_distinct_rollup"), [("all", None, None, 0, 0, 0)])

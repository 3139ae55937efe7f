"""Repaired lines, mistyped cutoffs, corrected wishes, forecasts and courses just
out of reach. Sheets and wishes are made up for the tests."""

import random

from conftest import sf_dir
from test_applicants import sheet

from rankwise.operators import sheet_faults
from rankwise.operators.forecast import forecast_cutoffs
from rankwise.operators.prepare import prepare_cutoffs
from rankwise.operators.spelling import correct_wishes
from rankwise.plans import cutoffs
from rankwise.sources.sheets import read_cutoff_sheet


def test_missing_names_come_from_other_lines(spark):
    lines = [
        ("2019", "A ", "civil", "X", "E1", "1"), ("2020", "A", None, "Y", "E1", "2"), ("2020", None, " ", "", "E1", "3"),
        ("2020", None, "b", "X", None, "4"), ("2021", None, "b", "X", " ", "5"), ("2021", " ", "b", "X", "E2", "6"),
    ]
    raw = sheet(spark, lines)
    missing = sheet_faults.missing_names(raw)
    assert {tuple(r) for r in missing.collect()} == {
        ("2020", "E1", "college", 1, 1, "A"), ("2020", "E1", "branch", 2, 1, "civil"), ("2020", "E1", "location", 1, 2, None), ("2021", "E2", "college", 1, 0, None),
    }
    repaired = sheet_faults.repair_lines(raw, missing)
    wanted = [lines[0], ("2020", "A", "civil", "Y", "E1", "2"), ("2020", "A", "civil", "", "E1", "3"), *lines[3:]]
    assert sorted(map(str, map(tuple, repaired.collect()))) == sorted(map(str, wanted))


def test_repairing_twice_changes_nothing(spark):
    raw = read_cutoff_sheet(spark, sf_dir("odd"))
    once = sheet_faults.repair_lines(raw, sheet_faults.missing_names(raw))
    twice = sheet_faults.repair_lines(once, sheet_faults.missing_names(once))
    assert once.count() == raw.count() and once.exceptAll(twice).count() == 0 and raw.exceptAll(once).count() > 0


def test_mistyped_cutoffs_stand_out(spark):
    cells = [("2019", "1,000"), ("2019", "1000.0"), ("2020", "2000"), ("2021", "100"), ("2021", "100"), ("2022", "--")]
    found = sheet_faults.suspect_cutoffs(sheet(spark, [(year, None, None, None, "E1", cell) for year, cell in cells] + [("2019", "A", "b", "X", "E2", "1"), ("2020", "A", "b", "X", "E2", "99")]))
    # 2019 is judged by (100, 100, 2000), 2020 by (100, 100, 1000, 1000), 2021 by (1000, 1000, 2000).
    assert {tuple(r) for r in found.collect()} == {("2019", "E1", "GM", 1000.0, 100.0, 2), ("2021", "E1", "GM", 100.0, 1000.0, 2)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_wishes_are_corrected_as_by_comparing_all_words(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 9)))
    known = {word() for _ in range(40)} | {"varunapura", "rural"}
    typed = [" ".join(word() for _ in range(rng.randint(1, 4))) for _ in range(150)] + ["varunpura  rurel varunpura", "", "x" * 50_000, "rura"]
    expected = {}
    for wish in typed:
        fixed = []
        for w in wish.split():
            near = min((distance(w, k), k) for k in known) if len(w) < 100 else (len(w), w)
            fixed.append(w if any(w in k for k in known) or near[0] * 3 > len(w) else near[1])
        expected[wish] = (" ".join(fixed), sum(a != b for a, b in zip(fixed, wish.split())), typed.count(wish))
    assert expected[typed[150]][:2] == ("varunapura rural varunapura", 3)
    places = spark.createDataFrame([(k.capitalize(),) for k in known], "location string")
    wishes = spark.createDataFrame([(t,) for t in typed] + [(None,)], "location_query string")
    assert {r[0]: tuple(r)[1:] for r in correct_wishes(wishes, places).collect()} == expected
    nowhere = correct_wishes(wishes, places.limit(0))
    assert nowhere.where("replaced > 0").count() == 0 and nowhere.count() == len(expected)


def test_forecasts_cover_courses_without_cutoffs(spark):
    lines = [("2019", "A", "b", "X", "E1", "100"), ("2020", "A ", "b", "X", "E1", "300"), ("2020", "B", "b", "X", "E2", "NA"), ("2020", None, "b", "X", "E3", "9")]
    found = {r["cet_code"]: (r["category"], r["forecast"]) for r in forecast_cutoffs(sheet(spark, lines)).collect()}
    assert found == {"E1": ("GM", 200.0), "E2": ("GM", 200.0)}
    assert forecast_cutoffs(sheet(spark, lines[2:3])).count() == 0


def test_forecasts_read_each_course_from_one_stored_row(spark):
    names = "year string, college string, branch string, location string, cet_code string, cutoff_gm string, cutoff_1g string"
    raw = spark.createDataFrame([("2019", "A", "b", "X", "E1", "100", "300"), ("2020", "A", "b", "X", "E1", "200", None), ("2020", "B", "b", "X", "E2", None, None)], names)
    forecasts = forecast_cutoffs(raw)
    assert "hashpartitioning(college" not in forecasts._jdf.queryExecution().executedPlan().toString()
    got = {(r["cet_code"], r["category"]): r["forecast"] for r in forecasts.collect()}
    assert got == {("E1", "GM"): 150.0, ("E1", "1G"): 300.0, ("E2", "GM"): 150.0, ("E2", "1G"): 300.0}

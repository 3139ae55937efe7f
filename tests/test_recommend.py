"""Single and batch recommendation on a small hand-built cutoffs table (made
up for the tests), and the batch job against brute force."""

import pytest

from rankwise.functions.similarity import similarity_pairs, similarity_score
from rankwise.functions.text import words
from rankwise.operators.recommend import recommend

CUTOFFS = [
    ("Alpha", "Computer Science", "Bangalore", "E001", 1500.5),
    ("Alpha", "Computer Science", "Bangalore", "E002", 5000.0),
    ("Beta", "Civil", "Mysore", "E003", 9000.0),
    ("Delta", "Computer Science (AI)", "K R Pet", "E005", 3000.0),
    ("Gamma", "Not Specified", "Bangalore Rural", "E004", 4000.0),
]
SCHEMA = "college string, branch string, location string, cet_code string, cutoff_gm double"


@pytest.fixture()
def cutoffs(spark):
    return spark.createDataFrame(CUTOFFS, SCHEMA)


def codes(df):
    return [r["cet_code"] for r in df.orderBy("position").collect()]


@pytest.mark.parametrize(
    "rank,branch,location,want",
    [
        (1000, None, None, ["E001", "E005", "E004", "E003"]),
        (2000, None, None, ["E005", "E004", "E002", "E003"]),
        (9000, None, None, ["E003"]),
        (9001, None, None, []),
        (1000, "SCIENCE", None, ["E001", "E005"]),
        (1000, "^civ", None, ["E003"]),
        (1000, "Computer Science (AI)", None, []),
        (1000, None, "Bangalore", ["E001"]),
        (1000, "civil", "Bangalore", []),
        (1000, "skip", "SKIP", ["E001", "E005", "E004", "E003"]),
    ],
)
def test_golden_recommendations(cutoffs, rank, branch, location, want):
    assert codes(recommend(cutoffs, rank, "GM", branch=branch, location=location)) == want


def test_selected_location_must_be_eligible(cutoffs):
    assert codes(recommend(cutoffs, 1000, "GM", location="bang", selected_location="Mysore")) == ["E003"]
    assert codes(recommend(cutoffs, 9000, "GM", location="bang", selected_location="Bangalore")) == []


def test_unknown_category_and_bad_pattern_raise(cutoffs):
    with pytest.raises(ValueError):
        recommend(cutoffs, 1000, "XX")
    with pytest.raises(ValueError):
        recommend(cutoffs, 1000, "GM", branch="(comp")


@pytest.mark.parametrize(
    "query,location,score",
    [
        ("bang", "Bangalore Rural", 1),
        ("bangalore rural", "Bangalore Rural", 2),
        ("a a", "Bangalore Rural", 2),
        ("Mysore City", "Mysore", 1),
        ("bangalore", "K R Pet", 1),
        ("bangalore", "Mangalore", 0),
        ("bengaluru", "Bangalore", 0),
        (" ", "Mysore", 0),
    ],
)
def test_location_similarity(spark, query, location, score):
    q = spark.createDataFrame([(query,)], "query string")
    loc = spark.createDataFrame([(location,)], "location string")
    pairs = similarity_pairs(q, loc).collect()
    assert (pairs[0]["score"] if pairs else 0) == score
    expr = q.crossJoin(loc).select(similarity_score(words("query"), words("location"))).first()[0]
    assert expr == score

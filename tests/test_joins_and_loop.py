"""Joins with a missing side, and the count-to-ten loop."""

import pytest

from rollstream.operators.iterate import LoopDidNotFinish
from rollstream.plans import loop, people


def lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")


@pytest.fixture(scope="module")
def pair(spark):
    # The documented person/location example, plus lines that must be rejected.
    persons = lines(spark, ["1,John", "2,Mina,extra", "3,Ravi", "5", "5,", "x,Ann", " 5,Ann", ""])
    locations = lines(spark, ["1,DC", "1,New York", "2,LA", "4,TX", "4,", "12,Oslo,,,"])
    return persons, locations


EXPECTED = {
    "inner": {(1, "John", "DC"), (1, "John", "New York"), (2, "Mina", "LA")},
    "left": {(1, "John", "DC"), (1, "John", "New York"), (2, "Mina", "LA"), (3, "Ravi", "NULL")},
    "right": {(1, "John", "DC"), (1, "John", "New York"), (2, "Mina", "LA"), (4, "NULL", "TX"),
              (12, "NULL", "Oslo")},
    "full": {(1, "John", "DC"), (1, "John", "New York"), (2, "Mina", "LA"), (3, "Ravi", "NULL"),
             (4, "NULL", "TX"), (12, "NULL", "Oslo")},
}


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_join_kinds(spark, pair, how):
    got = [tuple(r) for r in people.person_location_rows(*pair, how).collect()]
    assert len(got) == len(EXPECTED[how])
    assert set(got) == EXPECTED[how]


def test_rejected_person_lines(spark, pair):
    _, bad = people.parse_id_values(pair[0], "person")
    assert sorted((r.line, r.reason) for r in bad.collect()) == sorted(
        [("5", "short"), ("5,", "short"), ("x,Ann", "bad_int"), (" 5,Ann", "bad_int"), ("", "short")]
    )


def test_repeated_ids_multiply(spark):
    persons = lines(spark, ["7,A", "7,B", "7,C"])
    locations = lines(spark, ["7,X", "7,Y"])
    assert people.person_location_rows(persons, locations, "full").count() == 6


def seeds(spark, values):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(values)], "seed_id bigint, value bigint, steps int")


def test_loop_fixture(spark):
    got = sorted((r.value, r.steps) for r in loop.count_up(seeds(spark, [0, 1, 2, 3, 4, 5])).collect())
    assert got == [(10, 5), (10, 6), (10, 7), (10, 8), (10, 9), (10, 10)]


def test_loop_seed_at_target_and_many_stages(spark):
    got = sorted((r.seed_id, r.steps) for r in loop.count_up(seeds(spark, [10, -20, 9]), rounds_per_stage=3).collect())
    assert got == [(0, 0), (1, 30), (2, 1)]


def test_loop_seed_above_target_fails(spark):
    with pytest.raises(LoopDidNotFinish, match="seeds 1 "):
        loop.count_up(seeds(spark, [3, 11]))


def test_iterate_stops_at_max_rounds(spark):
    from pyspark.sql import functions as F

    from rollstream.operators.iterate import iterate

    df = spark.createDataFrame([(1, 0)], "id bigint, x int")
    with pytest.raises(LoopDidNotFinish):
        iterate(df, ["x"], lambda r: {"x": r["x"] + 1}, lambda r: r["x"] < F.lit(0), max_rounds=5)


def test_complementary_split_keeps_every_row(spark):
    from pyspark.sql import functions as F

    from rollstream.operators.filters import split_by, with_counter

    df = spark.createDataFrame([(10,), (3,), (None,)], "v bigint")
    yes, no = split_by(df, F.col("v") == 10)
    assert [r.v for r in yes.collect()] == [10]
    assert sorted(r.v for r in no.collect() if r.v is not None) == [3]
    assert no.count() == 2
    assert with_counter(df, "steps", 0).select("steps").distinct().collect()[0].steps == 0


def test_routes_keep_their_types(spark):
    from rollstream.plans import numbers

    values = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 0, -3, -4, 8])], "seq bigint, value int")
    outs = numbers.outputs(numbers.odd_even(values))
    assert dict(outs["even"].dtypes)["value"] == "string"
    assert dict(outs["odd"].dtypes)["value"] == "int"
    assert sorted(r.value for r in outs["even"].collect()) == ["-4", "0", "2", "8"]
    assert sorted(r.value for r in outs["odd"].collect()) == [-3, 1]
    assert outs["main"].count() == 6

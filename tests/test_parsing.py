"""Strict parsing expressions on hand-made rows, including awkward ones."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollstream.functions.parsing import field_count, fields, is_json_object, java_split, json_top_level_field, strict_int
from rollstream.functions.text import delimited_line, tuple_line


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int_accepts_only_signed_ascii_digits(spark):
    good = ["1", "2", "0", "-3", "-4", "+08", "-0", "007", "2147483647", "-2147483648"]
    assert one_col(spark, good, strict_int) == [1, 2, 0, -3, -4, 8, 0, 7, 2147483647, -2147483648]
    bad = ["1.5", " 12 ", "2147483648", "-2147483649", "", "0x1F", "12a", "1,000", "- 5",
           "++3", "\t7", "１２", "٣", "1e3", "+", "-", "12\n"]
    assert one_col(spark, bad, strict_int) == [None] * len(bad)


def test_strict_int_ignores_ansi_setting(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert one_col(spark, ["2147483648", "99999999999999999999", "+5"], strict_int) == [None, None, 5]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_fields_follow_java_split(spark):
    rows = ["1,John", "2,Mina,extra", "12,Oslo,,,", "5,", "5", ",Ann", "", ",,,", "a,,b", "x,y\r"]
    got = one_col(spark, rows, lambda c: fields(c, ","))
    assert got == [["1", "John"], ["2", "Mina", "extra"], ["12", "Oslo"], ["5"], ["5"], ["", "Ann"],
                   [""], [""], ["a", "", "b"], ["x", "y\r"]]
    counts = one_col(spark, rows, lambda c: field_count(c, ","))
    assert counts == [2, 3, 2, 1, 1, 2, 1, 0, 3, 2]


def test_fields_limit_keeps_rest_unsplit(spark):
    got = one_col(spark, ["a,b,c,d,e,f,g,,"], lambda c: fields(c, ",", 6))
    assert got == [["a", "b", "c", "d", "e", "f,g"]]


def test_java_split_on_spaces(spark):
    rows = ["a b a", "a  b  ", "", "  ", " A a", "tab\there", "x"]
    got = one_col(spark, rows, lambda c: java_split(c, " "))
    assert got == [["a", "b", "a"], ["a", "", "b"], [""], [], ["", "A", "a"], ["tab\there"], ["x"]]


def test_json_top_level_name(spark):
    rows = [
        '{"name":"a","age":3}', '{"name":12}', '{"name":1.50}', '{"name":"a","name":"b"}',
        '{"name":null}', '{"name":{"a":1}}', '{"name":["x"]}', "{}", "oops",
        '{"name":"Brystuport"', ' {"name" : " K " } ', '{"Name":"x"}', '{"a":{"name":1}}',
        "[1]", "", '{"name":true}', '{"name":"1.5"}', '{"name":"a\\u00e9\\n"}',
        '{"name":"a"} x', '{"name":"a"}\n',
    ]
    got = [(r.present, r.value) for r in one_col(spark, rows, lambda c: json_top_level_field(c, "name"))]
    assert got == [
        (True, "a"), (True, "12"), (True, "1.50"), (True, "b"), (True, None), (True, '{"a":1}'),
        (True, '["x"]'), (False, None), (False, None), (False, None), (True, " K "), (False, None),
        (False, None), (False, None), (False, None), (True, "true"), (True, "1.5"), (True, "aé\n"),
        (False, None), (True, "a"),
    ]


def test_line_formats(spark):
    df = spark.createDataFrame(
        [("June", 11.0, 1), ("June", 32 / 3, 2), ("New York", 1.0e7, 3)], "m string, a double, n int"
    )
    assert [r[0] for r in df.select(tuple_line("m", "a")).collect()] == [
        "(June,11.0)", "(June,10.666666666666666)", "(New York,1.0E7)"
    ]
    assert [r[0] for r in df.select(delimited_line("n", "m", sep=" ")).collect()] == [
        "1 June", "2 June", "3 New York"
    ]


def test_delimited_line_refuses_nulls(spark):
    df = spark.createDataFrame([(1, None)], "n int, m string")
    with pytest.raises(Exception):
        df.select(delimited_line("n", "m")).collect()
    assert df.select(delimited_line("n", "m", null_token="NULL")).first()[0] == "1 NULL"


def python_fields(text, sep):
    """Java's String.split on a literal separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_int(text):
    if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


texts = st.lists(st.text(alphabet=", a1+-0\t\u00e9\u0661", max_size=12), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=texts)
def test_split_and_int_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        java_split("v", " ").alias("words"),
        field_count("v", ",").alias("n"),
        strict_int("v").alias("i"),
    ).collect()
    for v, r in zip(values, got):
        assert r.words == python_fields(v, " ")
        assert r.n == len(python_fields(v, ","))
        assert r.i == python_int(v)


def test_text_after_or_around_an_object_is_malformed(spark):
    # Messages made up for this test.
    bad = ["{'name':'x'}", '{"name":"a"}}', '{"name":"a"}{"name":"b"}', '{"name":"a"} junk {}', '["name"]', ""]
    # These would add fields of their own to an object around the message.
    bad += ['{"name":"a"},"x":{"b":1}', '{"name":"a"} ,"message":{"name":"b"}']
    good = ['{"name":"a"}', ' {"name":"a","x":{"name":1}} ', '{"name":null}', '{"x":{"a":1},"name":"}, "}']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string")
    field = json_top_level_field("t", "name")["present"]
    found = {r[0]: (r[1], r[2]) for r in rows.select("t", field, is_json_object("t")).collect()}
    assert all(found[t] == (False, False) for t in bad)
    assert all(found[t] == (True, True) for t in good)


def test_numbers_keep_their_own_text(spark):
    # Messages made up for this test.
    cases = {
        '{"name":1.50,"x":{"name":1.5}}': "1.50",
        '{"x":{"name":1.5},"name":1.50}': "1.50",
        '{"name":1,"name":2.0}': "2.0",
        '{"a":"\\"name\\":7","name":-3e2,"b":["name",9]}': "-3e2",
        '{"name":"1.50","x":{"name":7}}': "1.50",
        '{"name":true}': "true",
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    found = dict(rows.select("t", json_top_level_field("t", "name")["value"]).collect())
    assert found == cases

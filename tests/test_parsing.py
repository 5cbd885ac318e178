import math

import pytest

from sigfuse.functions.parsing import parse_status, parse_value
from sigfuse.functions.rules import result_text, status_result

STATUS_CASES = [("0", 0), ("1", 1), ("+1", 1), ("01", 1), ("-1", -1), ("2", 2),
                (" 1", None), ("1 ", None), ("1.0", None), ("", None), ("abc", None),
                ("2147483647", 2147483647), ("2147483648", None), ("١", None),
                ("true", None), ("x", None)]

VALUE_CASES = [("12.34", 12.34), (" 2.5 ", 2.5), ("1.5f", 1.5), ("1.5D", 1.5),
               ("0x1p3", 8.0), ("0x1.8p1", 3.0), ("1e400", math.inf), ("1e-400", 0.0),
               ("-0.0", -0.0), ("NaN", math.nan), ("Infinity", math.inf),
               ("-Infinity", -math.inf), ("nan", None), ("inf", None), ("1_0", None),
               ("12,5", None), ("", None), ("n/a", None), ("1.5E-5", 1.5e-5), ("-3.25", -3.25),
               (".5", 0.5), ("1.", 1.0), ("\t3\n", 3.0), ("Infinityf", None), ("0x1p", None),
               ("e5", None), ("true", None)]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def test_status_grammar(spark):
    df = spark.createDataFrame(STATUS_CASES, "t string, want int")
    got = df.select("t", "want", parse_status("t").alias("got")).collect()
    assert [(r.t, r.got) for r in got] == [(t, w) for t, w in STATUS_CASES]


def test_value_grammar(spark):
    df = spark.createDataFrame([(t,) for t, _ in VALUE_CASES], "t string")
    got = {r.t: r.v for r in df.select("t", parse_value("t").alias("v")).collect()}
    bad = [(t, got[t], w) for t, w in VALUE_CASES if not _same(got[t], w)]
    assert not bad


@pytest.mark.parametrize("a,b,c,d,want", [
    (1, 1, 1.5, 2.25, 3.75), (0, 0, 10.0, 4.0, 2.5), (0, 0, 7.0, 0.0, 7.0),
    (0, 0, 7.0, -0.0, 7.0), (1, 1, 1.0, -3.0, -2.0), (1, 0, 5.0, 5.0, 0.0),
    (2, 2, 5.0, 5.0, 0.0), (1, 1, 5.0, -5.0, 0.0), (0, 0, 0.0, 5.0, 0.0),
    (1, 1, math.nan, 1.0, math.nan)])
def test_status_rule(spark, a, b, c, d, want):
    df = spark.createDataFrame([(a, b, c, d)], "a int, b int, c double, d double")
    got = df.select(status_result("a", "b", "c", "d").alias("r")).first().r
    assert (math.isnan(got) and math.isnan(want)) or got == want


def test_result_text_reads_back(spark):
    values = [5.0, -2.0, 3.75, 1e7, 1e-4, 2e23, 0.001, 12345678.9, math.inf, -math.inf]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", result_text("v").alias("t")).collect()
    texts = {r.v: r.t for r in rows}
    assert texts[5.0] == "5.0" and texts[1e7] == "1.0E7" and texts[1e-4] == "1.0E-4"
    assert texts[math.inf] == "Infinity" and texts[-math.inf] == "-Infinity"
    assert all(float(r.t) == r.v for r in rows)
    nan = spark.createDataFrame([(math.nan,)], "v double").select(result_text("v")).first()[0]
    assert nan == "NaN"

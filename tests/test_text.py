from hypothesis import given, settings
from hypothesis import strategies as st
from tapline.functions.text import is_missing, title_case

CASES = ["aa-bb", "aa/bb", "pat's", "3rd", "élan", "ßa", "", "old-fashioned Glass", "  two  spaces ",
         "ǆemal", "ﬁsh", "straße", "MAÑANA buck", "x1y2", "ÉLAN-vital", "İZMIR MULE", "iİi", "ᲐᲑᲒ"]


def _titled(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.t for r in df.select(title_case("s").alias("t")).collect()]


def test_title_case_matches_python_on_quirks(spark):
    assert _titled(spark, CASES) == [v.title() for v in CASES]


def test_title_case_known_results(spark):
    got = _titled(spark, ["aa-bb", "pat's", "3rd", "ßa", None])
    assert got == ["Aa-Bb", "Pat'S", "3Rd", "Ssa", None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x24F), max_size=12),
                min_size=1, max_size=20))
def test_title_case_property(spark, values):
    assert _titled(spark, values) == [v.title() for v in values]


def test_missing_markers(spark):
    df = spark.createDataFrame([(v,) for v in ["", "NA", "N/A", "null", "NaN", None, "nan", "0"]], "s string")
    assert [r.m for r in df.select(is_missing("s").alias("m")).collect()] == [True] * 6 + [False, False]


def test_title_case_stays_in_jvm(spark):
    df = spark.createDataFrame([("a",)], "s string").select(title_case("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

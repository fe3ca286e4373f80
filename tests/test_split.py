import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.functions.split import split_on_space, split_on_whitespace, text_lines

# Expected tokens follow Java's String.split: leading and inner empty tokens
# kept, trailing ones dropped, an empty string gives one empty token.
CASES = [
    ("", [""], [""]),
    (" ", [], []),
    (" a", ["", "a"], ["", "a"]),
    ("a ", ["a"], ["a"]),
    ("a  a", ["a", "", "a"], ["a", "a"]),
    ("a\ta", ["a\ta"], ["a", "a"]),
    ("a　b", ["a　b"], ["a　b"]),
    ("a b", ["a b"], ["a b"]),
    ("\t\t", ["\t\t"], []),
    ("hello world", ["hello", "world"], ["hello", "world"]),
]


def java_split(s, pattern):
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    rows = df.select("line", split_on_space(F.col("line")).alias("f1"),
                     split_on_whitespace(F.col("line")).alias("f2")).collect()
    got = {r.line: (r.f1, r.f2) for r in rows}
    for line, f1, f2 in CASES:
        assert got[line] == (f1, f2), line


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x0b\f\rab　", max_size=8), min_size=1, max_size=10))
def test_split_matches_java(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(split_on_space(F.col("line")).alias("f1"),
                     split_on_whitespace(F.col("line")).alias("f2")).collect()
    for s, r in zip(lines, rows):
        assert r.f1 == java_split(s, " ")
        assert r.f2 == java_split(s, "[ \t\n\x0b\f\r]+")


def test_text_lines(spark):
    df = spark.createDataFrame([("a\nb\n",), ("a\r\nb",), ("",), ("\n",), ("a\n\n",), (None,)], "t string")
    got = [r.l for r in df.select(text_lines(F.col("t")).alias("l")).collect()]
    assert got == [["a", "b"], ["a\r", "b"], [], [""], ["a", ""], None]


def test_long_runs_of_blanks_split_in_one_pass(spark):
    from pyspark.sql import functions as F

    from rowtide.functions.split import split_on_space, split_on_whitespace

    line = "a" + " " * 200_000 + "b" + " " * 200_000
    row = spark.createDataFrame([(line,)], "line string").select(
        F.size(split_on_space(F.col("line"))).alias("one"), split_on_whitespace(F.col("line")).alias("runs")).first()
    assert (row.one, row.runs) == (200_001, ["a", "b"])

"""Tokenizers, record text and call-line parsing on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.records import record_line
from tidemark.functions.text import space_tokens, trimmed_space_tokens
from tidemark.operators import parse


def tokens_of(spark, lines, fn):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    return [r.t for r in df.select("i", fn(F.col("line")).alias("t")).orderBy("i").collect()]


def test_space_tokens_follow_java_split(spark):
    lines = ["a  b ", " a", "", "  ", "Word, word\tx", "é é"]
    assert tokens_of(spark, lines, space_tokens) == [
        ["a", "", "b"], ["", "a"], [""], [], ["Word,", "word\tx"], ["é", "é"]]


def test_trimmed_tokens_strip_control_characters(spark):
    lines = ["\t a b \r", "   ", "", "a  b"]
    assert tokens_of(spark, lines, trimmed_space_tokens) == [["a", "b"], [""], [""], ["a", "", "b"]]


def test_record_line_writes_nulls(spark):
    df = spark.createDataFrame([("0011", "1", None, "fail", 5, None)],
                               "sid string, call_out string, call_in string, call_type string, "
                               "call_time bigint, duration bigint")
    assert df.select(record_line().alias("l")).first().l == "StationLog(0011,1,null,fail,5,null)"


LINES = [
    (1, " 0011 , 185 , 187 , success , 1585969375000 , 5 "),  # padded
    (2, "0011,185,187,success,1585969375000,5,roaming"),  # seventh field
    (3, "0011,185,187,success,1585969375000"),  # five fields
    (4, "0011,185,187,success,15859x9375000,5"),  # non-numeric time
    (5, ""),
    (6, "0011,185,187,busy,1585969375000,7\r"),  # carriage return
    (7, "0011,185,187,busy,1585969375000,7,,,"),  # trailing empty fields
    (8, "0011,185,187,busy,99999999999999999999,7"),  # out of range
    (9, '"0011",185,,busy,-3,+7'),
]


def test_parse_call_fields_accepts_and_rejects(spark):
    df = spark.createDataFrame(LINES, "seq long, line string")
    parsed = {r.seq: r for r in parse.parse_call_fields(df).collect()}
    assert parsed[1].reason is None and parsed[1].sid == "0011" and parsed[1].duration == 5
    assert parsed[2].reason is None and parsed[2].call_type == "success"
    assert parsed[3].reason == parse.TOO_FEW_FIELDS
    assert parsed[4].reason == parse.BAD_CALL_TIME
    assert parsed[5].reason == parse.TOO_FEW_FIELDS
    assert parsed[6].reason is None and parsed[6].duration == 7
    assert parsed[7].reason is None
    assert parsed[8].reason == parse.BAD_CALL_TIME
    assert parsed[9].reason is None and parsed[9].sid == '"0011"' and parsed[9].call_in == ""
    assert parsed[9].call_time == -3 and parsed[9].duration == 7


def test_failing_mode_raises_on_a_bad_line(spark):
    df = spark.createDataFrame(LINES[:4], "seq long, line string")
    with pytest.raises(Exception, match="bad call line"):
        parse.accepted(parse.parse_call_fields(df), on_error="fail").collect()


def test_strict_csv_rule(spark):
    df = spark.createDataFrame(LINES, "seq long, line string")
    kept = {r.seq for r in parse.accepted(parse.strict_csv_fields(df)).collect()}
    assert kept == {9}


def test_register_view_renames_by_position(spark):
    from tidemark.sources.csv_table import register_view, schema_text
    df = spark.createDataFrame([("0011", 5)], "a string, b long")
    view = register_view(df, "renamed_calls", ["sid", "duration"])
    assert schema_text(view) == "sid string, duration bigint"
    assert spark.sql("SELECT sid FROM renamed_calls").first().sid == "0011"


def test_csv_files_as_a_declared_table(spark, tmp_path):
    from tidemark.sources.csv_table import register_csv_table
    path = tmp_path / "calls.csv"
    # Made-up call lines for the test, one with a padded number and one short.
    path.write_text('"0011",185,187,success,1585969375000,5\n0012,1,2,fail, 7,1\n0013,1,2,busy,9\n')
    table = register_csv_table(spark, "csv_calls", str(path))
    rows = table.collect()
    assert [(r.f1, r.f5, r.f6) for r in rows] == [('"0011"', 1585969375000, 5)]
    assert table.count() == table.select("f1").count() == 1

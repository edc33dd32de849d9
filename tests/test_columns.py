"""Column expressions on small rows built here, with the odd cases each rule
has to survive."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from closebell.functions.metadata import parse_metadata
from closebell.functions.text import normalize_text
from closebell.functions.timestamps import parse_utc_timestamp
from closebell.operators import clean
from closebell.operators.relevance import is_relevant
from closebell.functions.sentiment import lexicon_prediction, signed_score


def _resolve(spark, rows):
    df = spark.createDataFrame(rows, "date string, extra_fields string")
    return [
        r.t
        for r in clean.with_metadata(df).select(clean.event_time_utc().alias("t")).collect()
    ]


def test_event_time_forms(spark):
    rows = [
        ("2024-01-05T16:00:00-05:00", "{}"),
        ("2024-01-05", None),
        ("2024-01-05", '{"date_trading":"2024-01-08T14:30:00Z"}'),
        ("2024-01-05", '{"date_trading":""}'),
        ("2024-01-05", '{"date_trading":false}'),
        ("2024-01-05", '{"date_trading":0}'),
        ("2024-01-05", '{"date_trading":null}'),
        ("2024-01-05", '{"date_trading":"junk"}'),
        ("2024-01-05", '{"date_trading":7}'),
        ("2024-02-30", "{}"),
        ("2019/03/04", "{}"),
        ("Mar 4, 2019", "{}"),
        ("2019-03-04 14:22:10", "{}"),
        ("2019-03-04T14:22:10.123Z", "{}"),
        ("2019-03-04T14:22:10+0000", "{}"),
        ("2019-03-04T09:22:10.5-05:00", "{}"),
        ("not a date", "{}"),
        ("0000-00-00", "{}"),
        ("2019-13-01", "{}"),
        (None, "{}"),
        ("", "{}"),
    ]
    got = _resolve(spark, rows)
    d = dt.datetime
    assert got == [
        d(2024, 1, 5, 21), d(2024, 1, 5), d(2024, 1, 8, 14, 30), d(2024, 1, 5), d(2024, 1, 5), d(2024, 1, 5),
        d(2024, 1, 5), None, None, None, d(2019, 3, 4), d(2019, 3, 4), d(2019, 3, 4, 14, 22, 10),
        d(2019, 3, 4, 14, 22, 10, 123000), d(2019, 3, 4, 14, 22, 10), d(2019, 3, 4, 14, 22, 10, 500000),
        None, None, None, None, None,
    ]


def test_event_time_ignores_session_zone(spark):
    rows = [("2024-01-05T16:00:00-05:00", "{}"), ("2024-01-05", None), ("2019-03-04 14:22:10", "{}")]
    utc = _resolve(spark, rows)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame(rows, "date string, extra_fields string")
        micros = [r.m for r in clean.with_metadata(df).select(F.unix_micros(clean.event_time_utc()).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1)
    assert micros == [int((t - epoch).total_seconds() * 1_000_000) for t in utc]


def test_metadata_parse_strict_objects(spark):
    rows = [
        ('{"dataset":"a","dataset":"b"}',), ('{"dataset":"a"} junk',), ("[1]",), ("null",), ('"str"',),
        ("NaN",), ("",), (None,), ('{"dataset":',), ('{"a":NaN}',), ("{}",), ('{"Dataset":"x"}',),
        ('{"dataset":"a"},{"dataset":"b"}',), ('{"dataset":"a"}]',),
    ]
    df = spark.createDataFrame(rows, "extra_fields string")
    got = [(r.is_object, r.dataset) for r in clean.with_metadata(df).select(*clean.metadata_columns()).collect()]
    assert got == [
        (True, "b"), (False, None), (False, None), (False, None), (False, None), (False, None), (False, None),
        (False, None), (False, None), (False, None), (True, None), (True, None), (False, None), (False, None),
    ]


def test_date_trading_truthiness(spark):
    values = ['""', "0", "0.0", "false", "[]", "{}", "null", '"x"', "1", "true", "[0]", '{"a":1}', '"0"']
    rows = [('{"date_trading":' + v + "}",) for v in values] + [("{}",), ("broken",)]
    df = spark.createDataFrame(rows, "extra_fields string")
    got = [r.date_trading_truthy for r in clean.with_metadata(df).select(*clean.metadata_columns()).collect()]
    assert got == [False] * 7 + [True] * 6 + [False, False]


def test_source_and_subset(spark):
    rows = [
        ('{"outlet":"B","publisher":" A ","dataset":"d"}',),
        ('{"publisher":7,"publication":" ","source":"C"}',),
        ('{"dataset":" d "}',),
        ('{"dataset":',),
        (None,),
        ("[1]",),
        ('{"publisher":"\\u00a0\\u3000","news_outlet":"R/MARKETMOVERS"}',),
        ('{"dataset":7}',),
    ]
    df = spark.createDataFrame(rows, "extra_fields string")
    got = [
        (r.source, r.subset)
        for r in clean.with_metadata(df).select(clean.source_name().alias("source"), clean.subset_name().alias("subset")).collect()
    ]
    assert got == [
        ("A", "d"), ("C", "unknown"), ("d", "d"), ("unknown", "unknown"), ("unknown", "unknown"),
        ("unknown", "unknown"), ("R/MARKETMOVERS", "unknown"), ("unknown", "unknown"),
    ]


def test_text_normalize(spark):
    rows = [(None,), ("   ",), (" a\t\nb c\x1fd ",), ("x" * 3999 + " y",), ("\U0001F600" * 4001,), ("a\u0085 b　 c",)]
    df = spark.createDataFrame(rows, "text string")
    got = [r.c for r in df.select(normalize_text(F.col("text")).alias("c")).collect()]
    assert got[0] == "" and got[1] == ""
    assert got[2] == "a b c d"
    assert got[3] == "x" * 3999 + " "
    assert got[4] == "\U0001F600" * 4000
    assert got[5] == "a b c"


def test_text_normalize_matches_python_split(spark):
    # Made-up text with every white-space character Python's str.split knows.
    import sys

    spaces = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    text = "w" + "w".join(spaces) + "w  end"
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(normalize_text(F.col("text")).alias("c")).first().c == " ".join(text.split())[:4000]


@pytest.mark.parametrize(
    "subset,text,kept",
    [
        ("nyt_articles_2000_present", "STOCKS fall", True),
        ("nyt_articles_2000_present", "A new tripod", True),
        ("nyt_articles_2000_present", "The CEO resigns", True),
        ("nyt_articles_2000_present", "Meet the CEO", False),
        ("nyt_articles_2000_present", "A garden party", False),
        ("nyt_articles_2000_present", "s.p. 500", True),
        ("nyt_articles_2000_present", "sxpx", False),
        ("reddit_finance_sp500", "A garden party", True),
        ("unknown", "A garden party", True),
        (" nyt_articles_2000_present ", "A garden party", True),
    ],
)
def test_relevance(spark, subset, text, kept):
    df = spark.createDataFrame([(subset, text)], "subset string, text string")
    assert df.select(is_relevant(F.col("subset"), F.col("text")).alias("k")).first().k is kept


def test_signed_score_rule(spark):
    rows = [("Positive",), ("NEG",), ("neg_pos",), ("neutral",), ("LABEL_1",), (None,)]
    df = spark.createDataFrame(rows, "label string")
    got = [r.s for r in df.select(signed_score(F.col("label"), F.lit(0.8)).alias("s")).collect()]
    assert got == [0.8, -0.8, 0.8, 0.0, 0.0, 0.0]


def test_lexicon_whole_words(spark):
    rows = [
        ("Gains. gained gainsay beats beat_ surge!",),
        ("LOSSES lossless plunge slump",),
        ("",),
        (None,),
        ("éplunge gains2 gains",),
    ]
    df = spark.createDataFrame(rows, "text string")
    got = [(r.p.label, round(r.p.score, 6)) for r in df.select(lexicon_prediction(F.col("text")).alias("p")).collect()]
    assert got == [("positive", 0.75), ("negative", 0.8), ("neutral", 0.5), ("neutral", 0.5), ("positive", round(2 / 3, 6))]


def test_lexicon_expression_equals_python_model(spark):
    from closebell.operators.scoring import LexiconClassifier

    texts = ["Gains. gained gainsay beats", "LOSSES lossless plunge slump", "", "x_gains surge", "naïve surge ünd plunge"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    jvm = [(r.p.label, r.p.score) for r in df.select(lexicon_prediction(F.col("text")).alias("p")).collect()]
    assert jvm == LexiconClassifier()(texts)


@pytest.mark.parametrize("junk", ['{"dataset":"x"}] {"b":2}', '{"a":1}]}', '{"a":1},{"_end":1}', '{"a":1},"b":{}', '{"a":1} x'])
def test_metadata_with_trailing_junk_is_no_object(spark, junk):
    parsed = spark.createDataFrame([(junk,)], "t string").select(parse_metadata(F.col("t")).alias("m"))
    assert parsed.first().m.is_object is False


def test_a_time_with_a_trailing_newline_is_not_resolved(spark):
    times = spark.createDataFrame([("2024-01-05T10:00:00Z\n",), ("2024-01-05\n",)], "t string")
    assert times.select(parse_utc_timestamp(F.col("t")).alias("t")).filter("t is not null").isEmpty()

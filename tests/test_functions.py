import random
from datetime import datetime

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import col, lit, struct, transform

from aisleseat.functions import csv_text
from aisleseat.functions.numeric import six_decimals
from aisleseat.functions.ratings import recode_sentiment, sentiment_rating
from aisleseat.functions.stop_words import ENGLISH_STOP_WORDS
from aisleseat.functions.text import classifier_words, topic_terms
from aisleseat.functions.times import format_hour, utc_time
from tests import brute_force
from tests.odd_tables import TEXTS


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_cases


def test_classifier_words_are_ascii_tokens_without_stop_words(check):
    cases = {
        "@Aero great crew great flight": ["aero", "great", "crew", "great", "flight"],
        "didn't board, café closed": ["didn", "board", "caf", "closed"],
        "not good, very late": ["good", "late"],
        "İzmir Kiosk": ["zmir", "kiosk"],
        "is it on?": [],
        None: None,
    }
    check(classifier_words, cases)


def test_topic_terms_are_alphabetic_tokens_of_at_least_four_letters(check):
    cases = {
        "Lovely flight, with GREAT seats": ["lovely", "great", "seats"],
        "didn't board, café closed": ["café", "closed"],
        "late flight café ab12cd": [],
        "𝒜𝒷𝒸𝒹 𝒜𝒷 ΟΔΟΣ": ["𝒜𝒷𝒸𝒹", "οδος"],
    }
    check(topic_terms, cases)


def test_tokenizers_match_python_reference(check):
    check(classifier_words, {text: brute_force.words(text) for text in TEXTS[1:]})
    check(topic_terms, {text: brute_force.terms(text) for text in TEXTS[1:]})


def test_classifier_words_match_spark_ml_stages(spark):
    texts = spark.createDataFrame([(text,) for text in TEXTS[1:]], "text string")
    tokens = RegexTokenizer(
        inputCol="text", outputCol="tokens", pattern=r"\W"
    ).transform(texts)
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", locale="en_US")
    assert (
        remover.transform(tokens)
        .where(col("words") != classifier_words("text"))
        .isEmpty()
    )
    assert set(ENGLISH_STOP_WORDS) == {
        word for word in remover.getStopWords() if "'" not in word
    }


def test_recoding_replaces_case_sensitive_substrings(check):
    cases = {
        "very positive": "very 5.0",
        "Positive": "Positive",
        "neutralnegative": "2.51.0",
    }
    check(recode_sentiment, {**cases, None: None})


def test_sentiment_rating_is_null_unless_finite_number(check):
    valid = {
        "positive": 5.0,
        "neutral": 2.5,
        " negative": 1.0,
        "3": 3.0,
        "-positive\t": -5.0,
    }
    invalid = [
        "Positive",
        "very positive",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "positived",
        None,
    ]
    check(sentiment_rating, valid | dict.fromkeys(invalid))


def test_timestamps_are_parsed_strictly_and_converted_to_utc(check):
    valid = {
        "2025-02-03 20:05:09 -0800": datetime(2025, 2, 4, 4, 5, 9),
        "2025-03-09 08:00:00 +0530": datetime(2025, 3, 9, 2, 30),
        "2060-01-01 00:00:00 +0000": datetime(2060, 1, 1),
        "1960-01-01 00:00:00 +0000": datetime(1960, 1, 1),
    }
    invalid = [
        "2/3/25 14:05",
        "2025-02-30 10:00:00 +0000",
        "2025-02-03 14:05:09 Z",
        "",
        None,
    ]
    check(utc_time, valid | dict.fromkeys([*invalid, "2025-02-03 25:05:09 +0000"]))


def test_format_hour_preserves_hour_in_dst_gap(spark):
    dst_gap_time = lit("2025-03-09 02:30:00").cast("timestamp_ntz")
    assert (
        spark.range(1).select(format_hour(dst_gap_time)).first()[0] == "2025-03-09 02"
    )


def test_six_decimals_rounds_half_up_despite_floating_point_error(check):
    cases = {
        1 / 128: "0.007813",
        1 / 128 - 1e-17: "0.007813",
        0.0: "0.000000",
        1.0: "1.000000",
    }
    check(six_decimals, {**cases, None: "NaN"}, "double")


def test_infers_narrowest_type(check):
    cases = {"+7": 0, str(-(2**31)): 0, str(2**31): 1, str(2**63): 2, "-1.5e3": 2}
    check(csv_text.narrowest_type, {**cases, " 7": 3, "NaN": 3, "": None})


def test_parses_large_csv_field_with_escaped_quotes(check):
    field = 'a "b",\n' * 50_000
    record = '1,"' + field.replace('"', '""') + '",'
    check(csv_text.split_records, {f"{record}\r\n\n2": [record, "2"]})
    check(csv_text.split_fields, {record: ["1", field, ""]})
    check(csv_text.has_unclosed_quote, {record: False, record[:-2]: True})


def test_csv_parsing_matches_reference_parser_on_random_files(check):
    """Fuzz the parser with synthetic files of edge-case fields, truncated at random offsets."""
    rng = random.Random(9)

    def random_field():
        content = rng.choices(
            ["a", ",", '""', "\n", "\r\n", "\\", "é"], k=rng.randrange(4)
        )
        return rng.choice(["", "b", " \r ", '"' + "".join(content) + '"'])

    def random_file():
        text = "".join(
            random_field() + rng.choice([",", ",", "\n", "\r\n"]) for _ in range(12)
        )
        return text[: rng.randrange(len(text) + 1)]

    def parse_record(record):
        return struct(
            csv_text.split_fields(record), csv_text.has_unclosed_quote(record)
        )

    files = [random_file() for _ in range(2000)]
    check(
        lambda text: transform(csv_text.split_records(text), parse_record),
        {text: brute_force.csv_records(text) for text in files},
    )

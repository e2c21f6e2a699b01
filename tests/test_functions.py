"""Tests for column expressions. All input is synthetic, and malformed text is intentional."""

import csv
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_size, lit, transform

from tests.builders import time_fields, line, make_lines_df, record, make_records_df
from tillroll import functions


@pytest.fixture
def apply(spark):
    """Evaluate a column expression on each input string and return the results keyed by input."""

    def evaluate(expression, inputs):
        return dict(
            make_lines_df(spark, inputs)
            .select("raw_line", expression("raw_line"))
            .collect()
        )

    return evaluate


def test_integer_parsing(apply):
    valid = {
        "5": 5,
        "+5": 5,
        "-5": -5,
        "007": 7,
        "１２": 12,
        "-1２": -12,
        "0" * 30 + "1": 1,
    }
    limits = {"2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = [
        " 5",
        "5 ",
        "5\n",
        "5.0",
        "1e2",
        "5:1",
        "",
        "abc",
        "2147483648",
        "－1",
        "٣",
        None,
    ]
    expected = valid | limits | dict.fromkeys(invalid)
    assert apply(functions.to_int, expected) == expected


def test_split_fields_drops_only_trailing_empty_fields(apply):
    expected = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        '"a,b"': ['"a', 'b"'],
        "a, ": ["a", " "],
        "": [""],
        ",,,": [],
        None: None,
    }
    assert apply(functions.split_fields, expected) == expected


def test_is_complete_and_category_field_match_split_fields(apply):
    lines = [
        "é," * count + suffix
        for count in (0, 17, 18, 19, 20)
        for suffix in ("", "x", "x,", ",", ",,", ",x", "x,y")
    ]
    fields = apply(functions.split_fields, lines)
    assert apply(functions.is_complete, lines) == {
        text: len(fields[text]) >= 20 for text in lines
    }
    assert apply(functions.category_field, lines) == {
        text: "".join(fields[text][19:20]) for text in lines
    }
    assert apply(functions.is_complete, [None]) == {None: False}


def test_quoted_field_parsing_matches_strict_csv_reader(apply):
    def parse_with_csv_reader(text):
        try:
            return next(csv.reader([text], strict=True))
        except csv.Error:
            return None

    def parse_with_spark(column):
        return transform(functions.split_quoted_fields(column), functions.unquote)

    inputs = (
        "".join(c)
        for size in range(1, 7)
        for c in itertools.product('a,"\\', repeat=size)
    )
    lines = [text for text in inputs if not text.endswith(",")]
    assert apply(parse_with_spark, lines) == {
        text: parse_with_csv_reader(text) for text in lines
    }


def test_split_quoted_fields_handles_very_long_lines(apply):
    text = '"' + '""x' * 50_000 + '"' + ',"a"' * 50_000
    sizes = apply(
        lambda column: array_size(functions.split_quoted_fields(column)), [text]
    )
    assert sizes[text] == 50_001


def test_whitespace_is_collapsed_but_not_trimmed(apply):
    expected = {
        "a\u3000 \tb": "a b",
        "\u3000a\x0b\x0c": " a ",
        "a\xa0\u2003b": "a\xa0\u2003b",
    }
    assert apply(functions.tidy_spaces, expected) == expected


def test_each_whitespace_type_is_normalized_in_isolation(apply):
    inputs = [
        f"a{space}b" for space in (" ", "  ", "\t", "\n", "\v", "\f", "\r", "\u3000")
    ]
    assert apply(functions.tidy_spaces, inputs) == dict.fromkeys(inputs, "a b")


def test_clean_line_changes_only_the_item_name(apply):
    dirty = line(item_name="a\u3000\tb", maker="M\u3000N") + ",extra  field,,"
    clean = line(item_name="a b", maker="M\u3000N") + ",extra  field"
    assert apply(functions.clean_line, [dirty, clean]) == {dirty: clean, clean: clean}


def test_fold_name_normalizes_width_and_ascii_case_and_removes_spaces(apply):
    expected = {"Ａb\u3000C": "abc", "ﾌﾟﾘﾝ": "プリン", "É\xa0x": "Éx", None: None}
    assert apply(functions.fold_name, expected) == expected


def test_character_ngrams_use_code_points(apply):
    expected = {"a🍮🍰b": ["a🍮", "🍮🍰", "🍰b"], "ab": ["ab"], "a": [], "": []}
    assert (
        apply(lambda column: functions.character_grams(column, 2), expected) == expected
    )


def test_check_digits(apply):
    valid = ["4901234567894", "49123456"]
    invalid = ["4901234567895", "901234567894", "４９１２３４５６", None]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert apply(functions.check_digit_ok, expected) == expected


def test_labels(apply):
    assert apply(functions.sex_label, ["1", "2"]) == {"1": "男性", "2": "女性"}
    ages = {
        "1": "1子供",
        "2": "2若者",
        "3": "3大人",
        "4": "4実年",
        "02": "02",
        "": "",
        None: None,
    }
    assert apply(functions.age_label, ages) == ages


@pytest.mark.parametrize(
    ("changes", "day", "moment"),
    [
        (
            {"sale_month": "2", "sale_day": "29"},
            date(2024, 2, 29),
            datetime(2024, 2, 29, 8, 15),
        ),
        (
            time_fields("2024-03-10 02:30"),
            date(2024, 3, 10),
            datetime(2024, 3, 10, 2, 30),
        ),
        ({"sale_hour": "24"}, date(2024, 4, 1), None),
        ({"sale_second": "60"}, date(2024, 4, 1), None),
        ({"sale_second": None}, date(2024, 4, 1), None),
        ({"sale_day": "31"}, None, None),
        ({"sale_day": None}, None, None),
        ({"sale_year": "24"}, None, None),
        ({"sale_year": "2100"}, None, None),
        ({"sale_month": "０４"}, None, None),
    ],
)
def test_date_and_timestamp_parsing(spark, changes, day, moment):
    df = make_records_df(spark, [record(**changes)])
    assert df.select(functions.sale_date(), functions.sale_time()).first() == (
        day,
        moment,
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = lit("2024-03-10 02:30:15.9").cast("timestamp_ntz")
    hour, seconds = (
        spark.range(1)
        .select(
            functions.start_of_hour(dst_gap_time),
            functions.seconds_since_epoch(dst_gap_time),
        )
        .first()
    )
    assert hour == datetime(2024, 3, 10, 2)
    assert (
        seconds
        == (datetime(2024, 3, 10, 2, 30, 15) - datetime(1970, 1, 1)).total_seconds()
    )

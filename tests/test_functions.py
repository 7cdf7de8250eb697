import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions.parsing import split_csv_record, csv_value, parse
from ordermill.functions.text import folded, mailbox
from ordermill.functions.times import hour_of, seconds_between, timestamp_literal
from ordermill.schemas import DATE, PRICE, QUANTITY
from tests.shops import EDGE_CASE_NAMES, create_dataframe

TEXT_SCHEMA = "text string"

# Synthetic, deliberately dirty inputs mapped to their expected parsed values.
PARSING_CASES = {
    QUANTITY: {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "2.0", "1e2", "", "٣", "\t1", "1\n", "- 1"]),
    },
    PRICE: {
        "12": Decimal("12.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "1.5": Decimal("1.50"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "9" * 60, ".5", "5.", "NaN", "1e2", "1,50"]),
    },
    DATE: {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-12", "2024-1-5", "2024-01-05T00"]
        ),
    },
}


def applied(spark, column_fn, texts):
    df = create_dataframe(spark, [(text,) for text in texts], TEXT_SCHEMA)
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize(
    "kind", PARSING_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_parse_enforces_strict_format(spark, kind):
    assert (
        applied(spark, lambda text: parse(text, kind), PARSING_CASES[kind])
        == PARSING_CASES[kind]
    )


def test_csv_parsing_unquotes_fields_written_by_stdlib(spark):
    expected = {}
    for name in EDGE_CASE_NAMES:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(
            [name, "x", name]
        )
        expected[buffer.getvalue()] = [name, "x", name]
    expected |= {
        ",,": [None] * 3,
        "a,b": None,
        "a,b,c,d": None,
        '"a,b,c': None,
        'a"b,c,d': None,
    }
    assert (
        applied(
            spark, lambda r: F.transform(split_csv_record(r, 3), csv_value), expected
        )
        == expected
    )


def test_case_folding_preserves_accents_and_converts_blanks_to_null(spark):
    expected = {" ØRBY ": "ørby", "É": "é", "  ": None, "\tA": "\ta"}
    assert applied(spark, folded, expected) == expected


def test_email_normalisation_strips_plus_tag_only_from_local_part(spark):
    expected = {"A+x+y@B+c@d": "a@b+c@d", "a@b+c@d": "a@b+c@d", "a+b": "a+b"}
    assert applied(spark, mailbox, expected) == expected


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_gap_time = timestamp_literal(datetime(2024, 3, 10, 2, 30))
    midnight = timestamp_literal(datetime(2024, 3, 10))
    row = (
        spark.range(1)
        .select(hour_of(dst_gap_time), seconds_between(midnight, dst_gap_time))
        .first()
    )
    assert tuple(row) == (datetime(2024, 3, 10, 2), 9000)

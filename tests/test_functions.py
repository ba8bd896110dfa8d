"""Tests comparing column expressions with plain Python equivalents."""

import csv
import io
import math
import random
import re
import statistics
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit, reverse, transform

from blotter.functions.delimited import (
    csv_fields,
    header_line,
    lines_before_header,
    unquoted,
)
from blotter.functions.formatting import (
    format_thousands,
    intensity_color,
    format_marker_label,
    marker_radius,
)
from blotter.functions.parsing import (
    TYPE_WIDENING_ORDER,
    finite,
    narrowest_type,
    parse_integer,
    parse_number,
)
from blotter.functions.statistics import array_median, median_slope
from blotter.functions.text import canonical_key, clean_text, short_form
from blotter.sources.local import create_local_df
from tests.support import BOM, NBSP, PADDING, settings


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column_fn, values, dtype="string"):
        df = create_local_df(
            spark, list(enumerate(values)), f"id int, value {dtype}"
        ).repartition(2)
        return [
            result
            for _, result in sorted(df.select("id", column_fn("value")).collect())
        ]

    return evaluate_column


def generate_short_texts():
    """Return all strings of up to four characters from an alphabet of trimming edge cases."""
    alphabet = ["a", "é", "~", "!", " ", "\t", "\x00", "\x7f", NBSP, "\N{EM SPACE}"]
    return [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]


def test_clean_text_trims_padding_only(evaluate):
    texts = generate_short_texts()
    assert evaluate(clean_text, texts) == [
        text.strip(PADDING) or None for text in texts
    ]


def test_canonical_key_strips_unicode_whitespace_and_uppercases(evaluate):
    texts = generate_short_texts()
    expected = [text.strip(PADDING).upper().strip() or None for text in texts]
    assert evaluate(canonical_key, [*texts, None]) == [*expected, None]


def test_functions_accept_column_expressions(evaluate):
    assert evaluate(lambda name: canonical_key(reverse(name)), [" ab"]) == ["BA"]


def test_short_form_normalizes_ampersand_variants(evaluate):
    assert evaluate(short_form, ["A & B", "A&B", "A AND B"]) == ["AANDB"] * 3


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, evaluate, ansi):
    valid_cases = {
        " 12": 12,
        "012": 12,
        "+12.": 12,
        "-.5": -0.5,
        "1.2E+03": 1200,
        "\x01 7\n": 7,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1e",
        "1 2",
        "1,234",
        "12d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        f"{NBSP}1",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(parse_number, valid_cases) == list(valid_cases.values())
        assert set(evaluate(parse_number, invalid_inputs)) == {None}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_accepts_only_int32_literals(spark, evaluate, ansi):
    valid_cases = {
        "\t2014 ": 2014,
        "+7": 7,
        "-2147483648": -(2**31),
        "000000000000012": 12,
    }
    invalid_inputs = [None, "", "+", "2014.0", "FY2014", "1e3", "2147483648", "12\x7f"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(parse_integer, valid_cases) == list(valid_cases.values())
        assert set(evaluate(parse_integer, invalid_inputs)) == {None}


def test_finite_preserves_finite_values_and_nulls_others(evaluate):
    finite_values = [0.0, -2.5, 5e-324, 1.7976931348623157e308]
    invalid_values = [math.inf, -math.inf, math.nan, None]
    assert (
        evaluate(finite, finite_values + invalid_values, "double")
        == finite_values + [None] * 4
    )


def test_narrowest_type(evaluate):
    expected_types = {
        "2147483647": "int",
        "2147483648": "bigint",
        "9223372036854775808": "double",
        "1.0": "double",
        "9" * 400: "string",
        "NaN": "string",
    }
    expected = [TYPE_WIDENING_ORDER.index(dtype) for dtype in expected_types.values()]
    assert evaluate(narrowest_type, [*expected_types, None]) == [*expected, None]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trips_csv_writer_output(evaluate, quoting):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"é\\', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    records.append(['x"' * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(lambda line: transform(csv_fields(line), unquoted), lines) == records
    )


def test_header_is_first_non_blank_line(evaluate):
    alphabet = ["a", " ", "\r", "\n", BOM]
    contents = [
        "".join(chars) for size in range(7) for chars in product(alphabet, repeat=size)
    ]
    actual = zip(
        contents,
        evaluate(lines_before_header, contents),
        evaluate(header_line, contents),
    )
    for content, index, header in actual:
        lines = enumerate(re.split(r"\r?\n", content.removeprefix(BOM)))
        non_blank_lines = (
            indexed_line for indexed_line in lines if indexed_line[1].strip(PADDING)
        )
        assert (index, header) == next(non_blank_lines, (index, None))


def test_format_thousands_truncates_toward_zero(evaluate):
    cases = {
        1234.9: "1,234",
        -1234.9: "-1,234",
        -0.5: "0",
        1e20: "100,000,000,000,000,000,000",
    }
    assert evaluate(format_thousands, list(cases), "double") == list(cases.values())


def test_formatting_handles_very_large_totals(evaluate):
    totals = [1e40, -1e300, float("inf")]
    assert evaluate(format_thousands, totals, "double") == [
        f"{10**40:,}",
        f"{-10**300:,}",
        None,
    ]
    labels = evaluate(
        lambda total: format_marker_label(lit("GOA"), total), [1e40], "double"
    )
    assert labels == [f"GOA<br>Total Crimes: {10**40}"]


def test_marker_attributes(evaluate):
    assert evaluate(marker_radius, [0.0, 0.25, 1.0], "double") == [5, 8.75, 20]
    colors = evaluate(intensity_color, [0.25, 1.0], "double")
    assert colors == ["hsl(0, 100%, 87.5%)", "hsl(0, 100%, 50.0%)"]
    labels = evaluate(
        lambda total: format_marker_label(lit("GOA"), total), [12345678.9], "double"
    )
    assert labels == ["GOA<br>Total Crimes: 12345678"]


def test_array_median_skips_nulls(evaluate):
    arrays = [
        [3.0],
        [4.0, None, 1.0],
        [9.0, 1.0, 2.0],
        [1.0, 1.0, 8.0, 2.0],
        [None],
        [],
    ]
    assert evaluate(array_median, arrays, "array<double>") == [
        3,
        2.5,
        2,
        1.5,
        None,
        None,
    ]


def test_median_slope(evaluate):
    values = [2.0, 4.0, 90.0, 8.0, None, None, 13.0]
    points = [(x, y) for x, y in enumerate(values) if y is not None]
    slope = statistics.median(
        (b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(points, 2)
    )
    assert evaluate(median_slope, [values, [1.0]], "array<double>") == [slope, None]

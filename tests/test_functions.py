"""Test column expressions against expected values with ANSI mode enabled and disabled."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit

from yieldmart.functions import ids, json_values, times, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    settings(**{"spark.sql.ansi.enabled": request.param})

    def assert_cases(expression, cases, input_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        inputs = array(*[lit(value).cast(input_type) for value, _ in cases])
        rows = (
            spark.range(1)
            .select(explode(inputs).alias("value"))
            .select(expression(col("value")))
            .collect()
        )
        assert [
            (value, row[0]) for (value, _), row in zip(cases, rows, strict=True)
        ] == cases

    return assert_cases


def field(convert):
    """Return an expression builder that embeds its input as JSON field ``x`` and applies ``convert`` to that field."""

    def build_expression(text):
        document = coalesce(concat(lit('{"x":'), text, lit("}")), lit("{}"))
        return convert(
            json_values.extract_typed(
                json_values.parse_variant(document), "struct<x:variant>"
            )["x"]
        )

    return build_expression


def test_clean_id(check):
    cases = {
        "0xAB-main": "0xAB",
        "main-0xAB-0xCD": "0xAB",
        "0x1-0x2": "0x1",
        "a-b-0xAB": "a-b-0xAB",
        "0XAB-main": "0XAB-main",
        " 0xAB-main": " 0xAB-main",
        "a\nb-0x\n-c": "0x\n",
        "-0x": "0x",
        "": "",
        None: None,
    }
    check(ids.clean_id, cases)


def test_extract_address(check):
    cases = {
        "0x1234ABcd-main": "0x1234abcd",
        "ABCD": "0xabcd",
        "0x": "0x",
        "": "0x",
        "0xabc": None,
        "0xzz": None,
        "0XAB": None,
        "0x0xAB": None,
        "0xAB\n": None,
        "0x" + "ab" * 50_000: "0x" + "ab" * 50_000,
        None: None,
    }
    check(lambda legacy_id: ids.binary_to_hex(ids.extract_address(legacy_id)), cases)
    check(ids.is_bad_id, {"0xab": False, "0xa": True, None: False})


def test_day_of_parses_date_prefix_without_timezone_conversion(check):
    cases = {
        "2025-06-29T23:59:00-08:00": date(2025, 6, 29),
        "2024-02-29junk": date(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "2025-6-1",
        "2025-06-1T",
        "2025",
        " 2025-06-01",
        "1750000000",
        "0000-01-01",
        "",
        None,
    ]
    check(times.day_of, cases | dict.fromkeys(invalid))


def test_timestamp_format_validation(check):
    valid = [
        "",
        "T23:59:59",
        "T00:00:00.1Z",
        "T00:00:00.123456789+05:30",
        "T12:00:00-08:00",
    ]
    invalid = [
        "Z",
        "T24:00:00Z",
        "T23:59:60Z",
        "T10:00Z",
        " 10:00:00",
        "T10:00:00.Z",
        "T10:00:00.1234567890Z",
        "\n",
    ]
    cases = {f"2025-06-29{suffix}": suffix in valid for suffix in valid + invalid}
    check(times.is_well_formed, cases | {"2025-02-30": False, None: False})


def test_whole_seconds(check):
    cases = {
        "2025-06-29T23:01:40.999Z": "2025-06-29T23:01:40Z",
        "2025-06-29T23:01:40Z": "2025-06-29T23:01:40Z",
    }
    check(
        times.whole_seconds,
        cases
        | dict.fromkeys(["2025-06-29T23:01:40+00:00", "2025-02-30T00:00:00Z", None]),
    )


def test_timestamps_convert_to_utc_dates(check):
    check(
        times.unix_day,
        {86_399.9: date(1970, 1, 1), -1: date(1969, 12, 31), 1e300: None, None: None},
        "double",
    )
    check(
        times.utc_day,
        {datetime(2025, 7, 1, 0, 30, tzinfo=UTC): date(2025, 7, 1)},
        "timestamp",
    )


def test_fixed_point_truncates_toward_zero_and_returns_null_on_overflow(check):
    cases = {
        1.9999999: 1_999_999,
        -1.9999999: -1_999_999,
        2.0**63 / 1e6: None,
        -1e14: None,
        1e308: None,
        None: None,
    }
    check(values.fixed_point, cases, "double")


def test_array_null_removal_and_json_serialization(check):
    check(
        values.without_nulls,
        [(["b", None, "a", "b"], ["b", "a", "b"]), (None, [])],
        "array<string>",
    )
    check(
        values.filled_json,
        [(["ø", None, '"'], '["ø",null,"\\""]'), ([], None), (None, None)],
        "array<string>",
    )


def test_as_measure(check):
    numbers = {
        "1": 1.0,
        "-2.5e3": -2500.0,
        '"0.25"': 0.25,
        "[7, 8]": 7.0,
        '["1e2"]': 100.0,
        "1" + "0" * 50: 1e50,
    }
    invalid = [
        "true",
        "null",
        "{}",
        "[]",
        "[[1]]",
        "[null, 1]",
        '""',
        '" 1"',
        '"01"',
        '"1."',
        '"NaN"',
        '"[1]"',
        None,
    ]
    check(field(json_values.as_measure), numbers | dict.fromkeys(invalid))


def test_text_flag_and_list_conversions(check):
    text_cases = {'"a"': "a", '""': "", "12": "12", "9" * 30: "9" * 30}
    check(
        field(json_values.as_text),
        text_cases | dict.fromkeys(["1.5", "true", '["a"]', "{}", "null", None]),
    )
    check(field(json_values.as_flag), {"true": True, '"true"': None, "1": None})
    check(
        field(json_values.as_text_list),
        {'["a", null, {}]': ["a", None, None], "[]": [], '"a"': None, "null": None},
    )


def test_parses_numbers_of_arbitrary_length(check):
    digits = "1234567890" * 4
    text_cases = {
        digits: digits,
        f" -{digits * 30}": f"-{digits * 30}",
        f'"a:{digits},"': f"a:{digits},",
    }
    check(field(json_values.as_text), text_cases | {f"0.{digits}": None})
    number_cases = {text: float(text) for text in (digits, f"0.{digits}")}
    check(field(json_values.as_number), number_cases | {f'"{digits}"': None})
    check(field(json_values.json_type), {digits: "number", f"0{digits}": "absent"})


def test_unused_field_exceeding_parser_limits_does_not_affect_extraction(check):
    oversized_values = [
        "7" * 1200,
        "[" * 1100 + '"]"' + "]" * 1100,
        '{"a":' * 1100 + "1" + "}" * 1100,
    ]
    check(
        field(json_values.as_text),
        {f'"kept", "y": {value}': "kept" for value in oversized_values},
    )


def test_json_type(check):
    cases = {
        None: "absent",
        "null": "null",
        "1.5": "number",
        '"1"': "string",
        "[]": "array",
        "{}": "other",
    }
    check(field(json_values.json_type), cases | {"false": "other"})


def test_parsing_requires_exactly_one_complete_json_value(check):
    # The invalid documents are synthetic.
    invalid = [
        '{"x": 1',
        '{"x": 1} tail',
        '{"x": 1}]',
        '{"x": 1},{"x": 2}',
        "{'x': 1}",
        '{"x": NaN}',
        "[1]",
        "",
        None,
    ]
    invalid += [
        '{"x": 1},"end of document"',
        '{"x": 1},0]',
        '{"x": 1, "y": ' + "[" * 1100 + "}",
    ]
    cases = {' {"x": 1}\n': 1} | dict.fromkeys(invalid)
    check(
        lambda text: json_values.extract_typed(
            json_values.parse_variant(text), "struct<x:int>"
        )["x"],
        cases,
    )


def test_fingerprint_avoids_concatenation_collisions(spark):
    rows = [
        ("a|b", [], 0.0),
        ("a", ["b"], 0.0),
        ("a", ["b", None], 0.0),
        ("", None, 0.0),
        (None, None, 0.0),
    ]
    df = spark.createDataFrame(
        [*rows, (None, None, -0.0)], "name string, tokens array<string>, tvl double"
    )
    hashes = [row[0] for row in df.select(values.fingerprint(df.schema)).collect()]
    assert len(set(hashes)) == len(rows)
    assert hashes[-1] == hashes[-2]

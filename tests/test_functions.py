"""Tests for column expressions that handle timestamps, names and delimited text."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import array, lit

from scoreloom.functions.fields import (
    escape_csv_field,
    number_or_null,
    format_quoted_line,
    split_fields,
)
from scoreloom.functions.file_names import is_extract, manifest_name, parse_extract_name
from scoreloom.functions.names import attribute_name, vote_name
from scoreloom.functions.times import format_epoch_ms, range_stamps, utc_week
from scoreloom.runtime import create_local_df
from scoreloom.settings import DEFAULT_SETTINGS, Settings
from scoreloom.sources.extracts import filter_extract_files


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def reference_split_fields(line):
    fields, in_quotes, pos = [""], False, 0
    while pos < len(line):
        if in_quotes and line.startswith('""', pos):
            fields[-1] += '"'
            pos += 1
        elif line[pos] == '"':
            in_quotes = not in_quotes
        elif line[pos] == ";" and not in_quotes:
            fields.append("")
            while line.startswith(" ", pos + 1):
                pos += 1
        else:
            fields[-1] += line[pos]
        pos += 1
    return None if in_quotes else fields


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(9)
        for chars in product('"; é', repeat=length)
    ]
    parsed = split_fields(
        create_local_df(spark, [(line,) for line in lines], "line string")
    ).toArrow()
    assert dict(zip(*parsed.to_pydict().values())) == {
        line: reference_split_fields(line) for line in lines
    }


def test_quoted_line_escapes_quotes_keeps_whitespace_and_blanks_missing_values(
    evaluate,
):
    fields = array(*map(lit, ['a"b', None, " x ", "NA", "NaN", "NAN"]))
    assert evaluate(
        format_quoted_line(fields), format_quoted_line(fields, blank_missing=True)
    ) == (
        '"a""b";"";" x ";"NA";"NaN";"NAN"',
        '"a""b";"";" x ";"";"";"NAN"',
    )


def test_csv_fields_are_quoted_only_when_needed(evaluate):
    texts = [" a;b ", "a,b", 'a"b', "a\nb", None]
    assert evaluate(*(escape_csv_field(lit(text)) for text in texts)) == (
        " a;b ",
        '"a,b"',
        '"a""b"',
        '"a\nb"',
        "",
    )


def test_number_or_null_accepts_only_well_formed_finite_decimals(evaluate):
    valid_inputs = {
        "0": 0.0,
        "0.25": 0.25,
        "-.5": -0.5,
        "+5.": 5.0,
        "1e-04": 0.0001,
        "1.0E-1": 0.1,
    }
    invalid_inputs = [
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "0,25",
        " 1",
        "1\n",
        "1d",
        "0x1",
        "١",
    ]
    assert evaluate(*(number_or_null(lit(text)) for text in valid_inputs)) == tuple(
        valid_inputs.values()
    )
    assert set(evaluate(*(number_or_null(lit(text)) for text in invalid_inputs))) == {
        None
    }


def test_timestamps_truncate_to_seconds_and_respect_time_zone(evaluate):
    assert evaluate(
        format_epoch_ms(lit(1_700_000_000_999)),
        format_epoch_ms(lit(-1)),
        format_epoch_ms(lit(1_690_000_000_000), "Europe/London"),
        utc_week(lit(0)),
    ) == (
        "2023-11-14 22:13:20",
        "1969-12-31 23:59:59",
        "2023-07-22 05:26:40",
        date(1969, 12, 29),
    )


def test_range_stamps_truncates_start_to_midnight(evaluate):
    stamps = range_stamps(lit("2024-01-15 08:30:00"), lit("2024-01-15 23:59:58"))
    assert evaluate(*stamps) == ("20240115000000", "20240115235958")


def test_name_expressions_propagate_nulls(evaluate):
    names = (
        attribute_name(lit("tags"), lit(None)),
        vote_name(lit(None)),
        vote_name(lit("É ")),
    )
    assert evaluate(*names) == (None, None, "votes:é ")


def test_extract_file_names_are_matched_in_expressions_and_listings(evaluate, folder):
    valid_name = "EXTRACT_20240101000000_20240115235959-2.csv"
    names = [
        valid_name,
        valid_name + ".tmp",
        valid_name + "\n",
        valid_name.lower(),
        "EXTRACT_2024_2024.csv",
    ]
    assert (
        evaluate(*(is_extract(lit(name), "EXTRACT") for name in names))
        == (True,) + (False,) * 4
    )
    for name in names:
        folder.write(name, b"")
    assert [
        file.file_name
        for file in filter_extract_files(folder.files(), DEFAULT_SETTINGS).collect()
    ] == [valid_name]
    assert evaluate(*parse_extract_name(lit(valid_name), "EXTRACT")) == (
        "20240101000000",
        "20240115235959",
    )


def test_manifest_name_uses_day_before_run_date():
    settings = Settings(run_date=date(2024, 3, 1), file_prefix="OUT")
    assert manifest_name(settings) == "OUT_20240229_000000_001.txt"

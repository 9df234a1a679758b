"""All malformed records in this file are synthetic."""

import csv
import io
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from qrelmill.operators.records import (
    FILE_ORDER,
    bad_records,
    validate_records,
    filter_good_records,
)
from qrelmill.plans.labeling import candidate_files_profile, labeling_table_load
from qrelmill.schemas import CANDIDATE_COLUMNS, CANDIDATE_SCHEMA, INPUT_SCHEMAS
from qrelmill.sources.candidate_files import (
    read_candidates_csv,
    read_validated_records,
    write_candidates_csv,
)
from qrelmill.sources.inputs import read_table
from tests import configuring
from tests.building import records
from tests.comparing import assert_same_rows, to_sorted_rows

EDGE_CASE_FRAGMENT_STRATEGY = st.sampled_from(
    [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "🦋",
        "é",
        "007",
        "nan",
        "null",
        "\\N",
    ]
)
TEXT_STRATEGY = st.none() | st.lists(
    EDGE_CASE_FRAGMENT_STRATEGY, min_size=1, max_size=5
).map("".join)
SCORE_STRATEGY = st.none() | st.floats(allow_nan=False, allow_infinity=False)
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.integers(-(2**31), 2**31 - 1),
        TEXT_STRATEGY,
        TEXT_STRATEGY,
        TEXT_STRATEGY,
        SCORE_STRATEGY,
    ),
    min_size=30,
    max_size=60,
)


def as_record(row) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(ROWS_STRATEGY)
def test_csv_round_trips_through_spark_and_stdlib_readers(
    spark, tmp_path_factory, rows
):
    output_dir = tmp_path_factory.mktemp("csv")
    write_candidates_csv(spark.createDataFrame(rows, CANDIDATE_SCHEMA), str(output_dir))
    assert_same_rows(read_candidates_csv(spark, str(output_dir)), rows)
    assert [
        row[2:]
        for row in to_sorted_rows(
            filter_good_records(read_validated_records(spark, str(output_dir)))
        )
    ] == rows

    text_fields = []
    for file in sorted(output_dir.glob("*.csv")):
        header, *csv_rows = csv.reader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
        assert tuple(header) == CANDIDATE_COLUMNS
        text_fields += [
            tuple(field or None for field in csv_row[1:4]) for csv_row in csv_rows
        ]
    assert text_fields == [row[1:4] for row in rows]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(ROWS_STRATEGY)
def test_records_from_stdlib_writer_are_parsed_unchanged(spark, rows):
    records_df = spark.createDataFrame(
        records(*map(as_record, rows)), INPUT_SCHEMAS["candidate_records"]
    )
    assert [
        row[2:]
        for row in to_sorted_rows(filter_good_records(validate_records(records_df)))
    ] == rows


EXPECTED_VERDICTS = {
    "search_id,term,language,result,score": "header",
    "1,a,en,A.jpg,2.5e1": "good",
    "1,,,,": "good",
    "1,a,en": "wrong_field_count",
    "1,a,en,A.jpg,1,x": "wrong_field_count",
    "#1,a,en,A.jpg,1": "bad_search_id",
    ",a,en,A.jpg,1": "bad_search_id",
    "2147483648,a,en,A.jpg,1": "bad_search_id",
    "1,a,en,A.jpg,high": "bad_score",
    "1,a,en,A.jpg,NaN": "bad_score",
    '1,a,en,"A.j': "broken_quoting",
    "2,after an open quote,en,A.jpg,1": "good",
    '2,"two\nlines",en,"and ""three""\r\n\nlines",1': "good",
    '1,a"b,en,A.jpg,1': "broken_quoting",
    '1,"a"b,en,A.jpg,1': "broken_quoting",
    "": "wrong_field_count",
    "1,a,en,A.jpg,1.5d": "bad_score",
    "1,a,en,A.jpg,0x1p3": "bad_score",
    "1,a,en,A.jpg,1e999": "score_out_of_range",
    "٦,a,en,A.jpg,1": "bad_search_id",
}


def test_validate_records_assigns_expected_verdicts(frame):
    validated_df = validate_records(
        frame("candidate_records", records(*EXPECTED_VERDICTS))
    )
    assert (
        dict(validated_df.select("csv_text", "verdict").collect()) == EXPECTED_VERDICTS
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_validated_records_assigns_expected_verdicts(spark, tmp_path, line_end):
    (tmp_path / "waiting.csv").write_bytes(line_end.join(EXPECTED_VERDICTS).encode())
    validated_df = read_validated_records(spark, str(tmp_path))
    assert validated_df.orderBy("record_id").select(
        "csv_text", "verdict"
    ).collect() == list(EXPECTED_VERDICTS.items())
    assert (
        filter_good_records(validated_df).count(),
        bad_records(validated_df).count(),
    ) == (4, 15)


def test_unclosed_quote_invalidates_only_its_line_regardless_of_file_splits(
    spark, tmp_path, as_if_large
):
    valid_records = [
        f'{n},"line\nbreak",en,A.jpg,1' if n % 7 == 6 else f"{n},plain,en,A.jpg,1"
        for n in range(100)
    ]
    ambiguous_quote_line = '1,",en,A.jpg,1'
    overlapping_lines = [
        '100,"a',
        ambiguous_quote_line,
        ambiguous_quote_line,
        'b",en,A.jpg,1',
    ]
    (tmp_path / "waiting.csv").write_text(
        "\n".join(
            [
                *valid_records[:3],
                '3,"open,en,A.jpg,1',
                *valid_records[3:],
                *overlapping_lines,
            ]
        )
    )
    with configuring.settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        validated_rows = (
            read_validated_records(spark, str(tmp_path)).orderBy("record_id").collect()
        )
    assert [row.search_id for row in validated_rows if row.verdict == "good"] == [
        *range(101),
        1,
    ]
    assert [
        (row.record_id, row.verdict) for row in validated_rows if row.verdict != "good"
    ] == [(4, "broken_quoting")]


def test_sample_yields_same_valid_records_from_table_and_files(
    spark, sample_dir, tmp_path
):
    validated_df = validate_records(
        read_table(spark, sample_dir, "candidate_records")
    ).orderBy(*FILE_ORDER)
    for row in validated_df.collect():
        with open(tmp_path / row.file_name, "a", encoding="utf-8", newline="") as file:
            file.write(f"{row.csv_text}\n")
    file_records_df = filter_good_records(
        read_validated_records(spark, str(tmp_path))
    ).orderBy(*FILE_ORDER)
    assert (
        file_records_df.select(*CANDIDATE_COLUMNS).collect()
        == filter_good_records(validated_df).select(*CANDIDATE_COLUMNS).collect()
    )


def test_out_of_range_score_is_profiled_as_well_formed_but_not_loaded(spark, data_dir):
    input_dir = data_dir(
        candidate_records=records("1,wide,en,A.jpg,1e999", "2,a,en,A.jpg,1e308")
    )
    assert to_sorted_rows(candidate_files_profile(spark, input_dir)) == [
        ("a.csv", 0, 0, 2, 2, 4, 2, 5)
    ]
    assert [row.score for row in labeling_table_load(spark, input_dir).collect()] == [
        1e308
    ]


def reference_csv_fields(text):
    """Parse an RFC 4180 record character by character and return its fields, or None if the quoting is invalid."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def test_short_quote_comma_and_newline_combinations_match_reference_parser(frame):
    texts = [
        f"1,{''.join(chars)},2"
        for length in range(8)
        for chars in product('",a\n', repeat=length)
    ]
    parsed = {text: reference_csv_fields(text) or [] for text in texts}
    expected = [
        (text, *(field or None for field in row[1:4]))
        for text, row in parsed.items()
        if len(row) == 5
    ]
    valid_df = validate_records(frame("candidate_records", records(*texts))).filter(
        "verdict = 'good'"
    )
    assert_same_rows(
        valid_df.select("csv_text", "term", "language", "result"), expected
    )


def test_long_field_is_not_truncated(frame):
    term = 'a"b,' * 100_000
    validated_df = validate_records(
        frame("candidate_records", records(as_record([1, term, "en", "A.jpg", 1])))
    )
    assert filter_good_records(validated_df).first().term == term


def test_write_overwrites_previous_output_but_not_unrelated_data(spark, tmp_path):
    candidates_df = spark.createDataFrame(
        [(n, "", "en", "A.jpg", 1.0) for n in range(9)], CANDIDATE_SCHEMA
    )
    output_dir = str(tmp_path / "out")
    write_candidates_csv(candidates_df, output_dir)
    write_candidates_csv(
        candidates_df.filter("search_id = 8"), output_dir, single_file=True
    )
    assert [file.read_text() for file in Path(output_dir).glob("*.csv")] == [
        "search_id,term,language,result,score\n8,,en,A.jpg,1.0\n"
    ]
    candidates_df.write.parquet(f"{tmp_path}/table")
    for unrelated_dir in (tmp_path, tmp_path / "table"):
        with pytest.raises(FileExistsError):
            write_candidates_csv(candidates_df, str(unrelated_dir))
    assert Path(output_dir).exists()

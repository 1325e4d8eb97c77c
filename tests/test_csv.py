"""Tests for reading and writing CSV. The malformed records are synthetic test data."""

import csv
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurecast.functions import csv_record
from featurecast.functions.text import MISSING_MARKERS
from featurecast.plans import features, ingest
from featurecast.runtime.frames import create_local_df
from featurecast.sources import csv_files
from tests import builders
from tests.builders import HEADER, make_csv_records, line


def parse_record_reference(record):
    """Parse a record character by character; return its fields, or None if quoting is invalid."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def test_all_short_records_match_reference_parser(spark):
    records = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a,"\n', repeat=n)
    ]
    fields_expr = f"transform({csv_record.split_escaped_fields('text')}, x -> {csv_record.unescape_field('x')})"
    parsed_df = create_local_df(
        spark, [(record,) for record in records], "text string"
    ).selectExpr(
        "text",
        csv_record.is_well_quoted("text"),
        fields_expr,
        csv_record.has_more_fields("text", "2"),
    )
    for record, well_quoted, fields, exceeds_two_fields in parsed_df.collect():
        assert (fields if well_quoted else None) == parse_record_reference(
            record
        ), repr(record)
        assert not well_quoted or exceeds_two_fields == (len(fields) > 2)


def test_very_long_record_is_not_truncated(spark, tmp_path):
    name = 'a,"b"\n' * 200_000 + "."
    records = make_csv_records(
        1, HEADER, line(name='"' + name.replace('"', '""') + '"')
    )
    ingested_df = ingest.ingest_player_csv(
        spark, builders.write_tables(tmp_path, player_csv=records)
    )
    assert ingested_df.select("name", "winger").collect() == [(name, 0)]


def test_quarantine_reports_first_matching_reason(spark, awkward_dir):
    quarantined = {
        row[:2]: row[2:4] for row in ingest.csv_quarantine(spark, awkward_dir).collect()
    }
    assert quarantined == {
        (1, 6): ("too_many_fields", None),
        **{(1, line_no): ("bad_quoting", None) for line_no in (8, 9, 10, 11)},
        (1, 14): ("too_many_fields", None),
        (5, 2): ("missing_column", "age,goals"),
        (5, 4): ("missing_column", "age,goals"),
        (6, 2): ("repeated_column", None),
        **{(file_id, 2): ("bad_header", None) for file_id in (7, 8, 9, 10)},
    }


def test_ingest_writes_every_data_line_to_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    ingest.ingest_player_csv(spark, awkward_dir, str(tmp_path))
    clean, quarantined = (
        {row[:2]: row for row in spark.read.parquet(str(tmp_path / name)).collect()}
        for name in ("clean", "quarantine")
    )
    line_keys = {
        (row["file_id"], row["line_no"])
        for row in builders.make_edge_case_csv()
        if row["line_text"]
    }
    assert not clean.keys() & quarantined.keys()
    assert {
        line_no for _, line_no in line_keys - clean.keys() - quarantined.keys()
    } == {1}
    assert quarantined[12, 1].missing_columns.startswith("age,appearance,")

    extra_columns = {
        name: value for name, value in list(clean[3, 2].asDict().items())[24:]
    }
    assert extra_columns == {
        "scout__notes": "x",
        "a.`b`": "y",
        "source_line_no": "1",
        "ga_p90": "2",
        "source_": "3",
        "${env:home}": "4",
    }


@pytest.mark.parametrize("count", [501, 2000])
def test_many_extra_columns_are_stored_as_top_level_columns(spark, tmp_path, count):
    extra_columns = [f"x{i}" for i in range(count)]
    header, row = (",".join([prefix, *extra_columns]) for prefix in (HEADER, line()))
    data_dir = builders.write_tables(
        tmp_path / "in", player_csv=make_csv_records(1, header, row)
    )
    ingest.ingest_player_csv(spark, data_dir, str(tmp_path))
    features.build_feature_table(spark, data_dir, str(tmp_path))
    published_df = features.read_feature_table(spark, str(tmp_path))
    for df in (spark.read.parquet(f"{tmp_path}/clean"), published_df):
        stored_row = df.first().asDict()
        assert [stored_row[name] for name in extra_columns] == extra_columns


def test_extra_columns_are_renamed_only_on_name_collision(spark, tmp_path):
    records = make_csv_records(
        1, f"{HEADER},Role Group,Unlisted,source_role_group", f"{line()},a,b,c"
    )
    data_dir = builders.write_tables(tmp_path / "in", player_csv=records)
    ingest.ingest_player_csv(spark, data_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean")
    assert clean_df.select("role_group", "unlisted", "source_role_group").first() == (
        "a",
        "b",
        "c",
    )
    columns = [
        "role_group",
        "source_role_group",
        "unlisted",
        "source_source_role_group",
    ]
    assert features.build_features(clean_df).select(*columns).first() == (
        "att",
        "a",
        "b",
        "c",
    )


TEXTS = (
    st.none()
    | st.sampled_from(MISSING_MARKERS)
    | st.text('a ,"\\\r\n\t#é⚽\u2028\ufeff\0')
)
ROWS = st.lists(
    st.tuples(TEXTS, st.none() | st.floats(), TEXTS), min_size=30, max_size=60
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=ROWS)
def test_arbitrary_strings_and_doubles_round_trip(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("csv") / "out"
    df = create_local_df(spark, rows, "a string, `x.y` double, b string").coalesce(1)
    expected = [
        tuple(
            None if value in MISSING_MARKERS or value != value else value
            for value in row
        )
        for row in rows
    ]
    assert csv_files.publish_csv(df, str(path)).collect() == expected

    with next(path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file, strict=True)
    assert header == df.columns
    assert [(a, b) for a, _, b in records] == [(a or "", b or "") for a, _, b in rows]


def test_csv_scan_reads_external_file_as_strings(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        '\ufeffName,Red Cards\r\n"a, ""b""\nc",N/A\r\n NA ,007\r\n'.encode()
    )
    df = csv_files.csv_scan(spark, str(path))
    assert df.dtypes == [("Name", "string"), ("Red Cards", "string")]
    assert sorted(df.collect()) == [(" NA ", "007"), ('a, "b"\nc', None)]


def test_repeated_export_does_not_duplicate_rows(spark, awkward_dir, tmp_path):
    ingest.csv_round_trip(spark, awkward_dir, str(tmp_path))
    rerun_df = ingest.csv_round_trip(spark, awkward_dir, str(tmp_path))
    assert rerun_df.count() == len(builders.make_edge_case_players())

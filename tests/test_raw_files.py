"""Tests for byte-level CSV parsing. The malformed files used here are synthetic."""

import bz2
import gzip
import itertools
import random

import pandas as pd
import pytest

from featurecast.plans import end_to_end, features, ingest
from featurecast.runtime.frames import create_local_df
from featurecast.sources import blocks, csv_files, raw_files, record_scan
from tests import builders
from tests.builders import HEADER, line
from tests.event_log import shuffled_bytes
from tests.support import column, get_executed_plan, settings


def split_records_reference(content):
    """Parse ``content`` byte by byte and return ``(number, record)`` for each non-empty record."""
    records, state = [bytearray()], "start"
    for byte in content.removeprefix(b"\xef\xbb\xbf"):
        if state == "quoted":
            state = "closed" if byte in b'"' else state
        elif byte in b"\r\n":
            records += [] if state == "return" and byte in b"\n" else [bytearray()]
            state = "return" if byte in b"\r" else "start"
            continue
        elif byte in b'"':
            state = "bare" if state == "bare" else "quoted"
        else:
            state = "start" if byte in b"," else "bare"
        records[-1].append(byte)
    return [
        (number, bytes(record))
        for number, record in enumerate(records, start=1)
        if record
    ]


def assert_records_match_reference(records_df, contents, first_id):
    records_df = records_df.where("line_text <> ''")
    actual = records_df.selectExpr("file_id", "line_no", "binary(line_text)").collect()
    files = enumerate(contents, first_id)
    assert sorted(actual) == [
        (i, *record) for i, text in files for record in split_records_reference(text)
    ]


def make_adversarial_files(count):
    """Build files with random quotes and line endings, or long spans lacking one or all separators."""
    rng = random.Random(0)
    tokens = [b"a", b"\xff", b",", b'"', b'""', b"\n", b"\r", b"\r\n", b"\xef\xbb\xbf"]
    return [
        *(b"".join(rng.choices(tokens, k=1 + i * 5)) for i in range(count)),
        b'"a\rb"\r' * 80,
        b'a,"b\nc"\n' * 40 + b'a,"b\rc"\r' * 40 + b"a,",
        b'a\n"' + b"x" * 700 + b'"\r\n"open\n',
        b'\xef\xbb\xbf\xef\xbb\xbf"a\n"b\n"open',
        b"\xef\xbb\xbf",
    ]


@pytest.fixture
def exports(tmp_path):
    """Write two CSV files with goals and assists in different order; one row has too many fields."""
    export_dir = tmp_path / "two exports"
    export_dir.mkdir()
    swapped_header = HEADER.replace("goals,assists", "Assists,Goals")
    (export_dir / "a.csv").write_text(
        f"{HEADER}\n{line(goals=10, assists=1)}\n{line()},x,y\n"
    )
    (export_dir / "b.csv").write_text(
        f"{swapped_header}\r\n{line(goals=2, assists=20)}"
    )
    return str(export_dir)


def test_split_records_matches_reference_parser(spark, small_dir):
    tokens = [b"\xff", b",", b'"', b"\n", b"\r"]
    contents = [
        b"".join(sequence)
        for n in range(7)
        for sequence in itertools.product(tokens, repeat=n)
    ]
    contents += ['﻿"a\nb"\n\x85 \f'.encode(), b'"' + b'x""\n' * 300_000]
    contents += pd.read_parquet(f"{small_dir}/player_files.parquet").content.tolist()
    files_df = create_local_df(
        spark, enumerate(contents), "file_id long, content binary"
    )
    assert_records_match_reference(
        raw_files.split_records(files_df), contents, first_id=0
    )


def test_block_reader_result_is_independent_of_block_boundary():
    for sequence in itertools.product(b'a,"\r\n', repeat=5):
        state, ends = record_scan.BlockReader(bytes(sequence)).read(record_scan.OPEN)
        for offset in range(5):
            head_state, head_ends = record_scan.BlockReader(
                bytes(sequence[:offset])
            ).read(record_scan.OPEN)
            tail_state, tail_ends = record_scan.BlockReader(
                bytes(sequence[offset:])
            ).read(head_state)
            assert (tail_state, [*head_ends, *(tail_ends + offset)]) == (
                state,
                ends.tolist(),
            )


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_split_records_matches_reference_with_tiny_blocks(spark, block_bytes):
    contents = [b"", *make_adversarial_files(60)]
    files_df = create_local_df(
        spark, enumerate(contents), "file_id long, content binary"
    )
    assert_records_match_reference(
        raw_files.split_records(files_df, block_bytes), contents, first_id=0
    )


def test_read_records_matches_reference_with_tiny_blocks_and_input_splits(
    spark, tmp_path
):
    contents = [*make_adversarial_files(12), b'a,"b\r\nc"\r\n' * 50]
    for i, content in enumerate(contents[:-1]):
        (tmp_path / f"{i:03} %41.csv").write_bytes(content)
    (tmp_path / "last.csv.gz").write_bytes(gzip.compress(contents[-1]))
    (tmp_path / "005 empty.csv").touch()
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "211",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(
        spark, split_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records_df = raw_files.read_records(spark, str(tmp_path), block_bytes=9)
        assert_records_match_reference(records_df, contents, first_id=1)


@pytest.mark.parametrize("ending", ["\n", "\r"])
def test_large_file_is_partitioned_with_minimal_shuffle(
    spark, event_log, tmp_path, ending
):
    rng, path = random.Random(0), tmp_path / "big.csv"
    content = "".join(
        f'{i},"{rng.random()}{ending}{i}"{ending}' for i in range(60_000)
    ).encode()
    path.write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "250000"}):
        blocks_df = blocks.read_file_blocks(
            str(path), raw_files.list_files(spark, str(path)), 20_000
        )
    assert blocks_df.selectExpr("max(length(data))").first()[0] < 21_000
    assert blocks_df.rdd.getNumPartitions() > 1

    records_df = record_scan.scan_records(blocks_df)
    assert_records_match_reference(records_df, [content], first_id=1)
    assert shuffled_bytes(event_log.read_new()) < len(content) / 20
    assert "_inner_records" not in get_executed_plan(records_df.where("line_no = 1"))


@pytest.mark.parametrize("endings", [["gz"], ["bz2", "csv", "gz"]])
def test_compressed_files_are_read_once(spark, event_log, tmp_path, endings):
    content = "".join(f'{i},"a\r\n{i}"\r\n' for i in range(5000)).encode()
    encoders = {"bz2": bz2.compress, "csv": bytes, "gz": gzip.compress}
    for extension in endings:
        (tmp_path / f"export.{extension}").write_bytes(encoders[extension](content))
    records_df = raw_files.read_records(spark, str(tmp_path))
    assert_records_match_reference(records_df, [content] * len(endings), first_id=1)

    task_metrics = [
        event["Task Metrics"]
        for event in event_log.read_new()
        if "Task Metrics" in event
    ]
    n_read = sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
    assert n_read == pytest.approx(content.count(b"\n") * len(endings), rel=0.01)


def test_single_line_mode_limits_unclosed_quote_to_one_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, '"open', line(), line()]))
    options = {"data_dir": None, "csv_path": f"{tmp_path}/a.csv"}
    assert column(ingest.load_csv_files(spark, **options), "reason") == ["bad_quoting"]
    single_line_df = ingest.load_csv_files(spark, **options, single_line=True).orderBy(
        "line_no"
    )
    assert column(single_line_df, "reason") == ["bad_quoting", None, None]


def test_every_record_is_loaded_or_rejected_with_first_failure_reason(spark, tmp_path):
    valid = line(name='"Zoë\r\nX"').encode()
    latin1 = line(name='Zoë"').encode("latin-1")
    contents = [
        b"\xef\xbb\xbf"
        + b"\r".join([HEADER.encode(), valid, b"", latin1, valid + b",", b'"a\nb']),
        f"{HEADER}\n{line()}".encode("utf-16"),
        b"just,this\n" + latin1,
        b"",
    ]
    rows = [{"file_id": i, "content": content} for i, content in enumerate(contents)]
    loaded_df = ingest.load_csv_files(
        spark, builders.write_tables(tmp_path, player_files=rows)
    )
    assert sorted(
        loaded_df.select("file_id", "line_no", "reason", "name", "goals").collect()
    ) == [
        (0, 2, None, "Zoë\r\nX", 10),
        (0, 4, "bad_encoding", None, None),
        (0, 5, "too_many_fields", None, None),
        (0, 6, "bad_quoting", None, None),
        (1, 2, "bad_header", None, None),
        (2, 2, "missing_column", None, None),
    ]


@pytest.mark.parametrize("single_line", [False, True])
def test_columns_are_matched_by_name_and_malformed_rows_quarantined(
    spark, exports, tmp_path, single_line
):
    features.features_from_csv(spark, exports, f"{tmp_path}/out", single_line)
    features_df = features.read_feature_table(spark, f"{tmp_path}/out")
    assert sorted(features_df.select("file_id", "goals", "assists").collect()) == [
        (1, 10, 1),
        (2, 20, 2),
    ]
    quarantine_df, files_df = (
        spark.read.parquet(f"{tmp_path}/out/{t}") for t in ("quarantine", "files")
    )
    (row,) = quarantine_df.join(files_df, "file_id").collect()
    assert (row.path[-5:], row.line_no, row.reason) == ("a.csv", 3, "too_many_fields")


def test_csv_scan_raises_on_malformed_records_unless_quarantined(
    spark, exports, tmp_path
):
    with pytest.raises(ValueError, match="too_many_fields in record 3 of file 1"):
        csv_files.csv_scan(spark, exports)
    scanned_df = csv_files.csv_scan(spark, exports, quarantine=f"{tmp_path}/refused")
    assert sorted(scanned_df.select("goals", "assists").collect()) == [
        ("10", "1"),
        ("20", "2"),
    ]
    assert spark.read.parquet(f"{tmp_path}/refused").count() == 1


@pytest.mark.parametrize("single_line", [False, True])
def test_large_file_is_split_across_tasks(spark, tmp_path, single_line):
    (tmp_path / "big.csv").write_text(
        "\n".join([HEADER, *(line(award=i) for i in range(2, 5000))])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        features.features_from_csv(
            spark, f"{tmp_path}/big.csv", f"{tmp_path}/out", single_line
        )
    assert len(list((tmp_path / "out" / "features").glob("*.csv"))) > 4
    features_df = features.read_feature_table(spark, f"{tmp_path}/out").select(
        "line_no", "award"
    )
    assert sorted(features_df.collect()) == [(i, i) for i in range(2, 5000)]


def test_feature_table_and_end_to_end_run_accept_raw_files(
    spark, exports, awkward_dir, tmp_path
):
    content = f"{HEADER}\n{line()}".encode()
    builders.append_table_file(
        tmp_path / "raw", "player_files", [{"file_id": 7, "content": content}]
    )
    assert column(
        features.build_feature_table(spark, f"{tmp_path}/raw"), "file_id"
    ) == [7]
    report = end_to_end.end_to_end_run(spark, awkward_dir, csv_path=exports)
    assert column(report, "feature_rows") == [2, 2, 2]

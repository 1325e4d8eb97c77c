import random
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from featurecast.runtime import scratch
from featurecast.runtime.frames import create_local_df
from featurecast.sources import csv_files, files, tables
from featurecast.sources.keyed_table import KeyedTable
from tests.support import settings


def create_key_value_df(spark, rows):
    return create_local_df(spark, rows, "k int, v string")


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=2)
    for version in range(7):
        updates = {
            k: rng.choice([None, f"v{version}"])
            for k in rng.sample(range(8), version % 5)
        }
        previous, expected = expected, expected | updates
        assert (
            dict(table.upsert(create_key_value_df(spark, updates.items())).collect())
            == updates
        )
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert version == 0 or dict(table.read_before(version).collect()) == previous
    assert len(list(tmp_path.glob("*-full"))) == 3


def test_superseded_folders_are_never_listed(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=1)
    table.upsert(create_key_value_df(spark, [(0, "v")]))
    with monkeypatch.context() as patched:
        patched.setattr(files, "finished_folders", Mock(side_effect=AssertionError))
        for key in range(1, 5):
            table.upsert(create_key_value_df(spark, [(key, "v")]))
        assert (table.read().count(), table.read_before(4).count()) == (5, 4)
    assert table.read_before(1).count() == 1


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.upsert(create_key_value_df(spark, [(1, "old")]))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS k", "if(id = 7, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert table.read().collect() == [(1, "old")]
    table.upsert(create_key_value_df(spark, [(1, "new")]))
    assert (table.read().collect(), table.last_version()) == ([(1, "new")], 1)


def test_upsert_evaluates_input_once_even_when_compacting(spark, tmp_path):
    """Evaluating a streaming micro-batch twice would rerun its stateful operators."""
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=1)
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    for _ in range(3):
        table.upsert(spark.range(5, numPartitions=1).mapInArrow(count_rows, "id long"))
    assert len(list(tmp_path.glob("*-full"))) == 2
    assert evaluated_rows.value == 15


def test_only_latest_version_can_be_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=0)
    for version, row in ((0, (1, "a")), (1, (2, "first attempt")), (1, (3, "replay"))):
        table.upsert(create_key_value_df(spark, [row]), version)
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(
            create_key_value_df(spark, [(1, "from a stream that lost its checkpoint")]),
            0,
        )
    assert sorted(table.read().collect()) == [(1, "a"), (3, "replay")]


def test_missing_table_has_no_version_and_raises_on_read(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "absent"), ["k"])
    assert table.last_version() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = f"{tmp_path}/new folder/state.json"
    files.write_json(spark, path, {"long": "x" * 1000})
    files.write_json(spark, path, {"é": [0.1, None]})
    assert files.read_json(spark, path) == {"é": [0.1, None]}


@pytest.mark.parametrize("write", [csv_files.csv_sink, tables.store])
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    unrelated_file = tmp_path / "out" / "notes.txt"
    for _ in range(2):
        write(spark.range(3), str(unrelated_file.parent))
    unrelated_file.write_text("keep")
    for path in (unrelated_file, unrelated_file.parent, tmp_path):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(path))
    assert unrelated_file.read_text() == "keep"


def test_materialize_coalesces_only_small_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000, numPartitions=3 * cores)
    coalesced_df = scratch.materialize(df)
    assert (coalesced_df.rdd.getNumPartitions(), coalesced_df.distinct().count()) == (
        cores,
        1000,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        assert scratch.materialize(df).rdd.getNumPartitions() == 3 * cores


def make_stub_session(master, conf):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    session = make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
    scratch.get_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session(master, {}))

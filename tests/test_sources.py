"""Tests for directory reads, the text file sink, shared scratch storage and the table store."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from nightlag.jobs.loading import load_logs
from nightlag.session import get_broadcast_threshold, run_concurrently
from nightlag.sources import filesystem, store
from nightlag.sources.files import list_files, read_files, with_file_contents
from nightlag.sources.scratch import (
    pin,
    get_shared_dir,
    short_lived_pins,
    unpin,
    write_table,
)
from nightlag.sources.sinks import write_text_files
from nightlag.sources.store import TableStore, Table
from nightlag.sources.tables import FILES_SCHEMA
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    settings,
    table,
    write_files,
)

NOTES_TABLE = Table("notes", "key string, value int", keys=("key",))
LINES = "folder string, file_name string, line_order int, line string"


def test_read_files_handles_special_characters_and_empty_files(spark, tmp_path):
    files = {
        "a b+c/É#1%41_logs.txt": "one\r\n\ttwo 日",
        "a b+c/empty #_logs.txt": "",
        "deep/er/x_stderr.txt": "e",
    }
    root = write_files(tmp_path, {**files, "top_logs.txt.1": "rotated"})
    os.utime(tmp_path / "a b+c/empty #_logs.txt", (86_400, 86_400))
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        rows_by_path = {row.file_path: row for row in read_files(spark, root).collect()}
    assert rows_by_path.keys() == {*files, f"{tmp_path.name}/top_logs.txt.1"}
    assert rows_by_path["a b+c/empty #_logs.txt"][1:] == (
        "a b+c",
        "empty #_logs.txt",
        datetime(1970, 1, 2),
        "",
    )
    jobs = ["É#1%41", "empty #", "x_stderr.txt"]
    assert_same_rows(
        load_logs(spark, root),
        [(path, job, None, files[path]) for path, job in zip(files, jobs)],
    )


def test_read_files_includes_hidden_and_glob_like_names(spark, tmp_path):
    files = {
        "a/_J_logs.txt": "j",
        "a/.K_logs.txt": "k",
        "_b/.c/d/e/L_logs.txt": "",
        "a/[x]{y}*.gz": "plain",
    }
    root = write_files(
        tmp_path, {**files, "a/_SUCCESS": "", "a/._J_logs.txt.crc": "sum"}
    )
    files_df = read_files(spark, root)
    assert files_df.dtypes == table(spark, FILES_SCHEMA, []).dtypes
    assert dict(collect_tuples(files_df.select("file_path", "body"))) == files
    assert collect_tuples(
        read_files(spark, f"{root}/a/_J_logs.txt").select("file_path", "body")
    ) == [("a/_J_logs.txt", "j")]


def test_opens_only_selected_files_and_fails_on_unreadable_file(spark, tmp_path):
    listing_df = list_files(
        spark, write_files(tmp_path, {"a/kept.txt": "k", "a/gone.txt": "g"})
    )
    files_df = with_file_contents(listing_df)
    (tmp_path / "a/gone.txt").unlink()
    assert "Python" not in get_physical_plan(files_df.drop("body"))
    paths_df = table(spark, "file_path string", [("a/kept.txt",)])
    for filtered_df in (
        files_df.filter("file_name = 'kept.txt'"),
        with_file_contents(listing_df.join(paths_df, "file_path", "left_semi")),
    ):
        assert collect_tuples(filtered_df.select("body")) == [("k",)]
    with pytest.raises(Exception, match="gone.txt"):
        files_df.collect()


def test_missing_directory_fails_read_files_but_yields_empty_logs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_files(spark, str(tmp_path / "absent"))
    assert (
        load_logs(spark, str(tmp_path / "absent")).count()
        == load_logs(spark, str(tmp_path)).count()
        == 0
    )


def test_text_sink_output_is_readable_from_any_ancestor_directory(
    spark, tmp_path, as_if_large
):
    line_counts = {
        ("long #+%=", "list.txt"): 200,
        ("long", "map.json"): 200,
        ("short", "list.txt"): 3,
    }
    lines = [
        (*file_key, n, f"é {n}")
        for file_key, count in line_counts.items()
        for n in range(count)
    ]
    lines_df = table(
        spark,
        "folder string, file_name string, line_order int, line string",
        reversed(lines),
    )
    write_text_files(lines_df, str(tmp_path / "out"))
    for root, prefix in ((tmp_path / "out", ""), (tmp_path, "out/")):
        file_rows = sorted(read_files(spark, str(root)).collect())
        for file_key, count in line_counts.items():
            parts = [
                row for row in file_rows if (row.folder, row.file_name) == file_key
            ]
            assert parts[0].file_path == prefix + "/".join(file_key)
            assert "".join(part.body for part in parts) == "".join(
                f"é {n}\n" for n in range(count)
            )
            assert (len(parts) > 1) == (file_key == ("long #+%=", "list.txt"))


def test_text_sink_matches_spark_partition_layout_without_sidecar_files(
    spark, tmp_path
):
    names = [
        None,
        "é 日",
        *(f"a{chr(code)}b" for code in range(1, 128) if not chr(code).isalnum()),
    ]
    lines_df = table(
        spark,
        LINES,
        [
            (name, "list.txt", n, line)
            for name in names
            for n, line in enumerate(["x", None])
        ],
    )
    write_text_files(lines_df, str(tmp_path / "own"))
    lines_df.drop("line_order").coalesce(1).write.partitionBy(
        "folder", "file_name"
    ).text(str(tmp_path / "plain"))

    def read_part_files(root):
        return {
            part.parent.relative_to(root): part.read_bytes()
            for part in root.glob("*/*/part-*.txt")
        }

    assert read_part_files(tmp_path / "own") == read_part_files(tmp_path / "plain")
    assert len(list(tmp_path.glob("own/*/*/*"))) == len(names)
    assert sorted(os.listdir(tmp_path)) == ["own", "plain"]


def test_text_sink_commits_atomically_and_does_not_overwrite(spark, tmp_path):
    lines_df = table(
        spark, LINES, [("a", "list.txt", 1, "x"), ("b" * 5000, "list.txt", 1, "y")]
    )
    with pytest.raises(Exception, match="too long"):
        write_text_files(lines_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    write_text_files(lines_df.limit(0), str(tmp_path / "out"))
    assert (tmp_path / "out/_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_text_files(lines_df.limit(1), str(tmp_path / "out"))


def test_pin_writes_to_shared_directory_and_reports_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16KB"}):
        assert get_broadcast_threshold(spark) == 16_384
        small = pin(spark.range(10))
        large = pin(spark.range(100_000))
        assert (
            small.count,
            small.fits_broadcast,
            large.count,
            large.fits_broadcast,
        ) == (10, True, 100_000, False)
    assert small.path.startswith(get_shared_dir(spark))


def test_short_lived_pins_removes_only_pins_created_in_scope(spark):
    outer_pin = pin(spark.range(1))
    with short_lived_pins(spark):
        (scoped_pin,) = run_concurrently(spark, lambda: pin(spark.range(1)))
        assert scoped_pin.rows.count() == 1
    assert not filesystem.exists(spark, scoped_pin.path)
    assert outer_pin.rows.count() == pin(spark.range(1)).rows.count() == 1


def test_unpin_removes_only_pinned_tables(spark, tmp_path):
    pinned = pin(spark.range(1))
    output = write_table(spark.range(1), str(tmp_path / "output"))
    unpin(pinned, output)
    assert [filesystem.exists(spark, result.path) for result in (pinned, output)] == [
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_spark)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


@pytest.mark.parametrize("partitioning", [None, "coalesce(ascii(key), 0)"])
def test_layer_compaction_preserves_upserts_deletes_and_appends(
    spark, tmp_path, monkeypatch, partitioning
):
    notes_table = replace(NOTES_TABLE, partitioning=partitioning)
    monkeypatch.setattr(store, "MAX_LAYERS", 3)
    table_store, expected = TableStore(spark, str(tmp_path)), []
    changes = [
        ([("a", 1), ("a", 1), ("b", 2), (None, 3)], None),
        ([("a", 4), (None, 5)], None),
        ([("c", 6)], ["b", "c"]),
        ([("b", 7)], None),
        ([], [None]),
    ]
    for rows, keys in changes:
        with table_store.change() as txn:
            keys_df = keys and table(spark, "key string", [(key,) for key in keys])
            txn.upsert(notes_table, table(spark, NOTES_TABLE.schema, rows), keys_df)
            txn.append(notes_table, table(spark, "other int, key string", [(0, "a")]))
        replaced_keys = keys or [key for key, _ in rows]
        expected = (
            [row for row in expected if row[0] not in replaced_keys]
            + rows
            + [("a", None)]
        )
        assert_same_rows(table_store.read(notes_table), expected)
    assert len(table_store.current().layers[NOTES_TABLE.name]) == 3
    unused_dirs = [Path(path).name for path in table_store.unused_folders(notes_table)]
    assert unused_dirs and not any(
        name in file
        for name in unused_dirs
        for file in table_store.read(notes_table).inputFiles()
    )


def test_small_upserts_do_not_rewrite_base_layer(spark, tmp_path):
    with TableStore(spark, str(tmp_path)).change() as txn:
        txn.replace(
            NOTES_TABLE,
            table(spark, NOTES_TABLE.schema, [(str(key), 0) for key in range(100)]),
        )
        base_layer = txn.layers[NOTES_TABLE.name][0]
        for key in range(20):
            txn.upsert(NOTES_TABLE, table(spark, NOTES_TABLE.schema, [(str(key), 1)]))
        assert (
            txn.layers[NOTES_TABLE.name][0] is base_layer
            and len(txn.layers[NOTES_TABLE.name]) <= store.MAX_LAYERS
        )
        assert_same_rows(
            txn.read(NOTES_TABLE), [(str(key), int(key < 20)) for key in range(100)]
        )


def test_mostly_stale_base_layer_is_rewritten(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    with TableStore(spark, str(tmp_path)).change() as txn:
        for value in range(3):
            txn.upsert(
                NOTES_TABLE,
                table(
                    spark, NOTES_TABLE.schema, [(str(key), value) for key in range(20)]
                ),
            )
        assert len(txn.layers[NOTES_TABLE.name]) == 1
        assert_same_rows(txn.read(NOTES_TABLE), [(str(key), 2) for key in range(20)])


def test_appends_are_compacted_into_fewer_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "APPENDS_PER_FOLDER", 3)
    for value in range(8):
        with TableStore(spark, str(tmp_path)).change() as txn:
            txn.append(NOTES_TABLE, table(spark, NOTES_TABLE.schema, [("a", value)]))
    stored_df = TableStore(spark, str(tmp_path)).read(NOTES_TABLE)
    assert_same_rows(stored_df, [("a", value) for value in range(8)])
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 4


def test_first_committer_wins_for_concurrent_transactions(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), table_store.change() as slower_txn:
        slower_txn.append(
            NOTES_TABLE, table(spark, NOTES_TABLE.schema, [("slower", 1)])
        )
        with table_store.change() as faster_txn:
            faster_txn.append(
                NOTES_TABLE, table(spark, NOTES_TABLE.schema, [("faster", 1)])
            )
    assert collect_tuples(table_store.read(NOTES_TABLE)) == [("faster", 1)]

"""Test that compaction copies the routed table's rows into fewer files and that routing can resume on the copy."""

from datetime import date
from pathlib import Path

import pytest

from promptmeter.maintenance.compaction import CompactionError, compact_routed
from promptmeter.plans.ingestion import compacted_routed_copy, route_entries_to_tables
from promptmeter.plans.inputs import ROUTED_PATH_SETTING
from promptmeter.session import session_settings
from promptmeter.sources.appends import AppendTable
from promptmeter.sources.routed import read_routed
from tests.support.compare import assert_matches_statement, assert_same_table, rows
from tests.support.faults import stopping_after
from tests.support.logs import make_entry


def read_directory_files(path: str) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}


def test_routing_resumes_on_compacted_copy_after_interrupted_batch(
    spark, deliver, output, tmp_path
):
    search = make_entry("Search")
    compacted_path = str(tmp_path / "copy")
    route_entries_to_tables(
        spark, deliver(log_entries=[search, make_entry("GetNotebook", None)]), output
    )
    folder = deliver(log_entries=[search])
    with stopping_after(AppendTable, "append"):
        route_entries_to_tables(spark, folder, output)

    original_files = read_directory_files(output)
    with session_settings(spark, {ROUTED_PATH_SETTING: output}):
        assert set(rows(compacted_routed_copy(spark, folder, compacted_path))) == {
            ("assistant", "search", date(2025, 3, 3), 2, 2, 2, 1),
            ("notebook", "getnotebook", None, 1, 1, 1, 1),
        }
    assert read_directory_files(output) == original_files
    updated_df = route_entries_to_tables(
        spark, deliver(log_entries=[make_entry("Search")]), compacted_path
    )
    assert_matches_statement(updated_df, "route_entries_to_tables", folder)


def test_compaction_publishes_only_complete_copies_and_never_overwrites(
    spark, deliver, output, tmp_path
):
    route_entries_to_tables(
        spark, deliver(log_entries=[make_entry("Search")] * 2), output
    )
    compacted_path = str(tmp_path / "copy")
    original_append = AppendTable.append
    with stopping_after(AppendTable, "append"):
        compact_routed(spark, output, compacted_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(
            AppendTable,
            "append",
            lambda table, df, name: original_append(table, df.limit(1), name),
        )
        compact_routed(spark, output, compacted_path)
    assert not Path(compacted_path).exists()

    compact_routed(spark, output, compacted_path)
    assert_same_table(read_routed(spark, compacted_path), read_routed(spark, output))
    with pytest.raises(FileExistsError):
        compact_routed(spark, output, compacted_path)

"""Tests for atomic multi-table updates, shared scratch storage and its cleanup."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from tollbook.sources.location import Location
from tollbook.sources.scratch import materialize, scratch_folder, scratch_scope


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_move_replaces_file_when_plain_rename_fails(spark, tmp_path):
    (tmp_path / "new").write_text("new")
    (tmp_path / "old").write_text("old")
    folder = Location(spark, str(tmp_path))
    new_file = folder / "new"
    new_file._system = Mock(wraps=new_file._system, rename=lambda source, target: False)
    new_file.move_to(folder / "old", replace=True)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "old": "new"
    }


def test_scratch_scope_removes_only_its_own_folders(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "test").inputFiles()[0].removeprefix("file://")
        )

    outer_file = write_scratch_file()
    with scratch_scope():
        inner_file = write_scratch_file()
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")

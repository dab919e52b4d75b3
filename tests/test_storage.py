from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tidegauge.session import session_settings
from tidegauge.storage import (
    CHECKPOINT_SETTING,
    SharedPath,
    encode_folder_name,
    materialize,
    scratch_folder,
    shared_root,
)


def test_materialize_writes_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(root in file for file in files)


def test_shared_root_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_root_creates_and_reuses_directory_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        shared_root(session) == shared_root(session) == checkpoint_dirs[1]
        and Path(checkpoint_dirs[1]).is_dir()
    )


def test_scratch_folder_is_removed_after_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark, "trial") as folder:
        SharedPath(spark, f"{folder}/note").write_text("é")
        assert SharedPath(spark, f"{folder}/note").read_text() == "é"
        raise KeyError
    local_path = Path(folder.removeprefix("file:"))
    assert local_path.parent.exists() and not local_path.exists()


def test_encoded_folder_names_are_unique_and_path_safe():
    names = [
        encode_folder_name(label)
        for label in [
            "daily",
            "Daily",
            "../daily",
            "_daily",
            "a/b",
            "a_b",
            "",
            "*",
            "x" * 999,
        ]
    ]
    assert len(set(names)) == len(names)
    assert all(
        name[0].isalnum() and len(name) < 70 and not set(name) & set("/.*")
        for name in names
    )


def test_session_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "any.setting": "1"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf

"""Tests for shared storage, file operations and session configuration."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException

from tripflow import storage
from tripflow.session import temporary_settings
from tripflow.sources.database import URL_SETTING, Database
from tripflow.streaming.state import running_sum


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a minimal SparkSession stub with the given master and configuration."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        storage.create_scratch_dir(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    path = str(tmp_path / "run[1]")
    saved_df = storage.save(spark.range(3), path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        storage.save(spark.range(5), path)
    assert saved_df.count() == 3


def test_overwrite_output_replaces_previous_output(spark, tmp_path):
    for count in (3, 5):
        assert (
            storage.overwrite_output(spark.range(count), str(tmp_path / "out")).count()
            == count
        )


@pytest.mark.parametrize(
    ("held", "target"),
    [("notes.txt", ""), ("notes.txt", "notes.txt"), ("a/part-0.parquet", "")],
)
def test_overwrite_output_rejects_path_with_unrelated_files(
    spark, tmp_path, held, target
):
    existing_file = tmp_path / held
    existing_file.parent.mkdir(exist_ok=True)
    existing_file.write_text("precious")
    with pytest.raises(FileExistsError, match="no earlier output"):
        storage.overwrite_output(spark.range(1), str(tmp_path / target))
    assert existing_file.read_text() == "precious"


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        storage.get_shared_dir(make_stub_session("local[2]", {}))
        == f"file:{storage.get_local_temp_dir()}"
    )
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert storage.get_shared_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_stub_session("yarn", {}))


def test_database_url_is_required_on_a_cluster():
    configured_session = make_stub_session("yarn", {URL_SETTING: "jdbc:example"})
    assert Database.of_session(configured_session).url == "jdbc:example"
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.of_session(make_stub_session("yarn", {}))


def test_temporary_folder_cleans_up_on_error_and_preserves_siblings(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(ZeroDivisionError):
        with storage.temporary_folder(spark, "test", inside=str(tmp_path)) as temp_dir:
            Path(temp_dir, "file").touch()
            raise ZeroDivisionError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        storage.write_text_file(spark, str(tmp_path / name), name)
    with pytest.raises(FileExistsError):
        storage.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert storage.read_text_file(spark, str(tmp_path / "b")) == "b"


def test_temporary_settings_restores_session_conf(spark):
    original_conf = spark.conf.getAll
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "example.unset": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)([1, 2], 3))"
    worker = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(running_sum),
        capture_output=True,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=False,
    )
    assert worker.stdout.strip() == b"6", worker.stderr

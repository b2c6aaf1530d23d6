"""Tests for scratch directories and file system operations."""

from types import SimpleNamespace
from unittest import mock

import pytest

from fragboard import workspace
from fragboard.queries import boards, daily_runs, game_stats, models
from fragboard.session import run_concurrently
from fragboard.sources.files import Location
from tests.support import read_visible_files, write_text


def make_session_without_scratch_dir(master: str, fs_scheme: str):
    session = mock.Mock(conf={})
    session.sparkContext = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session._jsc.hadoopConfiguration.return_value = {
        "hadoop.tmp.dir": "/tmp/hadoop-team"
    }
    path = getattr(session._jvm, "org.apache.hadoop.fs.Path")()
    path.getFileSystem().getUri().getScheme.return_value = fs_scheme
    return session


def test_materialize_writes_to_configured_shared_dir(spark):
    (file,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert f"{workspace.shared_folder(spark).removeprefix('file:')}/fragboard-" in file


def test_scratch_scope_deletes_only_its_own_dirs(spark):
    def create_scratch_dir() -> Location:
        return Location(spark, workspace.create_scratch_folder(spark, "test"))

    outer_dir = create_scratch_dir()
    with workspace.scratch_scope():
        scoped_dirs = [
            create_scratch_dir(),
            *run_concurrently(spark, create_scratch_dir, create_scratch_dir),
        ]
        assert all(scratch_dir.exists() for scratch_dir in scoped_dirs)
    assert not any(scratch_dir.exists() for scratch_dir in scoped_dirs)
    assert outer_dir.exists() and create_scratch_dir().exists()


def test_materialize_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(workspace.materialize(spark.range(3).coalesce(1)))
        return intermediate_dfs[0].filter("id > 0")

    assert workspace.materialize_result(build_result).count() == 2
    assert not any(
        Location(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


@pytest.mark.parametrize("query", [daily_runs.process_day, game_stats.player_pools])
def test_query_keeps_only_scratch_dir_backing_its_result(
    spark, lone_dir, tmp_path, query
):
    workspace.ship_package(spark)
    with mock.patch.object(workspace, "shared_folder", return_value=str(tmp_path)):
        assert query(spark, lone_dir).count() == 1
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize(
    "query",
    [
        boards.top_matches_with_player,
        boards.top_match_scoreboards,
        game_stats.operator_pair_lift,
        game_stats.outlier_players,
        models.predict_kills,
        models.predict_player_return,
        models.recommend_operators,
        models.cluster_play_styles,
        models.screened_daily_boards,
    ],
)
def test_analytics_query_leaves_only_its_result_in_scratch_space(
    spark, lone_dir, tmp_path, query
):
    workspace.ship_package(spark)
    with mock.patch.object(workspace, "shared_folder", return_value=str(tmp_path)):
        result_df = query(spark, lone_dir)
    (result_dir,) = tmp_path.iterdir()
    assert spark.read.parquet(str(result_dir)).columns == result_df.columns


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_on_local_file_system_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_session_without_scratch_dir(master, "file"))


@pytest.mark.parametrize(
    ("master", "file_system"), [("local[2]", "file"), ("yarn", "hdfs")]
)
def test_local_or_hdfs_session_falls_back_to_hadoop_tmp_dir(master, file_system):
    session = make_session_without_scratch_dir(master, file_system)
    assert workspace.shared_folder(session) == "/tmp/hadoop-team"


def test_make_temporary_folder_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()


def test_publish_overwrites_target_when_rename_fails(spark, tmp_path):
    staged_file = Location(spark, write_text(tmp_path / "draft", ["new"]))
    target_file = Location(spark, write_text(tmp_path / "report.txt", ["old"]))
    staged_file._file_system = SimpleNamespace(
        rename=lambda *_: False, getUri=staged_file._file_system.getUri
    )
    staged_file.publish_as(target_file)
    assert read_visible_files(tmp_path) == {"report.txt": b"new\n"}

"""Tests for Spark session configuration and shared folders."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordertrail.folders import Folder, create_scratch_folder, shared_root
from ordertrail.operators.frames import materialize, materialized
from ordertrail.session import configure_session, map_concurrently


def test_configure_session_sets_utc_and_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    configure_session(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.adaptive.enabled") == "false"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(create_scratch_folder(spark)).parent == Path(checkpoint_dir)
    assert {
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_materialized_cleans_up_only_its_own_files_on_error(spark):
    retained_df = materialize(spark.range(2))
    with pytest.raises(InterruptedError), materialized(spark.range(3)) as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parents[1]
        assert temp_dir.exists() and temp_df.count() == 3
        raise InterruptedError
    assert not temp_dir.exists()
    assert retained_df.count() == 2


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_published_file_is_never_overwritten(spark, folder):
    output_folder = Folder(spark, folder)
    output_folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        output_folder.publish_text("commit", "second")
    assert output_folder.read_text("commit") == "first"


def test_map_concurrently_returns_results_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda size: spark.range(size).count(), [1, 2]) == {
        1: 1,
        2: 2,
    }
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])

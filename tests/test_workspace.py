from types import SimpleNamespace

import pytest

from assentry.workspace import (
    cached,
    materialize,
    create_temp_folder,
    session_settings,
    get_shared_folder,
)


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs://shared/checkpoints"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_temp_folder_is_unique_per_call(spark):
    assert create_temp_folder(spark, "run") != create_temp_folder(spark, "run")


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = materialize(spark.range(5))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_settings_are_restored_and_cache_is_released_on_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "assentry.test.unset": "x"}
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with pytest.raises(KeyError), session_settings(spark, settings), cached(
        spark.range(7)
    ) as df:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3" and df.is_cached
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings
    assert not df.is_cached

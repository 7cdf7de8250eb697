import pytest

from ordermill import scratch
from ordermill.session import run_concurrently, tune_shuffle_partitions

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_input_unless_explicitly_configured(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, lambda: 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == "8"
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    tune_shuffle_partitions(session, lambda: 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_SETTING) == "4096"


def test_scratch_path_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="a folder that all executors share"):
        scratch.scratch_path(spark, "test")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]

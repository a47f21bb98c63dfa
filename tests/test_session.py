import time
from types import SimpleNamespace

import pytest

from ordermart import session
from tests.support import SimulatedJobFailure


def make_fake_cluster_session(conf):
    """Return a stub cluster session with only the attributes `get_shared_dir` uses."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_fake_cluster_session(
        {session.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert session.new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/ordermart-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(make_fake_cluster_session({}))


def test_defaults_do_not_override_user_config(spark):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.configure(user_session)
    assert user_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert user_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def fail():
        raise SimulatedJobFailure

    def finish_after_delay():
        time.sleep(0.3)
        finished.append(True)

    with pytest.raises(SimulatedJobFailure):
        session.run_concurrently(spark, fail, finish_after_delay)
    assert finished

"""Where jobs write: the shared folder from the session and fresh folders below it."""

from __future__ import annotations

from reelstats.session import ensure_checkpoint_dir, new_output_dir, shared_dir


def test_shared_dir_follows_the_session_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")


def test_output_folders_are_new_and_below_the_shared_folder(spark):
    a, b = new_output_dir(spark, "report"), new_output_dir(spark, "report")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/") and b.startswith(shared_dir(spark) + "/")


def test_checkpoints_go_to_the_shared_folder(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10

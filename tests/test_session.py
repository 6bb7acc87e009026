"""Working folders live under the session's checkpoint folder."""

from faresight.session import checkpoint_root, use_utc, work_dir


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/faresight/job-")


def test_use_utc_pins_the_session_zone(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"

from civitas.session import checkpoint_dir, work_dir


def test_shared_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_dir(spark).rstrip("/") + "/civitas/job/")

from gustline.session import new_table_name, new_workspace, shared_root, stage


def test_shared_root_is_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_workspace(spark, "run"), new_workspace(spark, "run")
    assert first.startswith(root) and second.startswith(root) and first != second
    assert new_table_name("h") != new_table_name("h")


def test_stage_writes_once_under_the_shared_folder(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "n int, s string")
    staged = stage(df, "probe")
    assert sorted(map(tuple, staged.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert all(shared_root(spark).split(":", 1)[-1].lstrip("/") in f for f in staged.inputFiles())

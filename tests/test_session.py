from equimetrics.session import fresh_dir, new_run_id, shared_root


def test_work_folders_live_under_the_sessions_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_run_ids_sort_in_start_order():
    ids = [new_run_id() for _ in range(50)]
    assert ids == sorted(ids)

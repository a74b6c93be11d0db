"""The physical plans: pruned scans, pushed filters, one parse per record, no Python in the hot path."""

from gustline.plans import history, messages


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_scan_reads_one_column(spark, data_root):
    text = plan_text(history.run_existing_keys(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<localtime:string>" in text


def test_anti_join_pushes_not_null_to_history_scan(spark, data_root):
    text = plan_text(history.run_new_records(spark, f"{data_root}/sf0.001"))
    assert "IsNotNull(localtime)" in text


def test_one_json_parse_per_record(spark, data_root):
    """Every field comes from the same full-schema parse, which is evaluated once per row."""
    import re

    df = messages.run_flag_threshold(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    parses = set(re.findall(r"from_json\((StructField\([^)]*\)(?:, StructField\([^)]*\))*)", text))
    assert len(parses) == 1 and "localtime" in next(iter(parses)) and "wind_mph" in next(iter(parses))


def test_newest_row_is_partially_aggregated(spark, data_root):
    text = plan_text(messages.run_latest_record(spark, f"{data_root}/sf0.001"))
    assert "partial_max" in text


def test_outbox_check_reads_one_run_and_batch_span(spark, scratch):
    from pyspark.sql import functions as F

    from gustline.sources.stores import create_outbox_table, read_store

    table = create_outbox_table(spark, "o_pruned", f"{scratch}/o")
    sliced = read_store(spark, table).where((F.col("run_name") == "r") & F.col("batch_id").between(5, 9))
    pushed = plan_text(sliced)
    pushed = pushed[pushed.index("PushedFilters"):]
    assert "EqualTo(run_name,r)" in pushed and "GreaterThanOrEqual(batch_id,5)" in pushed


def test_hot_key_is_split_in_dedup_join(spark):
    """One key holding a third of the rows: adaptive execution splits its join partition."""
    from pyspark.sql import functions as F

    from gustline.operators.dedup import new_records

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 300_000
        batch = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit("2026-05-01 10:00:00"))
             .otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("localtime"),
            F.col("id").cast("double").alias("wind_mph"))
        history = spark.range(0, n, 7).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("localtime"))
        kept = new_records(batch, history)
        execution = kept._jdf.queryExecution()
        rows = execution.toRdd().count()
        hot = n // 3 + (1 if n % 3 else 0)
        stored = len([i for i in range(0, n, 7) if i % 3 != 0])
        assert rows == n - stored and rows > hot
        assert "skew=true" in execution.executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

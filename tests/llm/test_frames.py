from pyspark.sql.functions import count, spark_partition_id

from rinkcast.llm.frames import (
    NARROW_ROWS_CONF,
    store,
    use_small_buffers,
    join_group_summary,
)


def test_skewed_join_is_balanced_across_partitions(spark, many_partitions, monkeypatch):
    monkeypatch.setattr("rinkcast.llm.frames.MAX_HOT_GROUPS", 10)
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    summary_df = store(
        df.where("key != 1").groupBy("key").agg(count("*").alias("n_rows"))
    )
    joined_df = join_group_summary(df, summary_df, ["key"], ["id"])
    result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf.n_rows.fillna(0).value_counts().to_dict() == {
        1: 5999,
        3000: 3000,
        0: 1,
    }
    assert result_pdf.task.value_counts().max() < 1.2 * 9000 / 8


def test_store_preserves_session_config(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    assert store(spark.range(5).distinct()).count() == 5
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )


def test_small_buffer_config_persists_after_store_and_respects_user_overrides(
    spark, configure
):
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    vectored_io_key = "parquet.hadoop.vectored.io.enabled"
    configure({batch_size_key: "64m", vectored_io_key: "true"})
    spark.conf.unset(batch_size_key)
    store(spark.range(5))
    use_small_buffers(spark)
    store(spark.range(5))
    assert (spark.conf.get(batch_size_key), spark.conf.get(vectored_io_key)) == (
        "4m",
        "true",
    )


def test_narrow_rows_config_limits_batch_size_and_is_reverted(spark, configure):
    (batch_size_key,) = NARROW_ROWS_CONF
    configure({batch_size_key: "8m"})
    df = spark.range(25_000, numPartitions=1)
    first_rows_df = df.mapInArrow(
        lambda batches: (batch[:1] for batch in batches), "id long"
    )
    assert [row.id for row in store(first_rows_df, NARROW_ROWS_CONF).collect()] == [
        0,
        10_000,
        20_000,
    ]
    assert spark.conf.get(batch_size_key) == "8m"

"""Physical plan checks: no row-at-a-time Python, broadcast blocklists, pruned scans."""

import oracle
from melodex.plans import genres, listening


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_broadcasts_the_blocklist_and_prunes_columns(spark):
    df = listening.user_activity(spark, oracle.sf_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    full = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<user_id:string,song_id:string,play_count:int>" in full


def test_labelled_distinct_reuses_join_partitioning(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(genres.labelled_table(spark, oracle.sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above_join = plan[: plan.index("SortMergeJoin")]
    assert "HashAggregate" in above_join and "Exchange" not in above_join


def test_log_parsing_reads_only_needed_columns(spark):
    df = listening.effective_blocklist(spark, oracle.sf_dir("sf0.01"))
    full = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<log_file:string,line:string>" in full
    assert "PushedFilters: [IsNotNull(log_file)" in full and "StringStartsWith(log_file,accepted/)" in full

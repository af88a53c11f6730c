"""Tests that job results are unchanged after losing shuffle output, as on executor failure."""

from collections import Counter

import pytest

from crewledger.llm import jobs


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_groups,
        jobs.source_mix,
        jobs.token_id_files,
        jobs.packed_pieces,
        jobs.exact_duplicate_groups,
        jobs.repeated_passages,
        jobs.tokenizer_alignment,
    ],
)
def test_stage_recomputation_is_deterministic(spark, small_data, configure, job):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = job(spark, small_data)
    expected = Counter(result_df.collect())
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == expected

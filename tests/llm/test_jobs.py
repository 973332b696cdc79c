"""Tests for the corpus jobs: CLI execution, recovery from executor loss, and physical plans."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.repetition import drop_repetitive
from tallyhouse.session import session_settings
from tests.support import collect_rows
from tests.test_recovery import EXECUTOR_LOSS_INTERVAL_SECONDS, simulate_executor_loss
from tests.test_scale import get_physical_plan

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_job_runs_from_cli(spark, sample, target):
    main(["chat_texts", "--source", sample, "--output", target], spark)
    conversations = (
        queries.read_table(spark, sample, "conversations").select("conv_id").distinct()
    )
    assert collect_rows(spark.read.parquet(target), "conv_id") == collect_rows(
        conversations
    )


def test_jobs_recover_from_shuffle_loss_and_leave_only_arrow_batch_limit_set(
    spark, sample
):
    jobs = (
        queries.jaccard_groups,
        queries.repeated_passages,
        queries.shard_manifest,
        queries.document_token_counts,
    )
    original_settings = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        expected = list(pool.map(lambda job: collect_rows(job(spark, sample)), jobs))
        futures = [
            pool.submit(lambda job: collect_rows(job(spark, sample)), job)
            for job in jobs
        ]
        delay = EXECUTOR_LOSS_INTERVAL_SECONDS
        while not all(future.done() for future in futures):
            simulate_executor_loss(spark)
            time.sleep(delay := delay * 1.05)
    assert [future.result() for future in futures] == expected
    assert spark.conf.getAll == original_settings | {
        ARROW_BATCH_BYTES_KEY: str(4 << 20)
    }


def test_preserves_configured_arrow_batch_limit(spark, sample):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: "1000000"}):
        queries.repetition_verdicts(spark, sample)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1000000"


@pytest.mark.parametrize(
    "job",
    [queries.repetition_verdicts, queries.benchmark_overlap, queries.encoding_digests],
)
def test_row_wise_jobs_prune_columns_and_avoid_shuffles(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_filters_evaluate_python_udf_once(spark, sample):
    documents, benchmark = (
        queries.read_table(spark, sample, name) for name in ("documents", "benchmark")
    )
    for filtered_df in (
        drop_repetitive(documents),
        drop_contaminated(documents, benchmark),
    ):
        assert len(re.findall("ArrowEvalPython", get_physical_plan(filtered_df))) == 1

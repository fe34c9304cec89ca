"""Tests for the physical plan properties that let queries scale to large, skewed tables."""

import re
import subprocess
import sys
from collections import Counter
from functools import partial
from unittest import mock
from uuid import uuid4

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, spark_partition_id

from tests.support import LARGE_DATA_CONF, settings, values
from trimestra.operators import clipping, components
from trimestra.operators import ledger as ledger_rules
from trimestra.operators.ledger import clean_lines
from trimestra.operators.names import repair_names
from trimestra.operators.served import join_request_responses
from trimestra.operators.skew import null_safe_lookup_join
from trimestra.plans import analytics, ingestion, ledger, registry, serving
from trimestra.sources import decoding

NUM_ROWS = 300_000
MANY_PARTITIONS_CONF = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}
# Lower the AQE thresholds so that test-sized partitions are split as skewed.
SKEW_JOIN_CONF = MANY_PARTITIONS_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    rows_per_partition = Counter(dict(values(df.groupBy(spark_partition_id()).count())))
    assert rows_per_partition.total() >= NUM_ROWS
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize("operator", [clean_lines, repair_names])
def test_hot_tax_id_does_not_skew_partitions(spark, operator):
    constant_columns = (
        "archive_url member_name reg_ans vl_saldo_inicial vl_saldo_final cnpj".split()
    )
    lines_df = spark.range(NUM_ROWS).selectExpr(
        "id AS line_id",
        "string(id % 2) AS razao_social",
        "'2024-01-01' AS dt_registro",
        *(f"string(least(id + 1, 1)) AS {name}" for name in constant_columns),
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert largest_task_share(operator(lines_df).filter("razao_social = '0'")) < 0.2


def test_requests_for_hot_company_do_not_skew_partitions(spark):
    requests_df = spark.range(NUM_ROWS).selectExpr(
        "id AS request_id", "'r' AS route", "least(id, 9) AS registro_ans"
    )
    responses_df = spark.range(100).groupBy(col("id").alias("registro_ans")).count()
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            largest_task_share(join_request_responses(requests_df, "r", responses_df))
            < 0.2
        )


def test_join_to_aggregate_splits_hot_key(spark):
    skewed_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "least(id, 9) AS key", "md5(string(id)) AS text"
    )
    counts_df = spark.range(100).groupBy(col("id").alias("key")).count()
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = null_safe_lookup_join(skewed_df, counts_df, ["key"], "left").filter(
            "text != string(count)"
        )
        assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "query",
    [
        ingestion.select_latest_archives,
        ledger.clean_ledger,
        ledger.ledger_quality_report,
        ledger.recover_ids_by_tax_id,
        registry.clean_registry,
        analytics.above_mean_ranking,
        analytics.flag_above_mean,
        analytics.growth_common_endpoints,
        analytics.latest_quarters_side_by_side,
        analytics.top_growth_per_state,
        serving.paginate_mart,
        serving.saved_search_pages,
    ],
)
def test_no_python_udf_cross_join_forced_broadcast_or_global_window(
    spark, odd_dir, plan_of, query
):
    with settings(spark, LARGE_DATA_CONF):
        plan = plan_of(query(spark, odd_dir))
    assert not re.search("EvalPython|MapInArrow|Cartesian|Broadcast", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_entity_endpoints_scans_expenses_once(spark, odd_dir, plan_of):
    plan = plan_of(analytics.entity_endpoints(spark, odd_dir))
    assert plan.count("ReadSchema") == 1
    assert "cnpj" not in plan


def test_clean_ledger_prunes_description_column(spark, odd_dir, plan_of):
    assert "descricao" not in plan_of(ledger.clean_ledger(spark, odd_dir))


def test_clean_ledger_scans_twice_without_shuffling_lines(spark, odd_dir, plan_of):
    with mock.patch.object(
        ledger_rules, "materialize", wraps=ledger_rules.materialize
    ) as materialize_spy:
        final_plan = plan_of(ledger.clean_ledger(spark, odd_dir))
    plans = [
        final_plan,
        *(plan_of(call.args[0]) for call in materialize_spy.call_args_list),
    ]
    assert len(re.findall("ReadSchema.*vl_saldo_final", "".join(plans))) == 2
    assert "hashpartitioning" not in final_plan


def count_shuffled_rows(spark, action):
    """Return the total shuffle write records across all jobs triggered by ``action``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {s for job in jobs for s in job.stageIds}
    status_store = sc._jsc.sc().statusStore()
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "query",
    [
        partial(serving.search_mart, q="needle"),
        partial(serving.list_page, q="needle", page=1),
        serving.entity_history,
        serving.entity_summary,
    ],
    ids=["search", "listing", "history", "summary"],
)
def test_selective_request_shuffles_only_rows_of_matching_companies(spark, data, query):
    names = {company: uuid4().hex for company in range(3000)} | {7: "Needle"}
    data.add("entities", [(company, None, name) for company, name in names.items()])
    data.add_history({company: [company] * 8 for company in names})
    data.add("lookup_requests", [(1, None, "history", 7), (2, None, "summary", 7)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert (
            count_shuffled_rows(spark, lambda: query(spark, data.path).collect()[0])
            < len(names) + 99
        )


def test_lookup_filter_is_pushed_down_to_every_scan(spark, odd_dir, plan_of):
    plan = plan_of(serving.company_history(spark, odd_dir, 477))
    assert plan.count("EqualTo(registro_ans,477)") == plan.count("ReadSchema")


def test_top_growth_per_state_uses_partial_window_group_limit(spark, odd_dir, plan_of):
    assert "5, Partial" in plan_of(analytics.top_growth_per_state(spark, odd_dir))


def test_executor_functions_unpickle_without_package_installed():
    executor_funcs = [
        decoding.cut_archives,
        decoding.cut_csv_files,
        decoding.cut_and_parse,
    ]
    executor_funcs += [
        decoding.store_files,
        components._contract_edge_batches,
        clipping._sigma_clip_bins,
    ]
    script = "import pickle, sys; sys.modules['trimestra'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_funcs),
        check=True,
    )

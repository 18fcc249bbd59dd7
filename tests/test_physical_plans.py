"""Test physical plan properties that matter at scale: scans, shuffles and skew handling."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from erario.analysis.queries import top_spenders_by_function
from erario.audits.cleaning import clean_ledger
from erario.audits.reconciliation import unit_slip_candidates
from erario.audits.rows import repeated_statements
from erario.filings import versions
from erario.indicators import queries, reports
from erario.operators import balance
from erario.operators.balance import join_summary
from erario.operators.ledger import classify_accounts
from erario.plans.queries import (
    consolidate_extracts,
    publish_chart_datasets,
    publish_indicator_reports,
    publish_source_named_ledger,
    publish_spending_mart,
)
from erario.plans.source_named import control_totals, publish_source_named
from erario.schemas import MUNICIPALITIES
from erario.sources import catalog, extracts
from erario.sources.tables import read_table
from erario.sql_definitions import build_sql_definition
from tests.support.compare import assert_matches_sql, get_physical_plan, collect_rows
from tests.support.tables import (
    make_filing_rows,
    create_filings_df,
    create_ledger_df,
    make_ledger_row,
    override_spark_conf,
    write_data_folder,
)

# Simulate terabyte-scale planning on a few megabytes: disable auto-broadcast and lower the skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=8).select(
        key.alias("entity_code"), xxhash64("id").alias("line_no")
    )


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def test_execution_rate_uses_one_pruned_scan_and_no_join(spark, messy_dir):
    plan = get_physical_plan(queries.execution_rate(spark, messy_dir))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert "PushedFilters: [In(stage," in re.sub(r"IsNotNull\(\w+\), ", "", plan)
    assert (
        "struct<entity:string,stage:string,account:string,amount:decimal(18,2),year:int>"
        in plan
    )


def test_extract_parsing_uses_no_python_udfs_and_splits_each_line_once(
    spark, messy_dir
):
    chunks_df = extracts.read_extracts(read_table(spark, messy_dir, "extract_files"))
    plan = get_physical_plan(extracts.to_ledger_rows(extracts.extract_lines(chunks_df)))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("split(line#") == 1


def test_ledger_and_quarantine_come_from_one_parse(spark, messy_dir, written_plans):
    consolidate_extracts(spark, messy_dir)
    assert "".join(written_plans).count("split(line#") == 1


@pytest.mark.parametrize("publish", [publish_indicator_reports, publish_chart_datasets])
def test_publishing_scans_the_ledger_twice(spark, messy_dir, written_plans, publish):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        publish(spark, messy_dir)
    assert "".join(written_plans).count("/ledger.parquet") == 2


def test_top_spenders_apply_group_limit_before_shuffle_and_use_one_scan(
    spark, messy_dir
):
    plan = get_final_plan(top_spenders_by_function(spark, messy_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert plan.count("FileScan") == 1


def test_join_summary_splits_skewed_partition(spark):
    skewed_df = create_skewed_df(spark)
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            join_summary(
                skewed_df, skewed_df.groupBy("entity_code").count(), ["entity_code"]
            )
        )


@pytest.mark.parametrize(
    "filing_id",
    ["entity_code", "line_no"],
    ids=["one huge filing", "countless versions"],
)
def test_skewed_statement_is_not_shuffled_into_one_partition(spark, filing_id):
    code = col("entity_code")
    filing_columns = {
        "year": code % 2,
        "filing_id": col(filing_id),
        "filed_at": timestamp_seconds(code),
    }
    with override_spark_conf(spark, LARGE_DATA_CONF):
        current_df = versions.get_current_lines(
            create_skewed_df(spark).withColumns(filing_columns)
        )
        partition_ids = (
            current_df.withColumn("task", spark_partition_id()).toPandas().task
        )
    assert partition_ids.value_counts().max() < 10_000


def test_discrepancies_unrelated_to_unit_errors_do_not_trigger_ledger_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_KEYS", 2)
    amounts = [
        (700, 7),
        (7, 700),
        *((8 + Decimal(cents) / 100, 7) for cents in range(20)),
    ]
    rows = [
        make_ledger_row(code, amount=function_amount)
        for code, (function_amount, _) in enumerate(amounts)
    ]
    rows += [
        make_ledger_row(code, account="10.301 - Postos", amount=subfunction_amount)
        for code, (_, subfunction_amount) in enumerate(amounts)
    ]
    with override_spark_conf(spark, LARGE_DATA_CONF):
        candidates_df = unit_slip_candidates(create_ledger_df(spark, rows)).select(
            "entity_code", "corrected_amount"
        )
        assert "hashpartitioning" not in get_final_plan(candidates_df)
        assert sorted(collect_rows(candidates_df)) == [(0, 7), (1, 7)]


@pytest.fixture
def tasks(spark, monkeypatch):
    """Set the target to two rows per task and return a task count above the default parallelism."""
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 2)
    return spark.sparkContext.defaultParallelism + 3


def test_mart_scales_partitions_with_row_count_and_does_not_sort_facts(
    spark, tmp_path, monkeypatch, written_plans, tasks
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_KEYS", 1)
    data_dir = write_data_folder(
        tmp_path, ledger=[make_ledger_row(code) for code in range(tasks)] * 2
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        facts_df = publish_spending_mart(spark, data_dir)
        assert "Sort" not in get_final_plan(facts_df)
        assert sorted((row.entity_code, row.amount) for row in facts_df.collect()) == [
            (code, 2) for code in range(tasks)
        ]
    assert f", {tasks}), REPARTITION_BY_NUM" in written_plans[0]
    assert written_plans[0].count("Exchange") == 1


def test_cleaning_scales_partitions_with_row_count_and_shuffles_ledger_once(
    spark, tmp_path, written_plans, tasks
):
    ledger_df = create_ledger_df(
        spark, [make_ledger_row(code) for code in range(tasks)] * 2
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        result = clean_ledger(
            ledger_df,
            spark.createDataFrame([(1, "One", "AA")], MUNICIPALITIES),
            str(tmp_path),
        )
    assert result.row_counts == {"kept": 1, "rejected": tasks - 1, "repeated": tasks}
    assert f", {tasks}), REPARTITION_BY_NUM" in written_plans[-1]
    assert written_plans[-1].count("Exchange hashpartitioning") == 1


def test_duplicate_count_scales_partitions_with_row_count_and_skips_map_side_aggregation(
    spark, written_plans, tasks
):
    duplicates_df = repeated_statements(
        create_ledger_df(spark, [make_ledger_row(code) for code in range(tasks)] * 2)
    )
    assert sorted(collect_rows(duplicates_df)) == [
        (code, 2024, 1, 2, 1) for code in range(tasks)
    ]
    _, scan_plan = written_plans[-1].split(f", {tasks}), REPARTITION_BY_NUM")
    assert "Aggregate" not in scan_plan


def test_filing_deduplication_scales_partitions_with_row_count_and_avoids_sort_merge_join(
    spark, tasks
):
    rows = [
        row
        for code in range(tasks)
        for row in make_filing_rows(code, 1, [make_ledger_row(code)])
    ]
    with override_spark_conf(spark, LARGE_DATA_CONF):
        current_df = versions.get_current_lines(create_filings_df(spark, rows * 2))
        plan = get_final_plan(current_df)
        assert sorted(row.entity_code for row in current_df.collect()) == list(
            range(tasks)
        )
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("output", ["{}/it's 50% público/", "file://{}/out"])
def test_control_totals_share_one_scan_for_table_and_its_parquet_directory(
    spark, tmp_path, output
):
    blank_row = make_ledger_row(None, 2023, entity="", account=None, amount=None)
    data_dir = write_data_folder(
        tmp_path, ledger=[blank_row, *[make_ledger_row(entity=' São "X",\n')] * 2]
    )
    totals_df = publish_source_named_ledger(spark, data_dir, output.format(tmp_path))
    plan = get_final_plan(totals_df)
    assert plan.count("FileScan parquet") == plan.count("FileScan csv") == 1
    assert_matches_sql(
        totals_df, build_sql_definition("publish_source_named_ledger"), data_dir
    )


def test_control_totals_are_computed_separately_for_table_backed_by_other_files(
    spark, tmp_path
):
    def publish(name, rows):
        paths = str(tmp_path / name / "csv"), str(tmp_path / name / "parquet")
        return publish_source_named(
            classify_accounts(create_ledger_df(spark, rows)),
            *paths,
            catalog.unique_table_name(),
        )

    targets = publish("new", [make_ledger_row()] * 2) | {
        "table": publish("old", [make_ledger_row()])["table"]
    }
    assert dict(
        collect_rows(control_totals(targets).select("target", "row_count"))
    ) == {"csv": 2, "parquet": 2, "table": 1}


def test_control_totals_sum_string_lengths_as_integers_and_extreme_values_exactly(
    spark, tmp_path
):
    extreme_row = make_ledger_row(
        2**63 - 1, entity="São 😀", population=-(2**63), amount="9999999999999999.99"
    )
    data_dir = write_data_folder(
        tmp_path,
        ledger=[
            extreme_row,
            extreme_row,
            make_ledger_row(None, 2023, entity="", state=None),
        ],
    )
    totals_df = publish_source_named_ledger(spark, data_dir)
    assert_matches_sql(
        totals_df, build_sql_definition("publish_source_named_ledger"), data_dir
    )
    assert "partial_sum(length(" in get_physical_plan(totals_df)

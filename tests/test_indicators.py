"""Test indicators and charts against hand-computed results for a small ledger."""

from dataclasses import replace

import pytest

from erario.indicators import charts, reports
from erario.operators.ledger import classify_accounts
from erario.settings import ReportSettings
from erario.vocabulary import COMMITTED, PAID, TOTAL_LABELS
from tests.support.compare import collect_rows
from tests.support.tables import EDUCATION, HEALTH, create_ledger_df, make_ledger_row

A = "Prefeitura Municipal de Alfa - AA"
B = "Prefeitura Municipal do Beta - BB"
C = "Prefeitura Municipal de Gama - CC"
POPULATION = {A: 100, B: 200, C: 0}
BASIC = "10.301 - Atenção Básica"
HOSPITAL = "10.302 - Assistência Hospitalar"
SETTINGS = ReportSettings(min_entities=3, expected_entities=3, focus="Alfa")

ROWS = [
    make_ledger_row(
        1, year, stage, account, amount, entity=entity, population=POPULATION[entity]
    )
    for entity, year, stage, account, amount in [
        (A, 2023, COMMITTED, HEALTH, 100),
        (A, 2023, PAID, HEALTH, 50),
        (A, 2024, COMMITTED, HEALTH, 1000),
        (A, 2024, PAID, HEALTH, 900),
        (A, 2024, COMMITTED, EDUCATION, 200),
        (B, 2024, COMMITTED, HEALTH, 400),
        (B, 2024, PAID, HEALTH, 300),
        (B, 2024, PAID, HEALTH, 108),
        (B, 2024, COMMITTED, EDUCATION, 100),
        (B, 2024, PAID, EDUCATION, None),
        (C, 2024, COMMITTED, EDUCATION, 0),
        (C, 2024, PAID, EDUCATION, 10),
        (A, 2024, PAID, BASIC, 500),
        (A, 2024, PAID, HOSPITAL, 350),
        (B, 2024, PAID, HOSPITAL, 408),
        (A, 2024, PAID, "FU10 - Demais Subfunções", 50),
        (A, 2024, PAID, TOTAL_LABELS[0], 900),
        (A, 2025, COMMITTED, HEALTH, 10),
        (A, 2025, PAID, HEALTH, 10),
    ]
]


@pytest.fixture(scope="module", params=["as delivered", "classified and shuffled"])
def ledger(request, spark):
    df = create_ledger_df(spark, ROWS)
    return (
        df if request.param == "as delivered" else classify_accounts(df.repartition(5))
    )


def test_coverage_counts_distinct_entity_names_per_year(ledger):
    assert collect_rows(reports.reporting_coverage(ledger)) == [
        (2023, 1),
        (2024, 3),
        (2025, 1),
    ]


def test_execution_rate_requires_both_stages_and_is_not_capped(ledger):
    assert collect_rows(reports.execution_rate(ledger)) == [
        (A, HEALTH, 2025, 10, 10, 100.0),
        (B, HEALTH, 2024, 400, 408, 102.0),
        (A, HEALTH, 2024, 1000, 900, 90.0),
        (C, EDUCATION, 2024, 0, 10, None),
        (B, EDUCATION, 2024, 100, None, None),
        (A, HEALTH, 2023, 100, 50, 50.0),
    ]


def test_ranking_averages_years_and_includes_functions_missing_a_stage(ledger):
    assert collect_rows(reports.execution_ranking(ledger)) == [
        (B, 81.6),
        (A, 75.0),
        (C, None),
    ]


def test_per_capita_skips_incomplete_year(ledger):
    assert collect_rows(reports.per_capita_spending(ledger, SETTINGS)) == [
        (A, HEALTH, 100, 900, 9.0),
        (B, HEALTH, 200, 408, 2.04),
        (C, EDUCATION, 0, 10, None),
        (B, EDUCATION, 200, None, None),
    ]


def test_mean_is_per_row_and_missing_focus_entity_defaults_to_zero(ledger):
    expected = [
        (2023, HEALTH, 50, 50.0),
        (2024, HEALTH, 900, 436.0),
        (2024, EDUCATION, 0, 10.0),
    ]
    assert collect_rows(reports.focus_vs_mean(ledger, SETTINGS)) == expected
    filtered_settings = replace(SETTINGS, function_codes=("10",), first_year=2024)
    assert (
        collect_rows(reports.focus_vs_mean(ledger, filtered_settings)) == expected[1:2]
    )


def test_subfunction_breakdown_excludes_remainder_account(ledger):
    assert collect_rows(reports.subfunction_breakdown(ledger, SETTINGS)) == [
        (HOSPITAL, 758),
        (BASIC, 500),
    ]


def test_single_year_reports_are_empty_without_a_complete_year(ledger):
    strict_settings = replace(SETTINGS, min_entities=4)
    assert reports.per_capita_spending(ledger, strict_settings).isEmpty()
    assert reports.subfunction_breakdown(ledger, strict_settings).isEmpty()


def test_full_and_complete_coverage_use_separate_thresholds(ledger):
    chart_df = charts.coverage_status_chart(
        ledger, replace(SETTINGS, min_entities=2, expected_entities=1)
    )
    assert collect_rows(chart_df) == [
        (2023, 1, True, False, "2023"),
        (2024, 3, False, True, "2024"),
        (2025, 1, True, False, "2025"),
    ]


def test_ranking_chart(ledger):
    median = pytest.approx(78.3)
    assert collect_rows(charts.ranking_vs_median_chart(ledger, SETTINGS)) == [
        (B, 81.6, "Beta - BB", False, 1, median, "81.6%"),
        (A, 75.0, "Alfa - AA", True, 2, median, "75.0%"),
        (C, None, "Gama - CC", False, None, median, None),
    ]


def test_panel_chart_sorts_bars_ascending(ledger):
    assert collect_rows(charts.per_capita_panel_chart(ledger, SETTINGS)) == [
        (B, HEALTH, 200, 2.04, "Beta - BB", False, 9.0, "R$ 2"),
        (A, HEALTH, 100, 9.0, "Alfa - AA", True, 9.0, "R$ 9"),
        (C, EDUCATION, 0, None, "Gama - CC", False, None, None),
        (B, EDUCATION, 200, None, "Beta - BB", False, None, None),
    ]


def test_scaled_charts(ledger):
    assert collect_rows(charts.focus_trend_chart(ledger, SETTINGS)) == [
        (2023, HEALTH, 50e-6, 50e-6),
        (2024, HEALTH, 900e-6, 436e-6),
        (2024, EDUCATION, 0.0, 10e-6),
    ]
    assert collect_rows(charts.subfunction_chart(ledger, SETTINGS)) == [
        (HOSPITAL, 758e-9),
        (BASIC, 500e-9),
    ]

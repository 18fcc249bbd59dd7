"""Edge-case tests for the analyses, using inputs small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from erario.analysis.carry_over import compute_carry_over_backlog
from erario.analysis.execution import persistent_low_execution
from erario.analysis.growth import incomplete_year_estimate
from erario.analysis.per_capita import focus_gap_by_size, per_capita_outliers
from erario.filings.timeline import per_capita_as_of
from erario.settings import ReportSettings
from erario.vocabulary import CARRIED_VERIFIED, COMMITTED, PAID
from tests.support.compare import collect_rows
from tests.support.tables import (
    HEALTH,
    BASE_TIMESTAMP,
    make_filing_rows,
    create_filings_df,
    create_ledger_df,
    make_ledger_row,
)


def series(spark, stages, amounts_by_year):
    rows = [
        make_ledger_row(1, year, stage, amount=amount)
        for year, amounts in amounts_by_year.items()
        for stage, amount in zip(stages, amounts)
    ]
    return create_ledger_df(spark, rows)


def test_outliers_must_be_strictly_outside_iqr_bounds(spark):
    rows = [
        make_ledger_row(code, year, amount=amount, population=3)
        for year, extremes in {2023: ("-0.50", "0.90"), 2024: ("-0.51", "0.91")}.items()
        for code, amount in enumerate(["0.10", "0.20", "0.30", *extremes])
    ]
    outliers_df = per_capita_outliers(create_ledger_df(spark, rows)).select(
        "year", "entity_code", "side"
    )
    assert sorted(collect_rows(outliers_df)) == [(2024, 3, "low"), (2024, 4, "high")]


def test_low_execution_streak_ends_at_missing_year_or_exactly_ninety_percent(spark):
    paid_by_year = {
        2015: 1,
        2016: 1,
        2018: "2.69",
        2019: "1.50",
        2020: 2,
        2021: "2.70",
        2022: 1,
    }
    ledger_df = series(
        spark,
        (COMMITTED, PAID),
        {year: (3, amount) for year, amount in paid_by_year.items()},
    )
    streaks_df = persistent_low_execution(ledger_df).select(
        "first_year", "last_year", "lowest_pct"
    )
    assert collect_rows(streaks_df) == [(2018, 2020, 50.0)]


def test_overpayments_reduce_backlog_and_balance_is_never_negative(spark):
    amounts_by_year = {
        2019: (100, 70, 30),
        2021: (100, 110, 5),
        2022: (100, 140, 8),
        2023: (100, 100, -50),
        2024: (9, 8, 1),
    }
    backlog_df = compute_carry_over_backlog(
        series(spark, (COMMITTED, PAID, CARRIED_VERIFIED), amounts_by_year)
    )
    assert sorted(
        collect_rows(
            backlog_df.select("year", "opening", "settled", "unexplained", "closing")
        )
    ) == [
        (2019, 0, 0, 0, 30),
        (2021, 30, 10, 0, 25),
        (2022, 25, 25, 15, 8),
        (2023, 8, 0, 0, 0),
        (2024, 0, 0, 0, 1),
    ]


def test_incomplete_year_estimate_extrapolates_from_all_reporting_entities(spark):
    rows = [
        make_ledger_row(code, amount=amount)
        for code, amount in {1: 10, 2: 10, 3: 60}.items()
    ]
    rows += [
        make_ledger_row(1, 2025, amount=30),
        make_ledger_row(2, 2025, account="no function"),
    ]
    estimate_df = incomplete_year_estimate(
        create_ledger_df(spark, rows), ReportSettings(min_entities=3)
    )
    assert collect_rows(estimate_df) == [(2025, "10", 30, 20, 60, 120.0)]


def test_small_municipality_can_pay_below_mean_but_spend_more_per_capita(spark):
    ledger_df = create_ledger_df(
        spark,
        [
            make_ledger_row(1, amount=25, population=1),
            make_ledger_row(2, amount=75, population=7),
        ],
    )
    assert collect_rows(
        focus_gap_by_size(ledger_df, ReportSettings(focus="Town 1"))
    ) == [(1, "10", 2024, 0.5, 0.25, 2.0)]


def test_as_of_report_filters_on_received_at_not_filed_at(spark):
    ledger_df = create_ledger_df(spark, [make_ledger_row(amount=100)])
    filings_df = create_filings_df(
        spark,
        make_filing_rows(1, 0, [make_ledger_row(year=2025, amount=300)], delay_days=2),
    )
    received_at = BASE_TIMESTAMP + timedelta(days=2)
    settings = ReportSettings(min_entities=1)
    assert collect_rows(
        per_capita_as_of(ledger_df, filings_df, received_at, settings)
    ) == [(2024, "Town 1", HEALTH, 100, 100, 1.0)]
    after_receipt = received_at + timedelta(microseconds=1)
    assert collect_rows(
        per_capita_as_of(ledger_df, filings_df, after_receipt, settings)
    ) == [(2025, "Town 1", HEALTH, 100, 300, 3.0)]
    with pytest.raises(ValueError, match="time zone"):
        per_capita_as_of(ledger_df, filings_df, datetime(2026, 1, 3))

"""Tests for ties, nulls and boundary values against hand-calculated results. All data is synthetic."""

import math
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import unix_seconds

from erario.analysis import (
    carry_over,
    concentration,
    dashboard,
    decomposition,
    execution,
    growth,
    per_capita,
)
from erario.audits import identity, labels, reconciliation, recovery, rows
from erario.filings import timeline
from erario.indicators import figures, reports
from erario.models import profiles, trends
from erario.schemas import BUDGET_FUNCTIONS, MUNICIPALITIES, PRICE_INDEX
from erario.settings import ReportSettings
from erario.streaming.volume import VolumeTracker
from erario.vocabulary import (
    CARRIED_UNVERIFIED,
    CARRIED_VERIFIED,
    COMMITTED,
    PAID,
    TOTAL_LABELS,
    VERIFIED,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    EDUCATION,
    HEALTH,
    day_to_timestamp,
    make_filing_rows,
    create_filings_df,
    create_ledger_df,
)
from tests.support.tables import make_ledger_row as row

CLINICS = "10.301 - Postos"
HOSPITALS = "10.302 - Hospitais"
REST = "FU10 - Demais Subfunções"
MIN_TWO_ENTITIES_SETTINGS = ReportSettings(min_entities=2, focus="Town 1")


@pytest.fixture
def check(spark):
    """Return a helper that transforms ledger rows and asserts the expected output, ignoring numeric type differences."""

    def normalise_numbers(records):
        return [
            [
                float(value) if type(value) in (int, Decimal) else value
                for value in record
            ]
            for record in records
        ]

    def assert_output(transform, ledger, expected, *args):
        assert_same_rows(
            normalise_numbers(
                collect_rows(transform(create_ledger_df(spark, ledger), *args))
            ),
            normalise_numbers(expected),
        )

    return assert_output


def pair(code, year, committed, paid, account=HEALTH):
    return [
        row(code, year, COMMITTED, account, committed),
        row(code, year, PAID, account, paid),
    ]


def test_cube_subtotals_count_distinct_entities(check):
    ledger = [
        *pair(1, 2023, 10, 5),
        row(1, 2024, amount=3),
        row(None, amount=99),
        row(2, stage=VERIFIED),
    ]
    totals_by_year = {
        2023: (10, 5, 1, 50),
        2024: (None, 3, 1, None),
        None: (10, 8, 1, 80),
    }
    expected = [
        (*keys, year, *totals_by_year[year])
        for *keys, year in product((1, None), ("10", None), totals_by_year)
    ]
    check(dashboard.dashboard_cube, ledger, expected)


def test_wide_table_computes_shares_from_non_null_payments(check):
    ledger = [
        *pair(1, 2024, 4, 3),
        row(account=EDUCATION),
        row(account="04 - X", amount=None),
        row(2, stage="Saldo"),
    ]
    expected = [
        (1, 2024, "10", 4, None, 3, None, None, 75),
        (1, 2024, "12", None, None, 1, None, None, 25),
        (1, 2024, "04", *[None] * 6),
    ]
    check(dashboard.stage_wide_table, ledger, expected)


def test_like_for_like_growth_excludes_new_entities_and_year_gaps(check):
    ledger = [
        row(1, 2021),
        row(1, 2023, amount=10),
        row(1, amount=11),
        row(2, 2023, amount=None),
        row(2, amount=9),
    ]
    check(growth.like_for_like_growth, ledger, [(2024, "10", 1, 11, 10, 10, 100)])


def test_real_values_require_positive_price_index_for_same_year(spark, check):
    price_levels = [
        (2020, Decimal(50)),
        (2021, Decimal(80)),
        (2022, Decimal(0)),
        (2024, Decimal(100)),
    ]
    ledger = [
        row(1, year, amount=amount)
        for year, amount in zip(range(2020, 2025), (100, 200, 300, 400, 300))
    ]
    expected = [
        (1, "10", 2020, 1, 2, None, 100),
        (1, "10", 2021, 2, 2.5, 25, 125),
        (1, "10", 2022, 3, None, None, None),
        (1, "10", 2023, 4, None, None, None),
        (1, "10", 2024, 3, 3, None, 150),
    ]
    check(
        per_capita.real_per_capita_trend,
        ledger,
        expected,
        spark.createDataFrame(price_levels, PRICE_INDEX),
    )


def test_state_per_capita_sums_populations_and_groups_unmatched_codes_under_null(
    spark, check
):
    municipalities_df = spark.createDataFrame(
        [(1, "One", "ZZ"), (2, "Two", "ZZ")], MUNICIPALITIES
    )
    ledger = [
        row(1, amount=50),
        row(1, amount=50),
        row(2, amount=100, population=300),
        row(3),
        row(4, population=0),
    ]
    expected = [
        ("ZZ", 2024, "10", 2, 200, 400, 0.5),
        (None, 2024, "10", 1, 1, 100, 0.01),
    ]
    check(per_capita.state_per_capita, ledger, expected, municipalities_df)


def test_focus_entity_shares_rank_when_tied(check):
    ledger = [
        row(code, amount=amount) for code, amount in enumerate((200, 200, 900, 100), 1)
    ]
    check(
        per_capita.focus_position_by_function,
        ledger,
        [("Town 1", HEALTH, 100, 2, 2, 4, 2, "at")],
        MIN_TWO_ENTITIES_SETTINGS,
    )


def test_execution_rates_tie_when_equal_after_rounding(check):
    ledger = [
        *pair(2, 2024, 10_000, 9004),
        *pair(1, 2024, 10_000, 8995),
        *pair(3, 2024, 2, 1),
        *pair(4, 2024, 0, 1),
    ]
    expected = [
        (1, "10", 2024, 90, 1, 3),
        (2, "10", 2024, 90, 1, 3),
        (3, "10", 2024, 50, 3, 3),
    ]
    check(execution.function_execution_rank, ledger, expected)
    check(execution.best_worst_execution_by_function, ledger, [("10", 3, 1, 90, 3, 50)])


def test_excluding_incomplete_year_lowers_early_reporter_rank(check):
    ledger = [*pair(1, 2024, 10, 7), *pair(1, 2025, 10, 10), *pair(2, 2024, 10, 8)]
    expected = [("Town 1", 85, 70, 1, 2, -1), ("Town 2", 80, 80, 2, 1, 1)]
    check(
        execution.ranking_on_complete_years, ledger, expected, MIN_TWO_ENTITIES_SETTINGS
    )


def test_subfunction_execution_reports_share_of_function_unpaid_amount(check):
    ledger = [
        *pair(1, 2024, 10, 7, CLINICS),
        row(None, 2024, COMMITTED, HOSPITALS),
        *pair(1, 2024, 99, 1),
    ]
    expected = [
        (2024, "10", "301", 10, 7, 70, 3, 75),
        (2024, "10", "302", 1, 0, 0, 1, 25),
    ]
    check(execution.subfunction_execution_rate, ledger, expected)


def test_subfunction_and_function_ties_are_broken_by_code(check):
    ledger = [
        row(account=REST, amount=2),
        row(account=CLINICS, amount=2),
        row(account=HOSPITALS, amount=None),
        row(),
    ]
    shares = [("301", 2, 1, 50, 50), ("rest", 2, 2, 50, 100), ("302", 0, 3, 0, 100)]
    expected = [(2024, "10", *share) for share in shares]
    check(concentration.subfunction_shares, ledger, expected)
    ledger.append(row(account="04.301 - Postos", amount=2))
    expected = [(2024, "301", 4, 2, "04", 100), (2024, "302", 0, 1, "10", 0)]
    check(concentration.cross_function_subfunctions, ledger, expected)


def test_top_spenders_enforces_limit_on_ties_and_computes_share_of_full_total(check):
    ledger = [
        row(3, amount=1),
        row(2, amount=1),
        row(1, amount=2),
        row(4, amount=None),
        row(None, amount=9),
    ]
    check(
        concentration.top_spenders_by_function,
        ledger,
        [(2024, "10", 1, 1, 2, 50), (2024, "10", 2, 2, 1, 25)],
        2,
    )


def test_carry_over_must_cover_overpayment_to_the_cent(check):
    carry_over_rows = [
        row(1, 2023, CARRIED_VERIFIED),
        row(2, 2023, CARRIED_UNVERIFIED, amount=0.99),
    ]
    ledger = [
        *carry_over_rows,
        *(record for code in (1, 2, 3) for record in pair(code, 2024, 5, 6)),
        *pair(4, 2024, 5, 5),
    ]
    outcomes = [(1, 1, "covered"), (2, 0.99, "not_covered"), (3, None, "no_prior_year")]
    expected = [(code, "10", 2024, 5, 6, 1, *rest) for code, *rest in outcomes]
    check(carry_over.overpayment_vs_prior_carry_over, ledger, expected)
    expected = [(2023, "10", 0, 0.99, 1, None, None), (2024, "10", 4 * 5, 0, 0, 0, 1)]
    check(carry_over.carry_over_by_function, ledger, expected)


def test_subtotal_reconciliation_flags_one_cent_difference(check):
    subfunction_rows = [
        row(account=CLINICS, amount=2),
        row(account=REST),
        row(account=HOSPITALS, amount=None),
    ]
    ledger = [
        *subfunction_rows,
        row(amount=3),
        row(2, amount=0.01),
        row(3, account=CLINICS),
        row(None),
        row(4, stage=None),
    ]
    expected = [(2, 2024, PAID, "10", 0.01, 0, 0.01), (3, 2024, PAID, "10", 0, 1, -1)]
    check(reconciliation.function_subtotal_reconciliation, ledger, expected)


def test_sum_of_grand_totals_must_match_sum_of_functions(check):
    totals = [row(account=label) for label in TOTAL_LABELS] + [
        row(code, account=TOTAL_LABELS[0]) for code in (3, 4)
    ]
    ledger = [
        *totals,
        row(amount=2),
        row(2),
        row(4, amount=None),
        row(5, account=CLINICS),
    ]
    outcomes = [
        (2, 2, 0, "balanced"),
        (0, 1, -1, "no_total"),
        (1, 0, 1, "no_functions"),
        (1, 0, 1, "unbalanced"),
    ]
    expected = [
        (code, 2024, PAID, *outcome) for code, outcome in enumerate(outcomes, 1)
    ]
    check(reconciliation.grand_total_reconciliation, ledger, expected)


def test_detects_all_three_stage_flow_violations(check):
    ledger = [
        *pair(1, 2024, 1, 4),
        row(stage=VERIFIED, amount=2),
        *pair(2, 2024, 1, 1),
        row(2, stage=VERIFIED),
    ]
    violations = [
        ("verified_over_committed", 1),
        ("paid_over_verified", 2),
        ("carry_over_mismatch", -3),
    ]
    check(
        reconciliation.stage_flow_violations,
        ledger,
        [(1, 2024, "10", *violation) for violation in violations],
    )


def test_function_with_null_amount_still_counts_as_paired(check):
    ledger = [
        *pair(1, 2024, 1, None),
        row(2),
        row(2),
        row(3, stage=COMMITTED, amount=None),
    ]
    expected = [
        ("Town 2", HEALTH, 2024, "committed", 2, 2),
        ("Town 3", HEALTH, 2024, "paid", 1, None),
    ]
    check(reconciliation.unpaired_function_cells, ledger, expected)


def test_null_amounts_are_recovered_iteratively_unless_equations_conflict(check):
    def make_statement_rows(code, function_amounts, subfunction_amounts):
        cells = zip(
            [COMMITTED, VERIFIED, PAID] * 2,
            [HEALTH] * 3 + [CLINICS] * 3,
            function_amounts + subfunction_amounts,
        )
        return [row(code, 2024, *cell) for cell in cells]

    ledger = make_statement_rows(1, [5, 5, None], [5, None, None]) * 2
    ledger += make_statement_rows(2, [5, 5, None], [5, 5, 4]) + make_statement_rows(
        3, [None] * 3, [None] * 3
    )
    outcomes = [
        (1, PAID, "all", "recovered", 5, 1, 1),
        (1, VERIFIED, "301", "recovered", 5, 1, 2),
        (1, PAID, "301", "recovered", 5, 2, 2),
        (2, PAID, "all", "conflict", None, None, None),
        *(
            (3, *cell, "open", None, None, None)
            for cell in product((COMMITTED, VERIFIED, PAID), ("all", "301"))
        ),
    ]
    check(
        recovery.recover_missing_amounts,
        ledger,
        [(code, 2024, "10", *rest) for code, *rest in outcomes],
    )


def test_detects_duplicate_statements_and_ledger_keys(check):
    ledger = [*pair(1, 2024, 5, 2) * 3, row(2), row(2), row(2, amount=4)]
    check(rows.repeated_statements, ledger, [(1, 2024, 2, 3, 4)])
    expected = [
        ("Town 1", 2024, COMMITTED, HEALTH, 3, 1, 15, 10),
        ("Town 1", 2024, PAID, HEALTH, 3, 1, 6, 4),
        ("Town 2", 2024, PAID, HEALTH, 3, 2, 6, 1),
    ]
    check(rows.duplicate_ledger_keys, ledger, expected)


def test_detects_invalid_and_conflicting_populations(check):
    ledger = [
        row(1),
        row(1),
        row(2),
        row(2, population=0),
        row(3, population=None),
        row(None, population=None),
    ]
    check(
        rows.population_conflicts,
        ledger,
        [(2, 2024, 2, 1, 2, 0, 100), (3, 2024, 1, 1, 0, None, None)],
    )


def test_shared_names_cluster_codes_and_canonical_name_ties_break_lexicographically(
    check,
):
    ledger = [
        row(5, 2020, entity="b"),
        *(row(code, entity=name) for code, name in zip((5, 3, 7, None), "Bbcc")),
    ]
    check(
        identity.entity_name_variants,
        ledger,
        [(5, "B", 1, 2024, 2024, 2, True), (5, "b", 1, 2020, 2020, 2, False)],
    )
    expected = [
        ("b", 5, 3, 2, 2),
        ("B", 5, 3, 2, 2),
        ("b", 3, 3, 2, 2),
        ("c", 7, 7, 1, 1),
    ]
    check(identity.entity_identity_clusters, ledger, expected)


def test_label_audit_classifies_labels_against_reference_table(spark, check):
    functions_df = spark.createDataFrame(
        [("10", "Saúde"), ("12", "Educação")], BUDGET_FUNCTIONS
    )
    expected = [
        ("10", HEALTH, HEALTH, "standard", 2, 1),
        ("10", "10-Saúde", HEALTH, "variant", 1, 1),
        ("99", "99 - X", None, "unknown_code", 1, 1),
        ("12", None, EDUCATION, "unused", 0, 0),
    ]
    ledger = [row(), row(None), row(account="10-Saúde"), row(account="99 - X")]
    check(labels.function_label_audit, ledger, expected, functions_df)


def test_restatement_is_diffed_by_line_and_highest_filing_id_breaks_ties(spark, check):
    ledger = [row(amount=None), row(account=EDUCATION), row(account=None), row(2)]
    latest_filing = make_filing_rows(
        8, 1, [row(amount=3), row(account=CLINICS, amount=2), row(account=None)]
    )
    filings_df = create_filings_df(
        spark,
        latest_filing * 2
        + make_filing_rows(7, 1, [row(amount=99)])
        + make_filing_rows(9, 1, [row(3)]),
    )
    changes = [
        (HEALTH, "changed", None, 3, 3),
        (EDUCATION, "removed", 1, None, -1),
        (CLINICS, "added", None, 2, 2),
    ]
    check(
        timeline.restatement_changes,
        ledger,
        [(1, 2024, PAID, *change) for change in changes],
        filings_df,
    )


def test_year_completion_uses_first_arrival_of_each_new_entity_name(spark, check):
    arrivals = [
        (1, row(1)),
        (3, row(2)),
        (8, row(2)),
        (5, row(3)),
        (2, row(4, entity=None)),
        (4, row(1, 2025)),
    ]
    filings_df = create_filings_df(
        spark,
        [
            line
            for day, record in arrivals
            for line in make_filing_rows(day, 0, [record], day)
        ],
    )
    expected = [
        (2023, 2, 2, "complete_at_load", None, None),
        (2024, 1, 3, "completed_late", day_to_timestamp(3), day_to_timestamp(5)),
        (2025, 0, 1, "incomplete", None, day_to_timestamp(4)),
    ]
    check(
        timeline.year_completion_times,
        [row(1, 2023), row(2, 2023), row(1)],
        expected,
        filings_df,
        MIN_TWO_ENTITIES_SETTINGS,
    )


def test_yearly_rate_aggregates_across_functions_and_requires_commitment(check):
    cross_function_rows = [
        row(1, stage=COMMITTED, amount=8),
        *[row(1, account=EDUCATION, amount=5)] * 2,
        row(1, account=CLINICS),
    ]
    ledger = [
        *cross_function_rows,
        *pair(2, 2024, 0, 3),
        *pair(3, 2024, 4, None),
        row(4),
        row(5, entity=None),
    ]
    expected = [
        ("Town 1", 2024, 8, 10, -2, 125),
        ("Town 2", 2024, 0, 3, -3, None),
        ("Town 3", 2024, 4, *[None] * 3),
    ]
    check(figures.yearly_execution, ledger, expected)


def test_previews_are_limited_to_twenty_rows_and_break_ties_by_name(check):
    ledger = [
        record
        for code in range(10, 35)
        for record in pair(code, 2024, 400, 300 if code == 34 else 100)
    ]
    top_entities = [(34, 300), *((code, 100) for code in range(10, 29))]
    expected = [
        (report, row_number, f"Town {code}", HEALTH, 2024, paid, paid / divisor)
        for report, divisor in [("execution_rate", 4), ("per_capita_spending", 100)]
        for row_number, (code, paid) in enumerate(top_entities, 1)
    ]
    check(reports.report_previews, ledger, expected)


def test_trend_growth_requires_consecutive_years_and_positive_base(check):
    paid = {
        (1, 2019): 1,
        (1, 2020): 200,
        (1, 2021): 300,
        (1, 2023): 100,
        (2, 2020): 0,
        (2, 2021): 100,
    }
    ledger = [
        *(row(code, year, amount=amount) for (code, year), amount in paid.items()),
        row(1, 2022, population=0),
    ]
    expected = [
        (1, "10", 2020, 2, None, 100),
        (1, "10", 2021, 3, 50, 150),
        (1, "10", 2023, 1, None, 50),
        (2, "10", 2020, 0, None, None),
        (2, "10", 2021, 1, None, None),
    ]
    check(per_capita.per_capita_trend, ledger, expected)


def test_population_band_lower_bound_is_inclusive(check):
    towns = {
        1: (19_999, 1),
        2: (10, 3),
        3: (20_000, 5),
        4: (100_000, 0),
        5: (500_000, 2),
    }
    ledger = [
        row(code, amount=population * paid_per_capita, population=population)
        for code, (population, paid_per_capita) in towns.items()
    ]
    expected = [
        (1, "10", "small", 1, 2, 2, 0.5),
        (2, "10", "small", 3, 2, 2, 1.5),
        (3, "10", "medium", 5, 1, 5, 1),
        (4, "10", "large", 0, 1, 0, None),
        (5, "10", "metro", 2, 1, 2, 1),
    ]
    check(
        per_capita.population_band_benchmark,
        [*ledger, row(6, population=None)],
        expected,
        MIN_TWO_ENTITIES_SETTINGS,
    )


def test_column_profile_counts_code_points_and_treats_empty_string_as_non_null(check):
    ledger = [row(entity="😀😀\xa0", state=None, stage="")] * 2 + [
        row(None, entity="x", state=None, amount=None)
    ]
    column_stats = {
        "entity": (0, 2, 2, 3),
        "entity_code": (1, 1, None, None),
        "state": (3, 0, 0, None),
        "population": (0, 1, None, None),
        "stage": (0, 2, 0, 14),
        "account": (0, 1, 0, 10),
        "account_id": (0, 1, 0, 2),
        "amount": (1, 1, None, None),
    }
    check(
        rows.ledger_column_profile,
        ledger,
        [(2024, name, 3, *stats) for name, stats in column_stats.items()],
    )


def test_missing_reporters_matches_on_entity_code_and_returns_earliest_arrival(
    spark, check
):
    municipalities_df = spark.createDataFrame(
        [(1, "One", "AA"), (2, "Two", "BB")], MUNICIPALITIES
    )
    filings_df = create_filings_df(
        spark,
        [
            *make_filing_rows(1, 1, [row(1, 2023)], delay_days=9),
            *make_filing_rows(2, 4, [row(1, 2023)]),
        ],
    )
    ledger = [
        row(1, 2021),
        row(1, 2024),
        row(None, 2023, entity="One"),
        row(2, 2023, stage=None),
        row(3, 2024),
    ]

    def find_missing_reporters(ledger_df):
        missing_df = identity.missing_reporters(
            municipalities_df, ledger_df, filings_df
        )
        return missing_df.withColumn(
            "first_received_at", unix_seconds("first_received_at")
        )

    expected = [
        (1, 2023, "One", "AA", 2021, day_to_timestamp(4).timestamp()),
        (2, 2021, "Two", "BB", None, None),
        (2, 2024, "Two", "BB", 2023, None),
    ]
    check(find_missing_reporters, ledger, expected)


def test_volume_tracker_counts_delays_over_seven_days_and_groups_by_utc_day(
    spark, tmp_path
):
    on_time_rows = make_filing_rows(1, 0, [row(), row()], delay_days=7)
    late_rows = make_filing_rows(2, 0.75, [row()], delay_days=7.25)
    tracker = VolumeTracker(spark, str(tmp_path))
    tracker.absorb(
        tracker.changes(
            create_filings_df(
                spark,
                [
                    *on_time_rows,
                    *late_rows,
                    *on_time_rows,
                    *make_filing_rows(3, 1, [row(None)]),
                ],
            )
        )
    )
    day_offset_cols = {
        name: (unix_seconds(name) - day_to_timestamp(0).timestamp()) / 86_400
        for name in ("day_start", "last_received_at")
    }
    assert_same_rows(
        collect_rows(tracker.read().withColumns(day_offset_cols)),
        [(0.0, 2024, 3, 2, 1, 8.0), (1.0, 2024, 1, 1, 0, 1.0)],
    )


def test_peers_with_proportional_spending_tie_and_negative_sums_are_clamped_to_zero(
    check,
):
    paid = {1: (3, 4), 2: (5, -9), 3: (30, 40), 4: (6, 8), 5: (0, -1)}
    ledger = [
        row(code, account=account, amount=amount)
        for code in paid
        for account, amount in zip((HEALTH, EDUCATION), paid[code])
    ]
    check(
        profiles.focus_spending_peers,
        ledger,
        [(1, 1, 3, 1), (1, 2, 4, 1), (1, 3, 2, 0.6)],
        MIN_TWO_ENTITIES_SETTINGS,
    )


def test_forecast_requires_three_years_excludes_incomplete_year_and_can_be_negative(
    check,
):
    paid = {
        (1, 2020): 900,
        (1, 2021): 700,
        (1, 2024): 100,
        (1, 2025): 5000,
        (2, 2023): 1,
        (2, 2024): 1,
    }
    ledger = [row(code, year, amount=amount) for (code, year), amount in paid.items()]
    check(
        trends.per_capita_forecast,
        ledger,
        [(1, "10", 3, -2, 2025, -1)],
        MIN_TWO_ENTITIES_SETTINGS,
    )


def test_elasticity_fits_power_law_and_constant_spending_has_null_r_squared(check):
    quadratic_rows = [
        row(population, amount=3 * population**2, population=population)
        for population in (10, 100, 1000)
    ]
    constant_rows = [
        row(population, account=EDUCATION, amount=7, population=population)
        for population in (10, 100, 1000)
    ]
    two_population_rows = [
        row(code, 2023, amount=code, population=10 + code % 2) for code in (1, 2, 3)
    ]
    expected = [
        (2024, "10", 3, 2, math.log(3), 1),
        (2024, "12", 3, 0, math.log(7), None),
    ]
    check(
        trends.population_elasticity,
        [*quadratic_rows, *constant_rows, *two_population_rows, row(4, amount=0)],
        expected,
    )


def test_execution_change_decomposes_into_rate_and_mix_effects(check):
    def make_statement_rows(code, year, health, education):
        return [*pair(code, year, *health), *pair(code, year, *education, EDUCATION)]

    mix_change_rows = [
        *make_statement_rows(1, 2023, (50, 50), (50, 25)),
        *make_statement_rows(1, 2024, (20, 20), (80, 40)),
    ]
    rate_and_mix_change_rows = [
        *make_statement_rows(2, 2023, (50, 50), (50, 25)),
        *make_statement_rows(2, 2024, (20, 20), (80, 80)),
    ]
    single_function_rows = [
        *make_statement_rows(3, 2023, (10, 5), (0, 5)),
        *make_statement_rows(3, 2024, (10, 7), (90, 9)),
    ]
    year_gap_rows = [*pair(4, 2022, 1, 1), *pair(4, 2024, 1, 1)]
    expected = [
        (1, 2024, 2, 75, 60, 0, -15),
        (2, 2024, 2, 75, 100, 32.5, -7.5),
        (3, 2024, 1, 50, 70, 20, 0),
    ]
    check(
        decomposition.execution_change_split,
        [
            *mix_change_rows,
            *rate_and_mix_change_rows,
            *single_function_rows,
            *year_gap_rows,
        ],
        expected,
    )


def test_inequality_decomposes_into_between_and_within_state_components(spark, check):
    municipalities_df = spark.createDataFrame(
        [(1, "Town 1", "AA"), (2, "Town 2", "AA")], MUNICIPALITIES
    )
    paid = {
        2021: (0, 0, 0, 0),
        2022: (5, 5, 5, 5),
        2023: (5, 5, 0, 0),
        2024: (5, 0, 0, 0, -9),
    }
    ledger = [
        row(code, year, amount=amount)
        for year in paid
        for code, amount in enumerate(paid[year], 1)
    ]
    ln_2 = math.log(2)
    indices = {
        2021: (None, None, None),
        2022: (0, 0, 0),
        2023: (ln_2, ln_2, 0),
        2024: (2 * ln_2, ln_2, ln_2),
    }
    expected = [(year, "10", 4, 2, *indices[year]) for year in paid]
    check(
        decomposition.per_capita_inequality,
        [*ledger, row(6, population=0)],
        expected,
        municipalities_df,
    )

"""Tests for approximations and audits with no exact SQL definition, and for the side effects of ledger cleaning."""

import math
import unicodedata
from collections import defaultdict

import pytest

from erario.analysis.queries import approx_per_capita_quantiles
from erario.audits import queries
from erario.audits.cleaning import clean_ledger
from erario.audits.reconciliation import unit_slip_candidates
from erario.schemas import MUNICIPALITIES
from erario.sql_definitions import build_sql_definition
from erario.vocabulary import COMMITTED, PAID, STAGES
from tests.support.brute_force import edit_distance, recover_missing_cells
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.tables import (
    HEALTH,
    create_ledger_df,
    make_ledger_row,
    read_table_rows,
)


@pytest.mark.parametrize("folder", ["large_sample_dir", "messy_dir"])
def test_approx_quantiles_are_within_one_percent_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT year, function_code, list(per_capita) FROM ({build_sql_definition('cell_per_capita')}) GROUP BY ALL"
    groups = {
        (year, code): sorted(values)
        for year, code, values in fetch_sql_rows(sql, data_dir)
    }
    actual = collect_rows(approx_per_capita_quantiles(spark, data_dir))
    assert {(year, code): count for year, code, count, *_ in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for year, code, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count + 1)
            assert (
                pytest.approx(estimate, rel=1e-12)
                in groups[year, code][max(min_rank - 1, 0) : max_rank]
            )


@pytest.mark.parametrize("folder", ["large_sample_dir", "messy_dir"])
def test_approx_reporter_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT account, year, count(*), count(DISTINCT entity_code) FROM ledger
        WHERE account IS NOT NULL AND entity_code IS NOT NULL GROUP BY account, ROLLUP (year)
    """
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in fetch_sql_rows(sql, data_dir)
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_reporters_per_account(spark, data_dir))
    } == expected


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_uncoded_entities_fuzzy_match_closest_municipality_in_same_state(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    municipalities_by_state = defaultdict(list)
    for municipality in read_table_rows(data_dir, "municipalities"):
        municipalities_by_state[municipality["state"].lower()].append(
            (municipality["entity_code"], municipality["entity"])
        )

    def normalize_name(name):
        chars = (
            char
            for char in unicodedata.normalize("NFD", name.lower())
            if not unicodedata.combining(char)
        )
        return " ".join("".join(chars).split())

    def find_best_match(name, state):
        candidates = municipalities_by_state[state and state.lower()]
        scored = [
            (
                edit_distance(normalize_name(name), normalize_name(registered_name)),
                code,
                registered_name,
            )
            for code, registered_name in candidates
        ]
        distance, code, registered_name = min(
            (candidate for candidate in scored if candidate[0] <= 2),
            default=(None, None, None),
        )
        return name, state, code, registered_name, distance

    rows = read_table_rows(data_dir, "ledger")
    named_rows = (row for row in rows if row["entity"] is not None)
    uncoded_entities = {
        (row["entity"], row["state"])
        for row in named_rows
        if row["entity_code"] is None
    }
    assert_same_rows(
        collect_rows(queries.match_uncoded_entities(spark, data_dir)),
        [find_best_match(*entity) for entity in uncoded_entities],
    )


def test_detects_unit_errors_in_single_rows_and_whole_statements(spark):
    subfunction = "10.301 - Atenção Básica"
    amounts_by_year = {
        2021: (50, 50),
        2022: (55, 5500),
        2023: (6000, 6000),
        2024: (65, 60),
    }
    rows = [
        make_ledger_row(1, year, COMMITTED, account, amount)
        for year, amounts in amounts_by_year.items()
        for account, amount in zip((HEALTH, subfunction), amounts)
    ]
    assert sorted(
        collect_rows(unit_slip_candidates(create_ledger_df(spark, rows)))
    ) == [
        (1, 2022, COMMITTED, subfunction, 5500, 55, "subtotal"),
        (1, 2023, COMMITTED, HEALTH, 6000, 60, "other_years"),
        (1, 2023, COMMITTED, subfunction, 6000, 60, "other_years"),
    ]


def test_detects_unit_error_with_single_comparison_year(spark):
    rows = [
        make_ledger_row(1, 2023, COMMITTED, amount=50),
        make_ledger_row(1, 2024, COMMITTED, amount=5000),
    ]
    candidates_df = unit_slip_candidates(create_ledger_df(spark, rows))
    assert collect_rows(candidates_df) == [
        (1, 2024, COMMITTED, HEALTH, 5000, 50, "other_years")
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_recovered_amounts_match_brute_force_solution_per_function(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    grids = defaultdict(dict)
    sql = f"""
        SELECT entity_code, year, function_code, stage,
            coalesce(subfunction_code, if(account_kind = 'funcao', 'all', 'rest')), sum(amount)
        FROM (SELECT DISTINCT * FROM ({build_sql_definition("labelled_ledger")}))
        WHERE entity_code IS NOT NULL AND function_code IS NOT NULL AND stage IN {STAGES} GROUP BY ALL
    """
    for *group_key, stage, component, amount in fetch_sql_rows(sql, data_dir):
        grids[tuple(group_key)][stage, component] = amount
    expected = {
        (*group_key, *cell)
        for group_key, grid in grids.items()
        for cell in recover_missing_cells(grid)
    }
    assert expected and sorted(
        collect_rows(queries.recover_missing_amounts(spark, data_dir))
    ) == sorted(expected)


def test_clean_ledger_accounts_for_every_row_and_overwrites_output(spark, tmp_path):
    municipalities_df = spark.createDataFrame([(1, "Registered", "ZZ")], MUNICIPALITIES)
    clean_ledger(
        create_ledger_df(spark, [make_ledger_row(amount=999), make_ledger_row(999)]),
        municipalities_df,
        str(tmp_path),
    )
    rejects_by_reason = {
        "no_entity_code": make_ledger_row(None),
        "not_on_roster": make_ledger_row(2),
        "no_amount": make_ledger_row(amount=None),
        "unknown_account": make_ledger_row(account="?"),
        "unknown_stage": make_ledger_row(stage=None),
    }
    repairable_row = make_ledger_row(
        stage=" DESPESAS pagas", account=f"\t{HEALTH}", population=0
    )
    ledger_df = create_ledger_df(
        spark,
        [
            *rejects_by_reason.values(),
            make_ledger_row(2),
            repairable_row,
            repairable_row,
            make_ledger_row(population=-1),
        ],
    )

    result = clean_ledger(ledger_df, municipalities_df, str(tmp_path))
    assert (
        collect_rows(result.clean)
        == [("Registered", 1, "ZZ", None, PAID, HEALTH, "id", 1, 2024, "funcao")] * 2
    )
    assert {
        row.reason: {column: row[column] for column in repairable_row}
        for row in result.rejected.collect()
    } == rejects_by_reason
    assert result.row_counts == {"kept": 2, "rejected": 5, "repeated": 2}

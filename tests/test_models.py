"""Test the models against NumPy reference implementations and held-out outcomes."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from erario.models import queries
from erario.models.anomalies import unusual_statement_scores
from erario.models.profiles import spending_profile_clusters
from erario.models.risk import low_execution_risk
from erario.settings import ReportSettings
from erario.sources.tables import read_ledger
from erario.sql_definitions import build_sql_definition
from erario.vocabulary import CARRIED_VERIFIED, COMMITTED, PAID, VERIFIED
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.support.tables import EDUCATION, HEALTH, create_ledger_df, make_ledger_row

MIN_ONE_ENTITY_SETTINGS = ReportSettings(min_entities=1)


def compute_profile_shares(data_dir) -> pd.DataFrame:
    profiles_pdf = run_sql(
        build_sql_definition("spending_profiles"), data_dir
    ).to_pandas()
    payments_pdf = profiles_pdf.pivot(
        index="entity_code", columns="function_code", values="paid"
    ).fillna(0)
    return payments_pdf.div(payments_pdf.sum(axis=1), axis=0)


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_peers_have_high_recall(spark, data_dir):
    shares_pdf = compute_profile_shares(data_dir)
    peers = collect_rows(queries.approx_spending_peers(spark, data_dir))
    assert (
        brute_force.compute_neighbour_recall(
            dict(zip(shares_pdf.index, shares_pdf.to_numpy())), peers, 5
        )
        >= 0.95
    )


def test_clusters_converge_with_lower_inertia_than_health_share_quintiles(
    spark, data_dir, tmp_path
):
    shares_pdf = compute_profile_shares(data_dir)
    clusters_pdf = (
        spending_profile_clusters(read_ledger(spark, data_dir), str(tmp_path))
        .toPandas()
        .sort_values("entity_code")
    )
    matrix = shares_pdf.to_numpy()
    labels = clusters_pdf.cluster_no.to_numpy()
    assert clusters_pdf.entity_code.tolist() == shares_pdf.index.tolist()
    assert set(labels) == set(range(5))
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        brute_force.compute_centroid_distances(matrix, labels)[0]
    )
    assert brute_force.compute_nearest_centroid_share(matrix, labels) >= 0.98

    quintiles = np.array_split(
        matrix[shares_pdf["10"].to_numpy().argsort(kind="stable")], 5
    )
    assert (clusters_pdf.distance**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quintiles
    )

    centroids_pdf = pd.read_parquet(tmp_path).sort_values("cluster_no")[
        [f"share_{code}" for code in shares_pdf.columns]
    ]
    assert centroids_pdf.to_numpy() == pytest.approx(
        shares_pdf.groupby(labels).mean().to_numpy()
    )


def test_clusters_are_independent_of_ledger_partitioning(spark, sample_dir, tmp_path):
    ledger_df = read_ledger(spark, sample_dir)
    baseline_df, result_df = (
        spending_profile_clusters(df, str(tmp_path))
        for df in (ledger_df, ledger_df.repartition(7))
    )
    assert_same_rows(collect_rows(baseline_df), collect_rows(result_df))


def test_fewer_profiles_than_clusters(spark, tmp_path):
    ledger_df = create_ledger_df(
        spark,
        [
            make_ledger_row(1),
            make_ledger_row(2, amount=9),
            make_ledger_row(3, account=EDUCATION),
        ],
    )
    assignments = (
        spending_profile_clusters(ledger_df, str(tmp_path), MIN_ONE_ENTITY_SETTINGS)
        .orderBy("entity_code")
        .collect()
    )
    assert (
        assignments[0].cluster_no
        == assignments[1].cluster_no
        != assignments[2].cluster_no
    )
    assert [row.distance for row in assignments] == [0, 0, 0]


def test_effects_match_closed_form_ridge_regression(spark, data_dir):
    sql = f"SELECT * FROM ({build_sql_definition('cell_rates')}) WHERE paid BETWEEN 0 AND 2 * committed"
    rates_pdf = run_sql(sql, data_dir).to_pandas()
    entity_dummies, function_dummies = (
        pd.get_dummies(codes, dtype=float)
        for codes in (rates_pdf.entity_code, rates_pdf.function_code)
    )
    design = np.hstack([entity_dummies, function_dummies])
    mean_rate = rates_pdf.rate.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (rates_pdf.rate - mean_rate),
    )

    keys = [(code, None) for code in entity_dummies.columns] + [
        (None, code) for code in function_dummies.columns
    ]
    counts = design.sum(axis=0)
    expected = [
        (*key, int(count), float(mean_rate + effect))
        for key, count, effect in zip(keys, counts, effects)
    ]
    assert_same_rows(collect_rows(queries.execution_effects(spark, data_dir)), expected)


def test_risk_model_outperforms_naive_baselines_and_reports_metrics(
    spark, large_sample_dir, tmp_path
):
    forecast = low_execution_risk(read_ledger(spark, large_sample_dir), str(tmp_path))
    expected_sql = f"""
        WITH rates AS ({build_sql_definition("cell_rates")})
        SELECT entity_code, function_code, p.rate, n.paid * 10 < n.committed * 9
        FROM (FROM rates WHERE year = 2023) p
        LEFT JOIN (FROM rates WHERE year = 2024) n USING (entity_code, function_code)
    """
    assert_same_rows(
        collect_rows(forecast.scores.drop("risk")),
        fetch_sql_rows(expected_sql, large_sample_dir),
    )

    scores_pdf = forecast.scores.toPandas()
    labelled_pdf = scores_pdf.dropna()
    outcomes = labelled_pdf.was_low.to_numpy(bool)
    risks = labelled_pdf.risk.to_numpy()
    auc = brute_force.roc_area(risks, outcomes)
    brier_score = np.mean((risks - outcomes) ** 2)
    assert scores_pdf.risk.between(0, 1).all()
    assert auc > brute_force.roc_area(-labelled_pdf.prior_pct.to_numpy(), outcomes)
    assert brier_score < np.mean(((scores_pdf.prior_pct < 90).mean() - outcomes) ** 2)

    metrics = forecast.quality.where("predictor = 'model'").first()
    assert metrics[1:] == (
        len(labelled_pdf),
        pytest.approx(auc, abs=1e-3),
        pytest.approx(brier_score),
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_target_year_amounts_do_not_leak_into_risk_scores(spark, sample_dir, tmp_path):
    ledger_df = read_ledger(spark, sample_dir)
    is_future_payment = (col("year") >= 2024) & (col("stage") == PAID)
    altered_df = ledger_df.withColumn(
        "amount", when(~is_future_payment, col("amount")).when(col("state") < "M", 1)
    )
    baseline_df, result_df = (
        low_execution_risk(df, str(tmp_path)).scores.drop("was_low")
        for df in (ledger_df, altered_df)
    )
    assert_same_rows(collect_rows(baseline_df), collect_rows(result_df))


def test_risk_falls_back_to_prior_rate_without_training_history(spark, tmp_path):
    rows = [make_ledger_row(1, 2024)]
    for code, paid in enumerate([50, 90, 99]):
        rows += [
            make_ledger_row(code, 2023, COMMITTED, amount=100),
            make_ledger_row(code, 2023, amount=paid),
        ]
    scores_df = low_execution_risk(
        create_ledger_df(spark, rows), str(tmp_path), MIN_ONE_ENTITY_SETTINGS
    ).scores
    high_risk, medium_risk, low_risk = (
        row.risk for row in scores_df.orderBy("prior_pct").collect()
    )
    assert 1 > high_risk > medium_risk > low_risk > 0
    assert not Path(tmp_path, "model").exists()


def test_injected_anomalies_rank_first_for_review(spark):
    rng, rows = random.Random(9), []
    for code in range(40):
        for year in (2023, 2024):
            for account, base_amount in ((HEALTH, 6000), (EDUCATION, 4000)):
                committed = round(base_amount * rng.uniform(0.95, 1.05))
                if (code, year, account) == (1, 2024, EDUCATION):
                    committed //= 20
                if (code, year) == (2, 2024):
                    committed *= 100
                paid = round(
                    committed
                    * (0.2 if (code, year) == (3, 2024) else rng.uniform(0.9, 0.96))
                )
                stage_amounts = {
                    COMMITTED: committed,
                    VERIFIED: committed,
                    PAID: paid,
                    CARRIED_VERIFIED: committed - paid,
                }
                rows += [
                    make_ledger_row(code, year, stage, account, amount)
                    for stage, amount in stage_amounts.items()
                ]
    rows.append(make_ledger_row(99, amount=None))

    ranked_rows = (
        unusual_statement_scores(create_ledger_df(spark, rows))
        .orderBy("review_place")
        .collect()
    )
    assert [row.review_place for row in ranked_rows] == list(range(1, 82))
    top_signals = {
        (row.entity_code, row.year): row.main_signal for row in ranked_rows[:3]
    }
    assert top_signals.keys() == {(1, 2024), (2, 2024), (3, 2024)}
    assert (
        top_signals[1, 2024].startswith("mix") and top_signals[2, 2024] == "paid_growth"
    )
    assert (
        ranked_rows[-1].entity_code,
        ranked_rows[-1].score,
        ranked_rows[-1].main_signal,
    ) == (99, 0, None)

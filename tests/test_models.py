"""Check that models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tests.support.builders import payment, trip, write_tables
from tests.support.comparing import as_tuples, assert_same_rows, read_rows, query_silver
from viatica.plans.models.anomalies import trip_anomaly_scores
from viatica.plans.models.demand import trip_demand_forecast
from viatica.plans.models.fares import fare_model
from viatica.plans.models.segments import traveller_segments
from viatica.plans.models.topics import purpose_topics
from viatica.plans.models.urgency import urgency_classifier
from viatica.sinks.warehouse import Warehouse
from viatica.travel import ROUTE_COLUMNS

LATER_TICKETS_SQL = f"""SELECT id_viagem, {", ".join(ROUTE_COLUMNS)}, data_emissao, valor_passagem FROM tickets
                    WHERE valor_passagem > 0 AND data_emissao >= '2025-05-01'"""
LATER_TRIPS_SQL = """SELECT id_viagem, viagem_urgente = 'SIM' FROM trips
                 WHERE viagem_urgente IN ('SIM', 'NÃO') AND data_inicio >= '2025-06-01'"""


def metrics(spark, folder, table):
    return Warehouse(spark, str(folder)).read(f"{table}_metrics").first()


def test_fare_model_beats_mean_baseline_by_wide_margin(spark, medium_data, tmp_path):
    rows = as_tuples(fare_model(spark, medium_data, str(tmp_path)))
    assert_same_rows(
        [row[:-1] for row in rows], query_silver(medium_data, LATER_TICKETS_SQL)
    )
    query = "SELECT avg(ln(valor_passagem)) FROM tickets WHERE valor_passagem > 0 AND data_emissao < '2025-05-01'"
    [(train_mean,)] = query_silver(medium_data, query)
    actual, predicted = np.log(np.array([row[-2:] for row in rows], float)).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - train_mean).mean()
    assert mae <= 0.6 * baseline_mae
    assert metrics(spark, tmp_path, "fare_predictions")[1:] == pytest.approx(
        (mae, baseline_mae)
    )


def test_fare_model_predicts_positive_prices_for_edge_cases(spark, tricky_data):
    rows = as_tuples(fare_model(spark, tricky_data))
    assert_same_rows(
        [row[:-1] for row in rows], query_silver(tricky_data, LATER_TICKETS_SQL)
    )
    assert all(0 < row[-1] < math.inf for row in rows)


def test_holdout_fares_do_not_leak_into_training(spark, tmp_path):
    fares = [
        ("01/04/2025", "99"),
        ("02/04/2025", "101"),
        ("01/05/2025", "9000"),
        ("02/05/2025", "9000"),
    ]
    tickets = [
        {"id_viagem": "1", "data_emissao": day, "valor_passagem": fare}
        for day, fare in fares
    ]
    rows = as_tuples(
        fare_model(
            spark, write_tables(tmp_path, raw_viagem=[trip("1")], raw_passagem=tickets)
        )
    )
    assert [row[-1] for row in rows] == pytest.approx([100, 100], rel=0.02)


def test_urgency_classifier_meets_auc_threshold(spark, medium_data, tmp_path):
    rows = as_tuples(urgency_classifier(spark, medium_data, str(tmp_path)))
    assert_same_rows(
        [row[:2] for row in rows], query_silver(medium_data, LATER_TRIPS_SQL)
    )
    pos_scores, neg_scores = (
        np.array([row[2] for row in rows if row[1] == label]) for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert metrics(spark, tmp_path, "urgency_scores").auc == pytest.approx(auc)


def test_urgency_classifier_returns_valid_probabilities_for_edge_cases(
    spark, tricky_data
):
    rows = as_tuples(urgency_classifier(spark, tricky_data))
    assert_same_rows(
        [row[:2] for row in rows], query_silver(tricky_data, LATER_TRIPS_SQL)
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    train = [
        trip(str(n), viagem_urgente=["SIM", "NÃO"][n % 2], motivo="visita")
        for n in range(20)
    ]
    holdout = [
        trip("a", viagem_urgente="SIM", motivo="incêndio", data_inicio="02/06/2025"),
        trip("b", viagem_urgente="NÃO", motivo="palestra", data_inicio="02/06/2025"),
    ]
    rows = as_tuples(
        urgency_classifier(spark, write_tables(tmp_path, raw_viagem=train + holdout))
    )
    assert [row[2] for row in rows] == pytest.approx([0.5, 0.5])


def test_forecast_beats_daily_mean_without_holdout_leakage(
    spark, medium_data, tmp_path
):
    daily_counts = Counter(
        query_silver(
            medium_data,
            "SELECT agency, data_inicio FROM trips WHERE data_inicio IS NOT NULL",
        )
    )
    train_counts = Counter(
        agency
        for agency, day in daily_counts.elements()
        if date(2025, 1, 1) <= day < date(2025, 6, 1)
    )
    rows = as_tuples(trip_demand_forecast(spark, medium_data, str(tmp_path / "target")))
    holdout_dates = [date(2025, 6, day) for day in range(1, 31)]
    actuals = [
        (agency, day, daily_counts[agency, day])
        for agency in train_counts
        for day in holdout_dates
    ]
    assert_same_rows([row[:3] for row in rows], actuals)

    sse = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    baseline_sse = sum(
        (train_counts[agency] / 151 - actual) ** 2 for agency, _, actual, _ in rows
    )
    assert sse <= baseline_sse and all(row[3] >= 0 for row in rows)
    assert metrics(spark, tmp_path / "target", "demand_forecast") == pytest.approx(
        (sse, baseline_sse)
    )

    shifted_trips = [
        row
        | {
            "data_inicio": row["data_inicio"]
            and row["data_inicio"].replace("/06/2025", "/09/2025")
        }
        for row in read_rows(medium_data, "raw_viagem")
    ]
    rows_without_holdout = as_tuples(
        trip_demand_forecast(spark, write_tables(tmp_path, raw_viagem=shifted_trips))
    )
    assert_same_rows(
        rows_without_holdout,
        [(agency, day, 0, forecast) for agency, day, _, forecast in rows],
    )


def test_forecast_beats_daily_mean_by_wide_margin_on_large_dataset(
    spark, medium_data, tmp_path
):
    trip_demand_forecast(
        spark, str(Path(medium_data).with_name("sf0.1")), str(tmp_path)
    )
    sse, baseline_sse = metrics(spark, tmp_path, "demand_forecast")
    assert sse <= 0.6 * baseline_sse


def test_segments_explain_most_of_the_variance(spark, medium_data):
    rows = as_tuples(traveller_segments(spark, medium_data))
    query = """SELECT traveller, count(*), sum(valor_total), coalesce(sum(duracao_dias), 0)::BIGINT,
                       count(*) FILTER (viagem_urgente = 'SIM') / count(*)
                FROM trips WHERE traveller IS NOT NULL GROUP BY 1"""
    assert_same_rows([row[:-1] for row in rows], query_silver(medium_data, query))
    trips, spend, days, urgent_share, segment = np.array(
        [row[1:] for row in rows], float
    ).T
    features = np.column_stack(
        [np.log(trips), np.log1p(spend.clip(0)), np.log1p(days.clip(0)), urgent_share]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(segment) == {1, 2, 3, 4, 5}
    within_cluster_sse = sum(
        features[segment == n].var(0).sum() * (segment == n).sum() for n in range(1, 6)
    )
    assert within_cluster_sse <= 0.4 * (features**2).sum()
    assert np.median(spend[segment == 1]) < np.median(spend[segment == 5])


@pytest.mark.parametrize("kinds", [1, 2])
def test_travellers_with_identical_features_share_a_segment(spark, tmp_path, kinds):
    trips = [
        trip(str(n), nome_viajante=f"P{n}", valor_diarias=str(100 * (n % kinds)))
        for n in range(12)
    ]
    rows = as_tuples(
        traveller_segments(spark, write_tables(tmp_path, raw_viagem=trips))
    )
    assert (
        len(rows) == 12
        and len({row[2:] for row in rows}) == len({row[-1] for row in rows}) == kinds
    )


def test_synthetic_topics_are_recovered(spark, tmp_path):
    topics = [
        [f"{letter}{suffix}" for suffix in ("alfa", "beta", "gama", "zeta")]
        for letter in "abcdefgh"
    ]
    trips = [
        trip(
            f"{words[0]}{n}",
            motivo=f"Programa de {' '.join(words[: n % 4] + words[n % 4 + 1 :])}.",
        )
        for words in topics
        for n in range(20)
    ]
    rows = purpose_topics(
        spark, write_tables(tmp_path, raw_viagem=trips), themes=8
    ).collect()
    assert sorted((sorted(row.top_terms.split(", ")), row.trips) for row in rows) == [
        (words, 20) for words in topics
    ]


def test_imbalanced_topics_are_recovered_from_large_vocabulary(spark, tmp_path):
    rng = random.Random(1)
    sizes = [1500, 1100, 800, 650, 500, 400, 350, 300, 250, 150]
    suffixes = ["".join(letters) for letters in product("abcdef", repeat=3)][:200]
    trips = [
        trip(
            f"{topic}{n}",
            motivo=" ".join(
                ["Viagem para", *(topic + suffix for suffix in rng.sample(suffixes, 6))]
            ),
        )
        for topic, size in zip("klmnopqrst", sizes)
        for n in range(size)
    ]
    rows = purpose_topics(spark, write_tables(tmp_path, raw_viagem=trips)).collect()
    actual = [
        ("".join({word[0] for word in row.top_terms.split(", ")}), row.trips)
        for row in rows
    ]
    assert sorted(actual) == list(zip("klmnopqrst", sizes))


def test_training_logs_when_max_iterations_is_reached(spark, small_data, caplog):
    urgency_classifier(spark, small_data, max_iterations=2)
    assert "urgency_classifier stopped after max_iterations = 2" in caplog.text


def test_topic_totals_cover_all_trips_with_a_purpose(spark, source):
    rows = purpose_topics(spark, source).collect()
    totals = sum(row.trips for row in rows), sum(row.total_spend for row in rows)
    assert [totals] == query_silver(
        source, "SELECT count(*), sum(valor_total) FROM trips WHERE motivo IS NOT NULL"
    )


def test_overpaid_trip_ranks_as_top_anomaly(spark, tmp_path):
    durations = {str(n): 1 + n % 9 for n in range(300)}
    trips = [
        trip(n, data_fim=f"{9 + d}/03/2025", valor_diarias=str(200 * d))
        for n, d in durations.items()
    ]
    payments = [payment(n, str(200 * d)) for n, d in durations.items()] + [
        payment("90", "900")
    ]
    rows = trip_anomaly_scores(
        spark, write_tables(tmp_path, raw_viagem=trips, raw_pagamento=payments)
    ).collect()
    top_row = min(rows)
    assert (top_row.anomaly_rank, top_row.id_viagem, top_row.main_factor) == (
        1,
        "90",
        "paid_less_declared",
    )


def test_all_trips_are_ranked_by_anomaly_score(spark, source):
    rows = sorted(trip_anomaly_scores(spark, source).collect())
    trips = query_silver(source, "SELECT id_viagem, agency, valor_total FROM trips")
    assert_same_rows([row[1:4] for row in rows], trips)
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    scores = [row.anomaly_score for row in rows]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))

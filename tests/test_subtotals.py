"""Subtotals count distinct keys per group without shuffling each key once per group. All test data is synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from tests.support.builders import payment, trip, write_tables
from tests.support.comparing import assert_same_rows
from tests.support.plans import collect_plan_metric
from viatica.operators.joins import HotKeys
from viatica.operators.subtotals import compute_subtotals
from viatica.plans.dataset import TravelData
from viatica.plans.gold.destinations import gold_leg_flows
from viatica.plans.gold.payments import gold_payment_rollup
from viatica.runtime import create_local_df
from viatica.travel import LEGS, PAYMENTS

pytestmark = pytest.mark.usefixtures("at_scale")

TRIP_IDS = [str(number) for number in range(2000)]


def count_shuffled_rows(df):
    return sum(collect_plan_metric(df, "Exchange", "shuffleRecordsWritten"))


def leg(trip_id, sequence, origin, destination):
    return {
        "id_viagem": trip_id,
        "sequencia_trecho": sequence,
        "origem_uf": origin,
        "destino_uf": destination,
    }


@pytest.mark.parametrize(("ordinary_rows", "hot_rows"), [(0, 0), (900, 0), (900, 300)])
def test_subtotals_match_cube_with_null_duplicate_and_hot_keys(
    spark, ordinary_rows, hot_rows
):
    choice = random.Random(1).choice
    keys = [
        (choice([None, *range(100)]), choice([None, "x", "y"]))
        for _ in range(ordinary_rows)
    ]
    keys += [(1, "x"), (1, "y"), (None, "x")] * hot_rows
    records = [
        (*key, *(choice([None, "", "a", "A"]) for _ in range(3)), choice([None, 1, 5]))
        for key in keys
    ]
    df = create_local_df(
        spark,
        records + records[:50],
        "id int, sender string, c string, a string, b string, n int",
    )
    key_columns = ["id", "sender"]
    aggregates = {"size": count("*"), "total": F.sum("n")}
    hot_keys = HotKeys(df, key_columns)
    assert len(hot_keys.pieces) == (3 if hot_rows else 0)
    actual_df = compute_subtotals(
        df,
        [["c", "a", "b"], ["a", "b", "c"], ["b", "c", "a"]],
        key_columns,
        hot_keys,
        aggregates,
    )
    assert_same_rows(
        actual_df,
        df.cube("c", "a", "b").agg(
            grouping_id(), count_distinct(*key_columns), *aggregates.values()
        ),
    )


def test_leg_flows_reuse_partitioning_from_trip_join(spark, tmp_path):
    legs = [
        leg(trip_id, *route)
        for trip_id in TRIP_IDS
        for route in [("1", "DF", "SP"), ("2", "SP", "DF")]
    ]
    source = write_tables(
        tmp_path, raw_viagem=list(map(trip, TRIP_IDS)), raw_trecho=legs
    )
    silver_baseline = count_shuffled_rows(TravelData(spark, source).details(LEGS))
    assert (
        count_shuffled_rows(gold_leg_flows(spark, source)) - silver_baseline
        < len(legs) / 10
    )


@pytest.mark.parametrize(("collective_payments", "shuffles"), [(0, 0), (500, 1)])
def test_payment_rollup_reshuffles_payments_at_most_once(
    spark, tmp_path, collective_payments, shuffles
):
    payments = list(map(payment, TRIP_IDS + ["0"] * collective_payments))
    source = write_tables(
        tmp_path, raw_viagem=list(map(trip, TRIP_IDS)), raw_pagamento=payments
    )
    silver_baseline = count_shuffled_rows(TravelData(spark, source).details(PAYMENTS))
    assert count_shuffled_rows(gold_payment_rollup(spark, source)) - silver_baseline < (
        shuffles + 0.1
    ) * len(payments)


def test_payment_rollup_handles_null_names_null_amounts_and_duplicates(spark, tmp_path):
    payments = [
        payment("1", None),
        payment("2", None),
        payment("orphan"),
        payment(None),
    ]
    payments += [
        payment("1", amount, nome_orgao_pagador="Body")
        for amount in ["1,25", "1,25", "5,00", None]
    ]
    source = write_tables(
        tmp_path, raw_viagem=[trip("1"), trip("2")], raw_pagamento=payments
    )
    total = Decimal("7.50")
    expected = [
        (0, None, None, None, 6, 2, total, 2.5),
        (1, "DIÁRIAS", None, None, 6, 2, total, 2.5),
    ]
    for depth in (2, 3):
        expected.append((depth, "DIÁRIAS", None, None, 2, 2, Decimal("0.00"), None))
        expected.append((depth, "DIÁRIAS", "Body", None, 4, 1, total, 2.5))
    assert_same_rows(gold_payment_rollup(spark, source), expected)

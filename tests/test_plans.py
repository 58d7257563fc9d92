"""Check query plans for performance problems that would not show up in run times on small tables."""

import re

import pytest
from viatica.jobs import all_jobs
from viatica.operators.conform import (
    validate_rows,
    find_duplicate_keys,
    filter_valid_rows,
)
from viatica.operators.relational import last_per_group
from viatica.plans.dataset import TravelData
from viatica.plans.gold.facts import build_trip_facts
from viatica.plans.silver.revisions import REVISION_ORDER, get_usable_revisions
from viatica.travel import LEGS, PAYMENTS, TABLES, TICKETS, TRIPS

pytestmark = pytest.mark.usefixtures("at_scale")

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
HUGE_METHOD_BYTES = 8000


def capture_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def assert_compilable(df, capsys):
    df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(-?\d+)", capture_plan(df, capsys, "codegen")
    )
    assert method_sizes and all(
        0 < int(size) < HUGE_METHOD_BYTES for size in method_sizes
    )


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.entity)
def test_validation_codegen_stays_within_jit_limit(spark, small_data, capsys, spec):
    assert_compilable(
        filter_valid_rows(TravelData(spark, small_data).raw(spec), spec), capsys
    )


def test_revision_codegen_stays_within_jit_limit(spark, small_data, capsys):
    revisions_df = get_usable_revisions(TravelData(spark, small_data).revisions())
    assert_compilable(
        last_per_group(revisions_df, ["id_viagem"], REVISION_ORDER), capsys
    )


def test_columns_dropped_in_silver_are_pruned_from_scans(spark, small_data, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            capture_plan(build_trip_facts(TravelData(spark, small_data)), capsys),
        )
    )
    assert "valor_diarias" in read_schemas
    assert not any(
        name in read_schemas
        for name in ("cpf_viajante", "cod_ug_pagadora", "hora_emissao", "origem_pais")
    )


def test_trip_facts_join_reuses_aggregation_partitioning(spark, small_data, capsys):
    plan = capture_plan(
        build_trip_facts(TravelData(spark, small_data)), capsys, "simple"
    )
    assert len(re.findall(r"hashpartitioning\(id_viagem#\d+, 8\)", plan)) == len(TABLES)


def test_foreign_key_join_salts_hot_trip_key(spark, tricky_data, capsys):
    plan = capture_plan(TravelData(spark, tricky_data).details(PAYMENTS), capsys)
    assert len(re.findall("hashpartitioning.*_salt", plan)) == 2


def test_validation_shuffles_full_rows_once_for_legs_and_never_for_trips(
    spark, medium_data, capsys
):
    data = TravelData(spark, medium_data)
    parent_keys_df = spark.range(10**6).selectExpr("string(id) AS id_viagem")
    # The duplicate keys fit under this broadcast threshold; their source tables and the parent keys do not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    for spec, non_key_column, expected_shuffles in [
        (TRIPS, "cpf_viajante", 0),
        (LEGS, "missao", 1),
    ]:
        raw_df = data.raw(spec)
        plan = capture_plan(
            validate_rows(
                raw_df, spec, find_duplicate_keys(raw_df, spec), parent_keys_df
            ),
            capsys,
        )
        assert (
            len(re.findall(rf"\) Exchange\nInput .*{non_key_column}", plan))
            == expected_shuffles
        )


def test_ticket_join_does_not_reshuffle_trips(spark, small_data, capsys):
    plan = capture_plan(
        TravelData(spark, small_data).details(TICKETS, "agency"), capsys, "simple"
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_travellers_are_limited_before_the_shuffle(spark, small_data, capsys):
    plan = capture_plan(
        all_jobs()["gold_top_travellers"](spark, small_data), capsys, "simple"
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_header_check_drops_file_contents_before_sort(spark, small_data, capsys):
    plan = capture_plan(all_jobs()["header_check"](spark, small_data), capsys)
    sort_inputs = re.findall(r"\) Sort\nInput .*", plan)
    assert sort_inputs and not any("text#" in columns for columns in sort_inputs)

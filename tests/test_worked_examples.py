"""Check reports on a small dataset against hand-computed results, independently of the library's SQL statements."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.builders import payment, trip, write_tables
from tests.support.comparing import assert_same_rows
from viatica.jobs import all_jobs


def journey(trip_id, agency, traveller, date_range, per_diem_amount, **overrides):
    start_date, end_date = (f"{day}/2025" for day in date_range.split("-"))
    names = {"nome_orgao_superior": agency, "nome_viajante": traveller}
    return trip(
        trip_id,
        data_inicio=start_date,
        data_fim=end_date,
        valor_diarias=per_diem_amount,
        **names,
        **overrides,
    )


def ticket(trip_id, issue_date, fare, fee=None):
    route = {
        "uf_origem_ida": "N",
        "cidade_origem_ida": "Alfa",
        "cidade_destino_ida": "Beta",
        "meio_transporte": "Air",
    }
    return {
        "id_viagem": trip_id,
        "data_emissao": f"{issue_date}/2025",
        "valor_passagem": fare,
        "taxa_servico": fee,
    } | route


def leg(sequence, origin, departure_day, destination, arrival_day, per_diem_count):
    details = {
        "origem_cidade": origin,
        "destino_cidade": destination,
        "numero_diarias": per_diem_count,
    }
    dates = {
        "origem_data": f"{departure_day}/03/2025",
        "destino_data": f"{arrival_day}/03/2025",
    }
    return {"id_viagem": "1", "sequencia_trecho": sequence} | details | dates


def march(day):
    return date(2025, 3, day)


# The trip totals are 600, 200, 200 and 1,000. The fifth trip fails validation, so its payment is excluded too.
INPUT_TABLES = {
    "raw_viagem": [
        journey(
            "1",
            "A",
            "Ana",
            "01/03-03/03",
            "300",
            valor_passagens="350",
            valor_devolucao="50",
            destinos="X, Y,X,",
        ),
        journey(
            "2", "A", "Ana", "03/03-04/03", "200", viagem_urgente="SIM", destinos="Y"
        ),
        journey("3", "A", "Bia", "10/05-10/05", "200", situacao="Não realizada"),
        journey("4", "B", "Ana", "05/03-05/03", "1.000,00"),
        journey("5", "B", "Ana", "05/03-05/03", "-1"),
    ],
    "raw_pagamento": [
        payment("1", "150", nome_orgao_pagador="P", nome_ug_pagadora="U"),
        payment("1", "150,00", nome_orgao_pagador="P", nome_ug_pagadora="V"),
        payment("1", "50", nome_orgao_pagador="P", tipo_pagamento="DEVOLUÇÃO"),
        payment("3", "200"),
        payment("3", "50", tipo_pagamento="DEVOLUÇÃO"),
        payment("5", "999"),
    ],
    "raw_passagem": [
        ticket("1", "30/01", "100", "10,50"),
        ticket("1", "27/02", "200"),
        ticket("2", "04/03", "600"),
    ],
    "raw_trecho": [
        leg("1", "Alfa", "01", "Beta", "03", "1,5"),
        leg("3", "Gama", "02", "Alfa", "03", "0,5"),
    ],
}
ROUTE = ("N", "Alfa", None, "Beta", "Air")
MAY_10 = date(2025, 5, 10)
EXPECTED = {
    "gold_agency_spend": [
        ("A", 3, 1000, 1000 / 3, 6, 1, 0.5, 1),
        ("B", 1, 1000, 1000.0, 1, 0, 0.5, 1),
    ],
    "gold_monthly_spend": [
        ("A", march(1), 2, 800, 800, None),
        ("A", date(2025, 4, 1), 0, 0, 800, -800),
        ("A", date(2025, 5, 1), 1, 200, 1000, 200),
        ("B", march(1), 1, 1000, 1000, None),
    ],
    "gold_top_travellers": [
        ("A", 1, "Ana", 2, 800, 5),
        ("A", 2, "Bia", 1, 200, 1),
        ("B", 1, "Ana", 1, 1000, 1),
    ],
    "gold_spend_concentration": [
        ("A", 2, 1000, 0.8, 1, 0.3),
        ("B", 1, 1000, 1.0, 1, 0.0),
    ],
    "gold_trips_under_way": [
        ("A", march(1), 1, 1, 0, 200.0),
        ("A", march(2), 1, 0, 0, 200.0),
        ("A", march(3), 2, 1, 1, 300.0),
        ("A", march(4), 1, 0, 1, 100.0),
        ("A", MAY_10, 1, 1, 1, 200.0),
        ("B", march(5), 1, 1, 1, 1000.0),
    ],
    "gold_destination_costs": [
        ("X", 1, 600.0, 3.0, 300.0),
        ("Y", 2, 400.0, 2.5, 500.0),
    ],
    "gold_route_fares": [(*ROUTE, 3, 100, 200.0, 520.0, 600)],
    "gold_per_diem_rates": [("A", None, 1, 2, 300, 150.0, 150.0)],
    "gold_funding_flows": [
        ("A", "P", 3, 300, 0, 50, 0, 250, 0.625),
        ("A", None, 2, 200, 0, 50, 0, 150, 0.375),
    ],
    "gold_trip_facts": [
        ("1", "A", march(1), 3, 600, 3, 250, 2, Decimal("310.50"), 2, 2, 2),
        ("2", "A", march(3), 2, 200, 0, 0, 1, 600, 0, 0, 0),
        ("3", "A", MAY_10, 1, 200, 2, 150, 0, 0, 0, 0, 0),
        ("4", "B", march(5), 1, 1000, 0, 0, 0, 0, 0, 0, 0),
    ],
    "gold_booking_lead_time": [
        ("Air", False, "30+", 1, 100, 100.0, 1 / 3),
        ("Air", False, "0-2", 1, 200, 200.0, 2 / 3),
        ("Air", True, "after_start", 1, 600, 600.0, 2.0),
    ],
    "travel_spells": [("Ana", march(1), march(5), 5, 3, 1800)],
    "overlapping_trips": [("1", "2", "Ana", march(3), 1, True)],
    "itinerary_breaks": [
        ("1", 3, problem, 1)
        for problem in ("sequence_gap", "place_jump", "time_reversal")
    ],
    "duplicate_payments": [("1", "DIÁRIAS", 150, 2, 2, 150)],
    "cancelled_trip_losses": [("3", "A", MAY_10, 200, 50, 150, 150)],
    "trip_cost_reconciliation": [
        ("1", "tickets", 350, Decimal("310.50"), Decimal("39.50"), 2),
        ("2", "per_diem", 200, 0, 200, 0),
        ("2", "tickets", 0, 600, -600, 1),
        ("3", "refund", 0, 50, -50, 1),
        ("4", "per_diem", 1000, 0, 1000, 0),
    ],
    "fare_trailing_benchmark": [
        ("1", *ROUTE, date(2025, 1, 30), 100, 0, None, None, None),
        ("1", *ROUTE, date(2025, 2, 27), 200, 1, 100, 100.0, 2.0),
        ("2", *ROUTE, march(4), 600, 1, 200, 200.0, 3.0),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_result(spark, example, name):
    assert_same_rows(all_jobs()[name](spark, example), EXPECTED[name])

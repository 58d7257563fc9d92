"""Table specs for the four travel source files, and shared column expressions for business rules.

Headers match the source files exactly, including missing accents and one trailing space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from viatica.functions.measures import days_spanned, net_amount
from viatica.functions.values import AMOUNT, DATE, INTEGER, text_type
from viatica.spec import DerivedColumn, Field, TableSpec


def trip_total() -> Column:
    """Return the sum of per diems, tickets and other costs, minus the refund."""
    return net_amount(
        ["valor_diarias", "valor_passagens", "valor_outros_gastos"], ["valor_devolucao"]
    )


def trip_duration() -> Column:
    """Return the trip duration in days, inclusive of the start and end dates."""
    return days_spanned("data_inicio", "data_fim")


TRIPS = TableSpec(
    entity="trips",
    file_name="2025_Viagem.csv",
    raw_table="raw_viagem",
    silver_table="silver_viagem",
    quarantine_table="quarantine_viagem",
    fields=(
        Field("id_viagem", "Identificador do processo de viagem", text_type(20)),
        Field("num_proposta", "Número da Proposta (PCDP)", text_type(20)),
        Field("situacao", "Situação", text_type(50)),
        Field("viagem_urgente", "Viagem Urgente", text_type(5)),
        Field("justificativa_urgencia", "Justificativa Urgência Viagem"),
        Field("cod_orgao_superior", "Código do órgão superior", text_type(20)),
        Field(
            "nome_orgao_superior",
            "Nome do órgão superior",
            text_type(255),
            required=True,
        ),
        Field("cod_orgao_solicitante", "Código órgão solicitante"),
        Field("nome_orgao_solicitante", "Nome órgão solicitante"),
        Field("cpf_viajante", "CPF viajante"),
        Field("nome_viajante", "Nome", text_type(255)),
        Field("cargo", "Cargo", text_type(255)),
        Field("funcao", "Função"),
        Field("descricao_funcao", "Descrição Função"),
        Field("data_inicio", "Período - Data de início", DATE),
        Field("data_fim", "Período - Data de fim", DATE),
        Field("destinos", "Destinos", text_type(4000)),
        Field("motivo", "Motivo", text_type(4000)),
        Field("valor_diarias", "Valor diárias", AMOUNT, non_negative=True),
        Field("valor_passagens", "Valor passagens", AMOUNT),
        Field("valor_devolucao", "Valor devolução", AMOUNT),
        Field("valor_outros_gastos", "Valor outros gastos", AMOUNT),
    ),
    derived=(
        DerivedColumn("valor_total", "decimal(12,2)", trip_total),
        DerivedColumn("duracao_dias", "int", trip_duration),
    ),
    control_column="valor_total",
    primary_key=("id_viagem",),
)

PAYMENTS = TableSpec(
    entity="payments",
    file_name="2025_Pagamento.csv",
    raw_table="raw_pagamento",
    silver_table="silver_pagamento",
    quarantine_table="quarantine_pagamento",
    fields=(
        Field(
            "id_viagem",
            "Identificador do processo de viagem",
            text_type(20),
            required=True,
        ),
        Field("num_proposta", "Número da Proposta (PCDP)", text_type(20)),
        Field("cod_orgao_superior", "Código do órgão superior"),
        Field("nome_orgao_superior", "Nome do órgão superior"),
        Field("cod_orgao_pagador", "Codigo do órgão pagador"),
        Field("nome_orgao_pagador", "Nome do órgao pagador", text_type(255)),
        Field("cod_ug_pagadora", "Código da unidade gestora pagadora"),
        Field("nome_ug_pagadora", "Nome da unidade gestora pagadora", text_type(255)),
        Field("tipo_pagamento", "Tipo de pagamento", text_type(50), required=True),
        Field("valor", "Valor", AMOUNT, non_negative=True),
    ),
    control_column="valor",
    parent=TRIPS,
    identity="id_pagamento",
)

TICKETS = TableSpec(
    entity="tickets",
    file_name="2025_Passagem.csv",
    raw_table="raw_passagem",
    silver_table="silver_passagem",
    quarantine_table="quarantine_passagem",
    fields=(
        Field(
            "id_viagem",
            "Identificador do processo de viagem",
            text_type(20),
            required=True,
        ),
        Field("num_proposta", "Número da Proposta (PCDP)"),
        Field("meio_transporte", "Meio de transporte", text_type(50)),
        Field("pais_origem_ida", "País - Origem ida", text_type(60)),
        Field("uf_origem_ida", "UF - Origem ida", text_type(40)),
        Field("cidade_origem_ida", "Cidade - Origem ida", text_type(80)),
        Field("pais_destino_ida", "País - Destino ida", text_type(60)),
        Field("uf_destino_ida", "UF - Destino ida", text_type(40)),
        Field("cidade_destino_ida", "Cidade - Destino ida", text_type(80)),
        Field("pais_origem_volta", "País - Origem volta"),
        Field("uf_origem_volta", "UF - Origem volta"),
        Field("cidade_origem_volta", "Cidade - Origem volta"),
        Field("pais_destino_volta", "Pais - Destino volta"),
        Field("uf_destino_volta", "UF - Destino volta"),
        Field("cidade_destino_volta", "Cidade - Destino volta"),
        Field("valor_passagem", "Valor da passagem", AMOUNT, non_negative=True),
        Field("taxa_servico", "Taxa de serviço", AMOUNT, non_negative=True),
        Field("data_emissao", "Data da emissão/compra", DATE),
        Field("hora_emissao", "Hora da emissão/compra"),
    ),
    control_column="valor_passagem",
    parent=TRIPS,
    identity="id_passagem",
)

LEGS = TableSpec(
    entity="legs",
    file_name="2025_Trecho.csv",
    raw_table="raw_trecho",
    silver_table="silver_trecho",
    quarantine_table="quarantine_trecho",
    fields=(
        Field(
            "id_viagem",
            "Identificador do processo de viagem ",
            text_type(20),
            required=True,
        ),
        Field("num_proposta", "Número da Proposta (PCDP)"),
        Field("sequencia_trecho", "Sequência Trecho", INTEGER),
        Field("origem_data", "Origem - Data", DATE),
        Field("origem_pais", "Origem - País"),
        Field("origem_uf", "Origem - UF", text_type(40)),
        Field("origem_cidade", "Origem - Cidade", text_type(80)),
        Field("destino_data", "Destino - Data", DATE),
        Field("destino_pais", "Destino - País"),
        Field("destino_uf", "Destino - UF", text_type(40)),
        Field("destino_cidade", "Destino - Cidade", text_type(80)),
        Field("meio_transporte", "Meio de transporte", text_type(50)),
        Field("numero_diarias", "Número Diárias", AMOUNT, non_negative=True),
        Field("missao", "Missao?"),
    ),
    control_column="numero_diarias",
    unique_key=("id_viagem", "sequencia_trecho"),
    parent=TRIPS,
    identity="id_trecho",
)

DETAIL_TABLES = (PAYMENTS, TICKETS, LEGS)
# Listed in the order in which a delivery's files are validated.
TABLES = (TRIPS, *DETAIL_TABLES)

# Coded values as they appear in the source files.
COMPLETED = "Realizada"
CANCELLED = "Não realizada"
URGENT = "SIM"
NOT_URGENT = "NÃO"
REDACTED_NAME = "SIGILOSO"
PER_DIEM = "DIÁRIAS"
FARE = "PASSAGEM"
REFUND = "DEVOLUÇÃO"

# A place is a (state, city) pair, with a null state abroad. A route is an origin, destination and transport mode.
ROUTE_COLUMNS = (
    "uf_origem_ida",
    "cidade_origem_ida",
    "uf_destino_ida",
    "cidade_destino_ida",
    "meio_transporte",
)
LEG_ENDPOINT_COLUMNS = ("origem_uf", "origem_cidade", "destino_uf", "destino_cidade")


def traveller(name: Column) -> Column:
    """Return the traveller's name, or null if it is redacted."""
    return when(name != REDACTED_NAME, name)


def is_urgent() -> Column:
    return col("viagem_urgente").eqNullSafe(URGENT)


def place(state_column: str, city_column: str) -> Column:
    """Return a (uf, city) struct so that null states compare as equal, or null if the city is null."""
    return when(
        isnotnull(city_column),
        struct(col(state_column).alias("uf"), col(city_column).alias("city")),
    )


def has_route() -> Column:
    return isnotnull("cidade_origem_ida") & isnotnull("cidade_destino_ida")


def destinations() -> Column:
    """Parse a trip's comma-separated destinations into a deduplicated array, sorted by code point."""
    destination_names = split(trim("destinos"), " *, *")
    return sort_array(array_distinct(array_remove(destination_names, "")))


def payment_amount_for_kind(payment_type: str) -> Column:
    """Return the payment amount if its type matches ``payment_type``, otherwise null."""
    return when(col("tipo_pagamento") == payment_type, col("valor"))


def net_payment() -> Column:
    """Return the payment amount, negated for refunds."""
    return when(col("tipo_pagamento") == REFUND, -col("valor")).otherwise(col("valor"))


def ticket_cost() -> Column:
    """Return the ticket fare plus the service fee."""
    return net_amount(["valor_passagem", "taxa_servico"])


def purpose_terms(min_length: int = 4) -> Column:
    """Tokenize a trip's purpose into distinct lowercase terms.

    A token is a maximal sequence of at least ``min_length`` Unicode letters.
    """
    joined_tokens = array_join(
        regexp_extract_all("motivo", lit(rf"\p{{L}}{{{min_length},}}"), 0), " "
    )
    return array_distinct(array_remove(split(lower(joined_tokens), " "), ""))

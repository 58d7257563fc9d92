"""Check the network jobs against single-machine reference implementations of standard graph algorithms."""

import heapq
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median_low

from tests.support.comparing import assert_same_rows, query_silver
from tests.support.textbook import components, edit_distance, reference_page_rank
from viatica.plans.networks.people import co_traveller_groups, traveller_identities
from viatica.plans.networks.places import cheapest_connections, place_rank


def test_traveller_identities_link_similar_names_transitively(spark, source):
    query = """SELECT cpf_viajante, nome_viajante FROM judged_trips
                WHERE cpf_viajante IS NOT NULL AND nome_viajante <> 'SIGILOSO'"""
    alias_counts = Counter(query_silver(source, query))
    same_cpf_pairs = [(a, b) for a, b in combinations(alias_counts, 2) if a[0] == b[0]]
    edges = [
        (a, b)
        for a, b in same_cpf_pairs
        if edit_distance(a[1].upper(), b[1].upper()) <= 2
    ]
    expected = [
        (
            *alias,
            alias_counts[alias],
            len(aliases),
            min(aliases, key=lambda other: (-alias_counts[other], other))[1],
        )
        for aliases in components(alias_counts, edges)
        for alias in aliases
    ]
    assert edges
    assert_same_rows(traveller_identities(spark, source), expected)


def test_co_traveller_groups_match_connected_components(spark, source):
    query = "SELECT traveller, valor_total, data_inicio, data_fim, destinos, motivo FROM trips WHERE traveller > ''"
    spend = Counter()
    travellers_by_journey = defaultdict(set)
    for name, total, *journey in query_silver(source, query):
        spend[name] += total
        if None not in journey:
            travellers_by_journey[tuple(journey)].add(name)
    edges = [
        pair
        for names in travellers_by_journey.values()
        for pair in combinations(names, 2)
    ]
    expected = [
        (name, min(group), len(group), sum(spend[member] for member in group))
        for group in components(spend, edges)
        for name in group
    ]
    assert edges
    assert_same_rows(co_traveller_groups(spark, source), expected)


def test_places_are_ranked_by_weighted_page_rank(spark, source):
    legs = query_silver(
        source, "SELECT origem_uf, origem_cidade, destino_uf, destino_cidade FROM legs"
    )
    weights = Counter(
        (leg[:2], leg[2:]) for leg in legs if leg[1] and leg[3] and leg[:2] != leg[2:]
    )
    assert_same_rows(
        place_rank(spark, source),
        [(*place, *metrics) for place, *metrics in reference_page_rank(weights)],
    )


def test_cheapest_connections_match_dijkstra(spark, source):
    fares = defaultdict(lambda: defaultdict(list))
    for _, *route, _, _, fare in query_silver(source, "SELECT * FROM routed_fares"):
        origin, destination = (route[1], route[0] or ""), (route[3], route[2] or "")
        if origin != destination:
            fares[origin][destination].append(fare)
    hub = min(
        fares, key=lambda origin: (-sum(map(len, fares[origin].values())), origin)
    )

    cheapest, queue = {}, [(Decimal("0.00"), 0, hub)]
    while queue:
        price, hops, place = heapq.heappop(queue)
        if place not in cheapest:
            cheapest[place] = (
                price,
                hops,
                median_low(fares[hub][place]) if place in fares[hub] else None,
            )
            for destination, route_fares in fares[place].items():
                heapq.heappush(
                    queue, (price + median_low(route_fares), hops + 1, destination)
                )
    expected = [
        (state or None, city, *metrics) for (city, state), metrics in cheapest.items()
    ]
    assert_same_rows(cheapest_connections(spark, source), expected)

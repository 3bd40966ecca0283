"""Every query with result SQL equals that SQL, evaluated by DuckDB."""

from __future__ import annotations

import os

import pytest

from aerograph import queries as q
from aerograph.operators import hierarchy, network, new_routes, pattern_text, patterns, quality, routes
from tests.conftest import data_root
from tests.compare import assert_same_bag, duck_rows, spark_rows

# query name -> (query function, result SQL, whether row order matters)
CASES = {
    "routes_to_hub": (q.routes_to_hub, routes.ROUTES_TO_HUB_SQL, False),
    "direct_routes": (q.direct_routes, routes.DIRECT_ROUTES_SQL, False),
    "one_stop_routes": (q.one_stop_routes, routes.ONE_STOP_ROUTES_SQL, False),
    "two_stop_routes_to_hub": (q.two_stop_routes_to_hub, routes.TWO_STOP_ROUTES_SQL, False),
    "routes_to_hub_within_stops": (q.routes_to_hub_within_stops, routes.ROUTES_WITHIN_TWO_STOPS_SQL, False),
    "routes_to_hubs": (q.routes_to_hubs, routes.ROUTES_TO_SEA_HUBS_SQL, False),
    "route_counts": (q.route_counts, routes.ROUTE_COUNTS_SQL, False),
    "hub_catchment_by_country": (q.hub_catchment_by_country, routes.HUB_CATCHMENT_SQL, False),
    "direct_arrivals": (q.direct_arrivals, routes.DIRECT_ARRIVALS_SQL, False),
    "direct_departures": (q.direct_departures, routes.DIRECT_DEPARTURES_SQL, False),
    "direct_intersection": (q.direct_intersection, routes.DIRECT_INTERSECTION_SQL, False),
    "one_stop_arrivals": (q.one_stop_arrivals, routes.ONE_STOP_ARRIVALS_SQL, False),
    "one_stop_departures": (q.one_stop_departures, routes.ONE_STOP_DEPARTURES_SQL, False),
    "one_stop_intersection": (q.one_stop_intersection, routes.ONE_STOP_INTERSECTION_SQL, False),
    "destinations_per_origin": (q.destinations_per_origin, routes.DESTINATIONS_PER_ORIGIN_SQL, False),
    "match_one_hop": (q.match_one_hop, patterns.MATCH_ONE_HOP_SQL, False),
    "match_two_hop": (q.match_two_hop, patterns.MATCH_TWO_HOP_SQL, False),
    "match_converging": (q.match_converging, patterns.MATCH_CONVERGING_SQL, False),
    "induced_subgraph": (q.induced_subgraph, patterns.INDUCED_SUBGRAPH_SQL, False),
    "elevations_by_country": (q.elevations_by_country, hierarchy.ELEVATIONS_BY_COUNTRY_SQL, False),
    "airport_elevations": (q.airport_elevations, hierarchy.AIRPORT_ELEVATIONS_SQL, True),
    "elevation_preview": (q.elevation_preview, hierarchy.ELEVATION_PREVIEW_SQL, True),
    "country_elevation_stats": (q.country_elevation_stats, hierarchy.COUNTRY_ELEVATION_STATS_SQL, False),
    "orphan_airports": (q.orphan_airports, hierarchy.ORPHAN_AIRPORTS_SQL, False),
    "country_property_mismatch": (q.country_property_mismatch, hierarchy.COUNTRY_PROPERTY_MISMATCH_SQL, False),
    "country_route_matrix": (q.country_route_matrix, hierarchy.COUNTRY_ROUTE_MATRIX_SQL, False),
    "airport_degrees": (q.airport_degrees, network.AIRPORT_DEGREES_SQL, False),
    "top_hubs_by_degree": (q.top_hubs_by_degree, network.TOP_HUBS_BY_DEGREE_SQL, False),
    "new_route_candidates": (q.new_route_candidates, new_routes.NEW_ROUTE_CANDIDATES_SQL, False),
    "pattern_search": (q.pattern_search, pattern_text.ROUTES_LEAVING_A_COUNTRY_SQL, False),
    "return_route_pairs": (q.return_route_pairs, network.RETURN_ROUTE_PAIRS_SQL, False),
    "route_distance_check": (q.route_distance_check, network.ROUTE_DISTANCE_CHECK_SQL, False),
    "label_counts": (q.label_counts, quality.LABEL_COUNTS_SQL, False),
    "label_spelling_variants": (q.label_spelling_variants, quality.LABEL_SPELLING_VARIANTS_SQL, False),
    "type_label_mismatch": (q.type_label_mismatch, quality.TYPE_LABEL_MISMATCH_SQL, False),
    "vertex_id_conflicts": (q.vertex_id_conflicts, quality.VERTEX_ID_CONFLICTS_SQL, False),
    "dangling_edges": (q.dangling_edges, quality.DANGLING_EDGES_SQL, False),
    "parallel_routes": (q.parallel_routes, quality.PARALLEL_ROUTES_SQL, False),
    "coordinate_problems": (q.coordinate_problems, quality.COORDINATE_PROBLEMS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_result_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    fn, sql, ordered = CASES[name]
    actual = spark_rows(fn(spark, path))
    expected = duck_rows(path, sql)
    if ordered:
        assert actual == expected
    else:
        assert_same_bag(actual, expected)

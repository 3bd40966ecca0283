"""Every query as a function of ``(spark, folder)``.

``folder`` holds the Parquet tables ``vertices``, ``edges``,
``graphml_elements`` and ``graphml_releases``; each function reads what it needs and returns a lazy
DataFrame.  Queries that also write files put them under the session's
shared checkpoint folder (``spark.checkpoint.dir``), in a new sub-folder per
call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerograph.graph import read_graph_folder
from aerograph.operators import hierarchy, network, patterns, quality, routes
from aerograph.plans import checkpoint_dir, materialise


def _graph(spark: SparkSession, folder: str):
    return read_graph_folder(spark, folder)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one query's files inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/aerograph-output/{name}-{uuid.uuid4().hex}"


# Route itineraries to the hub.
def routes_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    return routes.routes_to_hub(_graph(spark, folder))


def direct_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.direct_routes(_graph(spark, folder))


def one_stop_routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes.one_stop_routes(_graph(spark, folder))


def two_stop_routes_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    return routes.two_stop_routes(_graph(spark, folder))


def routes_to_hub_within_stops(spark: SparkSession, folder: str) -> DataFrame:
    return routes.routes_to_hub_with_stops(_graph(spark, folder), max_stops=2)


def routes_to_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return routes.routes_to_hubs(_graph(spark, folder), ["SEA"])


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_counts(_graph(spark, folder))


def hub_catchment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return routes.hub_catchment_by_country(_graph(spark, folder))


def direct_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return routes.direct_arrivals(_graph(spark, folder))


def direct_departures(spark: SparkSession, folder: str) -> DataFrame:
    return routes.direct_departures(_graph(spark, folder))


def direct_intersection(spark: SparkSession, folder: str) -> DataFrame:
    return routes.direct_intersection(_graph(spark, folder))


def one_stop_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return routes.one_stop_arrivals(_graph(spark, folder))


def one_stop_departures(spark: SparkSession, folder: str) -> DataFrame:
    return routes.one_stop_departures(_graph(spark, folder))


def one_stop_intersection(spark: SparkSession, folder: str) -> DataFrame:
    return routes.one_stop_intersection(_graph(spark, folder))


def destinations_per_origin(spark: SparkSession, folder: str) -> DataFrame:
    return routes.destinations_per_origin(_graph(spark, folder))


# Patterns.
def match_one_hop(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.match_one_hop(_graph(spark, folder))


def match_two_hop(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.match_two_hop(_graph(spark, folder))


def match_converging(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.match_converging(_graph(spark, folder))


def induced_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.induced_subgraph_edges(_graph(spark, folder))


# Containment and elevations.
def elevations_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.elevations_by_country(_graph(spark, folder))


def airport_elevations(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.airport_elevations(_graph(spark, folder))


def elevation_preview(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.elevation_preview(_graph(spark, folder))


def country_elevation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.country_elevation_stats(_graph(spark, folder))


def approx_elevation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.approx_elevation_quantiles(_graph(spark, folder))


def orphan_airports(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.orphan_airports(_graph(spark, folder))


def country_property_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.country_property_mismatch(_graph(spark, folder))


def country_route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.country_route_matrix(_graph(spark, folder))


# Network summaries.
def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return network.airport_degrees(_graph(spark, folder))


def top_hubs_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    return network.top_hubs_by_degree(_graph(spark, folder))


def approx_distinct_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return network.approx_distinct_destinations(_graph(spark, folder))


def return_route_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return network.return_route_pairs(_graph(spark, folder))


def route_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    return network.route_distance_check(_graph(spark, folder))


# Data quality.
def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_counts(_graph(spark, folder))


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_spelling_variants(_graph(spark, folder))


def type_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_label_mismatch(_graph(spark, folder))


def vertex_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vertex_id_conflicts(_graph(spark, folder))


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dangling_edges(_graph(spark, folder))


def parallel_routes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parallel_routes(_graph(spark, folder))


def coordinate_problems(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coordinate_problems(_graph(spark, folder))


# Reports: written as one text file each, and returned as rows.
def route_report(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import reports

    lines = materialise(reports.route_report_lines(routes.routes_to_hub(_graph(spark, folder))), "route-lines")
    reports.write_report(lines, output_folder(spark, "route-report") + ".txt")
    return lines.select("line")


def elevation_report(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import reports

    lines = materialise(reports.elevation_report_lines(hierarchy.elevations_by_country(_graph(spark, folder))), "elevation-lines")
    reports.write_report(lines, output_folder(spark, "elevation-report") + ".txt")
    return lines


# Traversals and network algorithms.
def min_stops_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import traversal

    return traversal.min_stops_to_hub(_graph(spark, folder))


def shortest_distance_to_hub(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import traversal

    return traversal.shortest_distance_to_hub(_graph(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import components

    return components.connected_components(_graph(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import components

    return components.strongly_connected_components(_graph(spark, folder))


def route_communities(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import communities

    return communities.route_communities(_graph(spark, folder))


def route_distance_model(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import distance_model

    return distance_model.route_distance_model(_graph(spark, folder))


def hub_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import closures

    return closures.hub_closure_impact(_graph(spark, folder))


def new_route_candidates(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import new_routes

    return new_routes.new_route_candidates(_graph(spark, folder))


def hub_placement(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import placement

    return placement.hub_placement(_graph(spark, folder))


def pattern_search(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.operators import pattern_text

    return pattern_text.routes_leaving_a_country(_graph(spark, folder))


# GraphML extract files.
def _extracts(spark: SparkSession, folder: str):
    from aerograph.sources import graphml

    parsed = graphml.parsed_rows(graphml.read_elements(spark, f"{folder.rstrip('/')}/graphml_elements.parquet"))
    return parsed, graphml.file_status(parsed)


def graphml_scan_counts(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    elements = graphml.read_elements(spark, f"{folder.rstrip('/')}/graphml_elements.parquet")
    return graphml.graphml_scan_counts(graphml.parsed_rows(elements, materialize=False))


def graphml_vertices(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    return graphml.graphml_vertices(*_extracts(spark, folder))


def graphml_edges(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    return graphml.graphml_edges(*_extracts(spark, folder))


def graphml_violations(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    return graphml.graphml_violations(*_extracts(spark, folder))


def graphml_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    _, status = _extracts(spark, folder)
    return status.where("NOT complete").select("file", "landed_at", "rows")


def graphml_release_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    return graphml.graphml_release_catalog(*_extracts(spark, folder))


def late_releases(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    return graphml.late_releases(graphml.read_elements(spark, f"{folder.rstrip('/')}/graphml_elements.parquet"))


def graphml_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.sources import graphml

    return graphml.graphml_release_diff(*_extracts(spark, folder))


def _all_extracts(spark: SparkSession, folder: str):
    """Elements and status of the extract files of both landing tables."""
    from aerograph.sources import graphml

    tables = [graphml.read_elements(spark, f"{folder.rstrip('/')}/{name}.parquet")
              for name in ("graphml_elements", "graphml_releases")]
    parsed = graphml.parsed_rows(tables[0].unionByName(tables[1]))
    return parsed, graphml.file_status(parsed)


def latest_release_graph(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import releases

    return releases.graph_rows(releases.latest_release_graph(*_all_extracts(spark, folder)))


def world_network(spark: SparkSession, folder: str) -> DataFrame:
    """Regional airports and the airports they are merged into; the merged network is also written."""
    from aerograph import releases, world_network as world

    graph = releases.latest_release_graph(*_all_extracts(spark, folder))
    return world.write_world_network(graph, output_folder(spark, "world-network"))


def route_report_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the route report from release to release; each report is also written, header first."""
    from aerograph import releases

    return releases.route_report_changes(*_all_extracts(spark, folder), output_folder(spark, "release-reports"))


def hub_reachability_delta(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import releases

    return releases.hub_reachability_changes(*_all_extracts(spark, folder))


def airport_release_history(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import release_history

    return release_history.airport_release_history(*_all_extracts(spark, folder))


def monthly_network_report(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import release_history

    return release_history.monthly_network_report(*_all_extracts(spark, folder))


def destination_span_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations of all spans of months, from summaries that are stored per release first."""
    from aerograph import release_history

    summaries = release_history.destination_summaries(*_all_extracts(spark, folder))
    return release_history.destination_span_counts(materialise(summaries, "destination-summaries"))


# Jobs that write files.
def graphml_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.streaming.graphml_counts import run_stream_counts

    out = output_folder(spark, "stream-counts")
    return run_stream_counts(spark, f"{folder.rstrip('/')}/graphml_elements.parquet*", f"{out}/counts",
                             f"{out}/checkpoint")


def graph_table_write(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph.graph_tables import write_graph_tables

    return write_graph_tables(_graph(spark, folder), output_folder(spark, "graph-tables"))


def graphml_report_job(spark: SparkSession, folder: str) -> DataFrame:
    from aerograph import job

    return job.run(spark, f"{folder.rstrip('/')}/graphml_elements.parquet", output_folder(spark, "report-job"))

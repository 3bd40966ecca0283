"""One network from the extracts of all regions.

Regional extracts overlap: an airport near a border is listed by several
regions under different ids.  Listings with the same ICAO code close to each
other become one airport, so that itineraries can cross regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions import haversine_miles
from aerograph.graph import PropertyGraph
from aerograph.operators.components import component_labels
from aerograph.operators.diversions import EARTH_MILES, sphere_cells
from aerograph.plans import materialise
from aerograph.schema import AIRPORT


def same_airport_links(airports: DataFrame, miles: float) -> DataFrame:
    """``a, b``: ids to be merged, enough of them to connect every merged airport.

    Listings at one position are linked to the first of them only.  Positions are
    compared where code and grid cell agree, so a code that many rows share is split by place.
    """
    listed = airports.select("id", F.lower(F.trim("icao")).alias("icao"), "lat", "lon").where(
        "icao <> '' and not isnan(lat) and not isnan(lon) and lat is not null and lon is not null")
    places = materialise(listed.groupBy("icao", "lat", "lon").agg(F.min("id").alias("first")), "places")
    same_place = listed.join(places, ["icao", "lat", "lon"]).select(F.col("first").alias("a"), F.col("id").alias("b"))
    there = places.select("icao", F.col("first").alias("b"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
                          F.explode(sphere_cells(miles, False)).alias("cell"))
    near = places.select("icao", F.col("first").alias("a"), "lat", "lon", F.explode(sphere_cells(miles, True)).alias("cell")).join(
        there, ["icao", "cell"]).where(F.col("a") < F.col("b"))
    distance = haversine_miles(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"), EARTH_MILES)
    return same_place.unionByName(near.where(distance <= miles).select("a", "b"))


def merged_airports(graph: PropertyGraph, miles: float = 5.0) -> DataFrame:
    """Every regional airport with the merged airport it belongs to.

    ``graph`` is that of :func:`aerograph.releases.latest_release_graph`.  Returns
    ``id, extract_region, local_id``, the same of the merged airport's first member (by
    region and local id) as ``first_id, merged_region, merged_id``, and its number of ``members``.
    Rows without an ICAO code or a position link nothing.
    """
    rows = materialise(graph.airports().select("id", "extract_region", "local_id", "icao", "lat", "lon"), "regional-airports")
    labels = component_labels(same_airport_links(rows, miles))
    airports = materialise(rows.select("id", "extract_region", "local_id").distinct().join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "labelled-airports")
    merged = airports.groupBy("component").agg(
        F.min(F.struct("extract_region", "local_id", "id")).alias("first"), F.count(F.lit(1)).alias("members"))
    return airports.join(merged, "component").select(
        "id", "extract_region", "local_id", F.col("first.id").alias("first_id"),
        F.col("first.extract_region").alias("merged_region"), F.col("first.local_id").alias("merged_id"), "members")


def merge_network(graph: PropertyGraph, merged: DataFrame) -> PropertyGraph:
    """The graph with one id for each merged airport, for all queries on graphs.

    Every edge leads to the merged airports of its ends.  A merged airport keeps the
    vertex rows of its first member only, so that itineraries aren't repeated for each listing.
    """
    ids = merged.select("id", "first_id")

    def lead(rows: DataFrame, column: str) -> DataFrame:
        to = ids.select(F.col("id").alias(column), F.col("first_id").alias("_to"))
        return rows.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")

    later = ids.where("id <> first_id").select("id", F.lit(AIRPORT).alias("labelV"))
    vertices = lead(graph.vertices.join(later, ["id", "labelV"], "left_anti"), "id")
    return PropertyGraph(vertices.select(graph.vertices.columns), lead(lead(graph.edges, "src"), "dst").select(graph.edges.columns))


def write_world_network(graph: PropertyGraph, output: str, miles: float = 5.0) -> DataFrame:
    """Write the merged network to ``vertices.parquet`` and ``edges.parquet`` in ``output``; return its airports."""
    merged = materialise(merged_airports(graph, miles), "merged-airports")
    network = merge_network(graph, merged)
    network.vertices.write.parquet(f"{output}/vertices.parquet")
    network.edges.write.parquet(f"{output}/edges.parquet")
    return merged.select("extract_region", "local_id", "merged_region", "merged_id", "members")

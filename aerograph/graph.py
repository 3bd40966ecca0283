"""The property graph: an immutable pair of vertex and edge DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerograph.schema import AIRPORT, EDGE_SCHEMA, ROUTE, VERTEX_SCHEMA


@dataclass(frozen=True)
class PropertyGraph:
    """A directed, labelled property multigraph held as two DataFrames.

    ``vertices`` needs an ``id`` column and ``edges`` needs ``src`` and ``dst``;
    the other columns are free.  Neither id uniqueness nor the existence of an
    edge's endpoints is assumed: repeated rows multiply pattern matches and an
    edge whose end has no vertex row never matches.
    """

    vertices: DataFrame
    edges: DataFrame

    def filter_edges(self, condition: Column | str) -> PropertyGraph:
        """Keep the edges that satisfy ``condition`` and every vertex."""
        return PropertyGraph(self.vertices, self.edges.where(condition))

    def filter_vertices(self, condition: Column | str) -> PropertyGraph:
        """Induced subgraph: matching vertices and the edges between them.

        An id is kept when at least one of its rows matches; each edge row is
        kept once, however many vertex rows its ends have.
        """
        kept = self.vertices.where(condition)
        ids = kept.select("id").distinct()
        edges = (
            self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*self.edges.columns)
        )
        return PropertyGraph(kept, edges)

    def airports(self) -> DataFrame:
        """Vertex rows labelled exactly ``airport``."""
        return self.vertices.where(F.col("labelV") == AIRPORT)

    def routes(self) -> DataFrame:
        """Edge rows labelled exactly ``route``."""
        return self.edges.where(F.col("labelE") == ROUTE)


def read_graph(spark: SparkSession, vertices_path: str, edges_path: str) -> PropertyGraph:
    """Read a graph from Parquet vertex and edge tables with the fixed schemas.

    The schemas are given, never inferred, so codes such as ``NA`` or ``1.10``
    stay text and only the columns a query uses are scanned.
    """
    vertices = spark.read.schema(VERTEX_SCHEMA).parquet(vertices_path)
    edges = spark.read.schema(EDGE_SCHEMA).parquet(edges_path)
    return PropertyGraph(vertices, edges)


def read_graph_folder(spark: SparkSession, folder: str) -> PropertyGraph:
    """Read ``vertices.parquet`` and ``edges.parquet`` from one folder."""
    folder = folder.rstrip("/")
    return read_graph(spark, f"{folder}/vertices.parquet", f"{folder}/edges.parquet")

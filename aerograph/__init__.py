"""aerograph: property-graph analytics for air-route networks on Spark.

A graph is a pair of DataFrames, one wide vertex table and one edge table
(see :mod:`aerograph.schema`).  Every query is a lazy DataFrame built from
Spark's own operators: joins for graph patterns, aggregations for summaries,
iterative joins with checkpoints for traversals, and Spark's XML functions for
GraphML extracts.
"""

import sys

from pyspark import cloudpickle

from aerograph.graph import PropertyGraph, read_graph

# Ship this package's functions to Python workers by value, so the few
# Arrow-batched helpers run on executors without installing the package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["PropertyGraph", "read_graph"]

"""Fixed schemas and label constants of the air-route property graph."""

from pyspark.sql import types as T

# Vertex columns in table order, with their Spark types.
VERTEX_COLUMNS = [
    ("id", T.LongType()),
    ("type", T.StringType()),
    ("code", T.StringType()),
    ("icao", T.StringType()),
    ("desc", T.StringType()),
    ("region", T.StringType()),
    ("runways", T.IntegerType()),
    ("longest", T.IntegerType()),
    ("elev", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("author", T.StringType()),
    ("date", T.StringType()),
    ("labelV", T.StringType()),
]

# Edge columns in table order; src and dst hold vertex ids.
EDGE_COLUMNS = [
    ("id", T.LongType()),
    ("src", T.LongType()),
    ("dst", T.LongType()),
    ("dist", T.IntegerType()),
    ("labelE", T.StringType()),
]

VERTEX_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in VERTEX_COLUMNS])
EDGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EDGE_COLUMNS])

# Labels used by the queries; they are matched exactly (case and spaces count).
AIRPORT = "airport"
COUNTRY = "country"
CONTINENT = "continent"
VERSION = "version"
ROUTE = "route"
CONTAINS = "contains"

# The default hub of the route queries.
DEFAULT_HUB = "SEA"

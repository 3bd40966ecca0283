"""A route-distance model: predict missing ``dist`` from endpoint coordinates.

The feature is the great-circle distance between the two airports; a
linear model with Huber loss learns the scale between it and the stored
distances while ignoring the few wrong ones.  Training is Spark ML's
distributed L-BFGS, so it runs over the whole table.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions import haversine_miles
from aerograph.graph import PropertyGraph


def _coords(graph: PropertyGraph) -> DataFrame:
    """One usable coordinate pair per airport id (any of its rows)."""
    ok = graph.airports().where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    )
    return ok.groupBy("id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"))


def route_features(graph: PropertyGraph) -> DataFrame:
    """Arc rows whose ends have coordinates, with the ``great_circle`` feature.

    Only airports have coordinates here, so looking them up also leaves out the
    routes to anything else.
    """
    c = _coords(graph)
    a = c.select(F.col("id").alias("src"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = c.select(F.col("id").alias("dst"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    arcs = graph.routes().join(a, "src").join(b, "dst")
    gc = haversine_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return arcs.select("id", "src", "dst", "dist", gc.alias("great_circle"))


def fit_distance_model(training: DataFrame):
    """Fit the model on rows with ``great_circle`` and a positive ``dist``."""
    assembler = VectorAssembler(inputCols=["great_circle"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=100)
    data = assembler.transform(training.select("great_circle", F.col("dist").cast("double").alias("label")))
    return assembler, lr.fit(data)


def predict(assembler, model, rows: DataFrame) -> DataFrame:
    out = model.transform(assembler.transform(rows))
    return out.select("id", "src", "dst", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted"))


def route_distance_model(graph: PropertyGraph) -> DataFrame:
    """Predicted distance for every arc row with NULL ``dist`` and usable ends."""
    feats = route_features(graph)
    assembler, model = fit_distance_model(feats.where(F.col("dist") > 0))
    return predict(assembler, model, feats.where(F.col("dist").isNull()))


def holdout_error(graph: PropertyGraph, fraction: float = 0.1, seed: int = 7) -> float:
    """Median relative error on a random ``fraction`` of training rows held out."""
    feats = route_features(graph).where(F.col("dist") > 0)
    held, train = feats.randomSplit([fraction, 1.0 - fraction], seed)
    assembler, model = fit_distance_model(train)
    pred = predict(assembler, model, held).join(held.select("id", "src", "dst", "dist"), ["id", "src", "dst"])
    err = F.abs(F.col("predicted") - F.col("dist")) / F.col("dist")
    return pred.agg(F.percentile_approx(err, 0.5, 10_000)).first()[0]

"""Customer segmentation by recency, frequency and monetary value (RFM).

Customers are first binned into a fine grid whose size is independent of the customer count. Each
cell is represented by a few sampled customers. K-means runs on these weighted points, so its
iterations and restarts never rescan the full customer data.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    min_by,
    pmod,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from ordertrail.defaults import EXPORT_DATE
from ordertrail.events.enrichment import with_totals
from ordertrail.folders import output_folder
from ordertrail.functions.money import from_cents, sum_cents
from ordertrail.functions.times import timestamp_literal
from ordertrail.operators.frames import checkpoint
from ordertrail.reports.customers import read_purchases
from ordertrail.schemas import DOUBLE, INT, build_schema
from ordertrail.session import map_concurrently
from ordertrail.sources.exports import read_export
from ordertrail.stores.table import Table

_CELLS_PER_STDDEV = 20
_POINTS_PER_CELL = 8
_RESTARTS = 4

_POINT_TYPE = ArrayType(DOUBLE)
_MODEL_SCHEMA = build_schema(
    means=_POINT_TYPE, deviations=_POINT_TYPE, centres=ArrayType(_POINT_TYPE)
)


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the RFM features, and segment centroids in the standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(cls, customers: DataFrame, segments: int) -> "Segmentation":
        """Fit the model to rows with `recency_days`, `order_count` and `spend`."""
        means, stddevs = customers.agg(
            array(*[zeroifnull(avg(feature)) for feature in _rfm_features()]),
            array(*[_stddev(feature) for feature in _rfm_features()]),
        ).first()
        return cls(
            means,
            stddevs,
            _fit_centroids(customers, _standardized_features(means, stddevs), segments),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load the latest model saved in `folder`."""
        return cls(**_model_table(spark, folder).read().first().asDict())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the `segment_model` table with this model as a single row."""
        row = [lit(getattr(self, name)).alias(name) for name in _MODEL_SCHEMA.names]
        _model_table(spark, folder).replace(spark.range(1, numPartitions=1).select(row))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a `segment_no` column with the index of the nearest centroid."""
        features = _standardized_features(self.means, self.deviations)
        distances = array(
            *[
                sum((x - c) * (x - c) for x, c in zip(features, centroid))
                for centroid in self.centres
            ]
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return customers.withColumn("segment_no", nearest_index.cast(INT))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: str = EXPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by their purchases before the given date, and save the model."""
    purchases = read_purchases(spark, data_dir).filter(
        col("placed_at") < timestamp_literal(before)
    )
    customers = checkpoint(
        with_totals(purchases, read_export(spark, data_dir, "order_items"))
        .groupBy("customer_id")
        .agg(
            datediff(timestamp_literal(before), F.max("placed_at")).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            from_cents(sum_cents("order_value")).alias("spend"),
        )
    )
    segmentation = Segmentation.learn(customers, segments)
    segmentation.save(spark, output_folder(spark, out_dir))
    return segmentation.assign(customers)


def _rfm_features() -> list[Column]:
    return [
        col("recency_days").cast(DOUBLE),
        log1p("order_count"),
        log1p(greatest("spend", lit(0.0))),
    ]


def _stddev(feature: Column) -> Column:
    # Return exactly 0 for a constant column; floating-point error could make the variance nonzero.
    return when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)


def _standardized_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_rfm_features(), means, stddevs)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], segments: int
) -> list[list[float]]:
    points = _weighted_points(customers, features)
    if points.isEmpty():
        return [[0.0] * len(features)]
    kmeans = KMeans(k=segments, weightCol="customers", maxIter=60, tol=5e-3)
    models = map_concurrently(
        points.sparkSession,
        lambda seed: kmeans.fit(points, {kmeans.seed: seed}),
        range(_RESTARTS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _weighted_points(customers: DataFrame, features: list[Column]) -> DataFrame:
    sample_hash = xxhash64(*_rfm_features())
    cell_key = [floor(x * _CELLS_PER_STDDEV) for x in features]
    cell_key.append(pmod(sample_hash, lit(_POINTS_PER_CELL)))
    sample_point = array_to_vector(array(*[min_by(x, sample_hash) for x in features]))
    cells = customers.groupBy(array(*cell_key).alias("cell"))
    return checkpoint(
        cells.agg(sample_point.alias("features"), count("*").alias("customers"))
    )


def _model_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/segment_model", _MODEL_SCHEMA)

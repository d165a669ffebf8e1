"""Customer clustering by food preference and by location."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.geo import latitude_of, longitude_of
from mealgrid.operators.centres import with_centres
from mealgrid.operators.sizing import repartition_for_fanout
from mealgrid.sources.scratch import WorkTable, materialize
from mealgrid.sources.tables import Tables
from mealgrid.staging.places import CityLookup
from mealgrid.staging.tags import customer_tag_sets, offered_tags


def taste_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 12
) -> DataFrame:
    """Cluster customers with at least one tag into ``segments`` preference segments using k-means.

    Each customer is an L2-normalized vector over the offered tags, so long tag lists do not dominate.
    Customers with identical tag sets form one weighted training sample and always share a segment.
    """
    tables = Tables(spark, data_dir)
    customers = WorkTable(
        customer_tag_sets(tables["customer_survey"], tables["recipe_tags"]),
        rows="count(*)",
    )
    output_cols = ["customer_id", "size(tags) AS tag_count", "segment"]
    if not customers.measured["rows"]:
        return customers.rows.withColumn("segment", F.lit(0)).selectExpr(*output_cols)

    vocabulary = sorted(
        row.tag for row in offered_tags(tables["recipe_tags"]).collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="tags", outputCol="chosen"
    )
    normalizer = Normalizer(inputCol="chosen", outputCol="features")

    def with_features(df: DataFrame) -> DataFrame:
        return normalizer.transform(vectorizer.transform(df))

    # Deterministic partitioning and row order make the seeded centroid initialization reproducible.
    training_data = repartition_for_fanout(
        customers.rows.groupBy("tags").count(), "tags", "count"
    ).sortWithinPartitions("tags")
    # maxIter is effectively unlimited, so training stops only on the convergence tolerance.
    k_means = KMeans(
        k=segments,
        weightCol="count",
        predictionCol="segment",
        tol=1e-4,
        maxIter=2**31 - 1,
        seed=0,
    )
    model = k_means.fit(with_features(training_data))
    return model.transform(with_features(customers.rows)).selectExpr(*output_cols)


def hub_site_clusters(
    spark: SparkSession, data_dir: str, *, hubs: int = 10
) -> DataFrame:
    """Cluster customer locations into ``hubs`` sites and return the nearest hub for each city with an address.

    The cost is the sum of squared address-to-hub distances, and never exceeds that of hubs in the largest cities.
    """
    tables = Tables(spark, data_dir)
    cities = materialize(
        CityLookup(tables["us_cities"]).inhabited_cities(tables["customer_address"])
    )
    return with_centres(cities, "city_id", "addresses", hubs).select(
        "city_id",
        "addresses",
        F.expr("number AS hub"),
        latitude_of("centre").alias("hub_lat"),
        longitude_of("centre").alias("hub_lon"),
    )

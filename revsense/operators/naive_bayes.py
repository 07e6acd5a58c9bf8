"""Multinomial naive Bayes parameters as a closed-form aggregate.

For class c with n_c of N training rows and TF-IDF weights x:

* prior_c = (n_c + a) / (N + K a)
* S_cj = sum of x_j over the class's rows, S_c = sum of S_cj over buckets
* likelihood_cj = (S_cj + a) / (S_c + F a)

with smoothing a, K classes and F buckets.  These are the same numbers
MLlib's ``NaiveBayes`` fits (it keeps their logarithms); here they come from
two grouped sums, each pre-aggregated inside the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsense.config import NAIVE_BAYES_SMOOTHING, NUM_FEATURES

PRIOR_BUCKET = -1


def naive_bayes_parameters(weights: DataFrame, class_rows: DataFrame, num_classes: int = 3,
                           num_features: int = NUM_FEATURES,
                           smoothing: float = NAIVE_BAYES_SMOOTHING) -> DataFrame:
    """(class, bucket, value): likelihoods for buckets with weight, priors at bucket -1.

    ``weights`` has (label, bucket, weight) per training row and bucket;
    ``class_rows`` has (label, rows) per class.
    """
    sums = weights.groupBy("label", "bucket").agg(F.sum("weight").alias("s_cj"))
    per_class = sums.groupBy("label").agg(F.sum("s_cj").alias("s_c"))
    likelihood = (sums.join(F.broadcast(per_class), "label")
                  .where(F.col("s_cj") > 0)
                  .select(F.col("label").alias("class"), F.col("bucket").cast("int").alias("bucket"),
                          ((F.col("s_cj") + smoothing) / (F.col("s_c") + num_features * smoothing)).alias("value")))
    total = F.sum("rows").over(Window.partitionBy())
    priors = class_rows.select(
        F.col("label").alias("class"), F.lit(PRIOR_BUCKET).alias("bucket"),
        ((F.col("rows") + smoothing) / (total + num_classes * smoothing)).alias("value"))
    return likelihood.unionByName(priors)

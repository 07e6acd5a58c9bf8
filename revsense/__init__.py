"""revsense: a Spark-native service for product-review sentiment.

The package cleans and labels review text, splits it for training, fits
TF-IDF sentiment classifiers with MLlib, scores tables and message streams
with the chosen model, and reports the stored predictions.  Every job is a
DataFrame plan, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (text cleaning, labels, times, messages)
* ``sources``    table, CSV, topic and prediction-store readers and writers
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, splits,
  features, naive Bayes, validation)
* ``plans``      the batch jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  the Structured Streaming jobs
"""

__version__ = "0.1.0"

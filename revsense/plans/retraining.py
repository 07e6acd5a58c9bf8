"""Ways to a better model: cross-validated settings, and stored reviews as training data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import LABEL_NAMES, MODEL_LIST, SPLIT_SEED
from revsense.operators import features as feat
from revsense.operators.partitioning import spread_for_cpu
from revsense.operators.splitting import expand_counts
from revsense.operators.validation import kept_rows
from revsense.operators.vocabulary import stop_words
from revsense.plans import training
from revsense.plans.training import LOGISTIC, NAIVE_BAYES
from revsense.session import fresh_dir, join_path
from revsense.sources import tables

FOLDS = 3
# Classifiers and their L2 penalty or smoothing; of equally good ones the first is taken.
CANDIDATES = [*[(LOGISTIC, penalty) for penalty in (0.001, 0.01, 0.1)],
              *[(NAIVE_BAYES, smoothing) for smoothing in (0.1, 1.0, 10.0)]]


def classifier(name: str, setting: float):
    if name == LOGISTIC:
        return training.logistic_regression().setRegParam(setting)
    return training.naive_bayes().setSmoothing(setting)


def with_folds(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Deal rows to folds by a hash of their content, and copies of a row to one fold after another."""
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    hashed = counted.withColumn("_hash", F.xxhash64(F.lit(seed), *rows.columns))
    numbered = expand_counts(hashed, "_n", index_col="_copy_no", spread_cols=["_hash"])
    fold = F.pmod(F.pmod("_hash", F.lit(FOLDS)) + F.col("_copy_no"), F.lit(FOLDS)).cast("int")
    return numbered.select(*rows.columns, fold.alias("fold"))


def _fold_hits(terms: DataFrame, fold: int) -> list[int]:
    """Rows of a fold that each candidate predicts correctly after learning from the other folds."""
    others = terms.where(F.col("fold") != fold)
    idf = feat.idf_estimator().fit(others)
    train = idf.transform(others).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    held_out = idf.transform(terms.where(F.col("fold") == fold)).select("label", "features")
    try:
        train.count()
        with ThreadPoolExecutor(max_workers=len(CANDIDATES)) as pool:
            return list(pool.map(lambda c: training.correct_rows(classifier(*c).fit(train), held_out), CANDIDATES))
    finally:
        train.unpersist()


def tune_sentiment_model(labeled: DataFrame, model_stop_words, model_path: str) -> DataFrame:
    """Cross-validate all candidates on the kept train rows; fit the best on all of them and save it."""
    spark = labeled.sparkSession
    rows = kept_rows(labeled.where(F.col("split") == "train")).select("label", "clean_text")
    term_model = PipelineModel(stages=feat.term_stages(model_stop_words))
    terms = term_model.transform(spread_for_cpu(with_folds(rows))).select("fold", "label", "raw_features").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        total = terms.count()
        if not total:
            raise ValueError("the train split has no row to learn from")
        hits = [sum(folds) for folds in zip(*[_fold_hits(terms, fold) for fold in range(FOLDS)])]
        best = hits.index(max(hits))
        idf = feat.idf_estimator().fit(terms)
        model = classifier(*CANDIDATES[best]).fit(idf.transform(terms))
    finally:
        terms.unpersist()
    training.save_pipeline(PipelineModel(stages=[*term_model.stages, idf, model]), model_path)
    return spark.createDataFrame(
        [(name, setting, total, n / total, i == best) for i, ((name, setting), n) in enumerate(zip(CANDIDATES, hits))],
        "model string, setting double, rows bigint, accuracy double, chosen boolean")


def stored_training_rows(store: DataFrame, labeled: DataFrame) -> DataFrame:
    """Stored reviews with a known label as train rows, each once and none from the val split."""
    known = store.where(F.col("real_label").isin(*LABEL_NAMES.values()))
    val = labeled.where(F.col("split") == "val").select(F.col("review_id").cast("string")).distinct()
    label = F.coalesce(*[F.when(F.col("real_label") == name, F.lit(str(n))) for n, name in LABEL_NAMES.items()])
    return (known.select("review_id", "text", "real_label").distinct().join(val, "review_id", "left_anti")
            .select(F.lit("train").alias("split"), label.alias("label"), F.col("text").alias("clean_text")))


def retrain_with_stored_labels(labeled: DataFrame, store: DataFrame, model_stop_words, model_path: str) -> DataFrame:
    """Train with and without the stored reviews and save the more accurate model, the plain one on ties."""
    base_rows = labeled.select("split", "label", "clean_text")
    base = training.fit_candidates(base_rows, model_stop_words)
    extended = training.fit_candidates(base_rows.unionByName(stored_training_rows(store, labeled)), model_stop_words)
    better = extended.chosen.accuracy > base.chosen.accuracy
    training.save_pipeline((extended if better else base).pipeline(), model_path)
    return labeled.sparkSession.createDataFrame(
        [(name, run.train_rows, run.val_rows, run.chosen.accuracy, chosen)
         for name, run, chosen in (("base", base, not better), ("extended", extended, better))],
        "model string, train_rows bigint, val_rows bigint, accuracy double, chosen boolean")


# --- jobs over the tables ----------------------------------------------------------------

def tune_sentiment_model_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    words = stop_words(tables.word_lists(spark, tables_dir), MODEL_LIST)
    return tune_sentiment_model(tables.labeled_splits(spark, tables_dir), words,
                                model_path or join_path(fresh_dir(spark, "models"), "tuned"))


def retrain_with_stored_labels_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    words = stop_words(tables.word_lists(spark, tables_dir), MODEL_LIST)
    return retrain_with_stored_labels(tables.labeled_splits(spark, tables_dir), tables.scored_reviews(spark, tables_dir),
                                      words, model_path or join_path(fresh_dir(spark, "models"), "retrained"))

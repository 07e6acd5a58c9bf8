"""Training of the sentiment classifiers.

Labelled rows are validated, the four feature stages are fitted once on the
kept train rows, and both candidates (multinomial logistic regression and
multinomial naive Bayes) are fitted on the same persisted feature table.
Each is scored on the kept val rows; the more accurate one (logistic
regression on ties) is saved as a five-stage ``PipelineModel``.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.config import (LOGISTIC_MAX_ITER, LOGISTIC_REG_PARAM, MODEL_LIST,
                             NAIVE_BAYES_SMOOTHING, NUM_FEATURES)
from revsense.functions.labels import label_from_score, parse_number
from revsense.operators import features as feat
from revsense.operators.naive_bayes import naive_bayes_parameters
from revsense.operators.partitioning import spread_for_cpu
from revsense.operators.validation import kept_rows, with_validation
from revsense.operators.vocabulary import stop_words
from revsense.plans import prepare
from revsense.session import fresh_dir, join_path, path_exists, work_dir
from revsense.sources import tables

LOGISTIC = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
MAJORITY = "majority"
CLASSES = (0.0, 1.0, 2.0)


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                              maxIter=LOGISTIC_MAX_ITER, regParam=LOGISTIC_REG_PARAM,
                              elasticNetParam=0.0, standardization=True, fitIntercept=True, tol=1e-6)


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                      smoothing=NAIVE_BAYES_SMOOTHING)


# --- validation reports --------------------------------------------------------------

def training_set_validation(labeled: DataFrame) -> DataFrame:
    """Rows per split and keep/drop reason."""
    checked = with_validation(labeled)
    return checked.groupBy("split", "reason").agg(F.count(F.lit(1)).alias("rows"))


def label_share_by_split(labeled: DataFrame) -> DataFrame:
    """Kept rows per split and label, with the percent of the split."""
    kept = kept_rows(labeled)
    counts = kept.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    split_total = F.sum("rows").over(Window.partitionBy("split"))
    return counts.select("split", "label", "rows",
                         F.bround(F.lit(100.0) * F.col("rows") / split_total, 1).alias("percent"))


def label_from_score_check(labeled: DataFrame) -> DataFrame:
    """Stored label against the label the star rating implies."""
    stored = parse_number("label")
    expected = label_from_score("score")
    outcome = (F.when(stored.isNull(), F.lit("unreadable"))
               .when(stored == expected, F.lit("match")).otherwise(F.lit("mismatch")))
    return (labeled.groupBy("split", expected.alias("expected"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def top_terms_by_label(labeled: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words of each class in the train split.

    Word counts are pre-aggregated per task, so common words cost one row per
    task; ranking runs on the per-(label, word) counts only.
    """
    label = parse_number("label")
    rows = labeled.where((F.col("split") == "train") & label.isin(*CLASSES) & ~F.isnan(label))
    words = rows.select(label.alias("label"), F.explode(F.split(F.coalesce("clean_text", F.lit("")), " +")).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("label", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("label").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("label", "rank", "word", "occurrences").orderBy("label", "rank")


# --- features as tables ----------------------------------------------------------------

def model_tokens(labeled: DataFrame, model_stop_words) -> DataFrame:
    """Tokens and stop-word-filtered tokens of every row with a text."""
    rows = labeled.where(F.col("clean_text").isNotNull()).select("review_id", "split", "clean_text")
    tf = feat.term_frequencies(rows, model_stop_words)
    return tf.select("review_id", "split", "words", "filtered")


def hashed_term_counts(labeled: DataFrame, model_stop_words) -> DataFrame:
    """(review_id, split, bucket, term_count) for every row with a text."""
    rows = labeled.where(F.col("clean_text").isNotNull()).select("review_id", "split", "clean_text")
    tf = feat.term_frequencies(rows, model_stop_words)
    out = feat.explode_vector(tf, "raw_features", ["review_id", "split"], value_name="term_count")
    return out.withColumn("term_count", F.col("term_count").cast("long"))


def _kept_split(labeled: DataFrame, *splits: str) -> DataFrame:
    return kept_rows(labeled.where(F.col("split").isin(*splits)))


def _kept_term_counts(labeled: DataFrame, model_stop_words, *splits: str) -> DataFrame:
    rows = _kept_split(labeled, *splits).select("review_id", "split", "label", "clean_text")
    tf = feat.term_frequencies(rows, model_stop_words)
    return feat.explode_vector(tf, "raw_features", ["review_id", "split", "label"], value_name="term_count")


def idf_weights(labeled: DataFrame, model_stop_words) -> DataFrame:
    """Document frequency and IDF per bucket, fitted on kept train rows.

    Document frequency counts (document, bucket) pairs; a repeated document
    counts again, as MLlib's IDF counts it.
    """
    counts = _kept_term_counts(labeled, model_stop_words, "train")
    n_docs = _kept_split(labeled, "train").agg(F.count(F.lit(1)).alias("n"))
    n = F.lit(n_docs.first()["n"])
    return feat.idf_table(counts, n)


def tfidf_vectors(labeled: DataFrame, model_stop_words) -> DataFrame:
    """(review_id, split, bucket, weight) for kept train and val rows."""
    idf = idf_weights(labeled, model_stop_words)
    counts = _kept_term_counts(labeled, model_stop_words, "train", "val")
    # The IDF table has exactly NUM_FEATURES rows: a fixed broadcast size.
    joined = counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
    return joined.select("review_id", "split", "bucket", (F.col("term_count") * F.col("idf")).alias("weight"))


def naive_bayes_table(labeled: DataFrame, model_stop_words) -> DataFrame:
    """Naive Bayes priors and likelihoods, computed as grouped sums."""
    # The IDF table has exactly NUM_FEATURES rows: a fixed broadcast size.
    idf = idf_weights(labeled, model_stop_words).select("bucket", "idf")
    counts = _kept_term_counts(labeled, model_stop_words, "train")
    weights = counts.join(F.broadcast(idf), "bucket").select(
        "label", "bucket", (F.col("term_count") * F.col("idf")).alias("weight"))
    class_rows = _kept_split(labeled, "train").groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return naive_bayes_parameters(weights, class_rows, num_features=NUM_FEATURES)


# --- fitting -----------------------------------------------------------------------------

@dataclass
class Candidate:
    """A fitted classifier and how many kept val rows it predicts correctly."""

    name: str
    model: object
    rows: int
    correct: int

    @property
    def accuracy(self) -> float:
        return self.correct / self.rows if self.rows else float("nan")


@dataclass
class TrainingRun:
    """The fitted feature stages, the candidates and the class counts of one training."""

    featurizer: PipelineModel
    train_rows: int
    val_rows: int
    class_rows: dict[float, int]
    val_class_rows: dict[float, int]
    candidates: dict[str, Candidate] = field(default_factory=dict)

    @property
    def chosen(self) -> Candidate:
        lr, nb = self.candidates[LOGISTIC], self.candidates[NAIVE_BAYES]
        return lr if lr.accuracy >= nb.accuracy or nb.accuracy != nb.accuracy else nb

    def pipeline(self, name: str | None = None) -> PipelineModel:
        candidate = self.candidates[name] if name else self.chosen
        return PipelineModel(stages=list(self.featurizer.stages) + [candidate.model])

    @property
    def majority_label(self) -> float:
        return min(self.class_rows, key=lambda c: (-self.class_rows[c], c))


def correct_rows(model, featurized: DataFrame) -> int:
    """How many rows a fitted classifier gives their own label."""
    scored = model.transform(featurized)
    return scored.agg(F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("c")).first()["c"]


def fit_candidates(labeled: DataFrame, model_stop_words, which=(LOGISTIC, NAIVE_BAYES)) -> TrainingRun:
    """Validate, fit features once, fit the candidates and score them on val."""
    kept = _kept_split(labeled, "train", "val").select("split", "label", "clean_text")
    counts = kept.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows")).collect()
    train_classes = {r.label: r.rows for r in counts if r.split == "train"}
    val_classes = {r.label: r.rows for r in counts if r.split == "val"}
    missing = [c for c in CLASSES if not train_classes.get(c)]
    if missing:
        raise ValueError(f"training needs rows of all three classes; the train split has none of {missing}")
    train = kept.where(F.col("split") == "train")
    val = kept.where(F.col("split") == "val")
    # Tokens and term counts are computed once per row: the IDF fit and the
    # classifiers all read the persisted term-frequency table.
    term_model = PipelineModel(stages=feat.term_stages(model_stop_words))
    train_tf = term_model.transform(spread_for_cpu(train)).select("label", "raw_features").persist(
        StorageLevel.MEMORY_AND_DISK)
    idf_model = feat.idf_estimator().fit(train_tf)
    featurizer = PipelineModel(stages=list(term_model.stages) + [idf_model])
    train_features = idf_model.transform(train_tf).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    # Materialize the weighted features, then release the term counts: the
    # iterative fit only reads the feature table.
    train_features.count()
    train_tf.unpersist()
    val_features = featurizer.transform(spread_for_cpu(val)).select("label", "features").persist(
        StorageLevel.MEMORY_AND_DISK)
    run = TrainingRun(featurizer, sum(train_classes.values()), sum(val_classes.values()),
                      train_classes, val_classes)
    def fit_one(name: str) -> Candidate:
        estimator = logistic_regression() if name == LOGISTIC else naive_bayes()
        model = estimator.fit(train_features)
        return Candidate(name, model, run.val_rows, correct_rows(model, val_features))

    try:
        # The candidates are fitted concurrently: naive Bayes is one pass, and
        # runs while logistic regression's driver-side steps leave executors idle.
        with ThreadPoolExecutor(max_workers=len(which)) as pool:
            for name, candidate in zip(which, pool.map(fit_one, which)):
                run.candidates[name] = candidate
    finally:
        for table in (train_features, val_features):
            table.unpersist()
    return run


def save_pipeline(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# --- result tables -----------------------------------------------------------------------

def candidates_table(spark: SparkSession, run: TrainingRun) -> DataFrame:
    chosen = run.chosen.name
    rows = [(name, run.train_rows, run.val_rows, float(c.accuracy), name == chosen)
            for name, c in run.candidates.items()]
    return spark.createDataFrame(
        rows, "model string, train_rows bigint, val_rows bigint, accuracy double, chosen boolean")


def validation_table(spark: SparkSession, run: TrainingRun) -> DataFrame:
    majority = run.majority_label
    rows = [(name, c.rows, c.correct, float(c.accuracy)) for name, c in run.candidates.items()]
    correct = run.val_class_rows.get(majority, 0)
    rows.append((MAJORITY, run.val_rows, correct, correct / run.val_rows if run.val_rows else None))
    return spark.createDataFrame(rows, "model string, rows bigint, correct bigint, accuracy double")


def logistic_table(spark: SparkSession, run: TrainingRun) -> DataFrame:
    lr = run.candidates[LOGISTIC]
    top = max(run.val_class_rows.values()) if run.val_class_rows else 0
    share = top / run.val_rows if run.val_rows else None
    return spark.createDataFrame(
        [(run.train_rows, run.val_rows, float(lr.accuracy), share)],
        "train_rows bigint, val_rows bigint, accuracy double, majority_share double")


# --- model location ----------------------------------------------------------------------

def default_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the chosen model for a set of tables is saved, under the work folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return join_path(work_dir(spark), "models", tag, "best_model")


def _labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.labeled_splits(spark, tables_dir)


def _model_stop_words(spark: SparkSession, tables_dir: str):
    return stop_words(tables.word_lists(spark, tables_dir), MODEL_LIST)


def train_sentiment_model(spark: SparkSession, labeled: DataFrame, model_stop_words,
                          model_path: str) -> tuple[TrainingRun, DataFrame]:
    run = fit_candidates(labeled, model_stop_words)
    save_pipeline(run.pipeline(), model_path)
    return run, candidates_table(spark, run)


def ensure_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved chosen model for these tables, training and saving it if absent."""
    path = default_model_path(spark, tables_dir)
    if not path_exists(spark, join_path(path, "metadata")):
        train_sentiment_model(spark, _labeled(spark, tables_dir), _model_stop_words(spark, tables_dir), path)
    return load_pipeline(path)


# --- jobs over the tables ----------------------------------------------------------------

def train_sentiment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = default_model_path(spark, tables_dir)
    _, table = train_sentiment_model(spark, _labeled(spark, tables_dir),
                                     _model_stop_words(spark, tables_dir), path)
    return table


def validation_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = fit_candidates(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir))
    return validation_table(spark, run)


def train_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = fit_candidates(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir), which=(LOGISTIC,))
    save_pipeline(run.pipeline(LOGISTIC), join_path(fresh_dir(spark, "models"), LOGISTIC))
    return logistic_table(spark, run)


def train_naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    labeled = _labeled(spark, tables_dir)
    words = _model_stop_words(spark, tables_dir)
    run = fit_candidates(labeled, words, which=(NAIVE_BAYES,))
    save_pipeline(run.pipeline(NAIVE_BAYES), join_path(fresh_dir(spark, "models"), NAIVE_BAYES))
    return naive_bayes_table(labeled, words)


def naive_bayes_val_predictions(labeled: DataFrame, model_stop_words) -> DataFrame:
    """Naive Bayes predictions for every kept val row (MLlib scoring, no shuffle)."""
    run = fit_candidates(labeled, model_stop_words, which=(NAIVE_BAYES,))
    val = _kept_split(labeled, "val").select("review_id", "label", "clean_text")
    scored = run.pipeline(NAIVE_BAYES).transform(spread_for_cpu(val))
    return scored.select("review_id", "label", "prediction",
                         (F.col("prediction") == F.col("label")).alias("correct"))


def naive_bayes_val_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naive_bayes_val_predictions(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir))


def training_set_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set_validation(_labeled(spark, tables_dir))


def label_share_by_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_share_by_split(_labeled(spark, tables_dir))


def label_from_score_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_from_score_check(_labeled(spark, tables_dir))


def top_terms_by_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_by_label(_labeled(spark, tables_dir))


def model_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_tokens(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir))


def hashed_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashed_term_counts(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir))


def idf_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idf_weights(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir))


def tfidf_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf_vectors(_labeled(spark, tables_dir), _model_stop_words(spark, tables_dir))


def retrain_from_raw_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the raw export, then train, choose and save the model, in one run."""
    out_dir = out_dir or fresh_dir(spark, "retrain")
    stored = prepare.prepare_review_splits_job(spark, tables_dir, join_path(out_dir, "prepared"))
    labeled = stored.withColumn("label", F.col("label").cast("string"))
    words = _model_stop_words(spark, tables_dir)
    _, table = train_sentiment_model(spark, labeled, words, join_path(out_dir, "best_model"))
    return table

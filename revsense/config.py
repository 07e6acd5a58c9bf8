"""Fixed settings shared by the jobs."""

# Sentiment classes: numeric label and the name stored with predictions.
LABEL_NAMES = {0.0: "negative", 1.0: "neutral", 2.0: "positive"}
CLASS_NAMES = ("negative", "neutral", "positive")
UNKNOWN_LABEL = "unknown"

# Strings that the raw export uses for a missing value (the default NA
# tokens of a pandas CSV read), in addition to null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Raw-export columns that must all be present for a review to be kept.
REQUIRED_RAW_COLUMNS = ("review_id", "product_id", "user_id", "score", "summary", "text")

# Model settings.
NUM_FEATURES = 10000
LOGISTIC_MAX_ITER = 20
LOGISTIC_REG_PARAM = 0.01
NAIVE_BAYES_SMOOTHING = 1.0
SPLIT_SEED = 42

# Names of the two word lists in the word_lists table.
CLEANING_LIST = "cleaning"
MODEL_LIST = "model"

# Product used by the single-product reports when none is given.
DEFAULT_PRODUCT = "B00KZ7QH3M"

# Number of predictions in the live feed.
FEED_SIZE = 10

"""CSV readers and writers for the raw export and the prepared splits.

The raw export is a CSV with a header whose text fields may hold commas,
doubled quotes and line breaks.  It is read with ``multiLine`` and ``"`` as
the escape character, every column as a string, and the needed columns are
then picked by name and cast, because a declared schema would bind by
position.  A multi-line CSV cannot be split inside a file, so large exports
should be converted to Parquet once (``convert_raw_csv``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the raw export and the columns they become.
RAW_CSV_COLUMNS = {
    "Id": ("review_id", "bigint"),
    "ProductId": ("product_id", "string"),
    "UserId": ("user_id", "string"),
    "Score": ("score", "int"),
    "Summary": ("summary", "string"),
    "Text": ("text", "string"),
}

_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                 "mode": "PERMISSIVE", "inferSchema": "false"}

# Stands for "no value" when reading split files; see read_splits_csv.
_NULL_MARK = "\u0000"

_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export, keeping the six named columns with declared types."""
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    missing = [name for name in RAW_CSV_COLUMNS if name not in raw.columns]
    if missing:
        raise ValueError(f"raw export lacks columns {missing}")
    return raw.select(*[F.col(f"`{src}`").try_cast(dtype).alias(dst)
                        for src, (dst, dtype) in RAW_CSV_COLUMNS.items()])


def convert_raw_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert the raw export to Parquet once; later jobs read the Parquet copy."""
    read_reviews_csv(spark, csv_path).write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def write_splits_csv(df: DataFrame, path: str, quote_all: bool = False,
                     split_col: str = "split") -> None:
    """Write one folder per split with a header, replacing earlier output."""
    options = dict(_WRITE_OPTIONS)
    if quote_all:
        options["quoteAll"] = "true"
    df.write.mode("overwrite").partitionBy(split_col).options(**options).csv(path)


def read_splits_csv(spark: SparkSession, path: str, schema: str | None,
                    columns: Sequence[str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Read split folders written by ``write_splits_csv``.

    With a declared ``schema`` (the default way) the header is checked against
    it; with ``schema=None`` the types are inferred, which costs an extra pass
    over the files.  The split column comes back from the folder names.  An
    empty field written quoted (``""``) reads back as '', an unquoted empty
    one as null: the parser reports unquoted empties as ``nullValue``, so it
    is set to a control character that the writer never produces.  Files whose
    fields hold no line breaks can be read in parts (``line_breaks=False``).
    """
    reader = (spark.read.options(**_READ_OPTIONS | {"multiLine": str(line_breaks).lower()}).option("nullValue", _NULL_MARK).option("emptyValue", ""))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.option("enforceSchema", "false").schema(schema)
    df = reader.csv(path)
    return df.select(*columns) if columns else df

"""Writing and reading folders of CSV part files.

The writer keeps text exactly: no trimming of leading or trailing spaces, quotes
doubled inside quoted fields, a null written as an empty field and an empty string
as ``""``. One part file per partition, each with a header; nothing is coalesced
into one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prepforge.functions.columns import col
from prepforge.sources.csv_records import cast_to, infer_types, null_tokens

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of UTF-8 CSV files with a header row."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read a CSV folder back with a known schema.

    ``multiline`` allows line breaks inside quoted fields; each part file is then read
    by one task, which stays parallel because the writer produces one file per
    partition.
    """
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).schema(schema).csv(path)


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header, from any URI that Spark reads, and infer its types.

    The common missing-value tokens are null. A column is bigint if all its values are
    whole numbers of 64 bits, else double if all are numbers, else string. Without
    ``multiline``, quoted fields hold no line breaks and large files are read in parallel.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("multiLine", str(multiline).lower())
    text = reader.csv(path)
    text = text.select(*[null_tokens(col(c)).alias(c) for c in text.columns])
    return cast_to(text, infer_types(text, text.columns))

"""Stateless streaming pipelines with exactly-once file sinks: CSV ingestion with a
quarantine output, and a frozen recipe applied to arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepforge.plans.recipe import Recipe
from prepforge.sources import csv_records


def parse_stream(records: DataFrame, names: list[str], types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Kept rows (typed with a schema fixed in advance) and quarantined records of a
    stream of CSV records. Values are taken by position: a header may arrive after
    its records, and the schema does not depend on it."""
    tok = csv_records.tokenize(records).where(~F.col("is_header"))
    width = len(names)
    kept = tok.where(F.col("n_fields") <= width)
    values = [
        csv_records.null_tokens(csv_records.unquote(F.try_element_at(F.col("fields"), F.lit(i + 1)))).alias(n)
        for i, n in enumerate(names)
    ]
    rows = csv_records.cast_to(kept.select("upload_id", "record_no", *values), types)
    bad = tok.where(F.col("n_fields") > width).select("upload_id", "record_no", "record", "n_fields")
    return rows, bad


def start_append(df: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(out_path)


def apply_frozen(stream: DataFrame, recipe: Recipe, keep=None) -> DataFrame:
    """Apply a fitted recipe to a stream; ``keep`` filters rows first."""
    if keep is not None:
        stream = stream.where(keep)
    return recipe.apply(stream)

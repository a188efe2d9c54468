"""Parsing raw CSV uploads held one record per row: ``(upload_id, record_no, record)``.

Record 0 of an upload is its header (a leading byte-order mark is removed). A record
is split into fields at commas outside double quotes; inside quotes a doubled quote
is one quote and line breaks are data; enclosing quotes are removed and nothing is
trimmed. Blank records are skipped. A record with more fields than its header is
quarantined; a shorter one gets nulls for the missing trailing fields. A field equal
to one of the common missing-value tokens is null.

Everything runs as column expressions (regular expressions on the JVM); the header
of each upload is joined to its records, so uploads of any size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepforge.functions.columns import col

# The 19 missing-value tokens recognised by default (empty string included).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# one field, preceded by the comma that ends the previous one (a comma is prepended
# to every record): a quoted field with doubled quotes inside, or an unquoted run.
# Text behind a closing quote belongs to the field.
# Written as possessive runs of character classes, so long fields do not recurse.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOM = "﻿"


def split_fields(record: Column) -> Column:
    """The raw (still quoted) fields of a CSV record as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def null_tokens(value: Column) -> Column:
    return F.when(value.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(value)


def tokenize(records: DataFrame) -> DataFrame:
    """``(upload_id, record_no, record, is_header, fields, n_fields)`` for non-blank records."""
    rec = F.col("record")
    header = F.col("record_no") == 0
    text = F.when(header & rec.startswith(BOM), F.substring(rec, 2, 1 << 30)).otherwise(rec)
    out = records.where(rec != "").select(
        "upload_id", "record_no", "record", header.alias("is_header"), split_fields(text).alias("fields")
    )
    return out.withColumn("n_fields", F.size("fields").cast("int"))


def headers(tokens: DataFrame) -> DataFrame:
    """``(upload_id, names)``: each upload's header field names."""
    names = F.transform(F.col("fields"), unquote)
    return tokens.where("is_header").select("upload_id", names.alias("names"), F.col("n_fields").alias("header_fields"))


def quarantine(records: DataFrame) -> DataFrame:
    """Data records with more fields than their upload's header:
    ``(upload_id, record_no, record, n_fields)``; the raw text is unchanged."""
    tok = tokenize(records)
    hdr = headers(tok)
    data = tok.where(~F.col("is_header")).join(hdr.select("upload_id", "header_fields"), "upload_id", "left")
    return data.where(F.col("n_fields") > F.coalesce(F.col("header_fields"), F.lit(0))).select(
        "upload_id", "record_no", "record", "n_fields"
    )


def column_names(records: DataFrame) -> list[str]:
    """Column names: the header of the first upload (every upload shares it here)."""
    tok = tokenize(records)
    first = headers(tok).orderBy("upload_id").select("names").first()
    if first is None:
        return []
    return list(first["names"])


def parse_strings(records: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Kept data records as text: ``(upload_id, record_no, *names)``, taken by header name, tokens as null."""
    names = names if names is not None else column_names(records)
    tok = tokenize(records).where(~F.col("is_header"))
    hdr = headers(tokenize(records))
    data = tok.join(hdr, "upload_id").where(F.col("n_fields") <= F.col("header_fields"))
    pos = {n: F.array_position(F.col("names"), F.lit(n)) for n in names}
    values = []
    for n in names:
        idx = pos[n]
        raw = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
        values.append(null_tokens(unquote(raw)).alias(n))
    return data.select("upload_id", "record_no", *values)


def infer_types(strings: DataFrame, names: list[str]) -> dict[str, str]:
    """bigint if every non-null value is an optional sign and digits and fits 64 bits,
    else double if every one is a decimal number (optional exponent), else string; one
    aggregation."""
    aggs = []
    for i, n in enumerate(names):
        v = col(n)
        aggs.append(F.count_if(v.isNotNull() & (~v.rlike(INTEGER_PATTERN) | v.try_cast("bigint").isNull())).alias(f"i{i}"))
        aggs.append(F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"))
    row = strings.agg(*aggs).first()
    types = {}
    for i, n in enumerate(names):
        types[n] = "bigint" if row[f"i{i}"] == 0 else ("double" if row[f"d{i}"] == 0 else "string")
    return types


def _type_of(values: Column, not_whole: Column, not_number: Column) -> Column:
    return F.when(values == 0, F.lit(None)).when(not_whole == 0, "bigint").when(not_number == 0, "double").otherwise("string")


def types_by_upload(strings: DataFrame, names: list[str]) -> DataFrame:
    """``(upload_id, column, values, non_numeric, data_type, table_type, differs)``: the type that
    each upload's own values have, and that of all uploads together."""
    v = F.col("value")
    items = F.array(*[F.struct(F.lit(n).alias("column"), col(n).alias("value")) for n in names])
    fields = strings.select("upload_id", F.inline(items))
    whole = v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
    own = fields.groupBy("upload_id", "column").agg(
        F.count(v).alias("values"), F.count_if(v.isNotNull() & ~whole).alias("_parts"), F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias("non_numeric")
    )
    counts = ("values", "_parts", "non_numeric")
    table = own.groupBy("column").agg(_type_of(*[F.sum(c) for c in counts]).alias("table_type"))
    typed = own.withColumn("data_type", _type_of(*[F.col(c) for c in counts])).join(F.broadcast(table), "column")
    differs = F.coalesce(F.col("data_type") != F.col("table_type"), F.lit(False))
    return typed.select("upload_id", "column", "values", "non_numeric", "data_type", "table_type", differs.alias("differs"))


def cast_to(strings: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast text columns to their types; a value that does not fit becomes null."""
    cols = []
    for c in strings.columns:
        t = types.get(c)
        v = col(c)
        if t == "bigint":
            cols.append(F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint")).alias(c))
        elif t == "double":
            cols.append(F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double")).alias(c))
        else:
            cols.append(v.alias(c))
    return strings.select(*cols)


def scan_records(records: DataFrame) -> DataFrame:
    """Every kept data record as one typed row: ``(upload_id, record_no, *columns)``."""
    names = column_names(records)
    strings = parse_strings(records, names)
    types = infer_types(strings, names)
    return cast_to(strings, types)

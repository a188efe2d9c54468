"""CSV parsing against Python's csv module, CSV round trip, and streams that restart."""

import csv
import io
import os
import tempfile

import pyarrow.parquet as pq

from prepforge.jobs import streams
from prepforge.operators import profile
from prepforge.session import run_dir
from prepforge.sources import csv_records
from prepforge.sources.csv_files import scan_csv


def test_fields_match_python_csv(spark, sf_mid):
    recs = spark.read.parquet(os.path.join(sf_mid, "csv_records.parquet"))
    for r in csv_records.tokenize(recs).select("record_no", "record", "fields").collect():
        rec = r["record"][1:] if r["record_no"] == 0 and r["record"].startswith(csv_records.BOM) else r["record"]
        want = next(csv.reader(io.StringIO(rec, newline="")))
        got = [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in r["fields"]]
        assert got == want


def test_made_up_records(spark):
    # made-up upload: quoted comma, doubled quote, line break, NA tokens, padded text, a too-wide row
    rows = [
        (1, 0, "﻿a,b,c"),
        (1, 1, '1,"x, ""y""",  pad '),
        (1, 2, '2,"line\nbreak",NA'),
        (1, 3, ""),
        (1, 4, "3,None,1d"),
        (1, 5, "4,u,v,w"),
        (1, 6, "5"),
    ]
    recs = spark.createDataFrame(rows, "upload_id long, record_no long, record string")
    out = {r["record_no"]: r for r in csv_records.scan_records(recs).collect()}
    assert set(out) == {1, 2, 4, 6}
    assert out[1]["b"] == 'x, "y"' and out[1]["c"] == "  pad "
    assert out[2]["b"] == "line\nbreak" and out[2]["c"] is None
    assert out[4]["b"] is None and out[4]["c"] == "1d"
    assert out[6]["b"] is None
    q = csv_records.quarantine(recs).collect()
    assert [(r["record_no"], r["n_fields"]) for r in q] == [(5, 4)]


def test_csv_file_is_typed_by_its_values(spark, tmp_path):
    # made-up file: a long integer, a number with a missing value, quoted text with a line break
    path = tmp_path / "people.csv"
    path.write_text('big,part,note.text\n1234567890123456789,1.5,"a ""b"",\nc"\n-2,NA," d "\n', encoding="utf-8")
    out = scan_csv(spark, str(path))
    assert [t for _, t in out.dtypes] == ["bigint", "double", "string"]
    assert sorted(map(tuple, out.collect())) == [(-2, None, " d "), (1234567890123456789, 1.5, 'a "b",\nc')]


def _split_by_load_time(src: str, dst: str, parts: int) -> None:
    table = pq.read_table(src).sort_by("loaded_at")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))


def test_stream_counts_survive_restart(spark, sf_small):
    landing = tempfile.mkdtemp(prefix="landing-")
    src = os.path.join(sf_small, "sensor_readings.parquet")
    staging = tempfile.mkdtemp(prefix="staging-")
    _split_by_load_time(src, staging, 4)
    schema = spark.read.parquet(src).schema
    work = run_dir(spark, "test_stream")
    names = sorted(os.listdir(staging))
    for name in names[:2]:
        os.rename(os.path.join(staging, name), os.path.join(landing, name))
    first = streams.missing_profile_stream(spark, landing, schema, work)
    assert first.first()["rows"] < spark.read.parquet(src).count()
    for name in names[2:]:
        os.rename(os.path.join(staging, name), os.path.join(landing, name))
    final = {r["column"]: (r["missing_count"], r["rows"]) for r in streams.missing_profile_stream(spark, landing, schema, work).collect()}
    batch = {r["column"]: (r["missing_count"], r["rows"]) for r in profile.missing_profile(spark.read.parquet(src), include_complete=True).collect()}
    assert final == batch


def test_stream_class_balance_equals_batch(spark, sf_small):
    from prepforge.jobs import profiling

    streamed = {r["class"]: (r["count"], r["percent"], r["ratio"], r["imbalanced"]) for r in streams.stream_class_balance(spark, sf_small).collect()}
    batch = {r["class"]: (r["count"], r["percent"], r["ratio"], r["imbalanced"]) for r in profiling.class_balance(spark, sf_small).collect()}
    assert streamed == batch

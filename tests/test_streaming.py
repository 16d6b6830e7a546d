"""Streaming jobs on inputs the test cuts into files (rows are made up or taken
from the small tables): arrival order, restarts and replayed batches."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from landscore.plans import locations as lc
from landscore.plans import parcels as pc
from landscore.sources.parcels import PARCEL_LINES_SCHEMA
from landscore.streaming import parcels as sp
from landscore.streaming import tiles as st

from landscore.streaming.batches import read_batches

from .compare import spark_rows

QSCHEMA = "archive string, line_no long, reason string, line_text string"

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _line(archive, n, text: bytes):
    return (archive, archive + ".txt", n, T0, bytearray(text))


def _write_files(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_lines_before_header_and_restart(spark):
    src = tempfile.mkdtemp(prefix="landscore-stream-src-")
    root = tempfile.mkdtemp(prefix="landscore-stream-job-")
    header = b"CLIP|SITUS STATE|FIPS CODE"
    data = [_line("z.zip", 2, b"0000000001|MI|26001"), _line("z.zip", 3, b"0000000002|OH|39001"),
            _line("z.zip", 4, b"0000000003|MI|26001\r"), _line("z.zip", 5, b"\xff|MI|26001"),
            _line("z.zip", 6, b"0000000004")]
    # First file: data lines only (their header has not arrived yet).
    _write_files(spark, data[:3], PARCEL_LINES_SCHEMA, src)
    job = sp.StateExtractStream(spark, root)
    job.run(sp.parcel_line_stream(spark, src))
    assert job.result().count() == 0
    assert read_batches(spark, f"{root}/quarantine", QSCHEMA).count() == 0
    # Second file, after a restart: the header and the remaining lines.
    _write_files(spark, [_line("z.zip", 1, header)] + data[3:], PARCEL_LINES_SCHEMA, src)
    job = sp.StateExtractStream(spark, root)
    job.run(sp.parcel_line_stream(spark, src))
    got = sorted((r.line_no, r.clip, r.line) for r in job.result().collect())
    assert got == [(2, "0000000001", "0000000001|MI|26001"), (4, "0000000003", "0000000003|MI|26001")]
    q = {(r.line_no, r.reason) for r in read_batches(spark, f"{root}/quarantine", QSCHEMA).collect()}
    assert q == {(5, "invalid_utf8"), (6, "too_short")}


def test_replayed_batch_adds_nothing(spark, data_dir):
    root = tempfile.mkdtemp(prefix="landscore-stream-replay-")
    lines = pc.read_parcel_lines(spark, os.path.join(data_dir, "sf0.001"))
    job = sp.StateExtractStream(spark, root)
    half = lines.where(F.col("line_no") % 2 == 0)
    job.process(lines.where(F.col("line_no") % 2 == 1), 0)
    job.process(half, 1)
    once = spark_rows(job.result())
    job.process(half, 1)
    assert spark_rows(job.result()) == once
    want = spark_rows(pc.extract_rows(pc.classify_lines(lines)))
    assert once == want


def test_upsert_and_counts_streams_equal_batch(spark, data_dir):
    root_dir = os.path.join(data_dir, "sf0.001")
    lines = pc.read_parcel_lines(spark, root_dir)
    src = tempfile.mkdtemp(prefix="landscore-stream-src-")
    bucket = F.pmod(F.xxhash64("archive", "line_no"), F.lit(4))
    for b in range(4):
        lines.where(bucket == b).coalesce(1).write.mode("append").parquet(src)
    up = sp.ParcelUpsertStream(spark, tempfile.mkdtemp(prefix="landscore-upsert-"))
    up.run(sp.parcel_line_stream(spark, src))
    assert spark_rows(up.result()) == spark_rows(pc.current_parcels(spark, root_dir))
    cc = sp.CountyCountsStream(spark, tempfile.mkdtemp(prefix="landscore-county-"))
    cc.run(sp.parcel_line_stream(spark, src))
    got = spark_rows(cc.result())
    want = spark_rows(pc.parcel_county_counts(spark, root_dir).select(*cc.result().columns))
    assert got == want


def test_upsert_does_not_rewrite_the_table_in_every_batch(spark, tmp_path):
    job = sp.ParcelUpsertStream(spark, str(tmp_path))
    for b in range(9):
        # Made up: a new parcel in each batch, and ever older listings of one parcel.
        lines = [_line("z.zip", 2 + b, b"%010d|MI|26001" % b), _line("z.zip", 100 - b, b"0000000999|MI|26001")]
        if b == 0:
            lines.append(_line("z.zip", 1, b"CLIP|SITUS STATE|FIPS CODE"))
        job.process(spark.createDataFrame(lines, PARCEL_LINES_SCHEMA), b)
        if b in (2, 7, 8):
            got = {r.clip: r.line_no for r in job.current().collect()}
            assert got == {999: 100} | {i: 2 + i for i in range(b + 1)} and job.current().count() == len(got)
    assert spark.read.option("recursiveFileLookup", True).parquet(job.table).count() < 2 * 18


def test_runs_hold_every_batch_once():
    assert sp.live_runs([]) == []
    assert sp.live_runs(list(range(7))) == list(range(7))
    assert sp.live_runs(list(range(8))) == [7]
    assert sp.live_runs(list(range(64 + 8 + 2))) == [63, 71, 72, 73]


def test_tile_streams_equal_batch(spark, data_dir):
    root_dir = os.path.join(data_dir, "odd")
    responses = lc.read_table(spark, root_dir, "tile_responses", st.TILE_RESPONSES_SCHEMA)
    src = tempfile.mkdtemp(prefix="landscore-tiles-src-")
    # An order unrelated to fetch time, so late retries can arrive before earlier attempts.
    order = F.pmod(F.xxhash64("run_id", "tile_id", "fetched_at", "body"), F.lit(3))
    for b in range(3):
        responses.where(order == b).coalesce(1).write.mode("append").parquet(src)
    feats = st.TileFeaturesStream(spark, tempfile.mkdtemp(prefix="landscore-tiles-"))
    feats.run(st.tile_response_stream(spark, src))
    assert spark_rows(feats.result()) == spark_rows(lc.locations_from_responses(responses)
                                                    .select(*lc.POINT_COLUMNS))
    hourly = st.TileHourlyStream(spark, tempfile.mkdtemp(prefix="landscore-hourly-"))
    hourly.run(st.tile_response_stream(spark, src))
    got = {r.window_start: r for r in hourly.result().collect()}
    c = lc.classify_responses(responses).collect()
    want = {}
    for r in c:
        h = r.fetched_at.replace(minute=0, second=0, microsecond=0)
        w = want.setdefault(h, [0, 0, 0, 0])
        w[0] += 1
        w[1] += r.category == "complete"
        w[2] += r.category == "truncated"
        w[3] += r.category in ("http", "invalid", "error")
    assert {k: [g.responses, g.complete_rows, g.truncated_rows, g.failed_rows]
            for k, g in got.items()} == want

"""Fetch tile query URLs from the executors and keep every raw response.

``fetch_tiles`` spreads the URLs over ``partitions`` tasks, which also bounds
how many requests run at once. Each task calls ``fetch(url)`` for its URLs,
retrying failures a bounded number of times, and yields one row per attempt
with the status, body and time, so failed and retried tiles stay visible.
The responses are written once to a table and parsed from there, never fetched
again by later steps. Only a task that fails, or that Spark runs twice, asks again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import work_path
from .sinks import write_table

RESPONSE_SCHEMA = ("run_id long, grid_n int, tile_id int, url string, fetched_at timestamp, "
                   "http_status int, body string")
_ARROW_SCHEMA = pa.schema([("run_id", pa.int64()), ("grid_n", pa.int32()), ("tile_id", pa.int32()), ("url", pa.string()),
                           ("fetched_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("body", pa.string())])


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """A plain HTTP GET returning (status, body text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def is_complete(status: int, body: str | None) -> bool:
    """Whether a response has all features of its tile: asking again would not help."""
    try:
        reply = json.loads(body) if status == 200 and body else None
    except ValueError:
        return False
    return (isinstance(reply, dict) and isinstance(reply.get("features"), list) and "error" not in reply
            and str(reply.get("exceededTransferLimit", False)).lower() != "true")


def fetch_tiles(urls: DataFrame, run_id: int, fetch: Callable[..., tuple[int, str | None]] = http_get,
                partitions: int = 8, retries: int = 2, backoff_s: float = 1.0,
                path: str | None = None, given: Sequence[str] = ()) -> DataFrame:
    """One row per request attempt for every (grid_n, tile_id, url) row.

    A tile is asked for again while its response is not complete, up to
    ``retries`` extra attempts. Exceptions become status 599 with the error
    text as body. ``fetch`` gets the URL and the row's ``given`` columns, such as
    what to send with the request. The responses are written to ``path`` (by default a new
    folder below the checkpoint root) before this returns, so whatever reads
    them later does not ask the service again.
    """
    def run(batches):
        for batch in batches:
            # One row at a time, as what is given can be large.
            for row in zip(*[batch[c] for c in ("grid_n", "tile_id", "url", *given)]):
                grid_n, tile_id, url, *more = [cell.as_py() for cell in row]
                for attempt in range(retries + 1):
                    if attempt:
                        time.sleep(backoff_s * attempt)
                    try:
                        status, body = fetch(url, *more)
                    except Exception as e:  # any transport failure is recorded
                        status, body = 599, f"{type(e).__name__}: {e}"
                    now = dt.datetime.now(dt.timezone.utc)
                    yield pa.RecordBatch.from_pylist([{
                        "run_id": run_id, "grid_n": grid_n, "tile_id": tile_id, "url": url, "fetched_at": now,
                        "http_status": status, "body": body}], schema=_ARROW_SCHEMA)
                    if is_complete(status, body):
                        break

    path = path or work_path(urls.sparkSession, "tile-responses")
    write_table(urls.select("grid_n", "tile_id", "url", *given).repartition(partitions).mapInArrow(run, RESPONSE_SCHEMA), path)
    return urls.sparkSession.read.parquet(path)

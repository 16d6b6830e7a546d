"""Tile fetching with an injected fetch function (no network)."""

import hashlib
import json
import os
import tempfile

from landscore.plans import locations as lc
from landscore.sources.tile_fetch import fetch_tiles, is_complete


class FakeService:
    """Made-up service: tiles of the east column fail once, then answer."""

    def __init__(self, flaky_marker, folder):
        self.flaky_marker = flaky_marker
        self.folder = folder

    def __call__(self, url):
        q = lc.params_of(url)
        env = q["geometry"]
        if abs(env["xmin"] - self.flaky_marker) < 1e-6:
            marker = os.path.join(self.folder, hashlib.sha1(url.encode()).hexdigest())
            if not os.path.exists(marker):
                open(marker, "w").close()
                return 502, "<html>bad gateway</html>"
        body = {"features": [{"attributes": {"ENTITYCD": "00001", "OFFICIALNM": "A",
                                             "LATITUDE": 42.0, "LONGITUDE": -85.0}}]}
        return 200, json.dumps(body)


def test_fetch_records_every_attempt(spark):
    tiles = lc.tile_grid_for(spark.range(1).selectExpr("2 as grid_n"))
    urls = lc.tile_request_urls_for(tiles)
    second = sorted(r.tile_xmin for r in tiles.collect())[-1]
    got = fetch_tiles(urls, run_id=7, fetch=FakeService(second, tempfile.mkdtemp(prefix="landscore-fetch-")), partitions=2, backoff_s=0).collect()
    by_tile = {}
    for r in got:
        by_tile.setdefault(r.tile_id, []).append(r)
    assert set(by_tile) == {1, 2, 3, 4}
    assert sum(len(v) for v in by_tile.values()) == 6
    for t, rows in by_tile.items():
        assert rows[-1].http_status == 200 and rows[0].run_id == 7
    pts = lc.locations_from_responses(spark.createDataFrame(got)).collect()
    assert len(pts) == 4 and {p.school_code for p in pts} == {1}


def test_fetch_errors_become_rows(spark):
    tiles = lc.tile_grid_for(spark.range(1).selectExpr("1 as grid_n"))
    urls = lc.tile_request_urls_for(tiles)

    def broken(url):
        raise TimeoutError("no answer")
    rows = fetch_tiles(urls, run_id=1, fetch=broken, retries=1, backoff_s=0).collect()
    assert [r.http_status for r in rows] == [599, 599]
    assert rows[0].body.startswith("TimeoutError")


def test_later_reads_do_not_ask_again(spark):
    asked = spark.sparkContext.accumulator(0)

    def fetch(url):
        asked.add(1)
        # Made up: the first reply to each request is cut off.
        return 200, '{"features": []}' if asked_before(url) else '{"features": [], "exceededTransferLimit": true}'

    seen = []

    def asked_before(url):
        seen.append(url)
        return seen.count(url) > 1

    urls = lc.tile_request_urls_for(lc.tile_grid_for(spark.range(1).selectExpr("3 as grid_n")))
    got = fetch_tiles(urls, run_id=1, fetch=fetch, backoff_s=0)
    assert got.count() == 18 and got.where("url is not null").count() == 18
    assert asked.value == 18
    assert lc.classify_responses(got).where("complete").count() == 9


def test_completeness():
    assert is_complete(200, '{"features": []}')
    for status, body in ((502, '{"features": []}'), (200, '{"features": ['), (200, '{"error": {}, "features": []}'), (200, "[]"),
                         (200, '{"features": [], "exceededTransferLimit": true}'), (200, ""), (200, None)):
        assert not is_complete(status, body)


def test_requests_get_the_columns_of_their_own_tile(spark):
    # Made-up addresses and tokens.
    urls = spark.createDataFrame([(2, i, f"http://tiles.test/{i}", [f"token {i}"]) for i in range(1, 5)],
                                 "grid_n int, tile_id int, url string, tokens array<string>")

    def fetch(url, tokens):
        return 200, json.dumps({"features": [url, *tokens]})

    got = {r.tile_id: json.loads(r.body)["features"] for r in fetch_tiles(urls, 1, fetch, given=["tokens"]).collect()}
    assert got == {i: [f"http://tiles.test/{i}", f"token {i}"] for i in range(1, 5)}

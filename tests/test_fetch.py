"""The fetch job with a made-up transport: every request lands once, failures become error rows."""

import datetime as dt

from monthline.sources.landing import UrlTransport, fetch_payloads


class FakeApi:
    """Made up for the test: answers by series id, fails for one, times out for another."""

    def __call__(self, region_id, series_id, start):
        if series_id == "BAD":
            return 500, None, "HTTP 500: server error"
        if series_id == "SLOW":
            return None, None, "TimeoutError: timed out"
        return 200, f'{{"observations":[],"start":"{start}","area":"{region_id}"}}', None


def test_every_request_lands_once(spark):
    requests = spark.createDataFrame(
        [("R1", "A", dt.date(2020, 1, 1)), ("R1", "BAD", dt.date(1950, 1, 1)), ("R2", "SLOW", dt.date(2021, 5, 2))],
        "region_id string, series_id string, start_date date",
    )
    landed = {r.series_id: r for r in fetch_payloads(requests, FakeApi(), partitions=2).collect()}
    assert set(landed) == {"A", "BAD", "SLOW"}
    assert landed["A"].http_status == 200 and '"start":"2020-01-01"' in landed["A"].body
    assert landed["BAD"].http_status == 500 and landed["BAD"].body is None
    assert landed["SLOW"].http_status is None and landed["SLOW"].error.startswith("TimeoutError")
    assert all(r.fetched_at is not None and r.requested_start is not None for r in landed.values())


def test_url_transport_keeps_the_key_out_of_errors(tmp_path):
    # the key below is made up for the test
    transport = UrlTransport("file://" + str(tmp_path) + "/{series_id}.json?key={api_key}", api_key="not-a-real-key")
    status, body, error = transport("R1", "MISSING", "2020-01-01")
    assert status is None and body is None and "not-a-real-key" not in error
    (tmp_path / "OK.json").write_text('{"observations":[]}')
    ok = UrlTransport("file://" + str(tmp_path) + "/{series_id}.json")
    assert ok("R1", "OK", "2020-01-01") == (200, '{"observations":[]}', None)

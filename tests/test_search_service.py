"""Search service tests. HTTP transports are stubbed, so no test uses the network."""

import io
import time
import urllib.error
import urllib.request
import uuid
from urllib.parse import parse_qsl, urlsplit

import pytest

from qrelmill.sources.http_client import get_with_retries, http_get
from qrelmill.sources.search_service import (
    HttpSearchService,
    RecordedSearchService,
    fetch_results,
)
from tests.building import response
from tests.comparing import to_sorted_rows

ENDPOINT = "https://search.example.org/index.php"


def make_searches_df(spark, *terms):
    return spark.createDataFrame(
        [(term, "en") for term in terms], "term string, language string"
    )


def test_request_url_includes_search_parameters(spark):
    service = HttpSearchService(ENDPOINT, transport=lambda url, timeout: (200, url))
    result = fetch_results(make_searches_df(spark, "a&b=c+d 🦋\n#"), service).first()
    assert result.status == 200 and result.body.startswith(f"{ENDPOINT}?")
    assert dict(parse_qsl(urlsplit(result.body).query)) == {
        "search": "a&b=c+d 🦋\n#",
        "uselang": "en",
        "limit": "50",
        "mediasearch_synonyms": "1",
        "cirrusDumpResult": "1",
        "ns6": "1",
    }


def test_each_request_is_sent_once_within_concurrency_limit(spark, tmp_path):
    def transport(url, timeout):
        start = time.monotonic()
        time.sleep(0.02)
        (tmp_path / uuid.uuid4().hex).write_text(f"{start} {time.monotonic()}")
        return 200, "{}"

    service = HttpSearchService(ENDPOINT, parallelism=2, transport=transport)
    responses = fetch_results(make_searches_df(spark, *map(str, range(40))), service)
    assert responses.count() == len(responses.orderBy("body").collect()) == 40
    calls = [tuple(map(float, file.read_text().split())) for file in tmp_path.iterdir()]
    assert len(calls) == 40
    assert (
        max(
            sum(start <= timestamp < end for start, end in calls)
            for timestamp, _ in calls
        )
        <= 2
    )


def test_failed_request_is_recorded_without_aborting_other_requests(spark):
    def transport(url, timeout):
        if "search=down" in url:
            raise TimeoutError
        return 404, "gone"

    service = HttpSearchService(ENDPOINT, parallelism=1, backoff=0, transport=transport)
    responses = fetch_results(make_searches_df(spark, "down", "up"), service)
    assert to_sorted_rows(responses) == [
        ("down", "en", None, None),
        ("up", "en", 404, "gone"),
    ]


@pytest.mark.parametrize(
    ("statuses", "calls"), [([503, 429, 200], 3), ([404, 200], 1), ([503] * 9, 3)]
)
def test_retries_only_transient_errors_up_to_retry_limit(statuses, calls):
    responses = iter(enumerate(statuses, start=1))

    def transport(url, timeout):
        attempt, status = next(responses)
        return status, str(attempt)

    assert get_with_retries(ENDPOINT, transport, timeout=1, retries=2, backoff=0) == (
        statuses[calls - 1],
        str(calls),
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(ENDPOINT, 1) == (503, "later")


def test_only_http_endpoints_are_accepted():
    with pytest.raises(ValueError):
        HttpSearchService("file:///answers")


def test_recorded_service_returns_latest_response_matching_synonyms_flag_even_if_failed(
    spark, frame
):
    recorded = [
        response("cat", second=5, body="tied, smaller id"),
        response("cat", second=5, status=500, body="latest"),
        response("cat", second=1, body="older"),
        response("cat", second=9, synonyms=False, body="without synonyms"),
        response("dog", "de"),
    ]
    service = RecordedSearchService(frame("search_responses", recorded))
    searches = make_searches_df(spark, "cat", "dog")
    assert to_sorted_rows(fetch_results(searches, service)) == [
        ("cat", "en", 500, "latest"),
        ("dog", "en", None, None),
    ]
    assert to_sorted_rows(fetch_results(searches, service, flags={}))[0] == (
        "cat",
        "en",
        200,
        "without synonyms",
    )

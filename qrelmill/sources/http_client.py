"""The HTTP calls that tasks make. This module uses the standard library only, so it can travel with them."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from http.client import HTTPException

# Takes a URL and a timeout in seconds, and returns the HTTP status and the body.
Transport = Callable[[str, float], tuple[int, str]]

# Statuses that say "not now" rather than "no".
_RETRYABLE_STATUS_CODES = (429, 502, 503, 504)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """The standard `Transport`. An error status is an answer like any other."""
    request = urllib.request.Request(url, headers={"User-Agent": "qrelmill"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as refusal:
        response = refusal
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def get_with_retries(
    url: str, transport: Transport, timeout: float, retries: int, backoff: float
) -> tuple[int | None, str | None]:
    """One call, tried again after growing pauses while the service is busy or out of reach."""
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(backoff * 2 ** (attempt - 1))
        try:
            status, body = transport(url, timeout)
        except (OSError, HTTPException):
            status, body = None, None
        if status is not None and status not in _RETRYABLE_STATUS_CODES:
            break
    return status, body

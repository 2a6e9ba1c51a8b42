"""HTTP transport and rate limits for provider requests. URLs and credentials are configured by the caller."""

from __future__ import annotations

import os
import tomllib
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from string import Template
from typing import NamedTuple
from urllib.parse import quote, urlencode, urlsplit

from chartverse.schemas import ENDPOINTS


class Reply(NamedTuple):
    """An HTTP status, payload and ``Retry-After`` delay in seconds. All are None if no response was received."""

    status: int | None = None
    payload: str | None = None
    retry_after: int | None = None


# Sends one request, given its kind and key. It runs on the executors, so it must be picklable.
Transport = Callable[[str, str], Reply]

NO_REPLY = Reply()

# Retryable HTTP statuses. Requests that receive no response are also retried.
TRANSIENT_STATUSES = (429, 500, 502, 503)


@dataclass(frozen=True)
class RateLimit:
    """A provider's rate limit and retry policy. The rate is split evenly across ``connections`` tasks.

    Transient failures are retried up to ``retries`` times with exponential backoff. The delay doubles each time,
    or follows the provider's ``Retry-After`` if that is longer, and is capped at ``max_pause_seconds``.
    """

    requests_per_second: float
    connections: int = 4
    retries: int = 3
    pause_seconds: float = 5
    max_pause_seconds: float = 900

    def pause_after(self, attempt: int, reply: Reply) -> float:
        return min(
            max(self.pause_seconds * 2**attempt, reply.retry_after or 0),
            self.max_pause_seconds,
        )


@dataclass(frozen=True)
class Route:
    """The HTTP configuration for one kind of request.

    The request key is sent in the form field named by ``parameter``. If that is None, the key is the full URL
    and must have the same scheme and host as ``url``. ``$NAME`` placeholders in headers are substituted from the
    executor's environment, which keeps secrets out of query plans and logs.
    """

    url: str
    parameter: str | None = None
    method: str = "GET"
    fields: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    def request(self, key: str) -> urllib.request.Request | None:
        """Build the request for ``key``, or return None if the key is a URL outside this route's origin."""
        if self.parameter is None:
            scheme, host = urlsplit(self.url)[:2]
            if not key.startswith(f"{scheme}://{host}/"):
                return None
            request = urllib.request.Request(quote(key, safe="%/:?=&#+,;@"))
        elif self.method == "GET":
            request = urllib.request.Request(f"{self.url}?{self._form(key)}")
        else:
            request = urllib.request.Request(
                self.url, self._form(key).encode(), method=self.method
            )
        for name, value in self.headers.items():
            request.add_unredirected_header(
                name, Template(value).substitute(os.environ)
            )
        return request

    def _form(self, key: str) -> str:
        return urlencode({self.parameter: key, **self.fields})


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request using the route for its kind. HTTP and network errors are returned as replies, not raised."""

    routes: Mapping[str, Route]
    timeout_seconds: float = 30

    def __call__(self, kind: str, key: str) -> Reply:
        request = self.routes[kind].request(key)
        if request is None:
            return NO_REPLY
        try:
            with self._open(request) as response:
                payload = response.read().decode("utf-8", "replace")
                delay = response.headers.get("Retry-After", "")
                return Reply(
                    response.status, payload, int(delay) if delay.isdecimal() else None
                )
        except (OSError, HTTPException):
            return NO_REPLY

    def _open(self, request: urllib.request.Request):
        try:
            return urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as error_response:
            return error_response


def read_provider_settings(toml: str) -> tuple[HttpTransport, dict[str, RateLimit]]:
    """Parse the TOML tables ``[routes.<kind>]`` and ``[limits.<provider>]`` as ``Route`` and ``RateLimit`` fields."""
    settings = tomllib.loads(toml)
    routes = {kind: Route(**route) for kind, route in settings["routes"].items()}
    limits = {
        provider: RateLimit(**limit) for provider, limit in settings["limits"].items()
    }
    for endpoint in ENDPOINTS:
        if endpoint.provider in limits and endpoint.kind not in routes:
            raise ValueError(
                f"the {endpoint.provider} provider needs a table [routes.{endpoint.kind}]"
            )
    return HttpTransport(routes), limits

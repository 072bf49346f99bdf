"""Send bulk requests to a search service over HTTP, in parallel from the executors."""

import json
import time
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

from roadlake.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

ACCEPTED = "accepted"
# Backoff delay before each retry when the service is overloaded or unreachable.
RETRY_PAUSES_S = (1, 4, 16)
_BUSY = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)


class SearchService(Protocol):
    """Client interface for a search service that supports the bulk API."""

    def request(
        self, method: str, path: str, body: str | None = None
    ) -> tuple[int, str]:
        """Send a request and return the response status code and body."""


@dataclass(frozen=True)
class HttpSearchService:
    """HTTP client for a search service. Pass any credentials in ``headers``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 120

    def request(
        self, method: str, path: str, body: str | None = None
    ) -> tuple[int, str]:
        """Send a request and return the response status code and body."""
        content_type = (
            "application/x-ndjson" if path.endswith("_bulk") else "application/json"
        )
        headers = {"Content-Type": content_type, **self.headers}
        request = Request(
            f"{self.url.rstrip('/')}/{path}",
            body and body.encode(),
            headers,
            method=method,
        )
        try:
            with urlopen(request, timeout=self.timeout_s) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")


def split_entries(body: str) -> list[str]:
    """Split a bulk request body into entries: an action line plus, except for deletes, a document line."""
    lines = iter(body.removesuffix("\n").split("\n"))
    return [
        (
            f"{action}\n"
            if "delete" in json.loads(action)
            else f"{action}\n{next(lines)}\n"
        )
        for action in lines
    ]


def ensure_index(service: SearchService, index: str, mapping: dict) -> bool:
    """Create the index if it does not exist, and return whether it was created."""
    path = quote(index, safe="")
    if service.request("HEAD", path)[0] == HTTPStatus.OK:
        return False
    status, response = service.request("PUT", path, json.dumps(mapping))
    if status != HTTPStatus.OK and "resource_already_exists" not in response:
        raise RuntimeError(
            f"the search service refused to create index {index}: {status} {response}"
        )
    return status == HTTPStatus.OK


def send_batch(
    service: SearchService, body: str, pauses_s: tuple[float, ...] = RETRY_PAUSES_S
) -> Counter:
    """Send a bulk request, retrying only entries with transient failures, and return counts by outcome."""
    outcomes, pending = Counter(), split_entries(body)
    for delay_s in (0, *pauses_s):
        time.sleep(delay_s)
        try:
            status, response = service.request("POST", "_bulk", "".join(pending))
        except OSError as error:
            status, response = HTTPStatus.SERVICE_UNAVAILABLE, str(error)
        if status in _BUSY:
            continue
        if status != HTTPStatus.OK:
            break
        results = [next(iter(item.values())) for item in json.loads(response)["items"]]
        pending = [
            entry
            for entry, result in zip(pending, results, strict=True)
            if result["status"] in _BUSY
        ]
        completed = [result for result in results if result["status"] not in _BUSY]
        outcomes.update(
            result["error"]["type"] if "error" in result else ACCEPTED
            for result in completed
        )
        if not pending:
            return outcomes
    raise RuntimeError(
        f"the search service did not take {len(pending)} documents: {status} {response:.500}"
    )


def send_batches(batches: DataFrame, service: SearchService) -> DataFrame:
    """Return ``n_documents`` per batch and ``outcome``. Batches are sent every time the result is evaluated.

    Resending, as on a task retry, is idempotent except for documents without an ID, which are duplicated.
    """

    def send_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for body in pdf["body"]:
                yield pd.DataFrame(
                    send_batch(service, body).items(),
                    columns=["outcome", "n_documents"],
                )

    return batches.mapInPandas(send_partition, "outcome string, n_documents bigint")

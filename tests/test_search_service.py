"""Tests for bulk indexing. No live service is used: responses are stubbed and credentials are fake."""

import io
import json
from urllib.error import HTTPError

import pytest

from roadlake.jobs.serve import load_search_service
from roadlake.plans import serving
from roadlake.plans.serving_sql import EXPORT_SEARCH_DOCUMENTS
from roadlake.sources import search_service
from roadlake.sources.search_service import (
    HttpSearchService,
    ensure_index,
    send_batch,
    split_entries,
)
from tests.helpers import collect_rows, run_sql

ENTRIES = [
    '{"index":{"_id":"1"}}\n{"an":1}\n',
    '{"delete":{"_id":"2"}}\n',
    '{"index":{}}\n{"adr":" "}\n',
]


class StubSearchService:
    """Stub that records requests and returns or raises the configured responses in order."""

    def __init__(self, *responses):
        self.answers, self.requests = list(responses), []

    def request(self, method, path, body=None):
        self.requests.append((method, path, body))
        if isinstance(response := self.answers.pop(0), Exception):
            raise response
        return response


def items(*statuses):
    error = {"error": {"type": "refused"}}
    return 200, json.dumps(
        {
            "items": [
                {"index": {"status": s, **(error if s >= 400 else {})}}
                for s in statuses
            ]
        }
    )


def test_index_is_created_only_if_missing():
    assert not ensure_index(StubSearchService((200, "")), "accidents", {})
    service = StubSearchService((404, ""), (200, "{}"))
    assert ensure_index(service, "accidents", {"a": 1}) and service.requests[1] == (
        "PUT",
        "accidents",
        '{"a": 1}',
    )
    assert not ensure_index(
        StubSearchService((404, ""), (400, "resource_already_exists_exception")),
        "accidents",
        {},
    )
    with pytest.raises(RuntimeError, match="403"):
        ensure_index(StubSearchService((403, ""), (403, "")), "accidents", {})


def test_send_batch_retries_only_entries_with_transient_errors():
    service = StubSearchService(
        TimeoutError(), (503, ""), items(201, 400, 429), items(200)
    )
    assert send_batch(service, "".join(ENTRIES), pauses_s=(0, 0, 0)) == {
        "accepted": 2,
        "refused": 1,
    }
    assert [body for _, _, body in service.requests] == ["".join(ENTRIES)] * 3 + [
        ENTRIES[2]
    ]


@pytest.mark.parametrize(
    "answers", [[(401, "")], [(429, ""), (429, "")]], ids=["refusing", "always busy"]
)
def test_send_batch_raises_when_rejected_or_retries_are_exhausted(answers):
    with pytest.raises(RuntimeError, match="did not take 3 documents"):
        send_batch(StubSearchService(*answers), "".join(ENTRIES), pauses_s=(0,))


def test_http_requests_include_body_and_headers(monkeypatch):
    def raise_http_error(request, timeout):
        request_fields = [
            request.method,
            request.full_url,
            request.data.decode(),
            request.headers,
        ]
        raise HTTPError(
            request.full_url,
            400,
            "",
            None,
            io.BytesIO(json.dumps(request_fields).encode()),
        )

    monkeypatch.setattr(search_service, "urlopen", raise_http_error)
    service = HttpSearchService("https://search.invalid/", {"Authorization": "made-up"})
    status, response_body = service.request("POST", "_bulk", "é\n")
    headers = {"Content-type": "application/x-ndjson", "Authorization": "made-up"}
    assert (status, json.loads(response_body)) == (
        400,
        ["POST", "https://search.invalid/_bulk", "é\n", headers],
    )
    assert "made-up" not in repr(service)


def test_load_aggregates_results_across_batches(spark, tmp_path):
    class TruncatedJsonRejectingService:
        def request(self, method, path, body=None):
            rejection = {"status": 400, "error": {"type": "malformed_json"}}
            entries = split_entries(body) if body else []
            results = [
                {"index": rejection if '"cut' in entry else {"status": 200}}
                for entry in entries
            ]
            return 200, json.dumps({"items": results})

    (tmp_path / "batches").mkdir()
    for i, body in enumerate(["".join(ENTRIES), '{"index":{}}\n{"cut\n', ""]):
        (tmp_path / "batches" / f"part-{i}.txt").write_text(body)
    assert load_search_service(
        spark, str(tmp_path), TruncatedJsonRejectingService()
    ) == (False, 3, 1, {"malformed_json": 1})


def test_all_documents_are_unsent_without_service_url(spark, awkward_dir):
    n_documents = run_sql(awkward_dir, EXPORT_SEARCH_DOCUMENTS).num_rows
    report = collect_rows(serving.load_search_service(spark, awkward_dir))
    assert report == [("accidents", False, n_documents, 0, 0, n_documents)]

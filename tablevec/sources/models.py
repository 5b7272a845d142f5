"""HTTP client for a hosted embedding model, used by `ModelEmbedder`."""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from tablevec.operators.embedding import ModelUnavailable

# HTTP status codes for invalid input and for transient, retryable failures.
_REJECTED_STATUS_CODES = (400, 413, 422)
_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class HostedModel:
    """Client for an HTTP embedding service that retries transient errors with exponential backoff.

    Requests contain a `model` and `input` texts. Responses contain `data`, with an `index` and an
    `embedding` per text. The bearer token is read on each executor from the environment variable
    named by `key_variable`, so it is never serialized with a job.
    """

    url: str
    model: str
    key_variable: str | None = None
    attempts: int = 6
    first_wait_seconds: float = 1.0
    timeout_seconds: float = 120.0

    def __call__(self, texts: list[str]) -> list[list[float]]:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            if self.key_variable not in os.environ:
                raise ModelUnavailable(
                    f"{self.key_variable} is not set on the executors"
                )
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = json.dumps({"model": self.model, "input": texts}).encode()
        results = self._post(urllib.request.Request(self.url, body, headers))["data"]
        return [
            result["embedding"] for result in sorted(results, key=lambda r: r["index"])
        ]

    def _post(self, request: urllib.request.Request) -> dict:
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except urllib.error.HTTPError as error:
                if error.code in _REJECTED_STATUS_CODES:
                    raise ValueError(error.read().decode(errors="replace")) from error
                last_error = error
                if error.code not in _RETRYABLE_STATUS_CODES:
                    break
            except OSError as error:
                last_error = error
        raise ModelUnavailable(f"{self.url}: {last_error}") from last_error

"""The client interface for external vector stores."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol


class StoreClient(Protocol):
    """A connection to one vector store index. An optional `close` method is called after use.

    A record is a dict with `id`, `values` and `metadata` (also a dict). A rejected request may
    raise any exception; an unreachable store should raise `ConnectionError` or `TimeoutError`.
    `namespaces`, `list_ids` and `fetch` are only required for reconciliation.
    """

    def settings(self) -> dict | None:
        """Return the index's `dimension` and `metric`, or None if the index does not exist."""

    def create(self, dimension: int, metric: str) -> object:
        """Create the index."""

    def upsert(self, vectors: list[dict], namespace: str) -> object:
        """Insert records, replacing any with the same id."""

    def delete(self, ids: list[str], namespace: str) -> object:
        """Delete records by id, ignoring ids that do not exist."""

    def namespaces(self) -> list[str]:
        """Return the non-empty namespaces."""

    def list_ids(self, namespace: str, after: str | None, limit: int) -> list[str]:
        """Return up to `limit` ids in ascending order, starting past the `after` cursor if set."""

    def fetch(self, ids: list[str], namespace: str) -> list[dict]:
        """Return the records with the given ids."""


ClientFactory = Callable[[], StoreClient]


class Metadata(dict):
    """A record's parsed metadata. Empty unless `text` is a single valid JSON object."""

    def __init__(self, text: str | None):
        try:
            parsed = json.loads(text or "", parse_constant=int)
        except (ValueError, RecursionError):
            parsed = None
        self.update(parsed if isinstance(parsed, dict) else {})
        self.text = text


@contextmanager
def connected(connect: ClientFactory) -> Iterator[StoreClient]:
    """Yield a new client and close it on exit."""
    client = connect()
    try:
        yield client
    finally:
        if hasattr(client, "close"):
            client.close()


def ensure_index(connect: ClientFactory, dimension: int, metric: str) -> None:
    """Create the store's index if it is missing, or raise if its settings do not match."""
    expected = {"dimension": dimension, "metric": metric}
    with connected(connect) as client:
        actual = client.settings()
        if actual is None:
            client.create(**expected)
        elif any(actual.get(name) != value for name, value in expected.items()):
            raise ValueError(f"the external index has {actual}, not {expected}")

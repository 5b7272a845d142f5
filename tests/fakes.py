"""Fake vector store and embedding model for tests."""

import json
import sys
import time
import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeStore:
    """Logs each successful write to a JSON file and rejects upserts containing invalid vectors."""

    folder: Path
    dimension: int = 1536

    def connect(self):
        return self

    def settings(self):
        return next(
            (call["settings"] for call in self.log() if "settings" in call), None
        )

    def create(self, dimension, metric):
        self._note(settings={"dimension": dimension, "metric": metric})

    def upsert(self, vectors, namespace):
        for record in vectors:
            values = np.array(record["values"] or [], float)
            if len(values) != self.dimension or not np.isfinite(values).all():
                raise ValueError(
                    f"record {record['id']!r} needs {self.dimension} finite values"
                )
        self._note(namespace=namespace, upserts=vectors)

    def delete(self, ids, namespace):
        self._note(namespace=namespace, deletes=ids)

    def namespaces(self):
        return sorted({namespace for namespace, _ in self.records()})

    def list_ids(self, namespace, after, limit):
        ids = sorted(key for name, key in self.records() if name == namespace)
        return [key for key in ids if after is None or key > after][:limit]

    def fetch(self, ids, namespace):
        records = self.records()
        return [records[namespace, key] for key in ids]

    def log(self):
        return [
            json.loads(file.read_text()) for file in sorted(self.folder.glob("*.json"))
        ]

    def upsert_count(self):
        return sum(len(call.get("upserts", [])) for call in self.log())

    def records(self):
        records_by_key = {}
        for call in self.log():
            records_by_key |= {
                (call["namespace"], record["id"]): record
                for record in call.get("upserts", [])
            }
            for key in call.get("deletes", []):
                records_by_key.pop((call["namespace"], key), None)
        return records_by_key

    def _note(self, **call):
        self.folder.mkdir(exist_ok=True)
        (self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}.json").write_text(
            json.dumps(call)
        )


def code_point_model(texts):
    """Embed each text as a histogram of its code points, rejecting empty or oversized texts."""
    for text in texts:
        if not 0 < len(text) <= 8000:
            raise ValueError(f"a text needs 1 to 8000 characters, not {len(text)}")
    return [
        np.bincount([ord(c) % 1536 for c in text], minlength=1536) * 1.0
        for text in texts
    ]

"""Text embedders: word hashing inside the JVM, or any model that a caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from tablevec.functions.hashing import hashed_embedding
from tablevec.functions.text import has_token
from tablevec.functions.vectors import DIMENSION
from tablevec.operators.joins import salted_lookup_join, target_partition_count
from tablevec.storage import materialize

Model = Callable[[list[str]], Sequence[Sequence[float]]]


class ModelUnavailable(RuntimeError):
    """Raised by a model for a failure that no text is to blame for. It fails the run."""


class EmbeddingError(ValueError):
    """A text could not be embedded in strict mode."""


# Errors that no text is to blame for, so that narrowing the call down would not help.
OUTAGE_ERRORS = (ModelUnavailable, ConnectionError, TimeoutError)


class Embedder(Protocol):
    """Anything that can put a vector beside each text of a table."""

    # A promise of this many finite values for every text that has a letter or digit. An embedder
    # that may fail or vary says None, and its answers are checked row by row.
    dimension: int | None

    def embed(self, rows: DataFrame, text: str) -> DataFrame:
        """Add `embedding` and `embed_error`. One of them is null, or both for a null text."""


@dataclass(frozen=True)
class HashingEmbedder:
    """The offline default. It captures shared words, not meaning, and needs no shuffle."""

    dimension: int = DIMENSION

    def embed(self, rows: DataFrame, text: str) -> DataFrame:
        is_wordless = col(text).isNotNull() & ~has_token(col(text))
        return rows.withColumns(
            {
                "embedding": hashed_embedding(col(text), self.dimension),
                "embed_error": when(is_wordless, "the text has no letter or digit"),
            }
        )


@dataclass(frozen=True)
class ModelEmbedder:
    """Applies a picklable function from a list of texts to their vectors.

    Model calls are slow and often paid for, so each distinct text is sent once and the answers are
    checkpointed before use. A failed call is halved until only the refused texts are left, while
    one of the `OUTAGES` fails the run. `tasks` bounds the number of calls under way at once.
    """

    model: Model
    batch_size: int = 100
    tasks: int | None = None
    dimension: ClassVar[None] = None

    def embed(self, rows: DataFrame, text: str) -> DataFrame:
        hashable = [name for name, kind in rows.dtypes if "map<" not in kind]
        answers = materialize(self.answers(rows, text))
        joined = salted_lookup_join(
            rows, answers, [text], hashable, "left", is_wide=True
        )
        return joined.select(*rows.columns, "embedding", "embed_error")

    def answers(self, rows: DataFrame, text: str) -> DataFrame:
        """Each distinct text with its `embedding` or `embed_error`. Each action calls anew."""
        return (
            rows.select(col(text).alias("_text"))
            .dropna()
            .distinct()
            .repartition(self.tasks or target_partition_count(rows.sparkSession))
            .mapInArrow(
                self._answer,
                "_text string, embedding array<double>, embed_error string",
            )
            .withColumnRenamed("_text", text)
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, self.batch_size):
                texts = batch["_text"].slice(start, self.batch_size)
                vectors, errors = zip(*self.ask(texts.to_pylist()))
                yield pa.record_batch(
                    {
                        "_text": texts,
                        "embedding": pa.array(vectors, pa.list_(pa.float64())),
                        "embed_error": pa.array(errors, pa.string()),
                    }
                )

    def ask(self, texts: list[str]) -> list[tuple[Sequence[float] | None, str | None]]:
        """Within a task: each text's vector, or the error with which it alone is refused."""
        try:
            vectors = list(self.model(texts))
            if len(vectors) != len(texts) or any(
                v is None or len(v) == 0 for v in vectors
            ):
                raise ValueError("the model did not return a vector for each text")
            return [(vector, None) for vector in vectors]
        except OUTAGE_ERRORS:
            raise
        except Exception as error:
            if len(texts) == 1:
                return [(None, f"{type(error).__name__}: {error}")]
        half = len(texts) // 2
        return self.ask(texts[:half]) + self.ask(texts[half:])


def require_embeddings(embedded: DataFrame, id_column: str) -> DataFrame:
    """Strict mode: the same rows, unless a text has failed. The error names the first such row."""
    failed = embedded.filter(isnotnull("embed_error"))
    count, first = failed.agg(
        F.count("*"), F.min(struct(id_column, "embed_error"))
    ).first()
    if count:
        example = f"the row with {id_column} = {first[id_column]}: {first.embed_error}"
        raise EmbeddingError(f"could not embed {count} rows, such as {example}")
    return embedded

"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "size",
    "digest",
    "words",
    "seed",
    "kept",
    "score",
    "a.b",
]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.table(
        {
            "doc_id": pa.array([pair[0] for pair in pairs], pa.int64()),
            "text": pa.array([pair[1] for pair in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(documents_df):
    return documents_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_unchanged(df):
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(set(row[2:]) == {"mine"} for row in df.collect())


def collect_id_text_pairs(df):
    """Collect (doc_id, text) pairs in a deterministic order."""
    return sort_rows((row.doc_id, row.text) for row in df.collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


def random_words(count, seed, vocabulary=5000):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(words, num_edits, seed):
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**9)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word], [new_word, words[position]], words[position:][1:2]]
        )
        words = words or [new_word]
    return words


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def find_word_matches(text):
    return list(re.finditer(r"[^\x20\x09-\x0D]+", lower_ascii(text)))


def shingle_set(text, width=5):
    words = [match[0] for match in find_word_matches(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

from collections import defaultdict
from itertools import groupby

import pytest

from tablevec.llm.repeats import remove_repeated_passages
from tablevec.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    edited,
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    random_words,
    with_conflicting_columns,
    find_word_matches,
)


def reference_remove_repeats(texts, min_words):
    matches = [find_word_matches(text) for text in texts]
    occurrences_by_ngram = defaultdict(list)
    for doc_id, doc_matches in enumerate(matches):
        words = [match[0] for match in doc_matches]
        for start in range(len(words) - min_words + 1):
            occurrences_by_ngram[tuple(words[start : start + min_words])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in occurrences_by_ngram.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + min_words))
            removed[doc_id].update(range(start, start + min_words) if rank else [])

    def to_char_spans(doc_id, word_indices):
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(word_indices)), lambda x: x[1] - x[0]
            )
        ]
        return [
            (matches[doc_id][r[0][1]].start(), matches[doc_id][r[-1][1]].end())
            for r in runs
        ]

    for doc_id, text in enumerate(texts):
        removed_spans = to_char_spans(doc_id, removed[doc_id])
        for start, end in reversed(removed_spans):
            text = text[:start] + text[end:]
        counts = len(repeated[doc_id]), len(removed[doc_id])
        yield doc_id, text, to_char_spans(
            doc_id, repeated[doc_id]
        ), removed_spans, *counts, bool(repeated[doc_id])


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    ("max_bucket", "limit"), [(3, "0"), (3, "1000000"), (256, "1000000")]
)
def test_long_passages_match_brute_force(spark, configured, max_bucket, limit):
    corpus = []
    for length in (48, 49, 50, 51, 120):
        passage = random_words(length, seed=length)
        corpus += [
            random_words(n, 7 * n + length)
            + passage
            + random_words(9 - n, 99 * n + length)
            for n in range(10)
        ]
    corpus += [edited(random_words(600, seed=1), edits, edits) for edits in range(12)]
    corpus += [
        ["loop", "de", "loop"] * 70,
        ["ha"] * 500,
        random_words(40_000, seed=2) + random_words(60, seed=2),
    ]
    accented = " é😀 ".join(random_words(40, seed=3))
    texts = [" ".join(words) for words in corpus]
    texts += [None, "", accented, "😀 " + accented.replace(" w", "\n\tW") + " end"]
    with configured({BROADCAST_LIMIT_SETTING: limit}):
        result_df = remove_repeated_passages(
            make_documents_df(spark, texts), max_bucket=max_bucket
        )
    assert collect_sorted_tuples(result_df) == list(reference_remove_repeats(texts, 50))


def test_finds_non_adjacent_matches(spark):
    texts = [" ".join(random_words(300, seed, vocabulary=2)) for seed in range(40)]
    assert collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, texts), min_words=19)
    ) == list(reference_remove_repeats(texts, 19))


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    text = " ".join(random_words(55, seed=1))
    rows = [
        (2, text),
        (2, text),
        (None, text),
        (3, text),
        (3, "a lesser text"),
        (4, None),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_id_text_pairs(result_df) == sort_rows(
        [(2, text), (3, ""), (4, None)]
    )
    assert {row.seed for row in result_df.collect()} == {"mine"}

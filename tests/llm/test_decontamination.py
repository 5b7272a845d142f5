import math
from collections import Counter

import numpy as np
import pytest

from tablevec.llm.decontamination import drop_contaminated, find_contamination
from tablevec.llm.simhash import MAX_WINDOW, HammingIndex, SlidingSimHash
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    edited,
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    random_words,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("window", [3, 19, MAX_WINDOW])
def test_fingerprints_match_bitwise_majority_vote(window):
    features = np.random.default_rng(0).integers(0, 2**64, 1500, np.uint64)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    expected = [
        sum(
            1 << bit
            for bit, n in enumerate(bits[start : start + window].sum(0))
            if 2 * n > window
        )
        for start in range(len(features) - window + 1)
    ]
    assert SlidingSimHash(features).fingerprints(window).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 14]) for n in range(6000)
    ]
    queries = np.tile(fingerprints, 30) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_bytes", [20_000, 2**20])
def test_flags_copies_and_excerpts_but_not_clean_texts(spark, block_bytes):
    items = [random_words(length, seed=length) for length in [*range(5, 90), 400, 1500]]
    texts, expected = [], {}
    for item_id, words in enumerate(items):
        min_shingles = -(-(len(words) - 4) * 4 // 5)
        for num_shingles in (len(words) - 4, min_shingles, min_shingles - 1):
            prefix = (
                "é😀 "
                + " ".join(random_words(item_id * 131 % 9000, seed=-item_id - 2000))
                + "\n"
            )
            excerpt = ", ".join(words[-num_shingles - 4 :]).upper()
            leak = (
                item_id,
                round(num_shingles / (len(words) - 4), 9),
                len(prefix),
                len(prefix + excerpt),
            )
            expected[len(texts)] = [leak] if num_shingles >= min_shingles else []
            texts.append(prefix + excerpt + "!" + " after" * (item_id % 2))
    benchmark_df = make_benchmark_df(spark, [" ".join(words) for words in items])
    rows = find_contamination(
        make_documents_df(spark, texts), benchmark_df, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in rows} == expected
    assert all(row.contaminated == bool(row.leaks) for row in rows)


def test_detects_lightly_edited_copies(spark):
    items = [random_words(40 + seed, seed) for seed in range(100)]
    texts = [
        random_words(30, 500 + n) + edited(w, len(w) // 40, n)
        for n, w in enumerate(items)
    ]
    benchmark_df = make_benchmark_df(spark, [" ".join(words) for words in items])
    result_df = find_contamination(
        make_documents_df(spark, [" ".join(words) for words in texts]), benchmark_df
    )
    assert result_df.filter("contaminated").count() >= 98


def test_detects_and_drops_copies_with_inserted_words(spark):
    # The benchmark items and the inserted words are synthetic.
    items = [random_words(length, seed=length) for length in range(24, 60)]
    texts = []
    expected = {}
    for item_id, words in enumerate(items):
        for gap in (5, 8, 12, 300):
            middle = len(words) // 2
            num_shingles = len(words) - 4
            text = " ".join(
                words[:middle] + [f"x{n}" for n in range(gap)] + words[middle:]
            )
            expected[len(texts)] = [
                (item_id, round((num_shingles - 4) / num_shingles, 9), 0, len(text))
            ]
            texts.append(text)
    documents_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, list(map(" ".join, items)))
    rows = find_contamination(documents_df, benchmark_df).collect()
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in rows} == expected
    assert drop_contaminated(documents_df, benchmark_df).isEmpty()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_leaks_match_brute_force(spark, threshold):
    def to_shingles(words):
        return set(zip(*(words[n:] for n in range(5))))

    # Synthetic data: edited copies, and copies split into isolated shingles.
    items = [
        random_words(seed % 3 * 8, seed=0) + random_words(5 + seed, seed, 6)
        for seed in range(1, 60)
    ]
    texts = [
        edited(words, n % 5, n) + items[n - 1][:20] for n, words in enumerate(items)
    ]
    texts += [
        [w for shingle in sorted(to_shingles(words)) for w in (*shingle, "x")]
        for words in items
    ]
    doc_freq = Counter(shingle for words in items for shingle in to_shingles(words))
    idf = {
        shingle: math.log1p(len(items) / count) for shingle, count in doc_freq.items()
    }
    expected = {}
    for doc_id, doc_shingles in enumerate(map(to_shingles, texts)):
        for item_id, item_shingles in enumerate(map(to_shingles, items)):
            containment = round(
                sum(map(idf.get, item_shingles & doc_shingles))
                / sum(map(idf.get, item_shingles)),
                9,
            )
            if containment >= threshold:
                expected[doc_id, item_id] = containment
    benchmark_df = make_benchmark_df(spark, list(map(" ".join, items)))
    rows = find_contamination(
        make_documents_df(spark, list(map(" ".join, texts))), benchmark_df, threshold
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }
    assert actual == pytest.approx(expected)


def test_leak_span_is_first_complete_copy(spark):
    words = random_words(30, seed=1)
    prefix = " ".join(words[:8]) + " and "
    item = " ".join(words)
    result_df = find_contamination(
        make_documents_df(spark, [f"{prefix}{item} and {item}"]),
        make_benchmark_df(spark, [item]),
    )
    assert list(map(tuple, result_df.first().leaks)) == [
        (0, 1.0, len(prefix), len(prefix + item))
    ]


def test_ignores_boilerplate_shared_by_all_items(spark):
    instruction = random_words(45, seed=0)
    items = [" ".join(instruction + random_words(6, seed)) for seed in range(1, 60)]
    result_df = find_contamination(
        make_documents_df(spark, [" ".join(instruction), items[7]]),
        make_benchmark_df(spark, items),
    )
    assert {
        row.doc_id: [x.item_id for x in row.leaks] for row in result_df.collect()
    } == {
        0: [],
        1: [7],
    }


def test_handles_edge_case_documents_and_items(spark):
    item = " ".join(random_words(20, seed=1))
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, "too short")]
    )
    clean_rows = [(1, "too short"), (None, "fine"), (2, None), (3, ""), (3, "")]
    contaminated_rows = [(1, item), (None, f"so {item}"), (4, item), (4, item)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert collect_id_text_pairs(clean_df) == sort_rows(clean_rows)
    assert_extra_columns_unchanged(clean_df)
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )

import random
from itertools import combinations

import pytest

from tablevec.llm import jaccard
from tablevec.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    edited,
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    random_words,
    shingle_set,
    with_conflicting_columns,
)


def reference_similar_pairs(texts, percent=80, width=5):
    shingle_sets = [shingle_set(text, width) for text in texts]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    }


def reference_shingle_groups(texts):
    group_ids = list(range(len(texts)))
    edges = reference_similar_pairs(texts)
    while any(group_ids[i] != group_ids[j] for i, j in edges):
        for i, j in edges:
            group_ids[i] = group_ids[j] = min(group_ids[i], group_ids[j])
    return [(i, len(shingle_set(text)), group_ids[i]) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Pairs just above and below the threshold at each size, a transitive chain, boilerplate and edge cases."""
    corpus = []
    for size in range(1, 70):
        words = random_words(size + 4, seed=size)
        min_shingles = -(-size * 4 // 5)
        corpus += [words, words[: min_shingles + 4], words[size - min_shingles + 1 :]]
    for seed in range(60):
        words = random_words(40 + 13 * seed, seed=100 + seed)
        corpus += [words, edited(words, len(words) // 45 + seed % 2, seed)]
    chain = random_words(300, seed=1000)
    corpus += [chain[start : start + 100] for start in range(0, 200, 9)]
    corpus += [
        random_words(100, seed=1001) + random_words(suffix_len, seed=2000 + suffix_len)
        for suffix_len in range(0, 90, 2)
    ]
    corpus += [
        random_words(30_000, seed=1002),
        edited(random_words(30_000, seed=1002), 500, 0),
    ]
    edge_cases = [
        None,
        "",
        " \n\t",
        "One",
        "one\n",
        "ÉTÉ x",
        "Été x",
        "a b",
        "a b",
        "la " * 900,
        "LA " * 7,
    ]
    corpus = [" ".join(words) for words in corpus] + edge_cases
    random.Random(0).shuffle(corpus)
    return corpus


def test_groups_match_brute_force(spark, texts):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(map(tuple, groups_df.collect())) == reference_shingle_groups(texts)
    assert [dtype for _, dtype in groups_df.dtypes] == ["bigint"] * 3


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (55, 2)])
def test_similar_pairs_match_brute_force(spark, texts, percent, width):
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), percent, width
    )
    shingle_sets = [shingle_set(text, width) for text in texts]
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert {row.doc_id: row.set_id for row in members_df.collect()} == dict(
        enumerate(set_ids)
    )
    expected = reference_similar_pairs(texts, percent, width)
    expected = {
        (i, j): value
        for (i, j), value in expected.items()
        if (set_ids[i], set_ids[j]) == (i, j)
    }
    assert {(row[0], row[1]): row.jaccard for row in pairs_df.collect()} == expected


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    base = random_words(150, seed=1)
    texts = [
        " ".join(edited(base, 1 if seed % 100 else 3, seed)) for seed in range(800)
    ]
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    original_verify = jaccard._verified
    tile_counts = []

    def verify_spy(candidates_df, *args, **kwargs):
        tile_counts.append(
            candidates_df.select("block", "other_block").distinct().count()
        )
        return original_verify(candidates_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(map(tuple, groups_df.collect())) == reference_shingle_groups(texts)
    assert len(tile_counts) == 2
    assert sum(tile_counts) < (800 / 8) ** 2 / 4


def test_keeps_one_row_per_group(spark):
    text = " ".join(random_words(60, seed=1))
    other_text = " ".join(random_words(60, seed=2))
    retained_rows = [
        (1, text),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
        (6, other_text),
    ]
    dropped_rows = [(1, text), (2, text + " more"), (6, "a lesser text")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, retained_rows + dropped_rows))
    )
    assert collect_id_text_pairs(deduped_df) == sort_rows(retained_rows)
    assert_extra_columns_unchanged(deduped_df)


def test_rejects_fractional_threshold(spark):
    with pytest.raises(ValueError, match="whole number"):
        find_near_duplicate_groups(make_documents_df(spark, ["a"]), percent=0.8)


def test_large_group_is_compared_with_one_hub_and_no_unrelated_documents(
    spark, monkeypatch
):
    base = random_words(250, seed=1)
    group = [edited(base, 1, seed) for seed in range(300)]
    unrelated = [random_words(250, seed=1000 + seed) for seed in range(60)]
    unrelated += [edited(words, 1, 0) for words in unrelated]
    texts = [" ".join(words) for words in group + unrelated]
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    original_verify = jaccard._verified
    candidates_by_pass = []

    def verify_spy(candidates_df, *args, **kwargs):
        candidates_by_pass.append(
            candidates_df.select("block", "other_block", "sets", "other_sets").collect()
        )
        return original_verify(candidates_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(map(tuple, groups_df.collect())) == reference_shingle_groups(texts)
    hub_candidates, remaining_candidates = candidates_by_pass
    assert len({row[:2] for row in hub_candidates}) == len(
        {row.block for row in hub_candidates}
    )
    for row in hub_candidates + remaining_candidates:
        assert len({set_id < len(group) for set_id in row.sets + row.other_sets}) == 1

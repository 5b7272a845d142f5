import pytest

from tablevec.llm.license_templates import TEMPLATES
from tablevec.llm.licenses import required_band_count, find_licenses
from tests.llm.corpora import (
    make_documents_df,
    get_physical_plan,
    random_words,
    with_conflicting_columns,
)


def test_detects_every_template_at_every_alignment(spark):
    cases = [
        (
            name,
            prefix_len,
            " ".join(
                [
                    *random_words(prefix_len, 1),
                    text.upper(),
                    *random_words(suffix_len, 2),
                ]
            ),
        )
        for name, text in TEMPLATES
        for prefix_len in range(5)
        for suffix_len in (0, 1, 2, 30)
    ]
    result_df = find_licenses(make_documents_df(spark, [text for _, _, text in cases]))
    for row in result_df.collect():
        name, prefix_len, _ = cases[row.doc_id]
        assert [(m.license, m.first_word, m.containment) for m in row.matches] == [
            (name, prefix_len, 1)
        ]
    assert "Python" not in get_physical_plan(result_df)


def test_containment_matches_brute_force(spark):
    template = random_words(40, seed=1)
    template_bigrams = set(zip(template, template[1:]))
    texts = [
        random_words(step, 2)
        + [word if (n + 1) % step else "other" for n, word in enumerate(template)]
        for step in range(2, 30)
    ]
    containments = [
        len(template_bigrams & set(zip(words, words[1:]))) / len(template_bigrams)
        for words in texts
    ]
    documents_df = make_documents_df(spark, [" ".join(words) for words in texts])
    results = find_licenses(documents_df, [("Made-up", " ".join(template))]).collect()
    assert {
        row.doc_id: [match.containment for match in row.matches] for row in results
    } == {
        doc_id: [containment] if containment >= 0.8 else []
        for doc_id, containment in enumerate(containments)
    }


def test_handles_edge_case_rows(spark):
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    gpl_notice = "licensed under the GNU General Public License, version"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights are reserved under the law of the MIT campus"),
        (4, " ".join(random_words(200_000, seed=1)) + "\nAll\nrights reserved"),
        (5, f"Parts are {gpl_notice} 2. The other parts of it are {gpl_notice} 3."),
        (6, "All rights reserved."),
        (6, "All rights reserved."),
        (None, "Released under the MIT License."),
    ]
    results = find_licenses(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert len(results) == 7
    assert {row.doc_id: row.licenses for row in results if row.licenses} == {
        4: [all_rights_reserved],
        5: ["GPL-2.0", "GPL-3.0"],
        6: [all_rights_reserved],
        None: ["MIT"],
    }


def test_band_count_meets_miss_rate_and_short_templates_are_rejected(spark):
    assert (
        0.75 ** required_band_count(1e-4)
        <= 1e-4
        < 0.75 ** (required_band_count(1e-4) - 1)
    )
    with pytest.raises(ValueError, match="three words"):
        find_licenses(make_documents_df(spark, ["a"]), [("Short", "MIT License")])

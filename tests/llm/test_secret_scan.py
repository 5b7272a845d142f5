import hashlib
import random
import re

import pytest

from tablevec.llm.automaton import Automaton, prefix_width
from tablevec.llm.queries import secret_scan
from tablevec.llm.secret_scan import RULES, Rule, find_secrets, mask_secrets
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    collect_id_text_pairs,
    with_conflicting_columns,
)

# All credentials in this file are fake test data.
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "TOKEN",
        "token=",
        "api_key",
        "apikey",
        "api__key",
        "ſecret",
    ),
    *(
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "-",
        "abc",
        "x1y2z3",
        "Bearer ",
        "xoxb-",
    ),
    *(
        "AKIA",
        "AKIA" + "Q7" * 8,
        "Q7" * 4,
        "0a" * 6,
        "0a" * 12,
        "ghp_" + "z" * 35,
        "sk_live_",
    ),
    "BEGIN RSA PRIVATE KEY-----",
]


def find_secrets_with_regex(text, rules=RULES, whole=False):
    spans = sorted(
        (match.start(0 if whole else rule.group), rule_index, match.end(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(rules[rule_index].kind, start, end) for start, rule_index, end in spans]


def assert_matches_regex_reference(spark, texts, rules):
    rows = find_secrets(make_documents_df(spark, texts), rules).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert list(map(tuple, row.secrets)) == find_secrets_with_regex(
            row.text, rules
        ), row.text
        assert list(map(tuple, row.matches)) == find_secrets_with_regex(
            row.text, rules, whole=True
        ), row.text
    assert {secret.kind for row in rows for secret in row.secrets} == {
        rule.kind for rule in rules
    }


def test_automaton_matches_per_rule_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(4000)]
    texts += [
        None,
        "token=token = abcdefgh",
        "token" + " " * 3000 + "=abcdef",
        "é" + "f" * 50_000,
    ]
    assert_matches_regex_reference(
        spark, [*texts, "word " * 600_000 + "AKIA" + "Q7" * 8], RULES
    )


def test_custom_rules_with_nested_quantifiers(spark):
    rules = [
        Rule("nested", r"(?:ab|c)*d{2,3}e?:([xy]+)", 2, 1),
        Rule("fixed", r"a[bc]{2}x+", 1),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdddde::xxy", k=200)) for _ in range(500)]
    assert_matches_regex_reference(spark, texts, rules)


def test_merges_equivalent_states():
    assert len(Automaton.compile(["(?:ab|cb|db)[0-9]+"]).transitions) == 4


@pytest.mark.parametrize(
    "pattern", ["abc", r"a\w+", r"^a+", "é[a-z]+", r"a[^b]+", "(?=a)b+"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_capture_group_requires_fixed_width_prefix():
    assert prefix_width("x*(ab[0-9]+)", 1) == 2
    with pytest.raises(ValueError, match="fixed width"):
        prefix_width("x*(ab[0-9]+)", 0)


def test_masks_secrets(spark):
    text = f'é token = "{"0a" * 20}", then AKIA{"Q7" * 8}!'
    masked = 'é token = "[SECRET]", then [SECRET]!'
    clean_rows = [(2, None), (3, ""), (4, "nothing")]
    result_df = mask_secrets(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text), (None, text), *clean_rows])
        )
    )
    assert collect_id_text_pairs(result_df) == sort_rows(
        [(None, masked), (None, masked), *clean_rows]
    )


def test_masks_long_log_with_many_secrets(spark):
    # The hexadecimal keys are fake test data.
    log = "".join(f"é {i:032x}\n" for i in range(100_000))
    assert (
        mask_secrets(make_documents_df(spark, [log]), mask="*").first().text
        == "é *\n" * 100_000
    )


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    texts = [f'😀 Token = "{"0a" * 12}" AKIA{"Q7" * 8} secret=short', None]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:35,hex:11:35,access:37:57"
    assert sorted(map(tuple, secret_scan(spark, str(tmp_path)).collect())) == [
        (0, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]

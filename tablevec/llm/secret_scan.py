"""Detect and mask credentials, matching all rules in a single automaton pass over the text bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablevec.llm.automaton import RESET, Automaton, prefix_width, make_start_finder
from tablevec.llm.frames import annotate_documents, replace_spans
from tablevec.llm.texts import count_code_points, lists_by_row, records, to_utf8_buffer


@dataclass(frozen=True)
class Rule:
    """A detection rule: the secret is capture `group` of `pattern`, at least `min_length` long.

    The pattern must end in a character class followed by `+`. The group (0 for the full match) must
    extend to the end of the pattern and have a fixed width before that class.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


# Values assigned to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)

# The published formats of widely used tokens and keys.
TOKEN_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 32),
    Rule("bearer", r"Bearer +([A-Za-z0-9+/_.=-]+)", 20, group=1),
    Rule(
        "private_key",
        r"BEGIN (RSA |EC |OPENSSH )?PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+)",
        40,
        2,
    ),
)

RULES = BASE_RULES + TOKEN_RULES

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) sorted by start, then by rule order.

    Also add `matches`, the full matches in the same format, including the key name of an assignment.
    Offsets are in code points and `end` is exclusive. Each rule's matches are leftmost and
    non-overlapping; a match that is too short is dropped but still consumes its input. Rows are
    scanned independently of their IDs, without a shuffle. Null or empty text yields empty arrays.
    """
    automaton = Automaton.compile([rule.pattern for rule in rules])
    prefix_widths = [prefix_width(rule.pattern, rule.group) for rule in rules]
    start_finders = [make_start_finder(rule.pattern) for rule in rules]
    kinds = pa.array([rule.kind for rule in rules])

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        data, byte_offsets = to_utf8_buffer(texts)
        data = np.insert(data, byte_offsets, RESET)
        text_starts = byte_offsets[:-1] + np.arange(1, len(byte_offsets))
        tail_bitmasks = automaton.scan(data)
        transitions = np.flatnonzero(tail_bitmasks[1:] != tail_bitmasks[:-1]) + 1
        changed_bits = tail_bitmasks[transitions] ^ tail_bitmasks[transitions - 1]
        secrets, matches = [], []
        for rule_idx, rule in enumerate(rules):
            tail_start, end = (
                transitions[changed_bits & (1 << rule_idx) > 0].reshape(-1, 2).T
            )
            is_long_enough = (
                end - tail_start >= rule.min_length - prefix_widths[rule_idx]
            )
            previous_end = np.append(0, end)[:-1][is_long_enough]
            tail_start, end = tail_start[is_long_enough], end[is_long_enough]
            start, kind = tail_start - prefix_widths[rule_idx], np.full(
                len(tail_start), rule_idx
            )
            secrets.append([start, end, kind])
            if rule.group:
                search_ranges = zip(previous_end.tolist(), tail_start.tolist())
                start = np.array(
                    [
                        start_finders[rule_idx](data.data, *bounds)
                        for bounds in search_ranges
                    ],
                    np.int64,
                )
            matches.append([start, end, kind])

        def group_spans_by_row(spans_by_rule: list) -> pa.ListArray:
            spans = np.concatenate(spans_by_rule, axis=1)
            spans = spans[:, spans[0].argsort(kind="stable")]
            rows = text_starts.searchsorted(spans[0], "right") - 1
            start, end = count_code_points(data, text_starts[rows], spans[:2])
            span_structs = records(kind=kinds.take(spans[2]), start=start, end=end)
            return lists_by_row(rows, span_structs, len(texts))

        return records(
            secrets=group_spans_by_row(secrets), matches=group_spans_by_row(matches)
        )

    return annotate_documents(
        documents,
        lambda: scan_batch,
        f"secrets {_SPANS_SCHEMA}, matches {_SPANS_SCHEMA}",
    )


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Run `find_secrets` and replace each secret in `text` with `mask`. Null text stays null.

    Overlapping secrets share one mask. The offsets in `secrets` refer to the original text.
    """
    return replace_spans(find_secrets(documents, rules), col("secrets"), mask)

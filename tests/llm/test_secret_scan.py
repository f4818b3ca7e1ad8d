"""Test the DFA and the secret scanner against Python's re module. All credentials are fake."""

import random
import re
import string
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import make_documents_df, with_conflicting_columns
from tests.support import get_query_plan
from wardlens.llm import automaton as compiler
from wardlens.llm.automaton import compile_anchored_dfa, compile_reverse_dfa
from wardlens.llm.secret_scan import DEFAULT_RULES, SecretRule, find_secrets

PATTERNS = [r"a(b|cd)*e?", r"(?i:ab){2,3}", r"[^a\s]c.", r"(a|)+\d", r"e\x20*d"]


def reference_regex_scan(text, rules=DEFAULT_RULES):
    findings = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(
            f"(?:{rule.lead})(?P<value>{rule.value})", text or "", re.ASCII
        ):
            if len(match["value"].encode()) >= rule.min_length:
                findings.append(
                    (
                        match.start(),
                        rule_index,
                        (rule.kind, *match.span(), match.start("value")),
                    )
                )
    return [finding for *_, finding in sorted(findings)]


def run_secret_scan(spark, texts, rules=DEFAULT_RULES):
    result_df = find_secrets(make_documents_df(spark, enumerate(texts)), rules).orderBy(
        "doc_id"
    )
    return [[tuple(finding) for finding in row.secrets] for row in result_df.collect()]


@settings(max_examples=60)
@given(st.lists(st.sampled_from([*"aAbBcde1 \n", " " * 600]), max_size=300))
def test_reverse_dfa_finds_all_match_starts(fragments):
    data = "".join(fragments).encode()
    dfa = compile_reverse_dfa(PATTERNS)
    accept_masks = dfa.accepts[dfa.run(data[::-1])[::-1]]
    for pattern_index, pattern in enumerate(PATTERNS):
        starts = [
            match.start() for match in re.finditer(f"(?={pattern})".encode(), data)
        ]
        assert np.flatnonzero(accept_masks >> pattern_index & 1).tolist() == starts


def test_dfa_matches_re_module_on_random_patterns():
    rng = random.Random(3)
    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product("aB]\n", repeat=size)
    ]

    def generate_pattern(depth):
        atoms = ["a", "b", ".", "[]a]", "[^B]", r"\n", r"\x42", r"\W", r"[\]-a]"]
        if depth:
            atoms += [
                f"({kind}{generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"
                for kind in ("", "?:", "?i:", "?s:")
            ]
        quantifiers = ["", "", "", "*", "+", "?", "{2}", "{,2}", "{2,}", "{1,3}", "{0}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers) for _ in range(rng.randrange(4))
        )

    for pattern in (generate_pattern(2) for _ in range(150)):
        longest_match = compile_anchored_dfa([pattern]).longest_match
        accepted = [
            text
            for text in texts
            if longest_match(text.encode(), 0, len(text), 0) == len(text)
        ]
        assert accepted == [
            text for text in texts if re.fullmatch(pattern, text)
        ], pattern


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    assert (
        len(compile_anchored_dfa(["(a|b)*abb"]).moves)
        == len(compile_anchored_dfa(["(a*b*)*(abb|aabb)"]).moves)
        == 5
    )


@pytest.mark.parametrize(
    "value", [r"^a", r"(a)\1", r"a+?", r"a{2}?", r"\ba", r"(?=a)b", r"(a", r"[a", r"a*"]
)
def test_rejects_unsupported_patterns(spark, value):
    with pytest.raises(ValueError):
        find_secrets(make_documents_df(spark, []), [SecretRule("odd", value)])


def test_findings_for_known_examples(spark):
    texts = [
        "é😀 Api_Key\": 'abcdefgh'",
        "token=secret: abcdefghij",
        "AKIA" + "7" * 11,
        "AKIA" + "7" * 32,
        None,
        "",
    ]
    expected = [
        [("assign", 3, 22, 14)],
        [],
        [],
        [("access", 0, 36, 0), ("hex", 4, 36, 4)],
        [],
        [],
    ]
    assert run_secret_scan(spark, texts) == expected


def test_scan_matches_reference_on_random_and_very_long_texts(spark):
    fragments = [
        *"token PASSWD secret apikey api_key toKen = = : \" ' AKIA ABCDEF12 deadbeef00c0ffee é 😀 / @ . :// _".split(),
        *(
            "ghp_",
            "xoxb-",
            "sk_live_",
            "AIza",
            "eyJa.eyJb.",
            "Bearer ",
            " ",
            " ",
            "\n",
            "0123456789abcdef",
        ),
        *("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"),
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)]
    texts += [
        "f" * 1_200_000,
        "token" + " " * 300_000 + "=abcdefgh",
        "".join(texts),
        "token=",
        "abcdefgh",
    ]
    expected = [reference_regex_scan(text) for text in texts]
    assert {finding[0] for findings in expected for finding in findings} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert run_secret_scan(spark, texts) == expected


@pytest.mark.parametrize("most_states", [compiler.MOST_STATES, 1500])
def test_many_rules_with_counted_repetition_in_single_or_multiple_dfas(
    spark, monkeypatch, most_states
):
    rng = random.Random(4)
    quantifiers = ["{48}", "{20,40}", "{16,}", "+", "{8}-[0-9]{4}"]
    prefixes = [
        "".join(rng.choices(string.ascii_lowercase, k=3)) + rng.choice("-_")
        for _ in range(100)
    ]
    rules = [
        *DEFAULT_RULES,
        *(
            SecretRule(prefix, f"{prefix}[A-Za-z0-9]{rng.choice(quantifiers)}")
            for prefix in prefixes
        ),
    ]
    compile_reverse_dfa([rule.lead + rule.value for rule in rules])
    monkeypatch.setattr(compiler, "MOST_STATES", most_states)
    keys = [
        prefix + "X7" * repeats + suffix
        for prefix in prefixes
        for repeats in (2, 4, 9, 24, 30)
        for suffix in (" ", "-1234")
    ]
    texts = ["".join(rng.choices(keys, k=20)) for _ in range(200)]
    expected = [reference_regex_scan(text, rules) for text in texts]
    assert {finding[0] for findings in expected for finding in findings} >= set(
        prefixes
    )
    assert run_secret_scan(spark, texts, rules) == expected


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "secret=12345678")] * 2), "secrets"
    )
    result_df = find_secrets(documents_df)
    assert (
        result_df.columns == documents_df.columns
        and "Exchange" not in get_query_plan(result_df)
    )
    assert [len(row.secrets) for row in result_df.collect()] == [1, 1]
    assert find_secrets(make_documents_df(spark, [])).collect() == []

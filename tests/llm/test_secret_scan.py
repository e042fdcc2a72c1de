import hashlib
import random
import re

import pytest

from shortfall.llm.automaton import Automaton
from shortfall.llm.queries import secret_findings
from shortfall.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

# All credentials in this file are fake test data.
FAKE_SECRETS = {
    "access": "AKIA" + "X" * 16,
    "hex": "0a" * 12,
    "github": "ghp_" + "X" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "npm": "npm_" + "X" * 36,
    "google": "AIza" + "x" * 35,
    "slack": "xoxb-" + "x" * 24,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxxxxxxx",
    "private_key": "-----BEGIN FAKE PRIVATE KEY-----\n"
    + "XXXX\n" * 900
    + "-----END FAKE PRIVATE KEY-----",
}
FRAGMENTS = [
    *(
        "token",
        "ToKeN",
        "password",
        "passwd",
        "secret",
        "api_key",
        "APIKEY",
        "Key",
        "=",
        "=",
        ":",
        " ",
        "'",
        '"',
    ),
    *(
        "AKIA",
        "ABCDEFGH12",
        "0123456789ab",
        "abc",
        "x",
        "-",
        "é",
        "😀",
        "\n",
        " " * 1100,
    ),
]
REFERENCE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def base_spans(text, group=1):
    """Return (kind, start, end) for each secret the reference rules find, or for each full match if ``group`` is 0."""
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span(group))
        for kind, match in matches
        if len(match[1]) >= REFERENCE_RULES[kind][1]
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(findings_df):
    return {
        row["doc_id"]: [tuple(span.values()) for span in row["secrets"]]
        for row in collect_rows(findings_df)
    }


def random_pattern(rng, depth=3):
    if not depth:
        return rng.choice(["a", "b", "[ab]", "[^a]", ".", "(?i:C)", ""])
    left = random_pattern(rng, depth - 1)
    right = random_pattern(rng, depth - 1)
    quantifier = rng.choice(["*", "+", "?", "{2}", "{1,3}", "{2,}"])
    return rng.choice(
        [left + right, left + right, f"(?:{left}|{right})", f"(?:{left}){quantifier}"]
    )


def test_automaton_matches_python_regex():
    rng = random.Random(1)
    for _ in range(200):
        pattern, data = random_pattern(rng), bytes(rng.choices(b"aabbc\n", k=9))
        spans = {
            (i, j)
            for j in range(10)
            for i in range(j + 1)
            if re.fullmatch(pattern.encode(), data[i:j])
        }
        assert Automaton.compile([pattern]).match_ends(data, 2) == sorted(
            j for i, j in spans if i == 2
        ), pattern
        match_offsets, _ = Automaton.compile(
            [pattern], backwards=True, anywhere=True
        ).scan(data[::-1])
        assert {8 - offset for offset in match_offsets} == {i for i, _ in spans} - {
            9
        }, pattern


def test_automata_are_minimal():
    assert len(Automaton.compile(["(a|b)*abb"]).transitions) == 5
    assert len(Automaton.compile(["a*a*|(aa)*"]).transitions) == 2


@pytest.mark.parametrize("secret", [r"(a)\1", r"a(?=b)", r"\bkey", "a+?", "a*"])
def test_rejects_unsupported_rule_patterns(spark, secret):
    with pytest.raises(ValueError):
        find_secrets(make_documents(spark, []), [Rule("own", secret)])


def test_sample_findings_match_reference(spark, medium_dir):
    expected = []
    for doc_id, text in load_sample_texts(medium_dir).items():
        findings = ",".join(
            ":".join(map(str, span)) for span in base_spans(text, group=0)
        )
        expected.append(
            (
                doc_id,
                *map(findings.count, REFERENCE_RULES),
                hashlib.sha256(findings.encode()).hexdigest(),
                findings,
            )
        )
    assert collect_sorted_tuples(secret_findings(spark, medium_dir)) == sorted(expected)


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    cases = {
        "token=xxxxxx": "assign:0:12",
        "password = 'xxxxx'": "",
        "é😀 \"API_Key\" : 'xxxxxx' passwd:xxxxxx": "assign:4:22,assign:24:37",
        f'token = "{FAKE_SECRETS["hex"]}"': "assign:0:33,hex:9:33",
        f"secret={FAKE_SECRETS['access']}": "assign:0:27,access:7:27",
        f"{'0' * 23}apikey=xxxxxx": "hex:0:24,assign:23:36",
        "token=token =xxxxxx": "",
        None: "",
    }
    make_documents(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            doc_id,
            *map(findings.count, REFERENCE_RULES),
            hashlib.sha256(findings.encode()).hexdigest(),
            findings,
        )
        for doc_id, findings in enumerate(cases.values())
    ]
    assert collect_sorted_tuples(secret_findings(spark, str(tmp_path))) == expected


def test_spans_include_context_only_for_selected_kinds(spark):
    docs_df = make_documents(spark, [f"token=xxxxxx Bearer {'x' * 24}"])
    assert spans_by_id(find_secrets(docs_df, with_context=["assign"])) == {
        0: [("assign", 0, 12), ("bearer", 20, 44)]
    }
    assert spans_by_id(find_secrets(docs_df, with_context=["bearer"])) == {
        0: [("assign", 6, 12), ("bearer", 13, 44)]
    }


def test_overlapping_and_partial_matches_agree_with_reference_regexes(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(4000)]
    texts += [
        "token=token =abcdefg",
        "token=" + FAKE_SECRETS["access"],
        "a" * 23,
        "a",
        "token=",
        "abcdefg",
        "f" * 5000,
    ]
    assert spans_by_id(find_secrets(make_documents(spark, texts))) == dict(
        enumerate(map(base_spans, texts))
    )


def test_each_rule_detects_its_secret_kind(spark):
    cases = {kind: ("", secret) for kind, secret in FAKE_SECRETS.items()}
    cases |= {
        "assign": ("Passwd: '", "xxxxxx"),
        "bearer": ("Bearer ", "x" * 24),
        "url_login": ("db://", "user:xx@"),
    }
    assert cases.keys() == {rule.kind for rule in RULES}
    texts = [f"é😀 {prefix}{secret} end" for prefix, secret in cases.values()]
    actual = spans_by_id(find_secrets(make_documents(spark, texts)))
    expected = [
        [(kind, 3 + len(prefix), 3 + len(prefix + secret))]
        for kind, (prefix, secret) in cases.items()
    ]
    assert actual == dict(enumerate(expected))


def test_redacts_each_key_format_and_preserves_non_secrets(spark):
    def make_pem_block(label, body):
        return f"-----BEGIN {label}-----{body}-----END {label}-----"

    keys = [
        make_pem_block("PRIVATE KEY", r"\nXXXX\nXX==\n"),
        make_pem_block(
            "RSA PRIVATE KEY",
            "\r\nProc-Type: 4,ENCRYPTED\r\nDEK-Info: AES-128-CBC,XX\r\n\r\nXXXX\r\n",
        ),
        make_pem_block(
            "PGP PRIVATE KEY BLOCK", "\nVersion: Fake v1.0 (any)\n\nXXXX\n=XXXX\n"
        ),
        f"github_pat_{'X' * 22}_{'x' * 59}",
    ]
    non_secrets = [
        make_pem_block("PUBLIC KEY", "\nXXXX\n"),
        "-----BEGIN PRIVATE KEY----- opens one.",
        "npm_config_cache" * 3,
    ]
    docs_df = make_documents(spark, [f"{key} and {key}" for key in keys] + non_secrets)
    expected = ["[REDACTED] and [REDACTED]"] * len(keys) + non_secrets
    assert collect_sorted_tuples(redact_secrets(docs_df), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_redaction_changes_only_secrets(spark):
    long_text = generate_text("before a secret", 60_000)
    overlapping_secrets = f'é token = "{"0a" * 20}.x" and {FAKE_SECRETS["access"]}'
    rows_with_secrets = [
        (None, overlapping_secrets, None),
        (8, f"{long_text} secret=xxxxxx", "web"),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, make_edge_case_rows() + rows_with_secrets).selectExpr(
            "*", "0L AS n_chars"
        )
    )
    expected_docs = [
        *make_edge_case_rows(),
        (None, 'é token = "[REDACTED]" and [REDACTED]'),
        (8, f"{long_text} secret=[REDACTED]"),
    ]
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = (
        (doc_id, text, None if text is None else len(text))
        for doc_id, text, *_ in expected_docs
    )
    assert collect_sorted_tuples(
        redacted_df, "doc_id", "text", "n_chars"
    ) == sort_nulls_first(expected)
    assert [row["secrets"] for row in collect_rows(find_secrets(redacted_df))] == [
        []
    ] * len(expected_docs)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_secrets(make_documents(spark, []))) == []

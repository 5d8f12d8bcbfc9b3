"""Test secret scanning. All keys, passwords and hosts in this file are fake."""

import re
from hashlib import sha256
from random import Random

from tallylake.llm.credentials import SecretScanner
from tallylake.llm.queries import linked_secrets
from tests.llm.corpus import collect_by_id, documents, collect_ordered_values

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
BARE_KEY = "madeUp0Key" * 4
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]

# Pairs of (text, expected secret kinds).
LINKED_CREDENTIAL_CASES = [
    (f"é {ACCESS_KEY_ID} then {BARE_KEY}", ["access", "bare_key"]),
    (f"a checksum {BARE_KEY}", []),
    (f"{ACCESS_KEY_ID}{' ' * 200}{BARE_KEY}", ["access", "bare_key"]),
    (f"{ACCESS_KEY_ID}{' ' * 201}{BARE_KEY}", ["access"]),
    (f"{ACCESS_KEY_ID}\n \n{BARE_KEY}", ["access"]),
    ("[a]\nuser = ann\n[b]\npwd = hunter2", []),
    (
        "[a]\nuser = ann\npwd = hunter2\nhost = db.example",
        ["account", "passphrase", "host"],
    ),
    ("user: ann, see https://docs.example/start or 192.0.2.1", []),
    ("postgres://ann:hunter2@db.example/app", ["url", "url_password"]),
    ("192.0.2.1 token=made-up-long-value", ["address", "assign"]),
    ("192.0.2.1 at commit 0123456789abcdef", ["hex"]),
    (None, []),
    ("", []),
]


def reference_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_weak_candidates_require_nearby_related_match_in_same_scope(spark):
    texts, expected = zip(*LINKED_CREDENTIAL_CASES)
    actual = collect_ordered_values(
        SecretScanner().scan(documents(spark, texts)), "secrets"
    )
    assert [[secret["kind"] for secret in secrets] for secrets in actual] == list(
        expected
    )
    assert [tuple(secret.values())[1:] for secret in actual[0]] == [
        (2, 22, 2),
        (28, 68, 2),
    ]


def test_credentials_link_throughout_a_section_but_not_across_sections(spark):
    filler = "# a comment\nretries = 3\n" * 50
    templates = [
        f"[a]\nuser = <ann>\n{filler}pwd = <hunter2>",
        f"intro\r\n[a]\r\npwd = <hunter2>\r\n\r\n{filler}\nhost = <db.example>",
        f"[a]\n<{ACCESS_KEY_ID}>\n{filler}<{BARE_KEY}>\n[b]\n{BARE_KEY}",
        f"user = ann\n[a]\npwd = hunter2\n{filler}[b]\nhost = db.example",
        f"user = ann\n{filler}pwd = hunter2\n[a]",
        "[a]\n" + "user=<ann> pwd=<hunter2>\n" * 20_000,
    ]
    texts = [re.sub("[<>]", "", template) for template in templates]
    redacted = collect_ordered_values(
        SecretScanner().redact(documents(spark, texts), "*"), "text"
    )
    assert [text.count("*") for text in redacted] == [2, 2, 2, 0, 0, 40_000]
    assert redacted == [re.sub("<.*?>", "*", template) for template in templates]


def test_standalone_secrets_match_reference_regexes_on_random_text(spark):
    rng = Random(5)
    fragments = [
        "TOKEN",
        "apiKey",
        "=",
        " : ",
        "'",
        " ",
        "é",
        "AKIA",
        "ABCDEFG",
        "01234567",
        "toKen=",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    scan_results = collect_ordered_values(
        SecretScanner().scan(documents(spark, texts)), "secrets"
    )
    for text, secrets in zip(texts, scan_results):
        spans = ["{kind}:{start}:{end}".format(**secret) for secret in secrets]
        assert [
            s for s in spans if s.startswith(("assign", "access", "hex"))
        ] == reference_spans(text)


def test_query_span_hashes_and_counts_match_reference(spark, corpus, corpus_texts):
    rows_by_id = collect_by_id(linked_secrets(spark, corpus))
    for doc_id, text in corpus_texts.items():
        spans = reference_spans(text)
        row = rows_by_id[doc_id]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    cases = {
        "😀 Token = '0123456789abcdef'": "assign:2:27,hex:11:27",
        f"{'é ' * 50_000}apikey:{ACCESS_KEY_ID}": "assign:100000:100027,access:100007:100027",
        "password = too-short": "",
        None: "",
    }
    docs_df = documents(spark, list(cases) * 10)
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = (
        linked_secrets(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
    )
    expected = [(spans, sha256(spans.encode()).hexdigest()) for spans in cases.values()]
    assert result_df.collect() == expected * 10
    assert (
        collect_ordered_values(SecretScanner().redact(docs_df, "*"), "text")[0]
        == "😀 Token = '*'"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = ["é token=0123456789abcdef0 x", None, None, "user=ann pwd=hunter2 " * 5000]
    redacted_df = SecretScanner().redact(documents(spark, texts, [None, 1, 1, 2]), "*")
    assert collect_ordered_values(redacted_df, "text") == [
        "é token=* x",
        None,
        None,
        "user=* pwd=* " * 5000,
    ]
    assert SecretScanner().scan(documents(spark, [])).collect() == []

import random

from gaugehouse.llm.secret_scan import OwnershipConfig, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_exported_rows,
    table,
    sort_rows,
)
from tests.llm.definitions import find_spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, lambda match: len(match[2]) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
]


def test_spans_marked_certain_match_reference_rules(spark):
    # Build fake credentials by concatenating fragments, so matches can be adjacent or overlap.
    fragments = [
        "token",
        "API_KEY",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7Q7Q7Q7",
        "09af" * 3,
        "é\U0001f600",
        " ",
    ]
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    edge_cases = [
        "token=token: abcdefgh",
        "ſecret=abcdef",
        "f" * 300_000,
        "é passwd=a1b2c3 " * 5000,
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(random_texts + edge_cases),
        (0, random_texts[0]),
        (None, random_texts[1]),
    ]
    rows += read_exported_rows("documents", "doc_id", "text", size="sf0.001")
    actual = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.certain],
        )
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_spans(text, SECRET_RULES)) for doc_id, text in rows
    )


def test_ownership_distinguishes_example_keys_from_live_keys(spark):
    # These keys are fake.
    example_key = "ghp_" + "M4nU8aL2k" * 4
    single_owner_key = "ghp_" + "O7wN3kE9y" * 4
    rows = [
        *[
            (n, f"r{n}", f"o{n % 3}", f"{example_key} or secret=Hq83kd71")
            for n in range(5)
        ],
        *[(n, f"r{n // 2}", "solo", f"use {single_owner_key}") for n in range(10, 22)],
        (30, "r30", "solo", "api_key: YOUR_KEY_HERE"),
        (31, "r31", "solo", "db://admin:Zk39xP0q@host"),
        (32, None, None, "db://admin:Zk39xP0q@host"),
        (33, "r33", "solo", f"token={single_owner_key}X"),
    ]
    docs_df = table(spark, rows, "doc_id long, repo string, org string, text string")
    findings = {
        row.doc_id: [
            (s.kind, s.verdict, s.n_repositories, s.n_owners) for s in row.spans
        ]
        for row in scan_secrets(docs_df, OwnershipConfig("repo", "org")).collect()
    }
    assert findings[0] == [("assign", "example", 5, 3)]
    assert findings[10] == [("opaque", "live", 6, 1)]
    assert findings[30] == [("assign", "placeholder", 1, 1)]
    assert findings[31] == findings[32] == [("url", "shared", 2, 2)]
    assert findings[33] == [("assign", "live", 1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []

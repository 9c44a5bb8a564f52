"""Test PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import re
from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_rows
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.mentions import KNOWN_KINDS, find_mentions
from tillhouse.llm.pii import BootstrapConfig, detect_pii, redact

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "é",
    "_",
    "@",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "255",
    "256",
    "007",
    "b.c",
    "x@y.z",
]
FRAGMENTS += ["1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999"]


def find_expected_spans(text):
    spans = []
    for priority, (kind, pattern) in enumerate(PII_PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((match.start(), priority, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_known_pii_types_match_reference_regexes(text):
    mentions = find_mentions(text.encode())
    actual_spans = [(m.kind, m.start, m.end) for m in mentions if m.kind in KNOWN_KINDS]
    assert sorted(actual_spans) == sorted(find_expected_spans(text))


def test_long_character_runs_are_not_rescanned():
    text = " x ".join(
        ["a" * 500_000 + "@", "1" * 500_000, "a." * 250_000, "0" * 9000 + "1.2.3.4"]
    )
    assert [m.kind for m in find_mentions(text.encode()) if m.kind in KNOWN_KINDS] == [
        "ip"
    ]


def test_spans_match_brute_force_on_sample_data(spark, sample):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.personal_data(spark, sample))
    }
    for doc in read_rows(sample, "documents"):
        row, spans = results_by_id.pop(doc["doc_id"]), find_expected_spans(doc["text"])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["base_sha256"] == sha256(serialised_spans.encode()).hexdigest()
        excluded_prefixes = ("identifier:", "credential:")
        assert (
            ",".join(
                s
                for s in row["spans"].split(",")
                if not s.startswith(excluded_prefixes)
            )
            == serialised_spans
        )
        assert Counter({k: row[f"n_{k}"] for k in KNOWN_KINDS}) == Counter(
            s[0] for s in spans
        )
    assert not results_by_id


def test_bootstrapping_learns_patterns_from_seeds_and_finds_new_identifiers(spark):
    texts = [f"Please reach user{n}@example.com today" for n in range(40)]
    texts += [f"Please reach handle_{n}x today" for n in range(6)]
    texts += [f"Account: handle_{n}x was closed" for n in range(6)]
    texts += [
        "Account: ZK-90417 was closed",
        "Please reach 2024-01-15 today",
        "Form AB-12345 too",
    ]
    docs = documents(spark, list(enumerate(texts)))

    def get_last_redacted_texts(findings):
        return [
            text
            for _, text in collect_sorted_tuples(
                redact(docs, findings), "doc_id", "text"
            )[-4:]
        ]

    first_iteration_findings = detect_pii(docs, BootstrapConfig(iterations=1))
    assert get_last_redacted_texts(first_iteration_findings) == [
        "Account: <identifier> was closed",
        *texts[-3:],
    ]
    findings = detect_pii(docs)
    assert (
        get_last_redacted_texts(findings)
        == ["Account: <identifier> was closed"] * 2 + texts[-2:]
    )
    assert {"reach _", "account: _"} <= {
        pattern for pattern, _ in collect_sorted_tuples(findings.patterns)
    }


def redact_texts(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        text
        for _, text in collect_sorted_tuples(
            redact(docs, detect_pii(docs)), "doc_id", "text"
        )
    ]


def test_detects_learned_identifier_format_without_context_cues(spark):
    texts = [f"write to user{n}@example.com soon" for n in range(60)]
    texts += [f"write to QX{n:06d} soon" for n in range(12)]
    texts += ["(QX770011)", "(qx-77)", "[QX7700112233]"]
    assert redact_texts(spark, texts)[-3:] == ["(<identifier>)", *texts[-2:]]


def test_word_shape_patterns_apply_only_when_matches_are_mostly_pii(spark):
    seed_texts = [
        f"{generate_text(3, n)[:-1]} user{n}@example.com {generate_text(3, -n).lower()}"
        for n in range(30)
    ]
    non_pii_texts = [f"spare part-{n:04d} available" for n in range(300)]
    text = "unseen K7Q2M9Z4 words"
    assert redact_texts(spark, [*seed_texts, text])[-1] == "unseen <identifier> words"
    assert redact_texts(spark, [*seed_texts, *non_pii_texts, text])[
        len(seed_texts) :
    ] == [*non_pii_texts, text]


def test_credential_assignments_are_used_as_seeds(spark):
    texts = [f'Token = "ab{n:010x}"' for n in range(10)]
    texts += ["password=hunter_22;", "secret: 2024-01-15", "<ab00000000ff>"]
    redacted_texts = redact_texts(spark, texts)
    assert redacted_texts[0] == 'Token = "<credential>"'
    assert redacted_texts[-3:] == [
        "password=<credential>;",
        texts[-2],
        "<<identifier>>",
    ]


def test_redaction_preserves_edge_case_rows_without_pii(spark, like_a_cluster):
    docs = documents(
        spark, EDGE_CASE_ROWS + [(None, "é 1.2.3.4@example.com, +1 555 010 9999.")] * 2
    )
    expected_df = documents(spark, EDGE_CASE_ROWS + [(None, "é <email>, <phone>.")] * 2)
    assert collect_sorted_tuples(
        redact(docs, detect_pii(docs))
    ) == collect_sorted_tuples(expected_df)


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).documents.count() == 0

"""Tests for PII detection against reference regexes, and for the model on held-out texts.

All addresses and numbers in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lapledger.llm import pii
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

# Unoptimised regexes for the standard formats.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(pii.synthetic_annotations(spark))


def redact_texts(spark, model, texts):
    result = pii.redact(documents(spark, list(enumerate(texts))), model)
    return [text for _, text in collect_sorted_rows(result, "doc_id", "text")]


def test_job_base_spans_match_reference_patterns(spark, model, tmp_path, monkeypatch):
    monkeypatch.setattr(pii, "fit_pii_model", lambda _: model)
    rng = random.Random(2)
    fragments = "a@b.c|_x|@|.|.|-| | |+1|(2)|0|00255|256|7.8|4111|1111|4242 4242 4242 4242|🏁|İ|٣"
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments.split("|"), k=25)) for _ in range(400)),
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    report = collect_sorted_rows(pii.personal_data(spark, str(tmp_path)))

    assert len(report) == len(texts)
    for (_, *counts, digest, spans), text in zip(report, texts):
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in pii.KINDS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
    assert all(sum(row[n] for row in report) for n in range(1, 5))


def test_job_reports_rows_with_null_or_duplicate_ids_separately(
    spark, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(pii, "fit_pii_model", lambda _: model)
    rows = [(5, "a@b.org"), (5, "a@b.org"), (5, "nothing"), (None, "x 10.0.0.1")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    report = collect_sorted_rows(
        pii.personal_data(spark, str(tmp_path)), "doc_id", "spans"
    )

    assert report == [(5, ""), (5, "email:0:7"), (5, "email:0:7"), (None, "ip:2:10")]


def test_precision_and_recall_on_held_out_annotations(spark, model):
    rows = pii.synthetic_annotations(spark, rows=1_000, seed=99).collect()
    expected = {
        (n, s.kind, s.start, s.end) for n, row in enumerate(rows) for s in row.spans
    }
    docs = documents(spark, [(n, row.text) for n, row in enumerate(rows)])

    spans = collect_sorted_rows(
        pii.find_personal_data(docs, model), "doc_id", "kind", "start", "end", "base"
    )

    # Base spans are kept regardless of the model, so measure precision only on the spans it adds.
    detected = {span[:4] for span in spans}
    model_spans = {span[:4] for span in spans if not span[4]}
    assert len(detected & expected) / len(expected) >= 0.93
    assert len(model_spans & expected) / len(model_spans) >= 0.95


def test_model_redacts_nonstandard_formats_without_false_positives(spark, model):
    cases = {
        "write to ana [at] orl [dot] org today": "write to [EMAIL] today",
        "from host 2001:db8::7a3f only": "from host [IP] only",
        "card 3782 822463 10005 expired": "card [CARD] expired",
        "please call 5550123987 now": "please call [PHONE] now",
        "see order 5550123987 now": "see order 5550123987 now",
        "on 2024-03-15 at 10:25:31": "on 2024-03-15 at 10:25:31",
        "🏁 a@b.org and +1 (555) 010-2030.": "🏁 [EMAIL] and [PHONE].",
        "mail 10.0.0.1@b.org": "mail [IP]",
    }

    assert redact_texts(spark, model, cases) == list(cases.values())


def test_long_texts_are_fully_scanned_in_linear_time(spark, model):
    prefixes = [LONG_TEXT, "a" * 300_000, "7" * 300_000]

    assert redact_texts(spark, model, [f"{prefix} a@b.org" for prefix in prefixes]) == [
        f"{prefix} [EMAIL]" for prefix in prefixes
    ]


def test_redaction_handles_edge_case_rows_and_empty_input(spark, model, no_docs):
    pii_rows = [(5, "a@b.org"), (5, "a@b.org"), (None, "x 10.0.0.1")]
    redacted_rows = [(5, "[EMAIL]"), (5, "[EMAIL]"), (None, "x [IP]")]

    result = pii.redact(documents(spark, EDGE_CASE_ROWS + pii_rows), model)

    assert collect_sorted_rows(result) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS + redacted_rows)
    )
    assert collect_sorted_rows(pii.redact(no_docs, model)) == []


def test_model_detects_no_pii_in_clean_documents(spark, model, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    # The remaining documents still contain version numbers, and digit runs in keys and hashes.
    clean_docs = docs.filter(~F.col("text").rlike(r"[@+]|([0-9]+\.){3}|\b[0-9]{16}\b"))

    assert collect_sorted_rows(pii.find_personal_data(clean_docs, model)) == []
    assert not clean_docs.filter(F.col("text").rlike("[0-9]{7}")).isEmpty()


def test_fit_rejects_annotations_without_candidates(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"

    with pytest.raises(ValueError, match="too few"):
        pii.fit_pii_model(
            create_df(spark, schema, [("nothing here", None), (None, [])])
        )

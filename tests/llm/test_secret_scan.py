"""Test secret scanning against reference regular expressions. All credentials in this file are fake."""

from __future__ import annotations

import base64
import json
import random
import re
import time
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartverse.llm.queries import secret_scan
from chartverse.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretLedger
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    index_by_id,
    make_docs_df,
    prose,
    sha256,
    stored,
    with_colliding_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'é😀 TOKEN = "{HEX}" and ApiKey:abcdef, api_key=short',
    "token=token = swallowed",
    "toKen=kelvinsign ſecret=longletter",
    f"AKIA{'X' * 15} AKIA{'X' * 16} xAKIA{'1' * 30}",
    f"{HEX[:23]} {HEX[:24]} {HEX.upper()}",
    prose(0, 900_000) + " passwd: at-the-end",
]

BEGIN = "-----BEGIN RSA PRIVATE KEY-----"
END = "-----END RSA PRIVATE KEY-----"
BODY = base64.encodebytes(random.Random(0).randbytes(290)).decode().strip()
KEY = f"{BEGIN}\n{BODY}\n{END}"
FIELDS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF00FF\n"
FRAGMENTS = st.sampled_from(
    [
        "token",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        "'",
        "é😀",
        " ",
        "AKIA",
        "X" * 8,
        HEX[:12],
    ]
)


def reference_spans(text):
    matches = [
        *(
            (match, "assign")
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 6
        ),
        *(
            (match, "access")
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            (match, "hex")
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(
        ((kind, *match.span()) for match, kind in matches), key=lambda span: span[1]
    )


def get_secret_spans(row):
    return [tuple(secret.values()) for secret in row.secrets]


def count_scanned_pairs(ledger):
    return ledger.table.read().selectExpr("blob", "explode(rules)").count()


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_edge_case_rows_match_reference(spark, tmp_path, configure, settings):
    configure(settings)
    docs_df = with_colliding_columns(
        make_docs_df(spark, [*enumerate(TEXTS), (8, TEXTS[8]), (None, TEXTS[8])])
    )
    scanned_df = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(docs_df)
    rows = collect_records(scanned_df)
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert get_secret_spans(row) == reference_spans(
            TEXTS[8 if row.doc_id is None else row.doc_id] or ""
        )
    assert_colliding_columns_preserved(scanned_df, "blob", "secrets")


@given(st.lists(st.lists(FRAGMENTS, max_size=60).map("".join)))
def test_batch_spans_match_backtracking_regex(texts):
    spans = [
        (kind, row_index, *span)
        for row_index, text in enumerate(texts)
        for kind, *span in reference_spans(text)
    ]
    for rule in BASE_RULES:
        expected = [span for kind, *span in spans if kind == rule.kind]
        assert rule.spans(pa.array(texts, pa.string())).tolist() == expected


@pytest.mark.parametrize(
    "unit",
    [
        "eyJ-",
        "eyJXXXXXXXX.",
        "://a:",
        "token ",
        "token=",
        " ",
        "AKIA",
        "xoxb-",
        "ghp_",
        "-",
        "+",
        "\\",
        "é",
        BEGIN,
    ]
    + [f"{BEGIN} prose ", "-----BEGIN ", "A" * 50 + "\n", "Comment: \n", END],
)
def test_rules_scan_adversarial_input_within_time_limit(unit):
    text = pa.array(
        [f"eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX {BEGIN}\n" + unit * (2**20 // len(unit))]
    )
    for rule in DEFAULT_RULES:
        start_time = time.process_time()
        rule.spans(text)
        assert time.process_time() - start_time < 3, rule.kind


def test_private_keys_are_fully_redacted_across_formats(spark, tmp_path):
    cases = {
        json.dumps({"key": f"{KEY}\n"}): '{"key": "#\\n"}',
        json.dumps(json.dumps(KEY).replace("/", "\\/")): '"\\"#\\""',
        f"{BEGIN}\n{FIELDS}\n{BODY}\n{END}\nprose": "#\nprose",
        f"{BEGIN}\n{BODY}\nThe rest was cut off.": "#\nThe rest was cut off.",
        f"{BEGIN}\n{FIELDS}\n{BODY[:160]}": "#",
        f"{BEGIN}\n{BODY[:160]}\nand then\n{KEY}".replace(
            "\n", "\r\n"
        ): "#\nand then\r\n#",
        json.dumps(f"{BEGIN}\n{BODY[:200]}").replace("/", "\\/"): '"#"',
        " +\n".join(f'"{line}\\n"' for line in KEY.splitlines()): '"#\\n"',
        "\n".join(f"// {line}" for line in KEY.splitlines()[:-1]): "// #",
        f"The start was cut off.\n{BODY}\n{END}": "The start was cut off.\n#",
        KEY.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK").replace("\n", " "): "#",
        f"A key opens with {BEGIN} and goes on in base64.": "A key opens with # and goes on in base64.",
        KEY.replace("PRIVATE", "PUBLIC"): KEY.replace("PRIVATE", "PUBLIC"),
    }
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(
        make_docs_df(spark, enumerate(cases)), "#"
    )
    assert collect_tuples(redacted_df) == list(enumerate(cases.values()))


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    leaked_secret = "password=made-up"
    history = [
        ("a.cfg", 1, leaked_secret),
        ("copy.cfg", 1, leaked_secret),
        ("a.cfg", 2, "clean"),
        ("a.cfg", 3, leaked_secret),
        ("b", 3, HEX),
    ]
    versions_df = spark.createDataFrame(history, "path string, commit int, text string")

    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    ledger.scan(versions_df.filter("commit <= 2"))
    assert count_scanned_pairs(ledger) == 2 * 3
    for _ in range(2):
        flagged_df = ledger.scan(versions_df).filter("size(secrets) > 0")
        assert collect_tuples(flagged_df, "path", "commit") == [
            ("a.cfg", 1),
            ("a.cfg", 3),
            ("b", 3),
            ("copy.cfg", 1),
        ]
        assert count_scanned_pairs(ledger) == 3 * 3

    stricter_ledger = SecretLedger(
        spark, str(tmp_path), [replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:]]
    )
    assert collect_tuples(
        stricter_ledger.scan(versions_df).filter("size(secrets) > 0"), "path"
    ) == [("b",)]
    assert count_scanned_pairs(stricter_ledger) == 3 * 3 + 3


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_scans_each_pair_once_regardless_of_new_blob_ratio(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr("chartverse.operators.keyed._FILTER_WORDS", filter_words)
    # Most blobs are new in run 1, already scanned in run 2, and missing only the added rules in run 3.
    for num_blobs, rules in [
        (40, BASE_RULES[:1]),
        (50, BASE_RULES[:1]),
        (60, BASE_RULES),
    ]:
        doc_ids = [*range(num_blobs), *range(0, num_blobs, 3)]
        ledger = SecretLedger(spark, str(tmp_path), rules)
        scanned_df = ledger.scan(
            make_docs_df(
                spark, [(doc_id, f"token=made-up-{doc_id:02}") for doc_id in doc_ids]
            )
        )
        assert [get_secret_spans(row) for row in collect_records(scanned_df)] == [
            [("assign", 0, 16)]
        ] * len(doc_ids)
        assert count_scanned_pairs(ledger) == num_blobs * len(rules)


def test_detects_known_secret_formats(spark, tmp_path):
    samples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "://user:made-up@",
    }
    docs_df = make_docs_df(
        spark, enumerate(f"see {sample} here" for sample in samples.values())
    )
    rows_by_id = index_by_id(SecretLedger(spark, str(tmp_path)).scan(docs_df))
    for doc_id, (kind, sample) in enumerate(samples.items()):
        assert get_secret_spans(rows_by_id[doc_id]) == [(kind, 4, 4 + len(sample))]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_redaction_merges_overlapping_spans_and_preserves_other_data(
    spark, tmp_path, configure, settings
):
    configure(settings)
    rows = [
        (1, f"é token={HEX} and {HEX}"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, HEX),
    ]
    docs_df = with_colliding_columns(make_docs_df(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(
        docs_df, "#", length_column="n_chars"
    )
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_tuples(redacted_df, "doc_id", "text", "n_chars") == [
        (None, "#", 1),
        (1, "é # and #", 9),
        (2, "clean", -1),
        (2, "clean", -1),
        (3, None, -1),
    ]
    assert_colliding_columns_preserved(redacted_df)


def test_handles_empty_input(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path)).scan(make_docs_df(spark, [])).collect() == []
    )


def test_sample_documents_match_reference(spark, sample_dir):
    rows_by_id = index_by_id(secret_scan(spark, sample_dir))
    assert any(row.spans for row in rows_by_id.values())
    for doc in stored(sample_dir, "documents"):
        spans, row = reference_spans(doc.text), rows_by_id[doc.doc_id]
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        kinds = [span[0] for span in spans]
        assert (row.spans, row.base_sha256) == (
            formatted_spans,
            sha256(formatted_spans),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            *map(kinds.count, ("assign", "access", "hex"))
        ]

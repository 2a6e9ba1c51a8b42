"""Test detection of private keys in formats other than plain PEM blocks. All keys are fake, built from random bytes."""

from __future__ import annotations

import base64
import json
import random
import time

import pyarrow as pa
import pytest

from chartverse.llm.secret_scan import DEFAULT_RULES, SecretLedger
from tests.compare import collect_tuples
from tests.llm.corpus import make_docs_df


def random_base64(seed, num_bytes=48):
    return base64.b64encode(random.Random(seed).randbytes(num_bytes)).decode()


def random_base64url(seed):
    return base64.urlsafe_b64encode(random.Random(seed).randbytes(33)).decode()


def block(label):
    return f"-----BEGIN {label}-----\n{random_base64(0)}\n{random_base64(1)}\n{random_base64(2)}\n-----END {label}-----\n".encode()


def make_xml_key(*names):
    return (
        "<RSAKeyValue>"
        + "".join(f"\n  <{name}>{random_base64(name)}</{name}>" for name in names)
        + "\n</RSAKeyValue>"
    )


def found(text):
    texts = pa.array([text])
    return [
        (rule.kind, text[start:end])
        for rule in DEFAULT_RULES
        for _, start, end in rule.spans(texts)
    ]


PUTTY_PUBLIC = f"PuTTY-User-Key-File-3: ssh-rsa\nEncryption: none\nPublic-Lines: 1\n{random_base64(3)}\n"
PUTTY_PRIVATE = (
    f"Private-Lines: 3\n{random_base64(4)}\n{random_base64(5)}\n{random_base64(6, 6)}"
)
PUTTY = f"{PUTTY_PUBLIC}{PUTTY_PRIVATE}\nPrivate-MAC: {'0f' * 20}"
PUBLIC_JWK = {"kty": "RSA", "n": random_base64url(0), "e": "AQAB"}
JWK = PUBLIC_JWK | {
    name: random_base64url(name) for name in ("d", "p", "q", "dp", "dq", "qi")
}
XML = make_xml_key("Modulus", "Exponent", "P", "Q", "DP", "DQ", "InverseQ", "D")


@pytest.mark.parametrize(
    "encode", [base64.b64encode, base64.encodebytes], ids=["one line", "wrapped"]
)
@pytest.mark.parametrize(
    "label", ["PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"]
)
def test_base64_encoded_key_is_fully_matched_at_any_offset(encode, label):
    for offset in range(120):
        encoded = encode(b"#" * offset + block(label)).decode().strip()
        assert found(f"client-key-data: {encoded}\nname: test") == [
            ("encoded_key", encoded)
        ], offset


def test_redaction_removes_all_private_key_material(spark, tmp_path):
    cases = {
        f"{PUTTY}\nprose": f"{PUTTY_PUBLIC}#\nprose",
        json.dumps(PUTTY.replace("\n", "\r\n")): json.dumps(
            PUTTY_PUBLIC.replace("\n", "\r\n") + "#"
        ),
        f"{PUTTY_PRIVATE}\nThe rest was cut off.": "#\nThe rest was cut off.",
        json.dumps(
            {"keys": [PUBLIC_JWK, JWK]}
        ): f'{{"keys": [{json.dumps(PUBLIC_JWK)}, {{#}}]}}',
        json.dumps(JWK, sort_keys=True, indent=1): "{\n #\n}",
        json.dumps(json.dumps(JWK)): '"{#}"',
        f"{json.dumps(JWK)[:-10]} and so on": "{# and so on",
        str({"k": random_base64url(1), "kty": "oct"}): "{#}",
        f"é {XML} prose": "é # prose",
        json.dumps(XML).replace("/", "\\/"): '"#"',
        f"{XML[:-40]} and so on": "# and so on",
        f"key: AGE-SECRET-KEY-1{'Q' * 58}.": "key: #.",
        f"KEY={base64.b64encode(block('EC PRIVATE KEY')).decode()} prose": "KEY=# prose",
    }
    redacted = SecretLedger(spark, str(tmp_path)).redact(
        make_docs_df(spark, enumerate(cases)), "#"
    )
    assert collect_tuples(redacted) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "text",
    [
        PUTTY_PUBLIC,
        "The field Private-Lines: 14 gives the number of lines.",
        json.dumps(PUBLIC_JWK),
        json.dumps([PUBLIC_JWK, {"q": "a-long-search-phrase-in-another-object"}]),
        make_xml_key("Modulus", "Exponent"),
        base64.b64encode(block("PUBLIC KEY")).decode(),
        base64.encodebytes(block("CERTIFICATE")).decode(),
    ],
    ids=range(7),
)
def test_public_keys_and_prose_are_not_flagged(text):
    assert found(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "Private-Lines: 1 word ",
        f"{PUTTY_PRIVATE}\n",
        '"kty":"EC",',
        f'"d":"{random_base64url(0)}",',
        f'"kty":"EC","d":"{random_base64url(0)}" ',
        "<RSAKeyValue><P>",
        "<RSAKeyValue><D>A</D><N>",
        base64.b64encode(b"PRIVATE KEY-----").decode() + " ",
    ],
    ids=range(8),
)
def test_scans_megabyte_of_key_fragments_within_time_limit(unit):
    start_time = time.process_time()
    found(unit * (2**20 // len(unit)))
    assert time.process_time() - start_time < 3

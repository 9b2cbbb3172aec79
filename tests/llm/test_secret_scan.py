"""Places of secrets against a plain regular-expression search, and texts full of them.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re

from mailyield.llm import secret_scan

SHAPES = [
    re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    re.compile(r"AKIA[A-Z0-9]{12,}"),
    re.compile(r"[0-9a-f]{32,}"),
]


def plain_search(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), kind, m.end()) for kind, shape in enumerate(SHAPES) for m in shape.finditer(text) if kind or len(m[2]) >= 8]
    return sorted(spans)


def plain_mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, _, stop in spans:
        if start >= at:
            parts.append(text[at:start])
        at = max(at, stop)
    return "[SECRET]".join([*parts, text[at:]])


def test_places_and_masks_equal_a_plain_search(spark):
    rng = random.Random(5)
    pieces = [
        "password=", "Token: ", "api_key'='", "secret", "AKIAABCDEFGHIJKL", "AKIA", "abcdef0123456789" * 2, "0f" * 20,
        "shortly", "longervalue1", " ", "\n", "é", "\U0001f600", "ordinary words ", "x" * 5000,
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for row in secret_scan.scan_secrets(docs).collect():
        spans = [tuple(s) for s in row["secrets"]]
        found[row["doc_id"]] = spans
        known = [s for s in spans if s[1] < 3]
        assert known == plain_search(texts[row["doc_id"]])
        tokens = [s for s in spans if s[1] == 3]
        assert not any(t[0] < k[2] and k[0] < t[2] for t in tokens for k in known)
    for row in secret_scan.redact_secrets(docs).collect():
        assert row["text"] == plain_mask(texts[row["doc_id"]], found[row["doc_id"]])


def test_a_long_list_of_checksums(spark):
    lines = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    spans = secret_scan.scan_secrets(docs).first()["secrets"]
    assert [tuple(s) for s in spans] == [(33 * i, 2, 33 * i + 32) for i in range(20_000)]
    assert secret_scan.redact_secrets(docs).first()["text"] == "\n".join(["[SECRET]"] * 20_000)

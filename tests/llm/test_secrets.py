"""The secret scan against Python's regular expressions. All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerline.llm.common import read_table
from ledgerline.llm.secrets import redact_secrets, scan_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
OPAQUE = "aB3" * 13 + "x"


def base_spans(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [span for _, _, span in sorted(found)]


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        expected = base_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), row
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(
            sum(span.startswith(kind) for span in expected) for kind in ("assign", "access", "hex"))
        assert [s for s in row["spans"].split(",") if s.split(":")[0] in ("assign", "access", "hex")] == expected


def test_base_spans_on_random_texts(spark):
    random.seed(8)
    parts = ["password", "Token", "API_KEY", "secret", "=", ":", '"', "'", " ", "  ", "é😀", "abc", "x_9.z", "AKIA", "ABCD1234",
             "0f" * 7, "deadbeef", "\n", "-", "user"]
    texts = {k: "".join(random.choices(parts, k=random.randint(0, 60))) for k in range(400)} | {400: None, 401: "token=abcdef " * 3000}
    frame = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()], "doc_id long, text string, text_key string, start int")
    check(scan_secrets(frame).collect(), texts)


def test_documents_table(spark, sf01):
    documents = read_table(spark, sf01, "documents")
    check(scan_secrets(documents).collect(), {r["doc_id"]: r["text"] for r in documents.collect()})


def test_weak_spans_need_their_other_parts(spark):
    texts = {
        1: f"see {OPAQUE} here", 2: f"user=bob1 then {OPAQUE} x", 3: f"user=bob1 {'q ' * 400} {OPAQUE}",
        4: f"https://a.b/c user:joe42 {OPAQUE} {'q ' * 400} https://far.away/x", 5: "https://a.b/c user=bob1",
    }
    rows = scan_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [s.split(":")[0] for s in r["spans"].split(",") if s] for r in rows} == {
        1: [], 2: ["login", "opaque"], 3: [], 4: ["endpoint", "login", "opaque"], 5: []}


def test_redaction_hides_logins_and_passwords_in_urls(spark):
    texts = {  # made-up credentials
        1: "postgres://app:pw12@db.example/x user=bob1 password=hunter22 end", 2: "see postgres://app:p@w12@db.example/x?a=b:c@d now",
        3: "redis://:pw12@cache https://a.b:80/c@d http://joe@a.b", 4: "plain https://a.b/c user=bob1",
    }
    rows = redact_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "<$1>").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {
        1: "<$1> <$1> <$1> end", 2: "see postgres://<$1>@db.example/x?a=b:c@d now",
        3: "redis://<$1>@cache https://a.b:80/c@d http://joe@a.b", 4: texts[4]}


def test_redaction_keeps_the_rest(spark):
    rows = [(1, f"é password = hunter22 and {'0f' * 13} end", "a"), (1, "token: abc", "b"), (2, None, "c"), (None, "", "d"),
            (3, "secret=" + "0f" * 13, "e")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, hidden string")
    found = sorted((r["hidden"], r["doc_id"], r["text"]) for r in redact_secrets(frame).collect())
    assert found == [("a", 1, "é [SECRET] and [SECRET] end"), ("b", 1, "token: abc"), ("c", 2, None), ("d", None, ""), ("e", 3, "[SECRET]")]
    assert scan_secrets(frame.limit(0)).count() == redact_secrets(frame.limit(0)).count() == 0

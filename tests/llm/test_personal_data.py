import re

import pytest
from corpus import documents, texts
from pyspark.sql import functions as F

from holdfast.llm.personal_data import GENERATORS, NEEDED, CandidateModel, find_personal_data, find_spans, joined, redact

# Made-up personal data; the card numbers are test numbers.
MADE_UP = [
    "mail a.b@c.example.com, x@y.z_w@v.u and @b.c or a@b",
    "ip 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 010.001.000.255 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 4111111111111111",
    "phone +1 (988) 555-2485 and +49 30 1234567. +12345 + 123456789 +1234567890123456",
    "\U0001f600é +1 (988) 555-2485 \U0001f600 q@w.example.org",
    "call (988) 555-2485 today, version 1.20.3345, since 2024-01-31",
    "login password=b7db7aa4a5fcc78305 now",
    "1" * 30_000 + " " + "a." * 20_000 + " " + "1 2" * 10_000,
    " ".join(f"u{i}@example.com" for i in range(700)),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        if len(text) > 20_000 and kind in ("email", "ip"):
            continue  # the plain patterns take quadratic time on long runs
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((match.start(), rank, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(text for *_, text in sorted(found))


@pytest.fixture(scope="module")
def model(spark):
    return CandidateModel(spark)


def test_plain_kinds_equal_their_patterns(spark, model):
    rows = MADE_UP + texts()
    found = find_personal_data(documents(spark, rows), model)
    found = found.select("doc.doc_id", joined(F.col("base")).alias("base"), joined(F.col("spans")).alias("spans"))
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        assert found[i].base == plain_spans(text or ""), i
        assert set(found[i].base.split(",")) <= {*found[i].spans.split(","), ""}
    assert found[5].spans == "number:5:19"
    assert found[6].spans.startswith("secret:")


def test_redaction_keeps_the_rest(spark, model):
    docs = documents(spark, [MADE_UP[4], None, "", "plain", MADE_UP[5]])
    clean = redact(find_personal_data(docs, model))
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        "\U0001f600é <phone> \U0001f600 <email>",
        None,
        "",
        "plain",
        "call <number> today, version 1.20.3345, since 2024-01-31",
    ]
    assert find_personal_data(docs.limit(0), model).count() == 0


def test_credentials_go_whole(spark, model):
    # Made-up credentials.
    long = "b7Db7aA4a5" * 100
    values = ["hunter2", "correcthorsebatterystaple", "x", "Ab1!cd?ef", long[:300], long, f"{long}.{long}"]
    names = ["password=", "DB_PASSWORD: ", "my/api-key = ", "a=b&token="]
    rows = [f"use {name}{value} now" for name in names for value in values] + [f'{{"secret": "{values[0]}", "n": 1}}']
    clean = redact(find_personal_data(documents(spark, rows), model)).orderBy("doc_id").collect()
    for row, text in zip(clean, rows):
        assert "<secret>" in row.text and len(row.text) < 30, text[:60]
        assert not any(value in row.text for value in values if len(value) > 1)
    assert clean[-1].text == '{"<secret>", "n": 1}'


def test_long_keys_are_one_candidate(spark):
    # A made-up key.
    key = "b7Db7aA4a5" * 100
    found = documents(spark, [f"x {key} y"]).select(find_spans(F.col("text"), GENERATORS["secret"], NEEDED["secret"]))
    assert [(s.start, s.end) for s in found.first()[0]] == [(2, 1002)]


def test_prose_and_settings_stay(spark, model):
    harmless = [
        "Secretary: John opened the meeting.",
        "SECRETARY: Joan closed it.",
        "Tokenization: a first step.",
        "tokens: 512",
        "max_tokens=4096 and token_count: 77",
        "a population of 12 345 678 in all",
        "see doi 10.1038/s41586-020-2649-2 for more",
        "commit 3f2a9c1e7b60d4f8a1c29e5b7d3f60a8c4e1b295",
        "The password is required.",
    ]
    # Made-up secrets.
    private = [
        "The password is hunter2hunter2.",
        "SSN 078-05-1120",
        "secretKey=f00Bar7Baz and",
        "DB_SECRET: correct7horse",
        "x " + "abcdefghij" * 6 + "7Kd93hXz81LmQpR5 y",
    ]
    clean = redact(find_personal_data(documents(spark, harmless + private), model)).orderBy("doc_id").collect()
    clean = [r.text for r in clean]
    assert clean[: len(harmless)] == harmless
    assert ["<" in text for text in clean[len(harmless) : -1]] == [True] * 4
    [key] = documents(spark, private[-1:]).select(find_spans(F.col("text"), GENERATORS["secret"], NEEDED["secret"])).first()[0]
    assert key.span == private[-1][2:-2]

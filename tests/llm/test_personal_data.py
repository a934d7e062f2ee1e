"""Spans of personal data against a plain Python scan of the stated patterns."""

from __future__ import annotations

import re

from sensorgraph.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Addresses and numbers below are made up or reserved for examples.
TEXTS = [
    "", None, "nothing here", "a@b.c_d@e.f x@y", "mail ann@example.com, bob@example.org.", "@example.com a@b",
    "ip 192.0.2.7 and 300.1.1.1 and 1.2.3.4.5.6.7.8", "0001.0002.0255.0", "99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "4111111111111111 4111111111111111", "4111  1111 1111 1111",
    "call +1 (202) 555-0143 now +44 20 7946 0958.", "+1", "+12", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7",
    "😀 é ann@example.com 😀 192.0.2.7", "GB33BUKB20201555555555 bank, GB33 BUKB 2020 1555 5555 56",
    "a" * 200_000, "1" * 200_000, "a." * 50_000 + "@b", "x@a" + ".a" * 50_000, "1 " * 20_000, "ann@example.com " * 500,
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected(text: str) -> list[tuple[int, int, str]]:
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if good:
                out.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(out)]


def test_spans_equal_a_plain_scan(documents):
    # The slowest patterns of the plain scan take quadratic time, so it skips the longest texts.
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(list(enumerate(TEXTS)))).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        if len(text or "") < 50_000:
            assert [(s["start"], s["end"], s["kind"]) for s in found[i] if s["kind"] in PATTERNS] == expected(text or ""), text
        for s in found[i]:
            assert text[s["start"] : s["end"]] == s["text"]


def test_checksums_and_context(documents):
    rows = find_personal_data(documents([(1, TEXTS[17]), (2, "my card 4111 1111 1111 1111"), (3, "4111 1111 1111 1111")])).orderBy("doc_id").collect()
    assert [s["text"] for s in rows[0]["spans"] if s["kind"] == "iban"] == ["GB33BUKB20201555555555"]
    assert rows[1]["spans"][0]["score"] > rows[2]["spans"][0]["score"]


def test_an_iban_ends_where_its_country_says(documents):
    # Account numbers published as examples, and one made up for a country code that is not in use.
    ibans = ["BE68539007547034", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES9121000418450200051332", "NO93 8601 1117 947", "ZZ65 1234 5678 9012"]
    texts = [before + iban + after for iban in ibans for before, after in (("", ""), ("IBAN ", ", BIC GKCCBEBB"))]
    texts += [iban + after for iban in ibans[:5] for after in (" BIC GKCCBEBB", " 2024", " A", " GKCC BEBB 2024")]
    wanted = [i for i in ibans for _ in range(2)] + [i for i in ibans[:5] for _ in range(4)]
    found = {r["doc_id"]: [s["text"] for s in r["spans"] if s["kind"] == "iban"] for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == [[w] for w in wanted]


def test_extra_columns_and_empty_table(spark, documents):
    odd = spark.createDataFrame([(1, "a@b.cd", "x", "y")] * 3, "doc_id long, text string, spans string, gaps_email string")
    assert [len(r["spans"]) for r in find_personal_data(odd).collect()] == [1, 1, 1]
    assert find_personal_data(documents([])).count() == 0

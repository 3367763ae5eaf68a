"""Personal data spans against a plain regular-expression version. All data is made up."""

import random
import re
import time

from corpus import documents, odd_texts

from salesmart.llm.pii import detect, find_spans, luhn, mod97, redact, redacted

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_same_spans_as_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", ".", "_", "%", "-", " ", "é", "4", "12", "255", "300", "+1 ", "(555) ", "0.0.0.1", "4111111111111111", "x@y.zz", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert sorted(s[:3] for s in find_spans(text) if s.kind != "iban") == plain(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert [s.kind for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 today")] == ["iban"]
    score = lambda text: find_spans(text)[0].score
    assert score("my card 4111111111111111") > score("4111111111111111") > score("order 4111111111111111")


def test_accounts_before_capital_words_and_numbers():
    accounts = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "ES9121000418450200051332"]
    for account in accounts:
        for after in ("", " BIC CAIXESBB", " EUR 500", " 500", " 2024 0001", " BANK", ", EUR", " and"):
            found = [(s.start, s.end) for s in find_spans(f"to {account}{after}") if s.kind == "iban"]
            assert found == [(3, 3 + len(account))], account + after
    several = " ".join(["AB12 3456 7890", *accounts])
    assert [several[s.start : s.end] for s in find_spans(several) if s.kind == "iban"] == accounts


def test_redaction():
    text = "mail a.b@c.de or 10.0.0.1!"
    assert redact(text, find_spans(text)) == "mail [EMAIL] or [IP]!"
    assert redact(None, []) is None


def test_tables(spark):
    docs = documents(spark, [*odd_texts(), "call +1 (555) 010-0199"])
    rows = {r["doc_id"]: r["spans"] for r in detect(docs).collect()}
    assert len(rows) == docs.count() and rows[0] == [] and [s["kind"] for s in rows[max(rows)]] == ["phone"]
    clean = {r["doc_id"]: r["text"] for r in redacted(docs).collect()}
    assert clean[0] is None and clean[1] == "" and clean[max(clean)] == "call [PHONE]"
    assert detect(docs.limit(0)).count() == 0


def test_long_digit_runs_are_searched_in_time():
    # Made-up digits; each text would take minutes if every digit were tried as a start.
    for text in ("7" * 200_000, "0" * 5000 + "1.2.3.4", "1.2." * 50_000, "+" + "1(" * 50_000):
        begun = time.process_time()
        spans = find_spans(text)
        assert time.process_time() - begun < 5
        assert [(s.start, s.end) for s in spans if s.kind == "ip"][:1] == ([(0, 5007)] if text[0] == "0" else [(0, 7)] if text[1] == "." else [])

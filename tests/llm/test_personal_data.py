from __future__ import annotations

import hashlib
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.personal_data import personal_data_report, personal_spans
from llm.helpers import by_id, documents

# The personal data below is made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


CHECKS = [
    ("email", EMAIL, lambda m: True),
    ("ip", IP, lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", CARD, lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", PHONE, lambda m: 10 <= len(digits(m)) <= 15),
]


def brute(text):
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, right) in enumerate(CHECKS) for m in pattern.finditer(text or "") if right(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def check(spark, texts):
    found = by_id(personal_data_report(documents(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        base = ",".join(s for s in found[i].spans.split(",") if s and not s.startswith("iban"))
        assert base == brute(text), text
        assert found[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert found[i].n_email == base.count("email:")
        assert found[i].n_card == base.count("card:")


def test_matches_brute_force_on_odd_texts(spark):
    check(spark, [
        None, "", "mail a.b@c.example.com, x@y", "a@b.c%x@d.e a@b.c.@x.y \U0001f600 q@w.e.r",
        "ip 1.2.3.4.5.6.7.8 and 001.2.3.255 256.1.1.1 1.2.3", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
        "5  4111111111111111 7-4111111111111111", "call +1 (017) 555-7713. or +1((((( +49.30.123456789012345",
        "a" * 100_000 + "@b.c", "1" * 100_000, "1.2." * 20_000, "é+1 234 567 890 1@x.de", "x@y." + "z." * 20_000,
    ])


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(5)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "1", "22", "255", "4111111111111111", "a", "b.c", "%", "é", "\n", "4111 1111", "0"]
    check(spark, ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(3000)])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="@.+- ()12a%é\n", max_size=40), min_size=1, max_size=50))
def test_matches_brute_force_on_generated_texts(spark, texts):
    check(spark, texts)


def test_checksum_and_context(spark):
    found = by_id(personal_spans(documents(spark, [
        (1, "my bank account DE89 3704 0044 0532 0130 00 please"), (2, "DE89370400440532013001"), (3, "IBAN GB82WEST12345698765432"),
        (4, "release version 10.2.3.4"), (5, "server 10.2.3.4"),
    ])))
    assert [(s.kind, s.start, s.end) for s in found[1].found] == [("iban", 16, 43)]
    assert found[2].found == []
    assert [s.kind for s in found[3].found] == ["iban"]
    assert found[4].found[0].score < found[5].found[0].score


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    texts = [f"{before}{n}{after}" for n in numbers for before in ("IBAN ", "Invoice 4711, please pay to ") for after in ("", " BIC CAIXESBB", " 12 EUR", ".")]
    found = by_id(personal_spans(documents(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        assert [s.match for s in found[i].found if s.kind == "iban"] == [numbers[i // 8]], text
    assert found[8 * 6 + 4].found[0].score < found[8 * 6].found[0].score


def test_context_deep_inside_a_long_text(spark):
    filler = "\U0001f600 word " * 700
    texts = [f"{filler}{'y' * shift} {word} 10.2.3.4 {filler}" for shift in range(0, 1024, 93) for word in ("server", "version")]
    found = by_id(personal_spans(documents(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        [span] = found[i].found
        assert text[span.start : span.end] == "10.2.3.4"
        assert span.score == (0.2 if i % 2 else 0.7), text


def test_time_grows_with_the_length_of_a_text(spark):
    def seconds(count):
        docs = documents(spark, [(1, "".join(f"write to name{i}@mail.example.org now. " for i in range(count)))])
        began = time.perf_counter()
        assert personal_data_report(docs).first().n_email == count
        return time.perf_counter() - began

    seconds(1_000)
    short, long = seconds(16_000), seconds(64_000)
    assert long < 8 * short + 2


def test_empty_table(spark):
    assert personal_data_report(documents(spark, [(1, "a")]).limit(0)).count() == 0

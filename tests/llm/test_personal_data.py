"""Personal data: known forms against the plain patterns, and identifiers found by context.

All addresses and numbers here are made up for the test."""

import hashlib
import random
import re

from strideflow.llm.personal_data import KINDS, document_personal_data, find_personal_data, known_forms, luhn

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PARTS = ["a", "Z", "@", ".", "-", " ", "+", "1", "22", "333", "4111 1111 1111 1111", "(0)", "é", "_", "x.org", "10.0.0.1",
         "+44 20 7946 0958", "@b.co", "%", "\n", "٣", "000255"]


def plain_spans(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub(r"[^0-9]", "", m.group())
            if kind == "ip" and max(map(int, m.group().split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15 \
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            out.append((k, *m.span()))
    return out


def test_known_forms_equal_the_plain_patterns():
    draw = random.Random(3)
    seen = set()
    for _ in range(30_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 12)))
        spans = [tuple(s) for s in known_forms(text)]
        assert spans == plain_spans(text), text
        seen |= {s[0] for s in spans}
    assert seen == {0, 1, 2, 3}
    assert luhn("4539148803436467") and not luhn("4539148803436468")


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "+1(" * 100_000, "1." * 150_000 + "x"):
        known_forms(run)
    assert known_forms("0" * 9000 + "1.2.3.4") == [(1, 0, 9007)]


def rows():
    """Phone numbers after "call me at", orders after "order number", and the same words before
    numbers without a country code."""
    draw = random.Random(1)
    out = [(i, f"Hi! Please call me at +44 20 {draw.randint(1000, 9999)} {draw.randint(1000, 9999)} today.") for i in range(30)]
    out += [(100 + i, f"Your order number {draw.randint(10**7, 10**8)} is on its way, thanks.") for i in range(30)]
    return out + [(200, "é call me at 020 7946 0000 or write"), (201, "I said call me at 020 7946 0000"), (202, None), (203, ""),
                  (None, "Just call me at 555-0199!"), (200, "é call me at 020 7946 0000 or write"), (204, "nothing here")]


def test_context_finds_numbers_without_a_known_form(spark):
    docs = spark.createDataFrame([(*r, "x") for r in rows()], "doc_id long, text string, known string").repartition(3)
    texts = dict(rows())
    got = [(r.doc_id, [texts[r.doc_id][s.start:s.end] for s in r.learned], {KINDS[s.kind] for s in r.learned}, len(r.known))
           for r in find_personal_data(docs).collect()]
    assert len(got) == len(rows())
    learned = sorted(((k, v, kinds) for k, v, kinds, _ in got if v), key=str)
    assert learned == [(200, ["020 7946 0000"], {"phone"})] * 2 + [(201, ["020 7946 0000"], {"phone"}), (None, ["555-0199"], {"phone"})]
    assert sum(n for *_, n in got) == 30


def test_report_per_document_equals_the_plain_patterns(spark, tmp_path):
    draw = random.Random(9)
    texts = {i: "".join(draw.choices(PARTS, k=12)) for i in range(300)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_personal_data(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0

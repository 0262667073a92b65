import re
import time

from equimetrics.llm import pii

# Made-up addresses and numbers; 4111111111111111 is a well-known test card number.
TEXTS = [
    None,
    "",
    "mail a.b@x.org, b@@y.example.com c@d @e.fr q@w.x.y@z.de",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 0001.2.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 12345",
    "call +1 (555) 010-9999. or +12 or +49 30 1234567",
    "é 10.0.0.1 é",
    "9" * 50_000,
    "a" * 50_000 + "@",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and pii.passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_formats_equal_the_plain_patterns():
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")
    for text in TEXTS[2:7]:
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert pii.find_formats(text) == want


def test_contexts_of_known_data_reveal_unknown_notations(spark):
    known = [(i, f"please dial +1 555 010-{1000 + i} today") for i in range(20)]
    known += [(100 + i, f"write to user{i}@mail.example.org now") for i in range(20)]
    # The same string once in a context where a phone number is known, and once with a stranger.
    shaped = [(200 + i, f"host 10.0.{i}.7 up") for i in range(9)] + [(300, "host 10.0.999.7 up"), (301, "room 10.0.888.7 free")]
    docs = spark.createDataFrame([*known, *shaped, (None, None), (300, "host 10.0.999.7 up")], "doc_id long, text string")
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == docs.count()
    revealed = [(r.doc_id, [(c.start, c.end) for c in r.contexts]) for r in rows if r.contexts]
    assert revealed == [(300, [(5, 15)])] * 2


def revealed_strings(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(texts[r.doc_id][c.start : c.end] for r in pii.find_personal_data(docs).collect() for c in r.contexts)


def test_contexts_reveal_strings_of_any_shape(spark):
    # Made-up numbers.
    known = [f"call +49 30 555{1000 + i} now" for i in range(40)]
    unknown = ["0171-2345678", "0171 234 567", "(0171) 234 - 567", "DE00 1234 5678", "12345678"]
    texts = [f"call {string} now" for string in unknown] + ["Call: 87654321, now!", "take 0171-2345678 home"]
    assert revealed_strings(spark, known + texts) == sorted([*unknown, "87654321"])


def test_revealed_strings_do_not_add_to_the_trust_of_their_context(spark):
    # Made-up numbers: 5 of 12 different strings in this context are known to be personal data.
    texts = [f"item +49 30 555{1000 + i} sold" for i in range(5)] + [f"item 77000{i} sold" for i in range(7)]
    assert revealed_strings(spark, texts) == []


def test_long_runs_cost_no_more_than_their_length():
    zeros = "0" * 5000 + ".1.1.1"
    assert pii.find_formats(zeros) == [("ip", 0, len(zeros))]
    started = time.process_time()
    assert pii.find_formats("a@" * 500_000) == pii.find_formats("@." * 500_000) == []
    assert time.process_time() - started < 20


def test_revealed_strings_help_other_contexts_find_more(spark):
    # Made-up numbers.  Two contexts of phone numbers also hold local ones; a third context has only those and one more.
    texts = [f"{context} +49 30 555{1000 + i} now" for context in ("call", "text") for i in range(300)]
    local = [f"77000{i:02}" for i in range(18)]
    texts += [f"{('call', 'text')[i % 2]} {string} now" for i, string in enumerate(local)]
    texts += [f"member {string} joined" for string in [*local, "8800001"]]
    assert revealed_strings(spark, texts) == sorted([*local, *local, "8800001"])
    # With all local numbers from one context only, nothing vouches for the third.
    one_source = [text.replace("text 77", "call 77") for text in texts]
    assert revealed_strings(spark, one_source) == sorted(local)


def test_whole_texts_and_empty_tables(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert pii.find_personal_data(docs).count() == len(TEXTS)
    assert pii.find_personal_data(docs.limit(0)).count() == 0

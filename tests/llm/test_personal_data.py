import random
import re

from tenderlake.llm import personal_data

# The settled kinds in plain patterns.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_settled_kinds_match_plain_patterns(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices("0123456789 .-+@a(é", [9] * 10 + [5, 5, 4, 2, 3, 3, 1, 1], k=pick.randint(0, 90))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_data(docs, personal_data.learn_personal(docs.limit(0)))
    total = 0
    for row in found.collect():
        text = texts[row.input_row.doc_id]
        for kind, pattern in PLAIN.items():
            spans = [m.span() for m in re.finditer(pattern, text) if _valid(kind, m.group())]
            assert [tuple(s) for s in row[kind]] == spans, (kind, text)
            total += len(spans)
    assert total > 300


def test_announced_numbers_and_passwords(spark):
    # Numbers, names and passwords are made up for the test.
    pick = random.Random(6)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    personal = {
        "id_number": ["passport {9}", "passport number: {9}", "account no. {8}", "my pin is {4}", "customer #{7}"],
        "local_phone": ["call {3}-{4} now", "tel: ({3}) {3} {4}", "phone {3}/{7}"],
        "credential": ['password = "hunter"', "Password: correct-horse", "api_key={4}ab{9}cd{7}"],
    }
    plain = ["in {4} it rained", "about {5} people came", "from {4} to {4}", "the sum of {6} was paid", "a room{4}floor lay empty", "key words and a pin board", "see page {4}"]
    rows = []
    for _ in range(40):
        for kind, forms in [*personal.items(), ("", plain)]:
            rows += [(kind, re.sub(r"\{(\d)\}", lambda m: digits(int(m.group(1))), form)) for form in forms]
    docs = spark.createDataFrame(rows, "kind string, text string")
    found = personal_data.personal_data(docs, personal_data.learn_personal(docs)).collect()
    for row in found:
        kinds = {k for k in personal if row[k]}
        assert kinds == ({row.input_row.kind} - {""}), row


def test_very_long_text(spark):
    # Made-up tokens: twenty to a credential.
    text = " ".join(f'token = "{k:039x}f"' if k % 20 == 0 else f"part{k:07d}" for k in range(20_000))
    docs = spark.createDataFrame([(text,)], "text string")
    spans = personal_data.personal_data(docs, personal_data.learn_personal(docs)).first().credential
    assert {text[s.start : s.end] for s in spans} >= {f"{k:039x}f" for k in range(0, 20_000, 20)}

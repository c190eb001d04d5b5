import random
import re

from souqflow.llm.personal_data import KINDS, SECRET, candidates, contexts, find_personal_data, fixed_spans, luhn
from tests.llm.texts import SCHEMA

# All addresses and numbers here are made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(0, *m.span()) for m in EMAIL.finditer(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return sorted(out)


def test_fixed_forms_match_the_plain_patterns():
    rng = random.Random(3)
    parts = ["@", "@@", ".", "-", "_", " ", "+", "(", ")", "a", "é", "x.y", "1", "25", "256", "007", "4111 1111 1111 1111", "\n", "a@b.c", "1.2.3.4"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert fixed_spans(text) == expected(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_very_long_runs_take_linear_time():
    for part in ("a", "1", "a@", "1.", "+1 ", "@", "a.", "1-"):
        fixed_spans(part * 100_000)


def test_contexts_reveal_other_identifiers(spark):
    """`reach me at` surrounds known addresses, so an odd one counts too;
    numbers after `chapter` don't."""
    rows = [(i, f"You can reach me at user{i}@mail.example or not") for i in range(9)]
    rows += [(20, "You can reach me at user2000(at)mail or not"), (21, "see chapter on page 20001 or not"), (22, None), (23, "")]
    rows += [(None, "reach me at user1@mail.example"), rows[0]]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    (odd,) = by_id[20].spans
    assert rows[9][1][odd.start : odd.end] == "user2000(at)mail" and KINDS[odd.kind] == "email" and not by_id[20].base_spans
    assert [len(by_id[i].spans) for i in (0, 21, 22, 23, None)] == [1, 0, 0, 0, 1]
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_patterns(text, start, end):
    """The patterns around a span of a short text, in words."""
    before, after = re.findall(r"[^\W\d_]+", text[:start].lower()), re.findall(r"[^\W\d_]+", text[end:].lower())
    signs = re.sub(r"\s", "", re.split(r"[^\W\d_]", text[:start])[-1])
    return {("two", *before[-2:]), ("sides", before[-1], after[0]), *([("signs", before[-1], signs)] if signs else [])}


def test_secrets_by_their_contexts(spark):
    """Codes after `token = "` are new each time but alike. The codes and
    numbers are made up for the test. A plain loop must agree."""
    rng = random.Random(8)
    words = "la de the und von que mar sol rio luz paz".split()
    code = lambda n: "a1" + "".join(rng.choices("0123456789abcdef", k=n - 2))
    rows, values = [], []
    for i in range(60):
        value, signs = [(code(40), 'token = "'), (str(rng.randrange(10**11, 10**12)), ""), (code(16 + i), "see: ")][i % 3]
        if i == 30:
            value = "short1234"
        signs = signs.upper() if i % 2 else signs
        left = f"{' '.join(rng.choices(words, k=4))} {signs}"
        rows.append((i, f'{left}{value}{chr(34) if chr(34) in signs else ""}### {" ".join(rng.choices(words, k=3))}'))
        values.append((len(left), len(left) + len(value)))
    seen = {}
    for (_, text), (start, end) in zip(rows, values):
        for pattern in plain_patterns(text, start, end):
            seen.setdefault(pattern, set()).add(text[start:end])
    alike = lambda v: max(sum(len(x) == n and not x.isdigit() for x in v) for n in map(len, v))
    good = {p for p, v in seen.items() if alike(v) >= 5 and alike(v) >= 0.8 * (len(v) + 1)}
    expected = {i: [(SECRET, *at)] if plain_patterns(text, *at) & good else [] for (i, text), at in zip(rows, values)}
    assert sum(map(bool, expected.values())) == 20 and expected[30]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: [tuple(x) for x in r.spans] for r in found} == expected


def test_values_after_names_and_in_quotes():
    value = lambda text: [text[a:b] for _, a, b in candidates(text, fixed_spans(text))]
    assert value("key=\"ab12345\"### x='99-88-77'. (12345) https://a.example/12345 a:5555") == [
        "ab12345", "99-88-77", "12345", "https://a.example/12345", "5555",
    ]
    edge = "x" * 70
    assert len(contexts(f"{edge} 12345 {edge}", 71, 76)) == 0
    assert len(contexts(f"one two 12345 {edge}", 8, 13)) == 1

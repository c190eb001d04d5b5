"""Personal data: fixed patterns, and what their contexts reveal beyond them.

Emails, IP addresses, card and phone numbers are found by their form. They
then serve as seeds. The words around a seed are a lexical pattern; patterns
and the values they surround form a graph. A pattern is as good as the share
of trusted values among the distinct values it surrounds; a value is as good
as its best pattern. After a few rounds, values that good patterns surround
are personal data too, whatever their form.

Secrets, such as access tokens, have no fixed form. They show by a pattern that
surrounds many different long codes of one length: these are seeds as well.

Spark holds the graph and does the scoring. Text is read once.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch, pieces

#: Kinds with a fixed form. Spans of kind SECRET come from contexts alone.
KINDS = ["email", "ip", "card", "phone"]
SECRET = len(KINDS)
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: Runs of the characters that the three kinds of numbers consist of.
NUMBERS = re.compile(r"[0-9+][0-9+ ().-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
WORD = re.compile(r"[^\W\d_]+")
EDGE = ".,;:!?'\"()[]{}<>|"
QUOTES = "'\""
#: A name and its sign in front of a value, as in `key=value`.
NAME = re.compile(r"[^\W\d][\w.-]*+[=:]+(?!/)")
#: Codes that may be secrets: letters and digits, at least 16 in all.
CODE = re.compile(r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}")
CONTEXT_CHARS = 60
FOUND = (
    "row bigint, doc_id bigint, spans array<struct<kind:int,start:int,end:int>>, "
    "seen array<struct<pattern:bigint,value:bigint,form:int,kind:int,start:int,end:int>>"
)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of everything the fixed patterns find, in
    order. Matches are leftmost and don't overlap within a kind; those that
    fail their check are dropped."""
    out = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in NAME_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append((0, start, done))
        at = text.find("@", max(done, at + 1))
    for run in NUMBERS.finditer(text):
        first, last = run.span()
        if last - first < 7:
            continue
        for m in IP.finditer(text, first, last):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                out.append((1, *m.span()))
        for m in CARD.finditer(text, first, last):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, *m.span()))
        for m in PHONE.finditer(text, first, last):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append((3, *m.span()))
    return sorted(out)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the found spans and, with kind -1, of other
    tokens that hold at least four digits or an `@`. A name before the value
    (`key=value`) isn't part of it, and a quoted value ends with its quote."""
    out = list(spans)
    taken = sorted((start, end) for _, start, end in spans)
    k, m = 0, DIGITS.search(text)
    while m:
        start, space = m.start(), SPACE.search(text, m.start())
        end = space.start() if space else len(text)
        while start and not text[start - 1].isspace():
            start -= 1
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        token = text[start:end]
        if k == len(taken) or taken[k][0] >= end:
            name = NAME.match(token)
            left = name.end() if name else 0
            left += len(token) - left - len(token[left:].lstrip(EDGE))
            value = token[left:]
            if left and token[left - 1] in QUOTES:
                value = value.partition(token[left - 1])[0]
            value = value.rstrip(EDGE)
            if "@" in value or sum(map(str.isdigit, value)) >= 4:
                out.append((-1, start + left, start + left + len(value)))
        else:
            end = max(end, taken[k][1])
        m = DIGITS.search(text, end)
    return out


def contexts(text: str, start: int, end: int) -> list[int]:
    """Hashed lexical patterns around a span: the two words before it, the
    words next to it on both sides, and the word before it with the
    punctuation between them, if any. Only words that lie wholly within
    CONTEXT_CHARS of the span count."""
    first, last = max(0, start - CONTEXT_CHARS), end + CONTEXT_CHARS
    before = [m for m in WORD.finditer(text, first, start) if m.start() > first or not first or not text[first - 1].isalpha()][-2:]
    after = WORD.search(text, end, last)
    if after and after.end() == last and text[last : last + 1].isalpha():
        after = None
    words = [m[0].lower() for m in before]
    patterns = []
    if len(words) == 2:
        patterns.append("\x01".join(words))
    if words and after:
        patterns.append(f"{words[-1]}\x02{after[0].lower()}")
    if words:
        signs = "".join(text[before[-1].end() : start].split())
        if signs:
            patterns.append(f"{words[-1]}\x03{signs}")
    return [xxhash.xxh64_intdigest(p.encode("utf-8", "replace")) - (1 << 63) for p in patterns]


def read_texts(docs: DataFrame) -> DataFrame:
    """Per document, the spans of fixed form and the (pattern, value) edges."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                spans, seen = [], []
                for text in piece.column("text"):
                    text = text.as_py() or ""
                    found = fixed_spans(text)
                    edges = []
                    for kind, start, end in candidates(text, found):
                        value = xxhash.xxh64_intdigest(text[start:end].lower().encode()) - (1 << 63)
                        form = end - start if kind < 0 and CODE.fullmatch(text, start, end) else 0
                        edges += [(p, value, form, kind, start, end) for p in contexts(text, start, end)]
                    spans.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                    seen.append([dict(zip(("pattern", "value", "form", "kind", "start", "end"), x)) for x in edges])
                place = [(x, pa.int32()) for x in ("kind", "start", "end")]
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("row"),
                        piece.column("doc_id"),
                        pa.array(spans, pa.list_(pa.struct(place))),
                        pa.array(seen, pa.list_(pa.struct([("pattern", pa.int64()), ("value", pa.int64()), ("form", pa.int32()), *place]))),
                    ],
                    names=["row", "doc_id", "spans", "seen"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, FOUND)


def code_values(edges: DataFrame, least_values: int, least_share: float) -> DataFrame:
    """`value` of the codes that share a pattern and a length with many others."""
    forms = edges.groupBy("pattern", "form").agg(F.count_distinct("value").alias("n"))
    sizes = forms.groupBy("pattern").agg(F.sum("n").alias("all"), F.max_by("form", F.struct("n", "form")).alias("form"), F.max("n").alias("n"))
    alike = sizes.filter(f"form > 0 and n >= {least_values} and n >= {least_share} * (all + 1)")
    return edges.join(alike.select("pattern", "form"), ["pattern", "form"]).select("value").distinct()


def trusted_patterns(edges: DataFrame, scratch: Scratch, rounds: int, least_values: int, least_share: float) -> DataFrame:
    """`pattern` and `as_kind` of the patterns to trust after the last round.

    `edges` has distinct (`pattern`, `value`, `form`, `kind`), kind -1 if
    unknown. A pattern needs `least_values` distinct trusted values of one
    kind, and they must make up `least_share` of all distinct values that it
    surrounds and one more, so that a few values by chance don't do.
    """
    fixed = edges.filter("kind >= 0").groupBy("value").agg(F.min("kind").alias("as_kind"))
    codes = code_values(edges, least_values, least_share).join(fixed, "value", "left_anti")
    trusted = scratch.keep(fixed.unionByName(codes.withColumn("as_kind", F.lit(SECRET))), "values")
    for _ in range(rounds):
        votes = edges.join(trusted, "value", "left").groupBy("pattern", "as_kind").agg(F.count_distinct("value").alias("n"))
        known = F.col("as_kind").isNotNull()
        patterns = votes.groupBy("pattern").agg(
            F.max_by("as_kind", F.when(known, F.struct("n", -F.col("as_kind")))).alias("as_kind"),
            F.sum("n").alias("all"),
            F.max(F.when(known, F.col("n"))).alias("good"),
        )
        enough = (F.col("good") >= least_values) & (F.col("good") >= least_share * (F.col("all") + 1))
        good = scratch.keep(patterns.filter(enough).select("pattern", "as_kind"), "patterns")
        found = edges.filter("kind < 0").join(good, "pattern").groupBy("value").agg(F.min("as_kind").alias("as_kind"))
        trusted = scratch.keep(trusted.join(found, "value", "left_anti").unionByName(found), "values")
    return good


def find_personal_data(
    docs: DataFrame, rounds: int = 3, least_values: int = 5, least_share: float = 0.8
) -> DataFrame:
    """`doc_id`, `base_spans` and `spans` of every row's whole text.

    Spans are (kind, start, end) in code points, end exclusive, sorted; `kind`
    is a position in KINDS, or SECRET. `base_spans` are those of fixed form, `spans` adds
    what trusted contexts reveal. Null and empty texts have none.
    """
    scratch = Scratch(docs.sparkSession, "personal_data")
    found = scratch.keep(read_texts(docs), "found")
    seen = found.select("row", F.explode("seen").alias("x")).select("row", "x.*")
    edges = scratch.keep(seen.select("pattern", "value", "form", "kind").distinct(), "edges")
    good = trusted_patterns(edges, scratch, rounds, least_values, least_share)
    one = Window.partitionBy("row", "start").orderBy("as_kind")
    more = seen.filter("kind < 0").join(good, "pattern").withColumn("choice", F.row_number().over(one)).filter("choice = 1")
    more = more.groupBy("row").agg(F.collect_list(F.struct(F.col("as_kind").alias("kind"), "start", "end")).alias("more"))
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return found.join(more, "row", "left").select("doc_id", F.col("spans").alias("base_spans"), spans.alias("spans"))

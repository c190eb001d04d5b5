"""Main text of web pages, by a conditional random field over DOM blocks.

A page is read as the sequence of its leaf blocks. Each block has features
from the tags and classes of its ancestors and from its own text. A linear
chain of two states, main text or not, is trained on pages whose main text is
known or marked by the page itself, and the best path is found by Viterbi.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqflow.llm.batches import add_columns

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN_TAGS = frozenset("head script style noscript template title textarea select button option svg iframe object".split())
#: Tags that can stand in a head; any other one ends it, as text does.
HEAD_TAGS = frozenset("base link meta noframes noscript script style template title".split())
#: Tags that an opening tag closes, and where the search for them stops.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table article section div body nav footer aside main".split())
#: Tags and class words of page furniture.
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promoted promotion recommended related replies reply reviews share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription tags toolbar widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())
FEATURES = [
    "any", "aside_tag", "aside_word", "main_tag", "main_word", "paragraph", "heading", "item", "table", "many_links",
    "words_1_3", "words_4_15", "words_16_up", "ends_sentence", "rights",
]
#: Where training starts, and what decides if no page's main text is known or marked.
START = {"any": 0.5, "aside_tag": -4.0, "aside_word": -4.0, "main_tag": 2.0, "words_16_up": 1.0, "rights": -1.0}
TRAINING_PAGES = 300


class Blocks(HTMLParser):
    """Collects the leaf blocks of a page: text, ancestors, share of link text.

    Unclosed elements end where HTML ends them; a cut-off page is read to its end.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.found: list[tuple[str, list[tuple[str, frozenset[str]]], float]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, list(self.open), min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def pop_to(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.hidden -= tag in UNSEEN_TAGS
        del self.open[place:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.pop_to(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in BLOCK_TAGS:
            self.flush()
            ends = CLOSED_BY.get(tag, set()) | {"p"}
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in ends:
                    self.pop_to(place)
                elif self.open[place][0] in SCOPES:
                    break
        elif tag in ("br", "img"):
            self.parts.append(" ")
        if tag == "body":
            self.pop_to(0)
        if tag not in VOID_TAGS:
            words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, frozenset(re.findall(r"[a-z]+", words.lower()))))
            self.hidden += tag in UNSEEN_TAGS

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # HTML's own elements stay open in spite of the slash
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.pop_to(place)
                break

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data.strip())


def blocks(html: str | None) -> list[tuple[str, list[tuple[str, frozenset[str]]], float]]:
    reader = Blocks()
    reader.feed(html or "")
    if re.match("<[a-zA-Z/!?]", reader.rawdata):  # a tag or comment that the page's end cuts off
        reader.rawdata = ""
    reader.close()
    reader.flush()
    return reader.found


def features(block) -> list[bool]:
    text, above, links = block
    tags = {tag for tag, _ in above}
    words = frozenset().union(*(w for _, w in above)) if above else frozenset()
    n = text.count(" ") + 1
    return [
        True,
        bool(tags & ASIDE_TAGS),
        bool(words & ASIDE_WORDS),
        bool(tags & {"article", "main"}),
        bool(words & MAIN_WORDS),
        "p" in tags,
        bool(tags & {"h1", "h2", "h3", "h4", "h5", "h6"}),
        bool(tags & {"li", "dt", "dd"}),
        "table" in tags,
        links > 0.5,
        n <= 3,
        3 < n <= 15,
        n > 15,
        text[-1] in ".!?\"'”»",
        "©" in text,
    ]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of a page's log-likelihood, by the forward-backward algorithm.
    `weights` score state 1, `step` scores the change between two states."""
    n = len(x)
    score = np.c_[np.zeros(n), x @ weights]
    forward, backward = score.copy(), np.zeros((n, 2))
    for i in range(1, n):
        forward[i] += log_sum(forward[i - 1][:, None] + step, 0)
    for i in range(n - 2, -1, -1):
        backward[i] = log_sum(step + (score[i + 1] + backward[i + 1])[None, :], 1)
    total = log_sum(forward[-1], 0)
    share = np.exp(forward[:, 1] + backward[:, 1] - total)
    pairs = np.exp(forward[:-1, :, None] + step + (score[1:] + backward[1:])[:, None, :] - total).sum(axis=0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1], y[1:]), 1)
    return x.T @ (y - share), seen - pairs


def labels(found: list, x: np.ndarray, text: str | None) -> np.ndarray:
    """1 for each block of main text, else 0; all 0 if a page doesn't tell.

    Blocks are looked up in the page's known main `text`: short ones, which
    any text may hold by chance, as whole lines. Where the text is unknown or
    isn't on the page, an `article` or `main` element holds the main text,
    without the furniture in it.
    """
    lines = {" ".join(line.split()) for line in (text or "").splitlines()}
    whole = " ".join((text or "").split())
    y = np.array([b[0] in lines or (b[0].count(" ") > 2 and b[0] in whole) for b in found], int)
    if y.any():
        return y
    main, tag, word = (x[:, FEATURES.index(name)] == 1 for name in ("main_tag", "aside_tag", "aside_word"))
    return (main & ~tag & ~word).astype(int)


def train(
    pages: list[tuple[str, str | None]], passes: int = 12, rate: float = 0.3, decay: float = 0.01
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and state changes of the field, learned from pages, each with
    its main text if that is known. Each page is also shown without `article`
    and `main` tags, so that pages that lack them are judged by the other
    features."""
    main = FEATURES.index("main_tag")
    examples = []
    for html, text in pages:
        found = blocks(html)
        x = np.array([features(b) for b in found], float).reshape(-1, len(FEATURES))
        y = labels(found, x, text)
        if y.any() or x[:, main].any():
            bare = x.copy()
            bare[:, main] = 0
            examples += [(x, y), (bare, y)]
    start = np.array([START.get(name, 0.0) for name in FEATURES])
    weights, step = start.copy(), np.zeros((2, 2))
    past, past_step = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(passes):
        for x, y in examples:
            up, up_step = gradient(x, y, weights, step)
            up = up - decay * (weights - start)
            past, past_step = past + up**2, past_step + up_step**2
            weights, step = weights + rate * up / np.sqrt(past), step + rate * up_step / np.sqrt(past_step)
    return weights, step


def best_path(x: np.ndarray, weights: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The likeliest state of each block, by Viterbi."""
    scores = (x @ weights).tolist()
    (stay, enter), (leave, go_on) = step.tolist()
    out, main, back = 0.0, scores[0], []
    for score in scores[1:]:
        back.append((leave + main > stay + out, go_on + main >= enter + out))
        out, main = max(stay + out, leave + main), score + max(enter + out, go_on + main)
    state = [main > out]
    for to_out, to_main in reversed(back):
        state.append(to_main if state[-1] else to_out)
    return np.array(state[::-1])


def extract_text(pages: DataFrame, training_pages: int = TRAINING_PAGES, documents: DataFrame | None = None) -> DataFrame:
    """Append `text`, the main text of each page's whole `html`.

    Blocks keep their order and are joined by blank lines; white space inside
    a block is one space. Null, empty and text-free pages give an empty text.
    The field is trained on `training_pages` pages, chosen by a hash of
    `page_id`; it doesn't need more, having few weights. `documents` has the
    known main texts (`doc_id`, `text`); `pages` then has the `doc_id` that
    each page shows, or null.
    """
    ids = pages.select("page_id").filter("page_id is not null").distinct().orderBy(F.xxhash64("page_id")).limit(training_pages)
    chosen = [r.page_id for r in ids.collect()]
    number = F.lit(None).cast("long") if documents is None else F.col("doc_id")
    sample = pages.filter(F.col("page_id").isin(chosen)).select("html", number.alias("doc_id")).limit(2 * training_pages)
    shown = sample.collect() if chosen else []
    numbers = sorted({r.doc_id for r in shown if r.doc_id is not None})
    known = {}
    if numbers:
        texts = documents.filter(F.col("doc_id").isin(numbers)).groupBy("doc_id").agg(F.max("text").alias("text"))
        known = {r.doc_id: r.text for r in texts.collect()}
    weights, step = train([(r.html, known.get(r.doc_id)) for r in shown])

    def one(html: str | None) -> str:
        found = blocks(html)
        if not found:
            return ""
        kept = best_path(np.array([features(b) for b in found], float), weights, step)
        return "\n\n".join(b[0] for b, keep in zip(found, kept) if keep)

    def compute(batch):
        return {"text": pa.array([one(x) for x in batch.column("html").to_pylist()], pa.string())}

    return add_columns(pages, "html", compute, "text string")

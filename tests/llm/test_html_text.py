import random

import pytest

from souqflow.llm.html_text import blocks, extract_text
from tests.llm.texts import documents

SCHEMA = "page_id long, html string, text string"
SENTENCE = "This is a sentence of the article that a reader came for, &amp; it is long enough to be told apart."
SHOWN = SENTENCE.replace("&amp;", "&")


@pytest.fixture(scope="module")
def pages():
    """Pages that mark their article, made up with menus, adverts and footers."""
    rng = random.Random(2)
    texts = [t for _, t in documents(3, 60) if t and len(t.split()) > 30][:40]
    out = []
    for i, text in enumerate(texts):
        words = text.split()
        body = "".join(f"<p>{' '.join(words[k:k + 25])}.</p>" for k in range(0, min(200, len(words)), 25))
        menu = "".join(f"<li><a href=x>{w}</a></li>" for w in rng.sample(words, 5))
        out.append((i, f"<html><body><nav><ul>{menu}</ul></nav><div class=ad>{' '.join(words[:6])}.</div>"
                       f"<article><h1>{words[0]}</h1>{body}</article><footer>&copy; {words[1]}</footer></body></html>", ""))
    return out


def extracted(spark, pages, html):
    df = spark.createDataFrame([*pages, (999, html, "old")], SCHEMA)
    return extract_text(df).filter("page_id = 999").first().text


def test_article_without_furniture(spark, pages):
    html = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script><style>p{{}}</style></head><body>
      <header><a href=/>Site</a></header><nav>Home</nav><main><h1>A&nbsp;title</h1><p>{SENTENCE}<br>More\n of   it.
      <p>Unclosed <b>bold &#233;</b> text that goes on for a while, as texts do.<aside>Also read this.</aside>
      <div class="comments"><p>{SENTENCE}</p></div><form>Sign up<input></form></main><footer>Rights</footer>"""
    found = extracted(spark, pages, html)
    assert found == f"A title\n\n{SHOWN} More of it.\n\nUnclosed bold é text that goes on for a while, as texts do."


def test_page_that_marks_nothing(spark, pages):
    html = f"<div id='menu'>Home News</div><div><p>{SENTENCE}</p><p>{SENTENCE}</p></div><div class='cookie-notice'>We use cookies.</div>"
    assert extracted(spark, pages, html) == f"{SHOWN}\n\n{SHOWN}"
    assert extracted(spark, [], html) == f"{SHOWN}\n\n{SHOWN}"


def test_known_texts_train_pages_without_an_article(spark):
    """Made-up pages of plain div elements, whose link menus read like text."""
    menu = "".join(f"<div><a href=x>Read all of our many reports about the city and its people, part {i}.</a></div>" for i in range(4))
    texts = [(i, f"{SHOWN} Number {i}.\n{SHOWN} And more of {i}.") for i in range(30)]
    rows = [(i, menu + "".join(f"<div>{line}</div>" for line in text.split("\n")), "", i) for i, text in texts]
    pages = spark.createDataFrame([*rows, (99, rows[0][1], "", None)], f"{SCHEMA}, doc_id long")
    found = extract_text(pages, documents=spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.filter("page_id = 99").first().text == texts[0][1].replace("\n", "\n\n")
    assert "reports" in extract_text(pages).filter("page_id = 99").first().text


def test_odd_pages(spark, pages):
    for html in (None, "", "<html></html>", "<!-- x", "<script>x"):
        assert extracted(spark, pages, html) == ""
    assert len(extracted(spark, pages, f"<article><p>{SENTENCE * 2000}")) == len(SHOWN) * 2000
    article = f"<article><p>{SENTENCE}</p><svg/><p>{SENTENCE}</p></article>"
    for head in ("<head><title>T</title><link href=x>", "<head><noscript><img src=x>No</noscript><script>x</script>", "<head><head>"):
        assert extracted(spark, pages, f"<html>{head}{article}") == f"{SHOWN}\n\n{SHOWN}"
    assert [b[0] for b in blocks("<head><title>T</title> Text <b>goes</b> on")] == ["Text goes on"]
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [b[0] for b in blocks("<p>a<p>b</div>c<td>d<li>e")] == ["a", "b", "c", "d", "e"]

from pyspark.sql import functions as F

from souqflow.llm.url_reputation import host, host_reputation, judge_urls, path, with_levels

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]
PAGES = "page_id long, url string, host string"


def test_parts_and_rules(spark):
    rows = [
        ("https://A.Example.ORG/es/7?x=/#y", "a.example.org", "/es/7", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("ftp://É.net#a/b", "É.net", "", None, "allow"),
        ("x://a?b://c/d", "a", "", None, "allow"),
        ("no scheme.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)] + [(None, rows[0][0], "x")], PAGES)
    outcomes = spark.createDataFrame([], "host string, good int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, RULES).collect()}
    assert len(found) == len(rows) + 1
    assert [found[i] for i in range(len(rows))] == [r[1:] for r in rows]
    assert judge_urls(pages.limit(0), outcomes, RULES).count() == 0


def test_levels(spark):
    hosts = ["a.b.example.com", "shop.example.co.uk", "example.io", "localhost", "co.uk", ""]
    rows = with_levels(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert [(r.suffix, r.domain) for r in rows] == [
        ("com", "example.com"), ("co.uk", "example.co.uk"), ("io", "example.io"), ("localhost", "localhost"), ("uk", "co.uk"), ("", ""),
    ]


def test_public_suffixes(spark):
    suffixes = spark.createDataFrame([(s,) for s in ("jp", "ne.jp", "*.ck", "!www.ck", "kr", "or.kr")], "suffix string")
    wanted = {
        "a.shop.ne.jp": ("ne.jp", "shop.ne.jp"), "b.or.kr": ("or.kr", "b.or.kr"), "x.y.any.ck": ("any.ck", "y.any.ck"),
        "a.www.ck": ("ck", "www.ck"), "ne.jp": ("ne.jp", "ne.jp"), "a.b.co.uk": ("co.uk", "b.co.uk"), "": ("", ""),
    }
    rows = with_levels(spark.createDataFrame([(h,) for h in wanted], "host string"), suffixes).collect()
    assert {r.host: (r.suffix, r.domain) for r in rows} == wanted
    outcomes = [(f"h{i}.bad{i}.ne.jp", 0) for i in range(40) for _ in range(10)] + [(f"h{i}.com", 1) for i in range(40) for _ in range(10)]
    pages = spark.createDataFrame([(1, "http://h1.bad1.ne.jp/", "")], PAGES)
    assert judge_urls(pages, spark.createDataFrame(outcomes, "host string, good int"), [], suffixes=suffixes).first().verdict == "block"


def test_shares_shrink_towards_the_domain(spark):
    """A domain of bad hosts condemns a new host; one bad page alone doesn't."""
    outcomes = [(f"h{i}.bad.com", int(k == 0)) for i in range(40) for k in range(10)]
    outcomes += [(f"h{i}.good{i}.com", int(k > 1)) for i in range(60) for k in range(10)]
    outcomes = spark.createDataFrame(outcomes + [("h1.lone.com", 0)], "host string, good int")
    urls = ["http://new.bad.com/", "http://h1.good1.com/", "http://h1.lone.com/", "http://never.seen/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], PAGES)
    found = {r.page_id: r for r in judge_urls(pages, outcomes, []).collect()}
    assert [found[i].verdict for i in range(4)] == ["block", "allow", "allow", "allow"]
    assert found[0].good_share < 0.2 < found[2].good_share < found[1].good_share
    means = host_reputation(pages.select(host(F.col("url")).alias("host")), outcomes)
    assert means.filter("mean between 0 and 1 and weight > 0").count() == 4
    assert pages.select(path(F.col("url"))).first()[0] == "/"

"""URL filtering: fixed rules first, then the reputation of the host.

A host's share of good pages is estimated from labelled page outcomes by
empirical Bayes. Hosts have few labelled pages each, so their share is shrunk
towards that of their registered domain, which is shrunk towards its suffix,
and that towards all pages. How strongly follows from the data: the less the
members of a level differ, the stronger the pull. A page is blocked only when
the upper bound of its host's share is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqflow.llm.batches import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Second-level labels that form a suffix together with a country code, where no public suffix is given.
SECOND_LEVEL = "^(ac|co|com|edu|gov|net|org)$"


def host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased;
    empty for a null url or one without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path(url: Column) -> Column:
    """From the end of the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text and verdict; null where none does.

    A rule is (host, path prefix, verdict) and fits its host and all subdomains.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for at, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(prefix)
        name, verdict = F.when(fits, F.lit(at + prefix)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def with_levels(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add `suffix` and `domain` (the suffix and one more label) of `host`.

    `suffixes` has one column of public suffixes as publicsuffix.org writes
    them: `ne.jp`, `*.ck` for any label, `!www.ck` for an exception. The longest
    that fits counts. Other hosts' suffix is their last label, or two under a
    country code.
    """
    label = F.split("host", r"\.")
    double = (F.length(F.element_at(label, -1)) == 2) & (F.size(label) > 2) & F.try_element_at(label, F.lit(-2)).rlike(SECOND_LEVEL)
    last = lambda short: F.when(double, F.substring_index("host", ".", -short - 1)).otherwise(F.substring_index("host", ".", -short))
    levels = hosts.select("*", last(1).alias("suffix"), last(2).alias("domain"))
    if suffixes is None:
        return levels
    # A host name has 127 labels at most.
    ends = hosts.select("host", F.explode(F.sequence(F.lit(1), F.least(F.size(label), F.lit(127)))).alias("n")).distinct()
    end, rest = F.expr("substring_index(host, '.', -n)"), F.expr("substring_index(host, '.', 1 - n)")
    forms = [(end, F.col("n"), False), (F.concat(F.lit("*."), rest), F.col("n"), False), (F.concat(F.lit("!"), end), F.col("n") - 1, True)]
    forms = F.array(*[F.struct(rule.alias("rule"), F.lit(wins).alias("wins"), n.alias("n")) for rule, n, wins in forms])
    fits = ends.select("host", F.explode(forms).alias("x")).join(suffixes.toDF("rule").distinct(), F.col("x.rule") == F.col("rule"))
    longest = fits.groupBy("host").agg(F.max(F.struct("x.wins", "x.n")).alias("best")).select("host", F.col("best.n").alias("_n"))
    return levels.join(longest, "host", "left").select(
        *hosts.columns,
        F.coalesce(F.expr("substring_index(host, '.', -_n)"), "suffix").alias("suffix"),
        F.coalesce(F.expr("substring_index(host, '.', -_n - 1)"), "domain").alias("domain"),
    )


def _pull(groups: DataFrame, parent: str) -> float:
    """Prior strength of a level, in pages, by the method of moments: `good`
    and `n` per group against the parent's mean."""
    mean = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.col(parent)))
    row = groups.agg(
        F.sum((F.col("good") - F.col("n") * mean) ** 2 / (F.col("n") * mean * (1 - mean))).alias("spread"),
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
    ).first()
    if not row.groups or row.n <= row.groups:
        return 10.0
    alike = (row.spread - row.groups) / (row.n - row.groups)  # correlation of pages within a group
    alike = min(0.9, max(0.001, alike))
    return (1 - alike) / alike


def host_reputation(hosts: DataFrame, outcomes: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior of each distinct `host` in `hosts`: `mean` share of good pages
    and `weight` (in pages). `outcomes` has `host` and `good` (0 or 1) per
    labelled page. Without outcomes every host gets mean 0.5."""
    counts = with_levels(outcomes.groupBy("host").agg(F.sum("good").cast("double").alias("good"), F.count("good").alias("n")), suffixes)
    good, n = counts.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    every = {"mean": F.lit((good + 1) / (n + 2)), "weight": F.lit(float(n + 2))}
    above = counts.withColumns(every)
    out = with_levels(hosts.select("host").distinct(), suffixes).withColumns(every)
    for level in ("suffix", "domain", "host"):
        groups = above.groupBy(level).agg(
            F.sum("good").alias("good"), F.sum("n").alias("n"), F.first("mean").alias("prior"), F.first("weight").alias("known")
        )
        strength = _pull(groups, "prior")
        # A parent can't be more certain than the pages it has seen.
        pull = F.least(F.lit(strength), F.col("known"))
        posterior = groups.select(
            level, ((F.col("good") + pull * F.col("prior")) / (F.col("n") + pull)).alias("new"), (F.col("n") + pull).alias("pages")
        )
        above = above.join(posterior, level).withColumns({"mean": F.col("new"), "weight": F.col("pages")}).drop("new", "pages")
        out = out.join(posterior, level, "left").withColumns(
            {"mean": F.coalesce("new", "mean"), "weight": F.coalesce("pages", F.least(F.lit(strength), "weight"))}
        )
        out = out.drop("new", "pages")
    return out.select("host", "mean", "weight")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[tuple[str, str, str]],
    least_good: float = 0.5,
    deviations: float = 2.0,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `good_share` of every page.

    Where no rule fits, a page is blocked if its host's share of good pages
    lies below `least_good` even `deviations` standard deviations up.
    `suffixes` are the public suffixes, as in `with_levels`.
    """
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    upper = F.col("mean") + deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    # Written first: a busy host's pages can then be split in the join.
    known = Scratch(pages.sparkSession, "url_reputation").keep(host_reputation(parsed, outcomes, suffixes))
    judged = parsed.join(known, "host")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    method = F.when(upper < least_good, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, method).alias("verdict"), F.col("mean").alias("good_share")
    )

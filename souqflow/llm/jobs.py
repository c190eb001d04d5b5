"""Each job applies one operator to the tables in a folder: (spark, data_dir).

The operators return their real outputs (texts, spans, groups); the jobs add
digests of them, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.llm import byte_bpe, decontaminate, html_text, language, lexical, lines, nearest, personal_data, phrases, quality, sharding, simhash
from souqflow.llm import url_reputation as urls
from souqflow.llm.batches import table

#: Hosts with their subdomains, and path prefixes, that are allowed or blocked whatever their reputation.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _bucket(doc_id: str, of: int):
    """A stable bucket of an id, for held-out rows."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(of))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold windows of ten words of which benchmark items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, table(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(leak_spans, 0L, (n, x) -> n + x.last - x.first + 1)")
    return found.select(
        "doc_id",
        F.col("leak_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leak_spans") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines found in three or more
    documents stay only in the one with the largest id."""
    cleaned = lines.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over three-word shingles, at most three bits apart."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded bytes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, byte_bpe.rank_file(), decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(_bucket("doc_id", 3) == 1, F.lit(False))
    scored = quality.score_documents(docs, labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _document_number(url: Column) -> Column:
    """The number of the document that a page shows, which ends its url; null without one."""
    return F.regexp_extract(urls.path(url), r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("long")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    A page's url ends with the number of the document it shows. Where that
    document is labelled, the page counts as good if the document has good
    quality and isn't toxic.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    marks = table(spark, data_dir, "labels").filter("quality is not null").groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("good")
    )
    numbered = pages.select(urls.host(F.col("url")).alias("host"), _document_number(F.col("url")).alias("doc_id"))
    outcomes = numbered.filter("doc_id is not null").join(marks, "doc_id")
    return urls.judge_urls(pages, outcomes.select("host", "good"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of the profiles."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_bucket("doc_id", 4) == 2, F.lit(False))
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold emails, IP addresses, card and phone numbers, and secrets."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, [*personal_data.KINDS, "secret"]))

    def listed(spans: str):
        one = lambda x: F.concat_ws(":", F.get(names, x.kind), x.start.cast("string"), x.end.cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    counts = [
        F.expr(f"size(filter(base_spans, x -> x.kind = {kind}))").cast("long").alias(f"n_{name}")
        for kind, name in enumerate(personal_data.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.RotatedCodes(table(spark, data_dir, "embeddings")).search(F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, learned from pages whose url names the document they show."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html", _document_number(F.col("url")).alias("doc_id"))
    pages = html_text.extract_text(pages, documents=table(spark, data_dir, "documents").select("doc_id", "text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(table(spark, data_dir, "documents").select("text", "lang"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    docs = table(spark, data_dir, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    # The text itself needn't move; its size, digest and group are known at the scan.
    placed = sharding.shard_documents(docs.select("doc_id", "text", crc))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

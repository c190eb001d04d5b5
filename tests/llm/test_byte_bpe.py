import random

import tiktoken
from pyspark.sql import functions as F

from souqflow.llm import byte_bpe
from souqflow.llm.byte_bpe import SPLIT, decode, encode, rank_file, read_ranks
from tests.llm.texts import SCHEMA, documents


def test_ids_equal_tiktoken_and_decode_to_the_text(spark):
    rng = random.Random(8)
    odd = "\t\n\r\x1c\x85\xa0 　 '  aZé1٠½中😀̀.-_<|endoftext|>"
    rows = documents() + [(1000 + i, "".join(rng.choices(odd, k=60))) for i in range(300)] + [(1, "<|endoftext|>it's")]
    ranks = read_ranks(rank_file())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("token_ids", F.lit("replaced")).repartition(3)
    both = encode(docs, rank_file(), decoded="at_once")
    for row in decode(both, rank_file()).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == bytes(row.at_once).decode() == (row.text or "")


def test_a_full_memory_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_BYTES", 1000)
    monkeypatch.setattr(byte_bpe, "TEXT_AT_ONCE", 2000)
    monkeypatch.setattr(byte_bpe, "WORDS_AT_ONCE", 100)
    docs = spark.createDataFrame(documents(), SCHEMA).coalesce(1)
    for row in decode(encode(docs, rank_file()), rank_file()).collect():
        assert bytes(row.decoded).decode() == (row.text or "")


def test_empty_table(spark):
    assert decode(encode(spark.createDataFrame([], SCHEMA), rank_file()), rank_file()).count() == 0

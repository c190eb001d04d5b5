import string
from collections import defaultdict

from souqflow.llm.lines import LineIndex, drop_repeated_lines
from tests.llm.texts import SCHEMA, documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    line = line.strip(" \t\n\v\f\r").translate(LOWER)
    return line if len(line) >= 20 else None


def expected(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and key(line):
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        drop = lambda x: doc is not None and key(x) and len(holders[key(x)]) >= 3 and doc != max(holders[key(x)])
        kept = [x for x in lines if not drop(x)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def cleaned(df):
    return sorted(map(tuple, df.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)


def test_matches_brute_force(spark):
    rows = documents()
    result = expected(rows)
    assert sum(x[3] for x in result) > 20
    assert cleaned(drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))) == result


def test_removal_undoes_an_addition(spark):
    rows = [x for x in documents(9) if x[0] is not None and x[1] is not None]
    first, second = [x for x in rows if x[0] % 2], [x for x in rows if not x[0] % 2]
    index = LineIndex(spark)
    index.add(spark.createDataFrame(first, SCHEMA))
    index.add(spark.createDataFrame(second, SCHEMA))
    assert cleaned(index.clean(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
    index.remove(spark.createDataFrame([(x[0],) for x in second], "doc_id long"))
    assert cleaned(index.clean(spark.createDataFrame(first, SCHEMA))) == expected(first)


def test_filters_too_large_to_send_to_all(spark, monkeypatch):
    """With one shard and with many, the filters still rule out most lines."""
    monkeypatch.setattr("souqflow.llm.lines.FILTER_BYTES", 0)
    rows = documents()
    for keys in (1 << 17, 2):
        monkeypatch.setattr("souqflow.llm.lines.KEYS_PER_FILTER", keys)
        index = LineIndex(spark)
        index.add(spark.createDataFrame(rows, SCHEMA))
        assert cleaned(index.clean(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
        references = index.references.select("high", "low", "doc_id")
        repeated = references.join(index.repeated, ["high", "low"], "left_semi").count()
        assert repeated <= index._likely_repeated(references).count() < references.count()
    assert index.shards > 1


def test_shards_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr("souqflow.llm.lines.KEYS_PER_FILTER", 2)
    rows = [x for x in documents(9) if x[0] is not None and x[1] is not None]
    first = {x[0] for x in rows[:2]}
    index = LineIndex(spark)
    index.add(spark.createDataFrame([x for x in rows if x[0] in first], SCHEMA))
    assert index.shards == 1
    index.add(spark.createDataFrame([x for x in rows if x[0] not in first], SCHEMA))
    assert index.shards > 2
    assert cleaned(index.clean(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(i, "the same rather long line", "x", i) for i in range(4)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string, n_lines int"))
    assert out.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(0, ""), (1, ""), (2, ""), (3, "the same rather long line")]

import string

import numpy as np
import xxhash

from souqflow.llm.components import roots
from souqflow.llm.batches import Scratch
from souqflow.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from tests.llm.texts import SCHEMA, documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = (text or "").translate(LOWER).split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(prints, max_bits=3):
    """Smallest index linked to each fingerprint, comparing all pairs."""
    parent = list(range(len(prints)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        near = np.bitwise_count(prints[i + 1 :] ^ a) <= max_bits
        for j in np.flatnonzero(near) + i + 1:
            x, y = find(i), find(int(j))
            parent[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_groups_match_all_pairs(spark):
    rows = documents()
    prints = np.array([fingerprint(t) for _, t in rows], np.int64)
    group = components(prints.view(np.uint64))
    least = {}
    for g, (doc, _) in zip(group, rows):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    wanted = sorted(((d, int(p), least.get(g)) for (d, _), p, g in zip(rows, prints, group)), key=str)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == wanted
    assert len({x[2] for x in wanted}) < len(rows) - 10


def test_links_of_clusters_and_chains(spark):
    """Random fingerprints, a dense cluster, and a chain of steps of three bits."""
    rng = np.random.default_rng(3)
    values = list(rng.integers(0, 2**64, 2000, np.uint64))
    centre = values[0]
    values += [centre ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3, np.uint64)) for _ in range(1500)]
    for i in range(20):
        values.append(values[-1] ^ np.uint64(7 << 3 * i))
    values = np.unique(np.array(values, np.uint64))
    rng.shuffle(values)
    wanted = components(values)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "p long")
    root = {r.node: r.root for r in roots(near_links(df), Scratch(spark, "test")).collect()}
    found = [root.get(int(v), int(v)) for v in values.view(np.int64)]
    pairs = set(zip(found, wanted))
    assert len(pairs) == len(set(found)) == len(set(wanted))


def test_one_document_of_each_group_stays(spark):
    text = "a text that is long enough to be told apart from the other one"
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (5, "something else entirely", 3), (None, text, 4)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_keep_one_row_whatever_its_id(spark):
    """An id shared by different texts, and copies without an id."""
    one, two, three = (f"{x} starts a text that is about {x} and about nothing else but {x}" for x in ("rain", "corn", "iron"))
    rows = [(1, one), (1, two), (4, two), (None, three), (None, three), (None, three + "\n"), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").strip()) for r in kept) == [(0, ""), (0, three), (1, two), (1, one)]

"""CSV records with quotes and line breaks, for one split and for many."""

import csv
import random

import pyarrow as pa
import pytest

from souqflow.config import NA_TOKENS
from souqflow.schemas import RAW_SCHEMAS
from souqflow.sources.csv_records import _places, _split_totals, read_csv_records
from souqflow.sources.raw import read_raw


def write(path, rows, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=ending).writerows(rows)


@pytest.fixture(params=[200, 1 << 27], ids=["many splits", "one split"])
def split_bytes(request, spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_fields_and_positions_survive_quotes_line_breaks_and_splits(spark, tmp_path, split_bytes, ending):
    rng = random.Random(5)
    # Made-up cells, with everything that makes a writer quote them.
    cells = ["plain", 'Du "bai", x', "two\nlines", '"', '""', "\n\n", ",", " padded ", "", "é\n\"é\"\n", "a\r\nb", "x" * 90]
    rows = [[str(i), *rng.choices(cells, k=3)] for i in range(400)]
    folder = tmp_path / "table.csv"
    folder.mkdir()
    for part, at in enumerate(range(0, 400, 150)):
        write(folder / f"part-{part}.csv", [["id", "a", "b", "c"], *rows[at : at + 150]], ending)
    found = read_csv_records(spark, str(folder)).orderBy("_row").collect()
    assert [r._row for r in found] == list(range(400))
    assert [[r.id, r.a, r.b, r.c] for r in found] == [[x or None for x in row] for row in rows]


def test_blank_lines_are_no_records(spark, tmp_path, split_bytes):
    (tmp_path / "t.csv").write_text('a,b\n\n1,"x\n\ny"\n\n\n2,z\n\n')
    found = read_csv_records(spark, str(tmp_path / "t.csv")).orderBy("_row").collect()
    assert [tuple(r) for r in found] == [("1", "x\n\ny", 0), ("2", "z", 1)]


def test_a_split_is_summed_up_before_it_leaves_the_worker():
    lines = pa.RecordBatch.from_pydict({"file": ["f"] * 4, "block": [0, 0, 9, 9], "value": ["a", "b", '"c', 'd"']})
    found = [tuple(r.values()) for batch in _split_totals([lines]) for r in batch.to_pylist()]
    assert found == [("f", 0, 0, 2, 0, 0), ("f", 9, 2, 1, 1, 2)]


def test_only_splits_with_records_of_several_lines_are_read_for_them(spark, tmp_path):
    write(tmp_path / "t.csv", [["a", "b"], *[[i, "two\nlines" if i == 50 else 'a "b"'] for i in range(100)]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        scan = spark.read.text(str(tmp_path / "t.csv"))
        scan = scan.selectExpr("_metadata.file_path _file", "_metadata.file_block_start _block", "value")
        cut = [r._cut for r in _places(scan).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(cut) > 5 and 1 <= sum(cut) <= 2


def test_missing_value_tokens_are_null_in_every_type(spark, tmp_path):
    names = RAW_SCHEMAS["sales"].names
    tokens = [[token] * len(names) for token in NA_TOKENS]
    kept = ["NaT", "na", " NULL", "S", "C", "3.0", "1e2", "5", "Paid", "True"]
    write(tmp_path / "sales_raw.csv", [names, *tokens, kept])
    *nulls, row = read_raw(spark, str(tmp_path), "sales", fmt="csv").orderBy("_row").collect()
    assert len(nulls) == len(NA_TOKENS) and all(x is None for r in nulls for x in r[:-1])
    assert tuple(row) == ("NaT", "na", " NULL", "S", "C", 3, 100.0, 5.0, "Paid", True, len(NA_TOKENS))

"""Raw exports as CSV: declared schema and export positions across files and splits."""

import os

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from souqflow.sources.raw import read_raw


def test_csv_positions_and_values_survive_splits(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/sales_raw.parquet")
    folder = tmp_path / "sales_raw.csv"
    os.makedirs(folder)
    step = 9000
    for i in range(0, table.num_rows, step):
        pacsv.write_csv(table.slice(i, step), str(folder / f"part-{i // step:03d}.csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        csv = read_raw(spark, str(tmp_path), "sales", fmt="csv")
        got = csv.select("_row", "order_id", "qty").orderBy("_row").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r._row for r in got] == list(range(table.num_rows))
    assert [r.order_id for r in got] == table.column("order_id").to_pylist()
    assert [r.qty for r in got] == table.column("qty").to_pylist()


def test_parquet_positions_across_files(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/sales_raw.parquet")
    folder = tmp_path / "sales_raw.parquet"
    os.makedirs(folder)
    step = 7000
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), str(folder / f"part-{i // step:03d}.parquet"), row_group_size=1500)
    got = read_raw(spark, str(tmp_path), "sales").select("_row", "order_id").orderBy("_row").collect()
    assert [r._row for r in got] == list(range(table.num_rows))
    assert [r.order_id for r in got] == table.column("order_id").to_pylist()

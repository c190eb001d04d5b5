"""Column profiles of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_table(df: DataFrame, table_name: str, schema: T.StructType) -> DataFrame:
    """One row per declared column: SQL type, rows, nulls and distinct non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"_d{i}"))
    agg = df.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
                F.col(f"_d{i}").cast("long").alias("distinct_count"),
            )
            for i, f in enumerate(schema.fields)
        ]
    )
    return agg.select(F.col("_rows").cast("long").alias("row_count"), F.inline(per_col)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
    )


def profile_tables(tables: dict[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [profile_table(df, name, schema) for name, (df, schema) in tables.items()],
    )

"""Convert unvalidated DataFrames, such as CSV files read as strings, into staged inserts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, monotonically_increasing_id

from tillframe.model import STAGED_SCHEMA
from tillframe.operators.running import with_row_number
from tillframe.session import materialize


def stage_tables(raw_tables: Mapping[str, DataFrame], sent_at: datetime) -> DataFrame:
    """Return one staged insert per row of each input table, ready for validation or loading.

    Inputs may omit the primary key and columns with defaults. DataFrames are unordered, so
    inserts are numbered in value order to keep generated keys independent of partitioning.
    """

    def build_inserts(table_name: str, df: DataFrame) -> DataFrame:
        string_columns = [df[column].cast("string") for column in df.columns]
        return df.select(
            lit(table_name).alias("target_table"),
            lit(df.columns).alias("column_names"),
            array(*string_columns).alias("column_values"),
        )

    # "arrival" is only a tiebreaker, so large groups of duplicates can be split across partitions.
    inserts = reduce(
        DataFrame.union, [build_inserts(name, df) for name, df in raw_tables.items()]
    )
    materialized = materialize(
        inserts.withColumn("arrival", monotonically_increasing_id()), "raw"
    )
    numbered = with_row_number(
        materialized, ["target_table", "column_values", "arrival"], "row_no"
    )
    return numbered.withColumn("sent_at", lit(sent_at)).select(STAGED_SCHEMA.names)

"""Schema-aware helpers to select, union, join and deduplicate DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.types import DataType, StringType, StructField, StructType

from footfall.functions.columns import ColumnOrName, quoted

Condition = Column | str | None


def where(df: DataFrame, condition: Condition) -> DataFrame:
    """Filter by an optional condition, given as a Column or a SQL string."""
    return df if condition is None else df.where(condition)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).where(lit(False))


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in `excluded`, matched case-insensitively."""
    excluded_names = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_names]


def select_all(
    df: DataFrame, *, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in `exclude`, adding a prefix and a suffix to their names."""
    columns = columns_except(df, exclude)
    return df.select(
        *(col(quoted(name)).alias(f"{prefix}{name}{suffix}") for name in columns)
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return df.withColumns(
        {name: nullif(col(quoted(name)), lit("")) for name in string_columns}
    )


def deduplicate(
    df: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order, with all columns. Null keys compare equal.

    Spark plans this as a window group limit applied before the shuffle, so each task shuffles only
    one row even for a heavily duplicated key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_labels(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending `label_column` with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def union_tables(
    tables: Mapping[str, DataFrame],
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, DataType | str] | None = None,
    source_column: str | None = "source_relation",
    condition: Condition = None,
) -> DataFrame:
    """Union tables with different schemas, matching column names case-insensitively.

    Args:
        include: Keep only these columns.
        exclude: Keep all but these columns.
        column_types: Types to cast to. Other columns use the type from the first table they are in.
        source_column: Column for each row's source table name, or None to omit it.
        condition: A filter applied to every table.
    """
    if include and exclude:
        raise ValueError("Give columns to include or columns to exclude, not both")
    included_names = {name.lower() for name in include}
    fields: dict[str, StructField] = {}
    for df in tables.values():
        for name in columns_except(df, exclude):
            if not included_names or name.lower() in included_names:
                fields.setdefault(name.lower(), df.schema[name])
    if not fields:
        raise ValueError("There are no columns to stack")
    overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    def align_schema(df: DataFrame) -> DataFrame:
        columns_by_name = {name.lower(): col(quoted(name)) for name in df.columns}
        return where(df, condition).select(
            *(
                columns_by_name.get(key, lit(None))
                .cast(overrides.get(key, field.dataType))
                .alias(field.name)
                for key, field in fields.items()
            )
        )

    aligned = {name: align_schema(df) for name, df in tables.items()}
    return (
        union_with_labels(source_column, aligned)
        if source_column
        else union_all(aligned.values())
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same names."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def scalar_subquery(df: DataFrame, default: object = None) -> Column:
    """Return a one-row, one-column query as a scalar subquery, using `default` if empty or null."""
    return df.scalar() if default is None else coalesce(df.scalar(), lit(default))

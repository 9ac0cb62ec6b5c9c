"""Read externally written files in place as typed tables, based on a source definition.

Each definition compiles to one SQL query over raw scans of its directories. `read_external` runs
the query and `register_external_tables` saves it as a view, so both return the same rows. As with
all Spark readers, files whose names start with an underscore or a dot are treated as hidden.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    from_json,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from footfall.functions.columns import deduplicate_column_names, quoted
from footfall.functions.parsing import STRICT_JSON, is_json_object
from footfall.operators.relations import union_all
from footfall.sources import json_files
from footfall.sources.lines import relative_file_path
from footfall.sources.tables import matches_like_pattern
from footfall.storage import filesystem

_FILE_METADATA_PROJECTION = (
    "_metadata.file_path AS _uri",
    "_metadata.file_block_start AS _block",
    "*",
)
_RAW_SUFFIX = "_files_"

# Creates a raw scan from (directory, format, schema, options) and returns it as a SQL relation.
_Scanner = Callable[[str, str, str, Mapping[str, str]], str]


@dataclass(frozen=True)
class ExternalSource:
    """The location and reader configuration of a table's files in a landing directory.

    Attributes:
        name: The table name.
        file_format: A Spark file format, such as 'csv', 'json' (one object per line) or 'parquet'.
        fields: The data schema as DDL. If None, it is inferred; a JSON source then has exactly
            one column for each key found by `json_files.infer_columns`, and no others.
        locations: Subdirectories of the landing directory. Those without files yet are skipped.
        file_pattern: A glob for the file names.
        options: Spark reader options.
        partitions: The name and type of each Hive-style (NAME=VALUE) partition column. Filters on
            these columns benefit from partition pruning.
        computed: Returns columns derived from the fields and `file_path`. They may replace fields.
        shown: Output columns, as SQL over `file_path`, fields, partitions and computed columns.
        keeps_blank_lines: Spark's CSV reader skips lines of only spaces or tabs, even as a header.
            If True, they are treated like any other line, at the cost of a second, cheap scan.
    """

    name: str
    file_format: str
    fields: str | None = None
    locations: Sequence[str] = (".",)
    file_pattern: str = "*"
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, str] = field(default_factory=dict)
    computed: Callable[[], Mapping[str, Column]] = dict
    shown: Sequence[str] = ("*",)
    keeps_blank_lines: bool = False

    def with_partitions(self, data_schema: str) -> str:
        """Append the partition columns to a DDL schema."""
        partition_fields = (
            f"{quoted(name)} {dtype}" for name, dtype in self.partitions.items()
        )
        return ", ".join([data_schema, *partition_fields])


def read_external(
    spark: SparkSession, landing: str, source: ExternalSource
) -> DataFrame:
    """Read all of a source's files. The `file_path` column is relative to `landing`."""
    with ExitStack() as cleanup:

        def create_raw_view(
            path: str, fmt: str, schema: str, options: Mapping[str, str]
        ) -> str:
            view_name = f"files_{uuid.uuid4().hex}"
            raw_df = spark.read.load(path, fmt, schema, **options)
            raw_df.selectExpr(*_FILE_METADATA_PROJECTION).createTempView(view_name)
            cleanup.callback(spark.catalog.dropTempView, view_name)
            return view_name

        return spark.sql(
            _build_source_query(spark, landing, source, create_raw_view)[0]
        )


def register_external_tables(
    spark: SparkSession,
    landing: str,
    sources: Sequence[ExternalSource],
    *,
    select: str = "%",
    full_refresh: bool = False,
) -> dict[str, str]:
    """Register sources in the catalog without copying, modifying or deleting any files.

    Each source becomes a view over external tables, named NAME_files_..., for its directories.

    Args:
        select: A LIKE pattern for the names of the sources to register.
        full_refresh: Recreate existing tables. Required after a source definition changes.

    Returns:
        The action taken for each selected source: 'create' if its table was missing, 'replace'
        on a full refresh, or otherwise 'refresh', which picks up new files and directories.
    """
    actions = {}
    for source in sources:
        if not matches_like_pattern(source.name, select):
            continue
        if not spark.catalog.tableExists(source.name):
            actions[source.name] = "create"
        else:
            actions[source.name] = "replace" if full_refresh else "refresh"
        if actions[source.name] != "refresh":
            unregister_external_table(spark, source.name)
        _register_source(spark, landing, source)
    return actions


def unregister_external_table(spark: SparkSession, name: str) -> None:
    """Drop a source's view and external tables, if they exist, without deleting its files."""
    name_regex = re.compile(
        f"{re.escape(name)}({_RAW_SUFFIX}[0-9a-f]{{32}})?", re.IGNORECASE
    )
    tables = spark.catalog.listTables(pattern=f"{name}*")
    for table in sorted(tables, key=lambda table: table.name):
        if table.isTemporary or not name_regex.fullmatch(table.name):
            continue
        if table.tableType not in ("VIEW", "EXTERNAL"):
            raise ValueError(
                f"{table.name} is not an external table; dropping it would lose data"
            )
        spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {quoted(table.name)}"
        )


def profile_table(
    spark: SparkSession, name: str, *, count_distinct: bool = True
) -> DataFrame:
    """Return each column's type and row, non-null and distinct counts for a registered source.

    Inferred JSON columns are reported under their original key, and nested types as 'struct' or
    'array'.
    """
    df = spark.table(name)
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    null_count = lit(None).cast("long")

    def profile_column(column: str, schema_field: StructField) -> Column:
        nested_types = {MapType: "struct", StructType: "struct", ArrayType: "array"}
        dtype = nested_types.get(
            type(schema_field.dataType), schema_field.dataType.simpleString()
        )
        labels = name, schema_field.metadata.get("comment", schema_field.name), dtype
        distinct_count = F.count_distinct(column) if count_distinct else null_count
        return struct(*map(lit, labels), count("*"), count(column), distinct_count)

    profiles = array(*map(profile_column, renamed_df.columns, df.schema)).cast(
        "array<struct<table_name string, column_name string, data_type string, "
        "row_count long, value_count long, distinct_count long>>"
    )
    return renamed_df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _register_source(spark: SparkSession, landing: str, source: ExternalSource) -> None:
    def create_raw_table(
        path: str, fmt: str, schema: str, options: Mapping[str, str]
    ) -> str:
        table_name = (
            source.name
            + _RAW_SUFFIX
            + uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{fmt}").hex
        )
        # Spark ignores the file pattern for catalog-managed partitions, so rely on partition
        # discovery from the directory names instead.
        if not spark.catalog.tableExists(table_name):
            table_schema = spark.read.load(path, fmt, schema, **options).schema
            spark.catalog.createTable(table_name, path, fmt, table_schema, **options)
        spark.catalog.refreshTable(table_name)
        return f"(SELECT {', '.join(_FILE_METADATA_PROJECTION)} FROM {table_name})"

    query, json_keys = _build_source_query(
        spark, filesystem.full_uri(spark, landing), source, create_raw_table
    )
    column_keys = zip(deduplicate_column_names(json_keys), json_keys)
    column_defs = (
        f"{quoted(name)} COMMENT {_column_to_sql(lit(key))}"
        for name, key in column_keys
    )
    column_clause = f"({', '.join(column_defs)})" if json_keys else ""
    spark.sql(f"CREATE OR REPLACE VIEW {source.name} {column_clause} AS {query}")


def _build_source_query(
    spark: SparkSession, landing: str, source: ExternalSource, scanner: _Scanner
) -> tuple[str, list[str]]:
    """Return the SQL query for a source, and the JSON keys of its columns if they were inferred."""
    listing_options = {"pathGlobFilter": source.file_pattern}
    listing_options["recursiveFileLookup"] = str(not source.partitions)
    paths = [f"{landing}/{location}" for location in source.locations]
    paths = [path for path in paths if _has_files(spark, path, source.file_pattern)]

    def build_scan_sql(fmt: str, data_schema: str, options: Mapping[str, str]) -> str:
        schema = source.with_partitions(data_schema)
        if paths:
            scans = (
                scanner(path, fmt, schema, {**listing_options, **options})
                for path in paths
            )
            return f"({' UNION ALL '.join(f'SELECT * FROM {scan}' for scan in scans)})"
        return f"(SELECT inline(array() :: array<struct<_uri string, _block long, {schema}>>))"

    file_columns = ", ".join(["_uri", *map(quoted, source.partitions)])
    if source.file_format == "json":
        # Read as text: Spark's JSON reader also accepts arrays and objects with trailing text.
        lines_sql = build_scan_sql("text", "line string", {})
        records_sql = f"(SELECT * FROM {lines_sql} WHERE {_column_to_sql(is_json_object('line'))})"
        if source.fields is None:
            return _with_inferred_keys(spark, records_sql)
        record = from_json("line", source.fields, {**STRICT_JSON, **source.options})
        query = f"SELECT {file_columns}, {_column_to_sql(record)} AS record FROM {records_sql}"
    else:
        data_schema = source.fields or _infer_fields(
            spark, paths, source, listing_options
        )
        record = struct(*map(quoted, StructType.fromDDL(data_schema).names))
        raw_sql = build_scan_sql(source.file_format, data_schema, source.options)
        query = (
            f"SELECT {file_columns}, {_column_to_sql(record)} AS record FROM {raw_sql}"
        )
        if source.keeps_blank_lines:
            skipped_sql = _build_skipped_lines_query(
                build_scan_sql("text", "line string", {}), file_columns, source
            )
            record = from_csv("line", data_schema, dict(source.options))
            query += f" UNION ALL SELECT {file_columns}, {_column_to_sql(record)} FROM ({skipped_sql})"

    file_path_sql = (
        f"{_column_to_sql(relative_file_path(spark, landing, '_uri'))} AS file_path"
    )
    base_columns = ", ".join(
        [file_path_sql, "record.*", *map(quoted, source.partitions)]
    )
    query = f"SELECT {base_columns} FROM ({query})"
    select_exprs = {name: quoted(name) for name in spark.sql(query).columns}
    for name, expr in source.computed().items():
        select_exprs[name] = f"{_column_to_sql(expr)} AS {quoted(name)}"
    query = f"SELECT {', '.join(select_exprs.values())} FROM ({query})"
    return f"SELECT {', '.join(source.shown)} FROM ({query})", []


def _with_inferred_keys(spark: SparkSession, records_sql: str) -> tuple[str, list[str]]:
    types = json_files.collect_column_types(
        json_files.infer_columns(spark.sql(records_sql))
    )
    parsed_sql = f"SELECT {_column_to_sql(json_files.parse_record('line', types))} AS record FROM {records_sql}"
    alias_clause = (
        f"AS inferred({', '.join(map(quoted, deduplicate_column_names(types)))})"
        if types
        else ""
    )
    return f"SELECT * FROM (SELECT record.* FROM ({parsed_sql})) {alias_clause}", list(
        types
    )


def _infer_fields(
    spark: SparkSession,
    paths: Sequence[str],
    source: ExternalSource,
    listing_options: Mapping[str, str],
) -> str:
    """Infer the merged data schema of all directories and return it as DDL."""
    if not paths:
        raise FileNotFoundError(f"{source.name} has no files to infer its columns from")
    reader = spark.read.options(**listing_options, **source.options)
    dfs = [
        reader.load(path, source.file_format).drop(*source.partitions) for path in paths
    ]
    return union_all(dfs).schema.toDDL()


def _build_skipped_lines_query(
    lines_sql: str, file_columns: str, source: ExternalSource
) -> str:
    """Build a query for the non-empty lines that Spark's CSV reader skips, excluding headers.

    The reader skips blank lines, and if a file starts with one, it uses the first non-blank line
    as the header.
    """
    is_blank = _column_to_sql(col("line").rlike(r"\A[\x00-\x20]*\z"))
    has_header = source.options.get("header", "false")
    return f"""
        SELECT {file_columns}, explode(filter(
            CASE WHEN {has_header} AND _block = 0 AND starts_blank
                 THEN array_append(slice(blanks, 2, size(blanks)), first_filled)
                 ELSE blanks END,
            line -> line != ''
        )) AS line
        FROM (
            SELECT {file_columns}, _block, first({is_blank}) AS starts_blank,
                   first(line) FILTER (WHERE NOT {is_blank}) AS first_filled,
                   collect_list(line) FILTER (WHERE {is_blank}) AS blanks
            FROM {lines_sql} GROUP BY {file_columns}, _block
        )
    """


def _has_files(spark: SparkSession, path: str, pattern: str) -> bool:
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return (
        filesystem.exists(spark, path) and not reader.load(path, "binaryFile").isEmpty()
    )


def _column_to_sql(column: Column) -> str:
    """Render a column expression as SQL, escaped to prevent Spark's variable substitution."""
    sql = SparkSession.active()._jsparkSession.expression(column._jc).sql()
    return sql.replace("${", r"$\{")

"""Exactly-once ingestion of JSON Lines files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.clock import Clock
from footfall.functions.parsing import is_json_object
from footfall.sources.lines import stream_lines, with_line_numbers
from footfall.storage.table import Table
from footfall.streaming.base import StreamingJob


class FileIngest(StreamingJob):
    """Appends each JSON object line with its file path, line number and ingestion time.

    Other lines are skipped. The first run backfills existing files.
    """

    @property
    def table(self) -> Table:
        schema = (
            "metadata_filename string, metadata_file_row_number bigint, value string, "
            "copied_at timestamp_ntz"
        )
        return Table(self.spark, f"{self.folder}/records", schema=schema)

    def source(self) -> DataFrame:
        return stream_lines(self.spark, self.inbox, "*.json")

    def apply(self, batch: DataFrame, version: int) -> None:
        records = with_line_numbers(batch, blocks_are_fixed=True).where(
            is_json_object("line")
        )
        self.table.at_version(version).add(
            records.select(
                col("file_path").alias("metadata_filename"),
                col("line_number").alias("metadata_file_row_number"),
                col("line").alias("value"),
                Clock().now().alias("copied_at"),
            )
        )

"""Load raw CSV lines into typed tables and quarantine malformed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from panelforge.operators.csv_lines import (
    FILE,
    LINE_NO,
    LINE_TEXT,
    STATUS_OK,
    STATUS,
    parse_lines,
)
from panelforge.session import run_in_parallel
from panelforge.sources import files, schemas
from panelforge.sources.inputs import TABLE_NAMES, Inputs
from panelforge.sources.scratch import materialize, scratch_scope
from panelforge.sources.tables import check_safe_to_overwrite, read_or_empty

LINES_DIR = "lines"
LOADED_DIR = f"{LINES_DIR}/part=rows"
QUARANTINE_DIR = f"{LINES_DIR}/part=quarantine"


@scratch_scope()
def ingest(lines: DataFrame, name: str, folder: str) -> DataFrame:
    """Load the CSV lines of one input, such as ``"sales"``, overwriting any previous load.

    Key columns are required, other columns are nullable, and name values are preserved verbatim.
    A single write puts valid records under ``LOADED_DIR`` and malformed ones, with their raw text,
    under ``QUARANTINE_DIR``; both keep the input name, file and line number. Returns the status and
    values of every data line, read back from storage.
    """
    spark = lines.sparkSession
    schema = schemas.SCHEMAS_BY_TABLE[TABLE_NAMES[name]]
    is_valid = col(STATUS) == STATUS_OK
    path = files.join(folder, LINES_DIR)
    parsed = parse_lines(lines, schema, schemas.get_key_columns(schema)).withColumns(
        {
            LINE_TEXT: when(~is_valid, col(LINE_TEXT)),
            "input": lit(name),
            "part": when(is_valid, "rows").otherwise("quarantine"),
        }
    )
    check_safe_to_overwrite(spark, path, "part=*")
    writer = parsed.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="part")
    return read_or_empty(spark, path, parsed.schema).select(
        FILE, LINE_NO, STATUS, *schema.names
    )


def ingest_inputs(lines: Mapping[str, DataFrame], folder: str) -> Inputs:
    """Load all five inputs, each into a subfolder named after it, and return the valid records.

    Sales are not deduplicated. The other inputs keep the latest record per key, ordered by file
    name and then line number.
    """

    def load_input(name: str) -> DataFrame:
        key_col, *value_cols = schemas.SCHEMAS_BY_TABLE[TABLE_NAMES[name]].names
        valid_df = ingest(lines[name], name, files.join(folder, name)).filter(
            col(STATUS) == STATUS_OK
        )
        if name == "sales":
            return valid_df.select(key_col, *value_cols)
        latest_record = max_by(struct(*value_cols), struct(FILE, LINE_NO)).alias("last")
        return materialize(
            valid_df.groupBy(key_col).agg(latest_record).select(key_col, "last.*"), name
        )

    return Inputs(
        *run_in_parallel(lines["sales"].sparkSession, load_input, list(TABLE_NAMES))
    )

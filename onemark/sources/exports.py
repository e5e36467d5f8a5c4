"""Load CSV exports of the points table.

Spark's CSV reader tolerates unescaped quotes, so a malformed line would load as an incorrect
point. This parser is strict and quarantines any line that violates the format, with a reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from onemark.functions.labels import alias_columns
from onemark.operators.joins import stack
from onemark.schemas import POINT
from onemark.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from onemark.sources.sink import create_batch_writer
from onemark.sources.snapshots import DraftSnapshot, Snapshot
from onemark.sources.workspace import materialize

LOADED_TABLE = "exported_points"
QUARANTINE_TABLE = "quarantined_lines"

HEADER = ",".join(POINT)
_LINES_PER_LOAD = 10**13

# A field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_RECORD_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line`, adding a `status` and typed point columns (null unless "ok")."""
    line, fields = F.col("raw_line"), F.col("_fields")
    values = {
        column: _unquote_field(F.get(fields, index))
        for index, column in enumerate(POINT)
    }
    created = values["created_date"]
    is_timestamp = (
        created.rlike(_TIMESTAMP_PATTERN)
        & created.try_cast("timestamp_ntz").isNotNull()
    )
    status = (
        F.when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(line == HEADER, "header")
        .when(
            (F.size(fields) != len(POINT)) | (F.array_join(fields, ",") != line),
            "malformed",
        )
        .when(
            ~values["objectid"].rlike(_RECORD_NUMBER_PATTERN).eqNullSafe(True),
            "bad_objectid",
        )
        .when(created.isNotNull() & ~is_timestamp, "bad_date")
        .otherwise("ok")
    )
    typed_cols = {
        column: F.when(F.col("status") == "ok", values[column].try_cast(dtype))
        for column, dtype in POINT.items()
    }
    split_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    validated = lines.withColumn("_fields", split_fields).withColumn("status", status)
    return validated.withColumns(typed_cols).drop("_fields")


def load_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    line_separator: str | None = None,
) -> Snapshot:
    """Incrementally load the text files under `input_dir` not yet loaded into `output_dir`.

    Valid lines are appended to `LOADED_TABLE` and all others, with their raw text and status, to
    `QUARANTINE_TABLE`. Both tables record the source `file` and `line_number`, plus a `line_id`
    that increases across loads, and by file and line within a load.
    """

    def load_batch(draft: DraftSnapshot, lines: DataFrame) -> None:
        scanned = lines.withColumn("sequence", F.monotonically_increasing_id())
        parsed = _with_line_numbers(materialize(parse_lines(scanned), "lines", spark))
        parsed = parsed.withColumn(
            "line_id", F.col("line_id") + draft.number * _LINES_PER_LOAD
        )
        lineage_cols = ["line_id", "file", "line_number"]
        is_valid = F.col("status") == "ok"
        draft.append(LOADED_TABLE, parsed.where(is_valid).select(*lineage_cols, *POINT))
        draft.append(
            QUARANTINE_TABLE,
            parsed.where(~is_valid).select(*lineage_cols, "status", "raw_line"),
        )

    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    files = reader.text(input_dir, lineSep=line_separator, recursiveFileLookup=True)
    lines = files.select("value", "_metadata.file_path", "_metadata.file_block_start")
    writer = create_batch_writer(
        "exports", lines.toDF("raw_line", "file", "block"), output_dir, load_batch
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return Snapshot.open(spark, output_dir)


def read_loaded_lines(snapshot: Snapshot) -> DataFrame:
    """Return all valid and quarantined lines loaded by `load_exports`, with their `status`."""
    return stack(
        [
            snapshot.read(LOADED_TABLE).withColumn("status", F.lit("ok")),
            snapshot.read(QUARANTINE_TABLE),
        ]
    )


def _unquote_field(field: Column) -> Column:
    """Unquote a CSV field. An empty field is null if unquoted and an empty string if quoted."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file and global line numbers across file blocks read by different tasks.

    The windows process only one row per block, as many as the scan had tasks.
    """

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - F.col("lines") - F.col("first") + 1

    offsets = {
        "line_number": compute_offset(Window.partitionBy("file").orderBy("block")),
        "line_id": compute_offset(Window.orderBy("file", "block")),
    }
    block_offsets = (
        lines.groupBy("file", "block")
        .agg(F.count("*").alias("lines"), F.min("sequence").alias("first"))
        .select("file", "block", *alias_columns(offsets))
    )
    joined = lines.join(block_offsets, ["file", "block"])
    return joined.withColumns(
        {column: F.col(column) + F.col("sequence") for column in offsets}
    )

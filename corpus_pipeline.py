"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns and update `text` and `n_chars`. Other columns pass through,
nulls included, and empty input produces empty output. The three deduplication stages keep
duplicated content in the document with the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onemark.llm.line_templates import drop_template_lines
from onemark.llm.near_duplicates import drop_near_duplicates
from onemark.llm.packing import chunk_documents, assign_chunks_to_sequences
from onemark.llm.quality import apply_quality_rules
from onemark.llm.suffix_dedup import remove_repeats
from onemark.llm.vocabulary import load_vocabulary
from onemark.sources.register import read_table
from onemark.sources.workspace import new_scratch_path, temporary_workspace

# A document that loses more than this fraction of its characters is dropped as a duplicate.
MAX_DROPPED_FRACTION = 0.5


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and documents that fail the quality rules, such as null or empty ones.

    Texts are never truncated, and duplicate rows are treated identically.
    """
    return _unwrap_with_text(
        apply_quality_rules(_wrap_rows(docs)).where("kept"), "clean_text"
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but the first document that contains them.

    Documents that lose most of their text are dropped, and null texts become empty. Texts are never
    truncated. Duplicate rows count as one document and are treated identically.
    """
    cleaned = drop_template_lines(_wrap_rows(docs), keep_first=True)
    return _unwrap_with_text(_filter_by_retained_length(cleaned), "kept_text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping the smallest id.

    Texts are never truncated. Null, empty and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 200 bytes or more, keeping the first occurrence.

    Documents that lose most of their text are dropped, and null texts become empty. Texts are never
    truncated. Duplicate rows count as one document and are treated identically.
    """
    return _unwrap_with_text(
        _filter_by_retained_length(remove_repeats(_wrap_rows(docs), keep_first=True)),
        "kept_text",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its `token_ids` and position.

    Long texts are split into as many chunks as needed, and a null text yields only an end token.
    Duplicate rows are each packed.
    """
    packed_chunks = assign_chunks_to_sequences(chunk_documents(docs, load_vocabulary()))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final result.

    Each result is written to ``<output_dir>/<stage>``, by default in the shared scratch directory,
    and read back. A stage's intermediate tables are removed once its result is written.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_workspace(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the full row in a struct so operators can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _filter_by_retained_length(df: DataFrame) -> DataFrame:
    min_length = (1 - MAX_DROPPED_FRACTION) * F.zeroifnull(F.length("text"))
    return df.where(F.length("kept_text") >= min_length)


def _unwrap_with_text(df: DataFrame, text_column: str) -> DataFrame:
    row = F.col("row").withField("text", F.col(text_column))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length(text_column).cast("long"))
    return df.select(row.alias("row")).select("row.*")

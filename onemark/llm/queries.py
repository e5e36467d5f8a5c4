"""Queries that run the operators on a folder of corpus tables, hashing large output values."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onemark.llm import bpe, packing, product_codes, search, warc
from onemark.llm.arrays import batch_udf, make_struct_array
from onemark.llm.extraction import extract_main_text, train_extractor
from onemark.llm.frames import with_fields
from onemark.llm.line_templates import drop_template_lines
from onemark.llm.near_duplicates import label_near_duplicates
from onemark.llm.quality import apply_quality_rules
from onemark.llm.sample_pages import generate_labelled_pages
from onemark.llm.suffix_dedup import remove_repeats
from onemark.llm.toxicity import score_toxicity, train_toxicity
from onemark.llm.urls import classify_urls
from onemark.llm.vectors import quantize
from onemark.llm.vocabulary import load_vocabulary
from onemark.llm.warc_files import read_records
from onemark.sources.register import read_table
from onemark.sources.workspace import materialize, new_scratch_path

# The (host, path, verdict) rules applied by `url_verdicts`.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = packing.chunk_documents(
        _read_documents(spark, sf_dir), load_vocabulary(tokenizer)
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.assign_chunks_to_sequences(chunks)


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate-substring byte count and a digest of the remaining bytes."""
    cleaned_df = remove_repeats(_read_documents(spark, sf_dir))
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def nearest_vectors(
    spark: SparkSession, sf_dir: str, query_every: int = 20
) -> DataFrame:
    """Return the top 20 matches for each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return search.top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with the underlying metrics."""
    return apply_quality_rules(_read_documents(spark, sf_dir)).drop(
        "text", "clean_text"
    )


def archive_round_trip(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives and read back each record's metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_deduplicated(
        warc.pages_to_captures(read_table(spark, sf_dir, "pages")), folder
    )
    records = warc.resolve_revisits(read_records(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clusters = label_near_duplicates(_read_documents(spark, sf_dir)).drop("text")
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which of `URL_RULES` matched."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on the bundled labelled pages."""
    tree = train_extractor(generate_labelled_pages(spark))
    pages = extract_main_text(read_table(spark, sf_dir, "pages"), tree)
    return pages.select("page_id", "url", "text", "n_chars")


def template_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned_df = drop_template_lines(_read_documents(spark, sf_dir))
    return cleaned_df.select(
        "doc_id", F.col("kept_text").alias("text"), "n_lines", "n_dropped_lines"
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = bpe.Codec(load_vocabulary(tokenizer))

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return make_struct_array(
            n_tokens=bpe.unpack_token_ids(token_ids).lengths,
            ids_sha256=_sha256(token_ids),
            decoded_sha256=_sha256(codec.decode(token_ids)),
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = batch_udf(round_trip, schema, bpe.ENCODING_BYTES)("text")
    return with_fields(_read_documents(spark, sf_dir), digests).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels are `held_out`."""
    docs = _read_documents(spark, sf_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored_df = score_toxicity(docs, model).withColumn("held_out", held_out)
    return scored_df.select("doc_id", "held_out", "score", "predicted", "evidence")


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid embedding's 16-byte code, with reconstruction error per row and label."""
    vector = quantize("embedding", 256).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "label", vector)
    codebooks = product_codes.train_codebooks(vectors)
    encoded_df = (
        product_codes.compress(vectors, codebooks).drop("vector").dropna(subset="code")
    )
    return product_codes.with_label_error(materialize(encoded_df, "codes")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(value).hexdigest() for value in values.cast(pa.binary()).tolist()]
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")

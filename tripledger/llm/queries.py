"""Entry points that run each operator on a full table, given a SparkSession and a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.archives import fetch_records, resolve_revisits, write_archive
from tripledger.llm.convnet import ByteConvNet
from tripledger.llm.decontamination import find_contamination
from tripledger.llm.licenses import scan_licenses
from tripledger.llm.minhash import MinHash
from tripledger.llm.near_duplicates import find_near_duplicate_groups
from tripledger.llm.neighbours import find_nearest_neighbours
from tripledger.llm.packing import pack_sequences, unpack_pieces
from tripledger.llm.quality import fit_quality_model, quality_score
from tripledger.llm.sharding import write_shards
from tripledger.llm.token_files import read_token_files, write_token_files
from tripledger.llm.tokenizing import DocumentTokenizer
from tripledger.llm.url_rules import Rule, apply_url_rules
from tripledger.runtime import new_run_dir

# Documents with at least this score are classified as high quality.
MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Selects the 20% of documents whose labels are held out to evaluate the classifier.
_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, queries=embeddings.filter("vec_id % 100 = 0")
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality classifier on the labels outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({_HOLDOUT_CONDITION})"
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    score = quality_score("text", quality_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id", F.expr(_HOLDOUT_CONDITION).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int"))
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text and return the shard assignments."""
    output_dir = output or new_run_dir(spark, "shards")
    sharded_docs = write_shards(read_table(spark, data_dir, "documents"), output_dir)
    return sharded_docs.selectExpr(
        "doc_id", "shard", "coalesce(octet_length(text), 0L) AS n_bytes"
    )


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back their offsets, lengths and checksums."""
    output_dir = output or new_run_dir(spark, "tokens")
    tokenizer = _tokenizer(spark, "word_bpe_49k.json", end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, output_dir)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose 3-word shingles have Jaccard similarity >= 0.85."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), minhash)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read them back through the URL index, and return the record metadata."""
    output_dir = output or new_run_dir(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    write_archive(pages, output_dir)
    records = fetch_records(pages, output_dir)
    records_with_size = records.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    return resolve_revisits(
        records_with_size.drop("payload"), ["payload_bytes"]
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL allow/block rules to every page."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1024-token sequences; return each piece's position, checksum and ids."""
    tokenizer = _tokenizer(docs.sparkSession, "byte_bpe_50k.json", end_id=2)
    return unpack_pieces(pack_sequences(docs, tokenizer, capacity=1024)).selectExpr(
        *("doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


def _tokenizer(spark: SparkSession, file_name: str, end_id: int) -> DocumentTokenizer:
    return DocumentTokenizer.from_file(
        spark, Path(os.environ["TOKENIZER_DIR"], file_name), end_id
    )

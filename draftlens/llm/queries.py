"""``(spark, data_dir)`` queries that run each operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm import bpe, warc
from draftlens.llm.boilerplate import drop_boilerplate
from draftlens.llm.embedding_dedup import link_vectors
from draftlens.llm.filter_audit import audit_filters
from draftlens.llm.host_rules import apply_host_rules
from draftlens.llm.packing import pack_documents
from draftlens.llm.passages import remove_repeated_passages
from draftlens.llm.perplexity import PerplexityFilter
from draftlens.llm.sharding import shard_documents
from draftlens.llm.simhash import group_near_duplicates
from draftlens.llm.tables import read_corpus, read_trusted_ids
from draftlens.llm.tokens import tokenizer_file
from draftlens.llm.vector_codes import compress_vectors
from draftlens.operators.effort import repartition_if_needed
from draftlens.operators.joins import null_safe_join
from draftlens.workspace import unique_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat within each document's source."""
    cleaned = drop_boilerplate(read_corpus(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "dropped_lines")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors within each label at a cosine similarity threshold of 0.98."""
    return link_vectors(read_corpus(spark, data_dir, "embeddings"), threshold=0.98)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    path = unique_scratch_path(spark, "archive")
    warc.write_archive(
        warc.build_page_records(read_corpus(spark, data_dir, "pages")), path
    )
    return warc.read_archive(spark, path).select(
        warc.header_field("record", "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        warc.header_field("record", "WARC-Type").alias("record_type"),
        warc.header_field("record", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, smoothed source failure rate and filter result."""
    results = apply_host_rules(
        repartition_if_needed(read_corpus(spark, data_dir, "documents"))
    )
    return results.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        F.col("host_rates.any_rule").alias("host_failure_rate"),
        "host_kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk with a token id checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), window=1024).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating exact duplicates."""
    return shard_documents(
        read_corpus(spark, data_dir, "documents"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), min_words=50
    )
    return cleaned.select("doc_id", "text", "removed_words", "removed_spans")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and their decoded bytes."""
    codec = bpe.TreeCodec(tokenizer_file(MULTILINGUAL_RANKS))
    return bpe.round_trip_digests(
        repartition_if_needed(read_corpus(spark, data_dir, "documents")), codec
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on trusted documents and return each document's perplexity and filter result."""
    docs = read_corpus(spark, data_dir, "documents")
    return PerplexityFilter().judge(docs, read_trusted_ids(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints of four-word shingles and group within Hamming distance 4."""
    docs = read_corpus(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what five standard filters remove at each step of every ordering."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 16-byte code, its quantisation error and its label's total error.

    Errors that overflow a long are null.
    """
    vectors = read_corpus(spark, data_dir, "embeddings")
    codes, codebooks = compress_vectors(
        vectors, parts=16, entries=64, rounds=2, scale=256
    )
    total_error = F.expr(
        "if(count(error) = count(*), try_sum(error), NULL) AS label_error"
    )
    label_errors = codes.groupBy("label").agg(total_error)
    return null_safe_join(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )

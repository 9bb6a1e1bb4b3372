"""The corpus operators as jobs over stored tables: each takes (spark, folder) and reads whole tables.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `benchmark` (item_id, text) as
Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.disclosure import KINDS as PERSONAL_KINDS
from lakeloom.llm.disclosure import find_personal_data
from lakeloom.llm.embedding_join import embedding_components
from lakeloom.llm.fertility import fertility_rules, vocabulary_path
from lakeloom.llm.graph import saved
from lakeloom.llm.html_text import extract_main_text
from lakeloom.llm.jaccard_join import jaccard_components
from lakeloom.llm.packing import pack_documents
from lakeloom.llm.piece_encoding import encoding_digests
from lakeloom.llm.pivot_codes import code_vectors, codebook_digest
from lakeloom.llm.secret_scan import KINDS as SECRET_KINDS
from lakeloom.llm.secret_scan import find_secrets
from lakeloom.llm.sharding import shard_rows
from lakeloom.llm.signature_search import build_index, search
from lakeloom.llm.spans import count_kind, span_text
from lakeloom.llm.subword_classifier import fit_quality, score_quality
from lakeloom.llm.warc import archive_pages

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
DOCUMENT_END = 2
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def named_first(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names, *[c for c in df.columns if c not in names])


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of every page."""
    return extract_main_text(table(spark, folder, "pages", "page_id", "url", "html"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokeniser measures and verdict of every document."""
    found = fertility_rules(table(spark, folder, "documents", "doc_id", "text", "lang"), vocabulary_path(PIECES))
    return named_first(found.drop("text", "lang"), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_components(table(spark, folder, "documents", "doc_id", "text"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, and the capture index read back from them."""
    found = archive_pages(table(spark, folder, "pages", "page_id", "url", "html"))
    return named_first(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    counts = [count_kind(F.col("base_spans"), k).alias(f"n_{k}") for k in kinds]
    base = F.sha2(span_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, span_text(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data and terms that disclose it."""
    return digests(find_personal_data(table(spark, folder, "documents", "doc_id", "text")), PERSONAL_KINDS)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labelled rest."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    model = fit_quality(docs, table(spark, folder, "labels", "doc_id", "quality").filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return digests(find_secrets(table(spark, folder, "documents", "doc_id", "text")), SECRET_KINDS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of all documents, by piece."""
    return pack_documents(table(spark, folder, "documents", "doc_id", "text"), vocabulary_path(WORDS), DOCUMENT_END)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    return encoding_digests(table(spark, folder, "documents", "doc_id", "text"), vocabulary_path(PIECES))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, and whether it stays when each group keeps one."""
    return embedding_components(table(spark, folder, "embeddings", "vec_id", "embedding"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, such as those that quote it."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return search(build_index(docs), docs, table(spark, folder, "benchmark", "item_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle, with its size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.octet_length(text) + 8).cast("bigint").alias("size")
    docs = table(spark, folder, "documents", "doc_id", "text").select("doc_id", size, F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("content"))
    placed = shard_rows(docs, ["doc_id", "content"], SHARDS)
    # Shards are dealt by row count, so one more shard would move most rows: none has a place in it yet.
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, with its error and that of all embeddings of its label."""
    coded, books = code_vectors(table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    coded = saved(coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))

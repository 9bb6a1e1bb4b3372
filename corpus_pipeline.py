"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and works on all that the one before it kept. `folder` holds
the tables that a stage needs besides, such as labels. All but the last return the columns of
documents. `run` writes each stage's result as Parquet and reads it back, so a lost executor costs
one stage's work at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.disclosure import sanitise
from lakeloom.llm.fertility import fertility_rules, vocabulary_path
from lakeloom.llm.graph import saved
from lakeloom.llm.jaccard_join import jaccard_components
from lakeloom.llm.packing import pack_documents
from lakeloom.llm.queries import DOCUMENT_END, PIECES, WORDS, held_out, table
from lakeloom.llm.subword_classifier import fit_quality, score_quality


def same_columns(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[f"`{c}`" for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the tokeniser bands of their language."""
    return same_columns(fertility_rules(docs, vocabulary_path(PIECES)).filter("kept"), docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labelled documents takes for good ones.

    It is trained on the documents as they came: those that the rules kept may all be of one class."""
    labels = table(spark, folder, "labels", "doc_id", "quality").filter(~held_out())
    model = fit_quality(table(spark, folder, "documents", "doc_id", "text"), labels)
    return same_columns(score_quality(docs, model).filter("predicted = 1"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id, if any has one.

    Different texts may share an id or have none, so a row is known by its id and its text. Unlike
    a row number, that stays the same however the table is split when it is read again."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("__row", row)
    first = jaccard_components(rows, "__row").filter("__row = component_id").select("__row").distinct()
    return same_columns(rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]), docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and what discloses it masked; n_chars is counted anew."""
    clean = sanitise(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return same_columns(clean, docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack_documents(docs, vocabulary_path(WORDS), DOCUMENT_END)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("n-gram Jaccard join", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs

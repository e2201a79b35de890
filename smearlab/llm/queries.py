"""Predefined queries over the text tables. Each takes a SparkSession and the directory of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from smearlab.llm.decontamination import measure_contamination
from smearlab.llm.extraction import extract_main_text
from smearlab.llm.jaccard import near_duplicate_components
from smearlab.llm.language import fit_language_model
from smearlab.llm.licenses import scan_licenses
from smearlab.llm.mixing import fit_domain_classifier, fit_mixture
from smearlab.llm.quality import cotrain_quality
from smearlab.llm.toxicity import fit_toxicity_chain


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then classify every document, with a probability per toxicity category."""
    documents = read_text_table(spark, data_dir, "documents")
    return fit_toxicity_chain(
        documents, read_text_table(spark, data_dir, "labels")
    ).score(documents)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on the labelled and unlabelled documents and predict each document's probability of good quality."""
    documents = read_text_table(spark, data_dir, "documents")
    return cotrain_quality(documents, read_text_table(spark, data_dir, "labels")).score(
        documents
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and include a digest of the matched item ids."""
    overlap = measure_contamination(
        *(read_text_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that upsample rare languages to their target weights."""
    documents = read_text_table(spark, data_dir, "documents")
    return fit_mixture(documents, fit_domain_classifier(documents, "lang")).plan()


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_text_table(spark, data_dir, "pages"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_text_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A fifth of the documents is held out of training for evaluation."""
    documents = read_text_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = fit_language_model(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using Jaccard similarity >= 0.9 on 3-word shingles."""
    return near_duplicate_components(
        read_text_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )

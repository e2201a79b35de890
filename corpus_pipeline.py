"""Build a training mix from raw documents: filter by language and toxicity, deduplicate, decontaminate and resample.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. The first stage drops texts that are null or have no letters,
the third removes duplicate rows, and all five accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smearlab.llm.decontamination import drop_contaminated
from smearlab.llm.jaccard import drop_near_duplicates
from smearlab.llm.language import fit_language_model
from smearlab.llm.mixing import fit_domain_classifier, fit_mixture
from smearlab.llm.queries import read_text_table
from smearlab.llm.toxicity import fit_toxicity_chain
from smearlab.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the documents' declared languages and drop texts that match none of them."""
    return fit_language_model(docs).drop_rejected(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity chain on the documents labelled in ``labels`` and drop all documents classified as toxic."""
    return fit_toxicity_chain(
        docs, read_text_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in ``benchmark``."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so each language's token count is proportional to the square root of its share; adds ``copy``."""
    return fit_mixture(docs, fit_domain_classifier(docs, "lang")).sample(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

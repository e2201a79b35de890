"""Build training sets of bounded size from a table of document labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when

from smearlab.llm.frames import sample_per_class
from smearlab.sources.workspace import materialize


def get_unambiguous_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id, label boolean`` from 0/1 labels, ignoring nulls, other values and ids whose labels conflict."""
    label_value = col(label_column).try_cast("double")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label_value.isin(0, 1))
    per_document = valid_labels.groupBy("doc_id").agg(
        F.min(label_value).alias("low"), F.max(label_value).alias("high")
    )
    return per_document.filter("low = high").select(
        "doc_id", (col("high") == 1).alias("label")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int, folder: str
) -> DataFrame:
    """Sample at most ``max_per_class`` documents per unambiguous label, adding ``label`` and ``weight`` columns.

    The weights restore the class distribution of all labelled documents, with a weight of 1 for the minority class.
    Rows are deduplicated by id. ``folder`` must be an unused path for intermediate tables.
    """
    matched_labels = materialize(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "semi"),
        f"{folder}/labels",
    )
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    downsample_factors = {
        label: max(1.0, class_counts.get(label, 0) / max_per_class)
        for label in (False, True)
    }
    weight = when(col("label"), downsample_factors[True]).otherwise(
        downsample_factors[False]
    ) / min(downsample_factors.values())
    sampled_labels = broadcast(sample_per_class(matched_labels, "label", max_per_class))
    sample = documents.join(sampled_labels, "doc_id")
    deduplicated = sample.groupBy("doc_id").agg(
        F.min(struct(*sample.columns)).alias("row")
    )
    return deduplicated.select("row.*").withColumn("weight", weight)

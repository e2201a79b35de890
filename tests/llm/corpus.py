"""Synthetic text and the edge-case rows that every text operator must handle."""

import random

from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "sk ul ver dra gn hol ty orm bj ek".split(),
    "south": "la mi ño sa que ri có pe zu ia".split(),
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "key label weight score rank words window count set other drawn contaminated".split()


def words(seed, num_words, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words=60, language="north"):
    return " ".join(words(seed, num_words, language))


VERY_LONG_TEXT = "\n".join(generate_text(f"line {line}", 12) for line in range(5_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, VERY_LONG_TEXT),
    (9005, generate_text("repeated")),
    (9005, generate_text("repeated")),
    (None, generate_text("nameless")),
]


def make_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame coalesced to two partitions, with extra columns to expose name collisions."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def collect_doc_ids(df):
    return sorted((row.doc_id for row in df.select("doc_id").collect()), key=str)

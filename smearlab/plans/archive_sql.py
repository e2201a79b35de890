"""DuckDB reference SQL for the :mod:`smearlab.plans.archive` queries that involve no randomness."""

RANKED_MANIFEST = """
    SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY label) AS n,
           row_number() OVER (PARTITION BY label ORDER BY image_path, image_id) AS place,
           CASE WHEN place <= n // 5 THEN 'validation' ELSE 'training' END AS subset
    FROM image_manifest WHERE label IN (0, 1)
"""

FILTER_LABEL = (
    "SELECT image_id, image_path, label, slide_id FROM image_manifest WHERE label = 1"
)

DATASET_COUNTS = """
    SELECT count(*) AS total, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS unlabelled
    FROM image_manifest
"""

CLASS_DISTRIBUTION = """
    SELECT label, class_name, count(*) AS images, count(*) / (SELECT count(*) FROM image_manifest) AS share
    FROM image_manifest LEFT JOIN class_names USING (label) GROUP BY label, class_name
"""

CLASS_WEIGHTS = """
    SELECT label, count(*) AS images, sum(images) OVER () / (2 * images) AS weight
    FROM image_manifest WHERE label IN (0, 1) GROUP BY label
"""

STRATIFIED_SPLIT = (
    f"SELECT image_id, image_path, label, subset FROM ({RANKED_MANIFEST})"
)

THREE_WAY_SPLIT = f"""
    SELECT image_id, label, CASE WHEN place - n // 5 BETWEEN 1 AND 3 * n // 20 THEN 'test' ELSE subset END AS subset
    FROM ({RANKED_MANIFEST})
"""

SELECT_SUBSET = f"SELECT image_id, image_path, label, slide_id FROM ({RANKED_MANIFEST}) WHERE subset = 'validation'"

SPLIT_SUMMARY = f"""
    SELECT subset, count(label) AS images, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives, CAST(ceil(images / 32) AS BIGINT) AS steps
    FROM (VALUES ('training'), ('validation')) subsets(subset) LEFT JOIN ({RANKED_MANIFEST}) USING (subset)
    GROUP BY subset
"""

ATTACH_WEIGHTS = f"SELECT image_id, label, total / (2 * n) AS weight FROM ({RANKED_MANIFEST}) WHERE subset = 'training'"

ASSIGN_BATCHES = f"""
    SELECT image_id, subset, row_number() OVER (PARTITION BY subset ORDER BY image_path, image_id) - 1 AS position,
           position // 32 AS batch_id
    FROM ({RANKED_MANIFEST})
"""

"""DuckDB reference SQL for the :mod:`smearlab.plans.corpus` queries that do not decode images."""

CLASS_FILES = """
    SELECT *, split_part(file_path, '/', 1) AS class_name, CAST(class_name = 'Parasitized' AS INTEGER) AS label
    FROM image_files WHERE regexp_full_match(file_path, '(Parasitized|Uninfected)/[^/]*')
"""

CLASS_IMAGES = rf"SELECT * FROM ({CLASS_FILES}) WHERE regexp_matches(file_path, '\.(png|jpg|jpeg)$')"

_LOWER_PATH = (
    "translate(file_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_HAS_LOADER_SUFFIX = (
    rf"regexp_matches({_LOWER_PATH}, '\.(png|jpg|jpeg|bmp|ppm|tif|tiff)$')"
)

PROFILE_CORPUS = f"""
    SELECT c.label, c.class_name, count(file_path) AS images, CAST(sum(images) OVER () AS BIGINT) AS total_images,
           total_images / nullif(2 * images, 0) AS weight
    FROM (VALUES (0, 'Uninfected'), (1, 'Parasitized')) c(label, class_name) LEFT JOIN ({CLASS_IMAGES}) USING (label)
    GROUP BY c.label, c.class_name
"""

BUILD_MANIFEST = (
    f"SELECT file_path AS image_path, class_name, label FROM ({CLASS_IMAGES})"
)

FILTER_EXTENSIONS = r"SELECT file_path, slide_id FROM image_files WHERE regexp_matches(file_path, '\.(png|jpg|jpeg)$')"

UNION_CLASSES = f"SELECT file_path, class_name, label FROM ({CLASS_FILES})"

DISCOVER_CLASSES = f"""
    SELECT split_part(file_path, '/', 1) AS class_name,
           CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS class_index,
           count(*) FILTER ({_HAS_LOADER_SUFFIX}) AS images,
           CASE class_name WHEN 'Parasitized' THEN 1 WHEN 'Uninfected' THEN 0 END AS label
    FROM image_files WHERE contains(file_path, '/') GROUP BY class_name
"""

COMPARE_LISTINGS = rf"""
    SELECT file_path,
           regexp_full_match(file_path, '(Parasitized|Uninfected)/[^/]*\.(png|jpg|jpeg)') AS in_manifest,
           contains(file_path, '/') AND {_HAS_LOADER_SUFFIX} AS in_loader,
           CASE WHEN in_manifest = in_loader THEN NULL
                WHEN split_part(file_path, '/', 1) NOT IN ('Parasitized', 'Uninfected') THEN 'folder'
                WHEN len(string_split(file_path, '/')) > 2 THEN 'nested'
                WHEN regexp_matches({_LOWER_PATH}, '\.(bmp|ppm|tif|tiff)$') THEN 'format'
                ELSE 'case' END AS reason
    FROM image_files
"""

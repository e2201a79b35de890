"""Main-text extraction with one suffix array per host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings shared by distinct
pages. These repeats are treated as the site template. The remaining unique spans locate the article and form its text.
Ads and reader comments vary between pages, so repeat detection misses them; they are removed because they fall outside
the article element or because the markup identifies them as boilerplate.

Hosts too large for one suffix array are sharded. Each shard only generates candidate repeats, which are then counted
across all pages of the host, so the result does not depend on the sharding.
"""

from __future__ import annotations

import json
import zlib
from hashlib import blake2b
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    nullifzero,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from smearlab.llm.frames import join_on_hash
from smearlab.llm.markup import (
    ARTICLE,
    CHROME,
    LINK,
    LINKS,
    MAIN,
    TITLE,
    WRAPPED,
    Page,
    parse_page,
)
from smearlab.llm.suffix_array import covering_support, repeat_support, window_support
from smearlab.llm.tokens import (
    NON_WHITESPACE_BYTE_CLASSES,
    hash_tokens,
    splitmix64,
    segment_positions,
    make_text_udf,
    to_lists,
    to_struct,
)
from smearlab.operators.joins import broadcast_if_small, is_small
from smearlab.sources.workspace import materialize

# Larger hosts are hash-partitioned into shards of roughly this size to bound suffix array memory.
SHARD_PAGES = 200
SHARD_BYTES = 2**24
# A word counts as unique unless it is part of a repeat found on at least this number and fraction of the host's pages.
MIN_REPEAT_PAGES, MIN_REPEAT_SHARE = 2, 0.1
# Articles quote and copy each other, so a repeat is only removed if its page frequency exceeds MIN_REPEAT_SHARE by two
# standard errors (at most sqrt(n) for n pages). A repeat on too few pages to be a section template must exceed the
# higher fraction required of a site-wide template.
MIN_SECTION_PAGES = 10
MIN_TEMPLATE_FRACTION = 0.4
# Drop a whole block, including variable dates and names, when less than this fraction of its words is unique.
MIN_UNIQUE_FRACTION = 0.3
HOST_PATTERN = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class _TokenStream(NamedTuple):
    """Concatenated page tokens, with word and window offsets and per-block and per-page counts."""

    tokens: np.ndarray
    words: np.ndarray
    windows: np.ndarray
    block_words: np.ndarray
    page_tokens: np.ndarray
    page_windows: np.ndarray


def extract_main_text(pages: DataFrame, min_repeat_words: int = 8) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_template_words`` for each ``page_id, url, html`` row.

    The text contains the article's blocks in page order, one per line. A repeat spans at least ``min_repeat_words``
    words or a whole block. Null or empty HTML yields empty text. Pages without a host are grouped as a single host.
    Duplicate rows are preserved, but duplicate pages are counted once. Other columns are ignored.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), HOST_PATTERN, 1)).alias(
        "host"
    )
    with_host = pages.select("page_id", "url", "html", host)
    shard_fraction = greatest(lit(1 / SHARD_PAGES), octet_length("html") / SHARD_BYTES)
    large_hosts = materialize(
        with_host.groupBy("host")
        .agg(ceil(F.sum(shard_fraction)).alias("shards"))
        .filter("shards > 1")
    )
    with_shards = with_host.join(broadcast_if_small(large_hosts), "host", "left")

    # Shuffle and store only the compressed visible text.
    serialize_udf = make_text_udf(
        _serialize_pages, "struct<content: bigint, page: binary>"
    )
    serialized = with_shards.withColumn("packed", serialize_udf("html")).select(
        "page_id", "url", "host", "shards", "packed.*"
    )
    small_host_texts = _extract_small_hosts(
        serialized.filter("shards IS NULL"), min_repeat_words
    )
    large_host_texts = _extract_large_hosts(
        materialize(serialized.filter("shards IS NOT NULL")), min_repeat_words
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return small_host_texts.unionByName(large_host_texts).select(
        "page_id", "url", "text", n_chars, "n_template_words"
    )


def extract_main_text_batch(
    pages: list[Page], min_repeat_words: int
) -> list[tuple[str, int]]:
    """Return each page's main text and the number of its words covered by repeats within the batch."""
    stream = _build_token_stream(pages, min_repeat_words)
    content_hashes = np.array([_content_hash(page) for page in pages])
    support = repeat_support(
        stream.tokens, _token_page_indices(stream, content_hashes), min_repeat_words
    )
    page_counts = np.full(len(pages), np.count_nonzero(np.unique(content_hashes)))
    return _remove_templates(pages, stream, support, page_counts)


def _extract_small_hosts(serialized: DataFrame, window_size: int) -> DataFrame:
    """Return ``page_id, url, text, n_template_words`` for unsharded hosts, processing duplicate rows only once."""

    def extract_host(host_pages: pa.Table) -> pa.Table:
        texts, template_counts = zip(
            *extract_main_text_batch(
                _deserialize_pages(host_pages["page"]), window_size
            )
        )
        passthrough = {name: host_pages[name] for name in ("page_id", "url", "count")}
        return pa.table(
            passthrough | {"text": texts, "n_template_words": template_counts}
        )

    deduplicated = (
        serialized.repartition("host").groupBy("page_id", "url", "host", "page").count()
    )
    id_type = serialized.select("page_id").dtypes[0][1]
    schema = f"page_id {id_type}, url string, count bigint, text string, n_template_words bigint"
    extracted = deduplicated.groupBy("host").applyInArrow(extract_host, schema)
    return extracted.withColumn("row", explode(sequence(lit(1), "count"))).drop(
        "row", "count"
    )


def _extract_large_hosts(serialized: DataFrame, window_size: int) -> DataFrame:
    """Return ``page_id, url, text, n_template_words`` for sharded hosts, using host-wide window counts."""

    def extract_batch(
        batch: pa.Array, page_counts: pa.Array, repeats: pa.Array
    ) -> pa.Array:
        pages = _deserialize_pages(batch)
        stream = _build_token_stream(pages, window_size)
        hashes = _window_hashes(stream, window_size)
        support_by_start = np.ones(len(stream.tokens), np.int64)
        for host_repeats, (start, end) in zip(
            repeats, pairwise(np.append(0, np.cumsum(stream.page_windows)))
        ):
            if host_repeats.is_valid:
                windows, support = (
                    field.to_numpy() for field in host_repeats.values.flatten()
                )
                indices = np.searchsorted(windows, hashes[start:end]).clip(
                    0, len(windows) - 1
                )
                support_by_start[stream.windows[start:end]] = np.where(
                    windows[indices] == hashes[start:end], support[indices], 1
                )
        texts, template_counts = zip(
            *_remove_templates(
                pages,
                stream,
                covering_support(support_by_start, window_size),
                page_counts.to_numpy(),
            )
        )
        return to_struct(text=texts, n_template_words=template_counts)

    page_count = count_distinct(nullifzero("content")).alias("page_count")
    host_counts = materialize(serialized.groupBy("host").agg(page_count))
    shard = pmod(xxhash64("page_id", "url", "page"), "shards")
    pages = serialized.join(broadcast_if_small(host_counts), "host").withColumn(
        "shard", shard
    )
    repeats = materialize(_count_repeated_windows(pages, window_size))

    # Only frequent repeats remain, so a host's list holds at most the windows of 1 / MIN_REPEAT_SHARE average pages.
    repeat_list = sort_array(collect_list(struct("window", "support"))).alias("repeats")
    repeats_by_host = repeats.groupBy("host", "shards").agg(repeat_list)
    if is_small(repeats):
        with_repeats = pages.join(
            broadcast(repeats_by_host.drop("shards")), "host", "left"
        )
    else:
        repeats_by_shard = repeats_by_host.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        ).drop("shards")
        with_repeats = pages.join(
            repeats_by_shard.hint("merge"), ["host", "shard"], "left"
        )
    extracted = make_text_udf(
        extract_batch, "struct<text: string, n_template_words: bigint>"
    )("page", "page_count", "repeats")
    return with_repeats.select("page_id", "url", extracted.alias("found")).select(
        "page_id", "url", "found.*"
    )


def _count_repeated_windows(pages: DataFrame, window_size: int) -> DataFrame:
    """Return ``host, shards, window, support`` for windows whose distinct page count meets the repeat threshold.

    A window on s pages of a host with k shards occurs on at least s / k pages of some shard, so no repeat is missed.
    """

    def find_candidates(shard: pa.Table) -> pa.Table:
        host, num_shards, page_count = (
            shard[name][0].as_py() for name in ("host", "shards", "page_count")
        )
        stream = _build_token_stream(_deserialize_pages(shard["page"]), window_size)
        support = window_support(
            stream.tokens,
            _token_page_indices(stream, shard["content"].to_numpy()),
            window_size,
        )
        frequent_starts = stream.windows[
            support[stream.windows] * num_shards >= _min_repeat_support(page_count)
        ]
        windows = np.unique(
            _window_hashes(stream._replace(windows=frequent_starts), window_size)
        )
        return pa.table({"host": pa.repeat(host, len(windows)), "window": windows})

    def list_windows(batch: pa.Array) -> pa.Array:
        stream = _build_token_stream(_deserialize_pages(batch), window_size)
        return to_lists(_window_hashes(stream, window_size), stream.page_windows)

    host_cols = ["host", "shards", "page_count"]
    join_key = xxhash64("host", "window").alias("key")
    deduplicated = (
        pages.select(*host_cols, "shard", "content", "page")
        .repartition("host", "shard")
        .distinct()
    )
    shard_candidates = deduplicated.groupBy("host", "shard").applyInArrow(
        find_candidates, "host string, window bigint"
    )
    candidates = materialize(shard_candidates.select(join_key).distinct())

    window = explode_outer(make_text_udf(list_windows, "array<bigint>")("page")).alias(
        "window"
    )
    occurrences = join_on_hash(
        pages.select(*host_cols, "content", window).select("*", join_key),
        candidates,
        "key",
        "semi",
    )
    window_counts = occurrences.groupBy(*host_cols, "window").agg(
        count_distinct("content").alias("support")
    )
    min_support = greatest(lit(MIN_REPEAT_PAGES), MIN_REPEAT_SHARE * col("page_count"))
    return window_counts.filter(col("support") >= min_support).drop("page_count")


def _serialize_pages(batch: pa.Array) -> pa.Array:
    pages = [parse_page(html) for html in batch.to_pylist()]
    serialized = [
        zlib.compress(
            json.dumps(page, ensure_ascii=False, separators=(",", ":")).encode()
        )
        for page in pages
    ]
    return to_struct(
        content=pa.array(map(_content_hash, pages), pa.int64()),
        page=pa.array(serialized, pa.binary()),
    )


def _deserialize_pages(serialized: pa.Array | pa.ChunkedArray) -> list[Page]:
    return [Page(*json.loads(zlib.decompress(page))) for page in serialized.to_pylist()]


def _content_hash(page: Page) -> int:
    """Hash the page's non-boilerplate text so that duplicates match, or return 0 if there is none."""
    content = "\n".join(
        text for text, flags in zip(page.texts, page.marks) if not flags & CHROME
    )
    return (
        int.from_bytes(blake2b(content.encode(), digest_size=8).digest(), signed=True)
        if content
        else 0
    )


def _build_token_stream(pages: list[Page], window_size: int) -> _TokenStream:
    blocks = pa.array(
        [text for page in pages for text in page.texts], pa.large_string()
    )
    hashes, word_counts = hash_tokens(blocks, NON_WHITESPACE_BYTE_CLASSES)
    # Boilerplate only matches boilerplate, so an article quoted in other pages' teasers is not treated as template.
    hashes ^= np.repeat(
        np.array([flags & CHROME for page in pages for flags in page.marks], np.uint64),
        word_counts,
    )

    # Pad short blocks to the window size, and end each block with a unique sentinel so repeats cannot span blocks.
    padded_sizes = np.maximum(word_counts, window_size) + 1
    block_offsets = np.append(0, np.cumsum(padded_sizes))
    words, windows = (
        np.repeat(block_offsets[:-1], counts) + segment_positions(counts)
        for counts in (word_counts, padded_sizes - window_size)
    )
    tokens = np.zeros(padded_sizes.sum(), np.uint64)
    tokens[words] = hashes
    tokens[block_offsets[1:] - 1] = np.arange(1, len(padded_sizes) + 1)
    page_offsets = block_offsets[np.cumsum([0, *(len(page.texts) for page in pages)])]
    return _TokenStream(
        tokens,
        words,
        windows,
        word_counts,
        np.diff(page_offsets),
        np.diff(np.searchsorted(windows, page_offsets)),
    )


def _token_page_indices(stream: _TokenStream, content_hashes: np.ndarray) -> np.ndarray:
    """Map each token to the index of its page among the distinct pages."""
    return np.repeat(
        np.unique(content_hashes, return_inverse=True)[1], stream.page_tokens
    )


def _window_hashes(stream: _TokenStream, window_size: int) -> np.ndarray:
    hashes = np.zeros(len(stream.windows), np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(1, window_size + 1, dtype=np.uint64)) | 1
    ):
        hashes += stream.tokens[offset:][stream.windows] * multiplier
    return hashes.view(np.int64)


def _min_repeat_support(page_counts: np.ndarray | int) -> np.ndarray:
    """Return how many distinct pages of a host must contain a repeat for its words to count as non-unique."""
    return np.maximum(MIN_REPEAT_PAGES, MIN_REPEAT_SHARE * page_counts)


def _min_template_support(page_counts: np.ndarray) -> np.ndarray:
    """Return how many distinct pages of a host must contain a repeat for it to be removed from an article."""
    margin = np.sqrt(page_counts)
    section_threshold = np.maximum(
        MIN_SECTION_PAGES, MIN_REPEAT_SHARE * page_counts + margin
    )
    site_threshold = np.maximum(
        MIN_REPEAT_PAGES, MIN_TEMPLATE_FRACTION * page_counts + margin
    )
    return np.minimum(section_threshold, site_threshold)


def _remove_templates(
    pages: list[Page],
    stream: _TokenStream,
    support: np.ndarray,
    page_counts: np.ndarray,
) -> list[tuple[str, int]]:
    """Return each page's main text and repeated word count, given per-token support and its host's page count."""
    is_unique, is_retained = (
        (support < np.repeat(threshold_fn(page_counts), stream.page_tokens))[
            stream.words
        ]
        for threshold_fn in (_min_repeat_support, _min_template_support)
    )
    word_counts = stream.block_words
    offsets = np.append(0, np.cumsum(word_counts))
    unique_counts, retained_counts = (
        np.diff(np.append(0, np.cumsum(mask))[offsets])
        for mask in (is_unique, is_retained)
    )

    results = []
    for page, (start, end) in zip(
        pages, pairwise(np.cumsum([0, *(len(page.texts) for page in pages)]))
    ):
        flags = np.array(page.marks, np.int64)
        blocks = _select_article_blocks(
            page, flags, unique_counts[start:end], retained_counts[start:end]
        )
        is_duplicate = _is_near_duplicate(
            flags[blocks], word_counts[start + blocks], retained_counts[start + blocks]
        )
        lines = []
        for local_idx, global_idx in zip(blocks.tolist(), (start + blocks).tolist()):
            if (
                is_duplicate
                or retained_counts[global_idx] == word_counts[global_idx]
                or flags[local_idx] & TITLE
            ):
                lines.append(page.texts[local_idx])
            elif (
                retained_counts[global_idx]
                >= MIN_UNIQUE_FRACTION * word_counts[global_idx]
            ):
                lines.append(
                    " ".join(
                        compress(
                            page.texts[local_idx].split(" "),
                            is_retained[offsets[global_idx] : offsets[global_idx + 1]],
                        )
                    )
                )
        results.append(
            (
                "\n".join(lines),
                int((word_counts[start:end] - unique_counts[start:end]).sum()),
            )
        )
    return results


def _select_article_blocks(
    page: Page,
    flags: np.ndarray,
    unique_counts: np.ndarray,
    retained_counts: np.ndarray,
) -> np.ndarray:
    """Return the article's block indices, given each block's unique and non-template word counts."""
    is_candidate = _non_boilerplate_blocks(flags, retained_counts)
    is_prose = is_candidate & (flags & LINK == 0)
    # A near-duplicate page has few unique words, so locate its article using all non-template words instead.
    weights = is_prose * (
        unique_counts
        if 10 * unique_counts[is_prose].sum() >= retained_counts[is_prose].sum()
        else retained_counts
    )
    in_article = is_candidate & (flags & ARTICLE > 0)
    is_title = is_candidate & (flags & TITLE > 0)
    title_indices = [
        *np.flatnonzero(is_title & in_article),
        *np.flatnonzero(is_title & is_prose & (retained_counts > 0)),
    ][:1]

    if in_article.any() and (
        in_article[title_indices].any()
        or 3 * weights[in_article].sum() >= weights.sum()
    ):
        is_candidate = in_article
        titled_ranges = (
            (lo, hi)
            for lo, hi, tag in page.containers
            if tag == "article" and any(lo <= idx < hi for idx in title_indices)
        )
        start, end = next(titled_ranges, (0, len(flags)))
    elif weights.any():
        start, end = _infer_article_range(page, weights, title_indices)
    else:
        start = end = 0
    blocks = start + np.flatnonzero(is_candidate[start:end])
    return (
        np.append(title_indices, blocks)
        if title_indices and len(blocks) and title_indices[0] < blocks[0]
        else blocks
    )


def _non_boilerplate_blocks(
    flags: np.ndarray, retained_counts: np.ndarray
) -> np.ndarray:
    """Return a block mask that excludes marked boilerplate, content outside ``main`` and link lists."""
    # Treat a menu or form that contains all of the page's prose as a plain wrapper.
    is_candidate = flags & (CHROME | WRAPPED) == 0
    if not (is_candidate & (flags & LINK == 0) & (retained_counts > 0)).any():
        is_candidate = flags & CHROME == 0
    if (is_candidate & (flags & MAIN > 0)).any():
        is_candidate &= flags & MAIN > 0
    is_link = np.pad(is_candidate & (flags & (LINK | TITLE) == LINK), 1)
    return is_candidate & ~(
        is_link[1:-1] & (is_link[:-2] | is_link[2:] | (flags & LINKS > 0))
    )


def _infer_article_range(
    page: Page, weights: np.ndarray, title_indices: list[int]
) -> tuple[int, int]:
    """Infer the article's block range from its unique words and optional title.

    Select the innermost container with the title and a quarter of the non-title weight, or with most of the weight if
    there is no title. Stop after the first parent element with over a third of that container's weight, to skip comments.
    """
    body_weights = weights.copy()
    body_weights[title_indices] = 0
    prefix_sums = np.append(0, np.cumsum(body_weights))
    min_weight = prefix_sums[-1] * (0.25 if title_indices else 0.6)
    nonzero_blocks = np.flatnonzero(weights)
    candidates = (
        (lo, hi)
        for lo, hi, _ in page.containers
        if hi - lo < len(weights) and all(lo <= idx < hi for idx in title_indices)
    )
    start, end = next(
        (
            (lo, hi)
            for lo, hi in candidates
            if prefix_sums[hi] - prefix_sums[lo] >= min_weight
        ),
        (nonzero_blocks[0], nonzero_blocks[-1] + 1),
    )

    parent_ids = np.array(page.homes[start:end])
    is_dominant = (
        3 * np.bincount(parent_ids, body_weights[start:end])
        > body_weights[start:end].sum()
    )[parent_ids]
    if is_dominant.any():
        end = start + np.flatnonzero(parent_ids == parent_ids[is_dominant][0])[-1] + 1
    return start, end


def _is_near_duplicate(
    flags: np.ndarray, word_counts: np.ndarray, retained_counts: np.ndarray
) -> bool:
    """Check whether a marked-up article only looks like template because most of the host's pages are versions of it."""
    is_title = flags & TITLE > 0
    is_retained = retained_counts >= MIN_UNIQUE_FRACTION * word_counts
    has_unique_content = is_retained[is_title].any() and is_retained[~is_title].any()
    return bool(
        (flags & ARTICLE).any()
        and retained_counts.sum() < MIN_UNIQUE_FRACTION * word_counts.sum()
        and not has_unique_content
    )

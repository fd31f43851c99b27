"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``length`` bytes. Sorting all suffixes of a corpus, or merging all shards pairwise, would
shuffle the corpus hundreds of times. Instead, text is partitioned into shards by content:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Equal windows have equal anchors,
   so a window whose anchor occurs once in the corpus is unique and can be pruned.
2. All other windows are routed to their anchor's *bucket*, keyed by one of the pages containing the anchor. Adjacent
   anchors usually share a bucket, so a duplicate passage is shuffled as one region. Frequent anchors are split across
   several buckets by salting.
3. Each shard of regions builds a suffix array and finds its duplicate windows by longest common prefix (LCP).
4. For split anchors, the shards' sorted distinct windows are merged by binary search.

Hashes are only used for pruning and partitioning. Every removal is verified by an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.llm.blocks import (
    GOLDEN,
    TextBuffer,
    blocks,
    expand_group_indices,
    find_group_starts,
    mix64,
    find_true_runs,
)
from mailscope.llm.documents import (
    SPANS_TYPE,
    select_id_and_text,
    map_batches,
    map_blocks,
    deduplicate_by_key,
)
from mailscope.llm.suffix_arrays import (
    build_lcp_array,
    flag_cross_shard_duplicates,
    build_suffix_array,
)
from mailscope.operators.skew import skew_aware_lookup
from mailscope.sources.scratch import materialize

SHARD_BYTES = 1 << 19
OCCURRENCES_PER_BUCKET = 128

_PAGE_BITS = 12
_WINDOW_BATCH_SIZE = 1 << 15
_MERGE_BYTES = 32 << 20
_MIN_MERGES = 256

_REGIONS_SCHEMA = "home long, is_split boolean, doc_id long, start long, text binary"
_SHARD_RESULT_SCHEMA = (
    "merge long, windows binary, doc_id array<long>, start array<long>, end array<long>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    occurrences_per_bucket: int = OCCURRENCES_PER_BUCKET,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Matches never cross
    document boundaries and are computed on the original input. Returns ``doc_id``, ``n_bytes``, the ``kept`` bytes and
    the maximal ``removed`` spans. With ``whole_characters``, spans expand to character boundaries so that ``kept`` is
    valid UTF-8.

    Null text is treated as empty, and texts are never truncated. Null and duplicate ids are handled by
    :func:`deduplicate_by_key`, other columns are ignored, and empty input returns no rows.
    """
    if length < 16:
        raise ValueError("length must be 16 at least.")
    texts = select_id_and_text(deduplicate_by_key(docs))
    segments = map_batches(
        texts,
        partial(_find_anchor_segments, length),
        "anchor long, doc_id long, start int, end int, n int",
    )
    page = F.hash("doc_id", F.shiftright("start", _PAGE_BITS))
    anchors = segments.groupBy("anchor").agg(
        F.sum("n").alias("occurrences"), F.min(page).alias("page")
    )
    occurrences = F.col("occurrences")
    anchors = materialize(anchors.filter(occurrences > 1), "anchors")

    # Round up to a power of two so that anchors with similar frequencies are salted the same way.
    n_buckets = F.pow(
        2, F.greatest(F.ceil(F.log2(occurrences / occurrences_per_bucket)), F.lit(0))
    ).cast("long")
    bucket = F.xxhash64("page", F.pmod(page, n_buckets)).alias("home")
    routes = (
        skew_aware_lookup(segments, anchors, ["anchor"], "occurrences", page)
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    route = F.struct("start", "end", bucket, (n_buckets > 1).alias("is_split"))
    routes = routes.agg(F.sort_array(F.collect_list(route)).alias("routes"))

    # Both joins with the texts are in the same query plan, so the texts are shuffled only once.
    regions = map_blocks(
        texts.join(routes, "doc_id"), _extract_regions, _REGIONS_SCHEMA
    )
    regions = regions.repartition("home").sortWithinPartitions(
        "home", "doc_id", "start"
    )
    n_split = (
        anchors.filter(occurrences > occurrences_per_bucket)
        .agg(F.sum(occurrences))
        .first()[0]
        or 0
    )
    n_merges = max(_MIN_MERGES, n_split * (length // 2 + 1) * length // _MERGE_BYTES)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in _group_into_shards(batches, shard_bytes):
            shard = _Shard(rows, length)
            yield shard.repeats()
            yield shard.sorted_windows(n_merges)

    results = map_batches(regions, search_shards, _SHARD_RESULT_SCHEMA)
    spans = results.groupBy("merge").applyInArrow(
        lambda rows: _merge_shard_results(rows, length),
        "doc_id long, start long, end long",
    )
    spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = f"doc_id long, n_bytes long, kept binary, removed {SPANS_TYPE}"
    return map_blocks(
        texts.join(spans, "doc_id", "left"),
        partial(_remove_spans, whole_characters),
        schema,
    )


def strip_repeated_passages(
    docs: DataFrame, min_words: int = 1, **options
) -> DataFrame:
    """Apply :func:`remove_repeated_bytes` to the ``text`` column of ``docs``, updating ``n_chars`` if present.

    Documents reduced to fewer than ``min_words`` words are dropped. Documents without duplicate substrings are returned
    unchanged, even if their text is null or blank.
    """
    docs = deduplicate_by_key(docs)
    metadata = docs.withColumn("text", F.col("text").isNotNull()).select(
        "doc_id", F.struct("*").alias("old")
    )
    joined = remove_repeated_bytes(docs, whole_characters=True, **options).join(
        metadata, "doc_id"
    )
    text = F.col("kept").cast("string")
    is_modified = F.size("removed") > 0
    columns = {name: F.col("old")[name] for name in docs.columns} | {
        "text": F.when(F.col("old.text"), text)
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length(text)).otherwise(
            columns["n_chars"]
        )
    has_min_words = text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}+")
    return joined.filter(~is_modified | has_min_words).select(
        [column.alias(name) for name, column in columns.items()]
    )


def _find_anchor_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the byte range of each run of windows sharing an anchor. ``n`` is 2 if the anchor recurs in it, else 1."""
    for block in blocks(batches):
        texts = TextBuffer(block["text"])
        n_windows = len(texts.bytes) - length + 1
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, n_windows)
            hashes = _hash_substrings(
                texts.eight_bytes[batch_start : batch_end + length - 8], length // 2
            )
            positions = _find_minimizer_positions(hashes, length - length // 2 + 1)
            starts = find_group_starts(positions)
            text_idx, anchor = (
                texts.text_at(batch_start + positions[starts]),
                hashes[positions[starts]],
            )
            offset = batch_start - texts.offsets[text_idx]
            start = np.maximum(starts + offset, 0)
            end = np.minimum(
                np.append(starts[1:], len(positions)) + offset + length - 1,
                texts.sizes[text_idx],
            )
            text_idx, anchor, start, end = (
                values[end - start >= length]
                for values in (text_idx, anchor, start, end)
            )
            group_starts = find_group_starts(text_idx, anchor, start >> _PAGE_BITS)
            group_sizes = np.diff(group_starts, append=len(text_idx))
            yield {
                "anchor": anchor[group_starts].view(np.int64),
                "doc_id": block["doc_id"].take(text_idx[group_starts]),
                "start": start[group_starts],
                "end": end[group_starts + group_sizes - 1],
                "n": np.minimum(group_sizes, 2),
            }


def _hash_substrings(eight_bytes: np.ndarray, size: int) -> np.ndarray:
    """Hash the substring of ``size`` bytes at each position, using prefix doubling."""
    hashes, covered = mix64(eight_bytes + GOLDEN), 8
    while covered < size:
        step = min(covered, size - covered)
        hashes = hashes[:-step] * (GOLDEN + np.uint64(2 * covered)) + hashes[step:]
        covered += step
    return hashes


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes, comparing high bits."""
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & position_mask).view(np.int64)


def _extract_regions(block: pa.RecordBatch) -> dict:
    """Merge overlapping segments with the same page and bucket into regions, and extract their bytes."""
    text_idx = pc.list_parent_indices(block["routes"]).to_numpy()
    start, end, bucket, is_split = (
        np.asarray(field) for field in block["routes"].flatten().flatten()
    )
    first_idx = find_group_starts(
        text_idx,
        bucket,
        is_split,
        start >> _PAGE_BITS,
        np.cumsum(start > np.roll(end, 1)),
    )
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    ends = np.maximum.reduceat(end, first_idx)
    return {
        "home": bucket[first_idx],
        "is_split": is_split[first_idx],
        "doc_id": block["doc_id"].take(text_idx[first_idx]),
        "start": start[first_idx],
        "text": [
            texts[row][lo:hi]
            for row, lo, hi in zip(text_idx[first_idx], start[first_idx], ends)
        ],
    }


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group regions, already sorted by bucket, into shards of about ``shard_bytes`` without splitting a bucket."""
    pending = []
    for block in blocks(batches, shard_bytes):
        buckets = block["home"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start or pending and pending[0]["home"][0].as_py() != buckets[0]:
            yield pa.concat_batches([*pending, block.slice(0, last_bucket_start)])
            pending = []
        pending.append(block.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


class _Shard:
    """Suffix array over a shard's distinct regions. Equal windows are adjacent and form an equivalence class."""

    def __init__(self, rows: pa.RecordBatch, length: int) -> None:
        encoded = rows["text"].dictionary_encode()
        self.rows = rows
        self.length = length
        self.region_of_row = encoded.indices.to_numpy()
        self.texts = texts = TextBuffer(encoded.dictionary)
        # Terminate each region with a unique sentinel so that matches cannot cross region boundaries.
        symbols = texts.bytes.astype(np.int32)
        symbols[texts.offsets[1:] - 1] = 256 + np.arange(len(texts))
        self.order = build_suffix_array(symbols)
        self.classes = np.flatnonzero(build_lcp_array(symbols, self.order) < length)
        self.region = np.repeat(np.arange(len(texts), dtype=np.int32), texts.sizes + 1)[
            self.order
        ]
        self.is_window = (
            self.order[self.classes] + length
            < texts.offsets[self.region[self.classes] + 1]
        )
        occurrences = np.add.reduceat(
            np.bincount(self.region_of_row)[self.region], self.classes
        )
        self.is_repeat = self.is_window & (occurrences > 1)

    def repeats(self) -> dict:
        """Return one row with all document spans duplicated within this shard. These need no cross-shard merge."""
        is_duplicate_start = np.zeros(len(self.order), bool)
        is_duplicate_start[self.order] = np.repeat(
            self.is_repeat, np.diff(self.classes, append=len(self.order))
        )
        starts, ends = find_true_runs(is_duplicate_start)
        first_run = np.searchsorted(starts, self.texts.offsets)
        row_idx, run_offset = expand_group_indices(
            np.diff(first_run)[self.region_of_row]
        )
        run_idx = first_run[self.region_of_row[row_idx]] + run_offset
        spans = self._in_documents(
            row_idx, starts[run_idx], ends[run_idx] + self.length - 1
        )
        return {"merge": self.rows["home"][:1], "windows": [None]} | {
            name: [values] for name, values in spans.items()
        }

    def sorted_windows(self, n_merges: int) -> dict:
        """Hash-partition the distinct windows of split regions into one sorted row per merge group.

        Known duplicates get an empty span, since they are only emitted for other shards to match against.
        """
        is_split = np.zeros(len(self.texts), bool)
        is_split[self.region_of_row[np.asarray(self.rows["is_split"])]] = True
        start = self.order[self.classes]
        region = self.region[self.classes]
        selected = np.flatnonzero(
            self.is_window & np.logical_or.reduceat(is_split[self.region], self.classes)
        )
        merge_keys = (
            self.texts.hashes(start[selected], start[selected] + self.length) % n_merges
        ).astype(np.int64)
        selected, merge_keys = selected[np.argsort(merge_keys, kind="stable")], np.sort(
            merge_keys
        )

        row_idx = np.unique(self.region_of_row, return_index=True)[1][region[selected]]
        spans = self._in_documents(
            row_idx,
            start[selected],
            start[selected] + self.length * ~self.is_repeat[selected],
        )
        partitions = [
            slice(*bounds)
            for bounds in pairwise([*find_group_starts(merge_keys), len(merge_keys)])
        ]
        windows = sliding_window_view(self.texts.bytes, self.length)
        return {
            "merge": np.unique(merge_keys),
            "windows": [
                windows[start[selected[partition]]].tobytes()
                for partition in partitions
            ],
            **{
                name: [values[partition] for partition in partitions]
                for name, values in spans.items()
            },
        }

    def _in_documents(
        self, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict:
        offset = (
            self.rows["start"].to_numpy()[row_idx]
            - self.texts.offsets[self.region_of_row[row_idx]]
        )
        return {
            "doc_id": self.rows["doc_id"].to_numpy()[row_idx],
            "start": starts + offset,
            "end": ends + offset,
        }


def _merge_shard_results(rows: pa.Table, length: int) -> pa.Table:
    """Combine the duplicate spans found within shards with the spans of windows duplicated across shards."""

    def flatten_spans(table: pa.Table) -> pa.Table:
        return pa.table(
            {name: pc.list_flatten(table[name]) for name in ("doc_id", "start", "end")}
        )

    confirmed = rows.filter(rows["windows"].is_null())
    candidates = rows.filter(rows["windows"].is_valid())
    is_duplicate = flag_cross_shard_duplicates(
        [
            np.frombuffer(windows.as_buffer(), f"S{length}")
            for windows in candidates["windows"]
        ]
    )
    duplicates = pa.concat_tables(
        [flatten_spans(confirmed), flatten_spans(candidates).filter(is_duplicate)]
    )
    return duplicates.filter(pc.less(duplicates["start"], duplicates["end"]))


def _remove_spans(whole_characters: bool, block: pa.RecordBatch) -> dict:
    texts = TextBuffer(block["text"])
    offset = texts.offsets[pc.list_parent_indices(block["spans"]).to_numpy()]
    starts, ends = (
        bound.to_numpy() + offset for bound in block["spans"].flatten().flatten()
    )
    for _ in range(3 * whole_characters):
        starts -= texts.bytes[starts] & 0xC0 == 0x80
        ends += texts.bytes[ends] & 0xC0 == 0x80
    remaining_bytes, removed_spans = texts.cut(starts, ends)
    return {
        "doc_id": block["doc_id"],
        "n_bytes": texts.sizes,
        "kept": remaining_bytes,
        "removed": removed_spans,
    }

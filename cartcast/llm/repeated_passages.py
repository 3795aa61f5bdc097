"""Remove repeated passages using a suffix array built one bucket at a time.

A passage is repeated when two suffixes match in their first `min_bytes` bytes. Suffixes are
bucketed by their minimizer, the minimum n-gram hash within those bytes, so matching suffixes always
share a bucket. So do long runs of consecutive suffixes, which are shuffled as one piece of text.

A bucket with a single run needs no sorting. In the others, identical pieces are deduplicated and
counted, and a `SuffixSorter` finds the matches. A bucket that is still too large for one task is
split recursively with longer n-grams, up to `min_bytes`, where each bucket is one distinct string.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import CartcastError
from cartcast.functions.arrays import let
from cartcast.functions.sql import columns, struct
from cartcast.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    to_list_array,
    changes,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    mix64,
    slice_batches,
    slice_batch_by_group,
)
from cartcast.llm.staging import (
    ROW_KEY_TYPE,
    PassthroughColumns,
    join_large_lookup,
    map_groups,
    row_key,
    materialize,
)
from cartcast.llm.suffix_sort import SuffixSorter

MIN_BYTES = 400
BUCKET_BYTES = 1 << 18

# Suffixes are bucketed in chunks of this size so that the working set fits in the CPU cache.
_SUFFIXES_PER_PASS = 1 << 15
_MAX_RUN_SUFFIXES = 1 << 12

_RUNS_SCHEMA = f"key {ROW_KEY_TYPE}, start bigint, stop bigint, piece {ROW_KEY_TYPE}, copies bigint, periodic boolean"
_REPEATS_SCHEMA = (
    f"key {ROW_KEY_TYPE}, repeats array<struct<start: bigint, stop: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every repeated substring of `min_bytes` UTF-8 bytes from `docs` (doc_id, text).

    All occurrences are removed, within or across documents, including overlapping ones. A match
    never spans a document boundary. Returns all input columns and adds or replaces three:
    `removed_spans`, the maximal removed byte ranges (start, stop); `kept_bytes`, the remaining
    bytes; and `kept_text`, those bytes as text with any split character replaced by U+FFFD.

    Null text is treated as empty, and long texts are searched in full. Ids may be null or
    duplicated; duplicate rows count as separate occurrences. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise CartcastError("passages must be at least 8 bytes long")
    gram_sizes = sorted({max(8, min_bytes // 3), max(8, min_bytes - 15), min_bytes})
    key = row_key("doc_id", "text").alias("key")
    texts = docs.select(key, *columns(data="binary(text)", copies="1L"))
    repeats = _find_repeated_suffixes(texts, min_bytes, gram_sizes, bucket_bytes)
    spans_sql = _extend_and_merge_ranges("repeats", reach=min_bytes - 1)
    spans = materialize(
        repeats.selectExpr("key", f"{spans_sql} AS spans"), "repeated-spans"
    )

    gaps_sql = (
        "zip_with(array_prepend(spans.stop, 0L), array_append(spans.start, bigint(length(data))),"
        " (gap_start, gap_stop) -> string(substring(data, gap_start + 1, gap_stop - gap_start)))"
    )
    added_columns = {
        "removed_spans": "spans",
        "kept_bytes": "binary(array_join(gaps, ''))",
        "kept_text": "array_join(transform(gaps, gap -> make_valid_utf8(gap)), '')",
    }
    passthrough = PassthroughColumns(docs, without=added_columns)
    return (
        docs.select(key, *passthrough.renamed())
        .join(spans.hint("merge"), "key", "left")
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .withColumn(
            "gaps",
            F.expr(
                let("data", f"coalesce(binary({passthrough['text']}), X'')", gaps_sql)
            ),
        )
        .select(*passthrough.restored(), *columns(**added_columns))
    )


def _extend_and_merge_ranges(ranges_sql: str, reach: int = 0) -> str:
    """Build SQL that extends sorted, disjoint ranges by `reach` and merges any that then touch."""
    firsts = f"filter(parts, (r, i) -> i = 0 OR r.start > parts[i - 1].stop + {reach})"
    is_last = "i = size(parts) - 1"
    lasts = (
        f"filter(parts, (r, i) -> {is_last} OR parts[i + 1].start > r.stop + {reach})"
    )
    merged = struct(start="a.start", stop=f"b.stop + {reach}")
    return let("parts", ranges_sql, f"zip_with({firsts}, {lasts}, (a, b) -> {merged})")


def _find_repeated_suffixes(
    texts: DataFrame, depth: int, gram_sizes: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return the sorted ranges of repeated suffixes for each key in `texts` (key, data, copies)."""
    runs = _find_candidate_runs(texts, depth, gram_sizes[0])
    runs, duplicate_runs = runs.filter("piece IS NOT NULL"), runs.filter(
        "piece IS NULL"
    )
    pieces = _deduplicate_pieces(runs, texts, depth)
    sizes = pieces.groupBy("bucket").agg(*columns(size="sum(size)"))
    oversized_buckets = materialize(
        sizes.filter(f"size > {bucket_bytes:d}").select("bucket"), "crowded-buckets"
    )
    sort_buckets = partial(_sort_buckets, depth=depth)
    if len(gram_sizes) == 1 or oversized_buckets.isEmpty():
        matches = map_groups(pieces, "bucket", sort_buckets, _REPEATS_SCHEMA)
    else:
        pieces_to_sort, pieces_to_split = (
            join_large_lookup(pieces, oversized_buckets, "bucket", ["key"], how)
            for how in ("left_anti", "left_semi")
        )
        pieces_to_split = materialize(
            pieces_to_split.repartition("key"), "crowded-pieces"
        )
        split_matches = _find_repeated_suffixes(
            pieces_to_split, depth, gram_sizes[1:], bucket_bytes
        )
        matches = map_groups(
            pieces_to_sort, "bucket", sort_buckets, _REPEATS_SCHEMA
        ).union(split_matches)

    matches = materialize(matches.withColumnRenamed("key", "piece"), "tied-suffixes")
    absolute_range = struct(start="start + within.start", stop="start + within.stop")
    return (
        join_large_lookup(
            runs.select("piece", "key", "start"), matches, "piece", ["key", "start"]
        )
        .selectExpr("key", "start", "explode(repeats) AS within")
        .selectExpr("key", f"{absolute_range} AS suffixes")
        .union(duplicate_runs.selectExpr("key", "struct(start, stop)"))
        .distinct()
        .groupBy("key")
        .agg(
            *columns(
                repeats=_extend_and_merge_ranges("sort_array(collect_list(suffixes))")
            )
        )
    )


def _find_candidate_runs(texts: DataFrame, depth: int, gram: int) -> DataFrame:
    all_runs = materialize(
        texts.mapInArrow(
            partial(_split_into_runs, depth=depth, gram=gram), _RUNS_SCHEMA
        ),
        "runs",
    )
    runs = all_runs.filter("piece IS NOT NULL").withColumn("bucket", F.col("piece.id"))
    buckets = runs.groupBy("bucket").agg(
        *columns(may_tie="sum(copies) > 1 OR bool_or(periodic)")
    )
    buckets = materialize(buckets.filter("may_tie"), "shared-buckets")
    candidates = join_large_lookup(
        runs, buckets, "bucket", ["key", "start"], "left_semi"
    )
    candidates = candidates.select(*all_runs.columns).union(
        all_runs.filter("piece IS NULL")
    )
    return materialize(candidates, "shared-runs", replacing=[all_runs, buckets])


def _deduplicate_pieces(runs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Return one row per distinct piece, with its bytes and occurrence count."""
    piece_ranges = (
        runs.groupBy("piece")
        .agg(*columns(copies="sum(copies)", place="min((key, start, stop))"))
        .groupBy("place.key")
        .agg(*columns(wanted="collect_list((piece, copies, place.start, place.stop))"))
    )
    piece_sql = struct(
        key="w.piece",
        data=f"substring(whole, w.start + 1, w.stop - w.start + {depth - 1})",
        copies="w.copies",
    )
    extract_sql = let("whole", "data", f"transform(wanted, w -> {piece_sql})")
    pieces = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(piece_ranges.hint("merge"), "key")
        .selectExpr(f"inline({extract_sql})")
        .selectExpr("*", "key.id AS bucket", "length(data) AS size")
    )
    return materialize(pieces, "pieces")


def _assign_suffix_buckets(
    data: np.ndarray, depth: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each `depth`-byte window's bucket and whether its first n-gram is the minimizer."""
    hashes = mix64(sliding_uint64(data)[:-7].copy())
    hashed_bytes = 8
    while hashed_bytes < gram:
        step = min(hashed_bytes, gram - hashed_bytes)
        combined = hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * hashed_bytes))
        combined ^= combined >> np.uint64(32)
        combined += hashes[step:]
        hashes = combined
        hashed_bytes = hashed_bytes + step
    minimizers, window_size = hashes, 1
    while window_size <= depth - gram:
        step = min(window_size, depth - gram + 1 - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step
    return minimizers, hashes[: len(minimizers)] == minimizers


def _split_into_runs(batches: Batches, depth: int, gram: int) -> Batches:
    """Split each text into runs of consecutive suffixes that share a bucket.

    A `piece` is identified by its bucket and content hash. Two suffixes in the same run can match
    only if the run's minimizer occurs twice, which the `periodic` column flags. Duplicate pieces
    within a batch are counted towards the first occurrence and get a null `piece`.
    """
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        if len(data) < depth:
            continue
        chunks = [
            _assign_suffix_buckets(
                data[start : start + _SUFFIXES_PER_PASS + depth - 1], depth, gram
            )
            for start in range(0, len(data) - depth + 1, _SUFFIXES_PER_PASS)
        ]
        bucket_ids, starts_with_minimizer = map(np.concatenate, zip(*chunks))
        is_run_start = changes(bucket_ids)
        is_run_start[offsets[offsets < len(bucket_ids)]] = True
        starts = np.flatnonzero(is_run_start)
        n_splits = -(-np.diff(starts, append=len(bucket_ids)) // _MAX_RUN_SUFFIXES)
        starts = (
            np.repeat(starts, n_splits)
            + concat_ranges(np.zeros_like(n_splits), n_splits) * _MAX_RUN_SUFFIXES
        )

        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(bucket_ids)), offsets[text_idx + 1] - depth + 1
        )
        text_idx, starts, stops = (
            values[stops > starts] for values in (text_idx, starts, stops)
        )
        minimizer_idx = np.flatnonzero(starts_with_minimizer)
        is_periodic = np.searchsorted(minimizer_idx, stops - 1) > np.searchsorted(
            minimizer_idx, starts
        )
        view, ends = memoryview(data), (stops + depth - 1).tolist()
        digests = [
            xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends)
        ]
        piece_keys = np.array([bucket_ids[starts], np.array(digests, np.uint64)]).view(
            np.int64
        )

        counts = _sum_duplicate_counts(piece_keys, batch["copies"].to_numpy()[text_idx])
        run_idx = np.flatnonzero((counts > 0) | changes(counts > 0) | changes(text_idx))
        text_offsets = offsets[text_idx[run_idx]]
        is_duplicate = pa.array(counts[run_idx] == 0)
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx[run_idx]),
                "start": starts[run_idx] - text_offsets,
                "stop": np.maximum.reduceat(stops, run_idx) - text_offsets,
                "piece": pa.StructArray.from_arrays(
                    piece_keys[:, run_idx], ["id", "content"], mask=is_duplicate
                ),
                "copies": counts[run_idx],
                "periodic": is_periodic[run_idx],
            }
        )


def _sum_duplicate_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` into the first occurrence of each column of `keys`; duplicates get 0."""
    order = np.lexsort(keys)
    group_starts = np.flatnonzero(changes(keys[0, order]) | changes(keys[1, order]))
    totals = np.zeros_like(counts)
    totals[order[group_starts]] = np.add.reduceat(counts[order], group_starts)
    return totals


def _sort_buckets(buckets: pa.RecordBatch, depth: int) -> Batches:
    """Sort suffixes one block of buckets at a time and yield each piece's repeated ranges."""
    for block in slice_batch_by_group(buckets, "bucket", "data"):
        data, offsets = flatten_bytes(block["data"])
        n_suffixes = np.diff(offsets) - depth + 1
        suffixes = concat_ranges(offsets[:-1], n_suffixes)
        ranks = SuffixSorter(data, depth).ranks(suffixes)
        occurrences = np.bincount(
            ranks, np.repeat(block["copies"].to_numpy(), n_suffixes)
        )
        repeated = suffixes[occurrences[ranks] > 1]

        range_offsets = np.flatnonzero(changes(repeated - np.arange(len(repeated))))
        piece_idx = np.searchsorted(offsets, repeated[range_offsets], side="right") - 1
        starts = repeated[range_offsets] - offsets[piece_idx]
        stops = starts + np.diff(range_offsets, append=len(repeated))
        list_offsets = np.flatnonzero(changes(piece_idx))
        repeats = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "key": block["key"].take(piece_idx[list_offsets]),
                "repeats": to_list_array(
                    repeats, np.append(list_offsets, len(piece_idx))
                ),
            }
        )

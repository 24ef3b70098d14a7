"""Find and remove repeated substrings in a corpus using a partitioned suffix array.

A *window* is any ``min_length`` consecutive bytes of a text. Its *seed* is a minimizer determined only by the window's
content, and consecutive windows with the same seed form a *segment*. Identical windows have identical seeds, so the
suffix array can be partitioned into one independent bucket per seed, skipping seeds that occur only once. Segments are
deduplicated by a 128-bit hash, and buckets that are still oversized are split using longer seeds. As a result, no task
holds more than ``max_bucket`` segments at a time, regardless of skew, and no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh32_digest

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.hashing import block_hashes, sliding_uint64
from churnwell.llm.suffix_array import (
    Segment,
    Suffix,
    common_prefix_length,
    find_repeats_around_seed,
)
from churnwell.llm.words import split_into_chunks
from churnwell.operators.groups import max_row_per_key, union_by_name
from churnwell.operators.skew import broadcast_if_small

MIN_LENGTH = 400
PASSAGE_WORDS = 51
MAX_BUCKET_SIZE = 512

_SPLIT_FACTOR = 8
_GROWTH_FACTOR = 32
_WINDOW_BATCH_SIZE = 2**18
_CODE_BYTES = 4
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

TextEncoder = Callable[[bytes], bytes]
Repeats = Iterable[tuple[int, list[Suffix]]]
# Converts a bucket's repeats to output rows of (segment index, offset in segment, length, repeat hash).
RepeatReporter = Callable[[Repeats], Iterable[tuple[int, int, int, bytes | None]]]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    text: str = "text",
    doc_id: str = "doc_id",
    max_bucket: int = MAX_BUCKET_SIZE,
    whole_characters: bool = False,
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Remove all occurrences of every substring of at least ``min_length`` bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. Adds
    ``removed_spans`` (the maximal removed spans, as ``start`` and ``stop`` byte offsets) and ``kept_bytes`` (the
    remaining text). A span can split a character; ``whole_characters`` drops such partial characters so that the
    result is valid UTF-8.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of their byte length or
    the ASCII whitespace between words. Words are compared by 32-bit hash; collisions cannot cause false negatives.
    ``repeated_words`` then lists the covered spans as ``start`` and ``stop`` word offsets. If ``cut_words`` is false,
    these spans are only reported, and ``min_length`` alone determines what is removed.

    All input rows and their other columns are preserved. Duplicate rows count as repeats, so the text is removed from
    both. Null text is treated as empty; nothing is removed from texts that are too short to contain a repeat.
    """
    if min_words is not None and min_words < 1:
        raise ConfigurationError("min_words must be at least 1")
    texts = _select_keyed_texts(docs, text, doc_id)
    key_col = frames.unique_column_name(docs, "doc")
    spans_by_doc = _find_repeated_spans(
        texts, _SeedingStrategy.of(min_length, max_bucket)
    ).toDF(key_col, "removed_spans")
    keyed_docs = (
        docs.withColumn(key_col, frames.document_key(doc_id, text))
        .drop("removed_spans")
        .join(spans_by_doc, key_col, "left")
    )

    word_spans = lit(None).cast(_SPANS_TYPE)
    if min_words is not None:
        encoded_spans = _find_repeated_spans(
            texts,
            _SeedingStrategy.of(min_words * _CODE_BYTES, max_bucket, _encode_words),
        )
        spans_by_doc = encoded_spans.select(
            col("doc").alias(key_col),
            transform("spans", _to_word_span).alias("repeated_words"),
        )
        keyed_docs = keyed_docs.drop("repeated_words").join(
            spans_by_doc, key_col, "left"
        )
        keyed_docs = keyed_docs.withColumn(
            "repeated_words", coalesce("repeated_words", array())
        )
        if cut_words:
            word_spans = when(F.size("repeated_words") > 0, col("repeated_words"))

    # Send only texts with spans to remove to Python, in a single UDF call: a second call would need a second worker.
    has_removals = col("removed_spans").isNotNull() | word_spans.isNotNull()
    udf_input = when(
        has_removals,
        struct(
            frames.utf8(text).alias("text"),
            "removed_spans",
            word_spans.alias("word_spans"),
        ),
    )
    udf_output = frames.apply_arrow_udf(
        partial(_remove_spans, whole_characters=whole_characters),
        udf_input,
        f"spans {_SPANS_TYPE}, kept binary",
    )
    result_col = frames.unique_column_name(docs, "cut")
    output_columns = {
        "removed_spans": coalesce(col(result_col)["spans"], array()),
        "kept_bytes": coalesce(col(result_col)["kept"], frames.utf8(text)),
    }
    return (
        keyed_docs.withColumn(result_col, udf_output)
        .withColumns(output_columns)
        .drop(key_col, result_col)
    )


def maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    text: str = "text",
    doc_id: str = "doc_id",
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the maximal repeats that ``remove_repeats`` would remove, with one row per occurrence.

    Columns: ``repeat_id``, ``length``, ``n_occurrences``, the document ID and ``start``. No repeat can be extended in
    either direction without losing an occurrence, and every repeated window is contained in a repeat with exactly the
    same occurrences. A long repeat whose windows all also occur elsewhere may be reported only via their repeats.
    """
    texts = _select_keyed_texts(docs, text, doc_id)
    fragments = frames.materialize_and_clean_shuffle(
        _find_occurrences(
            texts, _SeedingStrategy.of(min_length, max_bucket), _report_all_occurrences
        )
    )
    starts = explode(sequence("start", col("stop") - col("length"), "stride"))
    occurrences = fragments.select("piece", "length", "doc", starts.alias("start"))
    repeats = _extend_chains(
        _build_chains(occurrences), occurrences.drop("length"), texts
    )
    return (
        occurrences.drop("length")
        .join(repeats, "piece")
        .select(
            lower(F.hex("piece")).alias("repeat_id"),
            "length",
            "layout.n_occurrences",
            col("doc.id").alias(doc_id),
            (col("start") - col("shift")).alias("start"),
        )
    )


@dataclass(frozen=True)
class _SeedingStrategy:
    """Seed selection settings. A seed starts in a window's first ``reach`` bytes (a power of two) and has the maximum
    length that always fits in the window.

    ``spell`` encodes a text into the bytes to search. It runs in the task that reads the text: a separate column would
    need a second Python worker per core, and idle workers retain their memory during later jobs.
    """

    min_length: int
    reach: int
    max_bucket: int
    spell: TextEncoder

    @classmethod
    def of(
        cls, min_length: int, max_bucket: int, encoder: TextEncoder = bytes
    ) -> _SeedingStrategy:
        if min_length < 2 or max_bucket < 1:
            raise ConfigurationError(
                "min_length must be at least 2 and max_bucket at least 1"
            )
        return cls(
            min_length,
            2 ** ((min_length * 3 // 4).bit_length() - 1),
            max_bucket,
            encoder,
        )

    @property
    def seed_length(self) -> int:
        return self.min_length - self.reach + 1

    def segments(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the (start, seed start, stop) offsets of each segment in the text."""
        n_windows = len(text) - self.min_length + 1
        start = 0
        seed_start = None
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            n_positions = (
                min(_WINDOW_BATCH_SIZE, n_windows - batch_start) + self.reach - 1
            )
            hashes = block_hashes(
                sliding_uint64(text[batch_start : batch_start + n_positions + 7])[
                    :n_positions
                ],
                self.seed_length,
            )
            minimizers = hashes >> 32 << 32 | np.arange(
                batch_start, batch_start + n_positions, dtype=np.uint64
            )
            for level in range(self.reach.bit_length() - 1):
                minimizers = np.minimum(
                    minimizers[: -(2**level)], minimizers[2**level :]
                )
            boundaries = np.flatnonzero(
                np.concatenate(([True], minimizers[1:] != minimizers[:-1]))
            )
            for window_start, next_seed_start in zip(
                (boundaries + batch_start).tolist(),
                minimizers[boundaries].astype(np.uint32).tolist(),
            ):
                if next_seed_start != seed_start:
                    if seed_start is not None:
                        yield start, seed_start, window_start - 1 + self.min_length
                    start, seed_start = window_start, next_seed_start
        if seed_start is not None:
            yield start, seed_start, len(text)


def _select_keyed_texts(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return docs.select(
        frames.document_key(doc_id, text).alias("doc"), frames.utf8(text).alias("text")
    )


def _encode_words(text: bytes) -> bytes:
    """Encode each word as a hash of ``_CODE_BYTES`` bytes, so word counts map to fixed byte lengths."""
    return b"".join(
        b"".join(map(xxh32_digest, chunk.split())) for chunk in split_into_chunks(text)
    )


def _to_word_span(span: Column) -> Column:
    """Convert a byte span of ``_encode_words`` output to the span of words it fully contains."""
    start = ceil(span["start"] / _CODE_BYTES)
    stop = floor(span["stop"] / _CODE_BYTES)
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def _find_repeated_spans(texts: DataFrame, strategy: _SeedingStrategy) -> DataFrame:
    """Return the maximal spans covered by repeated windows for each ``doc`` that has any."""
    covered_spans = _find_occurrences(texts, strategy, _report_covered_spans)
    span_groups = _group_overlapping_spans(
        covered_spans.select("doc", "start", "stop").distinct(), "doc"
    ).groupBy("doc", "group")
    spans = span_groups.agg(
        struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias("span")
    )
    return frames.materialize_and_clean_shuffle(
        spans.groupBy("doc").agg(sort_array(collect_list("span")).alias("spans"))
    )


def _find_occurrences(
    texts: DataFrame, strategy: _SeedingStrategy, reporter: RepeatReporter
) -> DataFrame:
    """Find repeats and map the ``reporter`` output to document offsets. Each match is ``length`` bytes at ``start``;
    in periodic text it recurs every ``stride`` bytes up to ``stop``."""
    locations = frames.materialize_and_clean_shuffle(_locate_segments(texts, strategy))
    shared_seeds = frames.materialize_and_clean_shuffle(
        locations.groupBy("seed").agg(F.sum("times").alias("times")).filter("times > 1")
    )
    locations = frames.materialize_and_clean_shuffle(
        locations.join(shared_seeds, "seed", "left_semi")
    )

    matches = frames.materialize_and_clean_shuffle(
        _search_buckets(
            frames.materialize_and_clean_shuffle(
                _deduplicate_segments(locations, texts, strategy.spell)
            ),
            strategy,
            reporter,
        )
    )
    stride = col("size") - strategy.min_length + 1
    start = col("start") + col("offset")
    stop = start + (col("times") - 1) * stride + col("length")
    return locations.join(matches, "segment").select(
        "piece",
        "doc",
        "length",
        start.alias("start"),
        stop.alias("stop"),
        stride.alias("stride"),
    )


def _locate_segments(texts: DataFrame, strategy: _SeedingStrategy) -> DataFrame:
    """Return segment hashes and offsets, run-length encoding the consecutive duplicates found in periodic text."""

    def hash_segments(text: bytes) -> Iterator[tuple[tuple, int]]:
        for start, seed_start, stop in strategy.segments(text):
            seed_hash = (
                xxh3_64_intdigest(text[seed_start : seed_start + strategy.seed_length])
                - 2**63
            )
            yield (
                seed_hash,
                xxh3_128_digest(text[start:stop]),
                seed_start - start,
                stop - start,
            ), start

    def iter_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc, text in frames.iter_rows(batches):
            for segment, run in groupby(
                hash_segments(strategy.spell(text)), itemgetter(0)
            ):
                yield doc, *segment, next(run)[1], 1 + sum(1 for _ in run)

    segment_schema = (
        "seed long, segment binary, lead int, size int, start int, times int"
    )
    return frames.map_to_rows(
        texts,
        iter_locations,
        f"doc {frames.get_column_type(texts, 'doc')}, {segment_schema}",
    )


def _deduplicate_segments(
    locations: DataFrame, texts: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Return each distinct segment with its bytes, read from one occurrence, and a flag for whether it has duplicates."""
    distinct_segments = locations.groupBy("seed", "segment", "lead", "size").agg(
        F.min(struct("doc", "start")).alias("place"),
        (F.sum("times") > 1).alias("copied"),
    )
    return _with_text_slices(
        distinct_segments.select(
            "seed", "segment", "lead", "copied", "place.*", "size"
        ),
        texts,
        encoder,
    )


def _with_text_slices(
    requests: DataFrame, texts: DataFrame, encoder: TextEncoder = bytes
) -> DataFrame:
    """Replace ``doc``, ``start`` and ``size`` with the ``text`` slice they specify. A negative size reads backwards."""
    passthrough = requests.drop("doc", "start", "size")
    requests_by_doc = requests.groupBy("doc").agg(
        collect_list(struct(*passthrough.columns, "start", "size")).alias("wanted")
    )

    def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, doc_rows in groupby(frames.iter_rows(batches), itemgetter(0)):
            _, raw_text, doc_requests = next(doc_rows)
            text = encoder(raw_text)
            for *passthrough_values, start, size in map(dict.values, doc_requests):
                yield *passthrough_values, (
                    text[start : start + size]
                    if size > 0
                    else text[max(start + size, 0) : start][::-1]
                )

    schema = ", ".join(map(" ".join, [*passthrough.dtypes, ("text", "binary")]))
    return frames.map_to_rows(
        texts.join(frames.materialize_and_clean_shuffle(requests_by_doc), "doc"),
        read_slices,
        schema,
    )


def _search_buckets(
    segments: DataFrame, strategy: _SeedingStrategy, reporter: RepeatReporter
) -> DataFrame:
    """Scan buckets within the size limit and recursively split oversized ones using longer seeds.

    The recursion always terminates: once a seed spans a whole window, each bucket has only one distinct segment.
    """
    skewed_seeds = frames.materialize_and_clean_shuffle(
        segments.groupBy("seed")
        .count()
        .filter(col("count") > strategy.max_bucket)
        .select("seed")
    )
    if skewed_seeds.isEmpty():
        return _scan_buckets(segments, strategy, reporter)

    skewed_seeds = broadcast_if_small(skewed_seeds)
    refined_strategy = replace(strategy, reach=max(strategy.reach // _SPLIT_FACTOR, 1))
    subsegments = frames.materialize_and_clean_shuffle(
        _split(
            segments.join(skewed_seeds, "seed", "left_semi").distinct(),
            refined_strategy,
        )
    )
    has_duplicates = (count("*") > 1) | bool_or("copied")
    distinct_subsegments = frames.materialize_and_clean_shuffle(
        subsegments.groupBy("seed", "segment", "lead", "text").agg(
            has_duplicates.alias("copied")
        )
    )
    matches = subsegments.join(
        frames.materialize_and_clean_shuffle(
            _search_buckets(distinct_subsegments, refined_strategy, reporter)
        ),
        "segment",
    ).select(
        col("whole").alias("segment"),
        (col("shift") + col("offset")).alias("offset"),
        "length",
        "piece",
    )
    return _scan_buckets(
        segments.join(skewed_seeds, "seed", "left_anti"), strategy, reporter
    ).unionByName(matches)


def _split(segments: DataFrame, refined_strategy: _SeedingStrategy) -> DataFrame:
    """Split segments into bands of windows that start at a similar distance before the seed.

    The bytes shared by all windows in a band become its new, longer seed.
    """
    last_window = octet_length("text") - refined_strategy.min_length
    seed_offsets = col("lead") - last_window, col("lead")
    min_band, max_band = (
        floor(offset / refined_strategy.reach).cast("int") for offset in seed_offsets
    )
    bands = segments.withColumn("band", explode(sequence(min_band, max_band)))
    seed_start = col("lead") - col("band") * refined_strategy.reach
    first_start = greatest(seed_start - refined_strategy.reach + 1, lit(0))
    last_start = least(seed_start, last_window)
    subsegment = substring(
        "text", first_start + 1, last_start - first_start + refined_strategy.min_length
    )
    return bands.select(
        col("segment").alias("whole"),
        first_start.alias("shift"),
        xxhash64(
            "seed",
            "band",
            substring("text", seed_start + 1, refined_strategy.seed_length),
        ).alias("seed"),
        unhex(sha2(subsegment, 256)).alias("segment"),
        (seed_start - first_start).alias("lead"),
        "copied",
        subsegment.alias("text"),
    )


def _scan_buckets(
    segments: DataFrame, strategy: _SeedingStrategy, reporter: RepeatReporter
) -> DataFrame:
    """Build and scan the suffix array partition for each bucket."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, bucket in groupby(frames.iter_rows(batches), itemgetter(0)):
            segment_ids, bucket_segments = [], []
            for _, segment_id, seed_offset, has_duplicates, text in set(bucket):
                # A second entry represents all remaining occurrences of a duplicated segment.
                segment_ids += [segment_id] * (1 + has_duplicates)
                bucket_segments += [
                    Segment(text, seed_offset + strategy.seed_length)
                ] * (1 + has_duplicates)
            repeats = find_repeats_around_seed(
                bucket_segments, strategy.seed_length, strategy.min_length
            )
            yield from sorted(
                {
                    (segment_ids[index], *match_fields)
                    for index, *match_fields in reporter(repeats)
                }
            )

    buckets = segments.select("seed", "segment", "lead", "copied", "text").repartition(
        "seed"
    )
    schema = "segment binary, offset int, length int, piece binary"
    return frames.map_to_rows(
        buckets.sortWithinPartitions("seed"), scan_partition, schema
    )


def _report_all_occurrences(repeats: Repeats) -> Iterator[tuple[int, int, int, bytes]]:
    for length, occurrences in repeats:
        repeat_hash = xxh3_128_digest(occurrences[0].text[:length])
        for occurrence in occurrences:
            yield occurrence.segment, occurrence.start, length, repeat_hash


def _report_covered_spans(repeats: Repeats) -> Iterator[tuple[int, int, int, None]]:
    """Yield one span per segment. All occurrences in a segment contain its seed, so their union is contiguous."""
    starts: dict[int, int] = {}
    stops: dict[int, int] = {}
    for length, occurrences in repeats:
        for _, segment, start, _ in occurrences:
            starts[segment] = min(start, starts.get(segment, start))
            stops[segment] = max(start + length, stops.get(segment, 0))
    return (
        (segment, start, stops[segment] - start, None)
        for segment, start in starts.items()
    )


def _build_chains(occurrences: DataFrame) -> DataFrame:
    """Merge the overlapping per-bucket fragments of each long repeat into a chain, keyed by its first fragment.

    These fragments share a ``layout``: they occur in the same documents at the same relative offsets.
    """
    origins = frames.materialize_and_clean_shuffle(
        occurrences.groupBy("piece").agg(
            F.min(struct("doc", "start"))["start"].alias("origin")
        )
    )
    position_hash = xxhash64("doc", col("start") - col("origin")).cast("decimal(38,0)")
    layout = struct(
        count("*").alias("n_occurrences"), F.sum(position_hash).alias("positions")
    )
    fragments = (
        occurrences.join(origins, "piece")
        .groupBy("piece", "origin", "length")
        .agg(layout.alias("layout"))
    )
    fragments = fragments.withColumns(
        {"start": col("origin"), "stop": col("origin") + col("length")}
    )
    span_aggs = F.min("start").alias("origin"), (F.max("stop") - F.min("start")).alias(
        "length"
    )
    chains = _group_overlapping_spans(fragments, "layout").groupBy("layout", "group")
    return frames.materialize_and_clean_shuffle(
        chains.agg(
            min_by("piece", struct("start", "stop")).alias("piece"), *span_aggs
        ).drop("group")
    )


def _extend_chains(
    chains: DataFrame, occurrences: DataFrame, texts: DataFrame
) -> DataFrame:
    """Extend each chain in both directions while all its occurrences match; ``shift`` is the left extension in bytes.

    A chain is truncated where it meets a more frequent passage. The common prefix of a set of strings equals that of
    its lexicographic minimum and maximum, so a group never has to be collected.
    """
    active_chains = chains.withColumn("shift", lit(0))
    completed = []
    step = _GROWTH_FACTOR
    prefix_length = frames.apply_arrow_udf(
        _common_prefix_lengths, struct("least", "greatest"), "int"
    )
    start = col("start") - col("shift")
    is_left = col("is_left")
    extension = col("gain")
    while not (completed and active_chains.isEmpty()):
        endpoints = occurrences.join(active_chains, "piece").withColumn(
            "is_left", explode(lit([True, False]))
        )
        boundary = when(is_left, start).otherwise(start + col("length"))
        size = when(is_left, -step).otherwise(step)
        contexts = _with_text_slices(
            endpoints.select(
                "piece", "is_left", "doc", boundary.alias("start"), size.alias("size")
            ),
            texts,
        )
        context_bounds = contexts.groupBy("piece", "is_left").agg(
            F.min("text").alias("least"), F.max("text").alias("greatest")
        )
        extension_aggs = (
            F.max(when(is_left, extension)).alias("left"),
            F.sum(extension).alias("both"),
            F.max(extension).alias("most"),
        )
        extensions = (
            context_bounds.withColumn("gain", prefix_length)
            .groupBy("piece")
            .agg(*extension_aggs)
        )
        updated_columns = {
            "shift": col("shift") + col("left"),
            "length": (col("length") + col("both")).cast("int"),
        }
        extended_chains = active_chains.join(extensions, "piece").withColumns(
            updated_columns | {"growing": col("most") == step}
        )
        extended_chains = frames.materialize_and_clean_shuffle(
            extended_chains.drop("left", "both", "most")
        )
        completed.append(extended_chains.filter(~col("growing")))
        active_chains = extended_chains.filter("growing")
        step = min(step * _GROWTH_FACTOR, frames.CHUNK_BYTES)
    maximal_chains = union_by_name(completed).withColumn(
        "origin", col("origin") - col("shift")
    )
    return frames.materialize_and_clean_shuffle(
        max_row_per_key(maximal_chains, ["layout", "origin"], ["piece"])
    )


def _common_prefix_lengths(pairs: pa.StructArray) -> pa.Array:
    return pa.array(
        (common_prefix_length(*pair.as_py().values()) for pair in pairs), pa.int32()
    )


def _group_overlapping_spans(spans: DataFrame, partition_col: str) -> DataFrame:
    """Assign adjacent or overlapping spans the same ``group``. Each window partition covers at most one text."""
    window = Window.partitionBy(partition_col).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("opens", col("start") > prev_max_stop).withColumn(
        "group", count_if("opens").over(window)
    )


def _merge_spans(
    text: bytes, spans: list[dict[str, int]], word_spans: list[dict[str, int]]
) -> list[dict[str, int]]:
    """Merge byte spans and word spans into maximal contiguous byte spans."""

    def find_runs(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)

    word_bounds = find_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
    removal_mask = np.zeros(len(text), bool)
    for start, stop in map(dict.values, spans):
        removal_mask[start:stop] = True
    for start, stop in map(dict.values, word_spans):
        removal_mask[word_bounds[start, 0] : word_bounds[stop - 1, 1]] = True
    return [
        {"start": start, "stop": stop}
        for start, stop in find_runs(removal_mask).tolist()
    ]


def _remove_spans(work: pa.StructArray, whole_characters: bool) -> pa.Array:
    """Return the removed spans and the remaining bytes for each text."""

    def remove_from_text(
        text: bytes,
        removed_spans: list[dict[str, int]] | None,
        word_spans: list[dict[str, int]] | None,
    ) -> tuple:
        spans = (
            _merge_spans(text, removed_spans or [], word_spans)
            if word_spans
            else removed_spans
        )
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        parts = (
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        return spans, b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    result_type = pa.struct(
        {
            "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
            "kept": pa.binary(),
        }
    )
    return pa.array(
        (remove_from_text(**row.as_py()) if row.is_valid else None for row in work),
        result_type,
    )

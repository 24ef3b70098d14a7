"""Length-bucketed training batches that minimize padding for a given number of buckets.

Documents are split into sequences of bounded length, so the length histogram is small for any corpus. Dynamic
programming over the histogram finds the bucket boundaries. Each bucket's sequences are then shuffled by hash, numbered,
and grouped into the largest batches that fit the token budget at the bucket's padded length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from churnwell.errors import ConfigurationError
from churnwell.llm import frames
from churnwell.llm.numbering import number_rows
from churnwell.llm.token_files import END_ID
from churnwell.llm.tokenizer import broadcast_tokenizer
from churnwell.session import materialize

_SEQUENCE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class BatchingSettings:
    """Batching limits: ``max_length`` tokens per sequence and ``token_budget`` tokens per batch, including padding."""

    max_length: int = 4_096
    token_budget: int = 65_536
    n_buckets: int = 16
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ConfigurationError(
                "need n_buckets >= 1 and 1 <= max_length <= token_budget"
            )


def pack_documents(
    docs: DataFrame,
    settings: BatchingSettings = BatchingSettings(),
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Tokenize each document, split it into sequences and assign each sequence to a batch.

    Returns one row per sequence: the document ID, ``piece`` (zero-based; long texts are split, never truncated),
    ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` (both consecutive from 0), and
    ``token_ids``, packed as 2-byte little-endian integers (4-byte for a large vocabulary). Every document ends with
    ``end_id``, so a null or empty text yields one token. Only the last batch in a bucket can be partially filled. The
    result is independent of input row order and partitioning.
    """
    sequences = _tokenize_to_sequences(
        docs, settings.max_length, tokenizer_file, end_id, text_col, id_col
    )
    shuffle_key = xxhash64(lit(settings.seed), "id", "piece", "token_ids")
    sequences = materialize(
        sequences.withColumn("sequence", monotonically_increasing_id())
    )
    assignments = assign_batches(
        sequences.select("sequence", "n_tokens", shuffle_key.alias("draw")), settings
    )
    return sequences.join(assignments.drop("n_tokens", "draw"), "sequence").select(
        col("id").alias(id_col),
        "piece",
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
        "token_ids",
    )


def assign_batches(sequences: DataFrame, settings: BatchingSettings) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` columns. The input needs ``n_tokens``, between 1
    and ``max_length``, and ``draw``, the sort key within each bucket."""
    sequences = materialize(sequences)
    valid_length = when(
        col("n_tokens").between(1, settings.max_length), col("n_tokens")
    )
    histogram = dict(sequences.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ConfigurationError(f"a sequence has 1 to {settings.max_length} tokens")

    boundaries = find_optimal_boundaries(histogram, settings.n_buckets) or [
        settings.max_length
    ]
    batch_sizes = [settings.token_budget // boundary for boundary in boundaries]
    row_offsets = [0]
    batch_offsets = [0]
    for boundary, batch_size in zip(boundaries, batch_sizes):
        row_offsets.append(
            sum(n_rows for length, n_rows in histogram.items() if length <= boundary)
        )
        batch_offsets.append(
            batch_offsets[-1] + -(-(row_offsets[-1] - row_offsets[-2]) // batch_size)
        )

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    row_number_col = frames.unique_column_name(sequences, "row")
    numbered, _ = number_rows(
        sequences.withColumn("bucket", bucket), ["bucket", "draw"], row_number_col
    )
    boundary, batch_size, row_offset, batch_offset = (
        lit(values)[col("bucket")]
        for values in (boundaries, batch_sizes, row_offsets, batch_offsets)
    )
    index_in_bucket = col(row_number_col) - row_offset
    return numbered.withColumns(
        {
            "padded_length": boundary,
            "batch_id": batch_offset
            + call_function("div", index_in_bucket, batch_size),
            "slot": (index_in_bucket % batch_size).cast("int"),
        }
    ).drop(row_number_col)


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` padded lengths, in ascending order, that minimize padding for a length histogram."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # min_costs[i]: minimum token count, including padding, for the i shortest lengths with the buckets allowed so far.
    min_costs = cumulative_counts * [0, *lengths]
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_costs = min_costs
        min_costs = min_costs.copy()
        best_splits = np.zeros(len(cumulative_counts), int)
        for stop, length in enumerate(lengths, 1):
            costs = (
                prev_costs[:stop]
                + (cumulative_counts[stop] - cumulative_counts[:stop]) * length
            )
            best_splits[stop] = costs.argmin()
            min_costs[stop] = costs[best_splits[stop]]
        backpointers.append(best_splits)

    stops = [len(lengths)]
    for best_splits in reversed(backpointers):
        stops.append(best_splits[stops[-1]])
    return [lengths[stop - 1] for stop in reversed(stops) if stop]


def build_padded_batches(
    packed: DataFrame, pad_id: int = END_ID, id_col: str = "doc_id"
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per batch: ``batch_id``, plus ``doc_ids``, ``lengths``
    and the padded ``input_ids`` matrix, all ordered by slot. Row size is bounded by the token budget.
    """

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch_id, padded_length, sequences in frames.iter_rows(batches, step=16):
            _, doc_ids, lengths, packed_ids = zip(*map(dict.values, sequences))
            input_ids = np.full((len(sequences), padded_length), pad_id, np.int32)
            for row, length, token_bytes in zip(input_ids, lengths, packed_ids):
                row[:length] = np.frombuffer(
                    token_bytes, f"<u{len(token_bytes) // length}"
                )
            yield batch_id, doc_ids, lengths, list(input_ids)

    sequences = sort_array(
        collect_list(struct("slot", id_col, "n_tokens", "token_ids"))
    )
    columns = f"doc_ids array<{frames.get_column_type(packed, id_col)}>, lengths array<int>, input_ids array<array<int>>"
    batches = packed.groupBy("batch_id", "padded_length").agg(
        sequences.alias("members")
    )
    return frames.map_to_rows(
        batches, pad_batches, f"batch_id long, {columns}", batch_rows=16
    )


def _tokenize_to_sequences(
    docs: DataFrame,
    max_length: int,
    tokenizer_file: str | None,
    end_id: int,
    text_col: str,
    id_col: str,
) -> DataFrame:
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = get_encoder()
        bytes_per_token = encoder.dtype.itemsize
        for batch in batches:
            for doc_id, token_bytes in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"])
            ):
                for sequence_index, start in enumerate(
                    range(0, len(token_bytes), max_length * bytes_per_token)
                ):
                    sequence = token_bytes[start : start + max_length * bytes_per_token]
                    yield doc_id, sequence_index, len(
                        sequence
                    ) // bytes_per_token, sequence

    texts = docs.select(col(id_col).alias("id"), frames.utf8(text_col).alias("text"))
    schema = f"id {frames.get_column_type(docs, id_col)}, piece int, n_tokens int, token_ids binary"
    return frames.map_to_rows(texts, tokenize_and_split, schema, _SEQUENCE_BATCH_SIZE)

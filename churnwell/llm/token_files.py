"""Read and write a corpus as binary token files, with document boundaries stored in an Elias-Fano index.

A dataset is a directory with a Parquet ``manifest`` and two files for each shard listed in it:

* ``<name>.bin``: raw token IDs as little-endian unsigned integers, so that a trainer can memory-map the file.
* ``<name>.idx``: a header and two Elias-Fano sequences: document boundaries, and document IDs relative to the first.

Each task attempt writes to unique file names. The manifest is written last and lists only the output of attempts
that Spark accepted, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from churnwell.errors import ConfigurationError, SourceError
from churnwell.llm import frames
from churnwell.llm.elias_fano import EliasFano
from churnwell.llm.tokenizer import broadcast_tokenizer
from churnwell.operators.ordering import with_running_aggregates
from churnwell.session import get_shuffle_partitions
from churnwell.sources import files
from churnwell.sources.tables import publish, read_parquet

END_ID = 0
SHARD_TOKENS = 2**28
SHARD_DOCS = 2**20

_MAGIC = b"CWTOKEN1"
# Magic bytes, bytes per token ID, number of leading documents with a null ID, and the first document ID.
_HEADER = struct.Struct("<8sIIq")
_DOC_BATCH_SIZE = 256


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    text: str = "text",
    doc_id: str = "doc_id",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize the documents, write them to shards ordered by the integer ``doc_id``, and return the manifest.

    Each text is written untruncated and followed by ``end_id``; a null text produces only ``end_id``. Null document
    IDs sort first, and ties are broken by a hash of the text. A shard is closed after the document that brings it to
    ``shard_tokens``. ``path`` must be accessible to PyArrow on every executor and must not contain a completed
    dataset. Rows are not deduplicated, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/manifest/_SUCCESS"):
        raise ConfigurationError(f"{path} already holds token files")
    get_encoder = broadcast_tokenizer(spark, tokenizer_file, end_id)
    base_dir = files.qualify_path(spark, path)
    files.make_dirs(spark, base_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = get_encoder()
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        encoded = chain.from_iterable(
            zip(batch["id"].to_pylist(), encoder.encode(batch["text"]))
            for batch in batches
        )
        for shard_index, doc in zip(count(), encoded):
            name = f"shard-{partition_id:07d}-{shard_index:06d}-{attempt_id}"
            yield name, *_write_shard(
                f"{base_dir}/{name}",
                chain([doc], encoded),
                encoder.dtype.itemsize,
                shard_tokens,
            )

    # Include the input partition ID so that range partitioning can split heavily duplicated rows across partitions.
    input_df = docs.select(
        col(doc_id).cast("long").alias("id"),
        frames.utf8(text).alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = ["id", xxhash64("text"), "origin"]
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "name string, n_docs long, n_tokens long, index_bytes long"
    shards = frames.materialize_and_clean_shuffle(
        frames.map_to_rows(sorted_df, write_partition, schema)
    )
    start = (col("n_tokens_so_far") - col("n_tokens")).alias("start")
    manifest = with_running_aggregates(shards, {"n_tokens": F.sum}, ["name"]).select(
        *shards.columns, start
    )
    return publish(manifest, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and
    ``token_ids``, packed as little-endian unsigned 32-bit integers."""
    base_dir = files.qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, shard_start in frames.iter_rows(batches):
            shard = TokenShard(f"{base_dir}/{name}")
            for batch_start in range(0, len(shard), _DOC_BATCH_SIZE):
                for doc_id, start, token_ids in shard.read(
                    batch_start, min(batch_start + _DOC_BATCH_SIZE, len(shard))
                ):
                    yield doc_id, shard_start + start, len(token_ids), token_ids.astype(
                        "<u4"
                    ).tobytes()

    manifest = read_parquet(spark, f"{files.escape_glob(path)}/manifest")
    shards = manifest.select("name", "start").repartitionByRange(
        get_shuffle_partitions(spark), "name"
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return frames.map_to_rows(shards, read_partition, schema, _DOC_BATCH_SIZE)


class TokenShard:
    """Random-access reader for one shard, given its location without the extension. Needs no Spark session."""

    def __init__(self, location: str) -> None:
        self._system, self._path = _resolve_filesystem(location)
        with self._system.open_input_stream(f"{self._path}.idx") as index_file:
            magic, self._width, self._without_id, self._first_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise SourceError(f"{location}.idx is not a token index")
            self._boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        expected_size = int(self._boundaries.select([len(self)])[0]) * self._width
        if self._system.get_file_info(f"{self._path}.bin").size != expected_size:
            raise SourceError(
                f"{location}.bin does not have the {expected_size} bytes that its index describes"
            )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def read(
        self, start_doc: int, stop_doc: int
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (document ID, token offset in the shard, token IDs) for documents in ``[start_doc, stop_doc)``."""
        bounds = self._boundaries.select(np.arange(start_doc, stop_doc + 1)).tolist()
        ranks = np.arange(start_doc, stop_doc) - self._without_id
        doc_ids = [
            self._first_id + id_offset
            for id_offset in self._doc_ids.select(ranks[ranks >= 0]).tolist()
        ]
        with self._system.open_input_file(f"{self._path}.bin") as token_file:
            data = token_file.read_at(
                (bounds[-1] - bounds[0]) * self._width, bounds[0] * self._width
            )
        token_ids = np.frombuffer(data, f"<u{self._width}")
        for doc_id, start, end in zip(
            [None] * (len(ranks) - len(doc_ids)) + doc_ids, bounds, bounds[1:]
        ):
            yield doc_id, start, token_ids[start - bounds[0] : end - bounds[0]]


def _write_shard(
    location: str,
    docs: Iterator[tuple[int | None, bytes]],
    bytes_per_token: int,
    shard_tokens: int,
) -> tuple[int, int, int]:
    """Write documents until the shard is full. Return the document count, token count and index size in bytes."""
    filesystem, path = _resolve_filesystem(location)
    boundaries, doc_ids = array("Q", [0]), array("q")
    with filesystem.open_output_stream(
        f"{path}.bin", buffer_size=frames.CHUNK_BYTES
    ) as output:
        for doc_id, token_bytes in docs:
            output.write(token_bytes)
            boundaries.append(boundaries[-1] + len(token_bytes) // bytes_per_token)
            if doc_id is not None:
                doc_ids.append(doc_id)
            if boundaries[-1] >= shard_tokens or len(boundaries) > SHARD_DOCS:
                break

    n_docs = len(boundaries) - 1
    first_id = doc_ids[0] if doc_ids else 0
    id_offsets = (np.array(doc_ids, np.int64) - first_id).view(np.uint64)
    index = _HEADER.pack(_MAGIC, bytes_per_token, n_docs - len(doc_ids), first_id)
    index += (
        EliasFano.encode(np.array(boundaries)).to_bytes()
        + EliasFano.encode(id_offsets).to_bytes()
    )
    with filesystem.open_output_stream(f"{path}.idx") as output:
        output.write(index)
    return n_docs, boundaries[-1], len(index)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow filesystem and path."""
    scheme, colon, rest = location.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), rest if colon else location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

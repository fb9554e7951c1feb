"""A compact binary store of token ids with random access to each document.

Short documents compress poorly on their own, and seeking within a large compressed block is slow.
Each document is therefore stored as one zstandard frame, compressed with a shared dictionary. A
store's folder contains:

- `shards/*.bin`: the dictionary's SHA-256, followed by the frames of consecutive documents. Shard
  names sort in document order. A frame contains little-endian unsigned ids.
- `index/`: Parquet with one row per document: doc_id, start (the total token count of all
  preceding documents), n_tokens, shard, byte_offset and n_bytes.
- `dictionary.zstd`: the compression dictionary.
- `manifest.json`: the byte width of an id and the hashes of the dictionary and the tokenizer. It
  is written last as a commit marker, so a folder without it is not a valid store.

A retried task writes shards under new names, and the index references only shards from attempts
that Spark committed. The folder must be on storage accessible to both Spark and PyArrow.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.batches import lengths_to_offsets, find_run_offsets, iter_slices
from starsmith.llm.columns import sanitize_text
from starsmith.llm.dictionaries import train_dictionary
from starsmith.llm.tokenization import ID_TYPE, Encoder, broadcast_encoder
from starsmith.llm.workers import map_texts, prepare_workers
from starsmith.operators.frames import create_small_df
from starsmith.operators.ordering import sort_rows
from starsmith.sources.files import Folder
from starsmith.sources.staging import stage

SHORT_TEXT_BYTES = 8 << 10
"""Maximum size of texts used to train the dictionary, as longer ones gain little from it."""

_DICTIONARY = "dictionary.zstd"
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, shard string, byte_offset long, n_bytes long"
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class FrameCodec:
    """Converts between documents' token ids and zstandard frames."""

    dictionary: bytes
    id_bytes: int
    level: int = 3

    @property
    def digest(self) -> bytes:
        """The SHA-256 of the dictionary."""
        return hashlib.sha256(self.dictionary).digest()

    def serialize(self, ids: np.ndarray) -> bytes:
        """Serialize token ids into an uncompressed frame payload."""
        return ids.astype(f"<u{self.id_bytes}").tobytes()

    def compress(self, documents: list[np.ndarray]) -> list[bytes]:
        """Compress each document into its own checksummed frame."""
        compressor = zstandard.ZstdCompressor(
            self.level, self._shared(), write_checksum=True, write_dict_id=False
        )
        return [compressor.compress(self.serialize(ids)) for ids in documents]

    def decompress(self, frames: list[bytes]) -> list[np.ndarray]:
        """Decompress each frame into an array of token ids."""
        decompressor = zstandard.ZstdDecompressor(self._shared())
        return [
            np.frombuffer(decompressor.decompress(f), f"<u{self.id_bytes}")
            for f in frames
        ]

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _train_codec(
    texts: DataFrame,
    encoder: Broadcast[Encoder],
    end_id: int,
    dict_bytes: int,
    sample_size: int,
) -> FrameCodec:
    base_codec = FrameCodec(
        b"", 2 if max(encoder.value.n_ids - 1, end_id) < 1 << 16 else 4
    )

    def serialize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(base_codec.serialize, encoder.value.encode(batch, end_id)), pa.binary()
        )

    # Downsample before the limit so that total task output does not grow with the task count.
    modulus = max(texts.count() // (2 * sample_size), 1)
    row_hash = F.xxhash64("doc_id", "text")
    short_df = texts.where(
        (F.octet_length("text") <= SHORT_TEXT_BYTES) & (row_hash % modulus == 0)
    )
    sample = short_df.orderBy(row_hash).limit(sample_size)
    rows = sample.select(
        map_texts(texts.sparkSession, serialize_batch, "binary", "text")
    ).collect()
    return FrameCodec(
        train_dictionary([bytes(row[0]) for row in rows], dict_bytes),
        base_codec.id_bytes,
    )


def _write_shards(
    sorted_df: DataFrame,
    folder_uri: str,
    encoder: Broadcast[Encoder],
    end_id: int,
    codec: FrameCodec,
) -> DataFrame:
    """Write one shard per partition and return index rows with `start` relative to the shard."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        file_system, path = _resolve_filesystem(f"{folder_uri}/{shard}")
        with file_system.open_output_stream(path) as file:
            n_ids, n_bytes = 0, file.write(codec.digest)
            for chunk in chain([first_chunk], chunks):
                documents = encoder.value.encode(chunk["text"], end_id)
                frames = codec.compress(documents)
                token_offsets = n_ids + lengths_to_offsets(
                    [len(ids) for ids in documents]
                )
                byte_offsets = n_bytes + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                file.write(b"".join(frames))
                n_ids, n_bytes = token_offsets[-1], byte_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "shard": pa.repeat(shard, len(chunk)),
                        "byte_offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                    }
                )

    return stage(sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA))


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Add the token count of all preceding shards to `start`. Broadcasts one offset per shard."""
    sizes = sorted(index.groupBy("shard").sum("n_tokens").collect())
    offsets = accumulate((size for _, size in sizes), initial=0)
    rows = [
        {"shard": shard, "earlier": offset}
        for (shard, _), offset in zip(sizes, offsets)
    ]
    offsets_df = create_small_df(index.sparkSession, rows, "shard string, earlier long")
    joined = index.join(F.broadcast(offsets_df), "shard")
    return joined.withColumn("start", F.col("start") + F.col("earlier")).select(
        index.columns
    )


def _read_frames(
    uri: str, offsets: np.ndarray, sizes: np.ndarray, codec: FrameCodec
) -> pa.Array:
    """Read consecutive frames from a shard and return their token ids."""
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        if file.read_at(len(codec.digest), 0) != codec.digest:
            raise ValueError(f"{uri} was written with another dictionary")
        content = file.read_at(sizes.sum(), offsets[0])
    frames = [
        content[start : start + size]
        for start, size in zip(offsets - offsets[0], sizes)
    ]
    return pa.array([ids.astype(ID_TYPE).tobytes() for ids in codec.decompress(frames)])


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._spark, self._uri = spark, folder.uri()
        self.manifest = json.loads(folder.read_text(_MANIFEST))
        self._codec = FrameCodec(
            folder.read_bytes(_DICTIONARY), self.manifest["id_bytes"]
        )
        if self._codec.digest.hex() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {path} is not the one that its manifest names"
            )

    def index(self) -> DataFrame:
        """Return the index, which records each document's storage location."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._uri}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return the given index rows (default: all) with `ids` as little-endian uint32 values.

        Only the frames for these rows are fetched. Adjacent frames are coalesced into one read.
        """
        uri = self._uri
        codec = self._codec
        index = self.index()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets = batch["byte_offset"].to_numpy()
                sizes = batch["n_bytes"].to_numpy()
                run_offsets = find_run_offsets(
                    batch["shard"].dictionary_encode().indices.to_numpy(),
                    offsets - lengths_to_offsets(sizes)[:-1],
                    np.cumsum(batch["n_tokens"].to_numpy()) // _IDS_PER_READ,
                )
                for rows in map(slice, run_offsets[:-1], run_offsets[1:]):
                    shard_uri = f"{uri}/shards/{batch['shard'][rows.start].as_py()}"
                    ids = _read_frames(shard_uri, offsets[rows], sizes[rows], codec)
                    yield batch[rows].append_column("ids", ids)

        prepare_workers(self._spark)
        # Index rows are tiny, so partition them by the number of tokens they reference.
        block_id = F.floor(F.col("start") / (4 * _IDS_PER_READ))
        n_partitions = self.manifest["n_tokens"] // (16 * _IDS_PER_READ) + 1
        return (
            (index if entries is None else entries.select(index.columns))
            .repartition(n_partitions, block_id)
            .sortWithinPartitions("start")
            .mapInArrow(read_partition, f"{_INDEX_SCHEMA}, ids binary")
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    dictionary_bytes: int = 110 << 10,
    sample_size: int = 2000,
) -> TokenStore:
    """Tokenize each row's text, append `end_id`, and store the ids in ascending doc_id order.

    `path` must be a new or empty folder. A null or empty text is stored as just `end_id`. Null
    doc_ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    The dictionary is trained on at most `sample_size` short documents.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.exists() and folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    encoder = broadcast_encoder(spark, tokenizer)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    codec = _train_codec(texts, encoder, end_id, dictionary_bytes, sample_size)

    shards_folder = Folder(spark, f"{path}/shards")
    shards_folder.create()
    sorted_df = sort_rows(texts, ["doc_id", F.xxhash64("text")])
    index = _write_shards(sorted_df, shards_folder.uri(), encoder, end_id, codec)
    _with_global_offsets(index).write.parquet(f"{path}/index")

    n_documents, n_tokens = index.agg(F.count("*"), F.sum("n_tokens")).first()
    manifest = {
        "id_bytes": codec.id_bytes,
        "end_id": end_id,
        "n_documents": n_documents,
        "n_tokens": n_tokens or 0,
        "dictionary_sha256": codec.digest.hex(),
        "tokenizer_sha256": hashlib.sha256(encoder.value.content).hexdigest(),
    }
    folder.add_bytes(_DICTIONARY, codec.dictionary)
    folder.add_text(_MANIFEST, json.dumps(manifest, indent=2))
    return TokenStore(spark, path)

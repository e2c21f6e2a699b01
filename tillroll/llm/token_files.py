"""Read and write training files of Huffman-encoded token ids, sorted by ascending `doc_id`.

All integers are little-endian. A file contains `MAGIC`, the number of possible token ids (32 bits),
a one-byte code length per id, and then a sequence of independently decodable blocks:

    document, checkpoint and encoded byte counts         3 x 64 bits
    per document: id, token count, CRC-32, has-id flag   64, 64, 32 and 8 bits
    checkpoints: bit offsets into the encoded bytes      64 bits each
    encoded token ids, most significant bit first        each document is byte-aligned

The Parquet table `index` lists the blocks. Its `start` column is each block's global token offset.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import storage
from tillroll.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    flatten_list_array,
    list_array,
    slice_by_size,
    struct_array,
    text_slices,
    text_udf,
)
from tillroll.llm.huffman import HuffmanCode, checkpoint_counts, code_lengths
from tillroll.llm.tokenizing import BatchTokenizer
from tillroll.operators.ordering import with_running_totals
from tillroll.scratch import borrowed_table, release
from tillroll.session import shuffle_partitions

MAGIC = b"TOKHUF01"

_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<3q")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<i8"), ("crc", "<u4"), ("has_id", "?")]
)
_BLOCK_INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "block": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_ENCODED_SCHEMA = "n_tokens bigint, crc bigint, checkpoints array<bigint>, bits binary"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, token_ids array<int>"
_ENCODE_BATCH_BYTES = 1024 * 1024


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer: BatchTokenizer,
    end_id: int,
    max_code_bits: int = 20,
    block_checkpoints: int = 4096,
    file_bytes: int = storage.FILE_BYTES,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, write to a new directory, and return the block index.

    All files share one Huffman code, built from global token counts. `max_code_bits` limits the
    size of its decoding table. The index is written last, and only the blocks it lists are part
    of the output.

    A null or empty text produces only `end_id`. Every row is written: null `doc_id`s sort last, and
    ties are broken by the CRC-32 of the token ids. Other columns are ignored. Empty input produces
    an empty index.

    Texts are tokenized once and Huffman-encoded before the shuffle that sorts them.
    """
    spark = docs_df.sparkSession
    location = storage.new_folder(spark, path)
    id_limit = max(tokenizer.id_limit, end_id + 1)
    id_dtype = np.min_scalar_type(id_limit - 1)
    with borrowed_table(_tokenize(docs_df, tokenizer, end_id, id_dtype)) as tokens_df:
        code = HuffmanCode(
            code_lengths(_count_ids(tokens_df, id_limit, id_dtype), max_code_bits)
        )
        sort_cols = [asc_nulls_last("doc_id"), "crc"]
        header = _FILE_HEADER.pack(MAGIC, id_limit) + code.lengths.tobytes()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _format_blocks(batches, block_checkpoints)
            entries_by_file = storage.write_chunks(
                location, "ids-{}.huff", blocks, header, file_bytes
            )
            return (
                pa.RecordBatch.from_pylist(entries, _BLOCK_INDEX_SCHEMA)
                for entries in entries_by_file
            )

        # Materialize so that the sampling pass of range partitioning does not repeat the encoding.
        with borrowed_table(
            _encode(tokens_df, spark.sparkContext.broadcast(code), id_dtype)
        ) as encoded_df:
            release(tokens_df)
            sorted_df = encoded_df.repartitionByRange(
                *sort_cols, "row"
            ).sortWithinPartitions(*sort_cols)
            with borrowed_table(
                sorted_df.mapInArrow(
                    write_partition, from_arrow_schema(_BLOCK_INDEX_SCHEMA)
                )
            ) as blocks_df:
                index_df = with_running_totals(
                    blocks_df, [], ["part", "block"], start=col("n_tokens")
                )
                index_df = index_df.withColumn("start", col("start") - col("n_tokens"))
                index_df.write.parquet(f"{path}/index")
    return read_token_index(spark, path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per block, with its location, first and last `doc_id`, and `start`."""
    schema = from_arrow_schema(_BLOCK_INDEX_SCHEMA).add("start", "long")
    return spark.read.schema(schema).parquet(f"{path}/index")


def read_token_files(index_df: DataFrame, path: str) -> DataFrame:
    """Decode the blocks for the given index rows and verify each document's checksum.

    Returns `doc_id`, `start`, `n_tokens`, `token_ids` and `ids_crc32`, which is computed over the
    decoded ids as little-endian 32-bit integers. A corrupt block fails the job.
    """
    location = storage.task_location(index_df.sparkSession, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        code = None
        for entry, data in storage.read_chunks(location, entries):
            code = code or _read_code(location, entry["file"])
            yield _parse_block(data, code, entry)

    return (
        index_df.select("file", "offset", "length", "start")
        .repartition(shuffle_partitions(index_df.sparkSession), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, _DOCUMENT_SCHEMA)
    )


def _tokenize(
    docs_df: DataFrame, tokenizer: BatchTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize into packed `ids`, adding a unique `row` id to spread duplicates across partitions."""
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer_bc.value.encode(texts)
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    return docs_df.select(
        col("doc_id").cast("long"),
        monotonically_increasing_id().alias("row"),
        text_udf(docs_df.sparkSession, tokenize_batch, "binary")("text").alias("ids"),
    )


def _count_ids(tokens_df: DataFrame, id_limit: int, id_dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id. Each task and the result hold `id_limit` counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["ids"]):
                data, _ = flat_bytes(batch["ids"][row_slice])
                counts += np.bincount(data.view(id_dtype), minlength=id_limit)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(id_limit, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode(tokens_df: DataFrame, code_bc: Broadcast, id_dtype: np.dtype) -> DataFrame:
    def encode_batch(packed: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(packed)
        ids = data.view(id_dtype)
        offsets = offsets // id_dtype.itemsize
        bits, byte_offsets, checkpoints = code_bc.value.encode(ids, offsets)
        return struct_array(
            n_tokens=np.diff(offsets),
            crc=_compute_checksums(ids, offsets),
            checkpoints=list_array(
                checkpoints, lengths_to_offsets(checkpoint_counts(np.diff(offsets)))
            ),
            bits=binary_array(bits, byte_offsets),
        )

    encoded = text_udf(
        tokens_df.sparkSession, encode_batch, _ENCODED_SCHEMA, _ENCODE_BATCH_BYTES
    )("ids")
    return tokens_df.select("doc_id", "row", encoded.alias("coded")).select(
        "doc_id", "row", "coded.*"
    )


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ids_u32 = ids.astype("<u4")
    return np.array(
        [zlib.crc32(ids_u32[start:end]) for start, end in zip(offsets, offsets[1:])],
        np.int64,
    )


def _format_blocks(
    batches: Iterator[pa.RecordBatch], block_checkpoints: int
) -> Iterator[tuple[dict, bytes]]:
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(
            checkpoint_counts(batch["n_tokens"].to_numpy()), block_checkpoints
        )
    )
    for block_id, block in enumerate(blocks):
        documents = np.empty(len(block), _DOCUMENT_DTYPE)
        documents["has_id"] = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        for name in ("doc_id", "n_tokens", "crc"):
            documents[name] = block[name].fill_null(0).to_numpy()
        bits, byte_offsets = flat_bytes(block["bits"])
        checkpoints, offsets = flatten_list_array(block["checkpoints"])
        checkpoints = (
            checkpoints + np.repeat(8 * byte_offsets[:-1], np.diff(offsets))
        ).astype("<i8")
        entry = {
            "part": TaskContext.get().partitionId(),
            "block": block_id,
            "first_doc_id": block["doc_id"][0].as_py(),
            "last_doc_id": block["doc_id"][-1].as_py(),
            "n_tokens": int(documents["n_tokens"].sum()),
        }
        header = _BLOCK_HEADER.pack(len(documents), len(checkpoints), len(bits))
        yield entry, header + documents.tobytes() + checkpoints.tobytes() + bits.tobytes()


def _parse_block(data: bytes, code: HuffmanCode, entry: dict) -> pa.RecordBatch:
    n_documents, n_checkpoints, n_bytes = _BLOCK_HEADER.unpack_from(data)
    documents = np.frombuffer(data, _DOCUMENT_DTYPE, n_documents, _BLOCK_HEADER.size)
    checkpoints = np.frombuffer(
        data, "<i8", n_checkpoints, _BLOCK_HEADER.size + documents.nbytes
    )
    token_counts = documents["n_tokens"].copy()
    ids = code.decode(
        np.frombuffer(data, np.uint8)[-n_bytes:], checkpoints, token_counts
    )
    offsets = lengths_to_offsets(token_counts)
    checksums = _compute_checksums(ids, offsets)
    if not np.array_equal(checksums, documents["crc"]):
        raise ValueError(
            f"the block at byte {entry['offset']} of {entry['file']} is damaged"
        )
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": token_counts,
            "ids_crc32": checksums,
            "token_ids": list_array(ids, offsets),
        }
    )


def _read_code(location: str, file_name: str) -> HuffmanCode:
    def read_range(offset: int, length: int) -> bytes:
        entry = {"file": file_name, "offset": offset, "length": length}
        [(_, data)] = storage.read_chunks(location, [entry])
        return data

    magic, id_limit = _FILE_HEADER.unpack(read_range(0, _FILE_HEADER.size))
    if magic != MAGIC:
        raise ValueError(f"{file_name} is not a token file")
    return HuffmanCode(np.frombuffer(read_range(_FILE_HEADER.size, id_limit), np.uint8))

"""Tokenize a corpus into binary shard files, and read them back.

The output folder contains ``shards/*.bin`` (see ``shard_file``) and a Parquet ``manifest`` that
lists them in order. Each task attempt writes uniquely named files, and only files from committed
attempts are added to the manifest. Executor loss and speculative execution can therefore leave
orphan files behind, but cannot corrupt, drop or duplicate a listed shard.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from cardlake.llm.support.batches import (
    BATCH_SIZE,
    SLICE_SIZE,
    Batches,
    to_binary_array,
    to_list_array,
    map_batches,
    chunk_ranges,
    slice_batches,
)
from cardlake.llm.support.steps import shuffle_partitions
from cardlake.llm.tokens.pieces import PiecewiseEncoder
from cardlake.llm.tokens.shard_file import ShardReader, ShardWriter
from cardlake.sources import folders

# The tokenizer definition is broadcast to every executor, so its size is capped.
MAX_TOKENIZER_BYTES = 2**27

_TEXTS_PER_CALL = 2048
_MANIFEST_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_MANIFEST_DDL = "part int, number int, file string, n_documents bigint, n_tokens bigint"


@dataclass(frozen=True)
class DocumentEncoder:
    """Wraps a Hugging Face ``tokenizers`` tokenizer and appends an end-of-document token id.

    Set ``splits_words`` if the tokenizer splits words from trailing spaces and punctuation and
    adds no prefix to the text, like the GPT-2 and CLIP tokenizers. Token ids are then cached per
    word, which gives the same result several times faster.
    """

    definition: str
    end_id: int
    splits_words: bool = False

    @classmethod
    def load(
        cls, path: str, end_id: int, splits_words: bool = False
    ) -> DocumentEncoder:
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        if not 0 <= end_id < 2**31:
            raise ValueError(f"{end_id} is no token id")
        return cls(Path(path).read_text(encoding="utf-8"), end_id, splits_words)

    @cached_property
    def id_width(self) -> int:
        """The number of bytes needed to store a token id."""
        return (
            2 if max(self.end_id, *self._tokenizer.get_vocab().values()) < 2**16 else 4
        )

    @property
    def slice_size(self) -> int:
        return BATCH_SIZE if self.splits_words else SLICE_SIZE

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without adding the tokenizer's special tokens, then append ``end_id``."""
        ids = (
            self._piecewise(texts)
            if self.splits_words
            else self._encode_each(texts.fill_null("").to_pylist())
        )
        offsets = ids.offsets.to_numpy()
        return to_list_array(
            np.insert(ids.values.to_numpy(), offsets[1:], self.end_id),
            offsets + np.arange(len(offsets)),
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids = (encoding.ids for encoding in chain.from_iterable(encodings))
        return pa.array(ids, pa.list_(pa.int32()), size=len(texts))

    @cached_property
    def _piecewise(self) -> PiecewiseEncoder:
        return PiecewiseEncoder(self._encode_each, remembered_bytes=64 * 2**20)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to single-threaded tokenization because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def write_token_shards(
    docs: DataFrame, folder: str, encoder: DocumentEncoder, shard_tokens: int = 2**26
) -> DataFrame:
    """Tokenize ``docs`` without truncation, write shards in ascending ``doc_id`` order, and return the manifest.

    ``folder`` must be new and on a file system accessible to both Spark and ``pyarrow.fs`` from all
    executors. A shard is closed once it reaches ``shard_tokens`` tokens; documents are never split.

    Rows are not deduplicated. Null or empty text produces only the end-of-document id. Rows with
    the same ``doc_id`` are ordered by text hash, and rows with a null ``doc_id`` sort last.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    sort_keys = [col("doc_id").asc_nulls_last(), col("text_hash")]
    hashed_docs = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    sorted_docs = hashed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write = partial(
        _write_shards,
        _shard_uri(spark, folder),
        spark.sparkContext.broadcast(encoder),
        shard_tokens,
    )
    map_batches(sorted_docs, write, _MANIFEST_DDL).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's ``file``, ``n_documents``, ``n_tokens`` and ``start`` (its global token offset)."""
    shards = spark.read.schema(_MANIFEST_DDL).parquet(f"{folder}/manifest")

    def token_offset(order_col: str, *partition_cols: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("n_tokens")

    # Pre-aggregate so that the unpartitioned window processes only one row per write task.
    partition_totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    with_offsets = shards.join(
        partition_totals.select("part", token_offset("part").alias("part_start")),
        "part",
    )
    start = col("part_start") + token_offset("number", "part")
    return with_offsets.select("file", "n_documents", "n_tokens", start.alias("start"))


def read_token_shards(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(spark, folder).repartition(shuffle_partitions(spark), "file")
    ddl = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        shards, partial(_read_shards, _shard_uri(spark, folder), packed), ddl
    )


def _shard_uri(spark: SparkSession, folder: str) -> str:
    fs, path = folders.resolve_hadoop_path(spark, f"{folder}/shards")
    return re.sub(r"\As3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _write_shards(
    uri: str, shared: Broadcast, shard_tokens: int, batches: Batches
) -> Batches:
    encoder: DocumentEncoder = shared.value
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    encoded = (
        (batch["doc_id"], encoder.encode(batch["text"]))
        for batch in slice_batches(batches, "text", encoder.slice_size)
    )
    for shard_index, first_batch in enumerate(encoded):
        name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.bin"
        with fs.open_output_stream(f"{path}/{name}") as file:
            writer = ShardWriter(file, encoder.id_width)
            writer.add(*first_batch)
            while writer.n_tokens < shard_tokens and (
                next_batch := next(encoded, None)
            ):
                writer.add(*next_batch)
            writer.finish()
        yield pa.record_batch(
            [
                [partition_id],
                [shard_index],
                [name],
                [writer.n_documents],
                [writer.n_tokens],
            ],
            schema=_MANIFEST_SCHEMA,
        )


def _read_shards(uri: str, packed: bool, manifest: Batches) -> Batches:
    fs, path = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            yield from _read_document_batches(ShardReader(file), entry["start"], packed)


def _read_document_batches(
    reader: ShardReader, shard_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for start, stop in chunk_ranges(
        reader.boundaries.between(0, len(reader) + 1).astype(np.int64), SLICE_SIZE
    ):
        flat_ids, boundaries = reader.read(start, stop)
        offsets = boundaries - boundaries[0]
        ids = (
            to_binary_array(flat_ids.astype("<u4"), 4 * offsets)
            if packed
            else to_list_array(flat_ids.astype(np.int32), offsets)
        )
        columns = [
            reader.doc_ids(start, stop),
            shard_start + boundaries[:-1],
            np.diff(boundaries),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

"""Token ids of a corpus as Huffman-coded files.

A folder of token files holds two Parquet tables. ``codebook`` gives each id's
code length, from its count in the whole corpus. ``blocks`` holds the documents
in ascending order of id: a block has whole documents of together about
``BLOCK_TOKENS`` ids (or one longer document), decodes without any other block
and lists, for every 128 ids, how many bits they take, so a reader can start at
any of those points.

Shards are the files' ranges of document ids; ``shard_start`` of a block counts
the ids before it in its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.huffman import STRIDE, Codebook, code_lengths
from holdfast.llm.steps import Steps
from holdfast.llm.vocabularies import IDS, text_vocabulary
from holdfast.llm.words import as_bytes, in_parts

BLOCK_TOKENS = 1 << 19

CODEBOOK = "token int, length int"
BLOCKS = (
    "shard int, shard_start long, n_tokens long, doc_ids array<long>, "
    "doc_tokens array<int>, doc_bytes array<int>, payload binary, runs binary"
)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): every whole text's ids and ``end_id``, as packed integers
    (two bytes each where the vocabulary allows). A null text is empty."""

    @F.arrow_udf("binary")
    @in_parts
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = text_vocabulary(tokenizer)
        end = np.array([end_id], IDS).tobytes()
        packed = "<u2" if max(vocabulary.size, end_id) <= 1 << 16 else IDS
        ids = [np.frombuffer(x + end, IDS) for x in vocabulary.encode(as_bytes(texts))]
        return pa.array([x.astype(packed).tobytes() for x in ids], pa.binary())

    return docs.select("doc_id", encode("text").alias("ids"))


def count_tokens(tokenized: DataFrame, dtype: str) -> DataFrame:
    """(token, count) over all documents; each task sends one row per id it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                new = np.bincount(np.frombuffer(ids, dtype), minlength=len(total))
                new[: len(total)] += total
                total = new
        tokens = np.flatnonzero(total)
        yield pa.record_batch({"token": pa.array(tokens, pa.int32()), "count": total[tokens]})

    counts = tokenized.select("ids").mapInArrow(count, "token int, count long")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def _block(shard: int, start: int, rows: list[dict]) -> dict:
    return {
        "shard": shard,
        "shard_start": start,
        "n_tokens": sum(row["n_tokens"] for row in rows),
        "doc_ids": [row["doc_id"] for row in rows],
        "doc_tokens": [row["n_tokens"] for row in rows],
        "doc_bytes": [len(row["payload"]) for row in rows],
        "payload": b"".join(row["payload"] for row in rows),
        "runs": b"".join(row["runs"] for row in rows),
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode ``docs`` (doc_id, text; more columns are ignored) into ``folder``.

    Null ids come first; documents that share an id keep one place each. An
    empty table gives files without blocks.
    """
    spark = docs.sparkSession
    steps = Steps(spark, "token-ids")
    vocabulary = text_vocabulary(tokenizer)
    dtype = "<u2" if max(vocabulary.size, end_id) <= 1 << 16 else "<u4"
    tokenized = steps.keep("ids", tokenize(docs, tokenizer, end_id))

    # One row per vocabulary entry at most.
    found = count_tokens(tokenized, dtype).collect()
    counts = np.zeros(max((row["token"] for row in found), default=0) + 1, np.int64)
    counts[[row["token"] for row in found]] = [row["count"] for row in found]
    lengths = code_lengths(counts)
    table = [(int(token), int(lengths[token])) for token in np.flatnonzero(lengths)]
    spark.createDataFrame(table, CODEBOOK).coalesce(1).write.parquet(f"{folder}/codebook")

    schema = pa.schema(
        [
            ("shard", pa.int32()),
            ("shard_start", pa.int64()),
            ("n_tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int32())),
            ("doc_bytes", pa.list_(pa.int32())),
            ("payload", pa.binary()),
            ("runs", pa.binary()),
        ]
    )

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, shard = Codebook(lengths), TaskContext.get().partitionId()
        start, size, rows = 0, 0, []
        for batch in batches:
            for doc_id, packed in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(packed, dtype)
                payload, runs = book.encode(ids)
                rows.append({"doc_id": doc_id, "n_tokens": len(ids), "payload": payload, "runs": runs})
                size += len(ids)
                if size >= block_tokens:
                    yield pa.RecordBatch.from_pylist([_block(shard, start, rows)], schema)
                    start, size, rows = start + size, 0, []
        if rows:
            yield pa.RecordBatch.from_pylist([_block(shard, start, rows)], schema)

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out before they are coded: the search for the ranges' bounds reads all rows once more.
    ordered = tokenized.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = ordered.mapInArrow(code, BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")
    steps.drop("ids")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in ``folder``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers and ``ids_crc32`` is their checksum.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    table = spark.read.schema(CODEBOOK).parquet(f"{folder}/codebook").collect()
    lengths = np.zeros(max((row["token"] for row in table), default=0) + 1, np.uint8)
    lengths[[row["token"] for row in table]] = [row["length"] for row in table]

    # One row per file.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    before = np.cumsum([0, *(row["n"] for row in totals)])
    shard_starts = {row["shard"]: int(start) for row, start in zip(totals, before)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                yield _documents(book, row, shard_starts[row["shard"]] + row["shard_start"])

    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    )


def _documents(book: Codebook, block: dict, start: int) -> pa.RecordBatch:
    """Decode one block, all of its runs at once."""
    tokens = np.array(block["doc_tokens"], np.int64)
    per_doc = -(-tokens // STRIDE)
    bits = np.frombuffer(block["runs"], "<u2").astype(np.int64)
    first_run = np.cumsum(per_doc) - per_doc
    owner = np.repeat(np.arange(len(tokens)), per_doc)
    byte_starts = np.cumsum([0, *block["doc_bytes"][:-1]])
    run_starts = np.cumsum(bits) - bits
    run_starts += (8 * byte_starts - run_starts[first_run])[owner]
    within = np.arange(len(bits)) - first_run[owner]
    counts = np.minimum(STRIDE, tokens[owner] - STRIDE * within)
    ids = book.decode(block["payload"], run_starts, counts).astype(IDS)
    ends = np.cumsum(tokens)
    texts = [ids[a:b].tobytes() for a, b in zip(ends - tokens, ends)]
    return pa.record_batch(
        [
            pa.array(block["doc_ids"], pa.int64()),
            pa.array(start + ends - tokens, pa.int64()),
            pa.array(tokens, pa.int64()),
            pa.array([zlib.crc32(text) for text in texts], pa.int64()),
            pa.array(texts, pa.binary()),
        ],
        ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
    )

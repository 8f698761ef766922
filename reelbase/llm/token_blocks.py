"""Token ids on storage in the fewest bits, in blocks that numpy unpacks.

A token table is a Parquet folder with one row per block. A block holds the ids of whole
consecutive documents, each id in as many bits as the largest id of the vocabulary needs,
packed 64 ids at a time so that both directions are a few vectorised shifts and any id can
be read without those before it. ``shard`` and ``first`` give a block's place in the
sequence of all ids: shards follow one another in order of document id.

Defined results: a null text has no ids but its end id; rows with equal document ids stay
apart and are ordered by a hash of their text; an empty table gives an empty token table;
columns besides the id and the text are not stored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbase.llm.batches import slices
from reelbase.llm.bpe import loaded, tokenizer_text

# Ids after which a block ends; a longer document makes a block of its own.
BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = ("shard int, block int, first long, n_ids long, bits int, doc_ids array<long>, "
                "doc_ends array<long>, payload binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each: every 64 ids fill ``bits`` little-endian 64-bit words."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(rows), bits + 1), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= rows[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, lane] >> np.uint64(64 - shift)
    return words[:, :bits].astype("<u8").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a payload, reading only the words that hold them."""
    group, last = start // 64, -(-stop // 64)
    words = np.frombuffer(payload, "<u8", (last - group) * bits, group * bits * 8)
    words = words.reshape(-1, bits)
    rows = np.empty((len(words), 64), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        rows[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            rows[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    ids = (rows & np.uint64((1 << bits) - 1)).astype("<u4").reshape(-1)
    return ids[start - group * 64:stop - group * 64]


def write_token_blocks(docs: DataFrame, path: str, id_col: str = "doc_id",
                       text_col: str = "text", tokenizer_file: str | None = None,
                       end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write all ids in order of document id."""
    source = tokenizer_text(docs, tokenizer_file, "byte_bpe_50k.json")
    spec = json.loads(source.value)
    largest = max(*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), end_id)
    bits, end = int(largest).bit_length(), np.uint32(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = loaded(source.value), TaskContext.get().partitionId()
        number = first = held = 0
        packed: list[bytes] = []
        doc_ids: list[int] = []
        ends: list[int] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(packed), "<u4")
            row = [shard, number, first, held, bits, doc_ids, ends, pack(ids, bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (
                    pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(),
                    pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column(1).to_pylist()
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode_batch(texts)):
                    packed += (ids, end)
                    held += len(ids) // 4 + 1
                    doc_ids.append(doc_id)
                    ends.append(held)
                    if held >= BLOCK_IDS:
                        yield block()
                        number, first, held = number + 1, first + held, 0
                        packed, doc_ids, ends = [], [], []
        if held:
            yield block()

    keys = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: its id, place, length and ids.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard, that is per written file.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("_n")).select(
        "shard", (F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")).alias("_before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = unpack(block["payload"], block["bits"], 0, block["n_ids"]).tobytes()
                ends = np.array(block["doc_ends"])
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + (block["first"] + block["_before"])),
                    pa.array(ends - starts),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(shards, "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")

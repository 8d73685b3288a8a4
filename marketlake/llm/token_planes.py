"""Token-id tables stored as compressed byte or bit planes.

Documents are tokenized in ascending ``doc_id`` order and written as a Parquet table of chunks. A
chunk holds whole documents: their ids, an index of the documents and the ids' values in blocks
of fixed size. Each block is transposed, so that the lowest bytes (or bits) of all its ids lie
together, then the next ones, and each of these planes is compressed with zstandard by itself.
The high planes of small vocabularies then take next to no room. Spark commits the files, so a
lost executor leaves no half-written chunk.

A null text is an empty text: such documents consist of the end id alone. Documents with equal
ids stay side by side in any order; a null id comes first. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.hashing import SPACED_WORD_BYTES, text_bytes, text_parts, word_hashes

BLOCK_IDS = 16_384
CHUNK_IDS = 1 << 18
PART_BYTES = 8_000_000
NEW_WORDS = 10_000
PLANE_BITS = {"byte": 8, "bit": 1}
ID_BITS = 32

CHUNK_SCHEMA = (
    "shard int, chunk int, start_in_shard long, n_ids long, doc_ids array<long>, "
    "doc_lengths array<long>, plane_bits int, block_ids int, plane_sizes array<int>, planes binary"
)


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that split at white space and drop it, a text's ids are those of its words in
    a row; then the many repetitions of a word cost one look-up each. Words are told apart by a
    64-bit hash. At most about ``most_words`` of them are remembered.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.first = np.zeros(0, np.int64)  # place of a word's first id in ``ids``
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        data, _ = text_bytes(texts)
        words = word_hashes(texts, SPACED_WORD_BYTES, fold=False)
        distinct, example, which = np.unique(
            words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.most_words:
            self.forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        self._learn(distinct[new], [
            data[start:end].tobytes().decode()
            for start, end in zip(words.starts[example[new]], words.ends[example[new]])])
        known = np.searchsorted(self.hashes, distinct)[which]
        counts = self.count[known]
        ends = np.cumsum(counts)
        places = np.repeat(self.first[known] - (ends - counts), counts)
        places += np.arange(len(places))
        ends = np.concatenate([[0], ends])
        return self.ids[places], np.diff(ends[words.bounds])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        counts, ids = [], [self.ids]
        for at in range(0, len(words), NEW_WORDS):
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(
                words[at:at + NEW_WORDS], add_special_tokens=False)]
            counts += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        if words:
            counts = np.array(counts)
            firsts = len(self.ids) + np.cumsum(counts) - counts
            at = np.searchsorted(self.hashes, hashes)
            self.hashes = np.insert(self.hashes, at, hashes)
            self.first = np.insert(self.first, at, firsts)
            self.count = np.insert(self.count, at, counts)
            self.ids = np.concatenate(ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs after another."""
    return WordEncoder(tokenizer_json)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The planes of one block, lowest first, each compressed."""
    compress = zstandard.ZstdCompressor(level=3).compress
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 8:
        return [compress(plane.tobytes()) for plane in as_bytes.T]
    bits = np.unpackbits(as_bytes, axis=1, bitorder="little")
    return [compress(np.packbits(plane).tobytes()) for plane in bits.T]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids of one block."""
    expand = zstandard.ZstdDecompressor().decompress
    if plane_bits == 8:
        columns = [np.frombuffer(expand(plane), np.uint8) for plane in planes]
        as_bytes = np.stack(columns, axis=1)
    else:
        columns = [np.unpackbits(np.frombuffer(expand(plane), np.uint8), count=n_ids)
                   for plane in planes]
        as_bytes = np.packbits(np.stack(columns, axis=1), axis=1, bitorder="little")
    return np.ascontiguousarray(as_bytes).view("<u4").reshape(-1)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 unit: str = "byte") -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending order.

    ``unit`` is ``byte`` or ``bit``. The tokenizer's file is read here and handed to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    plane_bits = PLANE_BITS[unit]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        shard, chunk, written = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, ids, waiting = [], [], [], 0
        for batch in batches:
            for part in text_parts(batch, 1, PART_BYTES):
                found, counts = encoder.encode(part.column(1))
                found = np.insert(found, np.cumsum(counts), end_id)
                counts += 1
                ends = np.cumsum(counts)
                start = 0
                while start < len(counts):
                    # A chunk ends with the document that fills it.
                    done = ends[start] - counts[start]
                    stop = int(np.searchsorted(ends, done + CHUNK_IDS - waiting)) + 1
                    stop = min(stop, len(counts))
                    doc_ids += part.column(0)[start:stop].to_pylist()
                    lengths += counts[start:stop].tolist()
                    ids.append(found[done:ends[stop - 1]])
                    waiting += len(ids[-1])
                    if waiting >= CHUNK_IDS:
                        yield _chunk(shard, chunk, written, doc_ids, lengths, ids, plane_bits)
                        chunk, written = chunk + 1, written + waiting
                        doc_ids, lengths, ids, waiting = [], [], [], 0
                    start = stop
        if ids:
            yield _chunk(shard, chunk, written, doc_ids, lengths, ids, plane_bits)

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


ARROW_CHUNK = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("start_in_shard", pa.int64()),
    ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("plane_bits", pa.int32()),
    ("block_ids", pa.int32()), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary()),
])


def _chunk(shard: int, chunk: int, start: int, doc_ids: list, lengths: list, ids: list,
           plane_bits: int) -> pa.RecordBatch:
    values = np.concatenate(ids)
    planes = [plane for at in range(0, len(values), BLOCK_IDS)
              for plane in to_planes(values[at:at + BLOCK_IDS], plane_bits)]
    return pa.RecordBatch.from_pylist([{
        "shard": shard, "chunk": chunk, "start_in_shard": start, "n_ids": len(values),
        "doc_ids": doc_ids, "doc_lengths": lengths, "plane_bits": plane_bits,
        "block_ids": BLOCK_IDS, "plane_sizes": [len(plane) for plane in planes],
        "planes": b"".join(planes),
    }], schema=ARROW_CHUNK)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned
    32-bit integers. Chunks are read independently of each other.
    """
    table = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row per written partition, so their running total is a small window.
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        "shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shard_start"))
    placed = table.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_ids", "doc_ids",
        "doc_lengths", "plane_bits", "block_ids", "plane_sizes", "planes")
    return placed.mapInArrow(
        _chunk_documents, "doc_id long, start long, n_tokens long, ids binary")


def _chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ends = np.cumsum(chunk["plane_sizes"])
            planes = [chunk["planes"][end - size:end]
                      for end, size in zip(ends, chunk["plane_sizes"])]
            per_block = ID_BITS // chunk["plane_bits"]
            blocks = []
            for block in range(0, len(planes), per_block):
                left = chunk["n_ids"] - len(blocks) * chunk["block_ids"]
                blocks.append(from_planes(planes[block:block + per_block],
                                          min(left, chunk["block_ids"]), chunk["plane_bits"]))
            ids = np.concatenate(blocks).tobytes()
            lengths = np.array(chunk["doc_lengths"])
            stops = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(chunk["doc_ids"], pa.int64()),
                pa.array(chunk["start"] + stops - lengths, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array([ids[4 * (stop - n):4 * stop] for stop, n in zip(stops, lengths)],
                         pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])

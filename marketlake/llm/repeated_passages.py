"""Removing passages that an earlier document already holds, by sorting suffixes.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller ``doc_id``. Strings are judged on the texts as given, as UTF-8 bytes, inside one document.

Every such string (a window) has an anchor: of its pieces of ``ANCHOR`` bytes, the one whose hash
is least. Equal windows have equal anchors at the same place, so only windows that share an anchor
need comparing:

1. All anchors are counted by hash range. Those found more than once are marked in a bitmap of
   fixed size; a mark set by chance costs some work and changes nothing.
2. Neighbouring windows with the same marked anchor travel as one stretch of bytes. A stretch that
   several documents of a block hold travels once, for the smallest ``doc_id``.
3. The suffixes that start in the stretches of a range are sorted by multikey quicksort to a shallow
   depth; blind tries order the groups that are still tied (``window_sorting``). Equal windows end
   up side by side, and all but those of the smallest ``doc_id`` are marked.

A null text is empty. Documents with the same ``doc_id`` do not remove anything from each other; a
null id counts as the largest. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import (
    mixed,
    packed_48,
    rolling_hashes,
    text_bytes,
    text_parts,
    unpacked_48,
)
from marketlake.llm.text import stored
from marketlake.llm.window_sorting import sorted_windows

LENGTH = 50
ANCHOR = 26
BLOCK_BYTES = 1_000_000
RANGE_BYTES = 8_000_000
# Size of the bitmap of repeated anchors: 32 MB.
MARKS = 1 << 28
SORTED_AT_ONCE = 400_000
NO_ID = np.iinfo(np.int64).max


class Stretches:
    """Runs of neighbouring windows with the same anchor, over the texts of one block."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = text_bytes(texts)
        size = len(self.data)
        self.starts = self.windows = self.docs = np.zeros(0, np.int64)
        self.anchors = self.contents = np.zeros(0, np.uint64)
        if size < LENGTH:
            return
        pieces = rolling_hashes(self.data, ANCHOR)
        # The least piece of each window; the place in the low bits makes the first of equals win.
        place_bits = np.uint64(int(size).bit_length())
        places = np.arange(len(pieces), dtype=np.uint64)
        least = (pieces >> place_bits << place_bits) | places
        width, reach = LENGTH - ANCHOR + 1, 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
        at = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        # Windows that fit into their text.
        fits = np.ones(len(at), bool)
        for end in self.bounds[1:-1]:
            fits[max(0, end - LENGTH + 1):end] = False
        opens = fits.copy()
        opens[1:] &= ~fits[:-1] | (at[1:] != at[:-1])
        closes = fits.copy()
        closes[:-1] &= ~fits[1:] | (at[1:] != at[:-1])
        self.starts = np.flatnonzero(opens)
        self.windows = np.flatnonzero(closes) + 1 - self.starts
        self.docs = np.searchsorted(self.bounds, self.starts, "right") - 1
        # Least hashes are all small; mixed once more they fill the ranges evenly.
        self.anchors = mixed(pieces[at[self.starts]] + np.uint64(1)) >> np.uint64(16)

    def choose(self, chosen: np.ndarray) -> None:
        """Keep only some stretches."""
        for name in ("starts", "windows", "docs", "anchors"):
            setattr(self, name, getattr(self, name)[chosen])

    def texts(self) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:start + more + LENGTH - 1]
                for start, more in zip(self.starts.tolist(), self.windows.tolist())]


def _cuts(anchors: np.ndarray, ranges: int) -> np.ndarray:
    """Where each hash range starts in ascending 48-bit ``anchors``."""
    limits = [(number << 48) // ranges for number in range(ranges + 1)]
    return np.searchsorted(anchors, np.array(limits, np.uint64))


def _repeated_anchors(docs: DataFrame, ranges: int) -> np.ndarray:
    """The bitmap of the anchors that occur more than once."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, 0, BLOCK_BYTES):
                anchors, copies = np.unique(Stretches(part.column(0)).anchors, return_counts=True)
                # Twice is as good as more.
                anchors = np.repeat(anchors, np.minimum(copies, 2))
                cuts = _cuts(anchors, ranges)
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(filled, pa.int64()),
                    pa.array([packed_48(anchors[cuts[r]:cuts[r + 1]]) for r in filled], pa.binary()),
                ], names=["part", "anchors"])

    def marked(rows: pa.Table) -> pa.Table:
        anchors = np.sort(np.concatenate([unpacked_48(x.as_py()) for x in rows.column("anchors")]))
        repeated = np.unique(anchors[1:][anchors[1:] == anchors[:-1]])
        marks = np.unique(_mark(repeated)).astype("<u4")
        return pa.table({"marks": pa.array([marks.tobytes()], pa.binary())})

    found = docs.select("text").mapInArrow(counted, "part long, anchors binary").groupBy(
        "part").applyInArrow(marked, "marks binary")
    bitmap = np.zeros(MARKS // 8, np.uint8)
    for row in stored(found, "repeated-anchors").toLocalIterator():
        marks = np.frombuffer(row.marks, "<u4")
        np.bitwise_or.at(bitmap, marks >> 3, np.uint8(1) << (marks & 7).astype(np.uint8))
    return bitmap


def _mark(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64(MARKS - 1)).astype(np.int64)


ARROW_STRETCHES = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()), ("ids", pa.binary()),
    ("places", pa.binary()), ("windows", pa.binary()), ("bytes", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("text_hashes", pa.list_(pa.int64())),
    ("bounds", pa.list_(pa.int64())),
])
STRETCH_SCHEMA = (
    "part long, block long, anchors binary, ids binary, places binary, windows binary, "
    "bytes binary, doc_ids array<long>, text_hashes array<long>, bounds array<long>"
)
SPAN_SCHEMA = "doc_id long, text_hash long, spans array<struct<start: long, end: long>>"


def _held_before(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which texts are also there with a smaller id."""
    smallest: dict[bytes, int] = {}
    for text, own in zip(texts, ids.tolist()):
        if smallest.setdefault(text, own) > own:
            smallest[text] = own
    return np.array([smallest[text] for text in texts], np.int64) < ids


def _block(docs: pa.RecordBatch, block: int, ranges: int, bitmap: np.ndarray) -> pa.RecordBatch:
    """Marked stretches by hash range; one row about the documents and what is settled here.

    ``places`` are the stretches' starts in the block. In the last row, ``places`` and ``windows``
    are those of stretches that a document with a smaller id in the same block holds as well.
    """
    found = Stretches(docs.column(1))
    marks = _mark(found.anchors)
    found.choose((bitmap[marks >> 3] >> (marks & 7).astype(np.uint8) & 1).astype(bool))
    ids = docs.column(0).fill_null(NO_ID).to_numpy()[found.docs]
    texts = found.texts()
    settled = _held_before(texts, ids)
    sent = np.flatnonzero(~settled)
    sent = sent[np.argsort(found.anchors[sent], kind="stable")]
    cuts = _cuts(found.anchors[sent], ranges)
    rows = []
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = sent[cuts[part]:cuts[part + 1]]
        rows.append({
            "part": part, "block": block, "anchors": packed_48(found.anchors[own]),
            "ids": ids[own].tobytes(), "places": found.starts[own].astype("<u4").tobytes(),
            "windows": found.windows[own].astype("<u2").tobytes(),
            "bytes": b"".join([texts[place] for place in own.tolist()])})
    rows.append({
        "part": -1 - block, "block": block, "doc_ids": docs.column(0).to_pylist(),
        "text_hashes": docs.column(2).to_pylist(), "bounds": found.bounds.tolist(),
        "places": found.starts[settled].astype("<u4").tobytes(),
        "windows": found.windows[settled].astype("<u2").tobytes()})
    return pa.RecordBatch.from_pylist(rows, schema=ARROW_STRETCHES)


def _each_window(stretches: np.ndarray, starts: np.ndarray,
                 windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of some stretches starts, and the stretch that it is from."""
    counts = windows[stretches]
    owners = np.repeat(stretches, counts)
    return starts[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts), owners


def _passes(anchors: np.ndarray, ids: np.ndarray, windows: np.ndarray,
            stretches: np.ndarray) -> list[np.ndarray]:
    """The stretches whose anchor another id has too, about ``SORTED_AT_ONCE`` windows at a time.

    Those of one anchor stay together.
    """
    order = stretches[np.lexsort([ids[stretches], anchors[stretches]])]
    if not len(order):
        return []
    first = np.flatnonzero(np.r_[True, anchors[order][1:] != anchors[order][:-1]])
    sizes = np.diff(np.r_[first, len(order)])
    shared = ids[order[first]] != ids[order[first + sizes - 1]]
    passed = np.cumsum(np.where(np.repeat(shared, sizes), windows[order], 0)) // SORTED_AT_ONCE
    step = np.repeat(passed[first], sizes)[np.repeat(shared, sizes)]
    return np.split(order[np.repeat(shared, sizes)], np.flatnonzero(np.diff(step)) + 1)


def _compared(rows: pa.Table) -> pa.Table:
    """In one hash range: the windows that a document with a smaller id holds as well."""
    if rows.column("part")[0].as_py() < 0:
        return rows
    value = {name: [x.as_py() for x in rows.column(name)]
             for name in ("anchors", "ids", "places", "windows", "bytes")}
    anchors = np.concatenate([unpacked_48(x) for x in value["anchors"]])
    ids = np.frombuffer(b"".join(value["ids"]), np.int64)
    places = np.frombuffer(b"".join(value["places"]), "<u4").astype(np.int64)
    windows = np.frombuffer(b"".join(value["windows"]), "<u2").astype(np.int64)
    joined = b"".join(value["bytes"])
    data = np.frombuffer(joined, np.uint8)
    lengths = windows + LENGTH - 1
    at = np.cumsum(lengths) - lengths
    sources = np.repeat(np.arange(len(value["places"])), [len(x) // 4 for x in value["places"]])

    # Most stretches are copies as a whole; only the others' windows need sorting.
    settled = _held_before(
        [joined[start:start + size] for start, size in zip(at.tolist(), lengths.tolist())], ids)
    repeated = [_each_window(np.flatnonzero(settled), places, windows)]
    for some in _passes(anchors, ids, windows, np.flatnonzero(~settled)):
        suffixes, owners = _each_window(some, at, windows)
        copies = _later_copies(data, suffixes, ids[owners])
        repeated.append(((suffixes + (places - at)[owners])[copies], owners[copies]))
    where, owners = map(np.concatenate, zip(*repeated))
    order = np.lexsort([where, sources[owners]])
    edges = np.searchsorted(sources[owners][order], np.arange(len(value["places"]) + 1))
    starts, ones = [], []
    for first, end in zip(edges, edges[1:]):
        removed = where[order[first:end]]
        opens = np.flatnonzero(np.r_[True, np.diff(removed) > 1][:len(removed)])
        # Neighbouring windows as one run: its start, and how many there are.
        runs = np.diff(np.r_[opens, len(removed)])
        starts.append(removed[opens].astype("<u4").tobytes())
        ones.append(runs.astype("<u4").tobytes())
    columns = {name: pa.nulls(rows.num_rows, ARROW_STRETCHES.field(name).type)
               for name in ARROW_STRETCHES.names}
    columns |= {"part": rows.column("part"), "block": rows.column("block"),
                "places": pa.array(starts, pa.binary()), "bytes": pa.array(ones, pa.binary())}
    return pa.table([columns[name] for name in ARROW_STRETCHES.names], schema=ARROW_STRETCHES)


def _later_copies(data: np.ndarray, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows, starting at ``suffixes`` of ``data``, equal one with a smaller id."""
    order, opens = sorted_windows(data, suffixes, LENGTH)
    result = np.zeros(len(suffixes), bool)
    if len(order):
        smallest = np.minimum.reduceat(ids[order], opens)
        result[order] = np.repeat(smallest, np.diff(np.r_[opens, len(order)])) < ids[order]
    return result


def _block_spans(rows: pa.Table) -> pa.Table:
    """The removed spans of each document of a block, joined."""
    starts, ends, about = [], [], None
    for row in rows.to_pylist():
        own = np.frombuffer(row["places"], "<u4").astype(np.int64)
        if row["part"] < 0:
            about, counts = row, np.frombuffer(row["windows"], "<u2")
        else:
            counts = np.frombuffer(row["bytes"], "<u4")
        starts.append(own)
        ends.append(own + counts + LENGTH - 1)
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    bounds = np.array(about["bounds"])
    docs = np.searchsorted(bounds, starts, "right") - 1
    opens = np.ones(len(starts), bool)
    opens[1:] = (starts[1:] > ends[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(opens)
    last = np.r_[first[1:], len(starts)][:len(first)] - 1
    result: dict[int, list] = {}
    for doc, start, end in zip(docs[first].tolist(), starts[first].tolist(), ends[last].tolist()):
        base = int(bounds[doc])
        result.setdefault(doc, []).append({"start": start - base, "end": end - base})
    return pa.table({
        "doc_id": pa.array([about["doc_ids"][doc] for doc in result], pa.int64()),
        "text_hash": pa.array([about["text_hashes"][doc] for doc in result], pa.int64()),
        "spans": pa.array(list(result.values()),
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    })


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Removed spans of each document that has any: ``doc_id, text_hash, spans`` in bytes."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE_BYTES))
    bitmap = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, ranges))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_parts(batch, 1, BLOCK_BYTES):
                yield _block(part, block, ranges, bitmap.value)
                block += 1

    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = (
        read.mapInArrow(blocks, STRETCH_SCHEMA)
        .groupBy("part").applyInArrow(_compared, STRETCH_SCHEMA)
        .groupBy("block").applyInArrow(_block_spans, SPAN_SCHEMA)
    )
    return stored(spans.dropDuplicates(["doc_id", "text_hash"]), "repeated-spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: ``doc_id, n_bytes, spans, kept``.

    ``kept`` are the remaining bytes; a cut may fall inside a character.
    """
    spans = repeated_spans(docs).withColumnsRenamed({"doc_id": "own_id", "text_hash": "own_hash"})
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "text").join(
        spans, F.col("doc_id").eqNullSafe(F.col("own_id"))
        & (F.xxhash64("text") == F.col("own_hash")), "left",
    ).select("doc_id", content.alias("content"), "spans")
    # What lies between the removed spans, from each one's end to the next one's start.
    pieces = F.transform("spans", lambda span, i: F.substring(
        "content", (span["end"] + 1).cast("int"),
        (F.coalesce(F.get("spans", i + 1)["start"], F.octet_length("content").cast("long"))
         - span["end"]).cast("int")))
    head = F.substring("content", F.lit(1), F.get("spans", F.lit(0))["start"].cast("int"))
    kept = F.aggregate(pieces, head, lambda text, piece: F.concat(text, piece))
    return rows.select(
        "doc_id", F.octet_length("content").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("content")).otherwise(kept).alias("kept"))

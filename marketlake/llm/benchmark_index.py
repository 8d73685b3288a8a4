"""Finding benchmark passages in training documents with a distributed positional index.

The index is a table of segments. A segment covers some documents and holds, for every term in
them, the sorted positions at which it stands. It is built once, over all words of all documents,
and can then be searched for any benchmark. A search opens each segment by itself: for a phrase
it takes the positions of the phrase's rarest term there and intersects them, shifted by the
term's place in the phrase, with those of the next rarest, until none or only matches are left.

Words are runs of digits, letters and all non-ASCII characters, with A-Z read as a-z, and are
compared by a 64-bit hash. A phrase is ``PHRASE_WORDS`` consecutive words of a benchmark item; a
shorter item is one phrase. Null and empty texts have no words and no matches, on either side.
Repeated documents each get their own row. An item without an id marks words but isn't listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.llm.hashing import byte_class, word_hashes
from marketlake.llm.text import stored

PHRASE_WORDS = 13
# A near match holds all words of a phrase, in any order, and at most this many others.
NEAR_WORDS = 20
SEGMENT_WORDS = 2_000_000
# Benchmarks are searched in parts of about this many characters, each broadcast by itself.
PART_CHARS = 50_000_000

_LETTERS_AND_DIGITS = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B)}
WORD_BYTES = byte_class("".join(chr(c) for c in range(128) if c not in _LETTERS_AND_DIGITS))

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, text_hashes array<long>, doc_words array<long>, "
    "terms binary, term_counts binary, positions binary"
)
ARROW_INDEX = pa.schema([
    ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("text_hashes", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int64())), ("terms", pa.binary()), ("term_counts", pa.binary()),
    ("positions", pa.binary()),
])
ARROW_MATCHES = pa.schema([
    ("segment", pa.int64()), ("doc", pa.int32()), ("item_id", pa.string()), ("kind", pa.string()),
    ("start", pa.int64()), ("end", pa.int64()),
])
MATCH_SCHEMA = "segment long, doc int, item_id string, kind string, start long, end long"


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (``doc_id``, ``text``): one row per segment."""
    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return stored(read.mapInArrow(_segments, INDEX_SCHEMA), "term-index")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, made = TaskContext.get().partitionId(), 0
    ids, text_hashes, lengths, hashes, waiting = [], [], [], [], 0
    for batch in batches:
        found = word_hashes(batch.column(1), WORD_BYTES)
        # A batch may hold many long texts; segments end between documents.
        start = 0
        while start < batch.num_rows:
            room = found.bounds[start] + max(1, SEGMENT_WORDS - waiting)
            stop = max(start + 1, int(np.searchsorted(found.bounds, room, "right")) - 1)
            ids += batch.column(0)[start:stop].to_pylist()
            text_hashes += batch.column(2)[start:stop].to_pylist()
            lengths.append(np.diff(found.bounds[start:stop + 1]))
            hashes.append(found.hashes[found.bounds[start]:found.bounds[stop]])
            waiting += len(hashes[-1])
            if waiting >= SEGMENT_WORDS:
                yield _segment((part << 32) + made, ids, text_hashes, lengths, hashes)
                made, ids, text_hashes, lengths, hashes, waiting = made + 1, [], [], [], [], 0
            start = stop
    if ids:
        yield _segment((part << 32) + made, ids, text_hashes, lengths, hashes)


def _segment(segment: int, ids: list, text_hashes: list, lengths: list,
             hashes: list) -> pa.RecordBatch:
    doc_words, words = np.concatenate(lengths), np.concatenate(hashes)
    # One free position after each document keeps phrases from running into the next.
    positions = np.arange(len(words)) + np.repeat(np.arange(len(doc_words)), doc_words)
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    return pa.RecordBatch.from_pylist([{
        "segment": segment, "doc_ids": ids, "text_hashes": text_hashes, "doc_words": doc_words.tolist(),
        "terms": terms.tobytes(), "term_counts": counts.astype("<u4").tobytes(),
        "positions": positions[order].astype("<u4").tobytes(),
    }], schema=ARROW_INDEX)


class Phrases:
    """The phrases of some benchmark items, as rows of numbers into their vocabulary."""

    def __init__(self, items: list[Row]):
        texts = pa.array([row.text for row in items], pa.string())
        found = word_hashes(texts, WORD_BYTES)
        self.item_ids = [None if row.item_id is None else str(row.item_id) for row in items]
        self.vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        phrases, owners = [], []
        for item, (start, end) in enumerate(zip(found.bounds, found.bounds[1:])):
            if start < end:
                size = min(PHRASE_WORDS, end - start)
                own = np.lib.stride_tricks.sliding_window_view(numbers[start:end], size)
                # Shorter phrases are filled up with the number after the last term.
                phrases.append(np.pad(own, ((0, 0), (0, PHRASE_WORDS - size)),
                                      constant_values=len(self.vocabulary)))
                owners.append(np.full(len(own), item))
        self.terms = np.concatenate(phrases) if phrases else np.zeros((0, PHRASE_WORDS), int)
        self.items = np.concatenate(owners) if owners else np.zeros(0, int)


def search(index: DataFrame, benchmark: DataFrame, reach: int | None = None) -> DataFrame:
    """Matches of the phrases of ``benchmark`` (``item_id``, ``text``) in ``index``.

    One row per longest run of matched words: ``segment, doc, item_id, kind, start, end`` with
    ``doc`` counting the segment's documents and ``start`` and ``end`` its words. ``kind`` is
    ``phrase``. With ``reach``, rows of kind ``near`` follow where each word of a phrase stands at
    least once, in any order, in a stretch of one document with at most ``reach`` more words than the
    phrase has. Stretches that overlap are joined.
    """
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / PART_CHARS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    matches = None
    for number in range(parts):
        phrases = index.sparkSession.sparkContext.broadcast(
            Phrases(items.filter(part == number).collect()))

        def matched(batches: Iterator[pa.RecordBatch], phrases=phrases):
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _matches({n: batch.column(n)[row] for n in batch.schema.names},
                                   phrases.value, reach)

        found = index.drop("doc_ids", "text_hashes").mapInArrow(matched, MATCH_SCHEMA)
        matches = found if matches is None else matches.unionByName(found)
    return matches


def _matches(segment: dict, phrases: Phrases, reach: int | None) -> pa.RecordBatch:
    terms = np.frombuffer(segment["terms"].as_buffer(), np.uint64)
    counts = np.frombuffer(segment["term_counts"].as_buffer(), "<u4").astype(np.int64)
    positions = np.frombuffer(segment["positions"].as_buffer(), "<u4")
    doc_words = segment["doc_words"].values.to_numpy()
    ends = np.cumsum(counts)
    at = np.searchsorted(terms, phrases.vocabulary)
    known = at < len(terms)
    known[known] = terms[at[known]] == phrases.vocabulary[known]

    def places(term: int) -> np.ndarray:
        return positions[ends[at[term]] - counts[at[term]]:ends[at[term]]].astype(np.int64)

    frequency = np.zeros(len(phrases.vocabulary) + 1, np.int64)
    frequency[:-1][known] = counts[at[known]]
    frequency[-1] = np.iinfo(np.int64).max
    by_phrase = frequency[phrases.terms]
    # The document at each position; the free one after a document counts as its own.
    doc_at = None if reach is None else np.repeat(np.arange(len(doc_words)), doc_words + 1)
    found: dict[tuple[int, str], list[np.ndarray]] = {}
    for phrase in np.flatnonzero(by_phrase.min(axis=1, initial=np.iinfo(np.int64).max) > 0):
        rarest_first = np.argsort(by_phrase[phrase], kind="stable")
        rarest_first = rarest_first[phrases.terms[phrase][rarest_first] < len(phrases.vocabulary)]
        lists = ((place, places(phrases.terms[phrase][place])) for place in rarest_first)
        place, anchors = next(lists)
        starts = anchors - place
        by_term = {phrases.terms[phrase][place]: anchors}
        for place, others in lists:
            by_term[phrases.terms[phrase][place]] = others
            if len(starts):
                near = np.minimum(np.searchsorted(others, starts + place), len(others) - 1)
                starts = starts[others[near] == starts + place]
            elif reach is None:
                break
        item = phrases.items[phrase]
        if len(starts):
            found.setdefault((item, "phrase"), []).append(
                np.stack([starts, starts + len(rarest_first)], axis=1))
        if reach is not None:
            spans = _near(list(by_term.values()), doc_at, len(rarest_first) + reach)
            if len(spans):
                found.setdefault((item, "near"), []).append(spans)
    # Position at which each document starts, with the free ones between documents.
    doc_starts = np.cumsum(doc_words) - doc_words + np.arange(len(doc_words))
    rows = []
    for (item, kind), spans in found.items():
        for start, stop, doc in _joined(np.concatenate(spans), doc_starts, doc_words).tolist():
            rows.append((doc, phrases.item_ids[item], kind, start, stop))
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array([segment["segment"].as_py()] * len(rows), pa.int64())]
        + [pa.array(values, field.type) for values, field in zip(columns, list(ARROW_MATCHES)[1:])],
        schema=ARROW_MATCHES)


def _near(lists: list[np.ndarray], doc_at: np.ndarray, width: int) -> np.ndarray:
    """Stretches of at most ``width`` positions in one document with a position of each list.

    One stretch, the shortest, for each position at which one can end. The first list should be the
    shortest: only positions close to its own are looked at.
    """
    anchors = lists[0]
    close = []
    for others in lists[1:]:
        first = np.searchsorted(others, anchors - width, "right")
        end = np.searchsorted(others, anchors + width)
        anchors = anchors[end > first]
        # The ranges ascend, so each adds what lies beyond the one before it.
        first = np.maximum(first, np.append(0, end[:-1])[:len(end)])
        count = np.maximum(end - first, 0)
        chosen = np.repeat(first - (np.cumsum(count) - count), count)
        close.append(others[chosen + np.arange(len(chosen))])
    if not len(anchors):
        return np.zeros((0, 2), np.int64)
    close.append(anchors)
    places = np.concatenate(close)
    order = np.argsort(places, kind="stable")
    of_list = np.repeat(np.arange(len(close)), [len(some) for some in close])[order]
    places = places[order]
    low = places
    for number in range(len(close)):
        last = np.maximum.accumulate(np.where(of_list == number, places, -1))
        low = np.minimum(low, last)
    fits = (low >= 0) & (places - low < width)
    fits[fits] = doc_at[low[fits]] == doc_at[places[fits]]
    return np.stack([low[fits], places[fits] + 1], axis=1)


def _joined(spans: np.ndarray, doc_starts: np.ndarray, doc_words: np.ndarray) -> np.ndarray:
    """Spans inside one document, joined where they overlap or touch: start, end, document."""
    docs = np.searchsorted(doc_starts, spans[:, 0], "right") - 1
    inside = spans[:, 1] <= doc_starts[docs] + doc_words[docs]
    spans = spans[inside][np.argsort(spans[inside, 0], kind="stable")]
    if not len(spans):
        return np.zeros((0, 3), np.int64)
    reached = np.maximum.accumulate(spans[:, 1])
    # The free position after a document keeps its last span apart from the next one's first.
    opens = np.flatnonzero(np.r_[True, spans[1:, 0] > reached[:-1]])
    starts, stops = spans[opens, 0], reached[np.r_[opens[1:] - 1, len(spans) - 1]]
    docs = np.searchsorted(doc_starts, starts, "right") - 1
    return np.stack([starts - doc_starts[docs], stops - doc_starts[docs], docs], axis=1)


def contamination(docs: DataFrame, benchmark: DataFrame, words_per_hit: int = 20,
                  reach: int | None = None) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items, contaminated, text_hash, near_items``.

    ``n_hit`` counts the words inside phrases of the benchmark, ``items`` lists the ids of the
    items they come from, as sorted strings. A document is contaminated if at least one word in
    ``words_per_hit`` is hit. With ``reach``, ``near_items`` lists the items of near matches in the
    same way; they do not count as hits.
    """
    index = build_index(docs)
    exact, near = F.col("kind") == "phrase", F.col("kind") == "near"
    by_document = search(index, benchmark, reach).groupBy("segment", "doc").agg(
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(exact, F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.collect_set(F.when(near, F.col("item_id")))).alias("near_items"),
    ).select("segment", "doc", "items", _covered("spans").alias("n_hit"), "near_items")
    documents = index.select("segment", F.posexplode(
        F.arrays_zip("doc_ids", "text_hashes", "doc_words"))).select(
        "segment", F.col("pos").alias("doc"), "col.*")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    no_items = F.array().cast("array<string>")
    return documents.join(by_document, ["segment", "doc"], "left").select(
        F.col("doc_ids").alias("doc_id"), F.col("doc_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("items", no_items).alias("items"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("doc_words"))).alias("contaminated"),
        F.col("text_hashes").alias("text_hash"),
        F.coalesce("near_items", no_items).alias("near_items"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, words_per_hit: int = 20) -> DataFrame:
    """``docs`` without the contaminated ones."""
    hit = contamination(docs, benchmark, words_per_hit).filter("contaminated").select("text_hash")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(stored(hit.distinct(), "contaminated"),
                     F.xxhash64("doc.text") == F.col("text_hash"), "left_anti").select("doc.*")


def _covered(spans: str):
    """Words inside the union of sorted spans."""
    def add(state, span):
        new = F.greatest(span["end"] - F.greatest(span["start"], state["reached"]), F.lit(0))
        return F.struct((state["words"] + new).alias("words"),
                        F.greatest(span["end"], state["reached"]).alias("reached"))

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reached"))
    return F.aggregate(spans, nothing, add, lambda state: state["words"])

"""Near-duplicate documents: an exact Jaccard join on word shingles with a token-group matrix.

A document's set holds its distinct shingles of ``SHINGLE_WORDS`` words (one shingle of all words
if it has fewer). Two documents link when their sets have a Jaccard similarity of at least
``LEAST_PERCENT``. No link is missed. The join narrows down in steps that each keep every link:

1. A linked document shares at least that percentage of its shingles with others. All shingles
   are counted once, packed by hash range, and documents with too few shared ones are set aside.
   Within a block of documents a shingle is sent once, however many hold it.
2. Documents with equal sets become one class.
3. Classes whose most common shingle is the same are mostly alike; they form groups of limited
   size. The
   matrix holds for each shingle the groups that have it among the first shingles of a member
   (enough of them that linked sets must meet there), and the sizes of those members. Looking up
   a class's own first shingles gives the groups that may hold a partner of a fitting size.
   Shingles that are common among the classes count as last, so passages shared by many
   documents lead nowhere; any fixed order finds all links.
4. A class is first compared with the union of such a group's shingles. Only if that overlap could
   reach the limit is the group opened and each member compared.

White space separates words and A-Z equal a-z; shingles are compared by a 64-bit hash. Null,
empty and blank texts have an empty set and link with nothing. Repeated rows are documents of
their own with equal sets. Null ids are allowed; a component made of them alone has a null id.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.hashing import (
    BASE,
    SPACED_WORD_BYTES,
    Words,
    mixed,
    packed_48,
    text_parts,
    unpacked_48,
    word_hashes,
)
from marketlake.llm.text import stored

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BLOCK_BYTES = 16_000_000
# Text whose words are hashed at a time; hashing takes many times its memory.
HASHED_BYTES = 2_000_000
RANGE_BYTES = 8_000_000
GROUP_MEMBERS = 256
GROUP_QUERIES = 4096
SHARED_IN_BLOCK = 0xFFFF
# Shingles found this often in a part of the classes are put last, the most common ones of all
# parts up to this number, which is broadcast.
COMMON_IN_PART = 4
MOST_COMMON = 500_000


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and the bounds of the texts' sets."""
    starts, ends = words.bounds[:-1], words.bounds[1:]
    lengths = ends - starts
    rolled = words.hashes.copy()
    for place in range(1, SHINGLE_WORDS):
        rolled[:-place] = rolled[:-place] * BASE + words.hashes[place:]
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, lengths > 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)
    shingles = mixed(rolled[places])
    for text in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)):
        whole = np.uint64(lengths[text])
        for word in words.hashes[starts[text]:ends[text]]:
            whole = np.multiply(whole, BASE, dtype=np.uint64) ^ word
        shingles[bounds[text]] = mixed(np.array([whole]))[0]
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    first = np.ones(len(shingles), bool)
    first[1:] = shingles[1:] != shingles[:-1]
    first[bounds[:-1][counts > 0]] = True
    return shingles[first], np.concatenate([[0], np.cumsum(first)])[bounds]


# Step 1: which documents share enough shingles.

ARROW_PACKED = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("tokens", pa.binary()), ("places", pa.binary()),
    ("doc_ids", pa.list_(pa.int64())), ("text_hashes", pa.list_(pa.int64())),
    ("digests", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
    ("shared", pa.list_(pa.int64())),
])
PACKED_SCHEMA = (
    "part long, block long, tokens binary, places binary, doc_ids array<long>, "
    "text_hashes array<long>, digests array<binary>, sizes array<long>, shared array<long>"
)
MEASURED_SCHEMA = "doc_id long, text_hash long, digest binary, n_shingles long, may_link boolean"


def measured(docs: DataFrame) -> DataFrame:
    """Per document, stored: set size, digest of the set, and whether it may have a link."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / RANGE_BYTES))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_parts(batch, 1, BLOCK_BYTES, SHARED_IN_BLOCK):
                yield _packed_block(part, block, ranges)
                block += 1

    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    blocks = (
        read.mapInArrow(packed, PACKED_SCHEMA)
        .groupBy("part").applyInArrow(_shared_places, PACKED_SCHEMA)
        .groupBy("block").applyInArrow(_block_documents, MEASURED_SCHEMA)
    )
    return stored(blocks, "shingle-sizes")


def _packed_block(docs: pa.RecordBatch, block: int, ranges: int) -> pa.RecordBatch:
    """The block's shingles by hash range, and one row about its documents."""
    owned, sizes, digests = [np.zeros(0, np.uint64)], [], []
    for part in text_parts(docs, 1, HASHED_BYTES):
        tokens, bounds = shingle_sets(word_hashes(part.column(1), SPACED_WORD_BYTES))
        digests += [hashlib.blake2b(tokens[start:end].tobytes(), digest_size=16).digest()
                    for start, end in zip(bounds, bounds[1:])]
        # 48 bits are enough to count by: a chance match only lets a document through to step 2.
        # The other 16 hold the document's place in the block, so that one sort moves both.
        places = np.arange(len(sizes), len(sizes) + part.num_rows, dtype=np.uint64)
        owned.append(tokens & ~np.uint64(0xFFFF) | np.repeat(places, np.diff(bounds)))
        sizes += np.diff(bounds).tolist()
    sizes, owned = np.array(sizes), np.concatenate(owned)
    owned.sort()
    tokens, owners = owned >> np.uint64(16), owned.astype(np.uint16)
    first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]][:len(tokens)])
    copies = np.diff(np.r_[first, len(tokens)])
    shared = np.bincount(owners[np.repeat(copies > 1, copies)], minlength=len(sizes))
    tokens = tokens[first]
    places = np.where(copies > 1, SHARED_IN_BLOCK, owners[first]).astype("<u2")

    limits = (np.arange(ranges + 1, dtype=object) << 48) // ranges
    cuts = np.searchsorted(tokens, np.array(limits.tolist(), np.uint64))
    parts = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
    rows = [{"part": r, "block": block, "tokens": packed_48(tokens[cuts[r]:cuts[r + 1]]),
             "places": places[cuts[r]:cuts[r + 1]].tobytes()} for r in parts]
    rows.append({
        "part": -1 - block, "block": block, "doc_ids": docs.column(0).to_pylist(),
        "text_hashes": docs.column(2).to_pylist(), "digests": digests,
        "sizes": sizes.tolist(), "shared": shared.tolist(),
    })
    return pa.RecordBatch.from_pylist(rows, schema=ARROW_PACKED)


def _shared_places(rows: pa.Table) -> pa.Table:
    """In one hash range: the documents, by place in their block, of each shingle in two blocks."""
    if rows.column("part")[0].as_py() < 0:
        return rows
    tokens = [unpacked_48(x.as_py()) for x in rows.column("tokens")]
    places = [np.frombuffer(x.as_py(), "<u2") for x in rows.column("places")]
    counts = [len(x) for x in tokens]
    tokens = np.concatenate(tokens)
    order = np.argsort(tokens)
    ordered = tokens[order]
    equal = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(tokens), bool)
    shared[order] = np.r_[equal, False] | np.r_[False, equal]
    found = [place[own & (place != SHARED_IN_BLOCK)].tobytes() for place, own in
             zip(places, np.split(shared, np.cumsum(counts)[:-1]))]
    empty = {name: pa.nulls(len(found), ARROW_PACKED.field(name).type) for name in
             ("tokens", "doc_ids", "text_hashes", "digests", "sizes", "shared")}
    columns = empty | {"part": rows.column("part"), "block": rows.column("block"),
                       "places": pa.array(found, pa.binary())}
    return pa.table([columns[name] for name in ARROW_PACKED.names], schema=ARROW_PACKED)


def _block_documents(rows: pa.Table) -> pa.Table:
    """The documents of one block with all their shared shingles counted."""
    about = next(row for row in range(rows.num_rows) if rows.column("part")[row].as_py() < 0)
    value = {name: rows.column(name)[about].as_py()
             for name in ("doc_ids", "text_hashes", "digests", "sizes", "shared")}
    sizes, shared = np.array(value["sizes"]), np.array(value["shared"])
    for places in rows.column("places"):
        if places.is_valid:
            shared = shared + np.bincount(
                np.frombuffer(places.as_py(), "<u2"), minlength=len(sizes))
    may_link = (sizes > 0) & (100 * shared >= LEAST_PERCENT * sizes)
    return pa.table({
        "doc_id": pa.array(value["doc_ids"], pa.int64()),
        "text_hash": pa.array(value["text_hashes"], pa.int64()),
        "digest": pa.array(value["digests"], pa.binary()),
        "n_shingles": pa.array(sizes, pa.int64()), "may_link": pa.array(may_link),
    })


# Steps 2 and 3: classes of equal sets, groups of similar classes, and the matrix.

CLASS_SCHEMA = "id long, documents long, tokens binary"
GROUP_SCHEMA = "group long, id long, documents long, tokens binary"


def _class_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_parts(batch, 2, HASHED_BYTES):
            tokens, bounds = shingle_sets(word_hashes(part.column(2), SPACED_WORD_BYTES))
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1),
                pa.array([tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            ], names=["id", "documents", "tokens"])


def _common_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            tokens = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            tokens, counts = np.unique(tokens, return_counts=True)
            common = counts >= COMMON_IN_PART
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[common]), pa.array(counts[common])], names=["token", "sets"])


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """The most common shingles among ``sets``, ascending, each with a count."""
    common = sets.select("tokens").mapInArrow(_common_in_part, "token long, sets long").groupBy(
        "token").agg(F.sum("sets").alias("sets")).orderBy(F.desc("sets"), "token").limit(MOST_COMMON)
    common = np.array(common.collect(), np.int64).reshape(-1, 2)
    return common[np.argsort(common[:, 0])]


def _frequency(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How often each token occurs, as far as it is common; else 0."""
    if not len(common):
        return np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(common[:, 0], tokens), len(common) - 1)
    return np.where(common[at, 0] == tokens, common[at, 1], 0)


def _groups(sets: DataFrame, common) -> DataFrame:
    """``sets`` in groups of similar ones: neighbours by their most common shingle."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for tokens in batch.column(2):
                tokens = np.frombuffer(tokens.as_buffer(), np.int64)
                keys.append(tokens[np.argmax(_frequency(tokens, common.value))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *batch.columns], names=["key", *batch.schema.names])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members, before = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            groups = []
            for key in batch.column(0).to_pylist():
                if key != before or members == GROUP_MEMBERS:
                    group, members = group + 1, 0
                before, members = key, members + 1
                groups.append(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups, pa.int64()), *batch.columns[1:]],
                names=["group", "id", "documents", "tokens"])

    in_order = sets.mapInArrow(keyed, "key long, " + CLASS_SCHEMA).repartitionByRange(
        "key", "id").sortWithinPartitions("key", "id")
    return stored(in_order.mapInArrow(numbered, GROUP_SCHEMA), "shingle-groups")


def _first_shingles(groups: DataFrame, common) -> DataFrame:
    """The first shingles of each set, as many as it takes to meet every linked set there."""
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tokens in batch.column(2):
                tokens = np.frombuffer(tokens.as_buffer(), np.int64)
                order = np.lexsort((tokens, _frequency(tokens, common.value)))
                found.append(tokens[order][:len(tokens) - _least_overlap(len(tokens)) + 1])
            sizes = [len(x) for x in found]
            own = [np.repeat(batch.column(column).to_numpy(), sizes) for column in (0, 1)]
            size = np.repeat([len(x.as_buffer()) // 8 for x in batch.column(2)], sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), *map(pa.array, own), pa.array(size)],
                names=["token", "group", "id", "size"])

    return stored(groups.select("group", "id", "tokens").mapInArrow(
        heads, "token long, group long, id long, size long"), "shingle-heads")


def _least_overlap(size):
    """Shingles that a set of ``size`` shares at least with any set it links to."""
    return -(-size * LEAST_PERCENT // 100)


# Step 4: open the groups that may hold partners.

LINK_SCHEMA = "id long, component long, links long"


def _opened(members: pa.Table, queries: pa.Table) -> pa.Table:
    """Links between the classes that look a group up and its members, with local components."""
    nothing = pa.table({"id": pa.array([], pa.int64()), "component": pa.array([], pa.int64()),
                        "links": pa.array([], pa.int64())})
    if not members.num_rows or not queries.num_rows:
        return nothing
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.column("tokens")]
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owners = owners[order]
    union, starts, counts = np.unique(tokens[order], return_index=True, return_counts=True)
    member_ids = members.column("id").to_numpy()
    documents = members.column("documents").to_numpy()
    query_ids = queries.column("id").to_numpy()
    lefts, rights, links = [], [], np.zeros(len(query_ids), np.int64)
    for place, query in enumerate(queries.column("tokens")):
        query = np.frombuffer(query.as_buffer(), np.uint64)
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        at = at[union[at] == query]
        if len(at) < _least_overlap(len(query)):
            continue
        runs = counts[at]
        ends = np.cumsum(runs)
        holders = owners[np.arange(ends[-1]) + np.repeat(starts[at] - (ends - runs), runs)]
        overlap = np.bincount(holders, minlength=len(sets))
        linked = 100 * overlap >= LEAST_PERCENT * (len(query) + sizes - overlap)
        linked &= member_ids != query_ids[place]
        links[place] = documents[linked].sum()
        partners = np.flatnonzero(linked)
        lefts.append(np.full(len(partners), query_ids[place]))
        rights.append(member_ids[partners])
    if not links.any():
        return nothing
    lefts, rights = np.concatenate(lefts), np.concatenate(rights)
    nodes, places = np.unique(np.concatenate([lefts, rights]), return_inverse=True)
    a, b = places[:len(lefts)], places[len(lefts):]
    labels = np.arange(len(nodes))
    while True:
        least = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == labels).all():
            break
        labels = new[new]
    linked = links > 0
    ids = np.concatenate([nodes, query_ids[linked]])
    return pa.table({
        "id": pa.array(ids, pa.int64()),
        # Rows of nodes tell their component, rows of queries their number of links.
        "component": pa.array(np.concatenate([nodes[labels], query_ids[linked]]), pa.int64()),
        "links": pa.array(np.concatenate([np.zeros(len(nodes), np.int64), links[linked]])),
    })


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``): its component and number of links.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` that links lead
    to, its own included), ``n_links``, ``text_hash`` (``xxhash64`` of the text) and
    ``component``, a key of the component that is null for documents without one.
    """
    documents = measured(docs)
    classes = stored(
        documents.filter("may_link").groupBy("digest").agg(
            F.min("text_hash").alias("id"), F.count("*").alias("documents"),
            F.min("doc_id").alias("least_doc")), "shingle-classes")
    texts = docs.select(F.xxhash64("text").alias("id"), "text").join(
        classes.select("id", "documents"), "id").dropDuplicates(["id"])
    sets = texts.select("id", "documents", "text").mapInArrow(_class_sets, CLASS_SCHEMA)
    sets = stored(sets, "shingle-sets")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(sets))
    groups = _groups(sets, common)
    heads = _first_shingles(groups, common)
    matrix = heads.groupBy("token", "group").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"))
    fits = ((100 * F.col("largest") >= LEAST_PERCENT * F.col("size"))
            & (100 * F.col("size") >= LEAST_PERCENT * F.col("smallest")))
    lookups = stored(
        heads.select("token", "id", "size").join(matrix, "token").filter(fits)
        .select("group", "id").distinct(), "shingle-lookups")
    # A group whose only visitor is its only member has no link. Many visitors come in shares.
    visited = lookups.groupBy("group").agg(F.count("*").alias("visitors")).filter("visitors > 1")
    shares = visited.select("group", F.ceil(F.col("visitors") / GROUP_QUERIES).alias("shares"))
    members = groups.join(shares, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        "id", "documents", "tokens")
    queries = lookups.join(shares, "group").join(sets, "id").select(
        "group", F.pmod(F.xxhash64("id"), F.col("shares")).alias("share"), "id", "tokens")
    links = stored(
        members.groupBy("group", "share").cogroup(queries.groupBy("group", "share"))
        .applyInArrow(_opened, LINK_SCHEMA), "shingle-links")

    components = connected_components(
        links.filter("component != id").select(F.col("id").alias("a"), F.col("component").alias("b")))
    placed = (
        classes.join(components.withColumnRenamed("node", "id"), "id", "left")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    least = placed.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    by_set = placed.join(least, "component").select(
        "digest", "component", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("documents") - 1).alias("n_links"))
    return documents.join(by_set, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_hash", "component")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each component: the one with the least id."""
    found = stored(near_duplicates(docs), "near-duplicates")
    linked = F.col("n_links") > 0
    one_each = found.filter(linked).groupBy("component").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*", F.lit(1).alias("most"))
    others = found.filter(~linked).groupBy("doc_id", "text_hash").agg(F.count("*").alias("most"))
    kept = one_each.unionByName(others).withColumnsRenamed(
        {"doc_id": "kept_id", "text_hash": "kept_hash"})
    rows = docs.select(F.struct("*").alias("doc")).withColumn("hash", F.xxhash64("doc.text"))
    # Rows that are equal in id and text are told apart by number only.
    same = Window.partitionBy("doc.doc_id", "hash").orderBy("hash")
    return (
        rows.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("kept_id"))
                  & (F.col("hash") == F.col("kept_hash")))
        .withColumn("number", F.row_number().over(same))
        .filter(F.col("number") <= F.col("most")).select("doc.*")
    )

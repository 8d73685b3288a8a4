"""Phrases whose words occur together much more often than apart.

Every task turns its texts into count automata (see ``count_automata``) of all sequences of up to four
words, cut into ranges by the first two words. The automata of a range are united, which adds up their
counts, and give the phrases that are frequent enough. A phrase is scored by its weakest cut in two: its
own count against those of both parts. The parts' counts are looked up in the united automata, all parts
of a range together.

Words are runs of anything but blanks between ``.,;:!?`` and line breaks, which no phrase crosses; A-Z
are read as a-z. Each language is counted by itself; a null one is ``und``. Null texts are empty. Rows with
equal ids are counted each by itself; an empty table gives no phrases. Columns other than ``text`` and
``lang`` are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.count_automata import CountAutomaton
from marketlake.llm.hashing import byte_class, text_bytes, text_parts
from marketlake.llm.text import stored
from marketlake.llm.word_columns import word_column

LEAST_COUNT = 30
LONGEST = 4
HIDING_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"

BREAKS = ".,;:!?\n\v\f\r"
WORD_BYTES = byte_class(BREAKS + " \t")
IS_BREAK = ~byte_class(BREAKS)

SHARD_BYTES = 8_000_000
RANGE_BYTES = 10_000_000
SHARES = 16
FIRST_WORD_WEIGHT = 31

PHRASE = "struct<lang:string,phrase:string,count:long>"


def _shard(langs: pa.Array, texts: pa.Array) -> CountAutomaton:
    """All word sequences of some texts; a word is written with its language before it."""
    lowered = pc.ascii_lower(texts.fill_null(""))
    cut = word_column(lowered, WORD_BYTES)
    text = np.repeat(np.arange(len(texts)), np.diff(cut.bounds))
    data, _ = text_bytes(lowered)
    breaks = np.cumsum(IS_BREAK[data], dtype=np.int32)[cut.starts] if len(data) else text
    # Whether the next word is in the same piece of the same text.
    goes_on = np.zeros(len(text), bool)
    goes_on[:-1] = (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])

    langs, words = langs.dictionary_encode(), cut.words.dictionary_encode()
    labels, word = np.unique(
        langs.indices.to_numpy()[text].astype(np.int64) * len(words.dictionary)
        + words.indices.to_numpy(), return_inverse=True)
    spelled = pc.binary_join_element_wise(
        langs.dictionary.take(pa.array(labels // max(len(words.dictionary), 1))),
        words.dictionary.take(pa.array(labels % max(len(words.dictionary), 1))), "\t")
    # Words that look alike next to each other compress well.
    order = pc.sort_indices(spelled)
    spelled = spelled.take(order)
    number = np.empty(len(labels), np.int32)
    number[order.to_numpy()] = np.arange(1, len(labels) + 1)
    word = number[word]
    later, inside = [word], np.ones(len(word), bool)
    for distance in range(1, LONGEST):
        # Still inside the piece if the word before goes on.
        inside = inside & np.append(goes_on[distance - 1:], np.zeros(distance - 1, bool))[:len(word)]
        shifted = np.append(word[distance:], np.zeros(distance, np.int32))[:len(word)]
        later.append(np.where(inside, shifted, 0))
    several = later[1] > 0
    alone = np.arange(1, len(labels) + 1)
    nothing = np.zeros(len(labels), np.int64)
    return CountAutomaton.build(
        spelled,
        [np.append(column[several], more) for column, more in zip(
            later, [alone, nothing, nothing, nothing])],
        np.append(np.ones(int(several.sum()), np.int64), np.bincount(word, minlength=len(labels) + 1)[1:]))


def _checksum(lang: Column, word: Column) -> Column:
    return F.crc32(F.concat(lang, F.lit("\t"), word).cast("binary"))


def _range_of(lang: Column, phrase: Column, ranges: int) -> Column:
    """The range of a phrase (an array of words); the same as ``_ranges`` gives."""
    second = F.when(F.size(phrase) > 1, _checksum(lang, F.get(phrase, F.lit(1)))).otherwise(0)
    return ((FIRST_WORD_WEIGHT * _checksum(lang, phrase[0]) + second) % ranges).cast("int")


def _ranges(shard: CountAutomaton, ranges: int) -> np.ndarray:
    """The range of each arc, by its first two words."""
    checksums = np.array([0] + [zlib.crc32(word.encode()) for word in shard.words.to_pylist()])
    heads = (FIRST_WORD_WEIGHT * checksums[shard.head_1] + checksums[shard.head_2]) % ranges
    return heads[shard.arc_head]


def shard_automata(docs: DataFrame, ranges: int) -> DataFrame:
    """``range, automaton``: the counted sequences of the documents, in parts of bounded size."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in text_parts(batch, 1, SHARD_BYTES):
                waiting.append(part)
                size += part.column(1).nbytes
                if size >= SHARD_BYTES:
                    yield from _split(waiting, ranges)
                    waiting, size = [], 0
        if waiting:
            yield from _split(waiting, ranges)

    columns = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    return columns.mapInArrow(built, "range int, automaton binary")


def _split(batches: list[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    pa.default_memory_pool().release_unused()
    table = pa.Table.from_batches(batches).combine_chunks()
    shard = _shard(table["lang"].chunk(0), table["text"].chunk(0))
    of_arc = _ranges(shard, ranges)
    order = np.argsort(of_arc, kind="stable")
    bounds = np.searchsorted(of_arc[order], np.arange(ranges + 1))
    for at in range(ranges):
        arcs = order[bounds[at]:bounds[at + 1]]
        if len(arcs):
            yield pa.RecordBatch.from_arrays(
                [pa.array([at], pa.int32()), pa.array([shard.part(arcs).packed()], pa.binary())],
                names=["range", "automaton"])


def united_automata(shards: DataFrame, least_count: int) -> DataFrame:
    """``range, automaton, phrases``: the united counts of each range.

    ``phrases`` are those of 2 to 4 words found often enough. With a null ``phrase`` come the numbers of
    words of each language. The automaton keeps the counts of frequent phrases of up to 3 words.
    """
    def united(table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        automaton = CountAutomaton.union(
            [CountAutomaton.unpacked(data.as_py()) for data in table["automaton"]])
        phrases = pa.concat_arrays(
            [_words_of_languages(automaton)]
            + [_phrases(automaton, length, least_count) for length in range(2, LONGEST + 1)])
        return pa.table({
            "range": table["range"][:1],
            "automaton": pa.array([automaton.pruned(least_count).packed()], pa.binary()),
            "phrases": pa.ListArray.from_arrays(pa.array([0, len(phrases)], pa.int32()), phrases)})

    return shards.groupBy("range").applyInArrow(
        united, f"range int, automaton binary, phrases array<{PHRASE}>")


def _split_labels(labels: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Language and word; a language may hold tabs, a word can't."""
    pairs = pc.split_pattern(labels, "\t", max_splits=1, reverse=True)
    return pc.list_element(pairs, 0), pc.list_element(pairs, 1)


def _phrases(automaton: CountAutomaton, length: int, least_count: int) -> pa.StructArray:
    columns, counts = automaton.beginnings(length)
    often = counts >= least_count
    pairs = [_split_labels(automaton.words.take(pa.array(column[often] - 1))) for column in columns]
    phrase = pc.binary_join_element_wise(*[word for _, word in pairs], " ")
    return pa.StructArray.from_arrays(
        [pairs[0][0], phrase, pa.array(counts[often])], names=["lang", "phrase", "count"])


def _words_of_languages(automaton: CountAutomaton) -> pa.StructArray:
    (word,), counts = automaton.beginnings(1)
    lang, _ = _split_labels(automaton.words.take(pa.array(word - 1)))
    lang = lang.dictionary_encode()
    sums = np.zeros(len(lang.dictionary), np.int64)
    np.add.at(sums, lang.indices.to_numpy(), counts)
    return pa.StructArray.from_arrays(
        [lang.dictionary, pa.nulls(len(sums), pa.string()), pa.array(sums)],
        names=["lang", "phrase", "count"])


def part_counts(parts: DataFrame, automata: DataFrame, ranges: int) -> DataFrame:
    """``parts`` (``lang``, ``part`` as an array of words, and more) with the ``count`` of each part.

    Parts are looked up in the automaton of their range. A word may be part of very many phrases, so each
    range is dealt to several tasks.
    """
    names = parts.columns
    schema = parts.schema.add("count", "long")

    def composed(asked: pa.Table, automata: pa.Table) -> pa.Table:
        asked = asked.select(names).combine_chunks()
        if not len(asked):
            return pa.table({**{name: asked[name] for name in names}, "count": pa.array([], pa.int64())})
        automaton = CountAutomaton.unpacked(automata["automaton"][0].as_py())
        part = asked["part"].chunk(0)
        lang = asked["lang"].take(pc.list_parent_indices(part)).combine_chunks()
        words = pc.binary_join_element_wise(lang, part.flatten(), "\t")
        offsets = pa.array(part.offsets.to_numpy() - part.offsets[0].as_py(), pa.int32())
        counts = automaton.counts(pa.ListArray.from_arrays(offsets, words))
        return asked.append_column("count", pa.array(counts, pa.int64()))

    dealt = parts.withColumn("range", _range_of(F.col("lang"), F.col("part"), ranges)).withColumn(
        "share", F.pmod(F.xxhash64(*names), F.lit(SHARES)).cast("int"))
    # Only asked ranges need their automaton.
    copies = automata.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return dealt.groupBy("range", "share").cogroup(copies.groupBy("range", "share")).applyInArrow(
        composed, schema)


def collocations(docs: DataFrame, most: int, least_count: int = LEAST_COUNT,
                 hiding_percent: int = HIDING_PERCENT) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and ``n`` all words of the
    language. The score is 2,000,000 * a / (l + r), rounded down. Phrases are left out if a longer one
    around them has at least ``hiding_percent`` of their count. Ties go to the larger ``a``, then to the
    first phrase in byte order.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(docs.sparkSession.sparkContext.defaultParallelism, size // RANGE_BYTES + 1)
    united = stored(united_automata(shard_automata(docs, ranges), least_count), "count-automata")
    automata = united.select("range", "automaton")
    counted = united.select(F.inline("phrases"))
    totals = counted.where(F.col("phrase").isNull()).groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counted.where(F.col("phrase").isNotNull()).select(
        "lang", "phrase", F.col("count").alias("a"))

    # Shorter phrases inside each phrase, with the highest count of one around them.
    words = F.split("phrase", " ")
    spans = [(start, length) for length in range(2, LONGEST) for start in range(LONGEST - length + 1)]
    inside = F.filter(F.array(*[
        F.when((F.size(words) >= start + length) & (F.size(words) > length),
               F.array_join(F.slice(words, start + 1, length), " ")) for start, length in spans]),
        lambda phrase: phrase.isNotNull())
    around = phrases.select("lang", F.explode(inside).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("around"))
    wide = "decimal(38,0)"
    hidden = F.col("around").cast(wide) * 100 >= F.col("a").cast(wide) * hiding_percent
    candidates = phrases.join(around, ["lang", "phrase"], "left").where(
        ~F.coalesce(hidden, F.lit(False))).select("lang", "phrase", "a")

    cuts = candidates.select("lang", "phrase", "a", F.explode(
        F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.posexplode(F.array(
            F.slice(words, F.lit(1), F.col("k")),
            F.slice(words, F.col("k") + 1, F.size(words) - F.col("k")))).alias("side", "part"))
    counts = part_counts(cuts, automata, ranges)
    scored = counts.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("count"))).alias("l"),
        F.max(F.when(F.col("side") == 1, F.col("count"))).alias("r")).withColumn(
        "score", F.expr(f"cast(a as {wide}) * {SCORE_SCALE} div (cast(l as {wide}) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each share first, so that no task sorts all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = _ranked(_ranked(weakest, [F.col("lang"), share], most), [F.col("lang")], most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _ranked(scored: DataFrame, within: list[Column], most: int) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

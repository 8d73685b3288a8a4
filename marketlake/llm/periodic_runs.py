"""Stretches of a text that repeat a few words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical, for the smallest
such period, and which cannot be made longer. The search numbers the distinct factors (word sequences)
of each power-of-two length, each number from the numbers of two halves. Where a factor comes again
after at most its own length, the distance is a proposed period; proposals at neighbouring places with
the same distance form one run, whose ends follow from the first and the last of them. A run with
period p shows at the one factor length from p to below 2p, so nothing is found twice. Factors that
occur only once in their document are dropped from all longer lengths, so ordinary prose is left after
a few lengths.

Null and blank texts have no words and no runs. Rows with equal ids are searched each by itself; an
empty table gives an empty one. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import SPACED_WORD_BYTES, text_parts
from marketlake.llm.word_columns import word_column

LEAST_WORDS = 24
LEAST_REPEATS = 3
PART_BYTES = 6_000_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in ``words``, sorted by start, then period.

    ``words`` are numbers from 0 on; text i has those from ``bounds[i]`` to ``bounds[i+1]``. Runs hold
    at least ``least_words`` words and ``least_repeats`` (3 or more) periods. Starts count over all
    texts.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(words))
    factor = text * (int(words.max(initial=0)) + 1) + words
    found = [np.zeros((3, 0), np.int64)]
    length = 1
    while len(place):
        order = np.argsort(factor, kind="stable")
        factor, place = factor[order], place[order]
        again = factor[1:] == factor[:-1]
        distance = np.diff(place)
        proposed = again & (distance <= length) & (2 * distance > length)
        found.append(_joined(place[:-1][proposed], distance[proposed], length))

        repeated = np.zeros(len(place), bool)
        repeated[1:] = again
        repeated[:-1] |= again
        number = np.full(len(words) + length, -1)
        number[place[repeated]] = np.concatenate([[0], np.cumsum(~again)])[repeated]
        place = np.sort(place[repeated])
        ahead = place + length
        longer = number[ahead] >= 0
        longer[longer] = text[ahead[longer]] == text[place[longer]]
        place, ahead = place[longer], ahead[longer]
        factor = number[place] * len(words) + number[ahead]
        length *= 2
    start, size, period = np.concatenate(found, axis=1)
    kept = (size >= least_words) & (size >= least_repeats * period)
    start, size, period = start[kept], size[kept], period[kept]
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _joined(place: np.ndarray, period: np.ndarray, length: int) -> np.ndarray:
    """Start, length and period of the runs that neighbouring proposals of one period make up."""
    order = np.argsort(place)
    place, period = place[order], period[order]
    opens = np.ones(len(place), bool)
    opens[1:] = (np.diff(place) != 1) | (period[1:] != period[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(place))[:len(first)] - 1
    return np.stack([place[first], place[last] - place[first] + length + period[first], period[first]])


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Runs of each document (``doc_id``, ``text``) and the text without their repetitions.

    Returns ``doc_id, n_words, runs, collapsed``. ``runs`` are sorted by start (a word number from 0),
    then period. ``collapsed`` keeps the first period of each run, unless another run repeats it, and
    joins the words by single spaces.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, 1, PART_BYTES):
                cut = word_column(part.column(1), SPACED_WORD_BYTES)
                numbers = cut.words.dictionary_encode().indices.to_numpy().astype(np.int64)
                start, length, period = find_runs(numbers, cut.bounds, least_words, least_repeats)
                text = np.searchsorted(cut.bounds, start, "right") - 1
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(start, cut.bounds), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(start - cut.bounds[text]), pa.array(length), pa.array(period)],
                        names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(cut.bounds), pa.int64()), runs,
                    _without(cut.words, cut.bounds, start + period, start + length),
                ], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        searched, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def _without(words: pa.StringArray, bounds: np.ndarray, first: np.ndarray,
             end: np.ndarray) -> pa.Array:
    """The texts without the words of the stretches from ``first`` to before ``end``."""
    covers = np.zeros(len(words) + 1, np.int64)
    np.add.at(covers, first, 1)
    np.add.at(covers, end, -1)
    kept = np.cumsum(covers)[:-1] == 0
    counts = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(
        pa.array(counts[bounds], pa.int32()), words.filter(pa.array(kept)))
    return pc.binary_join(lists, " ")


def strongest_run(runs: Column) -> Column:
    """The run with the most repetitions (length over period); of equal ones the first. Null if none."""
    return F.aggregate(
        runs, F.get(runs, F.lit(0)),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def digests(found: DataFrame) -> DataFrame:
    """One line per document of ``periodic_runs``: its strongest run, and digests of all runs and of
    the collapsed text. Without a run the strongest one's columns are null."""
    best = strongest_run(F.col("runs"))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

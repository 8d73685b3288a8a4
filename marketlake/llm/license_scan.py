"""Finding license notices in documents by conditional compression.

Every place that mentions licensing, or has the opening words of a license text, is compared with all known notices. The words around it, a
block with room for the whole notice, are compressed by themselves and with the notice as a raw
zstandard dictionary. What this saves is counted as a share of what the notice saves on itself, so
that prose around it does not hide it; line breaks don't matter. Notices that save enough are
aligned with the block word by word. One is confirmed if the text has nearly all its words in
order, and every one that holds a digit (a version) or names the license.

All confirmed notices of a text are returned, each once. Where several explain the same words, the
one that fits best is taken. Null and empty texts have no candidates and give no rows; repeated
documents give repeated rows.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.license_texts import NAMES, NOTICES, OPENINGS

MENTION = (
    r"(?i)licen[cs]|copyright|creative\W+commons|public\W+domain|\bCC[ -]BY\b|\bCC0\b|"
    + OPENINGS
)
WORD = re.compile(r"\w[\w.+]*\w|\w")
LEAST_SAVING = 0.3
MOST_MISSING = 0.2
# A word in common is worth as much as this many words added between others.
WORD_GAIN = 4
# Longer notices are told apart by all their words, shorter ones by names and versions.
SHORT_WORDS = 16

RESULT_SCHEMA = (
    "doc_id long, line int, start long, license string, saving double, missing array<string>, "
    "added array<string>, confirmed boolean, notice string"
)
ARROW_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("line", pa.int32()), ("start", pa.int64()), ("license", pa.string()),
    ("saving", pa.float64()), ("missing", pa.list_(pa.string())),
    ("added", pa.list_(pa.string())), ("confirmed", pa.bool_()), ("notice", pa.string()),
])


def telling(word: str) -> bool:
    """Whether ``word`` tells licenses apart."""
    return word in NAMES or any(c.isdigit() for c in word)


def folded(word: str) -> str:
    return word.lower().replace("licence", "license")


class Notice:
    """A known notice, ready for comparison."""

    def __init__(self, name: str, text: str, plain: zstandard.ZstdCompressor):
        self.name = name
        self.words = [folded(word) for word in WORD.findall(text)]
        self.short = len(self.words) <= SHORT_WORDS
        # Words compared on each side of a mention: the notice and a quarter more, at least.
        self.reach = 1 << (len(self.words) * 5 // 4 + 4).bit_length()
        self.given = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        data = text.encode()
        self.most_saved = len(plain.compress(data)) - len(self.given.compress(data))


@dataclass
class Found:
    """A notice aligned with words of a text; ``used`` and ``claimed`` are their numbers."""

    notice: Notice
    saving: float
    used: list[int]
    claimed: set[int]
    missing: list[str]
    confirmed: bool

    @property
    def n_added(self) -> int:
        return self.used[-1] + 1 - self.used[0] - len(self.used)

    def rank(self) -> tuple:
        fit = len(self.used) - len(self.missing) - self.n_added
        return not self.confirmed, -fit, -self.saving, self.used[0], self.notice.name


class NoticeMatcher:
    """Finds the known notices in texts."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = [Notice(name, text, self.plain) for name, text in notices]
        vocabulary = sorted({word for notice in self.known for word in notice.words})
        self.numbers = {word: number for number, word in enumerate(vocabulary)}

    def notices(self, text: str) -> list[dict]:
        """All notices in ``text`` by position, with the words in which they differ."""
        places = [found.span() for found in WORD.finditer(text)]
        starts = [start for start, _ in places]
        words = [folded(text[start:end]) for start, end in places]
        numbers = np.array([self.numbers.get(word, -1) for word in words])
        mentions = sorted({max(0, bisect_right(starts, found.start()) - 1)
                           for found in re.finditer(MENTION, text)})
        # The last word of each notice's latest exact find: mentions inside it would find it again.
        candidates, reached = [], dict.fromkeys(self.known, -1)
        for mention in mentions:
            blocks = {}
            for notice in self.known:
                if mention <= reached[notice]:
                    continue
                low, high = max(0, mention - notice.reach), min(len(words), mention + notice.reach + 1)
                if notice.reach not in blocks:
                    data = text[starts[low]:places[high - 1][1]].encode()
                    blocks[notice.reach] = data, len(self.plain.compress(data))
                data, alone = blocks[notice.reach]
                saving = (alone - len(notice.given.compress(data))) / notice.most_saved
                if saving < LEAST_SAVING:
                    continue
                wanted = np.array([self.numbers[word] for word in notice.words])
                pairs = aligned(wanted, numbers[low:high], mention - low)
                if not pairs:
                    continue
                same, used = {a for a, _ in pairs}, [low + b for _, b in pairs]
                missing = [word for i, word in enumerate(notice.words) if i not in same]
                confirmed = len(missing) <= MOST_MISSING * len(notice.words) and not any(
                    map(telling, missing))
                claimed = {i for i in used if notice.short and telling(words[i])} or set(used)
                candidates.append(Found(notice, saving, used, claimed, missing, confirmed))
                if used[0] <= mention and not missing and not candidates[-1].n_added:
                    reached[notice] = used[-1]
        return [{
            "line": text.count("\n", 0, starts[found.used[0]]), "start": starts[found.used[0]],
            "license": found.notice.name, "saving": found.saving, "missing": found.missing,
            "added": [words[i] for i in range(found.used[0], found.used[-1]) if i not in set(found.used)],
            "confirmed": found.confirmed,
            "notice": text[starts[found.used[0]]:places[found.used[-1]][1]],
        } for found in best_apart(candidates)]


def aligned(wanted: np.ndarray, words: np.ndarray, mention: int) -> list[tuple[int, int]]:
    """Pairs of equal words in order, as many and as close together as possible.

    The word numbered ``mention`` is among them if ``wanted`` has it.
    """
    gain = np.full(len(words), WORD_GAIN)
    gain[mention] += WORD_GAIN * len(wanted)
    at = np.arange(len(words) + 1)
    # Best score of the first i wanted words in a stretch that ends before word j; each word
    # added inside the stretch costs 1.
    score = np.zeros((len(wanted) + 1, len(words) + 1), np.int64)
    for i, word in enumerate(wanted):
        row = score[i].copy()
        row[1:] = np.maximum(row[1:], np.where(words == word, score[i, :-1] + gain, 0))
        score[i + 1] = np.maximum.accumulate(row + at) - at
    i, j = len(wanted), int(score[-1].argmax())
    pairs = []
    while score[i, j] > 0:
        if score[i, j] == score[i - 1, j]:
            i -= 1
        elif words[j - 1] == wanted[i - 1] and score[i, j] == score[i - 1, j - 1] + gain[j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        else:
            j -= 1
    return pairs[::-1]


def best_apart(candidates: list[Found]) -> list[Found]:
    """The best candidates that do not explain the same words, by position."""
    taken, claimed, kept = set(), set(), []
    for found in sorted(candidates, key=Found.rank):
        shared = len(found.claimed & claimed)
        if not found.confirmed:
            repeated = not taken.isdisjoint(found.used)
        elif found.notice.short:
            repeated = shared == len(found.claimed)
        else:
            repeated = 2 * shared > len(found.claimed)
        if not repeated:
            kept.append(found)
            taken.update(found.used)
            claimed |= found.claimed
    return sorted(kept, key=lambda found: (found.used[0], found.notice.name))


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Notices found in ``docs`` (``doc_id``, ``text``), one row each.

    ``line`` and ``start``, the first character's place in the text, count from 0; ``missing`` and
    ``added`` are the words in which it differs from the usual wording; a row that is not
    ``confirmed`` resembles the license's notice only.
    """
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices)
        for batch in batches:
            found = [{"doc_id": doc_id.as_py()} | notice for doc_id, text in zip(*batch.columns)
                     for notice in matcher.notices(text.as_py())]
            yield pa.RecordBatch.from_pylist(found, schema=ARROW_RESULT)

    return docs.filter(F.col("text").rlike(MENTION)).select("doc_id", "text").mapInArrow(
        matched, RESULT_SCHEMA)

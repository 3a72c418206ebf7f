"""Find and collapse stretches of a text that repeat the same words over and over.

All texts of a batch share one suffix array of words.  Two equal stretches of d
words side by side that stop repeating after them are neighbours d apart in one
LCP interval of depth d, in different children of it.  So for each interval the
suffixes of the smaller children look up where the suffixes d words before and
after them lie.  Each square found this way is moved left for as long as it
stays one, which gives the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text


@dataclass
class SuffixArray:
    """Suffixes in order, the place of each, the common length with the one before it, and ranks by their first 2**i words."""

    suffix: np.ndarray
    place: np.ndarray
    lcp: np.ndarray
    ranks: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
        """How many words agree from positions a and b on; with ``step`` -1, how many end just before them."""
        n, length = len(self.place), np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            width, rank = 1 << level, self.ranks[level]
            x, y = (a + length, b + length) if step > 0 else (a - length - width, b - length - width)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
            length += width * (inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)]))
        return length


def suffix_array(words: np.ndarray) -> SuffixArray:
    """Suffixes sorted by prefix doubling; only those that still tie are sorted again.

    The last word must be unique, so that all suffixes differ.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    active, key, base = order, words[order], np.zeros(n, np.int64)
    rank, ranks, width = np.zeros(n, np.int64), [], 1
    while True:
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(key)))
        rank = rank.copy()
        rank[active] = base + np.repeat(first, size)
        ranks.append(rank.astype(np.int32))
        active = active[np.repeat(size > 1, size)]
        if not len(active):
            break
        old = rank[active]
        key = old * (n + 1) + rank[np.minimum(active + width, n - 1)]
        again = np.argsort(key, kind="stable")
        active, key, old = active[again], key[again], old[again]
        start = np.ones(len(old), bool)
        start[1:] = old[1:] != old[:-1]
        base = old - np.flatnonzero(start)[np.cumsum(start) - 1]
        width *= 2
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    found = SuffixArray(suffix, rank, np.zeros(n, np.int64), ranks)
    near = np.flatnonzero(words[suffix[1:]] == words[suffix[:-1]]) + 1
    found.lcp[near] = found.common(suffix[near - 1], suffix[near])
    return found


def bounds_of_depth(lcp: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each cut of an LCP interval, the nearest place before it with a smaller value and after it with no larger one."""
    own, low, high = lcp[cut], cut.copy(), cut + 1
    longest = int(np.diff(np.flatnonzero(np.append(lcp, 0) == 0)).max(initial=1))
    least = [lcp.astype(np.int32)]  # of 2**i values from each place on
    while 2 << len(least) <= longest:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    for level in range(len(least) - 1, -1, -1):
        width = 1 << level
        for _ in range(2 if level == len(least) - 1 else 1):
            before = low - width
            low -= width * ((before >= 0) & (least[level][np.maximum(before, 0)] >= own))
            after = np.minimum(high, len(least[level]) - 1)
            high += width * ((after == high) & (least[level][after] > own))
    return low - 1, high


def squares(found: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose repetition ends with it."""
    n, lcp = len(found.suffix), found.lcp
    cut = np.flatnonzero(lcp)
    low, high = bounds_of_depth(lcp, cut)
    left = cut - low <= high - cut  # the smaller side of each cut looks into the other one
    start, size = np.where(left, low, cut), np.where(left, cut - low, high - cut)
    other, end = np.where(left, cut, low), np.where(left, high, cut)
    ends, starts, periods = np.cumsum(size), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(cut):  # a few million suffixes at a time
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 4_000_000, "right")))
        k = np.repeat(np.arange(at, to), size[at:to])
        offset = np.arange(len(k)) - np.repeat(ends[at:to] - size[at:to] - (ends[at - 1] if at else 0), size[at:to])
        here, depth = found.suffix[start[k] + offset], lcp[cut[k]]
        for there in (here + depth, here - depth):
            inside = (there >= 0) & (there < n)
            place = found.place[np.where(inside, there, 0)]
            met = inside & (place >= other[k]) & (place < end[k])
            starts.append(np.minimum(here, there)[met])
            periods.append(depth[met])
        at = to
    return np.concatenate(starts), np.concatenate(periods)


def runs(words: np.ndarray, least_words: int, least_copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a list of word codes, by start and period.

    Words of different texts must have different codes.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    codes = np.unique(words, return_inverse=True)[1]
    found = suffix_array(np.append(codes, len(codes)))
    start, period = squares(found)
    end = start + 2 * period
    start = start - found.common(start, start + period, -1)
    long = end - start >= np.maximum(least_words, least_copies * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)  # multiples of the smallest period give the same stretch again
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def collapsed(part: text.Texts, found: text.Words, dropped: np.ndarray) -> list[bytes]:
    """Each text's words that are not dropped, joined by one space."""
    kept = np.flatnonzero(~dropped)
    start, size = found.start[kept], found.end[kept] - found.start[kept] + 1
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    data = np.append(part.data, np.uint8(32))[np.minimum(np.arange(total) + np.repeat(start - ends + size, size), len(part.data))]
    data[ends - 1] = 32
    data = data.tobytes()
    cuts = np.concatenate([[0], ends])[np.searchsorted(kept, found.of)].tolist()
    return [data[a : max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]


def find_runs(docs: DataFrame, text_col: str = "text", column: str = "repeats", least_words: int = 6, least_copies: int = 4) -> DataFrame:
    """Add a struct with the ``runs`` of each text and the text with them ``collapsed``.

    Words are what ASCII white space parts, compared as they are written.  A run is
    a stretch of consecutive words with a smallest period p (words p apart are
    equal) that no neighbouring word extends; it has ``least_words`` words and
    ``least_copies`` times its period at least.  ``runs`` lists start (word number
    from 0), length and period, by start, then period.  ``collapsed`` drops what
    follows the first period of any run and joins the other words by one space.  A
    text without words, a null one included, has no runs and collapses to an empty
    one.  Rows are judged on their own, so repeated rows get equal results; other
    columns stay, but for one already named ``column``, which is replaced.  A
    text is held in memory whole, with about 200 bytes a word.
    """

    @arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        sizes, values, plain = [np.zeros(1, np.int64)], [], []
        for part in text.chunks(texts):
            found = text.words(part, fold_case=False)
            start, length, period = runs(text.mix(found.hash + found.text.astype(np.uint64) * np.uint64(text.BASE)), least_words, least_copies)
            change = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            plain += collapsed(part, found, np.cumsum(change)[:-1] > 0)
            of = found.text[start]
            sizes.append(np.bincount(of, minlength=len(part)))
            values.append([start - found.of[of], length, period])
        fields = [np.concatenate(x) for x in zip(*values)] or [np.zeros(0, np.int64)] * 3
        spans = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), spans)
        return pa.StructArray.from_arrays([lists, pa.array(plain, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn(column, search(F.col(text_col).cast("string")))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, its longest one and SHA-256 digests of all runs and of the collapsed text.

    The longest run is the first of equally long ones; its four columns are null
    where there is none.  ``exponent_milli`` is 1000 times its length over its
    period, rounded down.
    """
    found = find_runs(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", "repeats").select(id_col, "repeats.*")
    order = F.transform("runs", lambda x: F.struct((-x["length"]).alias("shorter"), x["start"].alias("start"), x["period"].alias("period")))
    found = found.withColumn("longest", F.array_min(order))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    lines = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

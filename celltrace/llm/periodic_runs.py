"""Periodic runs of words in texts: stretches in which a phrase repeats over and over.

A run is a stretch that keeps a period and that no neighbouring word extends. Every run holds a
Lyndon word of one period's length that is the longest one to start at its place, in one of two
opposite orders of the words. Grouping suffixes by what is known of their beginning, the first phase
of a suffix sorter, gives these longest Lyndon words for all places at once; each is then extended
to both sides as far as the words repeat.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(word: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``word``.

    Places are grouped by a common beginning, groups are kept in ascending order. The highest group
    is final: its beginning is the Lyndon word sought. It also continues the beginning of the nearest
    lower place on the left of each member, which moves that place to a new, higher group.
    """
    members: list[list[int]] = [[] for _ in set(word)]
    rank = {symbol: g for g, symbol in enumerate(sorted(set(word)))}
    group = [rank[symbol] for symbol in word]
    for i, g in enumerate(group):
        members[g].append(i)
    size, below = [1] * len(members), list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    lengths, left = [0] * len(word), list(range(-1, len(word) - 1))  # left: the next place that is not final
    current = len(members) - 1
    while current >= 0:
        final = [i for i in members[current] if group[i] == current]
        for i in final:
            lengths[i] = size[current]
            group[i] = -1
        continued: Counter[int] = Counter()
        for i in final:
            place = left[i]
            while place >= 0 and lengths[place]:
                place = left[place]
            while left[i] > place:  # later searches skip what this one has passed
                left[i], i = place, left[i]
            if place >= 0:
                continued[place] += 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, copies in continued.items():
            moved.setdefault((copies, group[place]), []).append(place)
        for copies, g in sorted(moved, reverse=True):  # more copies stand higher
            new = len(members)
            members.append(moved[copies, g])
            size.append(size[g] + copies * size[current])
            below.append(g)
            above.append(above[g])
            below[above[g]], above[g] = new, new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return lengths


def common_length(words: bytes, i: int, j: int) -> int:
    """How many four-byte words from place ``i`` on equal those from the later place ``j`` on."""
    low, step, longest = 0, 4, len(words) // 4 - j
    while low < longest:
        end = min(low + step, longest)
        if words[4 * (i + low) : 4 * (i + end)] == words[4 * (j + low) : 4 * (j + end)]:
            low, step = end, 2 * step
        elif end - low == 1:
            break
        else:
            step = max(1, (end - low) // 2)
    return low


def runs(word: Sequence[int], min_length: int = 6, min_copies: int = 4) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of at least ``min_length`` words and ``min_copies`` periods, in order."""
    found, n = set(), len(word)
    ahead = np.asarray(word, np.int32)
    back, ahead = ahead[::-1].tobytes(), ahead.tobytes()
    for order in (word, [-symbol for symbol in word]):
        reached: dict[int, int] = {}  # end of the last stretch with each period
        for i, period in enumerate(lyndon_lengths(order)):
            if period * min_copies > n or i + period <= reached.get(period, 0):
                continue
            start = i - common_length(back, n - i - period, n - i) if i else 0
            end = i + period + common_length(ahead, i, i + period)
            reached[period] = end
            if end - start >= max(min_length, min_copies * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(ids: np.ndarray, min_length: int, min_copies: int) -> Iterator[np.ndarray]:
    """The places of each stretch that can hold runs. A word of a run occurs in it ``min_copies`` times,
    so texts are cut at words that are rarer, then the pieces at words that are too rare within them."""
    kept, width = np.flatnonzero(np.bincount(ids)[ids] >= min_copies), int(ids.max(initial=0)) + 1
    while len(kept):
        starts = np.flatnonzero(np.diff(kept, prepend=-2) > 1)
        sizes = np.diff(starts, append=len(kept))
        long = np.repeat(sizes >= min_length, sizes)
        places, piece = kept[long], np.repeat(np.arange(len(starts)), sizes)[long]
        _, kind, counts = np.unique(piece * width + ids[places], return_inverse=True, return_counts=True)
        kept = places[counts[kind] >= min_copies]
        if len(kept) == len(places) > 0:
            yield from np.split(kept, np.flatnonzero(np.diff(kept) > 1) + 1)
            return


def text_runs(text: bytes | None, min_length: int = 6, min_copies: int = 4) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs, and the text with each run reduced to its first period, for UTF-8 text."""
    words = text.split() if text else []  # bytes split at ASCII white space only
    if len(words) < min_length:
        return len(words), [], b" ".join(words)
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = []
    for places in repetitive_stretches(ids, min_length, min_copies):
        first = int(places[0])
        found += [(first + start, length, period) for start, length, period in runs(ids[places].tolist(), min_length, min_copies)]
    if not found:
        return len(words), found, b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return len(words), found, b" ".join([words[i] for i in np.flatnonzero(kept)])


def periodic_runs(text: Column, min_length: int = 6, min_copies: int = 4) -> Column:
    """Struct of ``n_words``, ``runs`` (start, length, period; by start, then period) and ``collapsed``.

    Words are what stands between ASCII white space, numbered from 0. ``collapsed`` holds the words
    joined by one space, without those that any run holds after its first period. A text that is null
    or has no word has no runs and collapses to an empty text.
    """

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        counts, found, collapsed = zip(*[text_runs(t.as_py(), min_length, min_copies) for t in texts], strict=True)
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        flat = np.array([run for part in found for run in part], np.int64).reshape(-1, 3)
        items = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(RUN_TYPE))
        lists = pa.ListArray.from_arrays(pa.array(ends), items)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return find(text.cast("binary"))


def document_runs(docs: DataFrame, min_length: int = 6, min_copies: int = 4) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every row of ``docs``; see :func:`periodic_runs`.

    Rows are taken one by one, so repeated rows give repeated results and null ids stay null.
    """
    found = docs.select("doc_id", periodic_runs(docs["text"], min_length, min_copies).alias("found"))
    return found.select("doc_id", "found.*")

"""Periodic runs of words: stretches in which a text repeats itself with a fixed period.

Runs are found with string synchronising sets. At each scale t, a power of two, some places
are selected by the hashes of the t words behind them, so equal surroundings select equal
places. Two selected places with the same 2t words behind them propose their distance as a
period between 3t and 6t. Where the text itself has a period of at most t/3, no place is
selected; these highly periodic regions are runs that smaller scales have found, and their
ends propose the periods that the selected places miss. The smallest periods are compared
directly. Every proposal is then extended as far as its period holds.

Equal stretches are told by names, not by hashes: stretches of 2**k words get the same
number exactly if they are equal. So the runs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarmac.llm.arrow_text import as_text, coded, ranges, sliced, words_of

LEAST_LENGTH = 12
#: Periods below this are compared directly; scales start at a third of it.
DIRECT = 12
_NONE = np.iinfo(np.uint64).max
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Names:
    """Equal numbers for equal stretches of 2**k words, for texts that lie one after another, longest first.

    Each text is followed by a code of its own, so no repetition crosses its end. Names of
    2**k words end with the last text that is so long.
    """

    def __init__(self, codes: np.ndarray, edges: np.ndarray):
        sizes = np.diff(edges) - 1
        self.levels = [codes]
        self.extents = [len(codes)]
        while len(sizes) and 1 << len(self.levels) <= sizes[0]:
            step = 1 << (len(self.levels) - 1)
            extent = int(edges[np.searchsorted(-sizes, -2 * step, side="right")])
            below = self.levels[-1].astype(np.int64)
            n = min(extent, len(below) - step)
            names = pd.factorize(below[:n] * (int(below.max()) + 1) + below[step:step + n])[0]
            self.levels.append(names)
            self.extents.append(n)

    def same(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the 2**level words from each a and from each b are equal."""
        names, inside = self.levels[level], (np.minimum(a, b) >= 0) & (np.maximum(a, b) < self.extents[level])
        return inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)])

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before each pair of places are equal, and how many from there on."""
        before, behind = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            step = 1 << level
            before += step * self.same(level, a - before - step, b - before - step)
            behind += step * self.same(level, a + behind, b + behind)
        return before, behind


def _runs_at(names: Names, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Runs ``(start, end, period)`` around ``places`` whose words recur ``periods`` later; shorter ones are left out."""
    before, behind = names.extend(places, places + periods)
    found = before + behind >= periods
    return np.stack([places - before, places + behind + periods, periods], 1)[found]


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]
    return runs[new]


def _small_periods(codes: np.ndarray) -> np.ndarray:
    """Runs with a period under ``DIRECT``, by comparing each word with the one a period later."""
    runs = []
    for period in range(1, min(DIRECT, len(codes))):
        turns = np.flatnonzero(np.diff(np.concatenate([[False], codes[period:] == codes[:-period], [False]])))
        starts, ends = turns[::2], turns[1::2]
        long = ends - starts >= period
        runs.append(np.stack([starts[long], ends[long] + period, np.full(long.sum(), period)], 1))
    return _distinct(np.concatenate([np.zeros((0, 3), np.int64), *runs]))


def synchronising_places(names: Names, level: int, extent: int, runs: np.ndarray) -> np.ndarray:
    """Places selected by the least hash among the stretches of 2**level words that start within as many words."""
    width = 1 << level
    n = min(extent, names.extents[level])
    hashes = (names.levels[level][:n].astype(np.uint64) + np.uint64(1)) * _MIX
    hashes ^= hashes >> np.uint64(32)
    periodic = runs[(runs[:, 2] <= width // 3) & (runs[:, 1] - runs[:, 0] >= width) & (runs[:, 0] < n)]
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, periodic[:, 0], 1)
    np.add.at(depth, np.minimum(periodic[:, 1] - width + 1, n), -1)
    hashes[np.cumsum(depth[:-1]) > 0] = _NONE
    least = hashes
    for step in (1 << k for k in range(level)):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:-1], least[1:])  # now over width + 1 places
    ends = (hashes[:len(least)] == least) | (hashes[width:width + len(least)] == least)
    return np.flatnonzero(ends & (least != _NONE))


def _pairs(places: np.ndarray, context: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal context whose distance is from 3 to 6 times ``width``, and that distance."""
    order = np.lexsort((places, context))
    places, context = places[order], context[order]
    at, found, ahead = np.arange(len(places)), [], 1
    while True:
        at = at[at + ahead < len(places)]
        distance = places[at + ahead] - places[at]
        near = (context[at + ahead] == context[at]) & (distance < 6 * width)
        at, distance = at[near], distance[near]
        if not len(at):
            break
        far = distance >= 3 * width
        found.append(np.stack([places[at[far]], distance[far]]))
        ahead += 1
    return tuple(np.concatenate([np.zeros((2, 0), np.int64), *found], 1))


def all_runs(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """All runs ``(start, end, period)`` that hold their period at least twice, for texts as ``Names`` takes them."""
    names, runs, level = Names(codes, edges), _small_periods(codes), DIRECT.bit_length() - 2
    sizes = np.diff(edges) - 1
    while len(sizes) and sizes[0] >= 6 << level:
        width = 1 << level
        extent = int(edges[np.searchsorted(-sizes, -6 * width, side="right")])
        places = synchronising_places(names, level, extent, runs)
        regions = runs[(runs[:, 2] <= width // 3) & (runs[:, 1] - runs[:, 0] >= 3 * width - 1) & (runs[:, 1] < extent)]
        places = np.unique(np.concatenate([places, regions[:, 1] - 2 * width + 1]))
        places = places[places < names.extents[level + 1]]
        proposals = [_pairs(places, names.levels[level + 1][places], width)]
        # A run may consist of two such regions of one period that meet in its middle.
        regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
        one, two = regions[:-1], regions[1:]
        meet = (one[:, 2] == two[:, 2]) & (two[:, 0] <= one[:, 1]) & (two[:, 0] > one[:, 0])
        one, two = one[meet], two[meet]
        most = np.minimum(np.minimum(one[:, 1] - one[:, 0], two[:, 1] - two[:, 0]), 6 * width - 1)
        count = np.maximum(0, most - 3 * width + 1)
        periods = ranges(np.full(len(one), 3 * width), count)
        proposals.append((np.repeat(one[:, 1], count) - periods, periods))
        start, period = (np.concatenate(side) for side in zip(*proposals))
        runs = _distinct(np.concatenate([runs, _runs_at(names, start, period)]))
        level += 1
    return runs


SCHEMA = ("doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string, collapsed string")


def text_runs(words: pa.Array, edges: np.ndarray) -> np.ndarray:
    """``(text, start, end, period)`` of every run of at least ``LEAST_LENGTH`` words, by text, start and period."""
    codes, distinct = coded(words)
    sizes = np.diff(edges)
    order = np.argsort(-sizes, kind="stable")
    ahead = np.append(0, np.cumsum(sizes[order] + 1))
    laid = np.full(int(ahead[-1]), -1, np.int64)
    laid[ranges(ahead[:-1], sizes[order])] = codes[ranges(edges[:-1][order], sizes[order])]
    laid[ahead[1:] - 1] = len(distinct) + np.arange(len(order))
    runs = all_runs(laid, ahead)
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_LENGTH]
    place = np.searchsorted(ahead, runs[:, 0], side="right") - 1
    runs = np.column_stack([order[place], runs[:, 0] - ahead[place], runs[:, 1] - ahead[place], runs[:, 2]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        words, edges = words_of(as_text(batch.column("text")))
        text, start, end, period = text_runs(words, edges).T
        # A word goes if more runs that already had their first period have begun before it than ended.
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, edges[text] + start + period, 1)
        np.add.at(depth, edges[text] + end, -1)
        kept = np.cumsum(depth[:-1]) == 0
        left = np.append(0, np.cumsum(kept))[edges]
        collapsed = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept))), " ")

        lines = [""] * batch.num_rows
        for row, *run in zip(text.tolist(), start.tolist(), (end - start).tolist(), period.tolist()):
            lines[row] += "{},{},{}\n".format(*run)
        best = np.lexsort((period, start, start - end, text))
        best = best[np.append(True, np.diff(text[best]) > 0)[:len(best)]]
        longest = np.zeros((4, batch.num_rows), np.int64)
        length = (end - start)[best]
        longest[:, text[best]] = start[best], length, period[best], 1000 * length // period[best]
        count = np.bincount(text, minlength=batch.num_rows)
        digest = lambda values: pa.array([sha256(value.encode()).hexdigest() for value in values])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count), *(pa.array(values, mask=count == 0) for values in longest),
             digest(lines), digest(collapsed.to_pylist()), collapsed],
            names=["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256",
                   "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every text with each run cut to its first period, and what was found in it.

    A run is a stretch of words with smallest period ``period``, at least 12 words and two
    periods long, that no neighbouring word continues. ``start, length, period`` and the
    exponent in thousandths are those of the longest run (of equal ones the first), null
    without one; ``runs_sha256`` covers all runs and ``collapsed_sha256`` the words kept,
    ``collapsed``, with one space between them. A null text has no words. Every row counts
    for itself, whatever its doc_id; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_collapse, SCHEMA)

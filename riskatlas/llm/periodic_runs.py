"""Passages that repeat themselves at once: a few words over and over, or a whole block of text
pasted several times in a row.

A run is a stretch of words in which every word equals the one ``period`` words before it.
Texts are compressed with a Re-Pair grammar first: pairs of neighbouring symbols that occur
repeatedly get a symbol of their own, until each text is one symbol. A run must cross the
middle of some symbol. So each distinct symbol is searched once, around its middle only, and what
is found there holds wherever the symbol was derived. Of what overlaps, the longest stretches are the runs.

Only passages go into the grammar whose every window of five words occurs again in the text. Nothing
else can be part of a run: a run of at least six words and four periods repeats each of its five-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.words import Texts, constants, hash_spans, text_slices, windows

LEAST_WORDS, LEAST_PERIODS, WINDOW = 6, 4, 5
#: Middles and periods that are tried at a time.
TRIED = 1 << 20
PRIMES = (2147483629, 2147483587)
RUNS = "array<struct<start: long, length: long, period: long>>"


def repeated_passages(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Flags the words of all windows that occur at least twice in their text."""
    keys, at = windows(words, rows, WINDOW)
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    order = np.lexsort((keys, rows[at]))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[at][order][1:] == rows[at][order][:-1])
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(order) else at
    np.add.at(inside, again, 1)
    np.add.at(inside, again + WINDOW, -1)
    return np.cumsum(inside[:-1]) > 0


def numbered(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct tuple of ``keys``, and how often it occurs."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.cumsum(new)
    return numbers, np.bincount(numbers)[numbers]


class Grammar:
    """A Re-Pair grammar of passages, and where each of its symbols occurs in them."""

    def __init__(self, words: np.ndarray, passages: np.ndarray):
        self.symbols: list[np.ndarray] = []
        self.places: list[np.ndarray] = []
        self.middles: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.made = 0
        _, symbol = np.unique(words, return_inverse=True)
        self.made = int(symbol.max()) + 1 if len(symbol) else 0
        place, size = np.arange(len(words)), np.ones(len(words), dtype=np.int64)
        repeated = True
        while True:
            joint = passages[place[1:]] == passages[place[:-1]] if len(place) else np.zeros(0, dtype=bool)
            if not joint.any():
                break
            left = np.flatnonzero(joint)
            pair, count = numbered(symbol[left], symbol[left + 1])
            if repeated:
                left, pair = self.most_frequent(left, pair, count)
                repeated = len(left) > 0
            if not repeated:
                # No pair is left that occurs twice: join neighbours evenly, so that the grammar stays shallow.
                left = np.flatnonzero(joint)
                first = np.append(True, ~joint)
                rank = np.arange(len(place)) - np.maximum.accumulate(np.where(first, np.arange(len(place)), 0))
                even = rank[left] % 2 == 0
                left = left[even]
                pair, _ = numbered(symbol[left], symbol[left + 1])
            self.symbols.append(self.made + pair)
            self.places.append(place[left])
            self.middles.append(place[left + 1])
            self.ends.append(place[left + 1] + size[left + 1])
            symbol[left] = self.made + pair
            self.made += int(pair.max()) + 1
            size[left] += size[left + 1]
            keep = np.ones(len(place), dtype=bool)
            keep[left + 1] = False
            place, symbol, size = place[keep], symbol[keep], size[keep]

    @staticmethod
    def most_frequent(left: np.ndarray, pair: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that occur repeatedly, and more often than those they overlap. Where a pair
        overlaps itself, as in "a a a", every other one is taken."""
        weight = count * (int(pair.max()) + 1) + pair
        near = left[1:] == left[:-1] + 1
        before = np.append(0, np.where(near, weight[:-1], 0))
        after = np.append(np.where(near, weight[1:], 0), 0)
        chain = before == weight
        rank = np.arange(len(left)) - np.maximum.accumulate(np.where(chain, 0, np.arange(len(left))))
        # A chain of equal pairs counts as a whole, so its ends decide whether it is taken.
        begins = np.flatnonzero(~chain)
        last = np.append(begins[1:], len(left)) - 1
        taken = np.repeat((before[begins] < weight[begins]) & (after[last] < weight[begins]), last - begins + 1)
        taken &= (rank % 2 == 0) & (count > 1)
        return left[taken], pair[taken]


class Passages:
    """Words with prefix sums that compare any two stretches at once, whatever their length."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers, self.sums = [], []
        for prime, base in zip(PRIMES, constants(2, 31), strict=True):
            power = np.ones(len(words) + 1, dtype=np.uint64)
            known, step = 1, int(base) % prime
            while known < len(power):
                more = min(known, len(power) - known)
                power[known:known + more] = power[:more] * np.uint64(pow(step, known, prime)) % np.uint64(prime)
                known += more
            total = np.cumsum(words % np.uint64(prime) * power[:-1] % np.uint64(prime), dtype=np.uint64) % np.uint64(prime)
            self.powers.append(power)
            self.sums.append(np.append(np.uint64(0), total))

    def equal(self, one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``one`` and from ``other``, which is further on, are the same."""
        out = np.ones(len(one), dtype=bool)
        for prime, power, sums in zip(PRIMES, self.powers, self.sums, strict=True):
            p = np.uint64(prime)
            first = (sums[one + length] + p - sums[one]) % p * power[other - one] % p
            out &= first == (sums[other + length] + p - sums[other]) % p
        return out

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it if ``back``, equal those ``period`` further on, up to ``most``."""
        low, high = np.zeros(len(at), dtype=np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            start = at - half if back else at
            same = self.equal(start, start + period, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def runs_across(text: Passages, first: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs that cross the middles of symbols and stay within them: index of the symbol, start, end, period.

    A run of four periods has two whole ones on one side of the middle. So only periods go on for which a
    square begins or ends there.
    """
    found = []
    most = np.maximum((end - first) // LEAST_PERIODS, 0)
    upto = np.concatenate(([0], np.cumsum(most)))
    for low in range(0, int(upto[-1]), TRIED):
        numbers = np.arange(low, min(low + TRIED, upto[-1]))
        k = np.searchsorted(upto, numbers, side="right") - 1
        period = numbers - upto[k] + 1
        at = middle[k]
        after = (at + 2 * period <= end[k]) & (text.words[at] == text.words[np.minimum(at + period, len(text.words) - 1)])
        after[after] = text.equal(at[after], (at + period)[after], period[after])
        before = (at - 2 * period >= first[k]) & (text.words[at - 1] == text.words[at - 1 - period])
        before[before] = text.equal((at - 2 * period)[before], (at - period)[before], period[before])
        # Both may hold for two different runs. Each goes on as long as words equal those one period further on.
        at = np.concatenate((at[after], (at - period)[before]))
        k, period = (np.concatenate((x[after], x[before])) for x in (k, period))
        ahead = text.reach(at, period, end[k] - period - at, back=False)
        behind = text.reach(at, period, at - first[k], back=True)
        start, stop = at - behind, at + ahead + period
        long = stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append([x[long] for x in (k, start, stop, period)])
    k, start, stop, period = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found, strict=True) if found else [()] * 4))
    # The same stretch also repeats itself at multiples of its smallest period.
    order = np.lexsort((period, stop, start, k))
    k, start, stop, period = k[order], start[order], stop[order], period[order]
    new = np.append(True, (k[1:] != k[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[:len(k)]
    return k[new], start[new], stop[new], period[new]


def periodic_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and then period; ``rows`` names each word's text."""
    places = np.flatnonzero(repeated_passages(words, rows))
    own, texts = words[places], rows[places]
    passages = np.cumsum(np.append(False, (np.diff(places) > 1) | (np.diff(texts) > 0)))[:len(places)]
    grammar = Grammar(own, passages)
    if not grammar.symbols:
        return (np.empty(0, np.int64),) * 3
    symbols, first, middle, end = (np.concatenate(x) for x in (grammar.symbols, grammar.places, grammar.middles, grammar.ends))
    order = np.argsort(symbols, kind="stable")
    symbols, first, middle, end = symbols[order], first[order], middle[order], end[order]
    new = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    k, start, stop, period = runs_across(Passages(own), first[new], middle[new], end[new])

    # Every other occurrence of a symbol has the same runs, as far from its beginning.
    times = np.diff(np.append(new, len(symbols)))[k]
    occurrence = np.repeat(new[k] - np.cumsum(times) + times, times) + np.arange(times.sum())
    moved = first[occurrence] - np.repeat(first[new][k], times)
    start, stop, period = np.repeat(start, times) + moved, np.repeat(stop, times) + moved, np.repeat(period, times)

    # A stretch that lies within another one of its period is a part of that run.
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    lift = period * (len(own) + 1)
    furthest = np.maximum.accumulate(np.append(-1, stop + lift))[:-1] if len(stop) else stop
    whole = stop + lift > furthest
    start, stop, period = start[whole], stop[whole], period[whole]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    least = np.append(True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[:len(start)]
    start, stop, period = start[least], stop[least], period[least]
    order = np.lexsort((period, start))
    return places[start[order]], places[stop[order] - 1] + 1, period[order]


def joined(texts: Texts, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The given words of each text with one space between them."""
    sizes = ends - starts + 1
    upto = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])
    data = texts.data[np.minimum(at, max(len(texts.data) - 1, 0))]
    data[upto[1:] - 1] = 32
    bounds = upto[np.searchsorted(rows, np.arange(len(texts) + 1))]
    keep = np.ones(len(data), dtype=bool)
    keep[bounds[1:][np.diff(bounds) > 0] - 1] = False
    offsets = np.concatenate(([0], np.cumsum(keep)))[bounds]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            begin, end, rows = texts.words()
            start, stop, period = periodic_runs(hash_spans(texts.data, begin, end), rows)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            of = rows[start] if len(start) else start
            inside = np.zeros(len(rows) + 1, dtype=np.int64)
            np.add.at(inside, start + period, 1)
            np.add.at(inside, stop, -1)
            keep = np.cumsum(inside[:-1]) == 0
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[of], stop - start, period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), runs),
                 joined(texts, begin[keep], end[keep], rows[keep]).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Words are separated by ASCII white space and numbered from 0. A run has at least six words and four periods,
    its ``period`` is the smallest one, and no neighbouring word continues it; ``runs`` has all of them by start, then
    period. ``collapsed`` is the text without what its runs repeat: words after the first period of any run are left out, and
    single spaces separate the others. Null, empty and blank texts have no words, no runs and an empty ``collapsed``. Each row is
    looked at by itself, so repeated or missing ids do no harm. An empty table gives an empty result.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find_runs, f"doc_id {ids}, n_words long, runs {RUNS}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: the number of runs, the longest one (the first among equals; null without runs), 1000 times
    its length by its period, and hashes of all runs and of the collapsed text."""
    by_length = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed_runs(docs).withColumn("longest", F.array_max(by_length))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

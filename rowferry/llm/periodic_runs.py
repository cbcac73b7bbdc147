"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words that repeats with some smallest period, at least four times and over at
least six words, and that cannot be extended to either side. Periods of up to three words are found by comparing
each word with the one a period further on. Longer ones are found scale by scale, where scale t, a power of two,
finds periods from t to 2 * t - 1. At each scale, hashes select some positions of the text by nothing but the
2 * t words that follow (a string synchronising set), so a run selects the same positions in each of its repeats,
and the distance between two neighbouring positions with equal words proposes a period. Regions that already
repeat with a much smaller period select nothing; the smaller scales have found their runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.texts import Numbering, mix

REPEATS, LEAST_WORDS = 4, 6
NOTHING = np.uint64(2**64 - 1)


def equal_stretches(words: np.ndarray, period: int) -> np.ndarray:
    """Start and length of every longest stretch with the given period that repeats often enough."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    return np.stack([starts, lengths], axis=1)[lengths >= REPEATS * period]


def equal_until(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are equal, looking no further than about twice as far."""
    done, step = 0, 64
    while done < len(left):
        different = left[done:done + step] != right[done:done + step]
        if different.any():
            return done + int(different.argmax())
        done, step = min(done + step, len(left)), 2 * step
    return done


def synchronising(names: np.ndarray, calm: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose name, or that of the position ``scale`` further on, is the least of all from one to the other.

    Positions that are ``calm`` don't count.
    """
    names = np.where(calm, NOTHING, names)
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != NOTHING) & ((least == names[:-scale]) | (least == names[scale:])))


def proposed_periods(names: np.ndarray, positions: np.ndarray, scale: int) -> tuple[np.ndarray, bool]:
    """(period, position) of each position that recurs within the scale's periods, in order, and whether any recurs at all."""
    order = np.argsort(names[positions], kind="stable")
    places, names = positions[order], names[positions[order]]
    same = names[1:] == names[:-1]
    apart = places[1:] - places[:-1]
    fits = same & (apart >= scale) & (apart < 2 * scale)
    found = np.stack([apart[fits], places[:-1][fits]], axis=1)
    return found[np.lexsort((found[:, 1], found[:, 0]))], bool(same.any())


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among numbered words, in order."""
    found: dict[tuple[int, int], int] = {}  # the smallest period of each stretch
    for period in range(1, min(3, len(words) // REPEATS) + 1):
        for start, length in equal_stretches(words, period).tolist():
            found.setdefault((start, length), period)
    names, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * scale <= len(words):
        if scale >= 4:
            calm = np.zeros(len(names), bool)
            for (start, length), period in found.items():
                if REPEATS * period <= scale <= length:
                    calm[start:start + length - scale + 1] = True
            positions = synchronising(names, calm, scale)
        names = mix(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:])  # of twice as many words
        if scale >= 4:
            proposed, recurs = proposed_periods(names, positions, scale)
            if not recurs:  # then nothing repeats with a longer period either
                break
            seen = (0, 0)  # period, and the end of its last stretch
            for period, place in proposed.tolist():
                if period == seen[0] and place < seen[1]:
                    continue
                end = place + equal_until(words[place:-period], words[place + period:])
                start = place - equal_until(words[:place][::-1], words[period:place + period][::-1])
                seen = (period, end)
                if end - start + period >= REPEATS * period:
                    found.setdefault((start, end - start + period), period)
        scale *= 2
    return sorted((start, length, period) for (start, length), period in found.items() if length >= LEAST_WORDS)


def collapse(text: str | None) -> tuple[list[dict[str, int]], str]:
    """The runs of a text, and its words without the repeats, joined by single blanks."""
    words = (text or "").encode("utf-8", "surrogatepass").split()  # at ASCII white space only
    runs = runs_of(Numbering().of(words)) if len(words) >= LEAST_WORDS else []
    if runs:
        repeats = np.zeros(len(words), bool)
        for start, length, period in runs:
            repeats[start + period:start + length] = True
        words = [word for word, repeat in zip(words, repeats.tolist(), strict=True) if not repeat]
    return [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words).decode("utf-8", "surrogatepass")


def _collapsed(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([collapse(text) for text in texts], columns=["runs", "collapsed"])


def find_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text; one row for each document, in a table of doc_id, runs and collapsed.

    ``runs`` lists start, length and period, all in words, by start and then period; words are separated by ASCII
    white space only. ``collapsed`` is the text with each run cut to its first period, its words joined by single
    blanks. Null, empty and blank texts have no runs and collapse to an empty text. Equal rows give equal rows, and
    an empty table gives none. No row needs another, so nothing is shuffled.
    """
    collapsed = F.pandas_udf(_collapsed, "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    found = documents.select(F.col(doc_id).alias("doc_id"), collapsed(F.col(text)).alias("found"))
    return found.select("doc_id", "found.runs", "found.collapsed")


def longest_run(runs: str = "runs") -> Column:
    """The longest run of a row, the first of equals; null without runs."""
    return F.expr(f"aggregate({runs}, cast(null as struct<start:long,length:long,period:long>), "
                  "(best, run) -> if(best is null or run.length > best.length, run, best))")

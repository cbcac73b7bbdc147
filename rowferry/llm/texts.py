"""Array helpers for the operators that work on whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import SparkSession

# Odd base of the polynomial word hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

# Rows of text sent to a Python worker at once: a batch of long texts must fit beside the heap.
ROWS_PER_BATCH = 1000


def bound_batches(spark: SparkSession) -> None:
    """Lower the rows per Arrow batch so that a batch of long texts fits in a worker's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def blocks(texts: Sequence[str | None], characters: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of consecutive texts (null as empty) of about the given total length; none is cut."""
    block, size = [], 0
    for text in texts:
        text = text or ""
        if block and size + len(text) > characters:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start .. start + length - 1 of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Numbering(dict):
    """Numbers strings from 0 in the order of their first look-up, and lists those that are new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        self.new.append(text)
        return number

    def of(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            ones = np.ones(1, np.uint64)
            self.up = np.cumprod(np.concatenate([ones, np.full(size, BASE, np.uint64)]))
            self.down = np.cumprod(np.concatenate([ones, np.full(size, INVERSE, np.uint64)]))
        return self.up[:size], self.down[:size]


_powers = _Powers()


def hashed_words(texts: Sequence[str], byte_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, in order, and the number of words of each text.

    ``byte_class`` maps each UTF-8 byte to 0 if it separates words, else to the byte to hash it as
    (so a table may fold case). Every word is hashed from its bytes by prefix sums, without a loop.
    """
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = byte_class[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)]
    inside = np.concatenate([[False], data != 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if data[-1]:
        raise ValueError("a line break must separate words")
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers.upto(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data.astype(np.uint64) * up)])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    return hashes, np.diff(np.searchsorted(starts, bounds))

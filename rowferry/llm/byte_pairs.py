"""Byte-level BPE: encode texts into token ids and decode them again.

Texts are split without a regular expression. Every code point gets a class, every class is a transition
function of a small automaton, and because composing functions is associative, the automaton's state
before each code point follows from a scan over blocks of the text: compose each block's functions side by
side, pass the states from block to block, then run all blocks at once from their known states. Each
different slice is merged once and kept.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.texts import Numbering, blocks, bound_batches, code_points, ragged

CACHED_SLICES = 1_000_000
BLOCK = 64

# What a code point is, given those after it. A space before anything but white space joins what follows.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, JOINING_SPACE, SHORT_ENDING, LONG_ENDING = range(8)
# What the slice so far is. After a whole slice, one or two code points of an ending ('s, 'll) may be due.
WHOLE, LETTERS, NUMBERS, OTHERS, JOINING, SPACES, ONE_DUE, TWO_DUE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a slice begins, by state and class."""
    opens = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, LAST_SPACE: WHOLE, JOINING_SPACE: JOINING,
             SHORT_ENDING: ONE_DUE, LONG_ENDING: TWO_DUE}
    follow, begins = np.zeros((8, 8), np.uint8), np.ones((8, 8), bool)
    for kind, state in opens.items():
        follow[:, kind] = state
        if state in (LETTERS, NUMBERS, OTHERS):
            begins[[state, JOINING], kind] = False
    begins[SPACES, SPACE] = False
    for kind in (SHORT_ENDING, LONG_ENDING):  # an apostrophe among other signs is one of them
        follow[[OTHERS, JOINING], kind], begins[[OTHERS, JOINING], kind] = OTHERS, False
    follow[ONE_DUE], follow[TWO_DUE], begins[[ONE_DUE, TWO_DUE]] = WHOLE, ONE_DUE, False
    return follow, begins


FOLLOW, BEGINS = _automaton()


def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point, in the Unicode version that the tokenizer library knows.

    An encoding of single bytes leaves out what its pattern doesn't match, so it returns the members of a class.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        members = tiktoken.Encoding("members", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        classes[code_points(bytes(members.encode_ordinary(points)).decode())] = kind
    # White space as Unicode's property has it; str.isspace() would add four control characters.
    classes[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return classes


def slice_starts(codes: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where slices begin in concatenated texts. ``ends`` holds where each text ends."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kinds = classes[codes]
    last = np.zeros(len(codes), bool)
    last[ends[ends > 0] - 1] = True
    space = kinds == SPACE
    before_text = space & ~last & ~np.append(space[1:], True)
    kinds[before_text] = np.where(codes[before_text] == 32, JOINING_SPACE, LAST_SPACE)
    mark = np.flatnonzero((codes == ord("'")) & ~last)
    one = np.append(codes, [0, 0])[mark + 1]
    two = np.where(last[np.minimum(mark + 1, len(codes) - 1)], 0, np.append(codes, [0, 0])[mark + 2])
    kinds[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    long = np.isin(one * 0x10000 + two, [ord(a) * 0x10000 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 0x10000)
    kinds[mark[long]] = LONG_ENDING

    # A text's first code point starts from WHOLE: as class c + 8, its function is constant.
    first = np.zeros(len(codes) + 1, bool)
    first[0] = True
    first[ends] = True
    kinds = kinds + 8 * first[:-1].astype(np.uint8)
    follow = np.concatenate([FOLLOW, np.repeat(FOLLOW[:1], 8, axis=0)], axis=1).ravel()
    begins = np.concatenate([BEGINS, np.repeat(BEGINS[:1], 8, axis=0)], axis=1).ravel()

    rows = -(-len(kinds) // BLOCK)
    grid = np.zeros(rows * BLOCK, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T)
    composed = np.repeat(np.arange(8, dtype=np.uint8)[:, None], rows, axis=1)  # by state before the block
    for column in grid:
        composed = follow[composed * 16 + column]
    reach = 1
    while reach < rows:  # each block's function after those of the blocks before it
        composed[:, reach:] = np.take_along_axis(composed[:, reach:], composed[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate([[WHOLE], composed[WHOLE, :-1]]).astype(np.uint8)
    starts = np.empty((BLOCK, rows), bool)
    for k, column in enumerate(grid):
        at = state * 16 + column
        starts[k], state = begins[at], follow[at]
    return np.flatnonzero(starts.T.ravel()[:len(kinds)])


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbouring pair of the lowest rank, the first of equals, until no pair has a rank."""
    if word in ranks:
        return [ranks[word]]
    parts = [word[i:i + 1] for i in range(len(word))]
    if len(parts) > 200:
        return merge_long(parts, ranks)
    none = len(ranks) * 2 + 1_000_000_000
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


def merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap and links between parts, for slices too long to search again for each merge."""
    import heapq

    n = len(parts)
    after, before = [*range(1, n), -1], [-1, *range(n - 1)]
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j < 0 or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, b""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] >= 0 and (joined := parts[left] + parts[after[left]]) in ranks:
                heapq.heappush(heap, (ranks[joined], left, joined))
    return [ranks[part] for part in parts if part]


class BytePairEncoder:
    """Encodes and decodes texts; ``ranks`` gives each token's bytes and id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.classes = ranks, code_point_classes()
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.slices = Numbering()
        self.ids, self.sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids end."""
        if len(self.slices) > CACHED_SLICES:
            self.forget()
        joined = "".join(texts)
        ends = np.cumsum([len(text) for text in texts])
        starts = slice_starts(code_points(joined), ends, self.classes)
        bounds = [*starts.tolist(), len(joined)]
        numbers = self.slices.of([joined[a:b] for a, b in zip(bounds, bounds[1:], strict=False)])
        if new := self.slices.take_new():
            merged = [merge(s.encode("utf-8", "replace"), self.ranks) for s in new]
            self.sizes.append(np.fromiter(map(len, merged), np.int64, len(merged)))
            self.ids.append(np.fromiter((i for ids in merged for i in ids), np.uint32, int(self.sizes[-1].sum())))
            self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]
        ids, sizes = self.ids[0], self.sizes[0]
        first = np.cumsum(sizes) - sizes
        token_ends = np.concatenate([[0], np.cumsum(sizes[numbers])])
        return ids[ragged(first[numbers], sizes[numbers])], token_ends[np.searchsorted(starts, ends)]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.token_bytes[ragged(self.token_starts[ids], self.token_sizes[ids])].tobytes()


@lru_cache(maxsize=1)
def encoder_of(rank_lines: bytes) -> BytePairEncoder:
    """The encoder of a rank file: a base64 token and its id on each line.

    One serves all tasks of a Python worker, which so keeps the slices it knows.
    """
    return BytePairEncoder({base64.b64decode(token): int(number) for token, number in map(bytes.split, rank_lines.splitlines())})


ROUND_TRIP = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _shared_ranks(spark: SparkSession, rank_file: str | None) -> Broadcast:
    bound_batches(spark)
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def token_ids(spark: SparkSession, text: Column, rank_file: str | None = None) -> Column:
    """The ids of each whole text as an array; null and empty texts have none.

    ``rank_file``, read on the driver, defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    ranks = _shared_ranks(spark, rank_file)

    def encode(texts: pd.Series) -> pd.Series:
        encoder, found = encoder_of(ranks.value), []
        for block in blocks(texts):
            ids, ends = encoder.encode(block)
            found += np.split(ids.astype(np.int32), ends[:-1])
        return pd.Series(found, dtype=object)

    return F.pandas_udf(encode, "array<int>")(text)


def round_trip(spark: SparkSession, text: Column, rank_file: str | None = None) -> Column:
    """Encode each whole text, decode the ids, and digest both: a struct (n_tokens, ids_sha256, decoded_sha256).

    Ids are digested as little-endian unsigned 32-bit integers. Null counts as empty text.
    """
    ranks = _shared_ranks(spark, rank_file)

    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = encoder_of(ranks.value), []
        for block in blocks(texts):
            ids, ends = encoder.encode(block)
            for own in np.split(ids, ends[:-1]):
                rows.append((len(own), hashlib.sha256(own.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(encoder.decode(own)).hexdigest()))
        return pd.DataFrame(rows, columns=[x.split()[0] for x in ROUND_TRIP.split(", ")])

    return F.pandas_udf(digest, ROUND_TRIP)(text)

"""Packing of tokenised documents into training sequences of several context sizes.

Documents longer than the longest context are cut into whole windows of it. What is left of each is
routed to the smallest context size that holds it. Each size's windows take their own documents first,
longest first, and fill the gap from what is shorter, so long windows are closed with short documents.
When nothing fits a gap, one document is cut. Sequences are then grouped into steps of equal work.

A task packs its documents in bounded portions and closes what is left at its end in windows of
falling powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowferry.llm.texts import Numbering, blocks, bound_batches, ragged

END = 1  # the id that ends each document
CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 16 * 2048
PORTION = 4_000_000  # tokens held at once
CACHED_WORDS = 1_000_000
# A sign between a letter and a blank is a word of its own to the tokenizer.
LONE_SIGN = re.compile(r"[.,](?=[ \n]|\Z)(?<=[A-Za-zÀ-ÖØ-öø-ÿ].)")
TOGETHER = 500  # new words given to the tokenizer as one text

PIECES = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_id long")


def words_of(text: str) -> list[str]:
    """Words that are encoded one by one: fewer different ones than between blanks, with the same ids."""
    try:
        text.encode("latin-1")
        text = text.lower()  # elsewhere lower case can depend on a letter's neighbours
    except UnicodeEncodeError:
        pass
    return LONE_SIGN.sub(r" \g<0>", text).replace("\n", " ").split(" ")


class WordEncoder:
    """Token ids of texts, each different word encoded once.

    For tokenizers that drop white space and never join across it, so that a text's ids are those of its
    words in order. Special tokens in a text count as ordinary text.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.nul = self.tokenizer.encode("\0", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.words = Numbering()
        self.ids, self.sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]

    def add(self, words: list[str]) -> None:
        """Encode new words. They go to the tokenizer as one text, with NUL after each, unless one holds a NUL."""
        text = "".join([f"{word} \0 " for word in words])
        if text.count("\0") == len(words) and len(self.nul) == 1:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            between = ids == self.nul[0]
            self.ids.append(ids[~between])
            self.sizes.append(np.diff(np.flatnonzero(between), prepend=-1) - 1)
        else:
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            self.ids += [np.array(ids, np.uint32) for ids in encoded]
            self.sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with END after them."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        numbers = [self.words.of(words_of(text)) for text in texts]
        new = self.words.take_new()
        for start in range(0, len(new), TOGETHER):
            self.add(new[start:start + TOGETHER])
        ids, sizes = np.concatenate(self.ids), np.concatenate(self.sizes)
        self.ids, self.sizes = [ids], [sizes]
        starts = np.cumsum(sizes) - sizes
        return [np.append(ids[ragged(starts[own], sizes[own])], np.uint32(END)) for own in numbers]


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, which so keeps the words it knows."""
    return WordEncoder(tokenizer)


class Packer:
    """Packs the documents of one task. Sequence and step numbers start at ``first``."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, first: int = 0) -> None:
        self.contexts, self.step_tokens, self.first = sorted(contexts), step_tokens, first
        self.longest = self.contexts[-1]
        self.waiting: list[list[tuple]] = [[] for _ in range(self.longest + 1)]  # by length
        self.lengths = 0  # bit n is set if something of length n waits
        self.tokens = self.sequences = self.steps = 0
        self.step_of: dict[int, list[int]] = {}
        self.rows: list[tuple] = []

    def wait(self, doc: str | None, ids: np.ndarray, start: int, length: int) -> None:
        self.waiting[length].append((doc, ids, start))
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, most: int) -> tuple[str | None, np.ndarray, int, int] | None:
        """The longest waiting piece of at most ``most`` tokens."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return (*piece, length)

    def add(self, doc: str | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.longest
        for start in range(0, whole, self.longest):
            self.emit(self.longest, [(doc, ids, start, self.longest)])
        if whole < len(ids):
            self.wait(doc, ids, whole, len(ids) - whole)

    def emit(self, context: int, pieces: list[tuple]) -> None:
        step = self.step_of.setdefault(context, [0, 0])
        if not step[1]:
            step[:] = self.steps, max(1, self.step_tokens // context)
            self.steps += 1
        step[1] -= 1
        offset = 0
        for doc, ids, start, length in pieces:
            crc = zlib.crc32(ids[start:start + length].astype("<u4").tobytes())
            self.rows.append((doc, start, length, crc, len(ids), self.first + self.sequences, offset, context,
                              self.first + step[0]))
            offset += length
        self.sequences += 1

    def window(self, context: int) -> None:
        """Fill one window exactly; at least ``context`` tokens must wait."""
        gap, pieces = context, []
        while gap:
            piece = self.take(gap)
            if piece is None:  # all that waits is longer: cut the shortest
                doc, ids, start, length = self.take((self.lengths & -self.lengths).bit_length() - 1)
                self.wait(doc, ids, start + gap, length - gap)
                piece = doc, ids, start, gap
            pieces.append(piece)
            gap -= piece[3]
        self.emit(context, pieces)

    def pack(self, last: bool = False) -> None:
        """Close all windows that what waits can fill, and with ``last`` also the rest."""
        for context, below in zip(self.contexts[::-1], [*self.contexts[-2::-1], 0], strict=True):
            while self.lengths >> (below + 1) and self.tokens >= context:
                self.window(context)
        if last:
            while self.tokens:
                self.window(min(self.longest, 1 << (self.tokens.bit_length() - 1)))


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut and pack every document; one row for each piece, with its place in its document and its sequence.

    A document is the ids of its whole text (null counts as empty) and then the id 1, so an empty document
    has one token. A piece is ``length`` ids from ``start``; ``ids_crc32`` is the CRC-32 of these as
    little-endian 32-bit integers. In sequence ``sequence_id`` pieces follow each other from offset 0
    without gaps up to ``context``, a power of two of at most 2048. The sequences of a step (``step_id``)
    have one context size, and steps have equally many tokens but for the last of each size in a task.
    An empty table gives no rows. ``tokenizer_file``, read on the driver, defaults to word_bpe_49k.json in
    the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    columns = [x.split()[0] for x in PIECES.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = encoder_of(shared.value), Packer(first=TaskContext.get().partitionId() << 40)
        for batch in batches:
            docs = iter(batch.doc_id.tolist())
            for block in blocks(batch.text):
                for ids in encoder.encode(block):
                    packer.add(next(docs), ids)
                if packer.tokens > PORTION:
                    packer.pack()
                yield pd.DataFrame(packer.rows, columns=columns)
                packer.rows = []
        packer.pack()
        packer.pack(last=True)
        yield pd.DataFrame(packer.rows, columns=columns)

    # Ids travel as text, so that a null among them doesn't turn the others into floating-point numbers.
    packed = documents.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(pack, PIECES)
    return packed.withColumn("doc_id", F.col("doc_id").cast(documents.schema[doc_id].dataType))

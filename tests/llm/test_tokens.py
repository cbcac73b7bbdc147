"""Byte-level BPE and packing against the public tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowferry.llm.byte_pairs import round_trip, token_ids
from rowferry.llm.packing import pack_documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, documents, odd_texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = documents(odd_texts)
    found = table.select("doc_id", round_trip(spark, F.col("text")).alias("t"), token_ids(spark, F.col("text")).alias("ids")).select("doc_id", "t.*", "ids")
    rows = {row.doc_id: row for row in found.collect()}
    for number, text in enumerate(odd_texts):
        ids = library.encode_ordinary(text or "")
        assert rows[number].ids == ids
        assert rows[number].n_tokens == len(ids)
        assert rows[number].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[number].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_every_code_point_splits_as_in_the_library(spark, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    # After a letter or number, 's is a slice of its own; after another sign, its apostrophe joins that sign.
    texts = ["\n".join(f"{chr(c)}'s" for c in range(start, start + 256) if not 0xD800 <= c < 0xE000) for start in range(0, 0x32000, 256)]
    found = documents(texts).select("doc_id", token_ids(spark, F.col("text")).alias("ids")).collect()
    assert [row.doc_id for row in found if row.ids != library.encode_ordinary(texts[row.doc_id])] == []


def test_packing_places_every_token_once_in_full_sequences(documents, odd_texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    pieces = pack_documents(documents(odd_texts)).toPandas()
    for number, text in enumerate(odd_texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in pieces[pieces.doc_id == number].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        size = own.length.sum()
        assert size == own.context.iloc[0] <= 2048 and size & (size - 1) == 0


def test_empty_table_packs_to_nothing(documents):
    assert pack_documents(documents([])).count() == 0

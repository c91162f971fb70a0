"""Byte-level BPE encoding and decoding with a local rank file.

``encode`` turns text into token ids and ``decode`` turns ids back into the exact bytes. Both are Arrow-batched
column functions without a shuffle, so a document's cost is its own length. Ids are packed as little-endian
unsigned 32-bit integers in a binary column: four bytes a token, whatever reads them later.

``encode_checked`` does both steps in one Python worker a task, text by text, and returns a digest of the decoded bytes
instead of the bytes.

Long texts are cut where the split pattern always ends a match, so the ids are those of the whole text: between a
word character and the white space after it, and between an ASCII letter and a digit. A text without such a place
(one endless word) stays whole. Very long white space, on which the pattern's own search runs out of stack, is cut out
first and encoded as the single match that it is.

A null text counts as empty and gives no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the 50k byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 50_000

#: White space as the split pattern knows it, in runs too long for the pattern's look-ahead.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")
_SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n])|(?<=[A-Za-z])(?=[0-9])")


@lru_cache(maxsize=4)
def encoder(rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file (base64 token and rank a line); by default the 50k file in ``TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``size`` characters that encode as they do within the whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, enc: tiktoken.Encoding, size: int = PIECE_CHARS) -> bytes:
    """Token ids of one text as packed little-endian unsigned 32-bit integers."""
    packed, start = [], 0

    def split(piece: str) -> None:
        packed.extend(np.asarray(enc.encode_to_numpy(p), dtype="<u4").tobytes() for p in safe_pieces(piece, size) if p)

    for run in _LONG_SPACE.finditer(text or ""):
        # The last space before a word belongs to the word's match.
        end = run.end() if run.end() == len(text) else run.end() - 1
        split(text[start : run.start()])
        packed.append(np.asarray(enc._encode_single_piece(text[run.start() : end]), dtype="<u4").tobytes())
        start = end
    split((text or "")[start:])
    return b"".join(packed)


def decode_ids(ids: bytes | None, enc: tiktoken.Encoding) -> bytes:
    """The bytes that packed ids stand for; not every id sequence is valid UTF-8, so they stay bytes."""
    return enc.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist()) if ids else b""


def encode(text: Column, rank_file: str | None = None) -> Column:
    """Binary column of packed token ids of a text column."""

    @F.pandas_udf("binary")
    def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder(rank_file)
        for texts in batches:
            yield pd.Series([encode_text(t, enc) for t in texts], dtype=object)

    return packed_ids(text)


def decode(ids: Column, rank_file: str | None = None) -> Column:
    """Binary column of the bytes that packed token ids stand for."""

    @F.pandas_udf("binary")
    def raw_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder(rank_file)
        for packed in batches:
            yield pd.Series([decode_ids(p, enc) for p in packed], dtype=object)

    return raw_bytes(ids)


def encode_checked(text: Column, rank_file: str | None = None) -> Column:
    """Struct of a text's packed token ids (``ids``) and the SHA-256 of the bytes they decode to (``decoded_sha256``)."""

    @F.arrow_udf("ids binary, decoded_sha256 string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoder(rank_file)
        for texts in batches:
            packed = [encode_text(t.as_py(), enc) for t in texts]
            digests = [hashlib.sha256(decode_ids(ids, enc)).hexdigest() for ids in packed]
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(digests)], ["ids", "decoded_sha256"])

    return round_trip(text)


def n_tokens(ids: Column) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")

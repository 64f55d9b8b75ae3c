"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file lists byte strings with their ranks. It becomes a sentencepiece BPE
model directly: every byte is mapped to a letter of its own, a piece's score is
its negative rank, and the normaliser changes nothing. The model then merges the
same pairs in the same order as a byte-level encoder. Texts are first split into
pre-tokens, which pieces never cross; decoding maps the pieces back to bytes.

Each task builds the model once from the rank file's content and streams its
rows through it; nothing is shuffled.

Edge cases: a null text counts as empty and has no ids; special tokens are
ordinary text; texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One letter for each byte.
LETTERS = "".join(chr(0x4E00 + b) for b in range(256))
#: Encoded pre-tokens that a task remembers at most.
REMEMBERED = 60_000


def as_letters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", LETTERS)[0]


def read_ranks(lines: list[str]) -> list[bytes]:
    """The pieces of a rank file by rank; ranks must run from 0 without a gap."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int) -> bytes:
    """A protocol-buffer field: a message or string, or an integer."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the ranks."""
    bpe, unknown = 2, 2
    scored = np.negative(np.arange(len(pieces), dtype="<f4"))
    model = b"".join(
        _field(1, _field(1, as_letters(piece).encode()) + _varint(2 << 3 | 5) + scored[i].tobytes())
        for i, piece in enumerate(pieces)
    )
    model += _field(1, _field(1, b"<unk>") + _varint(2 << 3 | 5) + np.float32(0).tobytes() + _field(3, unknown))
    trainer = _field(3, bpe) + _field(40, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return model + _field(2, trainer) + _field(3, normaliser)


class Codec:
    """Encodes and decodes texts with the pieces of a rank file."""

    def __init__(self, pieces: list[bytes], split: str = SPLIT):
        import regex
        import sentencepiece

        self.pieces = pieces
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Every distinct pre-token is encoded once."""
        tokens = [self.split.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*tokens).difference(self.known))
        merged = self.model.encode([as_letters(t.encode()) for t in new], num_threads=1)
        for token, ids in zip(new, merged, strict=True):
            # A pre-token that is a piece is that piece, even if merging wouldn't lead to it.
            whole = self.ids.get(token.encode())
            self.known[token] = array("I", ids if whole is None else [whole]).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, t)), dtype="<u4") for t in tokens]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(content: bytes) -> Codec:
    return Codec(read_ranks(content.decode().splitlines()))


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encodes every text and decodes the ids again.

    ``ranks`` is the content of the rank file (about a megabyte). Columns:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the decoded bytes) and,
    if asked for, ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids = codec.encode(part["text"].tolist())
                out = {
                    "doc_id": part["doc_id"],
                    "n_tokens": [len(i) for i in ids],
                    "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
                    "decoded_sha256": [hashlib.sha256(codec.decode(i)).hexdigest() for i in ids],
                }
                yield pd.DataFrame(out | ({"ids": [i.astype("int32") for i in ids]} if with_ids else {}))
        codec.known.clear()  # the process may serve other tasks for long

    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(encode, schema)

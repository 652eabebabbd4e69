"""SentencePiece encoding and decoding of whole texts, as a streaming search.

The encoder reads a text from left to right, keeps a window no longer than the longest piece
allows, and emits ids as soon as all surviving paths agree on them (see ``merges``). A piece holds
spaces only at its start, so paths always converge before a space that follows another character.
The ids between two such points depend on nothing else and are remembered for each word.

Ids equal those of the sentencepiece library for BPE models without normalisation. A null text is
an empty text; an empty text has no ids. Very long texts need memory for their ids only.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tumbleweed.llm.arrow import texts_of, with_columns
from tumbleweed.llm.merges import Merges

SPACE = "▁"  # how a model writes a space
MAX_WORDS = 1_000_000


class Codec(dict):
    """Encoder and decoder of one model. As a dict: the ids of each word met, as int32 bytes."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.pieces = [processor.id_to_piece(n) for n in range(size)]
        special = {n for n in range(size) if processor.is_control(n) or processor.is_unknown(n)}
        self.bytes = {n: int(self.pieces[n][3:5], 16) for n in range(size) if processor.is_byte(n)}
        self.byte_ids = {value: n for n, value in self.bytes.items()}
        self.is_byte = np.isin(np.arange(size), list(self.bytes))
        self.ids = {
            piece: n for n, piece in enumerate(self.pieces) if n not in special | self.bytes.keys()
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that hold a space after another character are not supported")
        ranks = {piece: -processor.get_score(n) for piece, n in self.ids.items()}
        self.search = Merges(
            {piece for piece in self.ids if len(piece) > 1}, lambda a, b: ranks.get(a + b)
        )
        # The text of each id; byte pieces are joined apart.
        self.surfaces = ["" if n in special else p.replace(SPACE, " ") for n, p in enumerate(self.pieces)]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for token in self.search.encode(SPACE + word):
            known = self.ids.get(token)
            ids += [known] if known is not None else [self.byte_ids[b] for b in token.encode()]
        self[word] = found = np.array(ids, "<i4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        if len(self) > MAX_WORDS:
            self.clear()
        words = text.replace(SPACE, " ").split(" ") if SPACE in text else text.split(" ")
        if "" in words:  # runs of spaces, or one at an end: they stay with the word that follows
            words = joined_spaces(words)
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        if not len(ids):
            return ""
        at = np.flatnonzero(self.is_byte[ids])
        parts = list(map(self.surfaces.__getitem__, ids.tolist()))
        for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
            raw = bytes(self.bytes[n] for n in ids[run].tolist())
            parts[run[0] : run[-1] + 1] = [raw.decode("utf-8", "replace"), *[""] * (len(run) - 1)]
        text = "".join(parts)
        return text[1:] if text[:1] == " " else text


def joined_spaces(words: list[str]) -> list[str]:
    """Words of a text split at each space, where empty ones become spaces in front of the next."""
    out, open_spaces = [], 0
    for n, word in enumerate(words):
        if word or n == len(words) - 1:
            out.append(SPACE * open_spaces + word)
            open_spaces = 0
        else:
            open_spaces += 1
    return out


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """One codec for each model and Python worker, so that later tasks find its words."""
    return Codec(model)


def id_lists(found: list[bytes]) -> pa.Array:
    """Encoded texts as a column of integer lists."""
    offsets = np.cumsum([0, *map(len, found)]) // 4
    values = pa.array(np.frombuffer(b"".join(found), "<i4"))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_texts(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the column ``ids`` (array of int) of each whole text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [id_lists(list(map(codec(shared.value).encode, texts_of(batch, text))))]

    return with_columns(df, [T.StructField(ids, T.ArrayType(T.IntegerType()))], compute)


def decode_ids(df: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with the column ``text`` that the ids stand for; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        decoder, column = codec(shared.value), batch.column(ids)
        texts = [
            decoder.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else ""
            for row in column
        ]
        return [pa.array(texts, pa.string())]

    return with_columns(df, [T.StructField(text, T.StringType())], compute)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Each document's ids, their number, and whether decoding them gives its text again.

    Both directions share one pass, so that texts enter Python once and never come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        both, texts = codec(shared.value), texts_of(batch, "text")
        found = list(map(both.encode, texts))
        same = [
            both.decode(np.frombuffer(ids, "<i4")) == text for ids, text in zip(found, texts, strict=True)
        ]
        return [pa.array([len(ids) // 4 for ids in found], pa.int64()), pa.array(same), id_lists(found)]

    fields = [
        T.StructField("n_ids", T.LongType()),
        T.StructField("round_trip", T.BooleanType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
    return with_columns(docs.select("doc_id", "text"), fields, compute, read_only=("text",))

"""Byte-pair encoding and decoding of whole texts, however long.

Ordinary text is encoded piece by piece as the vocabulary's split pattern says.
A piece without a split (a run of thousands of letters, digits, symbols or
spaces) would cost time that grows with the square of its length. Such a piece
is halved until its parts are short, the parts are encoded by themselves, and
the results are concatenated up the tree: around each join a window of tokens is
encoded anew, and the window grows until its first and last token are the ones
already there. A sequence of tokens is the encoding of its text exactly if each
neighbouring pair is, so the result equals encoding the piece in one go.

Null texts encode like empty ones, to no tokens. The string of a special token
inside a text becomes that token, as the tokenizer's own default has it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"

#: Pieces longer than this many characters are halved.
LONG_PIECE = 512

_SPLIT = regex.compile(SPLIT_PATTERN)
_UNSPLIT = regex.compile(r"\p{L}{%d}|\p{N}{%d}|[^\s\p{L}\p{N}]{%d}|\s{%d}" % ((LONG_PIECE,) * 4))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Codec:
    """Encodes and decodes with the byte-level vocabulary of a rank file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        end = len(ranks)
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: end})
        self._end = np.array([end], dtype="<u4")
        self._bytes = [b""] * (end + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._bytes[end] = END_OF_TEXT.encode()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as little-endian 32-bit numbers."""
        if len(text) < LONG_PIECE or not _UNSPLIT.search(text):
            return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        parts: list[np.ndarray] = []
        for k, ordinary in enumerate(text.split(END_OF_TEXT)):
            if k:
                parts.append(self._end)
            waiting: list[str] = []
            for piece in _SPLIT.findall(ordinary):
                if len(piece) < LONG_PIECE:
                    waiting.append(piece)
                    continue
                parts.extend([*map(self._piece, waiting), self._tree(piece)])
                waiting.clear()
            parts.extend(map(self._piece, waiting))
        return np.concatenate(parts) if parts else np.zeros(0, dtype="<u4")

    def _piece(self, text: str) -> np.ndarray:
        return np.array(self._encoding._encode_single_piece(text), dtype="<u4")

    def _tree(self, piece: str) -> np.ndarray:
        """Encode the halves of an unsplit piece and join the results."""
        if len(piece) < LONG_PIECE:
            return self._piece(piece)
        middle = len(piece) // 2
        return self._join(self._tree(piece[:middle]), self._tree(piece[middle:]))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 4
        while True:
            before, after = left[-reach:], right[:reach]
            window = np.array(self._encoding._encode_single_piece(self.decode_bytes(before) + self.decode_bytes(after)), dtype="<u4")
            agrees_left = len(before) == len(left) or window[0] == before[0]
            agrees_right = len(after) == len(right) or window[-1] == after[-1]
            if agrees_left and agrees_right:
                return np.concatenate((left[: len(left) - len(before)], window, right[len(after) :]))
            reach *= 2

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a rank file, loaded once per Python worker."""
    return Codec(path)


def _over_texts(path: str, result: str, each: Callable[[Codec, str], object]) -> Callable[[Column], Column]:
    @F.pandas_udf(result)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(path)
        for texts in batches:
            yield pd.Series([each(own, text or "") for text in texts])

    return apply


def encode_texts(texts: Column, path: str) -> Column:
    """Token ids of each text, as a binary of little-endian 32-bit numbers."""
    return _over_texts(path, "binary", lambda own, text: own.encode(text).tobytes())(texts)


def count_tokens(texts: Column, path: str) -> Column:
    """Number of tokens of each text."""
    return _over_texts(path, "long", lambda own, text: len(own.encode(text)))(texts)


def decode_texts(ids: Column, path: str) -> Column:
    """The text of each binary made by ``encode_texts``."""
    return _over_texts(path, "string", lambda own, data: own.decode(np.frombuffer(data or b"", dtype="<u4")))(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, token_ids, decoded)``: each whole text encoded, and decoded again."""

    def both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for frame in batches:
            # A few rows at a time, as ids take more room than their text.
            for start in range(0, len(frame), 256):
                rows = frame.iloc[start : start + 256]
                ids = [own.encode(text or "") for text in rows["text"]]
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"].to_numpy(), "token_ids": [i.tobytes() for i in ids], "decoded": [own.decode(i) for i in ids]}
                )

    return docs.select("doc_id", "text").mapInPandas(both, "doc_id long, token_ids binary, decoded string")


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text, of
    every document."""
    coded = round_trip(read_table(spark, source_dir, "documents"), vocabulary_path(tokenizer_dir))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until the parts are short, the parts are encoded, and
neighbours are joined on the way up.  Encoding is a monoid up to the seam: the
split pattern never puts a white-space character behind a non-space character
into the same match, so every such place is a cut at which tokens on one side
cannot depend on the other.  A join therefore re-encodes only the window
between the last cut before the seam and the first cut after it, growing the
window until it finds them, and keeps all tokens outside.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

#: How text is split before merging; every match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of at most so many characters are encoded in one call.
PART_CHARS = 4096
#: Documents whose tokens are held at once; Arrow hands over up to 10,000.
ROWS_AT_ONCE = 200

_CUT = re.compile(r"(?<=\S)[ \t\n\r]")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its id."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _ids(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    return enc.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)


def _after_last_cut(text: str) -> str:
    """The end of the text from its last cut on; the whole text if it has none."""
    size = 64
    while size < len(text):
        cuts = [m.start() for m in _CUT.finditer(text[-size:])]
        if cuts:
            return text[cuts[-1] - size:]
        size *= 4
    cuts = [m.start() for m in _CUT.finditer(text)]
    return text[cuts[-1]:] if cuts else text


def _join(enc, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
    tail, cut = _after_last_cut(left), _CUT.search(right)
    head = right[: cut.start()] if cut else right
    kept = len(left_ids) - len(_ids(enc, tail))
    return np.concatenate([left_ids[:kept], _ids(enc, tail + head), right_ids[len(_ids(enc, head)):]])


def encode(enc: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
    """Token ids of the text as unsigned 32-bit integers."""
    if len(text) <= part_chars:
        return _ids(enc, text)
    left, right = text[: len(text) // 2], text[len(text) // 2:]
    return _join(enc, left, encode(enc, left, part_chars), right, encode(enc, right, part_chars))


def decode(enc: tiktoken.Encoding, ids: np.ndarray, part_ids: int = PART_CHARS) -> bytes:
    """The bytes the ids stand for: those of the left half, then those of the right half."""
    if len(ids) <= part_ids:
        return enc.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(enc, ids[:half], part_ids) + decode(enc, ids[half:], part_ids)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def with_tokens(docs: DataFrame, ranks: bytes, keep_ids: bool = True) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers), ``decoded_sha256`` (of the decoded bytes) and, if asked for,
    ``token_ids``.  A null text counts as empty: no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # under 1 MB
    added = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()} | ({"token_ids": pa.list_(pa.int32())} if keep_ids else {})
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in added])
    shape = StructType([*docs.schema.fields, *from_arrow_schema(pa.schema(added)).fields])

    def encode_some(batch: pa.RecordBatch) -> pa.RecordBatch:
        enc, columns = encoding(shared.value), [[] for _ in added]
        for text in batch.column("text").to_pylist():
            ids = encode(enc, text or "")
            digests = hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decode(enc, ids)).hexdigest()
            for column, value in zip(columns, (len(ids), *digests, ids.astype(np.int32))):
                column.append(value)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, added.values())]
        return pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *added])

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield encode_some(batch.slice(at, ROWS_AT_ONCE))

    return docs.mapInArrow(encode_all, shape)

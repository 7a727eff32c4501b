"""Byte-level BPE encoding and decoding by a file of token ranks.

Encoding merges, again and again, the leftmost adjacent pair whose union has
the lowest rank. A segment tree over the byte positions of a piece holds at
its root the lowest rank and, among equals, the leftmost position. A merge
changes the pairs of the merged token and of its live neighbours, three
leaves at most, so it costs a logarithmic number of updates even in a piece
of a million bytes.

Null and empty texts have no ids. Decoding skips null ids and ids outside
the vocabulary, and gives null for null.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkcare.llm.pieces import BYTE_BPE_PATTERN, PieceArrays, cut_at_blanks, split_words

#: Above every rank; marks places where no merge is possible.
NO_RANK = 1 << 40
#: Rows that are decoded at a time.
ROWS = 500
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token byte strings and their ranks: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    pairs = size - 1
    levels = pairs.bit_length()
    top, places = NO_RANK << levels, (1 << levels) - 1
    get = ranks.get
    # Token starts are live positions; after[size] and before[0] lead nowhere.
    after, before = list(range(1, size + 2)), list(range(-1, size))
    # The leaf of position i is node pairs + i, and node n is over 2n and 2n + 1.
    # It holds rank and position in one number, so that equal ranks go to the leftmost.
    tree = [top] * pairs + [(get(piece[i:i + 2], NO_RANK) << levels) + i for i in range(pairs)]
    for node in range(pairs - 1, 0, -1):
        low, high = tree[2 * node], tree[2 * node + 1]
        tree[node] = low if low < high else high

    while tree[1] < top:
        at = tree[1] & places
        gone = after[at]
        right = after[at] = after[gone]
        before[right] = at
        changed = [(at, (get(piece[at:after[right]], NO_RANK) << levels) + at if right < size else top)]
        if gone < pairs:
            changed.append((gone, top))
        if at:
            left = before[at]
            changed.append((left, (get(piece[left:right], NO_RANK) << levels) + left))
        for place, value in changed:
            node = place + pairs
            tree[node] = value
            while node > 1:  # up to the root, or to a node that stays as it is
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


def ranked_pieces(path: str) -> PieceArrays:
    """An encoder for a vocabulary. It is made for each task, so that idle workers do not hold on to pieces."""
    split, ranks = regex.compile(BYTE_BPE_PATTERN).findall, _ranks(path)

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            yield array("I", merge_piece(piece.encode(), ranks)).tobytes()

    return PieceArrays(lambda texts: cut_at_blanks(texts, split), split_words(split), encode)


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    return read_ranks(path)


@lru_cache(maxsize=1)
def _tokens(path: str) -> pa.Array:
    """The bytes of every id, and none in the last place."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens, default=-1) + 2)], pa.large_binary())


def decode(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; those not in ``tokens`` stand for its last entry."""
    ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
    found = tokens.take(pa.array(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)))
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
    starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) if len(found) else np.zeros(1, np.int64)
    data = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(starts[ends]), found.buffers()[2] or pa.py_buffer(b"")])
    return pc.if_else(lists.is_valid(), data, None).cast(pa.binary())


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_text(text: Column | str, path: str) -> Column:
    """Token ids of a text column, as array<int>; empty for null.

    path names a rank file that every executor can open.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = ranked_pieces(path)
        for texts in batches:
            for lists in pieces.lists(texts):
                yield lists.cast(pa.list_(pa.int32()))

    return ids(text)


def encode_and_decode(text: Column | str, path: str) -> Column:
    """A struct of a text's token ids and of the bytes they decode to: (ids, data).

    One worker does both, where ``decode_ids`` after ``encode_text`` needs a second one for each task.
    """

    @F.arrow_udf("ids array<int>, data binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, tokens = ranked_pieces(path), _tokens(path)
        for texts in batches:
            for lists in pieces.lists(texts):
                for low in range(0, len(lists), ROWS):
                    ids = lists.slice(low, ROWS).cast(pa.list_(pa.int32()))
                    yield pa.StructArray.from_arrays([ids, decode(ids, tokens)], names=["ids", "data"])

    return both(text)


def decode_ids(ids: Column | str, path: str) -> Column:
    """The bytes of a column of token ids; null for null."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(path)
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                yield decode(batch.slice(low, ROWS), tokens)

    return data(ids)

"""Encoding texts piece by piece, with a cache in every Python worker.

BPE tokenizers cut a text into pieces (words, numbers, runs of signs) and
encode each by itself. Most pieces of a corpus repeat, so a worker encodes a
piece once and looks it up afterwards. A text is first cut at its blanks,
which is much cheaper than a split pattern; only chunks not seen before are
cut further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level BPE vocabularies of this family split text.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text whose chunks are held at one time.
GROUP_CHARS = 500_000
#: Bytes of text that are cut and put together at one time in Arrow arrays.
ARRAY_BYTES = 4_000_000
#: Longer chunks are forgotten at once, so that the cache's size is bounded.
LONGEST_KEPT = 200


#: Texts with other white space than single blanks and newlines between words.
_UNEVEN = r"[ \n][ \n]|\A[ \n]|[ \n]\z|[\x00\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A common sign between a letter of a European alphabet and white space.
_SIGN_AFTER_LETTER = r"([a-zA-Z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{17f}\x{3b1}-\x{3c9}\x{410}-\x{44f}])([.,;:!?][ \n])"


def cut_at_blanks(texts: pa.Array, split: Callable[[str], list[str]]) -> pa.ChunkedArray:
    """For each text a list of substrings that ``split`` may cut independently, each with its white space.

    Where single blanks and newlines between words are the only white space,
    no piece reaches across one, so the text is cut before each, and between
    a word and the one sign after it. Other texts go through ``split`` at once.
    """
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    signs = pc.replace_substring_regex(texts, _SIGN_AFTER_LETTER, "\\1\0\\2")
    cut = pc.split_pattern(pc.replace_substring(pc.replace_substring(signs, "\n", "\0\n"), " ", "\0 "), "\0")
    if not pc.any(uneven).as_py():
        return pa.chunked_array([cut])
    return pa.chunked_array([pa.array([split(texts[i].as_py())], cut.type) if odd else cut.slice(i, 1)
                             for i, odd in enumerate(uneven.to_pylist())])


def split_words(split: Callable[[str], list[str]]) -> Callable[[str], list[str]]:
    """``split`` with a short cut for chunks that are a blank, a word and at most one common sign."""

    def pieces(chunk: str) -> list[str]:
        if chunk[:1] == " ":
            if chunk[1:].isalpha():
                return [chunk]
            if chunk[-1] in ".,;:!?" and chunk[1:-1].isalpha():
                return [chunk[:-1], chunk[-1]]
        return split(chunk)

    return pieces


class PieceCache:
    """Values of texts, put together from the values of their pieces.

    cut:    the chunks of a text; cheap, as every text goes through it
    split:  the pieces of a chunk
    encode: the values of a list of distinct pieces
    join:   the value of a sequence of pieces from theirs
    known:  values of frequent chunks, looked up first and never forgotten
    limit:  chunks kept, and half the pieces, which cost more; a full level is halved, so memory is bounded
    """

    def __init__(self, cut: Callable[[str], list[str]], split: Callable[[str], list[str]],
                 encode: Callable[[list[str]], Iterable], join: Callable[[Iterable], object],
                 known: dict | None = None, limit: int = 400_000):
        self.cut, self.split, self.encode, self.join = cut, split, encode, join
        self.kept, self.limit = len(known or {}), limit
        self.by_piece: dict = {}
        self.by_chunk: dict = dict(known or {})

    def values(self, texts: Iterable[str]) -> Iterator:
        """The value of each text, in order."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self.cut(text))
            size += len(text)
            if size > GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, group: list[list[str]]) -> Iterator:
        found = [list(map(self.by_chunk.get, parts)) for parts in group]
        new = {c for parts, values in zip(group, found) if None in values for c, v in zip(parts, values) if v is None}
        learnt = self._learn(new)
        for parts, values in zip(group, found):
            if None in values:
                values = [learnt[c] if v is None else v for c, v in zip(parts, values)]
            yield self.join(values)
        self._keep(self.by_chunk, learnt, self.limit, self.kept)

    def _learn(self, new: set[str]) -> dict:
        parts = {c: self.split(c) for c in new}
        missing = list({p for pieces in parts.values() for p in pieces} - self.by_piece.keys())
        fresh = dict(zip(missing, self.encode(missing)))
        known = self.by_piece
        learnt = {c: self.join([fresh[p] if p in fresh else known[p] for p in pieces]) for c, pieces in parts.items()}
        self._keep(self.by_piece, fresh, 2 * self.limit, 0)
        return learnt

    def _keep(self, level: dict, fresh: dict, limit: int, kept: int) -> None:
        """Add new entries as far as there is room; of a full level the older half stays, as frequent pieces turn up early."""
        if len(level) + len(fresh) > limit + kept:
            for key in list(islice(level, limit // 2 + kept, None)):
                del level[key]
        short = ((k, v) for k, v in fresh.items() if len(k) <= LONGEST_KEPT)
        level.update(islice(short, limit + kept - len(level)))


class PieceArrays:
    """Unsigned 32-bit numbers of texts, put together from those of their pieces.

    Texts stay in Arrow arrays: chunks are cut, counted once and put back in
    order there, so Python only sees the distinct chunks of a group of texts.

    cut:    the chunks of each text of an array
    split:  the pieces of a chunk
    encode: the numbers of each of a list of distinct pieces, as bytes
    limit:  pieces kept; when there are more the older half stays, so memory is bounded
    """

    def __init__(self, cut: Callable[[pa.Array], pa.ChunkedArray | pa.Array], split: Callable[[str], list[str]],
                 encode: Callable[[list[str]], Iterable[bytes]], limit: int = 200_000):
        self.cut, self.split, self.encode, self.limit = cut, split, encode, limit
        self.known: dict[str, bytes] = {}

    def lists(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The numbers of each text, in order, for as many texts at a time as are held together; null has none."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(texts):
            before = ends[low - 1] if low else 0
            high = max(int(np.searchsorted(ends, before + ARRAY_BYTES, "right")), low + 1)
            yield self._group(pc.fill_null(texts.slice(low, high - low).cast(pa.large_string()), ""))
            low = high
        pa.default_memory_pool().release_unused()  # it would stay with the worker, also while that is idle

    def _group(self, texts: pa.Array) -> pa.ListArray:
        cut = self.cut(texts)
        sizes = pc.list_value_length(cut).to_numpy()
        chunks = pc.list_flatten(cut)
        chunks = (chunks.combine_chunks() if isinstance(chunks, pa.ChunkedArray) else chunks).dictionary_encode()
        del cut
        found = self._numbers(chunks.dictionary.to_numpy(zero_copy_only=False).tolist()).take(chunks.indices)
        starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
        ends = starts[np.concatenate([[0], np.cumsum(sizes)])] // 4
        numbers = np.frombuffer(found.buffers()[2] or b"", np.uint32, int(ends[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers))

    def _numbers(self, chunks: list[str]) -> pa.Array:
        """The numbers of each chunk, as bytes."""
        pieces: list[str] = []
        ends = np.zeros(len(chunks) + 1, np.int64)
        for i, chunk in enumerate(chunks, 1):
            pieces += self.split(chunk)
            ends[i] = len(pieces)
        known = self.known
        missing = list(set(pieces) - known.keys())
        fresh = dict(zip(missing, self.encode(missing)))
        values = pa.array([known[p] if p in known else fresh[p] for p in pieces], pa.large_binary())
        self._keep(fresh)
        starts = np.frombuffer(values.buffers()[1], np.int64, len(pieces) + 1) if pieces else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(chunks),
                                     [None, pa.py_buffer(starts[ends]), values.buffers()[2] or pa.py_buffer(b"")])

    def _keep(self, fresh: dict[str, bytes]) -> None:
        if len(self.known) + len(fresh) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
        short = ((k, v) for k, v in fresh.items() if len(k) <= LONGEST_KEPT)
        self.known.update(islice(short, self.limit - len(self.known)))

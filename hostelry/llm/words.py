"""Words of many texts at once, as numpy arrays over an Arrow string column."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
# ASCII letters and digits, and every byte of a character beyond ASCII until its kind is known
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Thai and Lao, Burmese, Khmer, Japanese and Chinese are written without spaces between words
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)]
_PART, _SEPARATOR, _SINGLE = range(3)


@cache
def _kinds() -> np.ndarray:
    """Whether a character is part of a word, stands between words, or is a word of its own."""
    kinds = np.full(0x323B1, _PART, np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _SINGLE
    kinds[[k for k in range(0x20000) if unicodedata.category(chr(k))[0] in "ZP" or k in (0x85, 0x200B, 0xFEFF)]] = _SEPARATOR
    return kinds


class Words(NamedTuple):
    """`row` of the text, byte span in the lower-cased slice, and a 64-bit code of each word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    prefixes: list[np.ndarray]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finalizer of splitmix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about `size` bytes of text, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each row starts (one more entry for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _split_beyond_ascii(data: np.ndarray, inside: np.ndarray, edge: np.ndarray) -> None:
    """Take separators beyond ASCII out of `inside`, and set an `edge` on both sides of characters that are words."""
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0).astype(np.int32) + (data[lead] >= 0xF0)
    point = data[lead] & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        point[more] = point[more] << 6 | data[lead[more] + k] & 63
    kind = _kinds()[np.minimum(point, len(_kinds()) - 1)]
    for k in range(4):
        inside[lead[(kind == _SEPARATOR) & (size > k)] + k] = False
    single = kind == _SINGLE
    edge[lead[single]] = True
    edge[lead[single] + size[single]] = True


def words_of(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """Every word of every text, lower-cased; null texts have none.

    Spaces and punctuation of any script part words. In scripts written without spaces each character is a word.
    `prefixes` asks for the codes of each word's first so many bytes as well.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    _split_beyond_ascii(data, inside, edge)
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    powers = np.cumprod(np.full(len(data), _STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers)])
    back = np.cumprod(np.full(len(data), _STEP_BACK))[start]
    codes = [mixed((sums[np.minimum(end, start + n)] - sums[start]) * back) for n in (len(data), *prefixes)]
    return Words(row, start, end, codes[0], codes[1:])


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of `size` words within one text, and the index of each run's first word."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.zeros(n, np.uint64)
    for k in range(size):
        codes = codes * _STEP + words.code[k:k + n]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mixed(codes[first]), first

"""Vectorized text operations on flat NumPy arrays, avoiding Python loops over characters or words.

For values concatenated across texts, an offsets array holds the start index of each text's
segment, followed by the total length.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_CHUNK = 1 << 20


class CharTable:
    """Lazily populated lookup table that maps code points to non-negative integers using a per-character function."""

    def __init__(self, func: Callable[[str], int]):
        self._function = func

    def __reduce__(self):
        return CharTable, (self._function,)

    @cached_property
    def _known(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        values = self._known.take(codes)
        if values.min(initial=0) >= 0:
            return values
        uncached_codes = np.unique(codes[values < 0])
        self._known[uncached_codes] = [
            self._function(chr(code)) for code in uncached_codes.tolist()
        ]
        return self._known.take(codes)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_code_points(
    texts: Sequence[str], end: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each terminated by ``end``, and their offsets."""
    codes = np.frombuffer(end.join([*texts, ""]).encode("utf-32-le"), np.int32)
    return codes, lengths_to_offsets([len(text) + len(end) for text in texts])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer with the SplitMix64 output function, a 64-bit bijection."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def _hash_span_characters(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each character together with its position in its span. Returns the hashes and span offsets."""
    offsets = lengths_to_offsets(ends - starts)
    positions = local_positions(offsets)
    return (
        splitmix64(
            codes.take(positions + np.repeat(starts, ends - starts)) + (positions << 21)
        ),
        offsets,
    )


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of code points. Spans of very long texts are processed in chunks."""
    chunks = chunk_slices(ends - starts, _CHARS_PER_CHUNK)
    hashes = (
        segment_sums(*_hash_span_characters(codes, starts[chunk], ends[chunk]))
        for chunk in chunks
    )
    return np.concatenate([np.empty(0, np.uint64), *hashes])


def make_prefix_hasher(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return a function that computes `hash_spans` for the first ``length`` characters of the selected spans."""
    char_hashes, offsets = _hash_span_characters(codes, starts, ends)
    prefix_sums = np.cumsum(np.append(np.uint64(0), char_hashes))
    return (
        lambda indices, length: prefix_sums[offsets[indices] + length]
        - prefix_sums[offsets[indices]]
    )


def ngram_hashes(hashes: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_order``, yield the hashes of the n-grams ending at each position.

    N-grams at the first n - 1 positions of a text cross into the previous text, so callers must exclude them.
    """
    ngrams = hashes
    yield ngrams
    for _ in range(1, max_order):
        prev_ngrams, ngrams = ngrams, hashes.copy()
        ngrams[1:] += prev_ngrams[:-1] * _GOLDEN_GAMMA
        yield ngrams


def is_letter(char: str) -> bool:
    """Return whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(char)[0] in "LM"


def _fold_char(char: str) -> int:
    normalized = unicodedata.normalize("NFKC", char)
    normalized = normalized if len(normalized) == 1 else char
    return ord(
        normalized.casefold()
        if len(normalized.casefold()) == 1
        else normalized.lower()[0]
    )


# Folds case and maps full-width, circled and mathematical letters to their base forms. Preserves text length.
FOLD_TABLE = CharTable(_fold_char)
LETTER, DIGIT = 1, 2
WORD_CLASS = CharTable(
    lambda char: LETTER if is_letter(char) else DIGIT if char.isnumeric() else 0
)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into runs of letters and runs of digits, with case-insensitive hashes."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        # Expand the sharp s to "ss" so that it matches its upper-case form.
        codes, offsets = to_code_points(
            [unicodedata.normalize("NFC", text).replace("ß", "ss") for text in texts]
        )
        folded = FOLD_TABLE(codes)
        char_classes = WORD_CLASS(folded)
        boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.int32(0)) != 0)
        start_indices = np.flatnonzero(char_classes[boundaries] > 0)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        return cls(
            codes,
            starts,
            ends,
            hash_spans(folded, starts, ends),
            np.searchsorted(starts, offsets),
        )

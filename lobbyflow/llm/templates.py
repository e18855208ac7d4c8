"""Normalize texts into templates with typed slots for numbers, names and units, and hash their n-gram windows.

    Mia walks 3.5 km in two hours, so Mia ...   becomes   NAME walks NUMBER UNIT in NUMBER UNIT so NAME ...

Any capitalised word counts as a name, so no name list or language-specific rules are needed. Adjacent
words of the same type merge into one slot. Because capitalisation is easily lost, each text also has
a *verbatim* form without slots. Both forms otherwise ignore case and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lobbyflow.llm import arrays

WINDOWS_TYPE = (
    "array<struct<window: bigint, verbatim: boolean, position: bigint, length: bigint, tokens: bigint,"
    " slots: array<bigint>>>"
)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half
"""
# Singular units of length, mass, volume, time, money and scale. Plurals are generated by appending "s".
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram ton tonne ounce pound
    milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year
    cent dollar euro yen rupee
    percent degree watt volt joule
"""
# Abbreviations count as units only when they directly follow a number.
UNIT_ABBREVIATIONS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs mph kph usd eur gbp kb mb gb w kw"

_NAME, _NUMBER, _UNIT, _UNIT_SIGN = 1, 2, 3, 4

_IS_CAPITAL = arrays.CharTable(str.isupper)


def _build_word_types() -> pd.Series:
    units = " ".join(f"{unit} {unit}s" for unit in UNIT_WORDS.split())
    words = arrays.Words.of([NUMBER_WORDS, units, UNIT_ABBREVIATIONS])
    return pd.Series(
        np.repeat([_NUMBER, _UNIT, _UNIT_SIGN], np.diff(words.bounds)), words.hashes
    )


_WORD_TYPES = _build_word_types()


class _TokenizedForm(NamedTuple):
    """Token hashes with per-text offsets. ``slots`` is 0 for plain words; equal values in a text share a slot id."""

    tokens: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


def windows(
    texts: Sequence[str],
    lengths: Collection[int],
    choose: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.ListArray:
    """Return each text's verbatim and template windows of the given ``lengths`` as `WINDOWS_TYPE`.

    ``tokens`` is the token count of the whole form. ``choose`` is an optional filter that takes the
    window hashes and returns the indices to keep.
    """
    words = arrays.Words.of(texts)
    forms = {
        True: _TokenizedForm(
            words.hashes, np.zeros(len(words.hashes), np.int64), words.bounds
        ),
        False: _build_template(words),
    }
    window_chunks, row_chunks = [], []
    for verbatim, form in forms.items():
        for length, hashes in enumerate(
            arrays.ngram_hashes(form.tokens + verbatim, max(lengths)), 1
        ):
            if length not in lengths:
                continue
            ends = choose(hashes) if choose else np.arange(len(hashes))
            rows = np.searchsorted(form.bounds, ends, "right") - 1
            positions = ends + 1 - length - form.bounds[rows]
            slots = form.slots[np.maximum(ends[:, None] + np.arange(1 - length, 1), 0)]
            in_bounds = positions >= 0
            rows = rows[in_bounds]
            row_chunks.append(rows)
            window_chunks.append(
                arrays.to_struct_array(
                    window=hashes[ends[in_bounds]].view(np.int64),
                    verbatim=np.full(len(rows), verbatim),
                    position=positions[in_bounds],
                    length=np.full(len(rows), length),
                    tokens=np.diff(form.bounds)[rows],
                    slots=arrays.to_list_array(
                        slots[in_bounds].ravel(), np.arange(len(rows) + 1) * length
                    ),
                )
            )
    rows = np.concatenate(row_chunks)
    sorted_windows = pa.concat_arrays(window_chunks).take(
        np.argsort(rows, kind="stable")
    )
    return arrays.to_list_array(
        sorted_windows,
        arrays.lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def _build_template(words: arrays.Words) -> _TokenizedForm:
    types = _slot_types(words)
    is_continuation = np.zeros(len(types), bool)
    is_continuation[1:] = (
        (types[1:] > 0)
        & (types[1:] == types[:-1])
        & (words.starts[1:] - words.ends[:-1] <= 1)
        & (words.codes[words.ends[:-1]] != ord("\n"))
    )
    token_offsets = np.flatnonzero(np.append(~is_continuation, True))
    tokens = words.hashes[token_offsets[:-1]]
    types = types[token_offsets[:-1]]
    text_offsets = np.searchsorted(token_offsets, words.bounds)

    # A number is identified by all of its words. A name uses only its last, since the first may just start the sentence.
    slot_indices = np.flatnonzero(types)
    prefix_sums = np.cumsum(np.append(np.uint64(0), words.hashes))
    ends = token_offsets[slot_indices + 1]
    values = (
        prefix_sums[ends]
        - prefix_sums[
            np.where(
                types[slot_indices] == _NAME, ends - 1, token_offsets[slot_indices]
            )
        ]
    )
    rows = np.searchsorted(text_offsets, slot_indices, "right") - 1
    _, first_indices, value_ids = np.unique(
        values + arrays.splitmix64(rows), return_index=True, return_inverse=True
    )
    slots = np.zeros(len(tokens), np.int64)
    slots[slot_indices] = (
        slot_indices[first_indices[value_ids]] - text_offsets[rows] + 1
    )
    tokens[slot_indices] = arrays.splitmix64(-types[slot_indices])
    return _TokenizedForm(tokens, slots, text_offsets)


def _slot_types(words: arrays.Words) -> np.ndarray:
    first_chars = words.codes[words.starts]
    types = np.append(_WORD_TYPES.to_numpy(), 0)[
        _WORD_TYPES.index.get_indexer(words.hashes)
    ]
    types[arrays.WORD_CLASS(first_chars) == arrays.DIGIT] = _NUMBER
    after_number = np.append(False, types == _NUMBER)
    after_number[words.bounds] = False
    is_unit_after_number = (types >= _UNIT) & after_number[:-1]
    types[types == _UNIT_SIGN] = 0
    types[(types != _NUMBER) & (_IS_CAPITAL(first_chars) > 0)] = _NAME
    types[is_unit_after_number] = _UNIT
    return types

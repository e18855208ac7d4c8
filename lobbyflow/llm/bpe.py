"""Compute byte-level BPE token counts for every prefix of a text using dynamic programming.

Removing the last token of an encoding yields the encoding of the remaining prefix, so only the
last token of each prefix is needed:

    count[i] = count[i - length(last[i])] + 1

``last[i]`` starts as byte i and is extended by merging leftwards. Until a merge crosses its left
boundary, the preceding bytes merge independently, so its successive left neighbours lie on the right
spine of the merge tree of *their* last token. It merges with the first neighbour for which that merge
has a lower rank than the neighbour's own next merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from lobbyflow.llm.arrays import (
    CharTable,
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    local_positions,
    segment_sums,
)

_BASE_VOCAB_SIZE = 256
_LETTER, _NUMBER, _SIGN, _SPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Below this many remaining pieces, a Python loop is faster than the vectorized path.
_MIN_VECTORIZED_PIECES = 128


def _char_class(char: str) -> int:
    """Classify a character using the tokenizer library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "0"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return _SPACE


_CHAR_CLASS = CharTable(_char_class)


class PrefixCounter:
    """Prefix token counter for one tokenizer. Token IDs are the 256 bytes followed by merges in rank order."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_byte_level_tokenizer(spec)
        self._specials = [token["content"] for token in spec["added_tokens"]]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        vocab, pairs = _byte_alphabet(), []
        for left, right in merges:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "every merge must make a new token out of two earlier ones"
                )
            pairs.append((vocab[left], vocab[right]))
            vocab[left + right] = len(vocab)
        self._size = len(vocab)
        self._pairs = np.array(
            [left * self._size + right for left, right in pairs], np.int64
        )
        self._right = np.array([-1] * _BASE_VOCAB_SIZE + [right for _, right in pairs])
        self._length = np.array([len(token) for token in vocab])

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token count of every non-empty character prefix of each text."""
        counts, offsets = self._ordinary_counts(texts)
        for row, text in enumerate(texts):
            if any(special in text for special in self._specials):
                counts[offsets[row] : offsets[row + 1]] = self._counts_around_specials(
                    text
                )
        return to_list_array(counts, offsets)

    def _counts_around_specials(self, text: str) -> np.ndarray:
        """Return prefix counts, treating a complete special token as one token and a partial one as plain text."""
        parts = re.split(f"({'|'.join(map(re.escape, self._specials))})", text)
        segments, specials = parts[::2], parts[1::2]
        counts, offsets = self._ordinary_counts(
            [*map(str.__add__, segments, specials), segments[-1]]
        )
        for segment, start, end in zip(segments, offsets, offsets[1:-1]):
            counts[end - 1] = (counts[start + len(segment) - 1] if segment else 0) + 1
        return counts + np.repeat(
            lengths_to_offsets(counts[offsets[1:-1] - 1]), np.diff(offsets)
        )

    def _ordinary_counts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        code_points, offsets = to_code_points(texts, end="")
        piece_offsets, space_runs, long_contractions = _pre_tokenize(
            code_points, offsets
        )
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        buffers = [None, pa.py_buffer(byte_offsets[piece_offsets]), pa.py_buffer(data)]
        totals = lengths_to_offsets(
            self._steps(
                pa.Array.from_buffers(
                    pa.large_binary(), len(piece_offsets) - 1, buffers
                )
            )
        )[byte_offsets]

        # Two kinds of prefix are pre-tokenized differently from the full text: a truncated two-letter
        # contraction splits into two pieces, and trailing whitespace remains a single piece.
        totals[long_contractions + 2] = totals[long_contractions] + 2
        space_pieces = pa.array(
            [joined[start:end].encode() for start, end in space_runs.tolist()],
            pa.large_binary(),
        )
        space_counts = segment_sums(
            self._steps(space_pieces),
            lengths_to_offsets(pc.binary_length(space_pieces).to_numpy()),
        )
        totals[space_runs[:, 1]] = totals[space_runs[:, 0]] + space_counts
        return (totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        ), offsets

    def _steps(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count delta for each byte of the pieces, computing each distinct piece only once."""
        encoded = pieces.dictionary_encode()
        offsets = lengths_to_offsets(pc.binary_length(encoded.dictionary).to_numpy())
        counts = self._piece_counts(
            np.frombuffer(encoded.dictionary.buffers()[2], np.uint8, offsets[-1]),
            offsets,
        )
        deltas = np.where(
            local_positions(offsets) > 0, np.diff(counts, prepend=np.int32(0)), counts
        )
        return to_list_array(deltas, offsets).take(encoded.indices).flatten().to_numpy()

    def _piece_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Evaluate the recurrence vectorized across pieces, advancing one byte per iteration."""
        last = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        starts, ends, step = offsets[:-1], offsets[1:], 0
        while len(starts) >= _MIN_VECTORIZED_PIECES:
            positions = active = starts + step
            while len(active := active[self._length[last[active]] <= step]):
                merged = self._absorb(
                    last[active - self._length[last[active]]], last[active]
                )
                active = active[merged >= 0]
                last[active] = merged[merged >= 0]
            prev_positions = positions - self._length[last[positions]]
            counts[positions] += np.where(
                prev_positions >= starts, counts[prev_positions], 0
            )
            unfinished = positions + 1 < ends
            starts = starts[unfinished]
            ends = ends[unfinished]
            step = step + 1
        for start, end in zip(starts, ends):
            counts[start:end] = self._single_piece_counts(data[start:end].tobytes())
        return counts

    def _absorb(self, neighbours: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Merge each token with a node on its left neighbour's right spine. Return the merged ID, or -1 if none."""
        result = np.full(len(tokens), -1)
        pending = np.arange(len(tokens))
        rank_limit = self._size
        while len(pending):
            merged = (
                self._ranks.get_indexer(neighbours * self._size + tokens[pending])
                + _BASE_VOCAB_SIZE
            )
            can_merge = (merged >= _BASE_VOCAB_SIZE) & (merged < rank_limit)
            result[pending[can_merge]] = merged[can_merge]
            has_children = neighbours >= _BASE_VOCAB_SIZE
            pending = pending[has_children]
            rank_limit = neighbours[has_children]
            neighbours = self._right[rank_limit]
        return result

    def _single_piece_counts(self, piece: bytes) -> list[int]:
        merges, right, length = self._plain_tables
        last, counts = [-1], [0]
        for end, candidate in enumerate(piece, 1):
            while candidate >= 0:
                token, candidate = candidate, -1
                neighbour = last[end - length[token]]
                rank_limit = self._size
                while neighbour >= 0:
                    if (
                        merged := merges.get(neighbour * self._size + token, rank_limit)
                    ) < rank_limit:
                        candidate = merged
                    neighbour, rank_limit = right[neighbour], neighbour
            last.append(token)
            counts.append(counts[end - length[token]] + 1)
        return counts[1:]

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _plain_tables(self) -> tuple[dict[int, int], list[int], list[int]]:
        return (
            dict(zip(self._pairs.tolist(), range(_BASE_VOCAB_SIZE, self._size))),
            self._right.tolist(),
            self._length.tolist(),
        )


def _pre_tokenize(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of the pre-tokenized pieces. Tokens never cross a piece boundary.

    Also return the start and end of each whitespace run whose last character was split off, and
    the apostrophe position of each two-letter contraction.
    """
    classes = _CHAR_CLASS(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    run_offsets = np.flatnonzero(is_split)
    space_run_indices = np.flatnonzero(
        (classes[run_offsets[:-1]] == _SPACE) & ~is_text_boundary[run_offsets[1:]]
    )
    starts = run_offsets[space_run_indices]
    ends = run_offsets[space_run_indices + 1]
    is_split[ends - 1] = True
    is_split[ends[code_points[ends - 1] == ord(" ")]] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    long_contractions = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        if len(suffix) > 1:
            long_contractions.append(matches)
    is_multi_char = ends - starts > 1
    return (
        np.flatnonzero(is_split),
        np.column_stack([starts[is_multi_char], ends[is_multi_char]]),
        np.concatenate(long_contractions),
    )


def _byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Visible characters represent themselves; other bytes use U+0100 onwards."""
    fallback_codes = iter(range(_BASE_VOCAB_SIZE, 2 * _BASE_VOCAB_SIZE))
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        ): byte
        for byte in range(_BASE_VOCAB_SIZE)
    }


def _validate_byte_level_tokenizer(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("prefix counts need a byte-level BPE tokenizer")
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    features = {
        "normalizer": spec["normalizer"],
        "add_prefix_space": pre_tokenizer["add_prefix_space"],
        "nested added tokens": any(
            a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
            if a is not b
        ),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in added_tokens)
            for option in ("lstrip", "rstrip", "single_word")
        },
    }
    if unsupported := [name for name, value in features.items() if value]:
        raise ValueError(
            f"prefix counts would not be exact for a tokenizer with {', '.join(unsupported)}"
        )

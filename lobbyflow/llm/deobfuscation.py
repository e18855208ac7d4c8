"""Restore words obfuscated with look-alike characters, separators or repeated letters.

Obfuscation is modelled as a noisy channel that occasionally substitutes a look-alike for a letter
(``l0$er``), inserts separators (``l.o.s.e.r``) or repeats a letter (``looooser``). The candidate
decodings of a span form a lattice, and Viterbi decoding finds the path with the lowest combined cost
under the channel model and a character n-gram language model trained on the corpus.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbyflow.llm.arrays import (
    FOLD_TABLE,
    CharTable,
    to_code_points,
    is_letter,
    find_true_runs,
)
from lobbyflow.llm.batches import map_texts, iter_text_chunks, sanitized_text

# Maps each look-alike character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "¢": "c",
    "€": "e",
}

# The model predicts each symbol from the previous four in the same word. The alphabet consists of a
# word boundary, a to z with accents stripped, and one symbol for all other letters.
_NGRAM_ORDER = 5
_BREAK, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)

# Costs are negative log probabilities, quantized to 1/8 nat so that each model cost fits in a byte.
_COST_PER_NAT = 8
_SUBSTITUTION_COST = 2 * _COST_PER_NAT
_REPEATED_LETTER_COST = 2 * _COST_PER_NAT
_INSERTED_SYMBOL_COST = 2 * _COST_PER_NAT
_INSERTED_SPACE_COST = 3 * _COST_PER_NAT
_SPELLED_OUT_GAP_COST = _COST_PER_NAT // 2
_LITERAL_LOOKALIKE_COST = 4 * _COST_PER_NAT
_SURPRISAL_THRESHOLD = 5 * _COST_PER_NAT

_MAX_GAP_CHARS = 3
_GLYPH_PATTERN = rf"(?:[^\W_]|[{re.escape(''.join(LOOKALIKES))}])"
_GAP_PATTERN = rf"(?:(?!{_GLYPH_PATTERN}).){{1,{_MAX_GAP_CHARS}}}"
# Matches three or more single characters delimited by the same separator.
_SPELLED_OUT_RE = re.compile(
    rf"(?<!{_GLYPH_PATTERN}){_GLYPH_PATTERN}({_GAP_PATTERN}){_GLYPH_PATTERN}(?:\1{_GLYPH_PATTERN}(?![^\W_]))+"
)

_LONGEST_REMEMBERED = 40
_MOST_REMEMBERED = 200_000
_COUNTING_CHUNK_BYTES = 1 << 23

_LETTER = 1
_LOOKALIKE = 2
_STRETCHED = 4
_SPACE = 8
_LINE_END = 16


def _symbol_id(char: str) -> int:
    if not is_letter(char):
        return _BREAK
    base = unicodedata.normalize("NFD", char)[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else _OTHER_LETTER


def _classify_char(char: str) -> int:
    if char in "\n\r":
        return _LINE_END
    return (
        _LETTER
        if is_letter(char)
        else _LOOKALIKE if char in LOOKALIKES else _SPACE if char.isspace() else 0
    )


_SYMBOL = CharTable(_symbol_id)
_TRAITS = CharTable(_classify_char)


class Deobfuscator:
    """Deobfuscates text using a character model stored as one cost per (context, symbol) pair (17 MB)."""

    def __init__(self, costs: bytes):
        self._costs = costs
        self._remembered: dict[str, str] = {}

    def __call__(self, texts: Sequence[str]) -> list[str]:
        """Lowercase the texts and replace each ambiguous span with its most likely decoding."""
        code_points, offsets = to_code_points(texts)
        code_points = FOLD_TABLE(code_points)
        starts, ends = self._doubtful_spans(code_points)
        normalized = code_points.tobytes().decode("utf-32-le")
        span_offsets = np.searchsorted(starts, offsets).tolist()
        spans = list(zip(starts.tolist(), ends.tolist()))
        decoded_texts = []
        for row, cursor in enumerate(offsets[:-1].tolist()):
            parts = []
            for start, end in spans[span_offsets[row] : span_offsets[row + 1]]:
                parts += normalized[cursor:start], self._recall(normalized[start:end])
                cursor = end
            decoded_texts.append(
                "".join([*parts, normalized[cursor : offsets[row + 1] - 1]])
            )
        return decoded_texts

    def _doubtful_spans(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word-aligned spans with more than one lattice path.

        The lattice branches at look-alikes, doubled letters with high surprisal, and short separators
        that contain no whitespace, lie between single characters or end a word at an unlikely position.
        All paths converge at the next unambiguous word boundary, so spans are decoded independently.
        """
        symbols = _SYMBOL(code_points)
        flags = _TRAITS(code_points).astype(np.uint8)
        high_surprisal = (
            np.frombuffer(self._costs, np.uint8).take(_encode_ngrams(symbols))
            >= _SURPRISAL_THRESHOLD
        )
        repeats = 1 + np.flatnonzero(
            (code_points[1:] == code_points[:-1]) & (flags[1:] == _LETTER)
        )
        flags[
            repeats[high_surprisal[repeats] | high_surprisal[repeats + 1]]
        ] |= _STRETCHED
        in_word = flags & (_LETTER | _LOOKALIKE) > 0
        exclamations = np.flatnonzero(code_points == ord("!"))
        punctuation = exclamations[
            in_word[exclamations - 1]
            & (~in_word[exclamations + 1] | (code_points[exclamations + 1] == ord("!")))
        ]
        flags[punctuation], in_word[punctuation] = 0, False

        starts, ends = find_true_runs(in_word)
        word_and_gap_flags = np.bitwise_or.reduceat(flags, starts)
        is_single_char = ends - starts == 1
        joins_previous = np.zeros(len(starts) + 1, bool)
        joins_previous[1:-1] = (
            (starts[1:] - ends[:-1] <= _MAX_GAP_CHARS)
            & (word_and_gap_flags[:-1] & _LINE_END == 0)
            & (
                (word_and_gap_flags[:-1] & _SPACE == 0)
                | (is_single_char[:-1] & is_single_char[1:])
                | high_surprisal[ends[:-1]]
            )
        )
        span_boundaries = np.flatnonzero(~joins_previous)
        first_word = span_boundaries[:-1]
        last_word = span_boundaries[1:] - 1
        span_flags = np.bitwise_or.reduceat(word_and_gap_flags, first_word)
        is_ambiguous = (span_flags & _LETTER > 0) & (
            (span_flags & (_LOOKALIKE | _STRETCHED) > 0) | (first_word < last_word)
        )
        return starts[first_word[is_ambiguous]], ends[last_word[is_ambiguous]]

    def _recall(self, span: str) -> str:
        if len(span) > _LONGEST_REMEMBERED:
            return self.decode(span)[1]
        if span not in self._remembered:
            if len(self._remembered) >= _MOST_REMEMBERED:
                self._remembered.clear()
            self._remembered[span] = self.decode(span)[1]
        return self._remembered[span]

    def decode(self, span: str) -> tuple[int, str]:
        """Return the cost and text of the lowest-cost decoding. No paths are pruned, so the result is exact."""
        paths: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
        for candidates in build_lattice(span):
            next_paths: dict[int, tuple[int, tuple | None]] = {}
            for candidate, channel_cost in candidates:
                symbol = _symbol_id(candidate) if candidate else None
                for context, (cost, backpointer) in paths.items():
                    for text, next_context, transition_cost in self._moves(
                        context, candidate, symbol
                    ):
                        if (
                            next_context not in next_paths
                            or cost + channel_cost + transition_cost
                            < next_paths[next_context][0]
                        ):
                            next_paths[next_context] = (
                                cost + channel_cost + transition_cost,
                                (backpointer, text),
                            )
            paths = next_paths
        final_paths = (
            (cost + self._costs[context * _SYMBOLS], backpointer)
            for context, (cost, backpointer) in paths.items()
        )
        cost, backpointer = min(final_paths, key=lambda path: path[0])
        reversed_chars = []
        while backpointer:
            backpointer, text = backpointer
            reversed_chars.append(text)
        return cost, "".join(reversed(reversed_chars))

    def _moves(
        self, context: int, candidate: str, symbol: int | None
    ) -> list[tuple[str, int, int]]:
        """Return the (output, next context, cost) transitions for emitting a candidate or dropping it as a repeat."""
        if symbol is None:
            return [("", context, 0)]
        ngram = context * _SYMBOLS + symbol
        transitions = [
            (candidate, ngram % _NUM_CONTEXTS if symbol else 0, self._costs[ngram])
        ]
        if _BREAK < symbol < _OTHER_LETTER and symbol == context % _SYMBOLS:
            transitions.append(("", context, _REPEATED_LETTER_COST))
        return transitions


def build_lattice(span: str) -> Iterator[list[tuple[str, int]]]:
    """Yield the candidate decodings of each character with their channel costs."""
    spelled_out = {
        pos for match in _SPELLED_OUT_RE.finditer(span) for pos in range(*match.span())
    }
    for pos, char in enumerate(span):
        if is_letter(char):
            yield [(char, 0)]
        elif char in LOOKALIKES:
            is_exclamation = (
                char == "!"
                and pos not in spelled_out
                and not span[pos + 1 : pos + 2].isalnum()
            )
            literal = (char, 0 if is_exclamation else _LITERAL_LOOKALIKE_COST)
            yield [
                literal,
                *((letter, _SUBSTITUTION_COST) for letter in LOOKALIKES[char]),
            ]
        else:
            insertion_cost = (
                _INSERTED_SPACE_COST if char.isspace() else _INSERTED_SYMBOL_COST
            )
            yield [
                (char, 0),
                ("", _SPELLED_OUT_GAP_COST if pos in spelled_out else insertion_cost),
            ]


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train the character n-gram model on all texts in ``docs``.

    Each task computes partial counts, and the totals collected to the driver have at most one row per n-gram.
    An empty corpus yields a uniform distribution over symbols.
    """
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_ngrams, "gram INT, occurrences BIGINT"
    )
    counts = (
        partial_counts.groupBy("gram")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    return Deobfuscator(
        _smoothed_costs(counts["gram"].to_numpy(), counts["occurrences"].to_numpy())
    )


def deobfuscate_text(deobfuscator: Deobfuscator) -> Column:
    """Return ``text`` lowercased and deobfuscated. Nulls become empty strings."""
    return map_texts(lambda texts: pa.array(deobfuscator(texts), pa.string()), "string")


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context as one integer, zero-padded before the start of the word."""
    ngrams = symbols
    multipliers = (symbols[:-1] != _BREAK) * np.int32(_SYMBOLS)
    for _ in range(1, _NGRAM_ORDER):
        lower_order, ngrams = ngrams, symbols.copy()
        ngrams[1:] += lower_order[:-1] * multipliers
    return ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _COUNTING_CHUNK_BYTES):
            ngrams, occurrences = np.unique(
                _encode_ngrams(_SYMBOL(FOLD_TABLE(to_code_points(texts)[0]))),
                return_counts=True,
            )
            yield pa.record_batch({"gram": ngrams, "occurrences": occurrences})


def _smoothed_costs(ngrams: np.ndarray, occurrences: np.ndarray) -> bytes:
    """Compute costs with interpolated Witten-Bell smoothing. Tripled letters are excluded as channel noise."""
    last_symbols = ngrams % _SYMBOLS
    is_tripled = (last_symbols < _OTHER_LETTER) & (
        ngrams % _SYMBOLS**3 == last_symbols * (_SYMBOLS**2 + _SYMBOLS + 1)
    )
    ngrams = ngrams[~is_tripled]
    occurrences = occurrences[~is_tripled]
    last_symbols = last_symbols[~is_tripled]
    costs = np.full(_SYMBOLS, round(math.log(_SYMBOLS) * _COST_PER_NAT), np.uint8)
    for context_length in range(_NGRAM_ORDER):
        contexts, context_indices = np.unique(
            ngrams // _SYMBOLS % _SYMBOLS**context_length, return_inverse=True
        )
        counts = np.zeros((len(contexts), _SYMBOLS), np.int64)
        np.add.at(counts, (context_indices, last_symbols), occurrences)
        costs = np.resize(costs, (_SYMBOLS**context_length, _SYMBOLS))
        num_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
        likelihood = (
            counts + num_distinct * np.exp(costs[contexts] / -_COST_PER_NAT)
        ) / (counts.sum(axis=1, keepdims=True) + num_distinct)
        costs[contexts] = np.minimum(np.rint(np.log(likelihood) * -_COST_PER_NAT), 255)
    costs[0, _BREAK] = 0
    return costs.tobytes()

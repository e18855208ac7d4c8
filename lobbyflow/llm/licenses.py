"""Detect license texts and notices anywhere in a document using the Dice coefficient over word bigrams.

A passage with ``a`` bigrams that shares ``s`` of them with a template of ``b`` bigrams scores ``2s / (a + b)``.
Since ``s <= min(a, b)``, reaching a threshold ``t`` requires

    b * t / (2 - t)  <=  s  <=  a  <=  b * (2 - t) / t

These size bounds prune candidates without false negatives: they eliminate every template that shares too
few bigrams with the whole document, and all but a few passages for the remaining templates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, get

from lobbyflow.llm import arrays
from lobbyflow.llm.batches import map_texts
from lobbyflow.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    default_templates,
)

MIN_DICE = 0.9
# Templates are shipped to every task. The full SPDX list is about a third of this limit.
MAX_TEMPLATE_CHARS = 16_000_000

# Stop words that are optional in notices, and spelling variants mapped to their canonical form.
IGNORED_WORDS = "a an the v version http https www"
SPELLING_VARIANTS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "sublicence": "sublicense",
    "sublicences": "sublicenses",
    "compatiblelicences": "compatiblelicenses",
    "noderivs": "noderivatives",
    "gplv": "gpl",
    "agplv": "agpl",
    "lgplv": "lgpl",
}

_EPSILON = 1e-9
_MATCHES_TYPE = (
    "array<struct<license: string, dice: double, first_word: bigint, n_words: bigint>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the licenses detected in each text, in a single pass with no shuffle.

    * ``license_matches``: the best passage for each template that reaches ``min_dice``, as ``license``,
      ``dice``, ``first_word`` and ``n_words``. Words are runs of letters or digits, indexed from 0.
    * ``licenses``: the distinct matched licenses, sorted
    * ``license`` and ``dice``: the values of the first match, or null

    Case, punctuation, line breaks and `IGNORED_WORDS` are ignored. Matches are ranked by the number of
    matching minus non-matching bigrams, then by template order. A match that overlaps a higher-ranked
    one is dropped. A bare "All rights reserved" ranks last, since open licenses also contain it.
    Null and empty texts never match, nor do templates with fewer than two words.
    Duplicate rows and null ids are preserved, empty input gives empty output, and other columns pass
    through unless overwritten by an added column.
    """
    scanner = LicenseScanner(
        default_templates() if templates is None else templates, min_dice
    )
    return docs.withColumn(
        "license_matches", map_texts(scanner, _MATCHES_TYPE)
    ).withColumns(
        {
            "licenses": array_sort(array_distinct("license_matches.license")),
            "license": get("license_matches.license", 0),
            "dice": get("license_matches.dice", 0),
        }
    )


class _Passage(NamedTuple):
    """A span of bigrams, from ``first`` to ``last`` inclusive, that matches a template."""

    template: int
    dice: float
    agreement: int
    first: int
    last: int


class LicenseScanner:
    """Matches texts to license templates using an inverted index of per-template bigram counts."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                "the templates are too large to send to every task; scan for them in several parts"
            )
        self._licenses = [template.license for template in templates]
        self._min_dice = min_dice
        self._variants = pd.Index(
            arrays.Words.of([*SPELLING_VARIANTS, IGNORED_WORDS]).hashes
        )
        self._standard = arrays.Words.of(list(SPELLING_VARIANTS.values())).hashes

        bigrams, offsets, _ = self._bigrams([template.text for template in templates])
        bigram_ids, vocabulary = pd.factorize(bigrams)
        self._vocabulary = pd.Index(vocabulary)
        self._sizes = np.diff(offsets)
        postings, self._allowed = np.unique(
            [bigram_ids, arrays.parent_indices(offsets)], axis=1, return_counts=True
        )
        self._posting_bounds = np.searchsorted(
            postings[0], np.arange(len(vocabulary) + 1)
        )
        self._holders = postings[1]
        self._shortest = np.maximum(
            np.ceil(self._sizes * min_dice / (2 - min_dice) - _EPSILON), 1
        )
        self._longest = np.floor(
            self._sizes * (2 - min_dice) / min_dice + _EPSILON
        ).astype(np.int64)
        title_bigrams, title_offsets, _ = self._bigrams(
            [template.title for template in templates]
        )
        self._titles = np.split(
            self._vocabulary.get_indexer(title_bigrams), title_offsets[1:-1]
        )

    def __call__(self, texts: Sequence[str]) -> pa.Array:
        bigrams, offsets, word_indices = self._bigrams(texts)
        bigram_ids = self._vocabulary.get_indexer(bigrams)
        matches: list[list[tuple]] = [[] for _ in texts]
        for row in np.flatnonzero(arrays.segment_sums(bigram_ids >= 0, offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            for passage in self._without_overlaps(
                self._passages(bigram_ids[row_slice])
            ):
                first = word_indices[row_slice][passage.first, 0]
                last = word_indices[row_slice][passage.last, 1]
                matches[row].append(
                    (
                        self._licenses[passage.template],
                        passage.dice,
                        first,
                        last - first + 1,
                    )
                )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _bigrams(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalized bigram hashes, per-text offsets, and each bigram's two word indices within its text."""
        words = arrays.Words.of(texts)
        hashes = words.hashes.copy()
        variant_ids = self._variants.get_indexer(words.hashes)
        is_variant = (variant_ids >= 0) & (variant_ids < len(self._standard))
        hashes[is_variant] = self._standard[variant_ids[is_variant]]
        retained = np.flatnonzero(variant_ids < len(self._standard))
        offsets = np.searchsorted(retained, words.bounds)
        _, bigrams = arrays.ngram_hashes(hashes[retained], 2)
        ends = np.flatnonzero(arrays.local_positions(offsets))
        positions = arrays.local_positions(words.bounds)[retained]
        return (
            bigrams[ends],
            np.searchsorted(ends, offsets),
            np.column_stack([positions[ends - 1], positions[ends]]),
        )

    def _passages(self, bigram_ids: np.ndarray) -> Iterator[_Passage]:
        positions = np.flatnonzero(bigram_ids >= 0)
        unique_ids, local_ids, doc_counts = np.unique(
            bigram_ids[positions], return_inverse=True, return_counts=True
        )
        posting_starts = self._posting_bounds[unique_ids]
        offsets = arrays.lengths_to_offsets(
            self._posting_bounds[unique_ids + 1] - posting_starts
        )
        posting_local_ids = arrays.parent_indices(offsets)
        postings = posting_starts[posting_local_ids] + arrays.local_positions(offsets)
        template_ids = self._holders[postings]
        template_counts = self._allowed[postings]
        overlap = np.bincount(
            template_ids,
            np.minimum(template_counts, doc_counts[posting_local_ids]),
            len(self._sizes),
        )
        for template_id in np.flatnonzero(overlap >= self._shortest):
            if not np.isin(self._titles[template_id], unique_ids).all():
                continue
            max_counts = np.zeros(len(unique_ids), np.int64)
            max_counts[posting_local_ids[template_ids == template_id]] = (
                template_counts[template_ids == template_id]
            )
            hits = max_counts[local_ids] > 0
            if passage := self._best_passage(
                template_id,
                positions[hits],
                local_ids[hits],
                max_counts[local_ids[hits]],
            ):
                yield passage

    def _best_passage(
        self,
        template_id: int,
        positions: np.ndarray,
        local_ids: np.ndarray,
        max_counts: np.ndarray,
    ) -> _Passage | None:
        """Find the best passage that starts and ends on a shared bigram, trying starts by descending upper bound."""
        template_size = self._sizes[template_id]
        hit_indices = np.arange(len(positions))
        # A hit counts unless the passage already contains that bigram as many times as the template does.
        order = np.argsort(local_ids, kind="stable")
        lookback = hit_indices - max_counts[order]
        prior_hits = order[np.maximum(lookback, 0)]
        last_saturated_start = np.empty(len(positions), np.int64)
        last_saturated_start[order] = np.where(
            (lookback >= 0) & (local_ids[prior_hits] == local_ids[order]),
            prior_hits,
            -1,
        )

        ends = np.searchsorted(positions, positions + self._longest[template_id])
        max_overlap = np.minimum(ends - hit_indices, template_size)
        starts = np.flatnonzero(max_overlap >= self._shortest[template_id])
        best = None
        for start in starts[np.argsort(-max_overlap[starts], kind="stable")]:
            if best and best.dice >= 2 * max_overlap[start] / (
                max_overlap[start] + template_size
            ):
                break
            overlap = np.cumsum(last_saturated_start[start : ends[start]] < start)
            total_size = (
                positions[start : ends[start]] - positions[start] + 1 + template_size
            )
            end = np.argmax(overlap / total_size)
            dice = 2 * overlap[end] / total_size[end]
            if dice >= self._min_dice and (not best or dice > best.dice):
                best = _Passage(
                    template_id,
                    dice,
                    4 * overlap[end] - total_size[end],
                    positions[start],
                    positions[start + end],
                )
        return best

    def _without_overlaps(self, passages: Iterator[_Passage]) -> list[_Passage]:
        def sort_key(passage: _Passage) -> tuple:
            return (
                self._licenses[passage.template] == ALL_RIGHTS_RESERVED,
                -passage.agreement,
                passage.template,
            )

        selected: list[_Passage] = []
        for passage in sorted(passages, key=sort_key):
            if all(
                passage.last < other.first or other.last < passage.first
                for other in selected
            ):
                selected.append(passage)
        return selected

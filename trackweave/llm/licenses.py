"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so at least one must match exactly.
One Aho-Corasick pass finds all seeds, and bounded-error matching runs only around them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trackweave.llm.frames import map_texts
from trackweave.operators.frames import derive

# Standard names and opening phrases of common licences, keyed by label.
NOTICES = {
    "agpl": ["Affero General Public License", "AGPL-3.0", "AGPLv3"],
    "all-rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "bsd": [
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms",
    ],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Attribution 4.0 International"],
    "cc-by-nc": ["CC BY-NC", "Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Attribution-ShareAlike"],
    "gpl": ["General Public License", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"],
    "lgpl": ["Lesser General Public License", "LGPL-2.1", "LGPL-3.0"],
    "mit": [
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "released into the public domain"],
}

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN_FIELDS = {
    "label": pa.string(),
    "notice": pa.string(),
    "word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "edits": pa.int64(),
}
_SPANS_DDL = (
    "array<struct<label:string,notice:string,word:long,start:long,end:long,edits:long>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    chars_per_edit: int = 11,
    max_edits: int = 3,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Detect licence notices and return ``n_words``, ``spans``, ``labels`` and ``score`` per row.

    Texts and notices are compared as whole words, ignoring ASCII case and punctuation, with one
    edit allowed per ``chars_per_edit`` characters of the notice. Each span holds the ``label``,
    ``notice``, zero-based index of its first ``word``, ``start`` and exclusive ``end`` character
    offsets, and number of ``edits``. All exact matches are reported; overlapping fuzzy matches are
    resolved by fewest edits, then earliest position. The score is the highest matched fraction of
    any notice. A null or empty text has no spans and scores 0. Duplicate rows get the same result.
    """
    finder = _NoticeFinder(notices, chars_per_edit, max_edits)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        n_words, spans = zip(*map(finder.scan, texts.cast(pa.binary()).to_pylist()))
        return [
            pa.array(n_words, pa.int64()),
            pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
        ]

    return derive(
        map_texts(
            docs, scan_batch, {"n_words": "long", "spans": _SPANS_DDL}, text, carry
        ),
        labels="sort_array(array_distinct(spans.label))",
        score="nvl(array_max(transform(spans, span -> 1 - span.edits / length(span.notice))), 0)",
    )


def _normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _NoticeFinder:
    def __init__(
        self, notices: Mapping[str, Sequence[str]], chars_per_edit: int, max_edits: int
    ):
        self._notices, seeds = [], defaultdict(list)
        for label, variants in notices.items():
            for notice in dict.fromkeys(
                b" ".join(_normalized_words(v.encode())).decode() for v in variants
            ):
                allowed_edits = min(len(notice) // chars_per_edit, max_edits)
                if len(notice) <= allowed_edits:
                    raise ValueError(f"a notice of {label} is too short to search for")
                bounds = [
                    len(notice) * i // (allowed_edits + 1)
                    for i in range(allowed_edits + 2)
                ]
                for start, end in pairwise(bounds):
                    seeds[notice[start:end]].append((len(self._notices), end - 1))
                pattern = regex.compile(
                    f"(?b)(?:{regex.escape(notice)}){{e<={allowed_edits}}}"
                )
                self._notices.append((label, notice, allowed_edits, pattern))
        if not seeds:
            raise ValueError("there are no notices to search for")
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notice spans, sorted by position."""
        words = _normalized_words(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        candidates = defaultdict(set)
        for pos, occurrences in self._seeds.iter(normalized):
            for notice_id, offset in occurrences:
                candidates[notice_id].add(pos - offset)
        hits = [
            hit
            for item in candidates.items()
            for hit in self._verify(normalized, *item)
        ]
        if not hits:
            return len(words), []

        word_spans = [match.span() for match in _WORD_PATTERN.finditer(text.decode())]
        norm_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )
        spans = []
        for start, end, label, notice, edits in sorted(hits):
            first = bisect_left(norm_starts, start)
            last = bisect_right(norm_starts, end) - 1
            spans.append(
                (label, notice, first, word_spans[first][0], word_spans[last][1], edits)
            )
        return len(words), spans

    def _verify(
        self, normalized: str, notice_id: int, candidates: set[int]
    ) -> Iterator[tuple]:
        """Fuzzy-match one notice against whole-word spans starting near the candidate offsets."""
        label, notice, max_edits, pattern = self._notices[notice_id]

        def find_nearby_spaces(pos: int) -> list[int]:
            nearby = range(
                max(pos - max_edits, 0), min(pos + max_edits + 1, len(normalized))
            )
            return [i for i in nearby if normalized[i] == " "]

        spans = {
            (space_pos + 1, end)
            for candidate in candidates
            for space_pos in find_nearby_spaces(candidate - 1)
            for end in find_nearby_spaces(candidate + len(notice))
        }
        matches = (
            (pattern.fullmatch(normalized[start:end]), start, end)
            for start, end in spans
        )
        covered = set()
        for edits, start, end in sorted(
            (sum(m.fuzzy_counts), *span) for m, *span in matches if m
        ):
            if not edits or covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                yield start, end, label, notice, edits

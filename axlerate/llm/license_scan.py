"""Finds license notices in texts: MinHash retrieves templates for text windows, exact containment confirms them.

Shingles of five words are cut into blocks as long as a template, to the next power of two. Two
neighbouring blocks make a window, so some window holds any whole occurrence of the template,
and at least a quarter of that window's shingles are the template's. Each of 48 bands is one
minimum: the chance that none of them agrees is below 0.75^48, one in a million.

Notices of related licenses share most of their words. One that names a version counts only where the
version stands too, and of different licenses found at the same place only the fullest match is kept.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from axlerate.llm.shingles import SIZE, mix, fixed_numbers, word_hashes

BANDS = 48
MATCHES = "array<struct<license:string,containment:double,first_word:long>>"
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Notices by which works name their license.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0", "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-3.0": ["Licensed under CC BY 3.0", "licensed under a Creative Commons Attribution 3.0 Unported License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "released under the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}


def _shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' shingles, in order, and the number of the first of each text and after the last.

    Words are letters and digits, A-Z lower-cased. Shingles that run over a text's end are left in.
    """
    data = [t.encode().translate(_FOLD) for t in texts]
    words, starts = word_hashes(b" ".join(data))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in data])]))
    hashes = np.zeros(max(0, len(words) - SIZE + 1), np.uint64)
    for k, of_place in enumerate(fixed_numbers(SIZE, 2)):
        hashes += words[k : k + len(hashes)] * of_place
    return mix(hashes), bounds


class Scanner:
    """Looks for templates, given as (license, text); each has at least five words."""

    def __init__(self, templates: list[tuple[str, str]], containment: float):
        self.least = containment
        self.seeds = fixed_numbers(BANDS, 4)
        self.by_block: dict[int, list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]] = {}
        for name, text in templates:
            if len(hashes := _shingles([text])[0]) == 0:
                raise ValueError(f"a template of {name} has fewer than {SIZE} words")
            found = np.unique(hashes)
            words = text.encode().translate(_FOLD).split()
            versioned = hashes[[any(c in b"0123456789" for w in words[k : k + SIZE] for c in w) for k in range(len(hashes))]]
            bands = np.array([(found * seed).min() for seed in self.seeds])
            self.by_block.setdefault(1 << (len(found) - 1).bit_length(), []).append((name, found, versioned, bands))

    def scan(self, texts: list[str]) -> list[dict[str, tuple[float, int]]]:
        """For each text and license found in it, the best match's containment and first word."""
        shingles, bounds = _shingles(texts)
        matches: defaultdict[int, set[tuple[float, int, int, int, str]]] = defaultdict(set)
        for block, templates in self.by_block.items():
            if not len(shingles):
                break
            starts = np.arange(0, len(shingles), block)
            like = np.zeros((len(templates), len(starts)), bool)
            # A single shingle is the minimum of every band.
            for band, seed in enumerate(self.seeds[: 1 if block == 1 else BANDS]):
                hashed = shingles * seed
                lowest = hashed if block == 1 else np.minimum.reduceat(hashed, starts)
                for k, (*_, bands) in enumerate(templates):
                    like[k] |= lowest == bands[band]
            for k, at in zip(*np.nonzero(like)):
                name, wanted, versioned, _ = templates[k]
                for first in {max(0, at - 1) * block, at * block}:  # the windows with this block
                    for row in range(np.searchsorted(bounds, first, side="right") - 1, len(texts)):
                        a, b = max(first, bounds[row]), min(first + 2 * block, bounds[row + 1] - SIZE + 1)
                        if bounds[row] >= first + 2 * block:
                            break
                        share = np.isin(wanted, shingles[a:b]).mean() if a < b else 0.0
                        if share < self.least:
                            continue
                        start, end = _densest(np.flatnonzero(np.isin(shingles[a:b], wanted)) + a, len(wanted))
                        # Words added to the notice can push the version further back.
                        if not len(versioned) or np.isin(versioned, shingles[start : start + len(wanted) * 4 // 3 + 1]).any():
                            matches[row].add((-float(share), -len(wanted), int(start - bounds[row]), int(end - bounds[row]), name))
        return [_fullest(matches[row], int(bounds[row + 1] - bounds[row])) if row in matches else {} for row in range(len(texts))]


def _densest(places: np.ndarray, length: int) -> tuple[int, int]:
    """Where most of the sorted places lie within the length: the first, and one after the last."""
    held = np.searchsorted(places, places + length) - np.arange(len(places))
    first = int(held.argmax())
    return int(places[first]), int(places[first + held[first] - 1]) + 1


def _fullest(matches: set[tuple[float, int, int, int, str]], n_words: int) -> dict[str, tuple[float, int]]:
    """The best match of each license, without those that share a place with a fuller or longer one of another license."""
    numbers = {name: k for k, name in enumerate(sorted({m[-1] for m in matches}), 1)}
    owner = np.zeros(n_words, np.int32)
    best: dict[str, tuple[float, int]] = {}
    for share, _, start, end, name in sorted(matches):
        if np.isin(owner[start:end], (0, numbers[name])).all():
            owner[start:end] = numbers[name]
            best.setdefault(name, (-share, start))
    return best


def license_matches(text: Column, templates: list[tuple[str, str]] | None = None, containment: float = 0.75) -> Column:
    """The licenses whose notice stands in the whole text: name, share of the notice's shingles found, first word.

    Empty for NULL texts and for those without five words.
    """
    templates = templates or [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    held: list[Scanner] = []

    @F.arrow_udf(MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(Scanner(templates, containment))
        kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64())]))
        found: list[dict[str, tuple[float, int]]] = []
        part, size = [], 0
        for k, text in enumerate(texts, 1):
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > 4_000_000 or k == len(texts):
                found += held[0].scan(part)
                part, size = [], 0
        return pa.array([[{"license": n, "containment": s, "first_word": w} for n, (s, w) in sorted(f.items())] for f in found], kind)

    return scan(text)

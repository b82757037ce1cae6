"""License notices in texts: fingerprints pick candidates, a banded alignment measures them.

The winnowed word-gram fingerprints of all templates form one inverted index.
A text's fingerprints that occur there name a template and the place where it
would begin.  Around that place the template is aligned with the text inside a
narrow band, which tolerates changed, missing and added words, and the share of
the template that was found is reported with its span in the text.  The words
that tell licenses apart, such as "lesser", "nd" or a version, must all agree.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.llm.token_arrays import ALPHANUMERIC, Words, hash_runs, hash_words, pieces, runs_within, texts_of, words_of

GRAM = 3
WINDOW = 3
BAND = 6

# License names and wordings of their usual notices.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
GNU_NOTICES = (
    ("", "This work is licensed under the {}, version {}."),
    ("-or-later", "This work is licensed under the {}, version {} or later."),
    ("-or-later", "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software "
     "Foundation, either version {} of the License, or (at your option) any later version."),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_NOTICES = ("Licensed under CC {0} {2}.", "This work is licensed under a Creative Commons {1} {2} International License.")

# Words that tell licenses apart, and words after which a number is a version.
TELLING = (
    "mit bsd isc apache mozilla eclipse lesser library affero later "
    "nc nd sa noncommercial noderivatives noderivs sharealike non commercial derivatives derivs share alike"
)
BEFORE_VERSION = "version v license by attribution"


def license_templates() -> tuple[tuple[str, str], ...]:
    """Names and wordings of all known notices, and of whole licenses."""
    gnu = [(name + more, notice.format(title, version)) for name, title, version in GNU_LICENSES for more, notice in GNU_NOTICES]
    commons = [
        (f"CC-{short}-{version}", notice.format(short, title, version))
        for short, title in CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for notice in CREATIVE_COMMONS_NOTICES
    ]
    folder = files("barlake.llm") / "licenses"
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name)]
    return (*NOTICES, *gnu, *commons, *whole)


class Match(NamedTuple):
    template: int
    matched: int
    first_word: int
    last_word: int


class Index(NamedTuple):
    """Sorted fingerprints with their template and place in it, and the word hashes and number of telling words of each template."""

    grams: np.ndarray
    template: np.ndarray
    place: np.ndarray
    words: list[np.ndarray]
    telling: list[int]


@cache
def _hashes(text: str) -> np.ndarray:
    body = texts_of(pa.array([text], pa.string()))
    return hash_words(body, words_of(body, ALPHANUMERIC))


def tells_apart(hashes: np.ndarray) -> np.ndarray:
    """Which words tell licenses apart: those of ``TELLING``, and the numbers of a version."""
    named = np.isin(hashes, _hashes(TELLING))
    number = np.isin(hashes, _hashes("0 1 2 3 4 5 6 7 8 9"))
    after = lambda mask: np.append(False, mask[:-1])[: len(mask)]
    major = number & after(named | np.isin(hashes, _hashes(BEFORE_VERSION)))
    return named | major | (number & after(major))


def _fingerprints(hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest among ``WINDOW`` neighbours, up to ties."""
    at = runs_within(words.first, GRAM)
    grams = hash_runs(hashes, at, GRAM)
    n = len(at) - WINDOW + 1
    if n < 1:
        return at, grams
    places = np.arange(n)[:, None] + np.arange(WINDOW)
    chosen = np.unique(places[np.arange(n), grams[places].argmin(axis=1)])
    return at[chosen], grams[chosen]


def build_index(texts: list[str]) -> Index:
    grams, template, place, all_words = [], [], [], []
    for i, text in enumerate(texts):
        body = texts_of(pa.array([text], pa.string()))
        words = words_of(body, ALPHANUMERIC)
        hashes = hash_words(body, words)
        at = runs_within(words.first, GRAM)
        grams.append(hash_runs(hashes, at, GRAM))
        template.append(np.full(len(at), i))
        place.append(at)
        all_words.append(hashes)
    order = np.argsort(np.concatenate(grams), kind="stable")
    telling = [int(tells_apart(w).sum()) for w in all_words]
    return Index(np.concatenate(grams)[order], np.concatenate(template)[order], np.concatenate(place)[order], all_words, telling)


def band_of(words):
    """Words of drift allowed to a template of so many words."""
    return BAND + words // 100


def align(template: np.ndarray, text: np.ndarray, begin: int) -> list[int]:
    """Places in ``text`` of the template's words found in order, within the template's band around ``begin``."""
    n, band = len(template), band_of(len(template))
    width = 2 * band + 1
    at = begin - band + np.arange(n)[:, None] + np.arange(width)
    same = (at >= 0) & (at < len(text)) & (text[np.clip(at, 0, len(text) - 1)] == template[:, None])
    # Row i: the longest match of the template from word i on, by the drift from which the text is used.
    length = np.zeros((n + 1, width), dtype=np.int64)
    for i in range(n - 1, -1, -1):
        best = length[i + 1] + same[i]
        best[1:] = np.maximum(best[1:], length[i + 1, :-1])
        length[i] = np.maximum.accumulate(best[::-1])[::-1]
    rows, equal = length.tolist(), same.tolist()
    found, i, d = [], 0, 0
    while i < n and rows[i][d]:
        if equal[i][d] and rows[i][d] == rows[i + 1][d] + 1:
            found.append(begin + i + d - band)
            i += 1
        elif d + 1 < width and rows[i][d] == rows[i][d + 1]:
            d += 1
        else:
            i, d = i + 1, max(d - 1, 0)
    return found


def _begins(index: Index, places: np.ndarray, grams: np.ndarray) -> list[tuple[int, int]]:
    """Templates and the words where they would begin, those with most shared fingerprints first.

    A template is tried where, within the band, there is a shared fingerprint for every 40 of its words.
    """
    low, high = np.searchsorted(index.grams, grams), np.searchsorted(index.grams, grams, "right")
    sizes = high - low
    entry = np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
    shift = 1 << 40
    begin = np.repeat(places, sizes) - index.place[entry] + shift // 2
    start, shared = np.unique(index.template[entry] * shift + begin, return_counts=True)
    total = np.append(0, np.cumsum(shared))
    template = start // shift
    words = np.array([len(w) for w in index.words])[template]
    band = band_of(words)
    near = total[np.searchsorted(start, start + band, "right")] - total[np.searchsorted(start, start - band)]
    kept = np.flatnonzero(near >= words // 40)
    kept = kept[np.argsort(-shared[kept], kind="stable")]
    return list(zip(template[kept].tolist(), (start[kept] % shift - shift // 2).tolist()))


def scan_text(index: Index, hashes: np.ndarray, places: np.ndarray, grams: np.ndarray, least: float) -> list[Match]:
    """Templates of which at least the share ``least`` is found, without those inside a better match."""
    matches, tried = [], {}
    telling = tells_apart(hashes)
    for template, begin in _begins(index, places, grams):
        if any(abs(begin - b) <= band_of(len(index.words[template])) // 2 for b in tried.setdefault(template, [])):
            continue
        tried[template].append(begin)
        found = align(index.words[template], hashes, begin)
        if len(found) < least * len(index.words[template]):
            continue
        if telling[found].sum() == telling[found[0] : found[-1] + 1].sum() == index.telling[template]:
            matches.append(Match(template, len(found), found[0], found[-1]))
    matches.sort(key=lambda m: (-m.matched, -m.matched / len(index.words[m.template]), m.first_word, m.template))
    kept: list[Match] = []
    for m in matches:
        if all(m.last_word < k.first_word or m.first_word > k.last_word for k in kept):
            kept.append(m)
    return sorted(kept, key=lambda m: m.first_word)


def find_licenses(text: Column, templates: tuple[tuple[str, str], ...] | None = None, least: float = 0.8) -> Column:
    """Array of ``license``, ``coverage`` (share of the template's words) and ``start``, ``stop`` (characters of the text).

    ``templates`` are names and wordings, by default those of ``license_templates``.
    Matches are in text order and do not overlap.  A null text has none.
    """
    templates = templates or license_templates()
    index = build_index([t for _, t in templates])

    def scan(column: pa.Array) -> pa.Array:
        out = []
        for begin, stop in pieces(column):
            body = texts_of(column[begin:stop])
            words = words_of(body, ALPHANUMERIC)
            hashes = hash_words(body, words)
            places, grams = _fingerprints(hashes, words)
            known = np.isin(grams, index.grams)
            places, grams = places[known], grams[known]
            bounds = np.searchsorted(places, words.first)
            for i in range(stop - begin):
                a, b, first = bounds[i], bounds[i + 1], words.first[i]
                if a == b:
                    out.append([])
                    continue
                raw = body.data[body.offsets[i] : body.offsets[i + 1]]
                characters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
                found = scan_text(index, hashes[first : words.first[i + 1]], places[a:b] - first, grams[a:b], least)
                out.append([
                    {
                        "license": templates[m.template][0],
                        "coverage": m.matched / len(index.words[m.template]),
                        "start": int(characters[words.starts[first + m.first_word] - body.offsets[i]]),
                        "stop": int(characters[words.ends[first + m.last_word] - body.offsets[i]]),
                    }
                    for m in found
                ])
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("stop", pa.int64())])
        return pa.array(out, pa.list_(kind))

    return F.arrow_udf(scan, "array<struct<license:string,coverage:double,start:long,stop:long>>")(text)

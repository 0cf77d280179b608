"""Licence notices in documents, found with MinHash and checked exactly.

Texts are read as lower-cased words, and shingles are runs of five words (all
words of a shorter template). For each template size, a document is covered by
windows of twice that size which overlap by half, so some window holds any
notice whole. A window and a template are compared when one of their MinHash
values agrees. Each size has as many bands of one value as it takes to miss a
window that holds 0.8 of a template's shingles with a probability of at most
MISSED. A template is found when a compared window really contains at least 0.8
of its shingles. Where several match the same words, such as versions of one
licence or a notice inside a full text, the one with the most shingles present,
less those absent, is reported.

Within a task, documents are read in blocks of about BLOCK_WORDS words, so that
short texts share the array operations; a longer text is a block of its own.

Defined results: NULL and blank texts hold no notice. A notice that occurs
several times is listed once with its first place. Extra columns are kept.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.decontamination import words

SHINGLE = 5
CONTAINED = 0.8
MISSED = 1e-4
BLOCK_WORDS = 60_000
FOUND = "array<struct<license: string, word: bigint, contained: double>>"

_GNU = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version"
_CC = "This work is licensed under a Creative Commons {} 4.0 International License"
#: Standard notices of common public licences, by SPDX identifier. Openings that several licences share have a name without version.
NOTICES = {
    "AGPL-3.0-or-later": _GNU.format("This program", ":", "Affero General Public License", ",", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": _CC.format("Attribution"),
    "CC-BY-4.0-short": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-4.0-notice": _CC.format("Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _CC.format("Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _CC.format("Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _CC.format("Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _CC.format("Attribution-ShareAlike"),
    "CC-BY-SA-4.0-short": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "GPL": "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "GPL-2.0-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "GPL-2.0-or-later": _GNU.format("This program", ";", "General Public License", ";", "2"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-or-later": _GNU.format("This program", ":", "General Public License", ",", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-2.1-or-later": _GNU.format("This library", ";", "Lesser General Public License", ";", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("This library", ":", "Lesser General Public License", ",", "3"),
    "MIT": "Released under the MIT License",
    "MIT-opening": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
#: Short mentions inside a sentence, whatever verb stands before them; their names end in ``-mention``.
MENTIONS = {
    "Apache-2.0-mention": "under the Apache License 2.0",
    "Apache-2.0-name-mention": "under the Apache 2.0 License",
    "BSD-2-Clause-mention": "under the BSD 2-Clause License",
    "BSD-3-Clause-mention": "under the BSD 3-Clause License",
    "ISC-mention": "under the ISC License",
    "MIT-mention": "under the MIT License",
    "MIT-terms-mention": "under the terms of the MIT License",
}
#: Identifiers that source files name in a line of their own; found under names that end in ``-tag``.
TAGGED = ("AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
          "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only",
          "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense")


def _full_texts() -> dict[str, str]:
    """The licence texts beside this module; their names end in ``-text``."""
    return {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in sorted((files("ledgerline.llm") / "licenses").iterdir(), key=lambda x: x.name)}


TEMPLATES = NOTICES | MENTIONS | {f"{name}-tag": f"SPDX-License-Identifier: {name}" for name in TAGGED} | _full_texts()


def bands_for(shingles: int, size: int) -> int:
    """MinHash values needed for a template of so many shingles in windows of twice ``size``."""
    shared = math.ceil(CONTAINED * shingles)
    alike = shared / (2 * size + shingles - shared)
    return math.ceil(math.log(MISSED) / math.log(1 - alike))


class Scanner:
    """Templates with their shingle hashes and MinHash values, by shingle width and size."""

    def __init__(self, templates: dict[str, str]):
        self.hashes: dict[bytes, int] = {}
        self.groups: dict[int, dict[int, list[tuple[str, np.ndarray]]]] = {}
        for name, text in templates.items():
            numbers = self._numbers(words(text.encode()))
            width = min(SHINGLE, len(numbers))
            if width:
                shingles = np.unique(self._shingles(numbers, width))
                size = 1 << max(0, len(shingles) - 1).bit_length()
                self.groups.setdefault(width, {}).setdefault(size, []).append((name, shingles))
        self.bands = {size: max(bands_for(len(x), size) for _, x in templates)
                      for sizes in self.groups.values() for size, templates in sizes.items()}
        self.every = {width: (np.unique(np.concatenate([x for templates in sizes.values() for _, x in templates])),
                              min(math.ceil(CONTAINED * len(x)) for templates in sizes.values() for _, x in templates))
                      for width, sizes in self.groups.items()}
        rng = np.random.default_rng(1)
        self.factors = rng.integers(1, 1 << 63, max(self.bands.values(), default=0), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def _numbers(self, text: list[bytes]) -> np.ndarray:
        known = self.hashes
        if len(known) > 500_000:
            known.clear()
        out = []
        for word in text:
            number = known.get(word)
            if number is None:
                number = known[word] = xxhash.xxh64_intdigest(word)
            out.append(number)
        return np.array(out, dtype=np.uint64)

    @staticmethod
    def _shingles(numbers: np.ndarray, width: int) -> np.ndarray:
        count = len(numbers) - width + 1
        out = np.zeros(max(count, 0), dtype=np.uint64)
        for i in range(width if count > 0 else 0):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + numbers[i:i + count]
        return out

    def scan(self, texts: list[bytes | None]) -> Iterator[list[dict]]:
        """Templates in each text: name, first word of the first window that holds it, contained part."""
        block, size = [], 0
        for text in texts:
            numbers = self._numbers(words(text))
            if block and size + len(numbers) > BLOCK_WORDS:
                yield from self._scan_block(block)
                block, size = [], 0
            block.append(numbers)
            size += len(numbers)
        if block:
            yield from self._scan_block(block)

    def _scan_block(self, block: list[np.ndarray]) -> list[list[dict]]:
        near = [i for i, numbers in enumerate(block) if self._may_hold(numbers)]
        found: list[list[dict]] = [[] for _ in block]
        if near:
            for i, licenses in zip(near, self._compare([block[i] for i in near])):
                found[i] = licenses
        return found

    def _may_hold(self, numbers: np.ndarray) -> bool:
        """Whether a text has as many shingles of templates as the shortest one needs; false for most texts."""
        for width, (every, least) in self.every.items():
            shingles = self._shingles(numbers, width)
            at = np.minimum(np.searchsorted(every, shingles), len(every) - 1)
            if np.count_nonzero(every[at] == shingles) >= least:
                return True
        return False

    def _compare(self, block: list[np.ndarray]) -> list[list[dict]]:
        lengths, joined = np.array([len(x) for x in block]), np.concatenate(block)
        found: list[list[tuple]] = [[] for _ in block]
        for width, sizes in self.groups.items():
            counts = np.maximum(lengths - width + 1, 0)  # shingles of each text
            ends = np.cumsum(counts)
            if not ends[-1]:
                continue
            inside = np.arange(ends[-1]) + np.repeat(np.cumsum(lengths) - lengths - ends + counts, counts)
            shingles = self._shingles(joined, width)[inside]
            steps, owners, hits = {}, {}, defaultdict(set)
            for size in sizes:
                parts = -(-counts // size)
                owners[size] = np.repeat(np.arange(len(block)), parts)
                order = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                steps[size] = (ends - counts)[owners[size]] + order * size
            for band, factor in enumerate(self.factors):
                values = shingles * factor
                for size, templates in sizes.items():
                    if band >= self.bands[size]:
                        continue
                    least = np.minimum.reduceat(values, steps[size])
                    for name, wanted in templates:
                        hits[size, name].update(np.flatnonzero(least == (wanted * factor).min()).tolist())
            for size, templates in sizes.items():
                for name, wanted in templates:
                    near = hits[size, name]
                    for step in sorted(near | {x - 1 for x in near if x}):  # a window is a step and the next one
                        owner = owners[size][step]
                        start, end = steps[size][step], ends[owner]
                        window = shingles[start:min(start + 2 * size, end)]
                        part = float(np.isin(wanted, window).mean())
                        if part >= CONTAINED:
                            first = int(start - end + counts[owner])
                            found[owner].append((len(wanted) * (1 - 2 * part), first, name, part, first + np.flatnonzero(np.isin(window, wanted)), width))
        return [self._best(x, length) for x, length in zip(found, lengths)]

    @staticmethod
    def _best(found: list[tuple], length: int) -> list[dict]:
        """First place of each template that explains its words best."""
        taken, kept = np.zeros(length, dtype=bool), {}
        for _, first, name, part, places, width in sorted(found, key=lambda x: x[:3]):
            held = np.unique(places[:, None] + np.arange(width))
            if 2 * np.count_nonzero(taken[held]) < len(held):
                taken[held] = True
                if name not in kept or first < kept[name]["word"]:
                    kept[name] = {"license": name, "word": first, "contained": part}
        return [kept[name] for name in sorted(kept)]


def find_licenses(documents: DataFrame, templates: dict[str, str] | None = None, text: str = "text", into: str = "licenses") -> DataFrame:
    """Add the list of licence notices that each whole text holds."""
    known = TEMPLATES if templates is None else templates

    @F.arrow_udf(FOUND)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(known)
        kind = pa.list_(pa.struct([("license", pa.string()), ("word", pa.int64()), ("contained", pa.float64())]))
        for batch in batches:
            yield pa.array(list(scanner.scan(batch.to_pylist())), kind)

    return documents.withColumn(into, scanned(F.col(text).cast("binary")))

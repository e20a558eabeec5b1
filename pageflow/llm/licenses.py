"""Licence notices in documents, by comparing their words with templates.

Texts and templates are normalised to lower-case words without punctuation. Any
stretch of a text's words may be a notice, whatever lines or paragraphs it spans:
it is compared by the Dice coefficient of the pairs of neighbouring words, counted
with repeats. Where stretches overlap, the closest one counts.

A stretch can only reach the threshold if it lacks few of the template's pairs, so
a template is looked for only in texts with one of its longest pairs, which are
rare in other texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_notices(kind: str, version: str, later: str = "") -> list[str]:
    """The notices of a GNU licence: a sentence, and the standard ones for this version or later ones and for it alone."""
    later = later or f"version {version} of the License, or (at your option) any later version."
    opening = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
    return [
        f"This work is licensed under the GNU {kind} Public License, version {version}.",
        *[
            f"This {work} {opening} {kind} Public License {terms}"
            for work in ("program", "library")
            for terms in (
                f"as published by the Free Software Foundation, either {later}",
                f"as published by the Free Software Foundation, version {version} of the License.",
                f"version {version} as published by the Free Software Foundation.",
            )
        ],
    ]


#: Opening words and full texts of licences, as authors put them into their works.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.
        {_BSD_DISCLAIMER}""",
    ],
    "GPL-1.0": _gnu_notices("General", "1", "version 1, or (at your option) any later version."),
    "GPL-2.0": _gnu_notices("General", "2"),
    "GPL-3.0": _gnu_notices("General", "3"),
    "LGPL-2.0": _gnu_notices("Library General", "2"),
    "LGPL-2.1": _gnu_notices("Lesser General", "2.1"),
    "LGPL-3.0": [
        *_gnu_notices("Lesser General", "3"),
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the
        GNU General Public License, supplemented by the additional permissions listed below.""",
    ],
    "AGPL-3.0": _gnu_notices("Affero General", "3"),
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons Zero v1.0 Universal License.",
        "This work is marked with CC0 1.0 Universal.",
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work.""",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
        to this software to the public domain worldwide. This software is distributed without any warranty.""",
        """The person who associated a work with this deed has dedicated the work to the public domain by waiving all of
        his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to
        the extent allowed by law.""",
        """the person associating CC0 with a Work (the "Affirmer"), to the extent that he or she is an owner of Copyright
        and Related Rights in the Work, voluntarily elects to apply CC0 to the Work and publicly distribute the Work
        under its terms, with knowledge of his or her Copyright and Related Rights in the Work and the meaning and
        intended legal effect of CC0 on those rights.""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
        form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class LicenseScan:
    """Finds the stretches of a text that are close to templates."""

    #: Cells of the table of starts and lengths that is held at once.
    CELLS = 1 << 20

    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        named = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        self.templates = [(name, words) for name, words in named if words]
        counts = [Counter(zip(words, words[1:])) for _, words in self.templates]
        self.numbers = {pair: i for i, pair in enumerate(dict.fromkeys(pair for c in counts for pair in c), 1)}
        #: How often each template has each numbered pair; 0 is the number of all other pairs.
        self.counts = np.zeros((len(counts), len(self.numbers) + 1), np.int64)
        self.sought: dict[tuple[str, str], list[int]] = {}
        self.always: set[int] = set()  # too short for pairs that a notice must have
        for t, (_, words) in enumerate(self.templates):
            for pair, n in counts[t].items():
                self.counts[t, self.numbers[pair]] = n
            lacking = int(len(words) + 1 - self._least(t))
            pairs = sorted(zip(words, words[1:]), key=lambda p: (-len(p[0] + p[1]), p))
            if lacking >= len(pairs):
                self.always.add(t)
            for pair in set(pairs[: lacking + 1]):
                self.sought.setdefault(pair, []).append(t)
        self.any_sought = frozenset(self.sought)

    def _least(self, t: int) -> float:
        """How many pairs, with the marks at both ends, a stretch must share with template ``t``."""
        return self.threshold * (len(self.templates[t][1]) + 1) / (2 - self.threshold) - 1e-9

    def _stretches(self, t: int, words: list[str], pairs: np.ndarray) -> Iterator[tuple[float, int, int, str]]:
        """For each word that may begin a notice like template ``t``: the best (score, start, end, name)."""
        name, own = self.templates[t]
        size = len(own) + 1
        reach = max(0, int((2 - self.threshold) / self.threshold * size + 1e-9) - 2)  # pairs in the longest stretch
        allowed = self.counts[t][pairs]
        # A pair counts in the stretches that begin after its n-th last occurrence, if the template has it n times.
        places = np.flatnonzero(allowed)
        places = places[np.argsort(pairs[places], kind="stable")]
        rank = np.arange(len(places)) - allowed[places]
        earlier = places[np.maximum(rank, 0)]
        repeated = (rank >= 0) & (pairs[earlier] == pairs[places])
        after = np.full(len(words) + reach, len(words))
        after[places] = np.where(repeated, earlier, -1)
        begins = np.array([w == own[0] for w in words])
        ends = np.zeros(len(words) + reach, bool)
        ends[: len(words)] = [w == own[-1] for w in words]
        shared = np.concatenate([[0], np.cumsum(after < len(words))])
        enough = shared[reach : reach + len(words)] - shared[: len(words)] + 2 >= self._least(t)
        starts = np.flatnonzero(enough & (begins | (after[: len(words)] < len(words))))
        lengths = np.arange(reach + 1)
        rows = max(1, self.CELLS // (reach + 1))
        for first in range(0, len(starts), rows):
            start = starts[first : first + rows, None]
            common = np.zeros((len(start), reach + 1), np.int64)
            np.cumsum(after[start + lengths[:-1]] < start, axis=1, out=common[:, 1:])
            scores = 2 * (common + begins[start] + ends[start + lengths]) / (lengths + 2 + size)
            best = scores.argmax(axis=1)
            for i in np.flatnonzero(scores.max(axis=1) >= self.threshold).tolist():
                yield float(scores[i, best[i]]), int(start[i, 0]), int(start[i, 0] + best[i] + 1), name

    def scan(self, text: str | None) -> list[tuple[str, float]]:
        """The licences named in ``text`` with their best scores, by name."""
        words = words_of(text or "")
        met = self.any_sought.intersection(zip(words, words[1:]))
        asked = self.always.union(*[self.sought[pair] for pair in met])
        if not words or not asked:
            return []
        pairs = np.array([self.numbers.get(pair, 0) for pair in zip(words, words[1:])], np.int64)
        stretches = [s for t in sorted(asked) for s in self._stretches(t, words, pairs)]
        found: dict[str, float] = {}
        taken = np.zeros(len(words), bool)
        for score, start, end, name in sorted(stretches, key=lambda s: (-s[0], s[1] - s[2], s[1], s[3])):
            if not taken[start:end].any():
                taken[start:end] = True
                found.setdefault(name, score)
        return sorted(found.items())


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.9, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``licenses``: the name and Dice score of each licence in the text; none for a NULL text."""
    index = LicenseScan(templates, threshold)

    @F.pandas_udf("array<struct<license: string, score: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([index.scan(t) for t in texts])

    return docs.withColumn("licenses", scan(text_col))

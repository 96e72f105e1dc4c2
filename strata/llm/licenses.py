"""Licence notices and licence texts inside documents.

A document's lines, its blocks of adjoining lines, its whole text, and windows of a
template's size around shared words are normalised to lower-case words and compared
with licence templates by the Dice coefficient of their word pairs.  Only templates
of which the document holds enough pairs can reach the least coefficient.  Where
matches of different licences overlap, the one that explains most words stays.

Defined cases: a null, empty or one-word passage matches nothing; a passage that
is equally close to several templates is given to the first by name; repeated
passages count once per document, at their first line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.tables import read_table, texts

LEAST_DICE = 0.8
WORD = re.compile(r"[a-z0-9]+(?:[.\-][a-z0-9]+)*")
GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
         "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
         "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
         "is furnished to do so, subject to the following conditions:")
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
             "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
             "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
             "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission. ")
BSD_END = ("This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but "
           "not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall "
           "the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages "
           "(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business "
           "interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence "
           "or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.")
#: Licence id and wording: customary notices first, then texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", GRANT),
    ("MIT", GRANT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MIT", "under the MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
                   "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_NAMES + BSD_END),
]
GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def catalogue() -> list[tuple[str, str]]:
    """All templates: the notices above, those of licence families, and full texts."""
    out = list(TEMPLATES)
    for family, kind, versions in GNU:
        title = f"GNU {kind} Public License"
        for version in versions:
            name = f"{family}-{version if '.' in version else version + '.0'}"
            out += [(name, wording) for number in {version, name.split("-")[1]} for wording in (
                f"{title}, version {number}", f"version {number} of the {title}", f"This work is licensed under the {title}, version {number}.",
                f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, "
                f"either version {number} of the License, or (at your option) any later version.",
            )]
    for code, title in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            out += [(f"CC-{code}-{version}", wording) for wording in (
                f"Licensed under CC {code} {version}.", f"Creative Commons {title} {version} {scope} License",
                f"This work is licensed under a Creative Commons {title} {version} {scope} License.",
            )]
    return out + [(path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def word_pairs(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class LicenseScanner:
    def __init__(self, templates: list[tuple[str, str]] | None = None, least: float = LEAST_DICE):
        self.least = least
        made = [(name, word_pairs(text)) for name, text in sorted(set(catalogue() if templates is None else templates))]
        self.templates = [(name, set(pairs), len(pairs)) for name, pairs in made if pairs]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, (_, pairs, _) in enumerate(self.templates):
            for pair in pairs:
                self.holders.setdefault(pair, []).append(i)
        self.needed = [len(pairs) * least / (2 - least) - 1e-9 for _, pairs, _ in self.templates]

    def windows(self, pairs: list[tuple[str, str]], at: int) -> Iterator[tuple[int, int]]:
        """Windows of a template's size that share most pairs with it, one for each place."""
        _, wanted, length = self.templates[at]
        hits = [i for i, pair in enumerate(pairs) if pair in wanted]
        inside: Counter = Counter()
        right, place, best = 0, -length, (0, 0)
        for start in hits:
            while right < len(hits) and hits[right] < start + length:
                inside[pairs[hits[right]]] += 1
                right += 1
            if len(inside) >= self.needed[at]:
                if start >= place + length:
                    if best[0]:
                        yield -best[1], length - best[1]
                    place, best = start, (0, 0)
                best = max(best, (len(inside), -start))
            inside[pairs[start]] -= 1
            if not inside[pairs[start]]:
                del inside[pairs[start]]
        if best[0]:
            yield -best[1], length - best[1]

    def scan(self, text: str) -> list[tuple[str, int, float]]:
        """(licence, first line, coefficient) of the best match of each licence in the text."""
        pairs = word_pairs(text)
        shared = Counter(i for pair in self.holders.keys() & set(pairs) for i in self.holders[pair])
        near = [i for i, n in shared.items() if n >= self.needed[i]]
        if not near:
            return []
        line_of, bounds, blocks, first = [], [], [], 0
        for number, line in enumerate(text.lower().split("\n")):
            start = len(line_of)
            line_of += [number] * len(WORD.findall(line))
            bounds.append((start, len(line_of) - 1))
            if not line.strip():
                blocks.append((first, start - 1))
                first = start
        passages = {*bounds, *blocks, (first, len(pairs)), (0, len(pairs))}
        tried = [(a, b, near) for a, b in passages if b > a] + [(a, min(b, len(pairs)), [i]) for i in near for a, b in self.windows(pairs, i)]
        found = []
        for a, b, candidates in tried:
            part = set(pairs[a:b])
            for i in candidates:
                name, wanted, _ = self.templates[i]
                if self.needed[i] <= len(part):
                    n, both = len(part & wanted), len(part) + len(wanted)
                    if 2 * n >= self.least * both:
                        found.append((both - 3 * n, name, a, b, 2 * n / both))
        kept: list[tuple] = []
        for match in sorted(found):
            if all(match[1] == k[1] or match[3] < k[2] or k[3] < match[2] for k in kept):
                kept.append(match)
        best: dict[str, tuple[float, int]] = {}
        for _, name, a, _, dice in kept:
            best[name] = max(best.get(name, (0.0, 0)), (dice, -line_of[a]))
        return [(name, -line, dice) for name, (dice, line) in sorted(best.items())]


def scan_documents(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """One row for each licence found in a document."""
    scanner = scanner or LicenseScanner()

    def run(batches):
        for batch in batches:
            rows = [(key, *found) for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for found in scanner.scan(text)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.float64()))], ["doc_id", "license", "line", "dice"])

    return texts(docs).mapInArrow(run, "doc_id long, license string, line int, dice double")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence named or quoted in the corpus."""
    return scan_documents(read_table(spark, tables_dir, "documents"))

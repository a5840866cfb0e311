"""Texts by which licences are told apart, version by version, as weighted word pairs.

Whole licence texts lie beside this module, each named by its SPDX identifier.
Notices and titles are built from the names under which licences are cited.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import pairwise, product
from pathlib import Path

# Words that notices put in or leave out at will.
FILLERS = ("a", "an", "and", "conditions", "of", "terms", "the")
GNU = {
    "GPL": (["GNU General Public License", "GNU General Public License GPL", "GNU GPL", "GPL"], ["1", "2", "3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Lesser General Public License LGPL", "GNU Library General Public License",
              "GNU LGPL", "LGPL"], ["2", "2.1", "3"]),
    "AGPL": (["GNU Affero General Public License", "GNU Affero General Public License AGPL", "GNU AGPL", "AGPL"], ["3"]),
}
VERSIONED = ["{name} version {v}", "{name} v{v}", "{name} v {v}", "{name} {v}", "{name}v{v}", "version {v} of the {name}",
             "{name} as published by the Free Software Foundation version {v}",
             "{name} as published by the Free Software Foundation either version {v}"]
NAMES = {
    "0BSD": ["0BSD", "BSD Zero Clause"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License v2.0", "Apache License 2.0", "Apache 2.0", "Apache Version 2.0",
                   "Apache Software License Version 2.0", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "BSL-1.0": ["Boost Software License Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0", "Creative Commons CC0", "Creative Commons Zero"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "Eclipse Public License version 2.0"],
    "ISC": ["ISC"],
    "MIT": ["MIT", "Expat"],
    "MIT-0": ["MIT-0", "MIT No Attribution"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
TITLES = [
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "MIT License Copyright"),
    ("MIT", "The MIT License (MIT)"),
    *(("MPL-" + v, f"Mozilla Public License{sign}{v}") for v in ("1.1", "2.0") for sign in (" Version ", " v. ", " v", " ")),
]


def notices() -> Iterator[tuple[str, str]]:
    """(licence, notice): what a file says to be under a licence."""
    for family, (names, versions) in GNU.items():
        for name, v, form in product(names, versions, VERSIONED):
            yield f"{family}-{v if '.' in v else v + '.0'}", "under " + form.format(name=name, v=v)
    for license, names in NAMES.items():
        yield from ((license, f"under {name}") for name in names)
    for (short, name), v in product(CREATIVE_COMMONS.items(), ("2.0", "2.5", "3.0", "4.0")):
        for cited in (f"under CC {short} {v}", f"under CC-{short} {v}", f"Creative Commons {name} {v}", f"Creative Commons {name} License {v}"):
            yield f"CC-{short}-{v}", cited
    yield from TITLES


def words(text: str) -> list[str]:
    return [w for w in re.findall(r"[^\W_]+", text.lower()) if w not in FILLERS]


@cache
def whole_texts() -> tuple[tuple[str, str], ...]:
    folder = Path(__file__).parent / "license_texts"
    return tuple((p.stem, p.read_text("utf-8")) for p in sorted(folder.glob("*.txt")))


def weighted_pairs(texts: list[tuple[str, str]], cited: list[tuple[str, str]]) -> list[tuple]:
    """Rows (template, license, place, pair, weight, total) of all templates.

    ``place`` is where the pair stands in a notice, whose words must follow each
    other, and null in a whole text.  Weights are squared inverse document
    frequencies among the templates, so what a file is given does not depend on
    the other files; ``total`` is their sum over the template.
    """
    models = [(license, [(None, p) for p in dict.fromkeys(pairwise(words(t)))]) for license, t in texts]
    models += [(license, [*enumerate(pairwise(w))]) for license, w in dict.fromkeys((k, tuple(words(t))) for k, t in cited)]
    known = Counter(p for _, found in models for p in {p for _, p in found})
    weight = {p: (math.log((len(models) + 1) / (n + 1)) + 1) ** 2 for p, n in known.items()}
    rows = []
    for n, (license, found) in enumerate(models):
        total = sum(weight[p] for _, p in found)
        rows += [(n, license, place, " ".join(p), weight[p], total) for place, p in found]
    return rows

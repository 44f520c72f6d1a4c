"""Licences of a small made-up tree of files."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from breachboard.llm.licences import LEAST_SIMILARITY, TEMPLATES, distinguishing_terms, find_licences, term_counts

SCHEMA = "path string, text string, licence string"


def test_own_and_inherited(spark):
    rows = {
        "LICENSE": ("Released under the MIT License", "MIT", "LICENSE"),
        "z.py": ("x", "MIT", ""),
        "a/LICENSE": ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache-2.0", "a/LICENSE"),
        "a/b/x.py": (None, "Apache-2.0", "a"),
        "ab/x.py": ("Ask for a license to fish in this lake.", "MIT", ""),
        "a/c/COPYING.txt": ("GNU General Public License, version 3", "GPL-3.0", "a/c/COPYING.txt"),
        "a/c/d/e.c": ("", "GPL-3.0", "a/c"),
        "a/c/own.c": ("/* Licensed under CC BY-NC 4.0. */\nint x;", "CC-BY-NC-4.0", "a/c/own.c"),
        None: ("no path", None, None),
    }
    files = spark.createDataFrame([(p, v[0], "old") for p, v in rows.items()] * 2, SCHEMA)
    got = find_licences(files).collect()
    assert len(got) == 2 * len(rows)
    assert {r.path: (r.licence, r.licence_from) for r in got if r.path} == {p: v[1:] for p, v in rows.items() if p}


def test_identifier_lines(spark):
    lines = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: apache-2.0 */": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "<!-- SPDX-License-Identifier: BSD-2-Clause -->": "BSD-2-Clause",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)\nx": "(MIT OR Apache-2.0)",
        "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: ISC": "MIT AND ISC",
    }
    rows = [("a/LICENSE", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "")]
    files = spark.createDataFrame(rows + [(f"a/{k}.c", f"{line}\nint x;", "") for k, line in enumerate(lines)], SCHEMA)
    got = {r.path: (r.licence, r.licence_from) for r in find_licences(files).collect()}
    assert got.pop("a/LICENSE") == ("GPL-3.0", "a/LICENSE")
    assert got == {f"a/{k}.c": (name, f"a/{k}.c") for k, name in enumerate(lines.values())}


def test_every_template_is_recognised(spark):
    files = spark.createDataFrame([(str(k), f"code\n# {t}\ncode", "") for k, (_, t) in enumerate(TEMPLATES)], SCHEMA)
    got = {int(r.path): r.licence for r in find_licences(files).collect()}
    assert got == {k: name for k, (name, _) in enumerate(TEMPLATES)}
    assert find_licences(files.limit(0)).count() == 0


def test_term_counts(spark):
    words = ["b", "a", "b", "", "c", "b"]
    got = spark.range(1).select(term_counts(F.array(*map(F.lit, words))).alias("n")).first().n
    assert {r.term: r.times for r in got} == Counter(words)


GNU_HEADER = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer.\n"
)
CC_LONG = "This work is licensed under a Creative Commons {} International License."
#: Official headers, titles and statements; none of them is a template word for word.
STATEMENTS = [
    ("GPL-2.0", GNU_HEADER.format("program", "General Public", "2")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public", "2.1")),
    ("LGPL-3.0", "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        BSD_CONDITIONS + "\n3. Neither the name of the University nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause license"),
    ("CC-BY-SA-4.0", CC_LONG.format("Attribution-ShareAlike 4.0")),
    ("CC-BY-ND-4.0", CC_LONG.format("Attribution-NoDerivatives 4.0")),
    ("CC-BY-NC-ND-4.0", CC_LONG.format("Attribution-NonCommercial-NoDerivatives 4.0")),
    ("CC-BY-3.0", "Licensed under CC BY 3.0"),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("Apache-2.0", "# Licensed under the Apache License, Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]


def plain_similarity(statement):
    """The highest TF-IDF cosine to a template with the same distinguishing terms."""
    def terms(text):
        return Counter(re.findall("[a-z0-9]+", text.lower()))

    def weight(term, times):
        return times * (1 + math.log((1 + len(TEMPLATES)) / (1 + sum(term in terms(t) for _, t in TEMPLATES))))

    def unit(text):
        vector = {t: weight(t, n) for t, n in terms(text).items()}
        return {t: w / math.hypot(*vector.values()) for t, w in vector.items()}

    mine = unit(statement)
    fitting = [unit(t) for _, t in TEMPLATES if distinguishing_terms(t) == distinguishing_terms(statement)]
    return max(sum(w * other.get(t, 0) for t, w in mine.items()) for other in fitting)


def test_official_statements(spark):
    files = spark.createDataFrame([(str(k), text, "") for k, (_, text) in enumerate(STATEMENTS)], SCHEMA)
    got = {int(r.path): r for r in find_licences(files).collect()}
    assert {k: r.licence for k, r in got.items()} == {k: name for k, (name, _) in enumerate(STATEMENTS)}
    for k, (_, text) in enumerate(STATEMENTS):
        pieces = {*text.split("\n"), *re.split(r"\n\s*\n", text)}
        assert any(abs(got[k].similarity - plain_similarity(p)) < 1e-5 for p in pieces if re.search(r"\w", p))
        assert got[k].similarity >= LEAST_SIMILARITY

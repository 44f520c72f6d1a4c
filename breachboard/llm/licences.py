"""Finding the licence of every file in a tree of texts.

Licence statements are compared with templates by the cosine of their TF-IDF
vectors; SPDX-License-Identifier lines are read as they are. A file without a statement of its own takes the licence of the nearest
directory above it that holds a licence file. Only SQL functions and joins are
used, and only paths are shuffled, never texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.55
LICENCE_FILES = r"(?i)^(?:licen[cs]e|copying|notice)(?:[._-].*)?$"
#: The expression in a line such as "SPDX-License-Identifier: MIT OR Apache-2.0".
_NAME = r"\(*\w(?:[\w.:-]*\w)?\+?\)*"
IDENTIFIER_LINE = rf"(?i)SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"
CUES = r"(?i)licen[cs]e|permission|redistribut|public domain"

#: Names of the GNU licences and of the Creative Commons ones, by identifier without version.
GNU_LICENCES = {"GPL": "General Public", "LGPL": "Lesser General Public", "AGPL": "Affero General Public"}
CC_LICENCES = {
    "CC-BY": "Attribution",
    "CC-BY-SA": "Attribution-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: What files and licence texts usually say, by SPDX identifier. Other versions of
#: a licence are told by the version that a statement names.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See LICENSE file in the project root for full license information."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *(
        (f"{short}-3.0", text.format(name))
        for short, name in GNU_LICENCES.items()
        for text in (
            "This work is licensed under the GNU {} License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "{} License as published by the Free Software Foundation, either version 3 of the License, or (at "
            "your option) any later version.",
        )
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    *((f"{short}-4.0", f"Licensed under {short.replace('CC-', 'CC ')} 4.0.") for short in CC_LICENCES),
    *(
        (f"{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
        for short, name in CC_LICENCES.items()
    ),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

#: Terms that tell licences of similar wording apart: a statement only goes with
#: templates that have the same ones.
DISTINGUISHING = (
    r"(?i)affero|agpl",
    r"(?i)lesser|lgpl|library general",
    r"(?i)share-?alike|by(?:-nc)?-sa",
    r"(?i)no-?deriv|by(?:-nc)?-nd",
    r"(?i)non-?commercial|by-nc",
    r"(?i)2-clause",
    r"(?i)3-clause",
)
#: Where a statement names its licence's version.
VERSION = (
    r"(?i)(?:version\s+|(?:\b|gpl)v\.?\s?|gpl[- ]|\b(?:by|sa|nc|nd|cc0)\s+"
    r"|(?:attribution|sharealike|noncommercial|noderiv\w*)\s+)(\d(?:\.\d)?)(?!\d)"
)
#: Conditions that follow the ones all BSD licences have.
FURTHER_CONDITIONS = {
    "BSD-4-Clause": r"(?i)all\s+advertising\s+materials\s+mentioning",
    "BSD-3-Clause": r"(?i)neither\s+the\s+names?\s+of",
}


def _terms(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]


def template_weights() -> tuple[dict[str, float], list[dict[str, float]]]:
    """Inverse frequencies of the templates' terms, and unit vectors of templates."""
    counted = [{t: _terms(text).count(t) for t in _terms(text)} for _, text in TEMPLATES]
    rarity = {
        t: rarity_of(sum(t in c for c in counted)) for t in sorted({t for c in counted for t in c})
    }
    vectors = []
    for counts in counted:
        vector = {t: n * rarity[t] for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        vectors.append({t: w / norm for t, w in vector.items()})
    return rarity, vectors


def rarity_of(templates: int) -> float:
    """The inverse frequency of a term that so many templates hold."""
    return math.log((1 + len(TEMPLATES)) / (1 + templates)) + 1


def find_licences(
    files: DataFrame,
    path_column: str = "path",
    text_column: str = "text",
    least_similarity: float = LEAST_SIMILARITY,
) -> DataFrame:
    """The licence of every file, its own or an inherited one.

    ``files`` has a path with ``/`` between directories, and a text. Returns
    all columns of ``files`` but the text, and ``licence`` (an SPDX
    identifier), ``similarity`` (of the statement to its template) and ``licence_from``:
    the path itself or the directory whose licence file decides. They replace
    columns of the same names.

    An SPDX-License-Identifier line decides, with similarity 1, for licences
    without a template too. Its expression is taken without "-only" and
    "-or-later"; those of several lines are joined by AND. Elsewhere, lines
    and paragraphs with words such as "license" are compared, the most
    similar one counts, and equal ones go to the last licence by name. Terms such
    as "Lesser" or "ShareAlike" must agree. Of licences with versions, a statement
    must name one; the first counts. Files
    without text or path, or with no similar statement, inherit; if no
    directory above has a licence file, the three columns are NULL. Repeated
    rows stay.
    """
    own = _best_statement(F.col(text_column))
    added = ("licence", "similarity", "licence_from", text_column)
    path = F.col(path_column)
    seen = files.withColumn("_own", own).select(
        *(F.col(f"`{c}`") for c in files.columns if c not in added),
        F.when(F.col("_own.similarity") >= least_similarity, F.col("_own")).alias("_own"),
        F.coalesce(F.regexp_extract(path, "^(?s:(.*))/", 1), F.lit("")).alias("_folder"),
        F.rlike(F.substring_index(path, "/", -1), F.lit(LICENCE_FILES)).alias("_grants"),
    )
    granted = (
        seen.where("_grants and _own is not null")
        .groupBy(F.col("_folder").alias("above"))
        .agg(F.max("_own").alias("granted"))
    )
    parts = F.split("_folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")
    )
    inherited = (
        seen.select("_folder")
        .distinct()
        .select("_folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(granted, "above")
        .groupBy("_folder")
        .agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("_nearest"))
    )
    licence = F.coalesce("_own", "_nearest.granted")
    return (
        seen.join(inherited, "_folder", "left")
        .withColumn("licence", licence["licence"])
        .withColumn("similarity", licence["similarity"])
        .withColumn(
            "licence_from", F.when(F.col("_own").isNotNull(), path).otherwise(F.col("_nearest.above"))
        )
        .drop("_own", "_folder", "_grants", "_nearest")
    )


def _best_statement(text: Column) -> Column:
    """The licence a text names, else the most similar template of any statement, or NULL."""
    pieces = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n")))
    statements = F.filter(pieces, lambda piece: F.rlike(piece, F.lit(CUES)))
    best = _let(
        F.array_max(F.transform(statements, _most_similar)),
        lambda found: F.when(found["licence"] == "BSD-2-Clause", _with_further_conditions(found, text)).otherwise(found),
    )
    return F.when(F.rlike(text, F.lit(CUES)), F.coalesce(_named_licence(text), best))


def _with_further_conditions(found: Column, text: Column) -> Column:
    """The licence that a text's last conditions make of the shortest BSD licence."""
    licence = found["licence"]
    for name, condition in reversed(FURTHER_CONDITIONS.items()):
        licence = F.when(F.rlike(text, F.lit(condition)), F.lit(name)).otherwise(licence)
    return F.struct(found["similarity"].alias("similarity"), licence.alias("licence"))


def _named_licence(text: Column) -> Column:
    """What the SPDX-License-Identifier lines of a text say, or NULL."""
    known = F.create_map(*(F.lit(x) for name in sorted({n for n, _ in TEMPLATES}) for x in (name.lower(), name)))

    def usual(expression: Column) -> Column:
        short = F.regexp_replace(expression, r"(?i)(?:-only|-or-later|\+)(?=[\s)]|$)", "")
        return F.coalesce(F.element_at(known, F.lower(short)), short)

    def joined(names: Column) -> Column:
        several = F.transform(
            names, lambda n: F.when(F.rlike(n, F.lit(r"(?i)\sOR\s")), F.concat(F.lit("("), n, F.lit(")"))).otherwise(n)
        )
        name = F.when(F.size(names) > 1, F.array_join(several, " AND ")).otherwise(F.get(names, 0))
        return F.when(
            F.size(names) > 0, F.struct(F.lit(1.0).alias("similarity"), name.alias("licence"))
        )

    lines = F.regexp_extract_all(text, F.lit(IDENTIFIER_LINE), F.lit(1))
    return _let(F.array_distinct(F.transform(lines, usual)), joined)


def distinguishing_terms(text: str) -> str:
    """A sign for each distinguishing term, telling whether a text has it."""
    return "".join("+" if re.search(term, text) else "-" for term in DISTINGUISHING)


def _most_similar(statement: Column) -> Column:
    """Similarity and name of the template closest to one statement, or NULL."""
    rarity, vectors = template_weights()
    rarities = F.create_map(*(F.lit(x) for item in rarity.items() for x in item))
    unknown = F.lit(rarity_of(0))
    stated = F.regexp_extract(statement, VERSION, 1)
    version = F.when(F.length(stated) == 1, F.concat(stated, F.lit(".0"))).otherwise(stated)
    terms = F.concat(*(F.when(F.rlike(statement, F.lit(t)), "+").otherwise("-") for t in DISTINGUISHING))

    def compare(seen: Column) -> Column:
        weighted = seen["weighted"]
        norm = F.sqrt(F.aggregate(weighted, F.lit(0.0), lambda s, x: s + x["weight"] * x["weight"]))
        found = []
        for (name, text), vector in zip(TEMPLATES, vectors):
            weights = F.create_map(*(F.lit(x) for item in vector.items() for x in item))
            product = F.aggregate(
                weighted,
                F.lit(0.0),
                lambda s, x: s + x["weight"] * F.coalesce(F.element_at(weights, x["term"]), F.lit(0.0)),
            )
            family = re.sub(r"\d\.\d$", "", name)
            fits = seen["terms"] == distinguishing_terms(text)
            named = F.lit(name)
            if family != name:
                fits &= seen["version"] != ""
                named = F.concat(F.lit(family), seen["version"])
            found.append(
                F.when(fits, F.struct(F.round(product / norm, 6).alias("similarity"), named.alias("licence")))
            )
        return F.array_max(F.array(*found))

    def weigh(counted: Column) -> Column:
        return F.struct(
            counted["term"].alias("term"),
            (counted["times"] * F.coalesce(F.element_at(rarities, counted["term"]), unknown)).alias("weight"),
        )

    words = F.filter(F.split(F.lower(statement), "[^a-z0-9]+"), lambda w: w != "")
    weighted = F.transform(term_counts(words), weigh)
    return _let(F.struct(weighted.alias("weighted"), version.alias("version"), terms.alias("terms")), compare)


def term_counts(words: Column) -> Column:
    """Distinct words with how often each occurs, in time for long texts too."""

    def count(words: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words)),
            lambda k: (k == 0) | ~F.get(words, k).eqNullSafe(F.get(words, k - 1)),
        )
        return _let(
            starts,
            lambda at: F.transform(
                F.slice(at, 1, F.size(at) - 1),
                lambda start, k: F.struct(
                    F.get(words, start).alias("term"), (F.get(at, k + 1) - start).alias("times")
                ),
            ),
        )

    return _let(F.array_sort(words), count)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)

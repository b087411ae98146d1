"""Licences named or quoted in texts, recognised from their sentences.

Texts are normalised (lower case, words and version numbers only). A known sentence counts
where it starts and stops at the end of a sentence or line, and may run over several lines.
Known sentences become identifiers; the identifiers of a text, in order, are
matched against rules, each an ordered list of identifiers. A rule inside a longer
matching rule is not reported.

Everything runs as DataFrame expressions. Rows: null and empty texts have no
licences, repeated rows are kept and get equal results, other columns of the input
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import let

# Sentences of public licence texts and notices, as they are written there.
SENTENCES = {
    "mit-named": ["Released under the MIT License.", "Licensed under the MIT License.",
                  "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
              "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache-2-named": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                        "except in compliance with the License."],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl-3-named": ["This work is licensed under the GNU General Public License, version 3.",
                    "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "gpl-2-named": ["This work is licensed under the GNU General Public License, version 2.",
                    "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "gpl-3-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                    "the License, or (at your option) any later version."],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                     "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission."],
    "cc-by-4-named": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "cc-by-sa-4-named": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "cc-by-nc-4-named": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
}

RULES = [
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-copy"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-2.0", ["gpl-2-named"]),
    ("GPL-3.0", ["gpl-3-grant", "gpl-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC-BY-4.0", ["cc-by-4-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-named"]),
]

#: Ends in a text and the marks that stand for them once it is in lower case: an empty
#: line, white space after a sentence's mark, any other line break.
ENDS = {r"\n\s*\n": " P ", r"(?<=[.!?:;])\s+": " E ", r"\n": " L "}


def normalised(text: Column) -> Column:
    """Lower case with ``ENDS`` marked; letters, digits and dots inside numbers stay, the rest is one space."""
    text = F.lower(text)
    for end, mark in ENDS.items():
        text = F.regexp_replace(text, end, mark)
    text = F.regexp_replace(text, r"(?<![0-9])\.|\.(?![0-9])", " ")
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}.]+", " "))


def known_sentences(documents: DataFrame, sentences: dict[str, list[str]]) -> dict[str, str]:
    """Normalised sentence -> identifier, by the same expression that documents go through."""
    spark = documents.sparkSession
    rows = [(name, part) for name, forms in sentences.items() for part in forms]
    table = spark.createDataFrame(rows, "name string, sentence string")
    sentence = F.trim(F.regexp_replace("sentence", r"\s+", " "))
    return {r["text"]: r["name"] for r in table.select("name", normalised(sentence).alias("text")).collect()}


def sentence_pattern(known: list[str]) -> str:
    """Matches each of ``known`` between two ends of a text.

    Lines may break anywhere inside; a sentence's mark, such as the colon of a tag, only
    where the known sentence has one too. Of sentences that start alike the longest counts.
    """
    forms = [r"(?: [EL])*+ ".join(part.replace(".", r"\.").replace(" ", "(?: L)*+ ") for part in text.split(" E "))
             for text in sorted(known, key=len, reverse=True)]
    return rf"(?:^|[PEL] )({'|'.join(forms)})(?= [PEL]|$)"


def common_parts(texts: list[str], least: int = 7) -> list[str]:
    """A few words such that each text contains one; texts without a long word count whole."""
    left, parts = set(texts), []
    while left:
        words = sorted({w for text in left for w in text.split() if len(w) >= least} or left)
        best = max(words, key=lambda w: sum(w in text for text in left))
        parts.append(best)
        left = {text for text in left if best not in text}
    return parts


def _contains(names: Column, rule: list[str]) -> Column:
    """Whether the rule's identifiers stand in ``names`` one after another."""
    return F.concat(F.lit(" "), F.array_join(names, " "), F.lit(" ")).contains(f" {' '.join(rule)} ")


def _part_of(rule: list[str], other: list[str]) -> bool:
    return rule != other and f" {' '.join(rule)} " in f" {' '.join(other)} "


def find_licences(documents: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """doc_id, sentence_ids, licences for each row of ``documents`` (doc_id, text).

    ``sentence_ids`` are the known sentences in order; ``licences`` the distinct names
    of the rules they satisfy, in alphabetical order. Both are empty arrays where
    nothing is known. ``sentences`` and ``rules`` are small tables of the caller.
    """
    known = known_sentences(documents, sentences)
    plain = {text.replace(" E ", " "): name for text, name in known.items()}
    ids = F.create_map(*(F.lit(x) for pair in plain.items() for x in pair))
    shared = common_parts(list(plain))
    names_one = lambda text: reduce(or_, (F.lower(text).contains(part) for part in shared))
    matches = F.regexp_extract_all(normalised(F.col("text")), F.lit(sentence_pattern(list(known))), F.lit(1))
    named = F.transform(matches, lambda m: F.try_element_at(ids, F.regexp_replace(m, " [EL](?= )", "")))
    found = F.when(names_one(F.col("text")), named)

    def licences(names: Column) -> Column:
        hits = []
        for name, rule in rules:
            longer = [other for _, other in rules if _part_of(rule, other)]
            hit = _contains(names, rule)
            for other in longer:
                hit = hit & ~_contains(names, other)
            hits.append(F.when(hit, F.lit(name)))
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))

    empty = F.array().cast("array<string>")
    return (documents.select("doc_id", let(F.coalesce(found, empty), lambda n: F.struct(
        n.alias("sentence_ids"), F.when(F.size(n) > 0, licences(n)).otherwise(empty).alias("licences"))).alias("x"))
        .select("doc_id", "x.*"))

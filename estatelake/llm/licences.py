"""Recognise licences in texts from the order of known sentences.

A sentence is normalised to its words in lower case and looked up among the sentences of known licences. What a text
says is then a sequence of sentence names, and a licence is there if a rule's names follow one another in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.session import ship_code
from estatelake.sources.tables import read_table

# Sentences of public licences, by name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                    "in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                     "copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "cc0-title": "CC0 1.0 Universal",
    "reserved": "All rights reserved",
}
# Licence and the sentences that stand for it, in this order. Earlier rules win where several start at one sentence.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]), ("Apache-2.0", ["apache-grant", "apache-copy"]), ("Apache-2.0", ["apache-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-names"]), ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]), ("MPL-2.0", ["mpl-grant"]), ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]), ("Unlicense", ["unlicense-grant"]), ("CC0-1.0", ["cc0-title"]), ("proprietary", ["reserved"]),
]
# How notices call the licences, by SPDX identifier.
TITLES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Unlicense": ["Unlicense"], "0BSD": ["Zero-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"], "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICES = ["Released under", "Licensed under", "Distributed under", "Available under", "This work is licensed under",
           "This project is licensed under", "This software is licensed under", "This software is released under"]
for licence, titles in TITLES.items():
    said = {f"{notice} {the}{title}" for notice in NOTICES for the in ("", "the ") for title in titles}
    for number, sentence in enumerate(sorted(said | {f"SPDX-License-Identifier: {licence}"})):
        SENTENCES[f"{licence} notice {number}"] = sentence
        RULES.append((licence, [f"{licence} notice {number}"]))
# The GNU licences share one wording; "only" where no later version is allowed.
for kind, version, licence in (("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"),
                               ("Lesser ", "3", "LGPL-3.0"), ("Affero ", "3", "AGPL-3.0")):
    SENTENCES[f"SPDX {licence}-or-later"] = f"SPDX-License-Identifier: {licence}-or-later"
    RULES.append((f"{licence}-or-later", [f"SPDX {licence}-or-later"]))
    for what in ("program", "library", "software"):
        grant = (f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
                 "General Public License as published by the Free Software Foundation, ")
        name = f"{licence} {what}"
        SENTENCES[f"{name} later"] = f"{grant}either version {version} of the License, or (at your option) any later version"
        SENTENCES[f"{name} only"] = f"{grant}version {version} of the License"
        RULES += [(f"{licence}-or-later", [f"{name} later", "gpl-warranty"]), (f"{licence}-or-later", [f"{name} later"]),
                  (f"{licence}-only", [f"{name} only", "gpl-warranty"]), (f"{licence}-only", [f"{name} only"])]
# One of these is in each of SENTENCES, so texts without any need no closer look.
SIGNS = re.compile(r"licen[sc]e|permission|redistribut|rights\s+reserved|warranty|public\s+domain|cc0|"
                   r"(?:released|available|distributed)\s+under", re.I)
WORD = re.compile(r"\w+(?:\.\d+)*")
FOUND = T.ArrayType(T.StructType([T.StructField("licence", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def normalised(sentence: str) -> list[str]:
    """Words in lower case and American spelling, without punctuation."""
    return WORD.findall(sentence.lower().replace("licence", "license"))


NAMES = {" ".join(normalised(text)): name for name, text in SENTENCES.items()}
LONGEST = max(len(x.split()) for x in NAMES)
RULES_FROM = {first: [rule for rule in RULES if rule[1][0] == first] for first in {names[0] for _, names in RULES}}


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Name, start and end of the known sentences of a text, in order.

    A sentence may run over lines and hold full stops (as in version numbers), so from each place where one can begin
    the longest run of pieces that is known counts.
    """
    pieces, at = [], 0
    for cut in re.finditer(r"(?<=[.:;!?])\s+|\n", text):
        pieces.append((at, cut.start()))
        at = cut.end()
    pieces = [(a, b, normalised(text[a:b])) for a, b in [*pieces, (at, len(text))]]
    out, i = [], 0
    while i < len(pieces):
        words, best = [], None
        for j in range(i, len(pieces)):
            words += pieces[j][2]
            if len(words) > LONGEST:
                break
            if name := NAMES.get(" ".join(words)):
                best = (j, name)
        if best and pieces[i][2]:
            out.append((best[1], pieces[i][0], pieces[best[0]][1]))
            i = best[0]
        i += 1
    return out


def licences_in(text: str) -> list[dict]:
    if not SIGNS.search(text):
        return []
    said, out, i = known_sentences(text), [], 0
    while i < len(said):
        for licence, names in RULES_FROM.get(said[i][0], []):
            if [x[0] for x in said[i : i + len(names)]] == names:
                out.append({"licence": licence, "start": said[i][1], "end": said[i + len(names) - 1][2]})
                i += len(names) - 1
                break
        i += 1
    return out


def find_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``licences`` to ``docs``: the licences that each text states, in order, with their place in characters.

    Case, punctuation and line breaks don't matter. Null and empty texts state none. Every row is read by itself.
    """
    ship_code()
    if "licences" in docs.columns:
        raise ValueError("the input already has a column named licences")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [licences_in(x.as_py() or "") for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "licences"])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         F.col(text_column).cast("string").alias("text"))
    return packed.mapInArrow(read, T.StructType([packed.schema["row"], T.StructField("licences", FOUND)])).select(
        "row.*", "licences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document states, with its place."""
    found = find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licences").alias("found")).select("doc_id", "found.*")

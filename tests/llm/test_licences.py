from estatelake.llm.licences import RULES, SENTENCES, SIGNS, find_licences
from tests.llm.helpers import docs


def test_every_sentence_has_a_sign_and_a_rule():
    assert all(SIGNS.search(s) for s in SENTENCES.values())
    assert {n for _, names in RULES for n in names} == set(SENTENCES)


def test_usual_notices(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it\n * under the terms of the GNU {}General Public "
           "License as published by\n * the Free Software Foundation; {}.")
    later = "either version {} of the License, or\n * (at your option) any later version"
    texts = {
        "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "MPL-2.0",
        gnu.format("library", "Lesser ", later.format("2.1")): "LGPL-2.1-or-later",
        gnu.format("program", "", later.format("2")): "GPL-2.0-or-later",
        gnu.format("program", "", "version 2 of the License"): "GPL-2.0-only",
        gnu.format("program", "Affero ", later.format("3")): "AGPL-3.0-or-later",
        SENTENCES["isc-grant"].replace(" and this", "\nand this") + ".": "ISC",
        "CC0 1.0 Universal": "CC0-1.0",
        "code\n// SPDX-License-Identifier: BSD-3-Clause\ncode": "BSD-3-Clause",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        "Released under the MIT licence.": "MIT",
        "All rights\n  reserved.": "proprietary",
    }
    out = find_licences(docs(spark, list(texts))).orderBy("doc_id").collect()
    assert [[x.licence for x in r.licences] for r in out] == [[x] for x in texts.values()]


def test_repeated_rows_and_empty_table(spark):
    twice = docs(spark, ["CC0 1.0 Universal"])
    assert [len(r.licences) for r in find_licences(twice.union(twice)).collect()] == [1, 1]
    assert find_licences(docs(spark, [])).collect() == []


def test_rules_in_order(spark):
    mit = SENTENCES["mit-grant"] + ":\n\n" + SENTENCES["mit-condition"].replace(" copies", "\ncopies") + "."
    texts = [f"Some text.\n{mit}\nMore.", SENTENCES["mit-condition"] + ". " + SENTENCES["mit-grant"] + ".",
             "x.\nReleased under the MIT Licence.\nAll rights\nreserved.", "licensed under cc by-nc 4.0!", None, "",
             SENTENCES["bsd-grant"] + ":\n" + SENTENCES["bsd-source"] + ".", "The MIT licence is short."]
    out = [[x.licence for x in r.licences] for r in find_licences(docs(spark, texts)).collect()]
    assert out == [["MIT"], [], ["MIT", "proprietary"], ["CC-BY-NC-4.0"], [], [], ["BSD-2-Clause"], []]
    found = find_licences(docs(spark, texts)).collect()[2].licences[0]
    assert texts[2][found.start:found.end] == "Released under the MIT Licence."

"""License phrases equal a plain word scan; surer signatures suppress those inside them."""

from __future__ import annotations

import re

import pytest

from trendlines.llm import jobs, licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_scan(text: str | None) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "sf0.01"])
def test_phrases_equal_a_plain_scan(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    key = lambda r: (r[0] is None, r[0] or 0, str(r[1:]))
    want = sorted(((r["doc_id"], *plain_scan(r["text"])) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()), key=key)
    rows = jobs.license_labels(spark, folder).collect()
    got = sorted(((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows), key=key)
    assert got == want
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in rows)


def _labels(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["labels"] for r in licenses.scan(docs).orderBy("doc_id").collect()]


def test_rules_and_suppression(spark):
    assert _labels(
        spark,
        "// SPDX-License-Identifier: Apache-2.0",
        "Licensed under the GNU Affero General\nPublic License, version 3",
        "GNU General Public License, version 2. or gnu-general-public-license",
        "the MIT-license; and cc.by, KK mit licenses",
        "an unrelated text about apaches", "", None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ) == ["apache-2.0", "agpl-3.0", "gpl,gpl-2.0", "cc-by,mit", "", "", "", "mit"]


def test_rules_match_without_general_words(spark):
    assert _labels(spark, "Distributed under the 3-clause BSD terms.", "see https://mozilla.org/MPL/2.0/", "creativecommons.org/publicdomain/zero/1.0/",
                   "Altered source versions must be plainly marked") == ["bsd-3-clause", "mpl-2.0", "cc0-1.0", "zlib"]


def test_names_broken_over_lines(spark):
    assert _labels(spark, "GNU General\nPublic License, version 3", "# Server Side\n# Public License") == ["gpl,gpl-3.0", "sspl-1.0"]


def test_every_rule_is_reached_by_its_words():
    made = licenses.rules()
    assert len(made) > 200 and len({r.pattern for r in made}) == len(made)
    for rule in made:
        assert re.fullmatch("[a-z0-9]+", rule.word) and re.fullmatch("( [a-z0-9]+)+ ?", rule.phrase) and rule.word in rule.phrase.split(), rule


WARRANTY = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice in the documentation
and/or other materials provided with the distribution.
"""
BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
ISC = "Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted"
FSF = "as published by\n * the Free Software Foundation; either version"


@pytest.mark.parametrize("text, labels", [
    ("Lesser General Public License version 2", "lgpl-2.1"),
    ("GNU Library General Public License, version 2", "lgpl-2.0"),
    (f"under the terms of the GNU Lesser General Public License {FSF} 2.1 of the License, or (at your option) any later version", "lgpl-2.1"),
    (f"under the terms of the GNU General Public License {FSF} 2 of the License", "gpl,gpl-2.0"),
    ("the GNU Lesser General Public License", "lgpl"),
    (f"{MIT}, subject to the following conditions: {WARRANTY}", "mit"),
    (f"{BSD}{BSD_END}", "bsd-2-clause"),
    (f"{BSD}3. Neither the name of the copyright holder nor the names of its contributors may be used. {BSD_END}", "bsd-3-clause"),
    (f"{ISC}, provided that the above\n# copyright notice and this permission notice appear in all copies.", "isc"),
    (f"{ISC}.\n\n{WARRANTY}", "0bsd"),
    ("We may change license terms later.", ""),
    ("reciprocal grants between states", ""),
    ("We permit access to what is open, just as the public terms say.", ""),
])
def test_real_notices_and_plain_words(spark, text, labels):
    assert _labels(spark, text) == [labels]


def test_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0

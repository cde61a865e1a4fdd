"""Quality rules and licence scans against plain Python versions."""
import re

import pytest

from hiresight.llm.licences import SENTENCES, find_licences
from hiresight.llm.quality_rules import apply_quality_rules

PROSE = "The town lies on a river and has a small harbour, which is closed in winter."
# made up for the test
TEXTS = [
    None, "", " \n\t\n ", "one", "a b c d e", PROSE, f"{PROSE}\n{PROSE}\n{PROSE}", "it " * 40,
    "a b c d e f a b c d e g h i j k l m n o p", f"Home | News | Sport | Weather\n{PROSE}",
    "Home | News | Sport | Weather | Travel | Jobs | Cars | Homes | Maps | More | Help", "BUY!! NOW!! " * 8 + "x y z",
    f"{PROSE}\nWe use cookies to improve this site.", "x\x0by\x0cz\rq é🙂 <#*|>", "\n".join(["same line", "same line ", "same line"] * 4),
    " ".join(str(i % 997) for i in range(3000)),
]


def measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 1000 else {
        w: sum(1 for _ in g) for w, g in _grouped(windows)}
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def _grouped(windows):
    from itertools import groupby
    return groupby(sorted(windows))


def test_measures_equal_a_plain_count(documents):
    docs = documents(list(enumerate(TEXTS)))
    found = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), text
        assert r.kept is False or not r.base_failed


@pytest.mark.parametrize(("text", "kept", "clean"), [
    (PROSE, True, PROSE),
    (f"Home | News | Sport | Weather\n{PROSE}", True, PROSE),
    (f"{PROSE}\nWe use cookies to improve this site.\n\n", True, f"{PROSE}\n\n"),
    ("\n".join(["BUY!! NOW!! IT!! IS!! CHEAP!! AND!! GOOD!! FOR!! YOU!! TOO!!", "Yes, it is."]), False, "Yes, it is."),
])
def test_failed_lines_go_and_documents_of_them_are_rejected(documents, text, kept, clean):
    row = apply_quality_rules(documents([(1, text)])).first()
    assert (row.kept, row.clean_text) == (kept, clean)


def test_clean_short_lines_stay(documents):
    # made up for the test
    clean = ["« Oui », dit-il.", "Viens ! »", "« Oui » et « non » ou rien", "## History", "• Two eggs", "Really?!", "**Note** it **well**",
             "The court held that the privacy policy of the shop did not bind its guests.", "a → b"]
    noise = ["Home » News » Sport", "Home|News|Sport", "BUY!! NOW!!", "Privacy policy | Terms of use", "Read our privacy policy",
             "We use cookies to give you the best experience on our site.", "the$$$ town*** is###"]
    row = apply_quality_rules(documents([(1, "\n".join([PROSE, PROSE[4:], *clean, *noise]))])).first()
    assert row.clean_text.split("\n") == [PROSE, PROSE[4:], *clean]


def test_licences_follow_the_longest_rule(documents):
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\n"
              "you may not use this file except in compliance with the License.\n"
              "You may obtain a copy of the License at:")
    rows = [(1, f"{PROSE}\n{apache}"), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, f"{PROSE} All rights reserved."), (4, f"The licence of the pub was lost. {PROSE}"), (5, None), (6, ""),
            (7, "Released under the MIT License.\nAll rights reserved.\nReleased under the MIT License.")]
    found = {r.doc_id: r.licences for r in find_licences(documents(rows)).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["GPL-3.0"], 3: ["all rights reserved"], 4: [], 5: [], 6: [],
                     7: ["MIT", "all rights reserved"]}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
BSD_2 = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
BSD_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED."""
GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""


def test_standard_texts_and_notices(documents):
    cases = [
        (MIT, ["MIT"]), (f"MIT License\n\nCopyright (c) A. Person\n{MIT}", ["MIT"]), (MIT.replace("\n", " "), ["MIT"]),
        ("\n".join(f" * {x}" for x in MIT.split("\n")), ["MIT"]),
        (BSD_2 + BSD_AS_IS, ["BSD-2-Clause"]), (BSD_2 + BSD_NAMES + BSD_AS_IS, ["BSD-3-Clause"]),
        (GPL.format(";", ";", 2), ["GPL-2.0"]), (GPL.format(":", ",", 3), ["GPL-3.0"]),
        (GPL.format(":", ",", 3).replace("General", "Affero General"), ["AGPL-3.0"]),
        (GPL.format(";", ";", "2.1").replace("General", "Lesser General"), ["LGPL-2.1"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0"]), (APACHE, ["Apache-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.", ["CC-BY-SA-4.0"]),
        ("A title\nReleased under the MIT Licence\nAnother line", ["MIT"]),
    ]
    found = {r.doc_id: r.licences for r in find_licences(documents([(i, t) for i, (t, _) in enumerate(cases)])).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_every_known_sentence_is_found_in_each_wording(documents):
    wordings = ["Licensed under ", "This work is released under the ", "Published under ", "The text is available under the terms of the ",
                "Distributed under the "]
    cases = [(s.replace("licensed under ", w), i) for s, i in SENTENCES.items()
             for w in (wordings if s.startswith("licensed under ") else [""])]
    found = {r.doc_id: r.licence_sentences for r in find_licences(
        documents([(k, f"{PROSE}\n{s.capitalize()}.") for k, (s, _) in enumerate(cases)])).collect()}
    assert found == {k: [i] for k, (_, i) in enumerate(cases)}


def test_empty_tables_stay_empty(documents):
    assert apply_quality_rules(documents([])).count() == find_licences(documents([])).count() == 0

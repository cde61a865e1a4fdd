"""Find the licences that documents state, sentence by sentence.

Texts are cut into sentences, across wrapped lines, which are normalised and looked
up among known licence sentences. What remains of a document is a short sequence of sentence
identifiers; ordered rules turn it into licences, and a rule uses up the
sentences that it matched, so that a full licence text is not reported again
under the parts it shares with others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.text_columns import given

#: Known licence sentences, normalised: lower case, runs of other characters than
#: letters and digits as one space, every wording of a grant as "licensed under", and
#: "x" for the parties that a licence names.
SENTENCES = {
    "licensed under apache license version 2 0": "apache-2",
    "licensed under apache license version 2 0 the license": "apache-2",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "licensed under mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies": "mit-notice",
    "the software is provided as is without warranty of any kind": "as-is",
    "licensed under gnu general public license version 3": "gpl-3",
    "licensed under gnu general public license version 2": "gpl-2",
    "licensed under gnu lesser general public license version 3": "lgpl-3",
    "licensed under gnu affero general public license version 3": "agpl-3",
    "licensed under mozilla public license version 2 0": "mpl-2",
    "licensed under bsd 3 clause license": "bsd-3",
    "licensed under bsd 2 clause license": "bsd-2",
    "redistribution and use in source and binary forms are permitted": "bsd-grant",
    "licensed under cc0 1 0": "cc0",
    "licensed under cc by 4 0": "cc-by-4",
    "licensed under cc by sa 4 0": "cc-by-sa-4",
    "licensed under cc by nc 4 0": "cc-by-nc-4",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4",
    "licensed under cc by nd 4 0": "cc-by-nd-4",
    "this work is in the public domain": "public-domain",
    "all rights reserved": "reserved",
    # Apache
    "apache license version 2 0 january 2004": "apache-title",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-title",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "apache-copy",
    "you may obtain a copy of the license at https www apache org licenses license 2 0": "apache-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache-warranty",
    # MIT
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    # BSD
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of x nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission": "bsd-names",
    "this software is provided by x as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed": "as-is",
    # ISC, zlib, Boost, Unlicense
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "licensed under boost software license version 1 0": "boost",
    "this is free and unencumbered software released into the public domain": "unlicense",
    # Mozilla
    "mozilla public license version 2 0": "mpl-2",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "cc0 1 0 universal": "cc0",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd-4",
}
_GNU = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license",
        "agpl": "gnu affero general public license"}
_TITLES = {"gpl-2": "version 2 june 1991", "gpl-3": "version 3 29 june 2007", "lgpl-2.1": "version 2 1 february 1999",
           "lgpl-3": "version 3 29 june 2007", "agpl-3": "version 3 19 november 2007"}
for _id, _date in _TITLES.items():
    _kind, _version = _id.split("-")
    _name, _number = _GNU[_kind], "version " + _version.replace(".", " ")
    _terms = f"you can redistribute it and or modify it under the terms of the {_name}"
    _later = f"either {_number} of the license or at your option any later version"
    SENTENCES |= {
        f"{_name} {_date}": _id, f"licensed under {_name} {_number}": _id,
        f"licensed under {_name} {_number} or later": _id,
        f"{_terms} as published by the free software foundation": f"{_kind}-terms", _later: f"version-{_version}",
        f"{_terms} as published by the free software foundation {_later}": _id,
        f"{_terms} as published by the free software foundation {_number} of the license": _id,
        f"{_terms} {_number} as published by the free software foundation": _id,
    }
for _id in ("by", "by sa", "by nc", "by nc sa", "by nd", "by nc nd"):
    _name = _id.replace("by", "attribution").replace("nc", "noncommercial").replace("sa", "sharealike").replace("nd", "noderivatives")
    SENTENCES |= {f"licensed under creative commons {_name} 4 0 international{end}": f"cc-{_id.replace(' ', '-')}-4"
                  for end in ("", " license")}

#: Sequences of sentence identifiers, longest first, and the licence that each one states.
RULES = [
    *[(f"{start}bsd-grant bsd-source bsd-binary{end}", name) for start in ("reserved ", "")
      for end, name in ((" bsd-names as-is", "BSD-3-Clause"), (" bsd-names", "BSD-3-Clause"),
                        (" as-is", "BSD-2-Clause"), ("", "BSD-2-Clause"))],
    ("mit mit-grant mit-notice as-is", "MIT"),
    ("apache-2 apache-use apache-copy", "Apache-2.0"),
    ("mit-grant mit-notice as-is", "MIT"),
    ("reserved bsd-grant as-is", "BSD"),
    ("apache-2 apache-use", "Apache-2.0"),
    ("mit mit-grant", "MIT"),
    ("bsd-grant as-is", "BSD"),
    ("gpl-terms version-2", "GPL-2.0"),
    ("gpl-terms version-3", "GPL-3.0"),
    ("lgpl-terms version-2.1", "LGPL-2.1"),
    ("lgpl-terms version-3", "LGPL-3.0"),
    ("agpl-terms version-3", "AGPL-3.0"),
    ("apache-2", "Apache-2.0"),
    ("apache-title", "Apache-2.0"),
    ("mit-grant", "MIT"),
    ("mit", "MIT"),
    ("gpl-3", "GPL-3.0"),
    ("gpl-2", "GPL-2.0"),
    ("lgpl-2.1", "LGPL-2.1"),
    ("lgpl-3", "LGPL-3.0"),
    ("agpl-3", "AGPL-3.0"),
    ("mpl-2", "MPL-2.0"),
    ("bsd-3", "BSD-3-Clause"),
    ("bsd-2", "BSD-2-Clause"),
    ("bsd-grant", "BSD"),
    ("cc0", "CC0-1.0"),
    ("cc-by-4", "CC-BY-4.0"),
    ("cc-by-sa-4", "CC-BY-SA-4.0"),
    ("cc-by-nc-4", "CC-BY-NC-4.0"),
    ("cc-by-nc-sa-4", "CC-BY-NC-SA-4.0"),
    ("cc-by-nd-4", "CC-BY-ND-4.0"),
    ("cc-by-nc-nd-4", "CC-BY-NC-ND-4.0"),
    ("isc-grant", "ISC"),
    ("zlib-grant", "Zlib"),
    ("boost", "BSL-1.0"),
    ("unlicense", "Unlicense"),
    ("public-domain", "public domain"),
    ("reserved", "all rights reserved"),
]

GRANTED = "(?:released|licensed|distributed|available|published) under"
GRANT = (r"^(?:this |the )?(?:work|software|program|file|text|document|project|code|content)? ?(?:is |are )?"
         rf"{GRANTED} (?:the )?(?:terms of )?(?:the |a )?")
#: Where a licence names its parties.
PARTIES = r"^(neither the name of|this software is provided by) .*? (nor the names of|as is and any) "


def _beginnings(words: int = 9) -> str:
    """A pattern for the first words of every known sentence, as they stand in texts."""
    first = {" ".join(x.split(" x ")[0].split()[:words]) for x in SENTENCES if not x.startswith("licensed under ")}
    return "|".join([GRANTED, *sorted(first)]).replace(" ", r"[^\p{L}\p{N}]+")


#: Every known sentence holds one of these, in each wording of a grant.
TRIGGERS = f"(?i)(?:{_beginnings()})"
#: Ends of sentences and paragraphs; lines without a letter or digit part paragraphs.
ENDS = r"\n[^\p{L}\p{N}\n]*\n|(?<=[.!?;:])(?<!\b[vV]\.)\s+"
#: Line ends before a known sentence.
STARTS = rf"\n(?=[^\p{{L}}\n]*(?i:(?:(?:this|the) \w+ (?:is|are) )?(?:{_beginnings()})))"


def normalised(sentence: Column) -> Column:
    """A sentence in the form in which ``SENTENCES`` holds it."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    plain = F.regexp_replace(F.regexp_replace(plain, r"^\d (?=\p{L})", ""), r"\blicence\b", "license")
    return F.regexp_replace(F.regexp_replace(plain, GRANT, "licensed under "), PARTIES, "$1 x $2 ")


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licence_sentences`` (identifiers in text order) and ``licences``
    (in the order of the rules, each once); columns of these names are replaced.

    Null and empty texts, and texts without a known sentence, get empty arrays.
    Every row is judged by itself.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")

    def whole_or(parts: Callable[[Column], Column]) -> Callable[[Column], Column]:
        """The identifier of a wrapped sentence, or else those of its parts."""
        return lambda s: given(known[normalised(s)], lambda i: F.when(i.isNotNull(), F.array(i)).when(
            F.contains(s, F.lit("\n")), parts(s)).otherwise(none))

    def lines(s: Column) -> Column:
        return F.filter(F.transform(F.split(s, "\n"), lambda x: known[normalised(x)]), lambda i: i.isNotNull())

    def sentences(s: Column) -> Column:
        return F.flatten(F.transform(F.split(s, STARTS), whole_or(lines)))

    stated = F.filter(F.split(text, ENDS), lambda s: s.rlike(TRIGGERS))
    found = F.flatten(F.transform(stated, whole_or(sentences)))
    rules = F.array(*[F.struct(F.lit(f" {s} ").alias("seq"), F.lit(name).alias("name")) for s, name in RULES])

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["seq"])
        return F.struct(F.when(hit, F.replace(state["left"], rule["seq"], F.lit("  "))).otherwise(state["left"]).alias("left"),
                        F.when(hit, F.array_union(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"))

    def matched(ids: Column) -> Column:
        start = F.struct(F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" ")).alias("left"), none.alias("names"))
        return F.when(F.size(ids) == 0, none).otherwise(F.aggregate(rules, start, apply, lambda s: s["names"]))

    ids = F.when(text.rlike(TRIGGERS), found).otherwise(none)
    return (docs.withColumn("licence_sentences", ids)
            .withColumn("licences", given(F.col("licence_sentences"), matched)))

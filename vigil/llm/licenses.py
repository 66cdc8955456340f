"""Licences named in documents, recognised sentence by sentence, in DataFrame functions only.

Texts are normalised (lower case, letters and digits only, single spaces) but keep
the places where a line or a sentence ends.  A known sentence counts where it runs
from one such place to another, over any number of lines, so titles and copyright
lines without a full stop may stand before it.  Known sentences become identifiers,
and ordered rules over these identifiers name the licence.  Sentences between them
do not matter.

Null and empty texts name no licence.  Every row gives one row, repeated ones
too, and licences appear in the order of the text, as often as they are stated.
An empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence notices, normalised.
SENTENCES = {
    "licensed under the apache license version 2 0 the license": "ApacheTwo",
    "licensed under cc by 4 0": "CcBy",
    "licensed under cc by sa 4 0": "CcBySa",
    "licensed under cc by nc 4 0": "CcByNc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MplTwo",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "IscGrant",
    "this is free and unencumbered software released into the public domain": "Unlicensed",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "MitGrant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "MitNotice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "BsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "BsdBinary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "BsdNames",
}

# Names in statements like "released under the MIT License": identifier and licence.
NAMED = {
    "mit license": ("MitNamed", "MIT"),
    "apache license version 2 0": ("ApacheTwo", "Apache-2.0"),
    "apache license 2 0": ("ApacheTwo", "Apache-2.0"),
    "apache 2 0 license": ("ApacheTwo", "Apache-2.0"),
    "bsd 2 clause license": ("BsdTwoNamed", "BSD-2-Clause"),
    "bsd 3 clause license": ("BsdThreeNamed", "BSD-3-Clause"),
    "isc license": ("IscNamed", "ISC"),
    "mozilla public license 2 0": ("MplTwoNamed", "MPL-2.0"),
    "mozilla public license version 2 0": ("MplTwoNamed", "MPL-2.0"),
    "gnu general public license version 2": ("GplTwoNamed", "GPL-2.0-only"),
    "gnu general public license version 3": ("GplThreeNamed", "GPL-3.0-only"),
    "gnu lesser general public license version 3": ("LgplThreeNamed", "LGPL-3.0-only"),
    "gnu affero general public license version 3": ("AgplThreeNamed", "AGPL-3.0-only"),
}
SENTENCES |= {f"{verb} under the {name}": identifier for name, (identifier, _) in NAMED.items()
              for verb in ("licensed", "released", "distributed")}

# The GNU licences share one notice: what is licensed, the licence, its version, identifier and licence name.
GNU_NOTICES = [
    ("program", "general", "2", "GplTwoOrLater", "GPL-2.0-or-later"),
    ("program", "general", "3", "GplThreeOrLater", "GPL-3.0-or-later"),
    ("library", "lesser general", "2 1", "LgplTwoOrLater", "LGPL-2.1-or-later"),
    ("library", "lesser general", "3", "LgplThreeOrLater", "LGPL-3.0-or-later"),
    ("program", "affero general", "3", "AgplThreeOrLater", "AGPL-3.0-or-later"),
]
SENTENCES |= {
    f"this {what} is free software you can redistribute it and or modify it under the terms of the gnu {kind} public "
    f"license as published by the free software foundation either version {version} of the license or at your option "
    "any later version": identifier for what, kind, version, identifier, _ in GNU_NOTICES}

# Licences that source files name in a line "SPDX-License-Identifier: ...".
SPDX = ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
        "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
        "AGPL-3.0-only", "AGPL-3.0-or-later", "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
SENTENCES |= {f"spdx license identifier {re.sub('[^a-z0-9]', ' ', name.lower())}": f"Spdx {name}" for name in SPDX}

# Licence for each run of identifiers; of rules that start at one sentence the first wins.
RULES = [
    (("BsdGrant", "BsdSource", "BsdBinary", "BsdNames"), "BSD-3-Clause"),
    (("BsdGrant", "BsdSource", "BsdBinary"), "BSD-2-Clause"),
    (("MitGrant", "MitNotice"), "MIT"),
    (("CcBy",), "CC-BY-4.0"),
    (("CcBySa",), "CC-BY-SA-4.0"),
    (("CcByNc",), "CC-BY-NC-4.0"),
    (("MplTwo",), "MPL-2.0"),
    (("IscGrant",), "ISC"),
    (("Unlicensed",), "Unlicense"),
    *[((identifier,), licence) for identifier, licence in dict.fromkeys(NAMED.values())],
    *[((identifier,), licence) for *_, identifier, licence in GNU_NOTICES],
    *[((f"Spdx {name}",), name) for name in SPDX],
]

SUBJECT = r"(?:this [a-z]+ is )?"  # may stand before a known sentence
SENTENCE_END = r"[.!?:;]+(?=\s|$)"


def telling_words(sentences: dict[str, str]) -> list[str]:
    """A few words of which every known sentence has one; a text without them needs no closer look."""
    left, out = set(sentences), []
    while left:
        words = sorted({word for sentence in left for word in sentence.split()})
        out.append(max(words, key=lambda word: (len(word) > 5, sum(word in s for s in left), len(word))))
        left = {sentence for sentence in left if out[-1] not in sentence}
    return out


def known_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences, in order; a sentence may fill a line or run over several."""
    names = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])
    worth = reduce(or_, (F.contains(F.lower(text), F.lit(word)) for word in telling_words(sentences)))
    ended = F.regexp_replace(F.lower(F.when(worth, text).otherwise("")), SENTENCE_END, "\n")
    normal = F.regexp_replace(F.regexp_replace(ended, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    known = "|".join(s.replace(" ", r"[ \n]") for s in sorted(sentences, key=len, reverse=True))
    found = F.regexp_extract_all(F.concat(F.lit("\n"), F.trim(normal)), F.lit(rf"\n{SUBJECT}({known})(?=\n|\z)"), F.lit(1))
    return F.transform(found, lambda s: names[F.translate(s, "\n", " ")])


def find_licenses(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[tuple[str, ...], str]] | None = None) -> DataFrame:
    """One row per document: doc_id, licenses and the identifiers of its licence sentences."""
    sentences, rules = sentences or SENTENCES, rules or RULES
    runs = {"".join(f"<{name}>" for name in names): licence for names, licence in rules}
    names = F.create_map(*[F.lit(x) for pair in runs.items() for x in pair])
    found = docs.select("doc_id", known_sentences(F.col("text"), sentences).alias("sentences"))
    sequence = F.array_join(F.transform("sentences", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
    matched = F.regexp_extract_all(sequence, F.lit("|".join(map(re.escape, runs))), F.lit(0))
    return found.select("doc_id", F.transform(matched, lambda run: names[run]).alias("licenses"), "sentences")

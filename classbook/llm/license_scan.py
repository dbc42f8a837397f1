"""Licence notices in texts: known sentences first, then ordered rules over the sequence of known sentences.

Everything runs as Spark SQL functions. A sentence is compared by its letters, digits and dots alone, in lower case, so
that it may be wrapped over several lines and stand in a comment of any programming language.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

#: The sentences of common licence notices, normalised and cut where SENTENCE_END cuts texts, under the identifiers that
#: the rules use.
SENTENCES = {
    "apache-line": ["licensed under the apache license version 2.0", "released under the apache license version 2.0",
                    "this work is licensed under the apache license version 2.0", "licensed under the apache license version 2.0 the license"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at"],
    "apache-as-is": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "mit-line": ["released under the mit license", "licensed under the mit license", "this work is licensed under the mit license", "this project is licensed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "gpl3-line": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3",
                  "released under the gnu general public license version 3"],
    "gpl2-line": ["this work is licensed under the gnu general public license version 2", "licensed under the gnu general public license version 2",
                  "released under the gnu general public license version 2"],
    "gpl-terms": ["you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"],
    "lgpl-terms": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"],
    "agpl-terms": ["you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"],
    "gpl2-terms": ["you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation"],
    "2-or-later": ["either version 2 of the license or at your option any later version"],
    "2.1-or-later": ["either version 2.1 of the license or at your option any later version"],
    "3-or-later": ["either version 3 of the license or at your option any later version"],
    "bsd-terms": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-endorse": ["nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "mpl-line": ["this source code form is subject to the terms of the mozilla public license v. 2.0"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "cc-by-nc": ["licensed under cc by nc 4.0", "this work is licensed under cc by nc 4.0", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4.0", "this work is licensed under cc by sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc-by": ["licensed under cc by 4.0", "this work is licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
}

#: Licence, then the sentences that state it in this order. The first rule of the list that fits a place wins there.
RULES = [
    ("Apache-2.0", ["apache-line", "apache-comply", "apache-copy", "apache-as-is"]),
    ("Apache-2.0", ["apache-line", "apache-comply"]),
    ("Apache-2.0", ["apache-line"]),
    ("Apache-2.0", ["apache-comply", "apache-copy", "apache-as-is"]),
    ("Apache-2.0", ["apache-comply", "apache-as-is"]),
    ("MIT", ["mit-line", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-line"]),
    ("GPL-3.0-or-later", ["gpl-terms", "3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-terms", "2-or-later"]),
    ("GPL-2.0-only", ["gpl2-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "2.1-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "3-or-later"]),
    ("GPL-3.0-only", ["gpl3-line"]),
    ("GPL-2.0-only", ["gpl2-line"]),
    ("BSD-3-Clause", ["bsd-terms", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-terms"]),
    ("MPL-2.0", ["mpl-line"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
]

def _openings(least_words: int) -> str:
    """A pattern of the first three words of the known sentences that have at least so many words."""
    forms = [form.split() for known in SENTENCES.values() for form in known]
    return "|".join(sorted({"[^a-z0-9]+".join(form[:3]) for form in forms if len(form) >= least_words}))


# A known sentence of so many words starts a new sentence anywhere: notices differ in the marks before it, and some have
# lost their line ends. Shorter ones do so only on a new line, as "not licensed under ..." says something else.
LONG_SENTENCE = 12

# A sentence ends at a semicolon, a mark before white space (but not in "v. 2.0") or a line without letters or digits.
SENTENCE_END = rf";|(?<!\bv)[.!?:](?=\s|$)|\n[^a-z0-9\n]*(?=\n)|\n(?=[^a-z0-9\n]*(?:{_openings(1)}))|\b(?={_openings(LONG_SENTENCE)})"


def _telling_words() -> list[str]:
    """A few long words of which every known sentence contains one, so that other texts need no splitting."""
    left, words = [form for forms in SENTENCES.values() for form in forms], []
    while left:
        count = Counter(word for form in left for word in set(form.split()) if len(word) > 6)
        words.append(max(sorted(count), key=count.get))
        left = [form for form in left if words[-1] not in form]
    return words


def _normal(sentence: Column) -> Column:
    return F.btrim(F.regexp_replace(sentence, r"[^a-z0-9.]+", " "), F.lit(" ."))


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences in a text, in order."""
    known = F.create_map(*(F.lit(part) for name, forms in SENTENCES.items() for form in forms for part in (form, name)))
    shortest = min(len(form) for forms in SENTENCES.values() for form in forms)
    words, text = _telling_words(), F.lower(text)

    def telling(part: Column) -> Column:
        return reduce(Column.__or__, (F.contains(part, F.lit(word)) for word in words))

    def name(part: Column) -> Column:
        return F.element_at(known, _normal(part))

    # A statement on a line of its own counts too, whatever follows it.
    def names(part: Column) -> Column:
        return F.when(name(part).isNotNull(), F.array(name(part))).otherwise(F.array_compact(F.transform(F.split(part, "\n"), name)))

    parts = F.filter(F.split(text, SENTENCE_END, -1), lambda s: (F.length(s) >= shortest) & telling(s))
    found = F.flatten(F.transform(parts, names))
    return F.when(telling(text), found).otherwise(F.array().cast("array<string>"))


def licenses_of(ids: Column) -> Column:
    """The licences that the rules find in a sequence of sentence identifiers, in the order of the text."""
    names = {name: chr(0x3400 + i) for i, name in enumerate(SENTENCES)}
    letters = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    coded = F.array_join(F.transform(ids, lambda name: F.element_at(letters, name)), "")
    rules = ["".join(names[name] for name in sequence) for _, sequence in RULES]
    found = F.regexp_extract_all(coded, F.lit("|".join(rules)), F.lit(0))
    licence = F.create_map(*(F.lit(x) for rule, (name, _) in zip(rules, RULES) for x in (rule, name)))
    return F.transform(found, lambda rule: F.element_at(licence, rule))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: the known sentences, the licences they state, and the first of these (null without any).

    docs needs doc_id and text. A null or empty text states none; repeated ids give repeated rows.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentences"))
    return (found.withColumn("licenses", F.when(F.size("sentences") > 0, licenses_of(F.col("sentences"))).otherwise(F.array().cast("array<string>")))
            .select("doc_id", F.get("licenses", F.lit(0)).alias("license"), F.array_distinct("licenses").alias("licenses"), "sentences"))

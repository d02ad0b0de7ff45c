"""Licence recognition by sentences.

Every sentence of a text is normalised and looked up among known licence sentences. What is
found gives a sequence of identifiers, in text order, and rules say which sequences mean
which licence. Rules are tried in order; what one has matched is used up, so a full licence
text isn't also reported as the shorter notices within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import ascii_lower, fingerprint, joined_by_text
from ownerlens.session import read_table

_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
        "Software Foundation")
_LATER = "either version {} of the License, or (at your option) any later version."
_TITLES = {"gpl": "General Public License", "lgpl": "Lesser General Public License",
           "agpl": "Affero General Public License"}
# Known sentences by identifier, cut where ``sentences_of`` cuts a text. Case, punctuation and
# white space don't count.
SENTENCES = {
    "reserved": "All rights reserved.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-warranty": 'Unless required by applicable law or agreed to in writing, software distributed under '
                       'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
                       "KIND, either express or implied.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 'and associated documentation files (the "Software"), to deal in the Software without '
                 "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                 "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                 "Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-short": "This work is licensed under the GNU General Public License, version 2.",
    "free-program": "This program is free software:",
    "free-library": "This library is free software:",
    # Notices of the GNU licences have a comma or a semicolon before the version.
    **{f"{name}{version}-later": _GNU.format(title) + f", {_LATER.format(version)}"
       for name, title in _TITLES.items() for version in ("2", "2.1", "3")},
    **{f"{name}-terms": _GNU.format(title) + ";" for name, title in _TITLES.items()},
    **{f"later-{version}": _LATER.format(version) for version in ("2", "2.1", "3")},
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at "
                 "https://mozilla.org/MPL/2.0/.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided "
                  "with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                 "endorse or promote products derived from this software without specific prior written permission.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
}
# (licence, identifiers that must follow each other), the first rule that fits wins.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-title", "mit-grant", "mit-condition")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-notice", "apache-comply", "apache-copy", "apache-warranty")),
    ("Apache-2.0", ("apache-notice", "apache-comply")),
    ("Apache-2.0", ("apache-short",)),
    *[(f"{licence}-or-later", ids) for licence, name, version in (
        ("GPL-3.0", "gpl", "3"), ("GPL-2.0", "gpl", "2"), ("LGPL-3.0", "lgpl", "3"), ("LGPL-2.1", "lgpl", "2.1"),
        ("LGPL-2.0", "lgpl", "2"), ("AGPL-3.0", "agpl", "3"))
      for ids in ((f"{name}{version}-later",), (f"{name}-terms", f"later-{version}"))],
    ("MPL-2.0", ("mpl2-terms",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-2.0-only", ("gpl2-short",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC0-1.0", ("cc0",)),
    ("all-rights-reserved", ("reserved",)),
]


def sentences_of(text: Column) -> Column:
    """A text's sentences: they end at a full stop or the like before white space, or at an
    empty line. Single line breaks stay inside, as long sentences are wrapped."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?:;])\s+|\n\s*\n", -1)


def normalised(sentence: Column) -> Column:
    return F.btrim(F.regexp_replace(ascii_lower(sentence), r"[^a-z0-9\x80-\x{10FFFF}]+", " "))


def licence_sentences(documents: DataFrame, text: str = "text",
                      known: dict[str, str] = SENTENCES) -> DataFrame:
    """(doc, at, line, id): the known sentences in each distinct text, by number of the
    sentence and of the line in it; ``doc`` is the text's fingerprint. The lines of a wrapped
    sentence are looked up alone too, as a notice may follow a line without a full stop."""
    spark = documents.sparkSession
    table = spark.createDataFrame(list(known.items()), "id string, sentence string").select(
        "id", normalised(F.col("sentence")).alias("sentence"))
    # The hash is made before the sentences are listed, once for each text.
    found = (documents.select(fingerprint(F.coalesce(text, F.lit(""))).alias("doc"),
                              sentences_of(F.col(text)).alias("sentences"))
             .select("doc", F.posexplode("sentences").alias("at", "raw")))
    lines = F.array_distinct(F.concat(F.array("raw"), F.split("raw", "\n", -1)))
    found = found.select("doc", "at", F.posexplode(lines).alias("line", "raw"))
    # The known sentences come from the caller's memory, so they are small enough to send.
    return found.select("doc", "at", "line", normalised(F.col("raw")).alias("sentence")).join(
        F.broadcast(table), "sentence").select("doc", "at", "line", "id").distinct()


def matched_rules(ids: Column, rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> Column:
    """The licences that a sequence of identifiers means, each once, in the rules' order."""
    text = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in seq)).alias("seq"))
                       for name, seq in rules])
    start = F.struct(text.alias("left"), F.array().cast("array<string>").alias("names"))
    return F.aggregate(listed, start, lambda acc, r: F.when(
        F.contains(acc["left"], r["seq"]),
        F.struct(F.replace(acc["left"], r["seq"], F.lit("|")).alias("left"),
                 F.array_union(acc["names"], F.array(r["name"])).alias("names"))).otherwise(acc),
        lambda acc: acc["names"])


def scan_licences(documents: DataFrame, text: str = "text", known: dict[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """``documents`` plus ``licences`` (names in the rules' order) and ``sentence_ids`` (the
    known sentences in text order, repeats included); both are empty without a find, and for
    null and empty texts. Input columns of these names are replaced."""
    found = (licence_sentences(documents, text, known).groupBy("doc")
             .agg(F.sort_array(F.collect_list(F.struct("at", "line", "id"))).getField("id").alias("sentence_ids"))
             .withColumn("licences", matched_rules(F.col("sentence_ids"), rules)))
    own = ["licences", "sentence_ids"]
    return joined_by_text(documents, found, text, own).withColumns(
        {c: F.coalesce(c, F.array().cast("array<string>")) for c in own})


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and the licence sentences in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licences", "sentence_ids")

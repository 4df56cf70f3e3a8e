"""Licence statements recognised by their sentences.

Wrapped lines are joined, texts are cut into sentences and each sentence is normalised. Known
licence sentences have identifiers, and ordered rules name the licence that a run of identifiers
stands for. All of it is column expressions on the row that holds the text, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import load

# What licence sentences say, in normalised text (lower case, words of a-z, 0-9 and dots, single blanks), and their
# identifiers. Earlier ones win; a sentence may say several. Identifiers found stand in "<>", which no pattern reaches across.
SENTENCES = [
    ("ApacheUse", r"\byou may not use this file except in compliance with the license\b"),
    ("ApacheCopy", r"\byou may obtain a copy of the license at\b"),
    ("AsIsApache", r"\bunless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis\b"),
    ("ApacheRef", r"\blicensed under (the )?apache license (version )?2(\.0)?\b"),
    ("MitRef", r"\bunder (the )?(terms of the )?mit license\b"),
    ("MitGrant", r"\bpermission is hereby granted free of charge to any person obtaining a copy\b"),
    ("MitNotice", r"\bthe above copyright notice and this permission notice shall be included in all copies\b"),
    ("AsIs", r"\b(the|this) software is provided (by [^<]*?)?as is\b"),
    ("IscGrant", r"\bpermission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted\b"),
    ("BsdRef", r"\b(under|by) (the |a )?((2|3|two|three) clause )?bsd( (2|3) clause)?( style)? license\b"),
    ("BsdGrant", r"\bredistribution and use in source and binary forms with or without modification are permitted\b"),
    ("BsdSource", r"\bredistributions of source code must retain the above copyright notice\b"),
    ("BsdBinary", r"\bredistributions in binary form must reproduce the above copyright notice\b"),
    ("BsdEndorse", r"\bneither the name of [^<]*?endorse or promote products\b"),
    ("AgplRef", r"\bgnu affero general public license\b"),
    ("LgplRef", r"\bgnu (lesser|library) general public license\b"),
    ("Gpl3Ref", r"\bgnu general public license (as published by the free software foundation )?(either )?(version|v) ?3\b"),
    ("Gpl2Ref", r"\bgnu general public license (as published by the free software foundation )?(either )?(version|v) ?2\b"),
    ("GplRef", r"\bgnu general public license\b"),
    ("MplRef", r"\bmozilla public license\b"),
    ("CcNc", r"\b(cc by nc|creative commons attribution non ?commercial)\b"),
    ("CcSa", r"\b(cc by sa|creative commons attribution share ?alike)\b"),
    ("CcBy", r"\b(cc by|creative commons attribution)\b"),
    ("CcZero", r"\b(cc0|public domain dedication)\b"),
    ("AllRights", r"\ball rights reserved\b"),
    ("Copyright", r"^(copyright|c) (?=(.* )?[^ ]*[12][0-9]{3})"),
]

# Licence names and the identifier runs that stand for them; earlier rules win, and their sentences are used up.
RULES = [
    ("Apache-2.0", ["ApacheRef", "ApacheUse", "ApacheCopy", "AsIsApache"]),
    ("MIT", ["MitGrant", "MitNotice", "AsIs"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("ISC", ["IscGrant", "AsIs"]),
    ("Apache-2.0", ["ApacheRef"]),
    ("MIT", ["MitRef"]),
    ("BSD", ["BsdRef"]),
    ("AGPL", ["AgplRef"]),
    ("LGPL", ["LgplRef"]),
    ("GPL-3.0", ["Gpl3Ref"]),
    ("GPL-2.0", ["Gpl2Ref"]),
    ("GPL", ["GplRef"]),
    ("MPL", ["MplRef"]),
    ("CC-BY-NC", ["CcNc"]),
    ("CC-BY-SA", ["CcSa"]),
    ("CC-BY", ["CcBy"]),
    ("CC0-1.0", ["CcZero"]),
    ("All-Rights-Reserved", ["AllRights"]),
]

# SPDX licence ids and the names that the rules use for them; other ids are names themselves.
SPDX_NAMES = [
    (r"AGPL-.*", "AGPL"), (r"LGPL-.*", "LGPL"), (r"GPL-3\.0.*", "GPL-3.0"), (r"GPL-2\.0.*", "GPL-2.0"), (r"GPL-.*", "GPL"),
    (r"MPL-.*", "MPL"), (r"CC-BY-NC.*", "CC-BY-NC"), (r"CC-BY-SA.*", "CC-BY-SA"), (r"CC-BY-[0-9].*", "CC-BY"),
]
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
SPDX = rf"SPDX-License-Identifier:[ \t]*\(*{_SPDX_ID}(?:[ \t)]+(?:OR|AND|WITH|or|and|with)[ \t(]+{_SPDX_ID})*"

# Words of which every licence sentence holds at least one; other sentences aren't compared with the patterns.
HINT = (r"(?i)licen[cs]|copyright|\(c\)|©|all\W+rights\W+reserved|permission|redistribution|cc\W+by|cc0|creative\W+commons"
        r"|neither\W+the\W+name|software\W+is\W+provided|applicable\W+law|public\W+domain")

# Ends of sentences: white space after a full stop, a line without letters and digits (comment signs at most), a colon at the
# end of a line, and the start of a copyright line.
_BREAK = (r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*(?=\n)|(?<=:)[ \t\r]*\n"
          r"|\n[^\p{L}\p{N}\n]*(?=(?:[Cc]opyright|COPYRIGHT|[Cc]\))[^\n]*[12][0-9]{3})")
# Words that start a comment line in some languages; comment signs vanish when a sentence is normalised.
_COMMENT_WORD = r"(?m)^[ \t@]*(?:dnl|rem|REM)[ \t]+"


def _normalised(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), r"[^a-z0-9.]+", " ")
    return F.trim(F.regexp_replace(words, r"\.(?![0-9])", ""))


def _identifiers(sentence: Column) -> Column:
    """Identifiers of what a sentence says, in text order; the licences of an SPDX line are ``SPDX:`` and their id."""
    said = _normalised(sentence)
    for name, pattern in SENTENCES:
        said = F.regexp_replace(said, pattern, f"<{name}> ")
    listed = F.regexp_replace(F.regexp_extract(sentence, SPDX, 0), r"^SPDX-License-Identifier:|(?i:\sWITH\s+[^\s()]+)", "")
    ids = F.filter(F.split(listed, r"[\s()]+"), lambda x: ~F.upper(x).isin("", "OR", "AND", "NONE", "NOASSERTION"))
    return F.when(sentence.startswith("SPDX-License-Identifier:"), F.transform(ids, lambda x: F.concat(F.lit("SPDX:"), x))).otherwise(
        F.regexp_extract_all(said, F.lit("<([A-Za-z0-9]+)>"), F.lit(1)))


def _spdx_name(identifier: Column) -> Column:
    name = F.substring(identifier, 6, 1_000)
    found = name
    for pattern, known in reversed(SPDX_NAMES):
        found = F.when(name.rlike(f"^(?:{pattern})$"), F.lit(known)).otherwise(found)
    return found


def scan_licences(documents: DataFrame) -> DataFrame:
    """Find the licences that each text states.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``sentences``
    (identifiers of its licence sentences, in text order) and ``licences`` (names by the
    ordered rules, then those of SPDX lines, each once). Both are empty for null, empty and
    licence-free texts. An unversioned mention of the GPL counts only where no version is stated.

    Sentences go on over line breaks, also in comments, and end at a blank line or at a full stop,
    exclamation or question mark before white space. Sentences that aren't about licences may
    stand between those of a rule.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.regexp_replace(F.regexp_replace(text, _COMMENT_WORD, ""), SPDX, "\n\n$0\n\n")
    pieces = F.when(text.rlike(HINT), F.transform(F.split(lines, _BREAK), lambda s: F.trim(F.translate(s, "\n", " "))))
    about = F.filter(F.coalesce(pieces, F.array().cast("array<string>")), lambda s: s.rlike(HINT))
    found = documents.select("doc_id", F.flatten(F.transform(about, _identifiers)).alias("sentences"))
    rest, names = F.concat(F.lit(" "), F.concat_ws("  ", "sentences"), F.lit(" ")), []
    out = found.withColumn("rest", rest)
    for name, run in RULES:
        pattern = r"\s+".join(run)
        stated = F.col("rest").rlike(rf"\s{pattern}\s")
        if name == "GPL":
            stated = stated & ~F.col("rest").rlike(r"\s(Gpl[23]Ref|SPDX:GPL-\S+)\s")
        names.append(F.when(stated, F.lit(name)))
        if len(run) > 1:
            out = out.withColumn(f"rule{len(names)}", names[-1])
            out = out.withColumn("rest", F.regexp_replace("rest", rf"\s{pattern}\s", " "))
            names[-1] = F.col(f"rule{len(names)}")
    spdx = F.transform(F.filter("sentences", lambda s: s.startswith("SPDX:")), _spdx_name)
    return out.select("doc_id", "sentences", F.array_distinct(F.concat(F.array_compact(F.array(*names)), spdx)).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in each row of the document table."""
    return scan_licences(load(spark, data_dir, "documents"))

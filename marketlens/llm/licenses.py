"""License notices in documents, found by their wording.

The notices are short passages, so the windowed MinHash search of ``passages`` retrieves them
and checks the shingles; see there for how its bands are set. Only letters and digits count
on both sides, so comment markers, line breaks and punctuation inside a notice don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.passages import find_passages

# The GNU licenses name each other in their full texts, so most of a sister's notice stands there.
GNU_CONTAINMENT = 0.9
_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
_GNU_TITLES = (("GPL-2.0", "General", "2, June"), ("GPL-3.0", "General", "3, 29 June"), ("LGPL-2.0", "Library General", "2, June"),
               ("LGPL-2.1", "Lesser General", "2.1, February"), ("LGPL-3.0", "Lesser General", "3, 29 June"),
               ("AGPL-3.0", "Affero General", "3, 19 November"))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))

# Notices as the licenses' stewards recommend them, and passages that stand in every copy of the
# full texts, by SPDX identifier. Where licenses share their wording, a notice is cut so short
# that the words which tell them apart stand in over a fifth of its shingles.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 "
                   "through 9 of this document."),
    ("MPL-2.0", "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    *(("MIT", f"{verb} under the MIT License") for verb in ("Licensed", "Distributed", "Available", "Published")),
    ("MIT", "under the terms of the MIT License"),
    *((name, f"terms of the GNU {kind} Public License as published by the Free Software Foundation{either} version {version} of the License")
      for name, kind, version in _GNU for either in (",", "; either")),
    *((name, f"GNU {kind} Public License Version {version}") for name, kind, version in _GNU_TITLES),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code, _ in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"licensed under a Creative Commons {name} 4.0 International License.") for code, name in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"of this Creative Commons {name} 4.0 International Public License") for code, name in _CREATIVE_COMMONS),
    *((name, f"SPDX-License-Identifier: {code}") for name, code in (
        ("MIT", "MIT"), ("ISC", "ISC"), ("Apache-2.0", "Apache-2.0"), ("MPL-2.0", "MPL-2.0"), ("BSD", "BSD-2-Clause"), ("BSD", "BSD-3-Clause"),
        *((name, name) for name, _, _ in _GNU), *((f"CC-{code}-4.0", f"CC-{code}-4.0") for code, _ in _CREATIVE_COMMONS))),
)


def _plain(text: Column) -> Column:
    """The text's letters and digits, with one space for all that stands between them."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")


def notice_table(spark: SparkSession) -> DataFrame:
    """(notice_id, notice, license) for ``NOTICES``."""
    rows = [(k, text, name) for k, (name, text) in enumerate(NOTICES)]
    return spark.createDataFrame(rows, "notice_id long, notice string, license string")


def find_licenses(texts: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """(text_id, license, notice_id, containment) for every notice a text holds.

    ``texts`` is (id, text) by position. Null and empty texts hold none; texts without a
    notice aren't in the result, and repeated ids give repeated rows.
    """
    notices = notice_table(texts.sparkSession) if notices is None else notices
    names = notices.select("notice_id", "license", F.when(F.col("notice").contains("GNU"), GNU_CONTAINMENT).otherwise(0.0).alias("least"))
    key, body = (F.col(f"`{c}`") for c in texts.columns[:2])
    found = find_passages(texts.select(key, _plain(body).alias("plain")), notices.select("notice_id", _plain(F.col("notice")).alias("plain")))
    return found.join(names, F.col("passage_id") == F.col("notice_id")).where("containment >= least").select("text_id", "license", "notice_id", "containment")

"""Licence notices found in documents, even where a few words differ."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import saved


WORDS = 5
CONTAINMENT = 0.8
# The chance that a notice shares a MinHash value with the window that holds it.
COLLISION = 0.999

# What stands before the short name of a licence: "released under the MIT License".
OPENINGS = ("licensed under", "released under", "distributed under", "available under", "published under",
            "provided under", "covered by", "governed by", "terms of")


def _under(*names: str) -> tuple[str, ...]:
    """Names too short to tell a licence by themselves, after each of the usual openings."""
    return tuple(f"{opening} {name}" for name in names for opening in OPENINGS)


def _gnu(kind: str, short: str, version: str) -> tuple[str, ...]:
    """Names of a GNU licence and the telling part of the header that it asks files to have."""
    name = f"GNU {kind} License"
    return (f"{name} version {version}", f"{name} v{version}", f"{name} {version}", f"version {version} of the {name}",
            f"terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
            f"terms of the {name} as published by the Free Software Foundation, version {version} of the License",
            *_under(f"the {short} v{version}", f"the {short} version {version}", f"the GNU {short}v{version}",
                    f"{short} {version if '.' in version else version + '.0'}"))


def _creative_commons(parts: str, version: str) -> tuple[str, ...]:
    """Names and address of a Creative Commons licence, such as BY-SA."""
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    apart = {"NC": "Non-Commercial", "SA": "Share Alike", "ND": "No Derivatives"}
    long, split = ("-".join(names.get(p, words[p]) for p in parts.split("-")) for names in (words, apart))
    short = f"CC {parts} {version}"
    return (f"creativecommons.org/licenses/{parts}/{version}",
            *(f"Creative Commons {name} {rest}" for name in dict.fromkeys((long, split))
              for rest in (version, f"License {version}", f"International {version}")),
            *([f"under {short}", f"a {short}", f"the {short}", f"{short} License"] if parts == "BY" else [short]))


# Notices by which texts and source files name their licence (SPDX identifier: wordings). Any
# wording of a licence will do. Each has five words or more, and differs from those of other
# licences in over a fifth of its n-grams. BSD is what all BSD licences share; where their
# list of conditions ends or goes on tells them apart.
NOTICES: Mapping[str, Sequence[str]] = {
    "AGPL-3.0": _gnu("Affero General Public", "AGPL", "3"),
    "Apache-2.0": ("Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache License v2.0 (the License)",
                   "SPDX-License-Identifier: Apache-2.0", *_under("Apache 2.0", "the Apache-2.0")),
    "Artistic-2.0": ("the Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            *_under("the BSD License", "a BSD License", "a BSD-style license")),
    "BSD-2-Clause": ("with the distribution. THIS SOFTWARE IS PROVIDED BY", "the BSD 2-Clause License", "the 2-Clause BSD License",
                     "SPDX-License-Identifier: BSD-2-Clause", *_under("the Simplified BSD License", "BSD-2-Clause")),
    "BSD-3-Clause": ("with the distribution. Neither the name of", "with the distribution. 3. Neither the name of",
                     "with the distribution. 3. The name of", "with the distribution. The name of",
                     "the BSD 3-Clause License", "the 3-Clause BSD License", "SPDX-License-Identifier: BSD-3-Clause",
                     *_under("the New BSD License", "the Modified BSD License", "BSD-3-Clause")),
    "BSD-4-Clause": ("All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    **{f"CC-{parts}-{version}": _creative_commons(parts, version) for version in ("4.0", "3.0")
       for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "CC0-1.0": ("creativecommons.org/publicdomain/zero/1.0", "CC0 1.0 Universal Public Domain Dedication",
                "Creative Commons CC0 1.0", "Creative Commons Zero v1.0", "SPDX-License-Identifier: CC0-1.0",
                *_under("CC0 1.0", "the CC0 License", "a CC0 License", "Creative Commons Zero", "the Creative Commons CC0")),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": (*_gnu("General Public", "GPL", "2"), "terms of the GNU General Public License, version 2, as published by"),
    "GPL-3.0": (*_gnu("General Public", "GPL", "3"), "terms of the GNU General Public License, version 3, as published by"),
    "ISC": ("with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies", *_under("the ISC License")),
    "LGPL-2.1": _gnu("Lesser General Public", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "LGPL", "3"),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files", "The MIT License (MIT) Copyright", "MIT License, at your option",
            "this project is MIT licensed", *_under("the MIT License", "an MIT License", "an MIT-style license")),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "Mozilla Public License, version 2.0",
                "Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software",),
}


# Names that tell a licence when they are all that stands on a line, as its heading does.
HEADINGS: Mapping[str, str] = {
    "MIT License": "MIT", "The MIT License": "MIT", "MIT License (MIT)": "MIT", "The MIT License (MIT)": "MIT", "Expat License": "MIT",
    "Apache License 2.0": "Apache-2.0", "Apache License v2.0": "Apache-2.0",
    "ISC License": "ISC", "The ISC License": "ISC", "zlib License": "Zlib", "The zlib License": "Zlib", "The Unlicense": "Unlicense",
    "BSD License": "BSD", "BSD 2-Clause License": "BSD-2-Clause", "Simplified BSD License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause", "New BSD License": "BSD-3-Clause", "Modified BSD License": "BSD-3-Clause",
    "GPLv2": "GPL-2.0", "GPLv3": "GPL-3.0", "LGPLv3": "LGPL-3.0", "AGPLv3": "AGPL-3.0", "CC0": "CC0-1.0", "CC0 1.0 Universal": "CC0-1.0",
}


def _tagged(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Licences named by an SPDX identifier, alone or in an expression, or by a heading of a few words."""
    spdx = r"SPDX-Licen[cs]e-Identifier:\s*"
    one = r"\(*[\w.+-]*[\w+]\)*"
    headings = "|".join(re.escape(h).replace("License", "Licen[cs]e").replace("Unlicense", "Unlicen[cs]e") for h in sorted(HEADINGS, key=len, reverse=True))
    tag = rf"(?im){spdx}{one}(?:\s+(?:OR|AND|WITH)\s+{one})*|^[^\w\n]*(?:{headings})[^\w\n]*$"
    known = {**{n.lower(): n for n in names}, **{h.lower(): n for h, n in HEADINGS.items() if n in names}}
    listed = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    plain = F.regexp_replace(F.lower(F.regexp_replace("tag", rf"(?i){spdx}", "")), "licence", "license")
    name = F.regexp_replace(F.col("name"), r"^[^\w]+|[^\w+)]+$", "")
    found = (docs.filter(F.col("text").rlike(tag))
             .select("doc_id", "text", F.explode(F.regexp_extract_all("text", F.lit(tag), F.lit(0))).alias("tag"))
             .withColumn("name", F.explode(F.split(plain, r"\s+(?:or|and|with)\s+")))
             .withColumn("license", F.coalesce(F.get(F.map_values(F.map_filter(listed, lambda k, _: k == name)), F.lit(0)), F.get(F.map_values(
                 F.map_filter(listed, lambda k, _: k == F.regexp_replace(name, r"(?:-only|-or-later|\+|\)+)+$", ""))), F.lit(0)))))
    before = F.substring("text", F.lit(1), F.instr(F.col("text"), F.col("tag")) - 1)
    return found.filter("license IS NOT NULL").select(
        "doc_id", "license", (F.regexp_count(before, F.lit(r"[\p{L}\p{N}]+")) + 1).alias("first_word"), F.lit(1.0).alias("containment"))


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; of all words, if there are fewer."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # An array of one word list, so that the text is split once and not for each run.
    return F.transform(F.array(words), lambda own: F.when(F.size(own) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(own) - WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(own, i, WORDS)))))[0]


def band_count(width: int) -> int:
    """Bands of one MinHash value that make a notice and its window collide.

    A window has twice ``width`` n-grams and holds a notice of over half the width, up
    to the share that may be missing; that is their least similarity.
    """
    least = CONTAINMENT * (width // 2 + 1) / (2 * width + (1 - CONTAINMENT) * (width // 2 + 1))
    return math.ceil(math.log(1 - COLLISION) / math.log(1 - least))


def _bands(shingles: Column, count: int) -> Column:
    """MinHash values, each with its number; the order of hashes XOR a constant is a random one."""
    keys = F.array(*[F.xxhash64(F.lit(band)) for band in range(count)])
    return F.transform(keys, lambda key, band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda s: s.bitwiseXOR(key))).alias("least")))


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Finds the licences that documents name.

    ``docs`` has doc_id and text. A notice is found where a stretch of the text, at
    most four times as long, has at least 80 % of its five-word n-grams. Shorter ones must
    match exactly: an SPDX identifier, or a heading that is all there is on its line. The text is
    cut into overlapping windows for each size of notice; MinHash bands retrieve the
    notices that a window may hold, and the n-grams themselves decide.

    Returns a row for each document and licence: doc_id, license, first_word (where
    the first window with it starts, from 1) and containment (of the best window).
    Documents without any have no row, NULL and empty texts among them; rows with the
    same doc_id count as one document. ``notices`` is a hand-kept list of the wordings of
    each licence.
    """
    spark = docs.sparkSession
    # British texts spell the noun with a c.
    wordings = sorted({(name, text.replace("License", noun)) for name, texts in notices.items() for text in texts
                       for noun in ("License", "Licence")})
    texts = json.dumps([{"license": name, "notice": text} for name, text in wordings])
    listed = spark.range(1).select(F.inline(F.from_json(F.lit(texts), "array<struct<license: string, notice: string>>")))
    listed = (listed.select("license", _shingles(F.col("notice")).alias("notice")).filter("notice IS NOT NULL")
              .withColumn("width", F.pow(2, F.ceil(F.log2(F.size("notice")))).cast("int")))
    widths = [r.width for r in listed.select("width").distinct().collect()]
    banded = None
    for width in widths:
        part = listed.filter(F.col("width") == width).select(
            "license", "notice", "width", F.inline(_bands(F.col("notice"), band_count(width))))
        banded = part if banded is None else banded.unionByName(part)
    banded = saved(banded, "licence-notices")
    # Without one of these n-grams a window has no MinHash value in common with a notice of its width.
    telling: dict[int, list[int]] = {width: [] for width in widths}
    for r in banded.select("width", F.col("least").bitwiseXOR(F.xxhash64("band")).alias("n_gram")).distinct().collect():
        telling[r.width].append(r.n_gram)
    any_telling = sorted({n_gram for n_grams in telling.values() for n_gram in n_grams})

    read = saved(docs.select("doc_id", _shingles(F.col("text")).alias("shingles"))
                 .filter(F.exists("shingles", lambda s: s.isin(any_telling))), "notice-candidates")
    found = None
    for width in widths:
        starts = F.sequence(F.lit(1), F.size("shingles"), F.lit(width))
        windows = (read.select("doc_id", F.explode(F.transform(starts, lambda at: F.struct(
                       at.alias("first_word"), F.slice("shingles", at, 2 * width).alias("window")))).alias("w"))
                   .select("doc_id", "w.*").filter(F.exists("window", lambda s: s.isin(telling[width]))))
        part = (windows.select("*", F.inline(_bands(F.col("window"), band_count(width))))
                .join(banded.filter(F.col("width") == width), ["band", "least"])
                .select("doc_id", "license", "first_word", (F.size(F.array_intersect("notice", "window"))
                        / F.size(F.array_distinct("notice"))).alias("containment")))
        found = part if found is None else found.unionByName(part)
    return (found.filter(F.col("containment") >= CONTAINMENT).unionByName(_tagged(docs, list(notices)))
            .groupBy("doc_id", "license").agg(F.min("first_word").alias("first_word"),
                                              F.max("containment").alias("containment")))


def run_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences named in the documents under ``root``."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

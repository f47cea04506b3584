"""Licence notices against a search of every window by hand."""

from __future__ import annotations

import random

from emporium.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_in_long_and_changed_texts(spark):
    generator = random.Random(1)
    filler = lambda n: " ".join("".join(generator.choices("abcdefg", k=5)) for _ in range(n))
    docs, want = [], set()
    for name, text in ((name, text) for name, texts in NOTICES.items() for text in texts):
        for before, after in ((0, 0), (3, 5), (1000, 40), (37, 2000)):
            docs.append(f"{filler(before)}\n{text.upper()}.\n{filler(after)}")
            want.add((len(docs) - 1, name))
    docs.append(NOTICES["BSD"][0].replace("conditions", "terms") + " " + filler(20))  # two n-grams differ
    want.add((len(docs) - 1, "BSD"))
    docs.append("Released under the MIT License. Licensed under the Apache License, Version 2.0")
    want |= {(len(docs) - 1, "MIT"), (len(docs) - 1, "Apache-2.0")}
    docs += [None, "", "?!", "licensed under the", "A license is a license is a license.", filler(300),
             "Redistribution and use in source and binary forms is a topic of its own"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, license string")
    got = find_licenses(frame.repartition(3)).collect()
    assert {(r.doc_id, r.license) for r in got} == want and len(got) == len(want)
    assert all(0.8 <= r.containment <= 1 for r in got)
    assert find_licenses(frame.limit(0)).count() == 0


BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED."""
GNU_HEADER = """# This {what} is free software: you can redistribute it and/or modify
# it under the terms of the GNU {name} as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version."""


def test_usual_wordings(spark):
    want = [
        (GNU_HEADER.format(what="program", name="General Public License", version=3), {"GPL-3.0"}),
        (GNU_HEADER.format(what="program", name="General Public License", version=2), {"GPL-2.0"}),
        (GNU_HEADER.format(what="library", name="Lesser General Public License", version=2.1), {"LGPL-2.1"}),
        (GNU_HEADER.format(what="library", name="Lesser General Public License", version=3), {"LGPL-3.0"}),
        (GNU_HEADER.format(what="program", name="Affero General Public License", version=3), {"AGPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This article is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
        ("Text is available under the Creative Commons Attribution-ShareAlike License 3.0; terms may apply.", {"CC-BY-SA-3.0"}),
        ("See https://creativecommons.org/licenses/by-nc-sa/4.0/ for details.", {"CC-BY-NC-SA-4.0"}),
        ("Licensed under CC BY 4.0", {"CC-BY-4.0"}), ("Licensed under CC BY-NC 4.0", {"CC-BY-NC-4.0"}),
        ("Licensed under CC BY-SA 4.0", {"CC-BY-SA-4.0"}), ("The data are released under CC0 1.0.", {"CC0-1.0"}),
        ("Licensed under the MIT License", {"MIT"}), ("Our code is distributed under the terms of the MIT licence.", {"MIT"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        (BSD_CONDITIONS + BSD_DISCLAIMER, {"BSD", "BSD-2-Clause"}),
        (BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
         "or promote products derived from this software without specific prior written permission.\n" + BSD_DISCLAIMER,
         {"BSD", "BSD-3-Clause"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"}),
        ("The museum is licensed under the law of the land to sell the public free software.", set()),
    ]
    frame = spark.createDataFrame([(i, f"Some words come before.\n{text}\nAnd others after it.") for i, (text, _) in enumerate(want)],
                                  "doc_id long, text string")
    got = {i: set() for i in range(len(want))}
    for r in find_licenses(frame).collect():
        got[r.doc_id].add(r.license)
    assert got == {i: names for i, (_, names) in enumerate(want)}


def test_short_names_must_stand_as_such(spark):
    want = [
        ("# SPDX-License-Identifier: MIT", {"MIT"}), ("/* SPDX-License-Identifier: GPL-2.0-or-later */", {"GPL-2.0"}),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0)", {"MIT", "Apache-2.0"}), ("SPDX-License-Identifier: GPL-3.0+", {"GPL-3.0"}),
        ("SPDX-License-Identifier: Own-Terms", set()), ("MIT License\n\nCopyright", {"MIT"}), ("## The MIT License (MIT)\n", {"MIT"}),
        ("text\n  ISC licence  \ntext", {"ISC"}), ("// BSD 3-Clause License", {"BSD-3-Clause"}), ("GPLv3", {"GPL-3.0"}),
        ("We like the MIT License a lot", set()), ("MIT", set()), ("MIT Licenses", set())]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(want)], "doc_id long, text string")
    got = {i: set() for i in range(len(want))}
    for r in find_licenses(frame).collect():
        got[r.doc_id].add(r.license)
        assert r.first_word <= 6
    assert got == {i: names for i, (_, names) in enumerate(want)}

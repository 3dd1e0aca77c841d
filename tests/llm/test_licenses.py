"""Tests for licence scanning. Notices come from public licences, with fictional holders and edits."""

import random
import re

from peerlens.llm.licenses import scan_licenses
from tests.helpers import physical_plan
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, random_text

MIT = [
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT.""",
]
BSD = [
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:""",
    """* Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """* Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """* Neither the name of Example nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission.""",
    """THIS SOFTWARE IS PROVIDED BY Example "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED.""",
]
COPYRIGHT_NOTICE = "Copyright (c) 2001 Example Corp. All rights reserved.\n\n"
LGPL_TEXT = """GNU LESSER GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed."""
MPL_TEXT = """MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n---\n\n1. Definitions.\n\n"License" means this
document. Portions created by ____ are Copyright (C) ____. All Rights Reserved."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU {}General Public License as published by the Free Software Foundation; either version {} of
the License, or (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "Licenced under the Apache Licence, Version 2.0 (see it).",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], "noncommercial"),
    ("Available under CC BY-NC-SA 3.0", ["CC-BY-NC-SA"], "noncommercial"),
    (
        "Licensed under a Creative Commons Attribution 4.0 License.",
        ["CC-BY"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (GPL.format("", "2"), ["GPL-2.0"], "copyleft"),
    (GPL.format("Lesser ", "2.1"), ["LGPL-2.1"], "weak_copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        "// SPDX-License-Identifier: MIT\nx\n// Released under GPLv3",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    (" ".join(MIT), ["MIT"], "permissive"),
    ("\n * ".join(" ".join(MIT * 2).split()), ["MIT"], "permissive"),
    (
        COPYRIGHT_NOTICE + "\n".join(BSD).replace("*", "1."),
        ["BSD-3-Clause"],
        "permissive",
    ),
    ("\n".join(BSD[:3] + BSD[4:]), ["BSD-2-Clause"], "permissive"),
    (
        " ".join([*MIT[:2], "The Software shall be used for Good.", MIT[2]]),
        [],
        "unrecognised",
    ),
    (" ".join(reversed(MIT)), [], "unrecognised"),
    ("This file is not licensed under the MIT License.", [], "unrecognised"),
    ("Licensed under the Mitchell Agreement.", [], "unrecognised"),
    ("The cat sat under the table. gpl@example.com", [], "none"),
    (
        f"{random_text(0, 200_000)}\nReleased under the ISC license",
        ["ISC"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: Apache-2.0 AND GPL-2.0-only",
        ["Apache-2.0", "GPL-2.0"],
        "copyleft",
    ),
    (
        "Dual licensed under the MIT and GPL v3 licenses.",
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    ("This file isn't licensed under the MIT License.", [], "unrecognised"),
    (
        " ".join(MIT).replace("charge,", "charge, for non-commercial use only,"),
        [],
        "unrecognised",
    ),
    ("SPDX-License-Identifier: MIT AND Mitchell-1.0", [], "unrecognised"),
    (
        "Released under the MIT License. For noncommercial use only.",
        ["MIT"],
        "unrecognised",
    ),
    ("Name: x\nLicense: MIT\nVersion: 2", ["MIT"], "permissive"),
    (MPL_TEXT, ["MPL-1.1"], "weak_copyleft"),
    (LGPL_TEXT, ["LGPL-3.0"], "weak_copyleft"),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "proprietary"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_identifies_licence_from_sentence_sequence(spark):
    actual = sorted(
        scan_licenses(documents(spark, [text for text, *_ in CASES])).collect()
    )
    assert [row[1:3] for row in actual] == [case[1:] for case in CASES]
    assert actual[15].sentence_ids == ["mit_grant", "mit_notice", "other", "mit_as_is"]


def test_mutated_notice_results_match_word_by_word_comparison(spark):
    notices = {"BSD-3-Clause": BSD, "BSD-2-Clause": BSD[:3] + BSD[4:], "MIT": MIT}
    rng, texts, expected = random.Random(0), [], []

    def normalize(sentences):
        return "".join(
            f"<{re.findall('[a-z]+', sentence.lower())}>" for sentence in sentences
        )

    for _ in range(600):
        sentences = list(rng.choice([BSD, MIT, MIT + BSD]))
        sentence_index = rng.randrange(len(sentences))
        words = sentences[sentence_index].split()
        inner_positions = range(2, len(words) - 2)
        pos = rng.choice(
            [i for i in inner_positions if "Example" not in words[i - 1 : i + 2]]
        )
        bigram = words[pos : pos + 2]
        words[pos : pos + 2] = rng.choice(
            [bigram, bigram, bigram[1:], bigram[::-1], ["not", *bigram]]
        )
        del sentences[sentence_index]
        if rng.random() < 0.9:
            sentences.insert(
                rng.choice([sentence_index, sentence_index, 0]),
                rng.choice([" ", "\n# "]).join(words),
            )
        texts.append(f"{random_text(pos, 30)}.\n" + "\n".join(sentences))
        expected.append(
            [
                name
                for name, notice in notices.items()
                if normalize(notice) in normalize(sentences)
            ]
        )
    actual = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.licenses for row in actual] == expected and len(
        set(map(tuple, expected))
    ) >= 5


def test_scans_every_row_without_shuffle_or_python_udf(spark):
    docs = documents(spark, [], (None, CASES[0][0]), (1, CASES[0][0]), (1, CASES[0][0]))
    assert [row.licenses for row in scan_licenses(docs).collect()] == [["MIT"]] * 3
    assert scan_licenses(docs.limit(0)).isEmpty()
    plan = physical_plan(
        scan_licenses(spark.range(1).selectExpr("id doc_id", "string(id) text"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))

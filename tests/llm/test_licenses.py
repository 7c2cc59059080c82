"""Licence notices against a plain search of every window. Texts are made up for the test."""

import random

from caudal.llm import licenses

SCHEMA = "doc_id long, text string, license string"


def plain(text, template):
    words, wanted = licenses.words_of((text or "").encode()), {*licenses.shingles(licenses.words_of(template.encode()))}
    held = [s in wanted and s for s in licenses.shingles(words)]
    return any(len({*held[i : i + len(wanted)]} - {False}) >= 0.8 * len(wanted) for i in range(max(1, len(held))))


def test_finds_whole_and_changed_notices(spark):
    rng = random.Random(9)
    filler = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(500)] + ["under", "the", "license"]
    long = " ".join(rng.choices(filler, k=150))
    templates = licenses.NOTICES | {"long": long}
    rows = []
    for i in range(600):
        words = rng.choices(filler, k=rng.choice([0, 3, 100]))
        if i % 2:
            notice = rng.choice(list(templates.values())).split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                notice[rng.choice([0, -1, rng.randrange(len(notice))])] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = notice
        rows.append((i, rng.choice([" ", "\n", ", "]).join(words).upper() if i % 7 == 0 else " ".join(words), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (None, "é Released under the MIT License. Released under the MIT License", "x")]
    found = licenses.scan(spark.createDataFrame(rows, SCHEMA), templates=templates).collect()
    got = {(r.doc_id, r.license) for r in found}
    assert got == {(i, name) for i, text, _ in rows for name, t in templates.items() if plain(text, t)}
    assert len(got) > 150
    twice = [r for r in found if r.doc_id is None]
    assert [(r.start, r.passage, r.containment) for r in twice] == [(2, "Released under the MIT License", 1.0), (34, "Released under the MIT License", 1.0)]


PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GNU_HEADER = """# This file is part of Tidemark. Tidemark is free software: you can redistribute it and/or modify
# it under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or
# (at your option) any later version. Tidemark is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
# See the GNU {0} for more details. You should have received a copy of the GNU {0}
# along with Tidemark. If not, see <https://www.gnu.org/licenses/>."""


def test_finds_notices_as_works_carry_them(spark):
    """The works are made up for the test. Every notice counts once, for the licence it names."""
    texts = {name.split()[0]: text for name, text in licenses.standard_templates().items() if name.endswith(" text")}
    general = "General Public License"
    works = [([name], text) for name, text in texts.items()] + [
        (["MIT"], PERMISSION),
        (["GPL-2.0"], GNU_HEADER.format(general, 2)),
        (["GPL-3.0"], GNU_HEADER.format(general, 3)),
        (["LGPL-2.1"], GNU_HEADER.format("Lesser " + general, 2.1)),
        (["LGPL-3.0"], GNU_HEADER.format("Lesser " + general, 3)),
        (["AGPL-3.0"], GNU_HEADER.format("Affero " + general, 3)),
        (["GPL-2.0"], "you can use it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        (["CC-BY-4.0"], "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        (["CC-BY-SA-3.0"], "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        (["BSD-3-Clause"], texts["BSD-3-Clause"].replace("copyright holder", "Harbour Institute")),
        (["MIT"], "This program is licensed under the MIT License."),
        (["BSD-3-Clause"], "Licensed under the BSD 3-Clause License (see the file LICENSE)."),
        (["MIT", "Apache-2.0"], "// SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: Apache-2.0"),
        (["MIT", "ISC"], PERMISSION + "\n\n" + texts["ISC"]),
        (["GPL-3.0", "MIT"], GNU_HEADER.format(general, 3) + "\n" + PERMISSION),
        ([], "The licence of this harbour is granted by the town, free of charge, to any person with a boat."),
    ]
    docs = spark.createDataFrame([(i, f"Tidemark 1.2, a made-up program\n\n{text}\n\nint main() {{ return 0; }}") for i, (_, text) in enumerate(works)], "doc_id long, text string")
    found = licenses.scan(docs).orderBy("doc_id", "start").collect()
    assert [(i, [r.license for r in found if r.doc_id == i]) for i in range(len(works))] == [(i, names) for i, (names, _) in enumerate(works)]

"""Pages with site headers, odd attributes and broken tags, and files that name their licence. All are made up for the tests."""

from __future__ import annotations

import time

import pytest

from pairlab.llm import licences, main_text

WEIGHTS = {**main_text.PLAIN_WEIGHTS, **dict.fromkeys(("/p", "/h1", "div", "/div", "header", "/header", "article", "/article"), 0.0)}


@pytest.mark.parametrize("page, text", [
    ("<header><h1>The Daily Loaf</h1><p>All the bread there is to know</p></header><article><header><h1>Rye</h1></header><p>It is dark.</p></article>",
     "Rye\n\nIt is dark."),
    ("<p title=don't>One line isn't two.</p><p class=x id='a>b'>Nor three.</p>", "One line isn't two.\n\nNor three."),
    ('<p title="it\'s > all">Fine words.</p><p data-x = "1>0">More words.', "Fine words.\n\nMore words."),
])
def test_headers_and_attributes(page, text):
    assert main_text.main_text(page, WEIGHTS) == text


@pytest.mark.parametrize("part", ["<a ", "<a>", "<!", "<a x='", "<p ='\"", "<p><b>", "</", "<div"])
def test_broken_tags_take_linear_time(part):
    start = time.process_time()
    main_text.main_text(part * (300_000 // len(part)), WEIGHTS)
    assert time.process_time() - start < 5


def test_spdx_tags_name_the_licence(spark):
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.c", "// SPDX-License-Identifier: MIT\nint x;"),
             ("a/y.c", "/* SPDX-License-Identifier: (gpl-2.0-or-later OR MIT) */"), ("a/z.c", "# SPDX-License-Identifier: Zlib"), ("a/none.c", "int y;"),
             ("a/x.c", "// SPDX-License-Identifier: MIT\nint x;"), (None, None)]
    got = {r.path: (r.licence, r.inherited_from) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("Apache-2.0", None), "a/x.c": ("MIT", None), "a/y.c": ("GPL-2.0", None), "a/z.c": ("Zlib", None),
                   "a/none.c": ("Apache-2.0", "a"), None: (None, None)}

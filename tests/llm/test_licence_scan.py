"""Licence look-up on small rows made up for the tests."""

import textwrap
from importlib.resources import files

from stagelens.llm.licence_scan import scan_licences
from stagelens.llm.licence_texts import APACHE_2_HEADER, BSD_3, ISC, MIT, ZLIB


def wrapped(text, width):
    """``text`` with each of its paragraphs wrapped anew."""
    return "\n\n".join(textwrap.fill(" ".join(part.split()), width, break_long_words=False) for part in text.split("\n\n"))


def test_whole_texts_and_lines(spark):
    rows = [
        (1, "Copyright (c) 1999 Some Body\nAll rights reserved.\n\n" + MIT.upper().replace("SUBLICENSE", "sub-licence")),
        (2, ISC.replace("\n", "  \n\t")),
        (3, "A text.\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0."),
        (4, MIT + "and one more word"),
        (5, None),
        (6, ""),
        (None, "released under the mit license!"),
        (7, "Released under the MIT License. Or not."),
        (8, "word " * 200_000),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(docs).collect()}
    nothing = (None, [])
    assert found == {
        1: ("MIT", []), 2: ("ISC", []), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: nothing, 5: nothing, 6: nothing,
        None: ("MIT", ["MIT"]), 7: nothing, 8: nothing,
    }
    assert scan_licences(docs.limit(0)).count() == 0


def test_known_texts_are_found_however_they_are_wrapped(spark):
    # The holders are made up for the test.
    holders = ["Copyright (c) 1999 Some Body", "Copyright Some Body and others", "© The Authors", "(C) 2001-2003 Some Body"]
    known = {"MIT": MIT, "ISC": ISC, "Zlib": ZLIB}
    rows = [
        (f"{name} {width}", f"{holders[width % 4]}\n\n{wrapped(text, width)}")
        for name, text in known.items()
        for width in (1, *range(20, 130), 10_000)
    ]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [r.doc_id for r in found if r.licence != r.doc_id.split()[0]] == []


def test_long_licences_and_headers_of_files(spark):
    def entire(name):
        return files("stagelens.llm").joinpath("licences", f"{name}.txt").read_text()

    header = "#!/bin/sh\n# " + textwrap.fill(" ".join(APACHE_2_HEADER.split()), 60).replace("\n", "\n# ") + "\necho a"
    gnu = """/* A made-up program is free software; you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation; either version 2 of the License, or
     * (at your option) any later version. */"""
    # The holder is made up for the test.
    named = BSD_3.replace("the copyright holder nor", "Some Body Inc. nor").replace("3. N", "* N").replace("1. R", "* R").replace("2. R", "* R")
    whole = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    rows = [(name, entire(name)) for name in whole]
    rows += [("no appendix", entire("Apache-2.0").split("APPENDIX")[0]), ("bsd", named), ("header", header), ("gnu", gnu)]
    found = {r.doc_id: (r.licence, r.notices) for r in scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {
        **{name: (name, []) for name in whole},
        "no appendix": ("Apache-2.0", []), "bsd": ("BSD-3-Clause", []),
        "header": (None, ["Apache-2.0"]), "gnu": (None, ["GPL-2.0-or-later"]),
    }

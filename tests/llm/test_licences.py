"""Licence notices: templates, changed notices, and lines that only mention licences."""

from __future__ import annotations

from vitals.llm.licences import OTHERS, TEMPLATES, licence_notices

SCHEMA = "doc_id long, text string, family string"


def test_notices_are_found_and_named(spark):
    cases = {t: family for family, ts in TEMPLATES.items() for t in ts}
    cases |= {
        "This work is licensed under the GNU General Public License version 2.": "gpl",
        "Code released under the MIT license": "mit",
        "licensed under the apache license version 2.0": "apache",
        "This library is licensed under the GNU Lesser General Public License version 2.1": "lgpl",
        "Licensed under the GNU Affero General Public License, version 3": "agpl",
        "The text is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "Photo: CC BY-ND 4.0": "cc-by-nd",
        "CC BY 4.0": "cc-by",
        "All materials are available under the terms of the Eclipse Public License 2.0": "eclipse",
        "This project is not licensed under the MIT License": "unknown",
        "The code is no longer released under the Apache License, Version 2.0": "unknown",
        "Licensed under the Frobnicate Community Terms 7 with odd clauses on ducks": "unknown",
        "A dog license is needed in this town for any animal over a year": "unknown",
    } | {t: "unknown" for t in OTHERS}
    rows = [(i, f"plain line\n{t}\n\nlast line", "x") for i, t in enumerate(cases)]
    found = licence_notices(spark.createDataFrame(rows + [(None, rows[0][1], None), (500, None, None), (501, "", None)], SCHEMA)).collect()
    named = {r.doc_id: r for r in found}
    assert {i: named[i].family for i in named if i is not None and named[i].family != "unknown"} == {i: f for i, f in enumerate(cases.values()) if f != "unknown"}
    assert all(r.line == 1 and 0 <= r.probability <= 1 for r in found)
    assert None in named and not {500, 501} & set(named)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_full_and_wrapped_notices(spark):
    held = "Copyright 2021 Acme Corp. All rights reserved."
    within = "The ducks swam on the pond, and this text is released under the MIT License as the sailor said in May"
    texts = [f"MIT License\n\n{held}\n\n{MIT}\n\nthe end", GPL, BSD, MIT.replace("\n", " "), within, "Released under the MIT License\nAll rights reserved"]
    found = licence_notices(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    named = sorted((r.doc_id, r.line, r.family, r.notice) for r in found if r.family != "unknown")
    assert named == [
        (0, 2, "proprietary", held),
        (0, 4, "mit", MIT),
        (1, 0, "gpl", GPL),
        (2, 0, "bsd", BSD),
        (3, 0, "mit", texts[3]),
        (4, 0, "mit", within),
        (5, 0, "mit", "Released under the MIT License"),
        (5, 1, "proprietary", "All rights reserved"),
    ]


def test_empty_table(spark):
    assert licence_notices(spark.createDataFrame([], SCHEMA)).collect() == []

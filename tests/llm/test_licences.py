import re

from voxelmill.llm.licences import TEMPLATES, licence_templates, scan_licences


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_matches_equal_a_full_comparison(spark, make_docs, odd_texts):
    notices = [t for _, t in TEMPLATES] + ["released  UNDER the mit license", "Licensed under CC BY-NC-SA 4.0.", "The MIT License is short."]
    texts = odd_texts + notices + ["Intro.\n" + n + "\nMore words." for n in notices] + [TEMPLATES[12][1].replace(", ", ",\n")]
    found = {(r.doc_id, r.licence): round(r.dice, 9) for r in scan_licences(make_docs(list(enumerate(texts))), licence_templates(spark)).collect()}
    expected = {}
    for i, text in enumerate(texts):
        for passage in {*(text or "").split("\n"), text or ""}:
            have = pairs(passage)
            dice = [(-2 * len(have & pairs(t)) / (len(have) + len(pairs(t))), name) for name, t in TEMPLATES]
            best, name = min(dice)
            if -best >= 0.8:
                expected[i, name] = max(expected.get((i, name), 0), round(-best, 9))
    assert found == expected and len(expected) > 20


def test_notices_within_longer_lines(spark, make_docs):
    """Notices in the middle and at the end of prose, and none of a licence that only shares most words."""
    texts = [
        "This project is released under the MIT License.",
        "We wrote this for fun, and it is licensed under the Apache License, Version 2.0, so enjoy it as you like.",
        "Note that this work is licensed under the GNU Affero General Public License, version 3.",
        "The licence of this project is not known.",
    ]
    found = {(r.doc_id, r.licence, r.dice, r.passages) for r in scan_licences(make_docs(list(enumerate(texts))), licence_templates(spark)).collect()}
    assert found == {(0, "MIT", 1.0, 1), (1, "Apache-2.0", 1.0, 1), (2, "AGPL-3.0", 1.0, 1)}


def test_usual_headers_and_clauses(spark, make_docs):
    texts = {
        "BSD-2-Clause": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:\n",
        "GPL-3.0": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
                   " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
               "copyright notice and this permission notice appear in all copies.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    docs = make_docs([(i, "Copyright of the authors.\n" + text) for i, text in enumerate(texts.values())])
    found = {(r.doc_id, r.licence) for r in scan_licences(docs, licence_templates(spark)).collect()}
    assert found == set(enumerate(texts))

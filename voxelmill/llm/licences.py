"""Licence notices found by the Dice coefficient over word bigrams.

Lines, sentences, paragraphs and word windows as long as a template are
normalised (lower case, runs of letters and digits) and compared with licence
templates.  A Dice coefficient of at least t needs a share t / (2 - t) of a
template's bigrams, so of any few more than may be missing, its anchors, one
is there.  Only texts and windows with an anchor are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelmill.operators.joins import broadcast_checked

# Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # Standard file headers and characteristic clauses.
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain the "
                     "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
                     "binary form must reproduce the above copyright notice, this list of conditions and the following "
                     "disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain the "
                     "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
                     "binary form must reproduce the above copyright notice, this list of conditions and the following "
                     "disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither "
                     "the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                     " products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                "Software"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public"
                " License 2.0"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted, provided that the above copyright notice and this permission notice appear in "
            "all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
                  "means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
]


def licence_templates(spark: SparkSession) -> DataFrame:
    """The templates above as rows of (licence, template)."""
    return spark.createDataFrame(TEMPLATES, "licence string, template string")


def normal_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    # The last word has none after it, which gives a null.
    return F.array_compact(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)))


def word_bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words of a text, normalised."""
    return F.array_distinct(_pairs(normal_words(text)))


def scan_licences(
    docs: DataFrame, templates: DataFrame, min_dice: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licences whose notices a document holds: the id column, ``licence``, ``dice`` of the best match, ``passages``.

    Where passages overlap by half of one or more, that which shares the most
    bigrams with its template counts (ties: the higher coefficient, then the
    licence that sorts first).  Equal passages of a document count once.
    Documents without a notice, null and empty texts give no rows; rows that
    share an id, a null one too, are reported as one document.  ``templates``
    has (licence, template); templates of fewer than two words match nothing.
    """
    needed = F.ceil(F.col("m") * min_dice / (2 - min_dice) - 1e-9)
    # Long words are rare, so anchors of long words meet few texts.
    by_length = F.array_sort(F.transform("wanted", lambda pair: F.struct((-F.length(pair)).alias("n"), pair.alias("pair"))))
    wanted = (
        templates.select("licence", F.size(normal_words(F.col("template"))).alias("length"), word_bigrams(F.col("template")).alias("wanted"))
        .withColumn("m", F.size("wanted")).filter("m > 0")
        .withColumn("anchors", F.slice(by_length["pair"], F.lit(1), (F.col("m") - needed + 1).cast("int")))
    )
    # The longer word of each anchor, for a look at a text's words before its bigrams are made.
    longer_word = F.element_at(F.array_sort(F.transform(
        F.split("anchor", " "), lambda word: F.struct(F.length(word).alias("n"), word.alias("word")))), -1)["word"]
    every_anchor = wanted.select(F.explode("anchors").alias("anchor")).agg(
        F.collect_set("anchor").alias("every"), F.collect_set(longer_word).alias("signs"))
    anchored = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .withColumn("words", normal_words(F.col("text")))
        .crossJoin(broadcast_checked(every_anchor)).filter(F.arrays_overlap("words", "signs"))
        .withColumn("pairs", _pairs(F.col("words"))).filter(F.arrays_overlap("pairs", "every")).drop("every", "signs")
        .withColumn("mark", F.xxhash64("text"))
        .join(broadcast_checked(wanted), F.arrays_overlap("pairs", "anchors"))
    )

    # Windows of a template's length around each of its anchors.
    last = F.size("words") - F.col("length")
    places = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda at: F.array_contains("anchors", F.get("pairs", at)))
    starts = F.flatten(F.transform(places, lambda at: F.sequence(
        F.least(F.greatest(at - F.col("length") + 2, F.lit(0)), last), F.least(at, last))))
    windows = F.transform(
        F.when(last >= 0, F.array_distinct(starts)).otherwise(F.array().cast("array<int>")),
        lambda start: F.struct(F.slice("words", start + 1, F.col("length")).alias("words"), start.alias("start"), F.lit(None).cast("string").alias("passage")))

    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(p, F.lit("\n")))
    parts = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"(?<=[.!?])\s+"), paragraphs))
    passages = F.transform(parts, lambda part: F.struct(
        normal_words(part).alias("words"), F.lit(None).cast("int").alias("start"), part.alias("passage")))

    # Too few or too many bigrams rule a template out before any are compared.
    fewest, most = F.col("m") * min_dice / (2 - min_dice) - 1e-9, F.col("m") * (2 - min_dice) / min_dice + 1e-9
    candidates = (
        anchored.select("id", "mark", "licence", "wanted", "m", "text", F.explode(F.concat(windows, passages)).alias("p"))
        .select("id", "mark", "licence", "wanted", "m", "text", "p.*").filter(F.size("words") - 1 >= fewest)
        .withColumn("have", F.array_distinct(_pairs(F.col("words")))).filter(F.size("have").between(fewest, most))
    )
    matches = (
        candidates.withColumn("shared", F.size(F.array_intersect("have", "wanted")))
        .withColumn("dice", 2 * F.col("shared") / (F.size("have") + F.col("m"))).filter(F.col("dice") >= min_dice)
    )
    before = F.expr("left(text, locate(passage, text) - 1)")
    start = F.coalesce("start", F.size(F.array_remove(normal_words(before), "")))
    found = matches.withColumn("start", start).select("id", "mark", F.struct(
        (-F.col("shared")).alias("unshared"), (-F.col("dice")).alias("unlike"), "licence", "start",
        (F.col("start") + F.size("words")).alias("end"), F.xxhash64("words").alias("passage")).alias("match")
    ).groupBy("id", "mark").agg(F.collect_set("match").alias("all"))

    def outdone(match: Column) -> Column:
        def by(other: Column) -> Column:
            common = F.least(match["end"], other["end"]) - F.greatest(match["start"], other["start"])
            return (other < match) & (2 * common >= match["end"] - match["start"])

        return F.exists("all", by)

    return (
        found.select("id", F.explode(F.filter("all", lambda match: ~outdone(match))).alias("match"))
        .groupBy("id", F.col("match.licence").alias("licence"))
        .agg(F.max(-F.col("match.unlike")).alias("dice"), F.count_distinct("match.passage").alias("passages"))
        .withColumnRenamed("id", id_col)
    )

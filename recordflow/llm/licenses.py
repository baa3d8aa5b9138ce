"""Find license texts in documents, also slightly changed ones.

Documents are read as overlapping windows of word shingles, sized for the
templates they are compared with. A window and a template become candidates if
any of their MinHash bands agree, and a candidate counts once enough of the
template's shingles stand in the window.

A match lacks few of a template's shingles, so it holds at least one of any
slightly larger choice of them. Windows without such a shingle are left out
before hashing; that loses nothing. All of this
is DataFrame functions.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words of a shingle.
WORDS = 5

#: MinHash bands of one value each. A template fills at least a sixth of the
#: shingles that it and its window have together, so all bands of a match differ
#: with a probability under (5/6) ** 64, or 1 in 100,000.
BANDS = 64

#: Marks that separate words like spaces do.
MARKS = ".,;:!?()[]\"'*#/\t\n\v\f\r"

#: Shingles of a passage. Longer templates are cut into passages, so parts of a text count too.
PASSAGE = 64

#: Templates of fewer shingles must stand whole: such notices often differ by one word, the version.
SHORT = 16

#: Bits of the filter that finds template shingles in documents.
FILTER_BITS = 1 << 20

#: Whole license texts, one file for each SPDX name.
TEXTS = "license_texts"

#: Names that notices give to licenses. Those of one or two words need a verb before them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "MIT": ["MIT", "MIT/Expat", "Expat"],
    "ISC": ["ISC"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0", "Creative Commons CC0 1.0", "CC0 1.0", "CC0-1.0"],
    "Unlicense": ["Unlicense"],
} | {
    f"{short}-{version}": [
        f"{full}{form}" for full in (f"GNU {name}", f"GNU {name} ({short})") for form in (f" version {version}", f" v{version}", f" {version}")
        + ((f" version {version[0]}", f" v{version[0]}", f" {version[0]}") if version[-1] == "0" else ())
    ] + [f"{gnu}{short}{form}" for gnu in ("", "GNU ") for form in (f" {version}", f"-{version}", f" v{version}", f"v{version}", f" version {version}")
         + ((f" v{version[0]}", f"v{version[0]}", f"-{version[0]}", f" version {version[0]}") if version[-1] == "0" else ())]
    for short, name, version in [
        ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"),
        ("AGPL", "Affero General Public License", "3.0"),
    ]
} | {
    f"CC-{short}-4.0": [f"Creative Commons {name} 4.0", f"CC {short} 4.0", f"CC-{short} 4.0", f"CC-{short}-4.0"]
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]
}

VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "offered", "shared", "is", "are"]

#: Notices that name no license right after "under", and parts that tell similar texts apart.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-2-Clause", "provided with the distribution. This software is provided"),
    ("BSD-3-Clause", "promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
] + [
    (license, f"GNU {name} as published by the Free Software Foundation; {either}version {version} of the License")
    for license, name, version in [
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3"),
    ]
    for either in ("either ", "")
] + [
    (f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International")
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]
]


def _plain(text: str) -> str:
    """The words of a text as ``shingles`` reads them."""
    return " ".join(text.lower().translate(str.maketrans(MARKS, " " * len(MARKS))).split())


def known_licenses() -> list[tuple[str, str]]:
    """SPDX names with whole license texts and with the usual wordings of notices."""
    out = list(NOTICES)
    for license, names in NAMES.items():
        for name in names:
            whole: list[str] = []  # shortest first; a notice that holds another one adds nothing
            for kind in (name, f"{name} License", f"{name} Licence"):
                for under in ("under", "under the", "under a", "under an", "terms of the"):
                    notice = _plain(f"{under} {kind}")
                    if len(notice.split()) == WORDS - 1:
                        out += [(license, f"{verb} {notice}") for verb in VERBS]
                    elif len(notice.split()) >= WORDS and not any(f"{w} " in f"{notice} " for w in whole):
                        whole.append(notice)
            out += [(license, notice) for notice in whole]
    for file in sorted(files(__package__).joinpath(TEXTS).iterdir(), key=lambda f: f.name):
        out.append((file.name.removesuffix(".txt"), file.read_text("utf-8")))
    return out


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Fingerprints of all ``WORDS``-word runs, in order; marks and case don't matter."""
    none = F.array().cast("array<long>")

    def runs(words: Column) -> Column:
        last = F.size(words) - WORDS
        each = F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(WORDS)]))
        return F.when(last >= 0, each).otherwise(none)

    words = F.split(F.trim(F.translate(F.lower(F.coalesce(text, F.lit(""))), MARKS, " " * len(MARKS))), " +")
    return _with(words, runs)


def _bands(values: Column) -> Column:
    """The smallest hash of a set under each of the band's hash functions."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.struct(band.alias("band"), F.array_min(F.transform(values, lambda x: F.xxhash64(band, x))).alias("least")),
    )


def _filter(values: set[int]) -> Callable[[Column], Column]:
    """A test that lets ``values`` through, and few others, which costs time but changes no result.

    It is a bitmap, as one literal; a list of all values would make the plan slow to prepare.
    """
    bits = [0] * (FILTER_BITS >> 6)
    for value in values:
        for shift in (0, 32):
            bit = (value >> shift) & (FILTER_BITS - 1)
            bits[bit >> 6] |= 1 << (bit & 63)
    held = F.from_json(F.lit(json.dumps([b - (b >> 63 << 64) for b in bits])), "array<bigint>")

    def test(value: Column) -> Column:
        first, second = (F.shiftright(value, shift).bitwiseAND(F.lit(FILTER_BITS - 1)) for shift in (0, 32))
        return (_bit(held, first) == 1) & (_bit(held, second) == 1)

    return test


def _bit(held: Column, bit: Column) -> Column:
    return F.getbit(F.get(held, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int"))


def _least_shingles(size: int, least: float) -> int:
    """How many of a template's ``size`` shingles must stand in a window."""
    return size if size < SHORT else math.ceil(size * least - 1e-9)


def _passages(texts: list[tuple[str, list[int]]], least: float) -> list[dict]:
    """Templates of at most ``PASSAGE`` shingles, with every license whose texts hold them.

    ``keys`` are so many of a template's shingles, rare ones first, that no match lacks them all.
    """
    own: dict[str, set[int]] = defaultdict(set)
    parts: dict[tuple[int, ...], None] = {}
    for license, values in texts:
        own[license].update(values)
        for at in range(0, len(values), PASSAGE):
            at = max(min(at, len(values) - PASSAGE), 0)
            parts[tuple(dict.fromkeys(values[at:at + PASSAGE]))] = None
    uses = Counter(value for part in parts for value in part)
    out = []
    for part in parts:
        needed = _least_shingles(len(part), least)
        out.append({
            "licenses": sorted(name for name, held in own.items() if len(held.intersection(part)) >= needed),
            "wanted": part, "needed": needed, "reach": 1 << (len(part) - 1).bit_length(),
            "keys": sorted(part, key=lambda value: (uses[value], value))[:len(part) - needed + 1],
        })
    return out


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Each license found in each document: ``doc_id, license, containment, first_word``.

    A document holds a license if it holds a notice or any passage of its text. A
    passage matches where at least the share ``least`` of its 5-word shingles stands
    close together; a short notice must stand whole. ``containment`` is the best share
    among a license's passages, and ``first_word`` counts the words before the earliest
    window with a match.

    Some passages stand in several licenses. They count for those of which the document
    also holds a passage of their own, and for all of them if there is none.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents without
    a license, null and empty texts give no row, and repeated rows give one.
    ``templates``, names and texts held in the query plan, must have at least ``WORDS``
    words each; without them, those of ``known_licenses`` are used.
    """
    spark: SparkSession = docs.sparkSession

    def table(rows: list[dict], schema: str) -> DataFrame:
        return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")).alias("t")).select("t.*")

    given = [{"license": license, "template": text} for license, text in (known_licenses() if templates is None else templates)]
    texts = table(given, "license:string,template:string").select("license", shingles(F.col("template")).alias("s"))
    rows = _passages([(row.license, row.s) for row in texts.collect()], least)  # the templates given, no data
    if any(not row["wanted"] for row in rows) or len(rows) == 0:
        raise ValueError(f"a template needs at least {WORDS} words")
    keys: dict[int, set[int]] = defaultdict(set)
    for row in rows:
        keys[row["reach"]].update(row.pop("keys"))

    def windows(every: Column, places: Column, reach: int) -> Column:
        """Windows of twice ``reach`` shingles, each half-way over the next, around ``places``."""
        own = F.transform(places, lambda at: F.floor(at / reach).cast("int"))
        both = F.array_distinct(F.flatten(F.transform(own, lambda at: F.array(at, F.greatest(at - 1, F.lit(0))))))
        return F.transform(both, lambda at: F.struct(
            F.lit(reach).alias("reach"), (at * reach).alias("start"),
            F.slice(every, at * reach + 1, F.lit(2 * reach)).alias("inside"),
        ))

    def around_hits(every: Column) -> Column:
        anything = _filter(set().union(*keys.values()))
        hits = F.filter(
            F.transform(every, lambda x, at: F.when(anything(x), F.struct(x.alias("x"), at.alias("at")))), lambda hit: hit.isNotNull()
        )

        def of(found: Column, reach: int) -> Column:
            wanted = _filter(keys[reach])
            return F.transform(F.filter(found, lambda hit: wanted(hit["x"])), lambda hit: hit["at"])

        return _with(hits, lambda found: F.concat(*[windows(every, of(found, reach), reach) for reach in sorted(keys)]))

    found = docs.select("doc_id", F.explode(_with(shingles(F.col("text")), around_hits)).alias("w")).select("doc_id", "w.*")
    hashed = found.withColumn("b", F.explode(_bands(F.col("inside")))).select("*", "b.band", "b.least").drop("b")
    known = table(rows, "licenses:array<string>,wanted:array<bigint>,needed:int,reach:int")
    known = known.withColumn("b", F.explode(_bands(F.col("wanted")))).select("*", "b.band", "b.least").drop("b")
    candidates = hashed.join(F.broadcast(known), ["reach", "band", "least"])
    common = F.size(F.array_intersect("wanted", "inside"))
    matches = (
        candidates.withColumn("common", common).where("common >= needed")
        .groupBy("doc_id", "licenses")
        .agg(F.max(F.col("common") / F.size("wanted")).alias("containment"), F.min("start").cast("long").alias("first_word"))
    )
    alone = F.collect_set(F.when(F.size("licenses") == 1, F.get("licenses", F.lit(0)))).over(Window.partitionBy("doc_id"))
    sure = F.array_intersect("licenses", "alone")
    return (
        matches.withColumn("alone", alone)
        .withColumn("license", F.explode(F.when(F.size(sure) > 0, sure).otherwise(F.col("licenses"))))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )

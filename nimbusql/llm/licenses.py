"""Detect licence notices with ordered signature rules.

A licence shows by its name, by its SPDX identifier, by the standard header of
files under it, or by its own text. Phrases around a name only make a detection
surer. A rule runs only on texts that hold its keywords. Where detections
overlap, the surer one stands and those that lie within it are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nimbusql.llm import text_arrays as ta
from nimbusql.sources.tables import read_table

#: Phrases whose every occurrence counts, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword and name pattern of each licence family, in lower case. Whatever a pattern matches holds its keyword.
FAMILIES = (
    ("afl-3.0", "academic free", r"academic free licen[sc]e(?:,? v(?:ersion )?3(?:\.0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3.0", "agpl", r"agpl(?:[ -]?v?3(?:\.0)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e,? (?:version |v)?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e(?:,? (?:version |v)?2(?:\.0)?)?|apache[ -]2(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: (?:version )?2(?:\.0)?)?"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2-clause|two-clause|freebsd) bsd licen[sc]e|bsd[ -]2[ -]clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised|3-clause|three-clause) )?bsd licen[sc]e|bsd[ -]3[ -]clause(?: licen[sc]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("busl-1.1", "business source", r"business source licen[sc]e"),
    ("cc-by-3.0", "cc", r"cc[ -]by[ -]3\.0"),
    ("cc-by-3.0", "attribution", r"creative commons attribution 3\.0(?: international| unported)?(?: licen[sc]e)?"),
    ("cc-by-4.0", "cc", r"cc[ -]by[ -]4\.0"),
    ("cc-by-nc", "cc", r"cc[ -]by[ -]nc(?:[ -]\d\.\d)?"),
    ("cc-by-nc-nd", "cc", r"cc[ -]by[ -]nc[ -]nd(?:[ -]\d\.\d)?"),
    ("cc-by-nc-sa", "cc", r"cc[ -]by[ -]nc[ -]sa(?:[ -]\d\.\d)?"),
    ("cc-by-nd", "cc", r"cc[ -]by[ -]nd(?:[ -]\d\.\d)?"),
    ("cc-by-sa", "cc", r"cc[ -]by[ -]sa(?:[ -]\d\.\d)?"),
    ("cc-by", "attribution", r"creative commons attribution(?: \d\.\d)?(?: international)?(?: licen[sc]e)?"),
    ("cc0-1.0", "cc0", r"cc0(?:[ -]1\.0)?(?: universal)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e"),
    ("cecill-2.1", "cecill", r"cecill(?:[ -]v?\d(?:\.\d)?)?"),
    ("ecl-2.0", "educational community", r"educational community licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?:,? (?:version |v )?\d(?:\.\d)?)?"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[sc]e"),
    ("gpl-2.0", "gpl", r"gpl[ -]?v?2(?:\.0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v)2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"gpl[ -]?v?3(?:\.0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e,? (?:version |v)3(?:\.0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e,? (?:version |v)2\.1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?:,? (?:version |v)3(?:\.0)?)?"),
    ("lppl-1.3c", "latex", r"latex project public licen[sc]e"),
    ("mit", "mit", r"mit(?:/x11|/expat)? licen[sc]e"),
    ("mit-0", "mit", r"mit no attribution licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? (?:version |v)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?:,? (?:version |v)?2(?:\.0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[sc]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e"),
    ("osl-3.0", "open software", r"open software licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e"),
    ("public-domain", "public domain", r"(?<!not in the )(?<!not )public domain"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e"),
    ("unlicense", "unlicen", r"unlicen[sc]e"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[sc]e"),
    ("wtfpl", "do what", r"do what the f\w+ you want to public licen[sc]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e"),
)

#: Phrases around a name, from the surest to the barest: keyword, pattern with the name at NAME, confidence.
NOTICES = (
    ("spdx", r"spdx-licen[sc]e-identifier:\s*NAME", 1.0),
    ("under", r"(?:re-?)?(?:licen[sc]ed|released|distributed|published|available|made available) under (?:the )?(?:terms of (?:the )?)?NAME", 0.95),
    ("subject to", r"subject to (?:the )?(?:terms of (?:the )?)?NAME", 0.85),
    ("under", r"under (?:the )?(?:terms of (?:the )?)?NAME", 0.8),
    ("", r"NAME", 0.5),
)

#: Notices that name no licence.
GENERAL = (
    ("reserved", "rights reserved", r"(?:all|some) rights reserved", 0.7),
    ("copyright", "copyright", r"copyright (?:\(c\)|©)? ?(?:19|20)\d\d", 0.6),
    ("proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary", 0.9),
)

#: Label, keyword and pattern of standard headers and of sentences from the licences themselves.
SIGNATURES = (
    ("afl-3.0", "academic free", r"this academic free licen[sc]e \(the .license.\) applies to any original work"),
    ("agpl-3.0", "affero", r"under the terms of the gnu affero general public license(?:,? version 3)? as published by the free software foundation"),
    ("agpl-3.0", "affero", r"the gnu affero general public license is a free, copyleft license"),
    ("apache-1.1", "redistribution and use", r"redistribution and use in source and binary forms.{0,1500}?this product includes software developed by the apache software foundation"),
    ("apache-2.0", "apache.org/licenses", r"(?:you may not use this file except in compliance with the license\. you may obtain a copy of the license at )?(?:https?://)?(?:www\.)?apache\.org/licenses/license-2\.0"),
    ("apache-2.0", "each contributor hereby grants", r"each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"),
    ("artistic-2.0", "given free software package", r"this license establishes the terms under which a given free software package may be copied"),
    ("blueoak-1.0.0", "as much permission", r"this license gives everyone as much permission to work with this software as possible"),
    ("bsd-2-clause", "redistribution and use", r"redistribution and use in source and binary forms.{0,900}?provided with the distribution\. this software is provided"),
    ("bsd-3-clause", "redistribution and use", r"redistribution and use in source and binary forms.{0,1500}?may (?:not )?be used to endorse or promote products"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("busl-1.1", "non-production use", r"redistribute, and make non-production use of the licensed work"),
    ("cc-by-nc-nd", "creative", r"creative ?commons(?:\.org/licenses/by-nc-nd| attribution[ -]non-?commercial[ -]no-?deriv(?:ative|ative work)?s)"),
    ("cc-by-nc-sa", "creative", r"creative ?commons(?:\.org/licenses/by-nc-sa| attribution[ -]non-?commercial[ -]share[ -]?alike)"),
    ("cc-by-nc", "creative", r"creative ?commons(?:\.org/licenses/by-nc(?!-)| attribution[ -]non-?commercial(?![ -](?:no-?deriv|share)))"),
    ("cc-by-nd", "creative", r"creative ?commons(?:\.org/licenses/by-nd| attribution[ -]no-?deriv(?:ative|ative work)?s)"),
    ("cc-by-sa", "creative", r"creative ?commons(?:\.org/licenses/by-sa| attribution[ -]share[ -]?alike)"),
    ("cc-by-3.0", "creativecommons", r"creativecommons\.org/licenses/by/3\.0"),
    ("cc-by-4.0", "creativecommons", r"creativecommons\.org/licenses/by/4\.0"),
    ("cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero"),
    ("cc0-1.0", "affirmer", r"affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives"),
    ("cddl-1.0", "common development", r"subject to the terms of the common development and distribution license"),
    ("cecill-2.1", "french law", r"governed by the cecill license under french law"),
    ("ecl-2.0", "educational community", r"licensed under the educational community license, version 2\.0"),
    ("epl-2.0", "eclipse", r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v(?:ersion)?)? ?2\.0"),
    ("epl-2.0", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("eupl-1.2", "eupl", r"licensed under the eupl"),
    ("gfdl-1.3", "documentation", r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license"),
    ("gpl-2.0", "general public", r"under the terms of the gnu general public license(?: version 2)? as published by the free software foundation(?:[;,] (?:either )?version 2)?(?![;,] (?:either )?version 3)"),
    ("gpl-2.0", "take away your freedom", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "general public", r"under the terms of the gnu general public license as published by the free software foundation[;,] (?:either )?version 3"),
    ("gpl-3.0", "general public", r"the gnu general public license is a free, copyleft license"),
    ("isc", "with or without fee", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2.1", "lesser", r"under the terms of the gnu lesser general public license as published by the free software foundation[;,] (?:either )?version 2\.1"),
    ("lgpl-3.0", "lesser", r"under the terms of the gnu lesser general public license as published by the free software foundation[;,] (?:either )?version 3"),
    ("lgpl-3.0", "lesser", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("lppl-1.3c", "latex", r"distributed and/or modified under the conditions of the latex project public license"),
    ("mit-0", "hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.{0,350}?is furnished to do so\. the software is provided"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1\.1"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license, v\. 2\.0"),
    ("ms-pl", "accompanying software", r"this license governs use of the accompanying software\. if you use the software, you accept this license"),
    ("mulanpsl-2.0", "mulan", r"according to the terms and conditions of the mulan psl v2"),
    ("ncsa", "hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.{0,80}?to deal with the software"),
    ("odbl-1.0", "opendatacommons", r"opendatacommons\.org/licenses/odbl"),
    ("ofl-1.1", "font software", r"permission is hereby granted, free of charge, to any person obtaining a copy of the font software"),
    ("osl-3.0", "open software", r"this open software licen[sc]e \(the .license.\) applies to any original work"),
    ("postgresql", "without a written agreement", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("psf-2.0", "python software", r"this license agreement is between the python software foundation"),
    ("public-domain", "disclaims copyright", r"the authors? disclaims copyright to this source code"),
    ("sspl-1.0", "third parties as a service", r"make the functionality of the program or a modified version available to third parties as a service"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "hereby granted", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software, associated documentation and/or data"),
    ("w3c", "without fee or royalty", r"with or without modification, for any purpose and without fee or royalty is hereby granted"),
    ("wtfpl", "you just do what", r"you just do what the f\w+ you want to"),
    ("zlib", "as-is", r"this software is provided .as-is., without any express or implied warranty\. in no event will the authors be held liable"),
    ("zpl-2.1", "zope", r"subject to the provisions of the zope public license"),
)

#: Beginnings that several licences share, with the label of the most common one or of all; longer signatures overrule them.
OPENINGS = (
    ("mit", "hereby granted", r"permission is hereby granted, free of charge(?:, to any person obtaining a copy of this software and associated documentation files)?"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
)

#: An SPDX expression: identifiers joined by operators, some in brackets.
SPDX = re.compile(r"spdx-licen[sc]e-identifier: ?(\(*[a-z0-9.+-]+\)*(?: (?:and|or|with) \(*[a-z0-9.+-]+\)*)*)")
_SPDX_ID = re.compile(r"(?<!with )(?<![a-z0-9.+-])(?!(?:and|or|with) )[a-z0-9][a-z0-9.+-]*")
#: What identifiers have beyond the labels: later versions, and versions of the restricted Creative Commons licences.
_SPDX_REST = re.compile(r"(?:-only|-or-later|\+)?[.-]*$|(?<=^cc-by-n[cd])-\d.*|(?<=^cc-by-sa)-\d.*|(?<=^cc-by-nc-[ns][da])-\d.*")
#: Marks of comments and quotes, which stand between the words of a notice that is wrapped over lines.
_MARKS = frozenset("* ** # ## // /// /* /** */ ; ;; -- % %% > | !".split())


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    confidence: float


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    confidence: float


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, those of highest priority first."""
    named = [
        Rule(label, (word, keyword) if word else (keyword,), re.compile(rf"\b{notice.replace('NAME', f'(?:{name})')}(?![a-z0-9])"), confidence)
        for word, notice, confidence in NOTICES
        for label, keyword, name in FAMILIES
    ]
    own = [(*x, 0.97) for x in SIGNATURES] + [(*x, 0.9) for x in OPENINGS]
    general = [Rule(label, (keyword,), re.compile(pattern), confidence) for label, keyword, pattern, confidence in (*own, *GENERAL)]
    return tuple(sorted(named + general, key=lambda r: -r.confidence))


@lru_cache(maxsize=1)
def _keywords() -> tuple[str, ...]:
    return tuple(sorted({k for rule in signature_rules() for k in rule.keywords}))


@lru_cache(maxsize=1)
def _labels() -> frozenset[str]:
    return frozenset(rule.label for rule in signature_rules())


def detect_licenses(text: str) -> list[Detection]:
    """The notices of one text in lower case; none lies within another.

    Places count in the text without marks of comments and with single spaces.
    """
    text = " ".join([word for word in text.split() if word not in _MARKS])
    present = {k for k in _keywords() if k in text}
    found = []
    for priority, rule in enumerate(signature_rules() if present - {""} else ()):
        if present.issuperset(rule.keywords):
            found += [(m.start(), m.end(), priority, rule) for m in rule.pattern.finditer(text)]
    for m in SPDX.finditer(text) if "spdx" in present else ():
        for place, x in enumerate(_SPDX_ID.finditer(text, *m.span(1))):
            label = _SPDX_REST.sub("", x.group())
            # After an operator, only a known name is part of the expression; anything else is the sentence around it.
            if place and label not in _labels():
                break
            found.append((*x.span(), -1, Rule(label, (), SPDX, 1.0)))
    # Sure rules first, and of equally sure ones the longest; the earlier rule breaks ties.
    found.sort(key=lambda f: (-f[3].confidence, f[0] - f[1], f[2], f[0]))
    kept: list[Detection] = []
    for start, end, _, rule in found:
        if not any(k.start <= start and end <= k.end for k in kept):
            kept.append(Detection(start, end, rule.label, rule.confidence))
    return sorted(kept)


_LETTER = np.zeros(256, bool)
_LETTER[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

RESULT = "doc_id {id}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every text, one row per input row.

    Words are runs of English letters (in either case), digits and characters
    beyond ASCII. ``n_base`` counts the places where a phrase of ``PHRASES``
    stands word by word, ``first_word`` and ``last_word`` are the outermost of
    them, ``labels`` adds those of the signature rules to ``base_labels``, and
    ``score`` is the surest notice's confidence. A null text counts as empty.
    """
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_scan, RESULT.format(id=rows.schema["doc_id"].dataType.simpleString()))


def _phrase_places(hashes: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """First words of every place of each phrase that lies in one text."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = {}
    for phrase in PHRASES:
        data, offsets = ta.utf8(pa.array(phrase.split()))
        parts = ta.span_hashes(ta.prefix_hashes(data), offsets[:-1], offsets[1:])
        at = np.flatnonzero(hashes[: len(hashes) - len(parts) + 1] == parts[0]) if len(hashes) >= len(parts) else np.zeros(0, np.int64)
        for k, part in enumerate(parts):
            at = at[(hashes[at + k] == part) & (doc[at + k] == doc[at])]
        out[phrase] = at
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches):
        data, offsets = ta.utf8(batch["text"])
        data, n = _LOWER[data], batch.num_rows
        starts, ends, bounds = ta.words(data, offsets, _LETTER)
        places = _phrase_places(ta.span_hashes(ta.prefix_hashes(data), starts, ends), bounds)
        count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        base = [set() for _ in range(n)]
        for phrase, at in places.items():
            doc = np.searchsorted(bounds, at, "right") - 1
            np.add.at(count, doc, 1)
            np.minimum.at(first, doc, at - bounds[doc])
            np.maximum.at(last, doc, at - bounds[doc])
            for d in set(doc.tolist()):
                base[d].add(PHRASES[phrase])
        found = [detect_licenses(t) for t in ta.strings(data, offsets).to_pylist()]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "n_base": count,
                "first_word": pa.array(first, mask=count == 0),
                "last_word": pa.array(last, mask=count == 0),
                "base_labels": [",".join(sorted(b)) for b in base],
                "labels": [",".join(sorted(b | {d.label for d in f})) for b, f in zip(base, found, strict=True)],
                "score": [max([0.0, *(0.5 for _ in b), *(d.confidence for d in f)]) for b, f in zip(base, found, strict=True)],
            }
        )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_table(spark, root, "documents"))

"""License detection with ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from crease.llm.common import map_with_ids

# Phrases whose every occurrence counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class License(NamedTuple):
    """Regexes over lower-case words joined by one space. Each begins with plain letters, by
    which texts without it are passed over."""
    names: tuple[str, ...]  # name the license wherever they stand
    short: tuple[str, ...] = ()  # name it only after words like "licensed under"; SPDX identifiers
    texts: tuple[str, ...] = ()  # from its header or full text


LICENSES = {
    "0bsd": License((r"0bsd", r"zero clause bsd", r"bsd zero clause"), (r"bsd 0 clause",)),
    "afl": License((r"academic free licen[cs]e",), (r"afl",)),
    "agpl": License((r"affero general public licen[cs]e", r"affero gpl", r"agpl(?:v?3)?"), (r"affero",),
                    (r"remote network interaction use with the gnu general public licen[cs]e",)),
    "apache-1.1": License((r"apache software licen[cs]e version 1 1", r"apache licen[cs]e 1 1", r"apache 1 1"), (),
                          (r"this product includes software developed by the apache software foundation",)),
    "apache-2.0": License((r"apache licen[cs]e", r"apache software licen[cs]e", r"apache 2(?: 0)?", r"apache v2(?: 0)?"),
                          (r"apache", r"asl 2 0", r"al2"),
                          (r"you may not use this file except in compliance with the licen[cs]e",
                           r"www apache org licen[cs]es licen[cs]e 2 0")),
    "apsl": License((r"apple public source licen[cs]e",), (r"apsl",)),
    "artistic": License((r"artistic licen[cs]e", r"perl artistic"), (r"artistic", r"the same terms as perl(?: itself)?"),
                        (r"under the same terms as perl itself",)),
    "beerware": License((r"beerware", r"beer ware licen[cs]e"), (r"beer ware",),
                        (r"if we meet some day and you think this stuff is worth it",)),
    "blue-oak": License((r"blue oak model licen[cs]e", r"blueoak 1 0 0"), (r"blueoak",)),
    "boost": License((r"boost software licen[cs]e", r"bsl 1 0"), (r"boost", r"bsl"),
                     (r"www boost org licen[cs]e 1 0 txt",
                      r"obtaining a copy of the software and accompanying documentation covered by this licen[cs]e")),
    "bsd": License((r"bsd licen[cs]e", r"bsd style licen[cs]e", r"bsd [1234] clause", r"berkeley licen[cs]e",
                    r"new bsd", r"modified bsd", r"simplified bsd", r"revised bsd", r"freebsd licen[cs]e",
                    r"two clause bsd", r"three clause bsd", r"2 clause bsd", r"3 clause bsd", r"4 clause bsd"), (r"bsd",),
                   (r"redistribution and use in source and binary forms",
                    r"redistributions of source code must retain the above copyright notice",
                    r"redistributions in binary form must reproduce the above copyright notice",
                    r"neither the name of .{1,80} nor the names of its contributors may be used",
                    r"governed by a bsd style licen[cs]e")),
    "busl": License((r"business source licen[cs]e", r"busl 1 1"), (r"busl",)),
    "cc-by-nc-nd": License((r"cc by nc nd", r"attribution non ?commercial no ?deriv\w+",
                            r"creative commons attribution non ?commercial no ?deriv\w+"), (r"by nc nd",),
                           (r"creativecommons org licen[cs]es by nc nd",)),
    "cc-by-nc-sa": License((r"cc by nc sa", r"attribution non ?commercial share ?alike",
                            r"creative commons attribution non ?commercial share ?alike"), (r"by nc sa",),
                           (r"creativecommons org licen[cs]es by nc sa",)),
    "cc-by-nc": License((r"cc by nc", r"creative commons attribution non ?commercial",
                         r"creative commons non ?commercial"), (r"by nc",), (r"creativecommons org licen[cs]es by nc",)),
    "cc-by-nd": License((r"cc by nd", r"creative commons attribution no ?deriv\w+"), (r"by nd",),
                        (r"creativecommons org licen[cs]es by nd",)),
    "cc-by-sa": License((r"cc by sa", r"creative commons attribution share ?alike", r"creative commons share ?alike"),
                        (r"by sa",), (r"creativecommons org licen[cs]es by sa",)),
    "cc-by": License((r"creative commons attribution", r"cc by"), (r"ccby",), (r"creativecommons org licen[cs]es by",)),
    "cc0": License((r"cc0", r"creative commons zero", r"cc zero"), (), (r"creativecommons org publicdomain zero",)),
    "cddl": License((r"common development and distribution licen[cs]e", r"cddl"),),
    "cecill": License((r"cecill(?: [bc])?",),),
    "cpal": License((r"common public attribution licen[cs]e",), (r"cpal",)),
    "cpl": License((r"common public licen[cs]e",), (r"cpl",)),
    "ecl": License((r"educational community licen[cs]e",), (r"ecl",)),
    "elastic": License((r"elastic licen[cs]e",), (r"elastic",)),
    "epl": License((r"eclipse public licen[cs]e", r"epl [12] 0", r"epl v[12]\w*"), (r"epl",),
                   (r"www eclipse org legal epl",)),
    "eupl": License((r"european union public licen[cs]e", r"eupl"),),
    "gfdl": License((r"free documentation licen[cs]e", r"gfdl"), (r"fdl",),
                    (r"with no invariant sections no front cover texts",)),
    "gpl": License((r"gnu gpl(?:v?[123])?", r"gnu general public licen[cs]e", r"gpl ?v?[123]"), (r"gpl",),
                   (r"it under the terms of the gnu general public licen[cs]e",
                    r"www gnu org licen[cs]es gpl")),
    "hpnd": License((r"historical permission notice and disclaimer",), (r"hpnd",)),
    "isc": License((r"isc licen[cs]e", r"internet systems consortium licen[cs]e"), (r"isc",),
                   (r"permission to use copy modify and(?: or)? distribute this software for any purpose",)),
    "lgpl": License((r"lesser general public licen[cs]e", r"library general public licen[cs]e", r"lesser gpl",
                     r"lgpl(?: ?v?[23])?"), (), (r"www gnu org licen[cs]es lgpl",)),
    "lppl": License((r"latex project public licen[cs]e", r"lppl"), (), (r"www latex project org lppl",)),
    "mit-0": License((r"mit no attribution", r"mit 0"),),
    "mit": License((r"mit licen[cs]e", r"mit style licen[cs]e", r"expat licen[cs]e", r"mit x11", r"x11 licen[cs]e"),
                   (r"mit", r"expat", r"x11"),
                   (r"permission is hereby granted free of charge to any person obtaining a copy of this software",
                    r"opensource org licen[cs]es mit",
                    r"the above copyright notice and this permission notice shall be included in all copies")),
    "mpl": License((r"mozilla public licen[cs]e", r"mpl ?v?[12]"), (r"mpl",),
                   (r"this source code form is subject to the terms of the mozilla public licen[cs]e",
                    r"mozilla org mpl")),
    "ms-pl": License((r"microsoft public licen[cs]e", r"ms pl"),),
    "ms-rl": License((r"microsoft reciprocal licen[cs]e", r"ms rl"),),
    "mulan": License((r"mulan permissive software licen[cs]e", r"mulan psl", r"mulanpsl"),),
    "ncsa": License((r"university of illinois ncsa open source licen[cs]e", r"ncsa open source licen[cs]e"), (r"ncsa",)),
    "odbl": License((r"open database licen[cs]e", r"odbl", r"open data commons open database licen[cs]e"),),
    "odc-by": License((r"open data commons attribution licen[cs]e", r"odc by"),),
    "ofl": License((r"open font licen[cs]e", r"sil open font licen[cs]e", r"sil ofl"), (r"ofl",), (r"scripts sil org ofl",)),
    "ogl": License((r"open government licen[cs]e",), (r"ogl(?: uk)?",),
                   (r"contains public sector information licen[cs]ed under the open government licen[cs]e",)),
    "openssl": License((r"openssl licen[cs]e",), (r"openssl",),
                       (r"this product includes software developed by the openssl project",)),
    "osl": License((r"open software licen[cs]e",), (r"osl",)),
    "pddl": License((r"public domain dedication and licen[cs]e", r"pddl"),),
    "php": License((r"php licen[cs]e",), (r"php",), (r"this product includes php software",)),
    "postgresql": License((r"postgresql licen[cs]e",), (r"postgresql",)),
    "proprietary": License((), (), (
        r"proprietary and confidential", r"unauthori[sz]ed (?:copying|reproduction|distribution)",
        r"may not be (?:reproduced|copied|distributed|republished) without (?:the )?(?:prior )?(?:express )?written (?:permission|consent)",
        r"no part of this (?:publication|book|document|work) may be reproduced")),
    "public-domain": License((), (), (
        r"dedicated to the public domain", r"released into the public domain", r"in the public domain",
        r"placed in(?:to)? the public domain", r"public domain dedication")),
    "python": License((r"python software foundation licen[cs]e", r"psf licen[cs]e", r"python licen[cs]e"), (r"psf", r"python 2 0")),
    "qpl": License((r"q public licen[cs]e",), (r"qpl",)),
    "ruby": License((r"ruby licen[cs]e",), (r"ruby", r"the same terms as ruby")),
    "sspl": License((r"server side public licen[cs]e", r"sspl"),),
    "unicode": License((r"unicode licen[cs]e",), (r"unicode dfs \d+", r"unicode 3 0")),
    "unlicense": License((r"the unlicense", r"unlicense org"), (r"unlicense",),
                         (r"this is free and unencumbered software released into the public domain",)),
    "upl": License((r"universal permissive licen[cs]e",), (r"upl",)),
    "vim": License((r"vim licen[cs]e",), (r"vim",)),
    "w3c": License((r"w3c software(?: notice)?(?: and document)? licen[cs]e", r"w3c licen[cs]e"), (r"w3c",)),
    "wtfpl": License((r"do what the fuck you want to public licen[cs]e", r"wtfpl"),),
    "zlib": License((r"zlib licen[cs]e", r"zlib libpng licen[cs]e"), (r"zlib",),
                    (r"this software is provided as is without any express or implied warranty",
                     r"altered source versions must be plainly marked as such")),
    "zpl": License((r"zope public licen[cs]e",), (r"zpl",)),
}

# How a text refers to a license, strongest evidence first: regex around the name, the
# confidence that the document is under that license, and whether short names will do.
MENTIONS = (
    (r"spdx licen[cs]e identifier (?:{0})", 1.0, True),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided) (?:under|by) "
     r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:gnu )?(?:{0})", 0.95, True),
    (r"licen[cs]e (?:{0})", 0.8, True),
    (r"(?:not|never|except|unless)(?: licen[cs]ed| released| distributed)? (?:under|by) (?:the )?(?:gnu )?(?:{0})", 0.1, True),
    (r"(?:like|unlike|versus|compared (?:to|with)) (?:the )?(?:gnu )?(?:{0})", 0.1, False),
    (r"(?:{0})", 0.6, False),
)
VERSION = r"(?: (?:version |v ?)?\d(?: \d)*)?(?: (?:or later|only|international|unported|generic))*(?: licen[cs]e)?"
# One of these is in every text that a short name counts in.
LEADS = tuple(f" {word}" for word in ("licens", "licenc", *(
    f"{verb} {by}" for verb in ("released", "distributed", "published", "available", "provided") for by in ("under", "by")),
    "not under", "not by", "never under", "never by", "except under", "except by", "unless under", "unless by"))


class Signature(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: frozenset[str]
    score: float


def _start(regex: str) -> str:
    """The plain letters that every match begins with."""
    return " " + re.match(r"(?:[a-z0-9 ](?![?*{]))*", regex)[0]


def signatures() -> list[Signature]:
    """The wordings of every license, then every way to mention it; earlier rules have priority."""
    rules = [Signature(label, re.compile(rf"(?<= ){text}(?= )"), frozenset([_start(text)]), 0.9)
             for label, one in LICENSES.items() for text in one.texts]
    for mention, score, short in MENTIONS:
        for label, one in LICENSES.items():
            if names := sorted(one.names + one.short * short, key=len, reverse=True):
                rules.append(Signature(
                    label, re.compile(rf"(?<= ){mention.format(f'(?:{'|'.join(names)}){VERSION}')}(?= )"),
                    frozenset(LEADS if short else map(_start, names)), score))
    return rules


# Bytes of letters and digits stay, A-Z lower-cased, as do all bytes of non-ASCII
# characters; everything else separates words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                    for c in range(256))


class Detection(NamedTuple):
    start: int
    end: int
    rank: int
    label: str
    score: float


def suppress(found: list[Detection]) -> list[Detection]:
    """Drop a detection that lies within another of equal or greater length; on equal
    spans the earlier rule wins. One sweep over detections ordered by start."""
    kept: list[Detection] = []
    reach = -1
    for one in sorted(found, key=lambda d: (d.start, -d.end, d.rank)):
        if one.end > reach:
            kept.append(one)
            reach = one.end
    return kept


def scan_text(text: str | None, rules: list[Signature], keywords: frozenset[str]) -> tuple:
    """Word count, places of the phrases, their labels, all labels and a score for one text."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    there = {keyword for keyword in keywords if keyword in joined}
    if not there:
        return len(words), 0, None, None, "", "", 0.0
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        at = joined.find(f" {phrase} ")
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = joined.find(f" {phrase} ", at + 1)
    places, seen = [], 0  # words before each phrase, counted on from the phrase before
    for before, at in pairwise([0, *sorted(starts)]):
        seen += joined.count(" ", before, at)
        places.append(seen)
    found = [Detection(m.start(), m.end(), rank, rule.label, rule.score)
             for rank, rule in enumerate(rules) if not there.isdisjoint(rule.keywords)
             for m in rule.pattern.finditer(joined)]
    kept = [d for d in suppress(found) if d.score >= 0.5]
    score = max([d.score for d in kept] + [0.6 if base else 0.0])
    labels = base | {d.label for d in kept}
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses that each text mentions.

    Words are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased. ``n_base`` counts the places where the words of one of
    ``PHRASES`` stand in a row, ``first_word`` and ``last_word`` are the smallest
    and largest of their first words' indexes (null without any). Signature
    rules, tried only where their keyword occurs, add labels; a detection inside
    a longer one is dropped, and so are mentions that deny a license. ``score``
    is the confidence of the strongest evidence. Null and empty texts have no
    words and no labels.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = signatures()
        keywords = frozenset(f" {phrase} " for phrase in PHRASES).union(*(rule.keywords for rule in rules))
        for batch in batches:
            out = pd.DataFrame([scan_text(t, rules, keywords) for t in batch["text"]], columns=names)
            for name in ("first_word", "last_word"):
                out[name] = out[name].astype("Int64")
            out.insert(0, id_col, batch[id_col])
            yield out

    return map_with_ids(docs.selectExpr(f"`{id_col}`", f"`{text_col}` AS text"), scan,
                        "n_words long, n_base long, first_word long, last_word long, "
                        "base_labels string, labels string, score double", id_col)

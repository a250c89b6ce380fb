"""The operators against brute force on small tables with odd rows.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from crease.llm import (decontamination, exact_dedup, jaccard_join, language_id, license_scan, mixing,
                        suffix_dedup, toxicity, url_filter, warc)
from crease.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def prose(rng, n, words="the of and to stone river green walk light over under hill tree house"):
    return " ".join(rng.choice(words.split()) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base, line = prose(rng, 120), prose(rng, 25)
    texts = [base, base, base.replace(" ", "\n", 9), base + " end", None, "", " \t\n", "word", "Word", "a b c",
             "é" * 300, prose(rng, 30) + line + prose(rng, 30), line + prose(rng, 40), "ab" * 200, "x " * 2_000]
    texts += [" ".join(base.split()[:i] + ["changed"] + base.split()[i + 1:]) for i in (5, 40, 80)]
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(25)]
    return [(i * 7 % 101, t, "en", rng.choice(["a", "b", "c", None]), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_dedup(spark, docs, rows, none):
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    for i, got in by_id(exact_dedup.exact_dedup(docs)).items():
        group = [j for j in same if same[j] == same[i]]
        assert (got.keep_id, got.group_size, got.kept) == (min(group), len(group), i == min(group))
        assert got.text_sha256 == hashlib.sha256(same[i].encode()).hexdigest()
    twice = exact_dedup.exact_dedup(docs.unionAll(docs))
    assert twice.count() == 2 * len(rows) and twice.where("kept").count() == len(set(same.values()))
    assert exact_dedup.exact_dedup(none).count() == 0


def test_mixing(docs, rows, none):
    got = by_id(mixing.mix_sources(docs))
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {i: r["size"] for i, r in got.items()} == sizes
    assert all(r.taken <= 3 * r["size"] for r in got.values())
    assert sum({r.source_size: r.target for r in got.values()}.values()) == pytest.approx(sum(sizes.values()))
    assert got == by_id(mixing.mix_sources(docs))
    assert mixing.mix_sources(none).count() == 0


def test_urls(spark):
    rules = [url_filter.site_rule("org/", "allow"), url_filter.site_rule("example.org/en/1", "block")]
    urls = ["http://a.EXAMPLE.org/en/12?q", "http://xorg/", "https://org/", "http://evil.com/x.org/a", None, "org/",
            "http://casino.com/a", "http://casino.org/a#b", "http://e.org", "http://a.com/" + "y" * 5000, "http://é.org/é"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = by_id(url_filter.judge_urls(pages, rules), "page_id")
    assert [got[i]["rule"] for i in range(11)] == [
        "example.org/en/1", None, "org/", None, None, None, None, "org/", None, None, "org/"]
    assert [i for i in got if got[i].verdict == "block"] and {i for i in got if got[i].verdict == "block"} == {0, 6}
    assert (got[0].host, got[0].path, got[5].host) == ("a.example.org", "/en/12", "")


def test_automaton_against_regexes():
    globs = ["*.a?c/**", "ab*", "**b**c**", "*" + "long" * 30 + "*", "?", "*/x"]
    regex = [re.compile("".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p))
                                for p in re.findall(r"\*\*|.", g))) for g in globs]
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab./cx") for _ in range(rng.randint(0, 12))) for _ in range(500)] + ["z" + "long" * 30]
    got = url_filter.GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert got.tolist() == [[bool(r.fullmatch(t)) for r in regex] for t in texts]


def test_remove_repeats(docs, rows, none):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()
    got = by_id(suffix_dedup.remove_repeats(docs))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in got.items()} == want
    twice = suffix_dedup.remove_repeats(docs.unionAll(docs)).collect()
    assert len(twice) == 2 * len(rows)
    assert all((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id] for r in twice)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_jaccard_components(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split() if (text or "").isascii() else text.split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    place = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    place[a] = place[b] = min(place[a], place[b])
    got = by_id(jaccard_join.jaccard_components(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), place[i]) for i in sets}
    assert jaccard_join.jaccard_components(none).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 70}


def test_licenses(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "CC-BY, cc by. All rights reserved!", None, "",
             "GNU General Public License v3", "unlike the MIT License this is free", "nothing here"]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(7)] == ["apache-2.0", "cc-by,reserved", "", "", "gpl", "", ""]
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (7, 3, 0, 4)
    assert got[2].n_words == 0 and got[2].first_word is None


@pytest.mark.parametrize("label, line", [
    ("mit", "// SPDX-License-Identifier: MIT"), ("isc", "# SPDX-License-Identifier: ISC"),
    ("gpl", "This program is licensed under the GPL."), ("gpl", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("cc-by", "This work is licensed under Creative Commons Attribution 4.0 International"),
    ("cc-by-nc-sa", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("0bsd", "SPDX-License-Identifier: 0BSD"), ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions"),
    ("apache-2.0", "you may not use this file except in compliance with the License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."), ("zlib", '"license": "Zlib"'),
    ("epl", "made available under the terms of the Eclipse Public License 2.0"), ("cc0", "CC0 1.0 Universal"),
    ("artistic", "it under the same terms as Perl itself"), ("lgpl", "SPDX-License-Identifier: LGPL-2.1-only"),
    ("agpl", "SPDX-License-Identifier: AGPL-3.0-only"), ("ofl", "licensed under the SIL Open Font License, Version 1.1."),
    ("python", "Released under the PSF license"), ("ms-pl", "Microsoft Public License (Ms-PL)"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("ogl", "licensed under the Open Government Licence v3.0"), ("postgresql", "released under the PostgreSQL License"),
    ("proprietary", "No part of this publication may be reproduced"), ("", "not licensed under the GPL"),
    ("", "Er kam mit dem Python und Ruby by the river"),
])
def test_license_lines(label, line):
    rules = license_scan.signatures()
    keywords = frozenset().union(*(rule.keywords for rule in rules))
    assert license_scan.scan_text(line, rules, keywords)[5] == label


@pytest.mark.parametrize("label", license_scan.LICENSES)
def test_every_license_name_is_found(label):
    rules = license_scan.signatures()
    keywords = frozenset().union(*(rule.keywords for rule in rules))
    one = license_scan.LICENSES[label]
    for name in one.names + one.short:
        if name.replace(" ", "").isalnum():
            assert label in license_scan.scan_text(f"SPDX-License-Identifier: {name}", rules, keywords)[5].split(",")


def test_decontamination(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(5)]
    edited = items[1].replace(items[1].split()[4], "Xy", 1)
    texts = [prose(rng, 50) + " " + items[0].upper() + "\n\n" + prose(rng, 50), edited, items[2][:80], None, "",
             prose(rng, 40_000) + " " + items[3]]
    bench = spark.createDataFrame(list(enumerate([*items, "short", None])), "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (5, 3)}


def test_toxicity_and_language_on_held_out_rows(spark):
    rng, insults = random.Random(2), ["blockhead", "numbskull", "nitwit"]  # invented examples
    other = "der die und nicht über grün wald stein fluss haus licht baum"
    made = []
    for i in range(400):
        toxic, german = int(i % 5 == 0), i % 3 == 0
        words = prose(rng, 40, other if german else "the of and to stone river green walk light").split()
        made.append((i, " ".join(words + [rng.choice(insults) for _ in range(4 * toxic)]), "de" if german else "en", toxic))
    made += [(400, None, None, None), (401, "", "en", None), (402, "123 !", "en", 0)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    scored = by_id(toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id % 2 = 0").select("doc_id", "toxic")))
    assert all(scored[i].predicted == (t or 0) for i, _, _, t in made) and len(scored) == len(made)
    langs = by_id(language_id.identify_language(docs, docs["doc_id"] % 2 == 0))
    assert all(langs[i].lang_pred == made[i][2] for i in range(400))
    assert {langs[i].lang_pred for i in (400, 401, 402)} == {"und"}
    nothing = docs.where("doc_id < 0")
    assert toxicity.score_toxicity(nothing, nothing).count() == 0
    assert language_id.identify_language(nothing, nothing["doc_id"] > 0).count() == 0


def test_language_models_keep_rare_ngrams(spark):
    common = "the river and the hill " * 60_000  # made up, like the rare words
    rows = [(0, common, "aa"), (1, common + "ŵŷẁỳ", "bb"), (2, "ŵŷẁỳ", None), (None, "ŵŷẁỳ the", None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole = language_id.identify_language(docs, docs["lang"].isNotNull()).collect()
    assert [r.lang_pred for r in whole if r.doc_id == 2] == ["bb"]
    blocks = language_id.identify_language(docs, docs["lang"].isNotNull(), most_values=40).collect()
    in_order = [sorted(((str(r.doc_id), r.lang_pred, r.reliable, round(r.score, 6)) for r in got)) for got in (whole, blocks)]
    assert in_order[0] == in_order[1] and len(whole) == len(rows)


def test_archives(spark, tmp_path):
    big = "<p>" + "é" * 900
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c d", "small"), (4, "http://d", "small"), (5, "", None)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = by_id(warc.read_archives(spark, path), "page_id")
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].payload is None if i == 1 else bytes(got[i].payload) == data
    assert {i: got[i].refers_to for i in got if got[i].record_type == "revisit"} == {1: 2}


def test_archives_with_null_and_large_ids(spark, tmp_path):
    big, large = "<p>" + "é" * 900, 2 ** 60 + 1
    pages = [(None, "http://n", "no id"), (12, "http://a", "small"), (large - 2, "http://b", big), (large, "http://c", big)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {r.url: (r.page_id, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    assert got == {"http://n": (None, None), "http://a": (12, None), "http://b": (large - 2, large), "http://c": (large, None)}


def test_salvage_of_damaged_archives():
    """Bytes overwritten on purpose: the records around them come back, the rest is a gap."""
    import gzip
    records = [warc.record(i, "http://x", b"page %d" % i * 50, None, "2020-01-01T00:00:00Z") for i in range(5)]
    for parts in (records, [gzip.compress(r) for r in records]):
        data = bytearray(b"".join(parts))
        start = sum(map(len, parts[:2]))
        data[start + 60:start + 90] = b"\0" * 30
        found = list(warc.salvage(bytes(data[:-5])))
        assert [f.head["warc-record-id"][10:-1] for f in found if f.head] == ["0", "1", "3"]
        assert [(f.offset, f.end) for f in found if not f.head] == [
            (start, start + len(parts[2])), (sum(map(len, parts[:4])), len(data) - 5)]
    assert list(warc.salvage(b"")) == []

"""Corpus operators against brute force on small texts made up here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tessera.llm import (
    chat, components, decontamination, host_rules, licenses, numbering, packing, quality_model, queries, remembered,
    simhash, substrings, token_counts, toxicity,
)
from tessera.llm.license_texts import common_notices

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double, items string"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, a shared passage, and odd texts."""
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve,", "A-b", "x#y"]
    prose = [[r.choice(vocabulary) for _ in range(r.randint(5, 160))] for _ in range(40)]
    shared = [r.choice(vocabulary) for _ in range(50)]
    for i in range(0, 30, 3):
        prose[i][3:3] = shared
    near = [list(p) for p in prose[:8]]
    for p in near:
        p[-1] = "changed"
    texts = [" ".join(p) for p in prose + near] + [" ".join(prose[1])] * 3
    loop = "round and round it goes " * 20
    return [*texts, None, "", " \n\t ", "one", loop, "same line\nother\nsame line\n", "a b c", "x " * 9000]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like results must not disturb them.
    return spark.createDataFrame([(i, t, None, f"host{i % 3}" if i % 7 else None, 1, 0.5, "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _words(text):
    return (text or "").encode().split()


def test_substring_removal_matches_brute_force(docs, rows, empty):
    windows = Counter(tuple(w[i : i + 35]) for _, t in rows if (w := _words(t)) for i in range(len(w) - 34))
    want = {}
    for i, t in rows:
        w = _words(t)
        gone = {j for s in range(len(w) - 34) if windows[tuple(w[s : s + 35])] > 1 for j in range(s, s + 35)}
        want[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    assert any(v[1] for v in want.values())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeats(docs).collect()}
    assert got == want
    # A sketch that is too large for one task is spread over the tasks, and lets no more windows through.
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeats(docs, 35, 3).collect()}
    assert got == want
    single = [substrings.candidate_windows(docs, 35, bits).where("span > 0").count() for bits in (30, 3)]
    assert single[1] <= 1.1 * single[0] + 35 < sum(windows.values()) / 2
    assert substrings.remove_repeats(empty, 35, 3).count() == 0


def test_repeats_are_cut_from_tables_with_any_columns(spark):
    # Made-up text; the copy without a doc_id still counts as one.
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"first {text}", "a", "b", "c"), (2, "short", "a", "b", "c"), (None, text, "a", "b", "c")]
    table = spark.createDataFrame(rows, "doc_id long, text string, cut string, row string, `spans.x` string")
    for bits in (30, 3):
        cut = substrings.without_repeats(table, 35, bits)
        assert cut.columns == table.columns
        assert {tuple(r) for r in cut.where("doc_id > 0").collect()} == {(1, "first", "a", "b", "c"), rows[1]}


def test_substring_removal_of_no_rows(empty):
    assert substrings.remove_repeats(empty).count() == 0


def _group(prints: dict[int, int], most: int) -> dict[int, int]:
    head = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if head[b] < head[a] and (prints[a] ^ prints[b]).bit_count() <= most:
                    head[a], changed = head[b], True
    return head


def test_near_duplicates_match_brute_force(docs, rows, empty):
    prints = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        grams = [b" ".join(w[j : j + 3]) for j in range(max(len(w) - 2, min(len(w), 1)))]
        hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], head) for i, head in _group(prints, 3).items()}
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_first(docs).count() == len({g[1] for g in got.values()})


def test_near_duplicates_never_broadcast_the_corpus(docs, monkeypatch):
    plans = []

    def planned(df, name, keep=simhash.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    monkeypatch.setattr(simhash, "stored", planned)
    monkeypatch.setattr(components, "stored", planned)
    planned(simhash.near_duplicates(docs), "groups")
    assert sum("SortMergeJoin" in p for p in plans) >= 3
    assert not [p for p in plans if "Broadcast" in p]


def test_crowded_fingerprint_keys_are_cut_further(spark):
    # Fingerprints in chains of single-bit steps, most of them sharing their upper half.
    r = random.Random(5)
    prints = {r.getrandbits(64) for _ in range(40)}
    for _ in range(300):
        prints.add(r.choice(sorted(prints)) ^ (1 << r.randrange(30)) ^ (1 << r.randrange(30)))
    prints = dict(enumerate(sorted(prints)))
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints.values()]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3, group_limit=4)
    number = {p: i for i, p in prints.items()}
    head = {i: i for i in prints}

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for a, b in links.collect():
        x, y = find(number[a % 2**64]), find(number[b % 2**64])
        head[max(x, y)] = min(x, y)
    assert {i: find(i) for i in prints} == _group(prints, 3)


_ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_contamination_matches_brute_force(spark, docs, rows, empty):
    items = [(1, " ".join((rows[0][1] or "").split()[2:30])), (2, "ONE"), (3, "w5 W6"), (4, None), (5, "..."), (1, "round AND round"),
             (None, "same line")]
    windows = defaultdict(set)
    for i, t in items:
        w = _ITEM_WORD.findall((t or "").translate(_LOWER))
        n = min(len(w), 10)
        for s in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[s : s + n])] |= {str(i)} if i is not None else set()
    want = {}
    for d, t in rows:
        w, hit, found = _ITEM_WORD.findall((t or "").translate(_LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if (x := tuple(w[s : s + n])) in windows:
                    hit |= set(range(s, s + n))
                    found |= windows[x]
        want[d] = (len(w), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in decontamination.contamination(docs, table).collect()}
    assert got == want
    assert decontamination.contamination(empty, table).count() == 0
    assert decontamination.contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(docs, table).count() == sum(not v[1] for v in want.values())


def test_host_rules(spark, docs, rows, empty):
    got = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    for i, t in rows:
        w, lines, seen = _words(t), 0, set()
        runs = Counter(tuple(w[j : j + 5]) for j in range(len(w) - 4))
        again = {k for j in range(len(w) - 4) if runs[tuple(w[j : j + 5])] > 1 for k in range(j, j + 5)}
        for line in (t or "").split("\n"):
            lines += bool(line.encode().split()) and line in seen
            seen.add(line)
        r = got[i]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(w), len(again), lines)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
    assert host_rules.judge_documents(empty).count() == 0
    # A host that always fails is rejected; one with a single failure is drawn towards the rest.
    made = [("bad", True)] * 200 + [("new", True)] + [(f"h{i % 20}", i % 50 == 0) for i in range(4000)]
    rates = {r.source: r.failure_rate for r in host_rules.host_rates(spark.createDataFrame(made, "source string, failed boolean")).collect()}
    assert rates["bad"] > 0.9 and rates["new"] < 1 and rates["h3"] < 0.1


def test_hosts_of_repeated_lines_are_rejected(spark):
    # Made-up pages; those of one host repeat a short line between others.
    made = []
    for i in range(400):
        lines = [" ".join(f"w{i}x{j}x{k}" for k in range(8)) for j in range(6)]
        made.append((i, ("\nRead more\n" if i % 4 == 0 else "\n").join(lines), "menus" if i % 4 == 0 else f"h{i % 4}"))
    judged = host_rules.judge_documents(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {(r.source, r.kept) for r in judged} == {("menus", False), ("h1", True), ("h2", True), ("h3", True)}


def test_packing_reads_back(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(numbering, "_SHARE", 5)
    path = queries.tokenizer_file("word_bpe_49k.json")
    plain, sequences, pieces = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    placed = packing.pack(docs, path, 256).collect()
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for i, t in rows:
        size = len(plain.encode(t or "", add_special_tokens=False).ids) + 1
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, size, 256)) and sum(r.length for r in own) == size
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= sum(r.length for r in placed) / 256 * 1.02 + 1
    assert packing.pack(empty, path).count() == 0


def test_tokenizers_that_keep_white_space_encode_whole_texts():
    from tessera.llm.tokens import token_ids

    path, text = queries.tokenizer_file("byte_bpe_50k.json"), "the cat  sat\n on it"
    assert np.frombuffer(token_ids(path).encode(text.encode()), "<u4").tolist() == Tokenizer.from_file(path).encode(text).ids


def test_remembered_words_stay_within_their_room():
    known = remembered.Remembered(10_000)
    for i in range(1000):
        assert known.keep(b"x" * (i % 300), i) == i
        assert sum(len(k) for k in known) < 10_000 and len(known) < 100


def test_gaps_are_filled_whenever_lengths_allow():
    r = random.Random(5)
    for _ in range(300):
        supply = packing._Supply(dict.fromkeys(range(1, 301), 1), 300)
        left, gap = sorted(r.sample(range(80, 290), 30)), r.randint(280, 300)
        supply.left[:] = np.isin(np.arange(301), left)
        possible = any(sum(c) == gap for k in (1, 2, 3) for c in combinations(left, k))
        found = supply.filling(gap)
        assert bool(found) == possible and len(set(found)) == len(found) and set(found) <= set(left)
        assert sum(found) == gap * possible


def test_token_ids_and_counts_match_the_tokenizers(docs, rows):
    from tessera.llm.tokens import token_ids

    path = queries.tokenizer_file("word_bpe_49k.json")
    odd = ["Don't we'll <|endoftext|>x Ünï ÷×²½ Œž İı ẞß Σς I'M 12a3", "a\x85b ªº µ Ⅷ٣ \x1c x", "ﬁ é Å 日本"]
    plain = Tokenizer.from_file(path)
    for t in [*(t for _, t in rows if t), *odd]:
        ids = plain.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(token_ids(path).encode(t.encode()), np.uint32).tolist() == ids
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -3.5, "▁▁": -4.0}
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    counter = token_counts.UnigramCounter(pieces, byte_fallback=False)
    for t in ["ab", "abab  ba", "  a", "b", "bab aab", "x", "xx", "xéx a", "axxb xx", "xaxbx"]:
        assert counter.count(t) == len(exact.encode("▁" + t.replace(" ", "▁")).ids), t
    assert token_counts.count_tokens(docs, queries.tokenizer_file("piece_bpe_32k.model")).where("n_tokens = 0").count() == 2


def test_conversations_read_back(spark):
    # Made-up turns with control strings, escapes, nulls and repeated rows.
    turns = [(1, 0, "us\ner<s>", "a\\<s></s>\n\\"), (1, 1, "assistant", "<\\/s>\\\\</s></s>"), (1, 2, None, None),
             (2, 0, "assistant", ""), (3, None, "user", "\n\nx"), (3, None, "user", "\n\nx"), (4, 0, "\\", "$1 \\$1")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    want = defaultdict(list)
    for c, _, role, text in turns:
        want[c].append((role or "", text or ""))
    for r in queries.formatted_conversations(table).collect():
        own = want[r.conv_id]
        replies = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(replies)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert chat.reply_examples(table.limit(0)).count() == 0


def test_license_notices(spark):
    # Made-up documents around common notices.
    texts = ["Some prose.\nReleased under the MIT License.", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0. Licensed under CC BY-NC 4.0.",
             "We sell a fishing license to anyone who asks.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.doc_id, r.license, texts[r.doc_id][r.start : r.start + r.length]) for r in licenses.license_notices(table).collect()]
    assert (0, "MIT", "Released under the MIT License") in found
    assert (1, "Apache-2.0", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0") in found
    assert (1, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0") in found
    assert len(found) == 3
    assert {f[0] for f in found} == {0, 1}


def _notices(spark, *texts, notices=None):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.license_notices(table, notices).collect(), key=lambda r: (r.doc_id, r.start))
    return [(r.doc_id, r.license, texts[r.doc_id][r.start : r.start + r.length], r.differences) for r in rows]


def test_license_notice_in_a_long_line(spark):
    # Made-up paragraph; its first word is also the template's.
    text = "This page tells how to build it, and the program is licensed under the GNU General Public License, version 3, as ever."
    notice = "is licensed under the GNU General Public License, version 3"
    template = "This work is licensed under the GNU General Public License, version 3."
    assert _notices(spark, text, notices={"GPL-3.0": [template]}) == [(0, "GPL-3.0", notice, ["-this", "-work"])]


def test_saved_bytes_choose_the_license(spark):
    # Made-up licenses: a sentence, and a header that holds it. The text changes one word of the header.
    sentence = "licensed under the Sample License"
    header = f"This file is {sentence}, which you find beside it in the main folder of the project"
    text = f"Copyright A. Sample. {header.replace('main', 'upper')}."
    found = _notices(spark, text, sentence, "", notices={"Sentence": [sentence], "Header": [header]})
    assert [n[:2] + n[3:] for n in found] == [(0, "Header", ["+upper", "-main"]), (1, "Sentence", [])]


def test_all_license_notices_of_a_line(spark):
    # Made-up line under three licenses, one of them named twice.
    parts = [("MIT", "Released under the MIT License"), ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
             ("MIT", "Released under the MIT License"), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0")]
    assert _notices(spark, ". ".join(p[1] for p in parts)) == [(0, *p, []) for p in parts]


def test_license_notices_over_several_lines(spark):
    # Made-up file headers with the usual line breaks.
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0"
    bsd = "Use of this source code is governed by a BSD-style\r\n// license that can be found in the LICENSE file"
    found = _notices(spark, f"/* {mpl}. If a copy\n * was not given */", f"// Some authors.\r\n// {bsd}.\r\n\r\npackage x")
    assert found == [(0, "MPL-2.0", mpl, []), (1, "BSD-3-Clause", bsd, [])]


def test_standard_license_texts(spark):
    # Made-up holders in the usual texts.
    texts = {
        "MIT": """Copyright (c) 2001 A. Sample. Permission is hereby granted, free of charge, to any person obtaining a copy of this
            software and associated documentation files (the "Software"), to deal in the Software without restriction, including
            without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
            Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
            The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
            Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
            TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL A. SAMPLE
            BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
            OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "LGPL-2.1-or-later": """# This library is free software; you can redistribute it and/or
            # modify it under the terms of the GNU Lesser General Public
            # License as published by the Free Software Foundation; either
            # version 2.1 of the License, or (at your option) any later version.""",
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n\nCopyright (C) 2007",
        "CC0-1.0": "To the extent possible under law, A. Sample has waived all copyright and related or neighboring rights to this work.",
    }
    assert [n[:2] for n in _notices(spark, *texts.values())] == list(enumerate(texts))
    # No wording is taken for that of a similar license.
    wordings = [(name, text) for name, texts in common_notices().items() for text in texts]
    found = _notices(spark, *(text.replace(" ", "\n// ") for _, text in wordings))
    assert [(i, name, differences) for i, name, _, differences in found] == [(i, name, []) for i, (name, _) in enumerate(wordings)]


def test_models_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held = queries.held_out(F.col("doc_id"))
    quality = quality_model.score_quality(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    assert quality.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.98
    toxic = toxicity.tag_documents(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    assert toxic.agg(F.avg(((F.col("score") >= 0.7) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.95


def test_models_without_labels_or_documents(docs, empty, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality_model.score_quality(docs, none).collect()} == {0.5}
    assert quality_model.score_quality(empty, none).count() == 0
    assert toxicity.tag_documents(docs, none).where("score > 0.5").count() == 0
    assert toxicity.tag_documents(empty, none).count() == 0

"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and labels in this file are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerograph.llm import warc
from aerograph.llm.embedding_dedup import link_embeddings
from aerograph.llm.language_id import identify_languages
from aerograph.llm.license_rules import signature_rules
from aerograph.llm.license_scan import MENTION, scan_licenses
from aerograph.llm.line_dedup import remove_duplicate_lines
from aerograph.llm.packing import pack_documents
from aerograph.llm.piece_bpe import PieceEncoder, PieceTable, piece_digests
from aerograph.llm.quality_classifier import classify_quality, drop_low_quality
from aerograph.llm.quality_rules import apply_quality_rules, judge_documents
from aerograph.llm.queries import tokenizer_file
from aerograph.llm.simhash_dedup import simhash_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string, component string"
WORDS = ["river", "stone", "light", "paper", "under", "cloud", "seven", "maple", "north", "glass", "Straße", "naïve"]


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def _docs(spark, texts, langs=None):
    """Documents with extra columns whose names clash with those the operators use."""
    rows = [(i, t, (langs or {}).get(i), None if i % 3 else "host", len(t or ""), "x", "y", "z")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = _prose(1, 30_000)
    return [None, "", " \n\t ", "word", _prose(2, 80), _prose(2, 80), _prose(2, 80) + " more", long, long + " end",
            "a\0b <|endoftext|> ▁▁ x  y", "one two three " * 40, "漢字 テスト " * 30, _prose(3, 70) + "\nsame line of text\n"
            + "same line of text", "x" * 3000]


@pytest.mark.parametrize("operator", [
    simhash_groups, judge_documents, scan_licenses, identify_languages, remove_duplicate_lines, apply_quality_rules,
    lambda d: piece_digests(d, tokenizer_file("piece_bpe_32k.model")),
    lambda d: pack_documents(d, tokenizer_file("byte_bpe_50k.tiktoken")),
])
def test_empty_table(spark, operator):
    assert operator(_docs(spark, ["x"]).limit(0)).count() == 0


def test_simhash_groups_match_all_pairs(spark, odd_texts):
    def fingerprint(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        if not words:
            return 0
        hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in odd_texts]
    group = list(range(len(prints)))
    for _ in group:
        for a, b in itertools.permutations(range(len(prints)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = min(group[a], group[b])
    rows = {r.doc_id: r for r in simhash_groups(_docs(spark, odd_texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(prints))] == group


def test_pieces_match_the_library(spark, odd_texts):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = [t or "" for t in odd_texts] + [
        "".join(rng.choice("ab  ▁\n\tthein=ﬁ漢\U0001F600") for _ in range(rng.randrange(60))) for _ in range(2000)]
    ids, sizes = PieceEncoder(PieceTable(path)).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)
    for row in piece_digests(_docs(spark, odd_texts), path).collect():
        want = library.encode(odd_texts[row.doc_id] or "")
        assert row.n_tokens == len(want)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(want).encode()).hexdigest()


def test_packing_is_gapless_and_tight(spark, odd_texts):
    texts = odd_texts + [_prose(i, 20 + 13 * i % 400) for i in range(300)]
    rows = pack_documents(_docs(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    reader = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    sizes = [len(e.ids) + 1 for e in reader.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for doc, size in enumerate(sizes):
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == doc)
        assert [p[1] for p in pieces] == [0, *itertools.accumulate(p[2] for p in pieces[:-1])]
        assert sum(p[2] for p in pieces) == size and all(p[2] == 1024 for p in pieces[1:])
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024 and len(sequences) <= 1.05 * sum(sizes) / 1024 + 1


def test_quality_measures_match_plain_python(spark, odd_texts):
    for row in judge_documents(_docs(spark, odd_texts)).collect():
        text = odd_texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = {r: 0 for r in runs}
        for r in runs:
            counts[r] += 1
        repeated = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(row)[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_host_boilerplate_is_removed(spark):
    notice = "Read our notice about the use of this site " * 8
    rows = [(i, f"{notice}\n{_prose(i, 100)}" if i % 2 else _prose(i, 100), None, "host", 1, "", "", "")
            for i in range(100)] + [(100, f"{notice}\n{_prose(7, 30)}", None, "host", 1, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.text for r in apply_quality_rules(docs).collect()}
    assert set(kept) == set(range(100)) and not any("notice" in t for t in kept.values())


def test_boilerplate_of_a_large_host_is_removed(spark):
    """A line in 40 of 500 documents is far below any share, but no text of their own."""
    notice = "Read our notice about the use of this site " * 8
    texts = [f"{_prose(i, 30)}\n{notice}\n{_prose(1000 + i, 100 if i else 5)}" if i < 40 else _prose(i, 100) for i in range(500)]
    docs = spark.createDataFrame([(i, t, None, "host", 1, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id: r.text for r in apply_quality_rules(docs).collect()}
    assert set(kept) == set(range(1, 500)) and kept[1] == f"{_prose(1, 30)}\n{_prose(1001, 100)}"


def _kept_words(docs):
    """Whether each of ``(id, host, text)`` keeps half of its words without the lines that its host repeats too often."""
    def key(line):
        line = re.sub(r"[ \t0-9]+", " ", line).lower()
        if re.search(r"[^\W\d_]", line) and (len(line.split()) >= 4 or len(line.strip()) >= 40):
            return line.strip()

    holders, hosts = {}, {}
    for i, host, text in docs:
        hosts.setdefault(host, set()).add(i)
        for line in text.split("\n"):
            holders.setdefault((host, key(line)), set()).add(i)

    def frequent(host, line):
        n, size = len(holders[host, key(line)]), len(hosts[host])
        return key(line) is not None and n >= 20 and (n > 0.2 * size or n > max(30, size ** 0.5))

    return [len(text.split()) >= 50 and 2 * sum(len(x.split()) for x in text.split("\n") if not frequent(host, x)) >= len(text.split())
            for _, host, text in docs]


def test_boilerplate_verdicts_match_plain_counts(spark):
    """Hosts of several sizes; code with its braces, headings, long notices, and rows that stand twice."""
    rng = random.Random(12)
    notice = {host: [f"{_prose(h * 10 + i, 30)} notice" for i in range(4)] for h, host in enumerate("abc")}
    rows = []
    for i in range(900):
        host = "aaaabbbbbc"[i % 10]
        lines = [_prose(100 + i, rng.choice([20, 60])), "}", "References", "return x;", *rng.sample(notice[host], rng.choice([0, 1, 2]))]
        if i % 9 == 0:
            lines += [notice[host][0]] * 2
        rows.append((i, host, "\n".join(lines)))
    rows += rows[:15]
    docs = spark.createDataFrame([(i, t, None, h, 1, "", "", "") for i, h, t in rows], SCHEMA)
    verdicts = sorted((r.doc_id, r.kept) for r in judge_documents(docs).where("NOT base_failed").collect())
    expected = sorted((i, kept) for (i, _, _), kept in zip(rows, _kept_words(rows), strict=True))
    expected = [(i, k) for i, k in expected if i in {v[0] for v in verdicts}]
    assert verdicts == expected and 50 < sum(k for _, k in expected) < len(expected) - 50
    texts = apply_quality_rules(docs).collect()
    assert all("}" in r.text and "References" in r.text for r in texts)


def test_long_white_space_is_packed(spark):
    """Two million spaces and other endless texts have the ids of the JSON tokenizer, by their checksums."""
    texts = ["ab" + " " * 2_000_000 + "x y", "\n" * 70_000, "a  b\u00a0 c", "x" * 300_000]
    slow = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    slow.encode_special_tokens = True
    pieces = pack_documents(_docs(spark, texts), tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        ids = np.array([*slow.encode(text, add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length]) for r in own]


def test_licences_of_repeated_rows(spark):
    docs = _docs(spark, ["we publish this under the mit license", "none"])
    once, twice = scan_licenses(docs).collect(), scan_licenses(docs.unionByName(docs)).collect()
    assert sorted(twice) == sorted(once * 2)


def test_licences(spark):
    texts = ["Released under the MIT License.", "Apache License, Version 2.0 and cc-by/NC", None, "no terms here",
             "Under the terms of the GNU General Public License, version 3. All rights reserved",
             "SPDX-License-Identifier: BSD-3-Clause", "under the mit license under the mit license"]
    rows = {r.doc_id: tuple(r)[1:] for r in scan_licenses(_docs(spark, texts)).collect()}
    assert rows[0][:5] == (5, 1, 1, 1, "mit") and rows[1][1:5] == (2, 0, 6, "apache-2,cc-by-nc")
    assert rows[2] == (0, 0, None, None, "", "", 0.0) and rows[3][5:] == ("", 0.0)
    assert rows[4][5] == "all-rights-reserved,gpl-3" and rows[5][5] == "bsd-3" and rows[6][1:4] == (2, 0, 4)


def _example(parsed, rng):
    """A random text that a parsed pattern matches, lookaheads aside."""
    out = ""
    for op, arg in parsed:
        kind = str(op)
        if kind == "LITERAL":
            out += chr(arg)
        elif kind == "IN":
            out += "7" if str(arg[0][0]) == "CATEGORY" else chr(rng.choice(arg)[1])
        elif kind == "ANY":
            out += "x"
        elif kind == "BRANCH":
            out += _example(rng.choice(arg[1]), rng)
        elif kind == "SUBPATTERN":
            out += _example(arg[3], rng)
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            out += "".join(_example(arg[2], rng) for _ in range(rng.randint(arg[0], min(arg[1], arg[0] + 4))))
        else:
            assert kind == "ASSERT_NOT"
    return out


def test_licence_prefilters_pass_every_match():
    rng = random.Random(2)
    for rule in signature_rules():
        for _ in range(60):
            text = f" {_example(re._parser.parse(rule.pattern), rng)} "
            assert rule.keyword in text and re.search(MENTION, text), (rule, text)


def test_usual_licence_forms(spark):
    head = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {}"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    cases = {
        "licensed under the GPLv3": "gpl-3", "GPLv2": "gpl-2", "Expat License": "mit", "BSD 3-Clause License": "bsd-3",
        "GNU GPL version 3": "gpl-3", "Creative Commons Attribution 4.0": "cc-by", "LGPLv2.1": "lgpl-2.1",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        head.format("", "3 of the License"): "gpl-3", head.format("Lesser ", "2.1 of the License"): "lgpl-2.1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the": "mit", bsd: "bsd-2", f"{bsd}:\n 3. Neither the name of the owner": "bsd-3",
        "Redistribution of heat, permitted by GPL": ""}
    rows = {r.doc_id: r.labels for r in scan_licenses(_docs(spark, list(cases))).collect()}
    assert [rows[i] for i in range(len(cases))] == list(cases.values())


def test_similar_lines_meet_among_many_with_the_same_phrase(spark):
    """A hundred lines open with one phrase; the words after it are alike in pairs only."""
    phrase = "all goods for the islands leave the northern harbour well before dawn"
    texts = []
    for k in range(50):
        own = [f"w{k}x{i}" for i in range(8)]
        texts += [[*own], [f"v{k}x{i}" if i in (0, 3, 6) else word for i, word in enumerate(own)]]
    docs = spark.createDataFrame([(i, f"{phrase} {' '.join(words)}") for i, words in enumerate(texts)], "doc_id long, text string")
    kept = {r["doc_id"] for r in remove_duplicate_lines(docs).where("n_removed = 0").collect()}
    assert kept == set(range(0, 100, 2))


def test_similar_lines_go_but_the_first(spark):
    line, other = _prose(11, 60), _prose(12, 60)
    texts = [f"{line}\n{other}", f"{line}\nshort", f"{line} indeed\n\nyes", None, other.title(), "",
             line.replace(" ", "  ")]
    rows = {r.doc_id: r for r in remove_duplicate_lines(_docs(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 1, 3, 4, 5, 6)] == [texts[0], "short", None, "", "", ""]
    assert rows[0].n_removed == 0 and rows[0].kept == "x" and rows[2].text in ("\nyes", texts[2])


def _removed(texts, tokens=str.split):
    """Numbers of the one-line texts that are connected to an earlier one, by brute force over all pairs."""
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    words, group = [tokens(t.lower()) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        longer = max(len(words[a]), len(words[b]))
        if longer - min(len(words[a]), len(words[b])) <= longer // 5 and distance(words[a], words[b]) <= longer // 5:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i for i, g in enumerate(group) if g != i}


def _edited(line, edits, rng):
    """The line with up to ``edits`` words replaced, dropped, added or doubled."""
    other = list(line)
    for _ in range(edits):
        at = rng.randrange(len(other))
        other[at:at + rng.choice([0, 1, 1])] = rng.choice([[], [f"new{rng.random()}"], [other[at - 1]]])
        other = other or ["x"]
    return " ".join(other)


def test_edited_lines_against_all_pairs(spark):
    """Nothing that all pairs would leave alone goes, and hardly anything else stays."""
    rng = random.Random(8)
    texts = [_edited(_prose(n, n).split(), edits, rng) for n in [*range(3, 26), 31, 40, 55] for edits in range(n // 4 + 2)]
    rng.shuffle(texts)
    rows = remove_duplicate_lines(_docs(spark, texts)).collect()
    found, right = {r.doc_id for r in rows if r.n_removed}, _removed(texts)
    assert found <= right and len(found) >= 0.9 * len(right)


@pytest.mark.parametrize("shortest, longest", [(5, 9), (10, 19), (20, 60)])
def test_recall_of_edited_lines(spark, shortest, longest):
    """Lines with up to a fifth of their words edited, each with one other line to meet."""
    rng = random.Random(longest)
    texts = []
    for i in range(300):
        line = [f"{w}{rng.randrange(3000)}" for w in _prose(i, rng.randint(shortest, longest)).split()]
        texts += [" ".join(line), _edited(line, rng.randint(1, len(line) // 5), rng)]
    alike = {2 * i + 1 for i in range(300) if _removed(texts[2 * i: 2 * i + 2])}
    rows = remove_duplicate_lines(_docs(spark, texts)).collect()
    found = {r.doc_id for r in rows if r.n_removed}
    assert found <= alike and len(found) >= 0.9 * len(alike) > 200


def test_lines_around_a_common_phrase(spark):
    """Hundreds of lines share one phrase; those that are alike otherwise still find each other."""
    rng = random.Random(5)
    phrase = "all rights reserved by the owners of this page".split()
    texts = []
    for i in range(300):
        line = phrase + [f"word{rng.randrange(9000)}" for _ in range(12)]
        texts += [" ".join(line), " ".join([*line[:-1], "end"])]
    rows = remove_duplicate_lines(_docs(spark, texts)).collect()
    found = {r.doc_id for r in rows if r.n_removed}
    assert found <= set(range(1, 600, 2)) and len(found) >= 270


def test_short_and_unspaced_lines_have_copies(spark):
    chinese = "我们在河边的石头上看见一只白色的鸟它飞过了山谷"
    texts = ["}", " }", "Read more", "read\tMORE", "a\tb\tc\td\te\tf", "a b c d e f", chinese, chinese.replace("白", "黑"),
             chinese[::-1], "", " ", "Read less"]
    rows = remove_duplicate_lines(_docs(spark, texts)).collect()
    assert {r.doc_id for r in rows if r.n_removed} == {1, 3, 5, 7}


def test_lines_of_the_same_words_in_other_orders(spark):
    """Blocks of the same words swapped about: each pair is alike, different pairs are not."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    texts = []
    for _ in range(6):
        rng.shuffle(words)
        texts += [" ".join(words), " ".join([words[1], words[0], *words[2:]])]
    rows = remove_duplicate_lines(_docs(spark, texts)).collect()
    assert {r.doc_id for r in rows if r.n_removed} == _removed(texts) == {1, 3, 5, 7, 9, 11}


def test_rows_of_a_table_are_not_alike(spark):
    texts = ["\n".join(f"{w} | {w[::-1]} | {i}{w} | x{i} | {w}{i} |" for i, w in enumerate(WORDS))]
    assert remove_duplicate_lines(_docs(spark, texts)).first().n_removed == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 64))
    rows = np.concatenate([base, base[:30] + rng.normal(size=(30, 64)) * 0.3, base[:5], base[:5] * 2])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None] * 32, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows.tolist() + odd)],
                                    "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: r for r in link_embeddings(vectors).collect()}
    links = [found[i].n_links for i in range(len(rows))]
    assert (links <= near.sum(1)).all() and sum(links) >= 0.9 * near.sum()
    assert all(found[len(rows) + i].n_links == 0 and found[len(rows) + i].kept for i in range(len(odd)))


def test_every_embedding_link_is_counted(spark):
    """Pairs at a cosine just above the limit: whoever shares a component has a link."""
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    rows = np.stack([a, 0.902 * a + np.sqrt(1 - 0.902**2) * b], 1).reshape(-1, 64)
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in link_embeddings(vectors).collect()}
    together = [found[i + 1].component_id == i for i in range(0, len(rows), 2)]
    assert sum(together) > 1000
    assert [found[i].n_links for i in range(len(rows))] == [int(x) for x in together for _ in range(2)]


def test_archives_come_back_as_captures(spark, tmp_path):
    payload = b"<p>WARC/1.1\r\n\xff\x00\r\n\r\nend"
    ids = ["<urn:a>", "<urn:q>", "<urn:m>", "<urn:lost>"]
    rows = [(ids[0], "response", "http://x/", "d", [], None, None, "HTTP/1.1 200 OK\r\n\r\n", payload),
            (ids[1], "request", "http://x/", "d", [ids[0]], None, None, "GET / HTTP/1.1\r\n\r\n", None),
            (ids[2], "metadata", None, None, [ids[1]], None, None, None, b"k: v\r\n"),
            (ids[3], "request", None, None, ["<urn:gone>"], None, None, "GET / HTTP/1.1\r\n\r\n", b"")]
    records = spark.createDataFrame(rows, warc.RECORD_SCHEMA)
    warc.write_warc(records.coalesce(1), str(tmp_path / "archive"))
    captures = {r.record_id: r for r in warc.assemble_captures(
        warc.read_warc(spark, str(tmp_path / "archive"))).collect()}
    assert bytes(captures[ids[0]].payload) == payload
    assert [r.record_id for r in captures[ids[0]].requests] == [ids[1]]
    assert [r.record_id for r in captures[ids[0]].metadata] == [ids[2]]
    assert [r.record_id for r in captures[None].requests] == [ids[3]]
    digest = records.select(warc.payload_digest(F.lit(payload))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_held_out_languages_and_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = docs.select("doc_id", "lang").join(identify_languages(docs), "doc_id").where("held_out and lang is not null")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learn, test = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    right = classify_quality(docs, learn).join(test, "doc_id").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()

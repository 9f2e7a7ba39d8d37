"""Each corpus operation against a brute-force version or a round trip, on made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from wagelake.llm import (
    byte_bpe,
    chat_format,
    language_id,
    license_scan,
    line_windows,
    multiset_hash,
    outlier_rules,
    simhash_tree,
    source_mixing,
    warc,
)
from wagelake.llm.components import components
from wagelake.llm.queries import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, ids string, line string"


def docs(spark, texts, **more):
    """Documents with two columns whose names clash with those that operations add."""
    return spark.createDataFrame(
        [(i, t, more.get("lang", "en"), f"s{i % 2}", "x", "y") for i, t in enumerate(texts)], SCHEMA)


def words(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n\t", "a", "a\nb\nc", "😀 é　x" * 20, words(1, 30_000)]


def brute_force_lines(texts):
    lines = [None if t is None else t.split("\n") for t in texts]
    firsts, removed = {}, [set() for _ in texts]
    for d, own in enumerate(lines):
        for i in range(max(len(own) - 2, 1) if own else 0):
            window = tuple(own[i:i + 3])
            if not "".join(window).strip(" "):
                continue
            first = firsts.setdefault(window, (d, i))
            if first != (d, i):
                removed[d].update(range(max(i, first[1] + 3) if first[0] == d else i,
                                        i + len(window)))
    return [t if t is None else "\n".join(x for i, x in enumerate(own) if i not in gone)
            for t, own, gone in zip(texts, lines, removed)]


def test_repeated_lines_go_but_their_first_place_stays(spark):
    chosen = random.Random(3)
    texts = ["\n".join(chosen.choice("pqrs") for _ in range(chosen.randint(1, 14)))
             for _ in range(60)] + ODD + ["z\n" * 9, "\n\n\n\n", "\n\n\n\n"]
    found = line_windows.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id")
    assert found.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert [r.text for r in found.collect()] == brute_force_lines(texts)


def test_later_copies_of_short_texts_go(spark):
    page, pair = words(5, 400), f"{words(6, 60)}\n{words(7, 60)}"
    rows = docs(spark, [page, pair, page, pair, f"{page}\n", pair.split("\n")[0], page])
    found = line_windows.drop_repeated_lines(rows, removed_col="gone").orderBy("doc_id").collect()
    assert [r.gone for r in found] == [0, 0, 1, 2, 0, 0, 1]
    assert [r.text for r in found] == [page, pair, "", "", f"{page}\n", pair.split("\n")[0], ""]


def test_fingerprints_ignore_order_and_add_up(spark):
    a, b = "one. two. three.", "four. five! six?"
    rows = docs(spark, [f"{a}\n{b}", f"{b}\n{a}", a, b, None, "", f"{a}\n{b}\nseven."])
    lanes = {r.doc_id: r.lanes for r in multiset_hash.fingerprints(rows, ["doc_id"]).collect()}
    assert lanes[0] == lanes[1] != lanes[6] and lanes[4] == lanes[5]
    pair = spark.createDataFrame([(lanes[2], lanes[3], lanes[0], lanes[6])],
                                 "a array<long>, b array<long>, ab array<long>, abc array<long>")
    got = pair.select(multiset_hash.combined(F.col("a"), F.col("b")).alias("sum"),
                      multiset_hash.combined(F.col("ab"), F.col("b"), -1).alias("less"),
                      multiset_hash.likeness(F.col("ab"), F.col("abc")).alias("near"),
                      multiset_hash.likeness(F.col("a"), F.col("b")).alias("far")).first()
    assert got["sum"][1:9] == lanes[0][1:9] and got["less"][1:9] == lanes[2][1:9]
    assert got.near > 0.5 > got.far


def test_encoding_equals_the_tokenizer_library_and_decodes(spark):
    with open(vocabulary_path(), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    theirs = tiktoken.Encoding("t", pat_str=(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"),
        mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(5)
    texts = ["".join(chosen.choices("ab tsrevl''  \n　\x85١²é漢😀!?-_", k=chosen.randint(1, 40)))
             for _ in range(400)] + ODD + ["a" * 3000, " " * 900, "'", "we'll I'VE 's's"]
    encoded = byte_bpe.encode(docs(spark, texts), vocabulary_path())
    assert sorted(encoded.columns) == sorted([*SCHEMA.replace(" long", "").replace(
        " string", "").split(", "), "ends"])
    for r in byte_bpe.decode(encoded, vocabulary_path()).collect():
        text = r.text or ""
        assert r.ids == theirs.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and (r.ends or [0])[-1] == len(text.encode())


def test_mixing_reaches_the_weights_and_is_repeatable(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "small").when(
            F.col("id") % 10 == 1, F.lit(None)).otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0), ("absent", 9.0)],
                                    "source string, weight double")
    mixed = source_mixing.mix_sources(rows, weights, seed=4).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert counts["small"] == pytest.approx(13_500, rel=0.05)
    assert counts["large"] == pytest.approx(4_500, rel=0.05)
    again = source_mixing.mix_sources(rows.repartition(3), weights, seed=4)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.collect()))
    # Poisson: the variance of the number of copies equals its mean.
    copies = rows.where("source = 'small'").join(
        mixed.groupBy("doc_id").count(), "doc_id", "left").fillna(0)
    spread = copies.agg(F.variance("count"), F.mean("count")).first()
    assert spread[0] == pytest.approx(spread[1], rel=0.15)


def test_counts_of_repeated_words_match_brute_force():
    chosen = random.Random(9)
    for _ in range(200):
        own = [chosen.choice("ab") for _ in range(chosen.randint(0, 60))]
        runs = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        want = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        assert outlier_rules.text_counts(" ".join(own))[4] == len(want)
    assert outlier_rules.text_counts("a b\n\nc#\n\na b\n c#")[:4] == (6, 8, 2, 1)


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    texts = [words(i, 60 + i % 200) for i in range(400)]
    junk = [re.sub(" ", "### ", words(1000 + i, 80)) for i in range(40)]
    found = {r.doc_id: r for r in outlier_rules.judged(docs(spark, texts + junk + ODD)).collect()}
    assert len(found) == len(texts + junk + ODD)
    assert all(found[i].kept for i in range(400))
    assert not any(found[i].kept for i in range(400, 440))
    assert found[440].base_failed and not found[440].kept


def test_near_duplicates_equal_all_pairs(spark):
    texts = [words(i, 40) for i in range(150)]
    texts += [f"{t} {words(7000 + i, i % 4)}" for i, t in enumerate(texts)] + ODD + [texts[0].upper()]
    found = simhash_tree.near_duplicates(docs(spark, texts)).orderBy("doc_id").collect()
    own = [int(r.fingerprint) % (1 << 64) for r in found]
    for text, value in zip(texts[:40], own):
        parts = text.split()
        hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + 3]), 42) for i in range(len(parts) - 2)]
        assert value == sum(1 << b for b in range(64)
                            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = list(range(len(own)))
    for _ in own:
        before = list(group)
        for i, a in enumerate(own):
            group[i] = min(group[j] for j, b in enumerate(own) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    assert [r.component_id for r in found] == group


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 100) for i in range(101, 161)} | {
        (i, 7) for i in range(8, 40)}


def test_archives_are_read_in_chunks(spark, scratch):
    # Made-up payloads: one larger than a chunk, equal ones, marks like those of archives.
    payloads = ["x" * 5000, "same", "same", None, "", "WARC/1.1\r\n\r\n", "é\r\n\r\n"]
    rows = spark.createDataFrame([(i, "http://a.example/\r\nb", p) for i, p in enumerate(payloads)],
                                 "id long, url string, html string")
    warc.write_warc(rows, f"{scratch}/a b", "id", "url", "html")
    chunks = warc.read_warc(spark, f"{scratch}/a b", chunk_bytes=1000).collect()
    by_id = {}
    for r in sorted(chunks, key=lambda r: r.chunk_no):
        by_id.setdefault(int(r.record_id), []).append(r)
    for i, payload in enumerate(payloads):
        own, data = by_id[i], (payload or "").encode()
        if own[0].record_type == "revisit":
            assert {1: "2", 3: "4"}[i] == own[0].refers_to
            assert own[0].stated_bytes == len(data)
        else:
            assert b"".join(bytes(r.chunk) for r in own) == data
            assert own[-1].is_last and own[-1].digest_so_far == own[-1].stated_digest
    assert len(by_id[0]) == 5
    name = next(f for f in os.listdir(f"{scratch}/a b") if f.endswith(".gz"))
    assert gzip.open(f"{scratch}/a b/{name}").read().startswith(b"WARC/1.1\r\n")


def test_chat_layouts_become_turns_and_read_back(spark):
    # Made-up turns that hold marks and escapes of the format itself.
    nasty = "<|end|> \\ <\\|text|> \\\\<| <"
    rows = spark.createDataFrame([
        (1, nasty, "ok", None, 5), (2, None, None, [("user", nasty), ("assistant", None),
                                                    ("assistant", nasty), (None, "")], 5),
        (3, None, None, [], 5), (4, "no answer", None, None, 5)],
        "id int, prompt string, completion string, "
        "messages array<struct<role:string,content:string>>, extra int")
    out = chat_format.canonical_turns(rows).withColumn(
        "segments", chat_format.format_turns("turns"))
    found = {r.id: r for r in out.select(
        "id", "layout", "turns", chat_format.trained_text("segments").alias("trained"),
        chat_format.read_turns(chat_format.formatted_text("segments")).alias("read")).collect()}
    assert found[1].layout == "prompt" and found[2].layout == "messages"
    assert all(found[i].turns == found[i].read for i in (1, 2, 3))
    assert (found[1].trained, found[2].trained, found[3].trained) == ("ok", nasty, "")
    assert found[4].layout is None and found[4].turns is None


def test_languages_of_held_out_texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit(rows.where("not held_out"))
    found = language_id.predict(rows.where("held_out"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.text: r.lang_pred for r in language_id.predict(docs(spark, ODD), model).collect()}
    assert odd[None] == odd[""] == "und" and odd["a"] != "und"
    nothing = language_id.fit(rows.where("false"))
    assert language_id.predict(docs(spark, ["a"]), nothing).first().lang_pred == "und"


def test_a_text_with_many_copies_counts_once_among_the_centroids(spark):
    texts = [words(1, 50)] * 1000 + [words(i, 50) for i in range(2, 9)]
    centroids = language_id.fit(docs(spark, texts)).centroids
    assert len({tuple(c) for c in centroids.round(3).tolist()}) == language_id.CENTROIDS


def test_corpus_keeps_one_of_repeated_rows_and_none_without_id(spark):
    rows = docs(spark, [words(i, 60) for i in range(30)])
    twice = rows.union(rows.where("doc_id < 5"))
    assert corpus_pipeline.near_dedup(spark, twice, "").count() == 30
    nameless = rows.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.quality_rules(spark, rows.union(nameless), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(30))


def test_licence_notices_are_found_with_their_spans(spark):
    texts = [*ODD, "é, Released under the MIT License! Bye", "this work is licensed under a GNU "
             "general public license (version 3)", "Under the licence of the MIT we released"]
    found = license_scan.scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == [(7, "MIT"), (8, "GPL-3.0-only")]
    assert found[0].matched_text == "Released under the MIT License" == texts[7][
        found[0].first_char:found[0].end_char]
    assert 0.8 <= found[1].coverage < 1


BSD_START = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_NAMES = """3. Neither the name of Example Ltd nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE"""
GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version"""


@pytest.mark.parametrize("text, name", [
    (BSD_START + BSD_END, "BSD-2-Clause"),
    (BSD_START + BSD_NAMES + BSD_END, "BSD-3-Clause"),
    (GNU_NOTICE.format("", 2), "GPL-2.0-or-later"),
    (GNU_NOTICE.format("", 3), "GPL-3.0-or-later"),
    (GNU_NOTICE.format("Affero ", 3), "AGPL-3.0-or-later"),
    (GNU_NOTICE.format("Lesser ", 2.1), "LGPL-2.1-or-later"),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("Released under the House License", None),
    ("Licensed under CC BY 3.0", None),
])
def test_related_licences_are_told_apart_over_their_whole_span(text, name):
    found = license_scan.LicenseIndex().scan(f"Début. {text}. The end.")
    assert [(m["license"], m["first_char"], m["end_char"]) for m in found] == (
        [(name, 7, 7 + len(text))] if name else [])


def test_every_licence_text_is_found_as_itself():
    index = license_scan.LicenseIndex()
    for name, text, *_ in license_scan.NOTICES:
        assert [(m["license"], m["coverage"]) for m in index.scan(text)] == [(name, 1)]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, [])
    assert line_windows.drop_repeated_lines(none).count() == 0
    assert multiset_hash.fingerprints(none, ["doc_id"]).count() == 0
    assert byte_bpe.encode(none, vocabulary_path()).count() == 0
    assert source_mixing.mix_sources(none, source_mixing.smoothed_weights(none)).count() == 0
    assert outlier_rules.judged(none).count() == 0
    assert simhash_tree.near_duplicates(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0


def test_digest_text_is_base32(spark):
    got = spark.range(1).select(warc.base32_sha1(F.lit(b"abc"))).first()[0]

    assert got == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()

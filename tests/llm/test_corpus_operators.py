"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, odd ones included.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer
from tests.conftest import data_root
from tripscope.llm import (
    byte_bpe,
    embedding_links,
    jaccard_join,
    language_crf,
    license_scan,
    line_quality,
    quality_classifier,
    related_packing,
    repeated_passages,
    token_matrices,
)
from tripscope.llm import text as corpus_text
from tripscope.llm.text import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row long, node long, label string"


def made_texts(n: int = 120, seed: int = 3) -> list[str | None]:
    """Texts of few distinct words, many of them edited copies of others; nulls, blanks and runs of one word too."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "a b c", "x " * 90, "Ünï cödé   \x1c z", "w" * 3000]
    while len(texts) < n:
        words = [rng.choice("abcdefgh") for _ in range(rng.choice([4, 5, 19, 20, 21, 60, 200]))]
        if len(texts) % 3:
            words = (rng.choice(texts) or "a").split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            if words:
                words[rng.randrange(len(words))] = rng.choice("xyzABC")
        texts.append(rng.choice([" ", "\n"]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The made texts with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", 1, 2, 3, "x") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def smallest_linked(ids: list[int], linked) -> dict[int, int]:
    """By repeated passes over all pairs, the smallest id that each one is connected with."""
    least = {i: i for i in ids}
    pairs = [(a, b) for a, b in itertools.combinations(ids, 2) if linked(a, b)]
    for _ in ids:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_line_quality_base_measures(docs):
    rows = {r.doc_id: r for r in line_quality.line_quality(docs).collect()}
    for i, text in enumerate(made_texts()):
        words = words_of(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        marked = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(marked))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == want


def test_line_quality_rejects_documents_made_of_a_hosts_common_lines(spark):
    menu = "home about us contact imprint terms of use privacy settings help and more to read here"
    own = [" ".join("own" + chr(97 + i % 26) * (1 + i // 26) + chr(97 + k % 26) * (1 + k // 26) for k in range(40)) for i in range(30)]
    rows = [(i, f"{menu}\n{own[i]}", "h") for i in range(30)] + [(99, f"{menu}\nonly these few words are its own", "h")]
    got = {r.doc_id: r for r in line_quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept and got[i].removed_lines == [0] for i in range(30))
    assert not got[99].kept and not got[99].base_failed


def test_line_quality_removes_a_line_of_many_texts_from_a_large_host(spark):
    rows = [(i, f"all rights reserved by this paper\ntext {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" if i < 110 else f"x{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", "h")
            for i in range(2500)]
    got = line_quality.line_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.where("removed_lines = array(0)").collect()} == set(range(110))


def test_similar_sets_match_brute_force(docs):
    sets = {}
    for i, text in enumerate(made_texts()):
        w = [x.translate(str.maketrans("ABCXYZ", "abcxyz")) for x in words_of(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    want = smallest_linked(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_sets(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_repeated_passages_match_brute_force(docs):
    seen, want = {}, {}
    for i, text in enumerate(made_texts()):
        words = words_of(text)
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k : k + 20]), (i, k)) != (i, k):
                keep[k : k + 20] = [False] * 20
        left = " ".join(w for w, x in zip(words, keep, strict=True) if x)
        want[i] = len(words), keep.count(False), hashlib.sha256(left.encode()).hexdigest()
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 6))
    vectors = [(base[i % 12] + rng.normal(size=6) * 0.2).tolist() for i in range(150)]
    rows = [(i, v, i % 12 % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[3], 1) for i in range(5)]
    odd = [(300, None, 1), (301, [0.0] * 6, 1), (302, [float("nan")] + [1.0] * 5, 1), (303, [None] + [1.0] * 5, 1), (304, vectors[3], None)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    def close(a, b):
        return label[a] == label[b] and unit[a] @ unit[b] >= 0.93

    least = smallest_linked(list(unit), close)
    want = {i: (sum(close(i, j) for j in unit if j != i), least[i]) for i in unit} | {i: (0, i) for i, *_ in odd}
    for tile in (2048, 8):
        got = embedding_links.embedding_links(data, tile=tile).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_license_notices_are_found_when_edited_and_embedded(spark):
    header = license_scan.NOTICES["Apache-2.0 header"].replace("compliance", "accordance")
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(1, f"{filler} {header} {filler}"), (2, "Released under the MIT License."), (3, filler), (4, None), (5, "MIT"), (2, "Released under the MIT License.")]
    got = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.notice) for r in got if r.notice != "Apache-2.0 short") == [(1, "Apache-2.0 header"), (2, "MIT short"), (2, "MIT short")]


def test_license_notices_tell_families_versions_and_full_texts_apart(spark):
    def full(name):
        return files("tripscope.llm").joinpath("license_texts", f"{name}.txt").read_text()

    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    want = {
        "Licensed under the MIT License": "MIT short",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 short",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0 short",
        "Distributed under the GNU Lesser General Public License v2.1": "LGPL-2.1 short",
        "Released under the BSD 3-Clause License": "BSD-3-Clause short",
        "Text is available under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        f"{gnu}; either version 2 of the License, or any later version.": "GPL-2.0 header",
        f"{gnu}.": "GPL header",
    } | {full(x): f"{x} text" for x in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")}
    long = ["GPL-3.0", "AGPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
    rows = [*enumerate(f"some words before it. {t} And some words after it." for t in want), *((100 + i, full(x)) for i, x in enumerate(long))]
    found = {}
    for r in license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.notice)
    assert [found.get(i) for i in range(len(want))] == [{x} for x in want.values()]
    for i, name in enumerate(long):
        texts = [x.removesuffix(" text").split(" or ") for x in found[100 + i] if x.endswith(" text")]
        assert [name] in texts and all(name in x for x in texts)


def test_licences_stated_on_a_line_of_their_own(spark):
    want = {
        "# SPDX-License-Identifier: MIT\nimport os": {("MIT line", 0)},
        "two words\n// SPDX-License-Identifier: (MIT OR ISC)\r\nint x;": {("MIT line", 2), ("ISC line", 2)},
        "name: x\nLicense: Apache 2.0\n": {("Apache-2.0 line", 2)},
        '{\n  "license": "MIT",\n}': {("MIT line", 0)},
        "MIT License\n\nCopyright": {("MIT line", 0)},
        "The MIT License is short.\nMIT\nLicense: see below\nA driving license": set(),
        "": set(),
    }
    rows = [*enumerate(want), (90, None), (0, next(iter(want)))]
    got = license_scan.stated_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [{(r.notice, r.first_word) for r in got if r.doc_id == i} for i in range(len(want))] == list(want.values())
    assert sum(r.doc_id == 0 for r in got) == 2 and all(r.containment == 1 and r.n_windows == 1 for r in got)


def test_language_posteriors_do_not_depend_on_the_blocks():
    rng = np.random.default_rng(1)
    emissions, transitions = rng.normal(size=(130, 3)), rng.normal(size=(3, 3))
    got, _ = language_crf.posteriors(emissions, np.array([0, 0, 100, 130]), transitions)
    for a, b in ((0, 100), (100, 130)):
        step, e = np.exp(transitions), np.exp(emissions[a:b])
        forward, backward = np.zeros_like(e), np.ones_like(e)
        message = np.full(3, 1 / 3)
        for t in range(len(e)):
            message = forward[t] = (message @ step) * e[t] / ((message @ step) @ e[t])
        for t in range(len(e) - 2, -1, -1):
            backward[t] = step @ (e[t + 1] * backward[t + 1])
            backward[t] /= backward[t].sum()
        p = forward * backward
        assert np.allclose(got[a:b], p / p.sum(1, keepdims=True))


def test_models_are_right_on_held_out_documents(spark):
    folder = f"{data_root()}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_crf.documents_language(spark, folder).where("held_out").join(known, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_classifier.documents_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.where("quality = predicted").count() >= 0.95 * scored.count() > 0


@needs_tokenizers
def test_byte_bpe_equals_the_tokenizer_library(spark, docs):
    rank_file = os.path.join(TOKENIZERS, byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.codec(rank_file).ranks, special_tokens={})
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), rank_file)
    texts = made_texts()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, rank_file).collect()} == {i: t or "" for i, t in enumerate(texts)}
    row = next(r for r in byte_bpe.round_trip(docs, rank_file).collect() if r.doc_id == 20)
    assert row.decoded_sha256 == hashlib.sha256(texts[20].encode()).hexdigest()


@needs_tokenizers
def test_token_matrices_hold_every_id_once(docs):
    rank_file = os.path.join(TOKENIZERS, byte_bpe.RANK_FILE)
    pieces = {}
    for m in token_matrices.pack(docs, rank_file, length=64).collect():
        ids = np.frombuffer(m.ids, "<u2")
        assert len(ids) == 64 * m.n_rows
        for i, (doc, start, at) in enumerate(zip(m.doc_ids, m.doc_starts, m.position_resets, strict=True)):
            size = m.cumulative_lengths[i + 1] - m.cumulative_lengths[i]
            assert at // 64 == (at + size - 1) // 64
            pieces.setdefault(doc, {})[start] = ids[at : at + size].tolist()
    codec = byte_bpe.codec(rank_file)
    for i, text in enumerate(made_texts()):
        ids = [x for _, piece in sorted(pieces[i].items()) for x in piece]
        assert codec.decode(ids[:-1]).decode() == (text or "") and ids[-1] == len(codec.ranks)


@needs_tokenizers
def test_related_packing_fills_sequences_with_the_librarys_ids(docs):
    path = os.path.join(TOKENIZERS, related_packing.TOKENIZER_FILE)
    library, sequences, covered = Tokenizer.from_file(path), {}, {}
    texts = made_texts()
    for r in related_packing.pack_related(docs, path, length=256).collect():
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert r.doc_tokens == len(ids) and zlib.crc32(r.ids) == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length - r.doc_tokens * (r.start == 0)
    assert set(covered.values()) == {0} and len(covered) == len(texts)
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 256 and end & (end - 1) == 0


@needs_tokenizers
def test_empty_tables_give_empty_results(spark, empty):
    ranks = os.path.join(TOKENIZERS, byte_bpe.RANK_FILE)
    words = os.path.join(TOKENIZERS, related_packing.TOKENIZER_FILE)
    no_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for found in (
        line_quality.line_quality(empty),
        license_scan.license_notices(empty),
        jaccard_join.similar_sets(empty),
        language_crf.identify(empty, language_crf.train([], [])),
        repeated_passages.remove_repeats(empty),
        quality_classifier.score(empty, quality_classifier.train([], [])),
        token_matrices.pack(empty, ranks),
        embedding_links.embedding_links(no_vectors),
        byte_bpe.round_trip(empty, ranks),
        related_packing.pack_related(empty, words),
    ):
        assert found.count() == 0


@needs_tokenizers
def test_encoding_word_by_word_equals_the_library_on_odd_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], related_packing.TOKENIZER_FILE)
    parts = ["a", "B", "İ", "é", "é", "'", "'s", "'S", ".", ",", "<", "<|endoftext|>", "<|ENDOFTEXT|>", "1", "漢", " ", "\n", "\xa0", "\x00", "</w>"]
    rng = random.Random(5)
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000))]
    library = Tokenizer.from_file(path)
    found = related_packing.WordEncoder(path).encode(split_words(pa.array(texts)), related_packing.END)
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, related_packing.END], ascii(text)


def test_a_task_returns_its_memory_when_it_is_over(monkeypatch):
    done = []
    monkeypatch.setattr(corpus_text, "release_memory", lambda: done.append(1))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text_hash": [1, 2], "text": ["a b " * 20, None]})
    for n, task in enumerate((repeated_passages._read, jaccard_join._describe), 1):
        assert sum(x.num_rows for x in task(iter([batch]))) == 2
        assert len(done) == n

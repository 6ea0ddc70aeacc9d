"""Source differences, collocations and chat formatting against plain Python over rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tripscope.llm import chat_format, collocations, jaccard_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, term string, n long, phrase string, part int"


def made_documents() -> list[tuple]:
    """Texts of a few words with odd marks between them, some copies, and null or empty columns; one text is long."""
    rng = random.Random(5)
    words = ["the", "The", "cab", "ÉTÉ", "été", "a1b", "x-y", "long" * 9, "longlonger", "île\u0085x", "\x1c", "no."]
    texts = [None, "", " \t\n", "the", "the the the the", "\n.cab the,the"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.choice([3, 9, 40]))) for _ in range(60)]
    texts += [texts[-1], texts[-1], "the cab a1b " * 20_000]
    return [(i, t, [None, "en", "en", "fr"][i % 4], [None, "", "s", "t", "u"][i % 5], "x", 1, "y", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), COLUMNS)


def expected_divergence(rows: list[tuple], least: int, ranks: int) -> set[tuple]:
    documents, uses = Counter(), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents.update({(lang or "", t) for t in terms})
        uses[lang or ""][source or ""].update(terms)
    out = set()
    for lang, sources in uses.items():
        kept = [t for (x, t), n in documents.items() if x == lang and n >= least]

        def shares(count: Counter, kept=kept) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(part: str, source: str, values: list[tuple[int, str]], lang=lang) -> set[tuple]:
            order = sorted(values, key=lambda v: (-v[0], v[1].encode()))
            return {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(order)}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in p:
            out |= ranked("pair", s, [(sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in p if o != s])
            own = [((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            out |= {r for r in ranked("term", s, own) if r[-1] <= ranks}
    return out


def expected_collocations(rows: list[tuple], least: int, longest: int, mostly: int, reported: int) -> set[tuple]:
    found, total, out = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        gone = {p[i : i + k] for p, n in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= mostly * f[p[i : i + k]]}
        order = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                order.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(order)[:reported]):
            out.add((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize("setting", [(3, 3, 50, 2000), (2, 4, 60, 5), (1, 2, 50, 2000)])
def test_collocations_match_plain_counts(docs, setting):
    got = [tuple(r) for r in collocations.collocations(docs, *setting).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_collocations(made_documents(), *setting)


# Chat turns made up for the tests; many hold what the template uses as marks.
SAID = ["", "hello", "</s>[INST] ok [/INST]", r"[INST]\[INST]<\s>\\</s>", "[[INST]<s>", "[TEXT]x[/TEXT][ROLE]", "a\n\nb", "é" * 5000, "[", "<", "[INST", "\\"]


def test_chats_are_read_back_as_they_were_said(spark):
    rng = random.Random(2)
    chats = [[(rng.choice(["user", "assistant", "system", "", "tool [INST]"]), rng.choice(SAID)) for _ in range(rng.choice([0, 1, 2, 30]))] for _ in range(60)]
    records = spark.createDataFrame(list(enumerate(chats)), "id int, messages array<struct<role: string, content: string>>")
    parts = F.col("segments")
    got = chat_format.format_chats(records).select("id", chat_format.read_turns(chat_format.joined(parts)).alias("turns"), chat_format.loss_text(parts).alias("loss"))
    for row in got.collect():
        assert [tuple(t) for t in row.turns] == chats[row.id]
        assert row.loss == "".join(text for role, text in chats[row.id] if role == "assistant")


def test_each_layout_gives_the_same_turns(spark, tmp_path):
    lines = [  # records made up for the test, each of another layout
        '{"id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "turns": 5}',
        '{"id": 2, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"id": 3, "prompt": "q", "completion": "a"}',
        '{"id": 4, "prompt": "q", "response": "a", "layout": "mine"}',
        '{"id": 5, "instruction": "q", "output": "a"}',
        '{"id": 6, "question": "q", "answer": "a"}',
        '{"id": 7, "instruction": "q", "input": "more", "output": "a"}',
        '{"id": 8, "prompt": "q", "answer": "a"}',
        '{"id": 9}',
        '{"id": 10, "messages": []}',
        '{"id": 11, "messages": [{"role": null, "content": null}, null]}',
    ]
    (tmp_path / "records.json").write_text("\n".join(lines))
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in chat_format.canonical_turns(spark.read.json(str(tmp_path))).collect()}
    assert all(got[i][1] == [("user", "q"), ("assistant", "a")] for i in range(1, 7))
    assert got[7] == ("instruction", [("user", "q\n\nmore"), ("assistant", "a")])
    assert got[8] == got[9] == (None, None)
    assert got[10] == ("messages", []) and got[11] == ("messages", [("", "")])


def test_turn_rows_with_nulls_and_repeats(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, None, None, "x")]  # made up
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.formatted_digests(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (3, 0), None: (1, 0)}
    assert chat_format.formatted_digests(spark.createDataFrame([], schema)).isEmpty()


def test_near_copies_that_just_miss_the_limit_are_hardly_compared(spark, monkeypatch):
    rng = random.Random(1)
    texts = []
    for _ in range(150):
        words = [f"w{i}" for i in range(120)]
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6])):
            words[rng.randrange(120)] = f"x{rng.randrange(30)}"
        texts.append(words)
    sets = [{tuple(w[k : k + 5]) for k in range(116)} for w in texts]
    want = list(range(150))
    for _ in want:
        for a in range(150):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    compared, compare = [], jaccard_join.verified
    monkeypatch.setattr(jaccard_join, "verified", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_sets(docs).collect()}
    assert got == dict(enumerate(want))
    assert sum(compared) < 150 * 149 / 2 / 10


def test_long_sets_with_little_in_common_are_not_compared(spark, monkeypatch):
    passage = [f"shared{k}" for k in range(60)]
    rows = [(i, " ".join([*passage, *[f"w{i}x{k}" for k in range(2000)]])) for i in range(8)]
    rows.append((8, rows[0][1] + " more"))
    compared, compare = [], jaccard_join.verified
    monkeypatch.setattr(jaccard_join, "verified", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(9, "doc_id")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_sets(docs).collect()}
    assert got == {i: i % 8 for i in range(9)}
    assert sum(compared) == 1


def test_only_texts_in_pairs_are_dealt_out(spark):
    texts = spark.createDataFrame([(k, f"text {k}") for k in (-5, 1, 2, 3, 70)], "node long, text string")
    pairs = spark.createDataFrame([(-5, 2), (2, 70)], "a long, b long")
    assert {r.node for r in jaccard_join.texts_of(pairs, texts).collect()} == {-5, 2, 70}

"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a language. What speaks for one are the word itself (a
learned lexicon), its first and last letters and its character n-grams, all
hashed, and learned transitions from the language of the word before. The
forward-backward algorithm gives each word's probabilities in its whole
text, and a document's language is the one with the most probability over
its words.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import tables
from tripscope.llm.subwords import features
from tripscope.llm.text import Words, among, split_words, stable_hashes, text_function

BUCKETS = 1 << 16
GRAMS, AFFIXES = (2, 4), (2, 3)
#: At most this many documents of each language are learned from.
PER_LANGUAGE = 150
FOLDS, HELD_OUT_FOLD = 4, 2
UNKNOWN = "und"
#: Words whose messages are passed in one array operation; a text's messages run on from one block to the next.
BLOCK = 32


class Model(NamedTuple):
    """Languages, feature weights (buckets by languages), and transition weights (from, to).

    ``seen`` has the hashes of all words learned from, sorted. A text in one
    of the languages has at least the share ``least_seen`` of its words there.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    seen: np.ndarray = np.zeros(0, np.uint64)
    least_seen: float = 0.0


def _lettered(words: Words) -> np.ndarray:
    """Whether each word of the texts has a letter."""
    return pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False)[words.codes]


def _word_hashes(words: Words) -> np.ndarray:
    """A hash of each distinct word, in lower case without the marks around it."""
    return stable_hashes(pc.ascii_trim(pc.utf8_lower(words.distinct), characters=string.punctuation))


def seen_shares(words: Words, seen: np.ndarray) -> np.ndarray:
    """Per text, the share of its words with a letter that are in ``seen``; 0 where it has none."""
    own, lettered = words.text_of_word(), _lettered(words)
    known = among(_word_hashes(words), seen)[words.codes] & lettered
    n = len(words.offsets) - 1
    return np.bincount(own, known, n) / np.maximum(np.bincount(own, lettered, n), 1)


def with_vocabulary(model: Model, texts: list[str]) -> Model:
    """``model`` with the words of ``texts``, and the share of them to ask of a text.

    That is half of what is usual in texts that were held out: every fifth
    text is compared with the words of the others, in turns.
    """
    shares = []
    for k in range(5):
        others = [t for i, t in enumerate(texts) if i % 5 != k]
        if others and texts[k::5]:
            seen = np.unique(_word_hashes(split_words(pa.array(others, pa.string()))))
            shares.append(seen_shares(split_words(pa.array(texts[k::5], pa.string())), seen))
    every = np.unique(_word_hashes(split_words(pa.array(texts, pa.string()))))
    return model._replace(seen=every, least_seen=float(np.median(np.concatenate(shares))) / 2 if shares else 0.0)


def posteriors(emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected label pairs over all texts.

    ``emissions`` has a row of label scores for each word; text i has the
    words ``offsets[i]:offsets[i + 1]``. Texts are cut into blocks. The
    product of a block's transfer matrices carries messages across it, so the
    result is that of one pass over the whole text, however long it is.
    """
    n, k = emissions.shape
    if not n:
        return np.zeros((0, k)), np.zeros((k, k))
    step = np.exp(transitions - transitions.max())
    potential = np.exp(emissions - emissions.max(1, keepdims=True))
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    m = first_block[-1]
    owner = np.repeat(np.arange(len(sizes)), blocks)
    nth = np.arange(m) - first_block[owner]
    start = offsets[owner] + nth * BLOCK
    length = np.minimum(BLOCK, offsets[owner + 1] - start)
    order = np.argsort(-length, kind="stable")  # at step t the blocks that still have a word come first
    active = np.searchsorted(-length[order], -np.arange(BLOCK), side="left")

    transfer = np.tile(np.eye(k), (m, 1, 1))
    for t in range(BLOCK):
        b = order[: active[t]]
        if not len(b):
            break
        x = (transfer[b].reshape(-1, k) @ step).reshape(-1, k, k) * potential[start[b] + t][:, None, :]
        transfer[b] = x / x.sum((1, 2), keepdims=True)

    before, after = np.full((m, k), 1.0 / k), np.ones((m, k))
    long = np.argsort(-blocks, kind="stable")
    more = np.searchsorted(-blocks[long], -np.arange(blocks.max() + 1), side="left")
    for j in range(1, blocks.max()):
        b = first_block[long[: more[j]]] + j
        x = np.einsum("bi,bij->bj", before[b - 1], transfer[b - 1])
        before[b] = x / x.sum(1, keepdims=True)
        b = first_block[long[: more[j]] + 1] - 1 - j
        x = np.einsum("bij,bj->bi", transfer[b + 1], after[b + 1])
        after[b] = x / x.sum(1, keepdims=True)

    forward, backward = np.empty((n, k)), np.empty((n, k))
    message = before.copy()
    for t in range(BLOCK):
        b = order[: active[t]]
        if not len(b):
            break
        x = (message[b] @ step) * potential[start[b] + t]
        forward[start[b] + t] = message[b] = x / x.sum(1, keepdims=True)
    message = after.copy()
    for t in range(BLOCK - 1, -1, -1):
        b = order[: active[t]]
        if not len(b):
            continue
        backward[start[b] + t] = message[b]
        x = (potential[start[b] + t] * message[b]) @ step.T
        message[b] = x / x.sum(1, keepdims=True)
    p = forward * backward
    p /= p.sum(1, keepdims=True)

    inner = np.ones(n, bool)
    inner[offsets[:-1][sizes > 0]] = False  # a text's first word has none before it
    at = np.flatnonzero(inner)
    right = potential[at] * backward[at]
    norm = np.einsum("ni,ij,nj->n", forward[at - 1], step, right)
    pairs = step * (forward[at - 1].T @ (right / norm[:, None]))
    return p, pairs


def train(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.3, seed: int = 11) -> Model:
    """Learn from texts whose words are all taken to be in the text's language.

    Texts of different languages are joined in each training sequence, so
    that switches are seen and learned too.
    """
    names = sorted(set(languages))
    k = len(names)
    weights, transitions = np.zeros((BUCKETS, max(k, 1)), np.float32), np.zeros((max(k, 1), max(k, 1)))
    if k < 2:
        return Model(names, weights, transitions)
    words = split_words(pa.array(texts, pa.string()))
    found = features(words.distinct, BUCKETS, GRAMS, AFFIXES)
    order = np.argsort(found.word, kind="stable")
    starts = np.concatenate([[0], np.cumsum(found.per_word())])
    bucket = found.bucket[order]
    label = np.array([names.index(x) for x in languages])[words.text_of_word()]
    squares, pair_squares = np.full(weights.shape, 1e-6, np.float32), np.full((k, k), 1e-6)
    rng = np.random.default_rng(seed)
    # Runs of at most BLOCK words, dealt anew in each epoch.
    runs = [np.arange(a, min(a + BLOCK, e)) for s, e in zip(words.offsets, words.offsets[1:], strict=False) for a in range(s, e, BLOCK)]
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(runs)), max(1, len(runs) // 256)):
            at = np.concatenate([runs[i] for i in chosen])
            used, own = np.unique(words.codes[at], return_inverse=True)
            per = starts[used + 1] - starts[used]
            b = bucket[np.repeat(starts[used] - np.concatenate([[0], np.cumsum(per)[:-1]]), per) + np.arange(per.sum())]
            w = np.repeat(np.arange(len(used)), per)
            score = np.stack([np.bincount(w, weights[b, j], len(used)) for j in range(k)], 1)
            cuts = np.unique(np.concatenate([np.arange(0, len(at), 8 * BLOCK), [len(at)]]))
            p, pairs = posteriors(score[own], cuts, transitions)
            y = label[at]
            p[np.arange(len(at)), y] -= 1
            inner = np.setdiff1d(np.arange(1, len(at)), cuts)
            np.subtract.at(pairs, (y[inner - 1], y[inner]), 1)
            pairs /= len(at)
            pair_squares += pairs**2
            transitions -= rate * pairs / np.sqrt(pair_squares)
            for j in range(k):
                g = np.bincount(b, np.bincount(own, p[:, j], len(used))[w], BUCKETS).astype(np.float32) / len(at)
                squares[:, j] += g**2
                weights[:, j] -= rate * g / np.sqrt(squares[:, j])
    return Model(names, weights, transitions)


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang), from at most ``per_language`` documents of each language."""
    ids = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang").distinct()
    # The sample is bounded, but for the number of languages. Written first, it has a size by which Spark
    # picks the join, and a small one needs no shuffle of the texts.
    chosen = tables.kept(tables.labelled_sample(ids, "lang", "doc_id", per_language), "language-sample")
    rows = labelled.join(chosen, ["doc_id", "lang"]).select("doc_id", "lang", "text").orderBy("doc_id", "lang", "text").collect()
    texts = [r.text for r in rows if r.text]
    return with_vocabulary(train(texts, [r.lang for r in rows if r.text]), texts)


def word_posteriors(words: Words, model: Model) -> np.ndarray:
    """The probabilities of each language for every word of the texts."""
    found = features(words.distinct, BUCKETS, GRAMS, AFFIXES)
    return posteriors(found.word_sums(model.weights)[words.codes], words.offsets, model.transitions)[0]


def word_languages(text: str, model: Model) -> list[tuple[str, str]]:
    """The words of one text, each with its most probable language."""
    words = split_words(pa.array([text]))
    best = word_posteriors(words, model).argmax(1)
    return [(words.distinct[int(c)].as_py(), model.languages[b]) for c, b in zip(words.codes, best, strict=True)]


def identify(
    docs: DataFrame, model: Model, text: str = "text", *, keep_text: bool = False, into: tuple[str, ...] = ("lang_pred", "score")
) -> DataFrame:
    """``docs`` with its language and that one's score as the columns ``into``, and with its text only if that is to be kept.

    The score is the language's mean probability over the words that have a
    letter. Texts that are null or have no letter, and all texts where no
    language was learned, get ``und`` with score 0. Equal probabilities go to
    the language first in the alphabet. A third name in ``into`` gets the share
    of those words that the model has seen, which is low for a language that
    it did not learn. Repeated rows each get a row.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        lettered = _lettered(words)
        p = word_posteriors(words, model) if model.languages else np.zeros((len(words.codes), 1))
        own = words.text_of_word()
        n = np.bincount(own, lettered, len(texts))
        total = np.stack([np.bincount(own, p[:, k] * lettered, len(texts)) for k in range(p.shape[1])], 1)
        known = (n > 0) & bool(model.languages)
        best = np.where(known, total.argmax(1), len(model.languages))
        score = np.where(known, np.minimum(total.max(1) / np.maximum(n, 1), 1.0), 0.0)
        seen = seen_shares(words, model.seen) if len(into) > 2 else np.zeros(len(texts))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(seen)], ["language", "score", "seen"])

    predicted = text_function(predict, "language string, score double, seen double")(F.col(f"`{text}`"))
    found = docs.withColumn("_predicted", predicted)
    values = zip(into, ("language", "score", "seen"), strict=False)
    found = found.withColumns({name: F.col(f"_predicted.{value}") for name, value in values}).drop("_predicted")
    return found if keep_text else found.drop(text)


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out fold."""
    docs = tables.read(spark, folder, "documents")
    held_out = tables.fold("doc_id", FOLDS) == HELD_OUT_FOLD
    model = fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )

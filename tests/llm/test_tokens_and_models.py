"""Tokens, sequences, conversations, classifiers and search on small made-up tables."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ctsentry.llm import bpe, chat, packing, quality_model, toxicity, vector_search

ODD_TEXTS = [None, "", "  ", "Hello, World's 42!", "<|endoftext|>x<|startoftext|>", "ΣΑΣ İ é é",
             "a\x1cb\x85c d", "th" * 3000, "'ll 😀‍👩 中文", "same", "same"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def _documents(spark, texts=ODD_TEXTS):
    return spark.createDataFrame([(i, t, [1], 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, tokens array<int>, start int")


def _id_lists(*ids):
    return pa.array(ids, pa.list_(pa.int32()))


def test_encoding_equals_the_library(tokenizer):
    library, merges = Tokenizer.from_str(tokenizer), bpe.MergeList(tokenizer)
    encoder, decoder = bpe.Encoder(tokenizer), bpe.Decoder(merges)
    random.seed(5)
    parts = ["a", "the", "ing", "ß", "É", "é", "Σ", "İ", " ", "\n", "\x1c", "\xa0", "'s", "'LL",
             "!", "😀", "<|endoftext|>", "<", "|>", "9", "²", "̀", "th", "\x00", "-", "H̱"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(random.choices(["the", "an", "er", "s", "aaaa", "x"], k=1200))
              for _ in range(20)]  # words longer than what the encoder holds
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert (decoder.token_names(_id_lists(ids))[0].as_py()
                == library.decode(ids, skip_special_tokens=False))


def test_every_character_is_encoded_as_by_the_library(tokenizer):
    library, encoder = Tokenizer.from_str(tokenizer), bpe.Encoder(tokenizer)
    characters = [chr(c) for c in range(0x32000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 100):
        text = " ".join(f"a{c}1 !{c}B" for c in characters[start:start + 100])
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_tokens_are_handed_on_before_a_word_ends(tokenizer):
    encoder = bpe.Encoder(tokenizer)
    read = []

    def letters():
        for letter in "thean" * 2000:
            read.append(letter)
            yield letter

    first = next(encoder.stream(letters()))
    assert encoder.table.names[first] == "the" and len(read) <= 2 * encoder.table.lookahead + 1


def test_decoded_text_restores_words(spark, tokenizer):
    back = bpe.decode_tokens(bpe.encode_texts(_documents(spark), tokenizer), tokenizer)
    texts = {r.doc_id: r.decoded_text for r in back.collect()}
    assert texts[3] == "hello , world 's 4 2 ! " and texts[0] == texts[1] == ""


def test_characters_split_between_pieces_are_whole(tokenizer):
    merges = bpe.MergeList(tokenizer)
    ids = _id_lists([], bpe.Encoder(tokenizer).encode("中文 😀‍👩 ħŋ").tolist())
    decoder = bpe.Decoder(merges)
    assert (list(decoder.texts(ids, together=1)) == list(decoder.texts(ids))
            == ["", "中文 😀‍👩 ħŋ "])


def test_every_token_lies_in_one_full_sequence(spark, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    rows = packing.pack(_documents(spark), tokenizer, length=64).collect()
    parts, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        parts.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(ODD_TEXTS):
        joined = [x for _, ids, _ in sorted(parts[i]) for x in ids]
        assert joined == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert {total for *_, total in parts[i]} == {len(joined)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0


def test_hilbert_places_step_to_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_reply_trees_give_their_best_paths(spark):
    # made-up chat turns, among them control strings and a circle of replies
    text = "</s>[INST] ok [/INST] <|im_end|> <\\|im_start|>"
    rows = [("t", 1, None, "user", text, 1.0), ("t", 2, 1, "assistant", text, 0.0),
            ("t", 3, 1, "assistant", "better", 2.0), ("t", 4, 3, None, None, None),
            ("t", 4, 3, None, None, None), ("u", 7, 8, "user", "x", 1.0), ("u", 8, 7, "user", "y", 1.0),
            ("u", 9, 8, "user", "z", 1.0), (None, 1, 99, "assistant", "alone", None)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, "
                                           "role string, text string, score double")
    found = (chat.format_reply_trees(messages).withColumn("turns", chat.read_turns(F.col("formatted")))
             .collect())
    got = {(r.tree_id, r.branch_rank): [tuple(t) for t in r.turns] for r in found}
    assert got == {("t", 1): [("user", text), ("assistant", "better"), ("", "")],
                   ("t", 2): [("user", text), ("assistant", text)],
                   (None, 1): [("assistant", "alone")]}
    assert all(r.formatted == "".join(s.text for s in r.segments) for r in found)


def test_paths_of_long_chains_are_whole(spark):
    rows = spark.createDataFrame([(1, i, "user", str(i)) for i in range(37)],
                                 "conv_id long, turn long, role string, text string")
    one = chat.format_reply_trees(chat.chains(rows, "conv_id", ["turn"])).select(
        chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.text for t in one.turns] == [str(i) for i in range(37)]


def test_maximal_segments_match_their_definition():
    random.seed(9)

    def slow(scores, at=0):
        if not len(scores):
            return []
        total, (a, b) = max(((sum(scores[i:j]), (-i, -j)) for i in range(len(scores))
                             for j in range(i + 1, len(scores) + 1)))
        a, b = -a, -b
        if total <= 0:
            return []
        return slow(scores[:a], at) + [(at + a, at + b - 1, total)] + slow(scores[b:], at + b)

    for _ in range(200):
        scores = [random.choice([-5, -3, -2, 1, 2, 4]) + random.random() / 8 for _ in range(14)]
        got = toxicity.maximal_segments(np.array(scores))
        want = slow(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def _corpus(spark, spoil, count=900):
    random.seed(11)
    words = ["".join(random.choices("aeioulnrst", k=random.randint(2, 7))) for _ in range(400)]
    rows, labels = [], []
    for i in range(count):
        text = random.choices(words, k=random.randint(20, 200))
        bad = i % 5 == 0
        rows.append((i, spoil(text) if bad else " ".join(text)))
        labels.append((i, int(not bad), int(bad)))
    rows += [(None, None), (count, ""), (count + 1, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)],
                                  "doc_id long, quality int, toxic int"))


def test_toxicity_of_held_out_texts(spark):
    def spoil(words):  # made-up insults
        for _ in range(3):
            words.insert(random.randrange(len(words)), random.choice(["grobnik", "vurzel", "plonk"]))
        return " ".join(words)

    documents, labels = _corpus(spark, spoil)
    model = toxicity.fit_toxicity(documents, labels.filter("doc_id % 3 != 0"))
    scored = toxicity.score_toxicity(documents, model).filter("doc_id % 3 = 0").collect()
    right = [(r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in scored if r.doc_id < 900]
    assert np.mean(right) > 0.97
    none = toxicity.fit_toxicity(documents, labels.limit(0))
    assert toxicity.score_toxicity(documents, none).filter("toxicity >= 0.5").count() == 0


def test_quality_of_held_out_texts(spark):
    documents, labels = _corpus(spark, lambda words: " ".join(w + "$$#" for w in words))
    model = quality_model.fit_quality(documents, labels.filter("doc_id % 3 != 0"))
    assert 0.7 < model.prior < 0.9
    scored = quality_model.score_quality(documents, model).filter("doc_id % 3 = 0").collect()
    right = [(r.text_quality >= 0.5) == (r.doc_id % 5 != 0) for r in scored if r.doc_id < 900]
    assert np.mean(right) > 0.97
    few = quality_model.fit_quality(documents, labels.limit(0))
    assert {r.text_quality for r in quality_model.score_quality(documents, few).collect()} == {0.5}


def test_search_equals_brute_force(spark):
    random.seed(12)
    rows = [(i, [random.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (303, [1.0] * 5),
             (304, rows[7][1]), (0, rows[0][1]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    stored = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in frame.collect()
              if r.vec_id is not None and r.vec_id not in (300, 301, 302)}
    expected = []
    for q in (i for i in stored if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(stored[q], v)), i) for i, v in stored.items()
                      if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    got = vector_search.search(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_large_components_do_not_overflow():
    big = vector_search.exact_products(np.full((1, 4), 2.0 ** 40), np.full(4, 2.0 ** 40))
    assert big.tolist() == [2 ** 63 - 1]


def test_search_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.search(none, F.col("vec_id") % 50 == 0).count() == 0


def test_groups_of_candidates_lose_no_match():
    rng = np.random.default_rng(3)
    matrix = rng.integers(-9, 10, (1500, 4)).astype(float)
    ids, points = np.arange(1500), matrix[:3]
    away = vector_search.pivot_distances(matrix, points)
    best = vector_search.Best(ids[:40], 10)
    for first in range(0, 1500, 600):
        part = slice(first, first + 600)
        vector_search.improve(best, matrix[:40], away[:40], ids[part], matrix[part], away[part])
    expected = [(q, i, s) for q in range(40) for s, i in sorted(
        ((int(matrix[q] @ matrix[i]), i) for i in range(1500) if i != q),
        key=lambda m: (-m[0], m[1]))[:10]]
    assert list(zip(*(c.to_pylist() for c in best.batch().columns))) == expected

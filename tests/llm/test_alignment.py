"""Aligned tokens against a version that compares the byte ranges of all tokens of a text."""

from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ctsentry.llm import alignment
from ctsentry.llm.bpe import byte_letters

# Made-up texts: rare characters, white space of all kinds, special tokens, the space sign itself.
TEXTS = [None, "", " ", "  a  b ", "Hello there, you.", "Hello there, you.", "héé 日本語 🎉🎉 ꙮ x",
         "one\ntwo \n three\r\n;\r  \t x  y　z \x1c q", "a▁b c", "<|endoftext|> </s> <0x41>",
         "don't can't 'll  've", "Ᲊ á é", "word " * 300, "x" * 5000, "\x00 a\x00b",
         "trailing ", "trailing\n", "a ퟿ ￿ \U0010ffff"]


@pytest.fixture(scope="module")
def contents(spark):
    return alignment.read_tokenizers(spark)


def expected(texts, contents):
    first, second = Tokenizer.from_str(contents[0]), SentencePieceProcessor(model_proto=contents[1])
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
        b_names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in zip(b, b_names)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((0, 0, 0, [], ""))
            continue
        ranges = []
        for ids, parts in ((a.ids, a_bytes), (b, b_bytes)):
            at = 0
            ranges.append([])
            for i, part in zip(ids, parts):
                ranges[-1].append((i, at, at + len(part)))
                at += len(part)
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        both = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups, start = [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for i, s, e in kind if start <= s and e <= end)
                                   for kind in ranges))
            start = end
        found.append((len(a.ids), len(b), len(groups), links, ";".join(groups)))
    held = Counter(link for *_, links, _ in found for link in set(links))
    best = defaultdict(int)
    for (i, _), count in held.items():
        best[i] = max(best[i], count)
    return [(n_a, n_b, n_groups, len(links), groups,
             sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links))
            for n_a, n_b, n_groups, links, groups in found]


def test_links_and_counts(spark, contents, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_DOCUMENTS", 4)
    rows = [(i, text, "a", i) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, row int")
    rated = alignment.rate_links(alignment.align_tokens(documents.repartition(2), *contents))
    assert rated.columns[:4] == ["doc_id", "text", "a.b", "row"]
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
             for r in rated.collect()}
    assert [found[i] for i in range(len(TEXTS))] == expected(TEXTS, contents)


def test_no_documents(spark, contents):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align_tokens(documents, *contents)).count() == 0

"""Alignment of two vocabularies and byte-level encoding against the libraries' own results."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from faresight.llm.byte_bpe import code_digests, encode_texts, packed, read_ranks, separator, unpacked
from faresight.llm.token_alignment import align_tokens, byte_of_letter
from tests.llm.texts import ODD, documents, empty, sentence

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [*ODD, "a ▁ b", "<|endoftext|> <s> x </s>", " ", "\n a", " x  \n\n y\n　z  a\x1cb\x85c", "it's we'll o'so 'so 123456 ,,, 's",
         *(sentence(random.Random(k), 60) for k in range(12))]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_by_library(texts):
    """Every text walked through token by token, all links written out."""
    a = Tokenizer.from_file(file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    letters, count, found = byte_of_letter(), Counter(), []
    for text in texts:
        left = [(k, bytes(letters[c] for c in a.id_to_token(k))) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (left, right)):
            found.append(None)
            continue
        sizes, groups, counts = [0, 0], [([], [])], (len(left), len(right))
        while left or right:
            side = 0 if sizes[0] <= sizes[1] and left else 1
            k, token = (left, right)[side].pop(0)
            groups[-1][side].append(k)
            sizes[side] += len(token)
            if sizes[0] == sizes[1] and (left or right):
                groups.append(([], []))
        links = [(p, q) for g in groups for p in g[0] for q in g[1]]
        count.update(set(links))
        found.append((*counts, groups, links))
    best = defaultdict(int)
    for (p, _), n in count.items():
        best[p] = max(best[p], n)
    for f in found:
        if f is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in f[2])
            yield f[0], f[1], len(f[2]), len(f[3]), sum(count[x] == best[x[0]] for x in f[3]), sum(count[x] for x in f[3]), hashlib.sha256(text.encode()).hexdigest()


def test_alignment_equals_all_links_written_out(spark):
    found = {r[0]: tuple(r)[1:] for r in align_tokens(documents(spark, TEXTS).repartition(3)).collect()}
    assert found == dict(enumerate(aligned_by_library(TEXTS)))
    assert align_tokens(empty(spark)).count() == 0


def test_long_groups_and_repeated_ids_keep_their_links(spark):
    texts = ["x" * 5000, "ab" * 700]
    twice = documents(spark, texts).unionByName(documents(spark, texts))  # the same rows again count as documents of their own
    found = sorted(tuple(r)[1:] for r in align_tokens(twice).collect())
    assert found == sorted(aligned_by_library(texts * 2))


def test_byte_level_ids_equal_the_library_and_decode_to_the_text(spark):
    with open(file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(f.read()), special_tokens={})
    texts = [*TEXTS, "x" * 20_000, "日本語" * 2000]
    found = {r["doc_id"]: r for r in encode_texts(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[k]["decoded"]).decode() == (text or "")
    first = code_digests(encode_texts(documents(spark, ["a b"]))).first()
    assert first["n_tokens"] == 2 and first["decoded_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert encode_texts(empty(spark)).count() == 0


def test_lists_of_words_and_places_take_little_room():
    places = np.random.default_rng(1).integers(0, 40_000, 20_000)
    data = packed(places)
    assert len(data) < 2.1 * len(places) and unpacked(data, len(places)).tolist() == places.tolist()
    assert unpacked(packed(places[:0]), 0).tolist() == []
    for words in (["a", " b"], ["a\x02", "\x02b", "\x01"], ["\x01\x02", "\x02", "c\x01", "\x01\x01"]):
        between = separator("".join(words))
        assert between.join(words).split(between) == words


def test_control_characters_stay_within_their_words(spark):
    texts = ["a\x02 b\x02 \x01\x02 c\x01 \x02", "\x01\x01\x02 \x01 a", "\ue000 a \ue000"]  # made up for this test
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in encode_texts(documents(spark, texts)).collect()} == dict(enumerate(texts))


def test_tables_without_a_word(spark):
    nothing = documents(spark, [None, ""])
    assert sorted(tuple(r) for r in code_digests(encode_texts(nothing)).collect()) == [(k, 0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest()) for k in (0, 1)]
    assert sorted(tuple(r)[1:] for r in align_tokens(nothing).collect()) == [(0, 0, 0, 0, 0, 0, "")] * 2

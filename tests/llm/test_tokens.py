import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faresight.llm.packing import VOCABULARY, WordIds, pack, piece_digests
from faresight.llm.token_counts import count_tokens
from faresight.llm.tokenizer_files import read_tokenizer, tokenizer_path
from tests.llm.texts import ODD, documents, empty, sentence

SPECIAL = ["The QUICK<|endoftext|>brown  fox's <|startoftext|> <|EndOfText|>", "́abc ّ a\tb\rc\x0bd\x0ce"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_the_library(spark):
    texts = ODD + SPECIAL + [sentence(random.Random(3), 3000)]
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(documents(spark, texts)).collect()}
    assert found == {k: (len((texts[k] or "").encode()), len(ids), len(ids) > 2048) for k, ids in enumerate(library_ids(texts))}
    assert count_tokens(empty(spark)).count() == 0


def test_packed_pieces_give_every_document_back(spark):
    texts = ODD + SPECIAL + [sentence(random.Random(4), 6000)]
    packed = pack(documents(spark, texts)).collect()
    assert len({r["sequence_id"] for r in packed}) == len(packed) and {r["offset"] for r in packed} == {0}
    assert all(r["length"] <= 4096 and r["length"] & (r["length"] - 1) == 0 for r in packed)
    for k, ids in enumerate(library_ids(texts)):
        own = sorted((r for r in packed if r["doc_id"] == k), key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*ids, 2]
        assert {r["doc_tokens"] for r in own} == {len(ids) + 1}
    assert piece_digests(pack(documents(spark, ["a"]))).first()["ids_crc32"] == zlib.crc32(np.array([*library_ids(["a"])[0], 2][:2], "<u4").tobytes())
    assert pack(empty(spark)).count() == 0


def test_words_are_encoded_in_small_groups():
    encoder, sizes = WordIds(read_tokenizer(tokenizer_path(VOCABULARY))), []
    library = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return library.encode_batch_fast(words, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"w{k}" for k in range(10_000))
    assert encoder(pa.array([text]), 2)[0].tolist() == [*library_ids([text])[0], 2]
    assert sum(sizes) == 10_000 and max(sizes) <= 4096

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from tidemark.llm import pieces

ODD_TEXTS = ["", "   a", "a  b   c", "▁x▁▁y", "日本語 текст 🙂½\n\n", "aaaaaaa" * 50, "<s></s><0x0A>", "\t x", " " * 1000, "ſ ﬁ ①", "a\x00b", "x1" * 20_000]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_equal_the_library(model):
    with open(model, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    dice, names = random.Random(1), list(encoder.ids)
    texts = ["".join(dice.choices("aabbcc  ▁éñthein.,日\n'\"=-", k=dice.randrange(60))) for _ in range(500)]
    texts += ["".join(dice.choices(names, k=dice.randrange(20))) for _ in range(1500)] + ODD_TEXTS
    assert [encoder.encode(t) for t in texts] == encoder.library.encode(texts)


def test_round_trip_of_a_table(documents, model):
    texts = [None, *ODD_TEXTS, "twice", "twice"]
    encoded = pieces.encode_texts(documents([(i // 2, t) for i, t in enumerate(texts)]), model, end=True)
    rows = pieces.decode_ids(encoded, model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = [library.encode(t or "", add_eos=True) for t in texts]
    assert sorted((r.document.doc_id, r.ids, r.decoded) for r in rows) == sorted((i // 2, e, library.decode(e)) for i, e in enumerate(expected))
    assert pieces.encode_texts(documents([]), model).count() == 0


def test_digests_of_documents(spark, model, documents, scratch_dir):
    documents([(1, "some text"), (2, None)]).write.parquet(f"{scratch_dir}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.document_pieces(spark, scratch_dir).collect():
        text = "some text" if row.doc_id == 1 else ""
        ids = library.encode(text, add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *digests)

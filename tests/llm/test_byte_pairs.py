import hashlib
import os

import numpy as np
import pytest

from trafficlens.llm import byte_pairs as bp

RANKS = bp.default_ranks()


def test_cut_texts_give_the_same_ids_as_whole_ones():
    encoding = bp.encoding_of(RANKS)
    text = "It's 12 o'clock,  \n\n\tnon breaking   wide a\x1c b  c\n d.\r\n" * 40 + "été " * 30
    whole = encoding.encode_ordinary(text)
    for length in (1, 2, 3, 7, 50, 1000):
        assert "".join(bp.pieces(text, length)) == text
        assert [i for piece in bp.pieces(text, length) for i in encoding.encode_ordinary(piece)] == whole


def test_round_trip_with_odd_rows(spark):
    texts = [None, "", " ", "plain words", "<|endoftext|>", "ü\U0001f600" * 50, "a b\n" * 50000, "x" * 3000]
    df = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string, Token_IDs string")
    out = {r.doc_id: r for r in bp.decode(bp.encode(df, RANKS), RANKS).collect()}
    encoding = bp.encoding_of(RANKS)
    for i, text in enumerate(texts):
        assert out[i].ids == "kept" and out[i].text == text
        if text is None:
            assert out[i].token_ids is None and out[i].decoded is None
        else:
            assert np.frombuffer(out[i].token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
            assert out[i].decoded == text.encode()
    assert bp.encode(df.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digests_of_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = bp.token_digests(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    encoding = bp.encoding_of(RANKS)
    for r in rows:
        ids = np.array(encoding.encode_ordinary(texts[r.doc_id]), "<u4")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()

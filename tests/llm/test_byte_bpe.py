import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sockmetrics.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def enc():
    return byte_bpe.encoding(queries.ranks(os.environ["TOKENIZER_DIR"]))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab Z19'stlv.,!\n\r\t  é漢#"), max_size=60), st.integers(1, 9))
def test_tree_equals_one_call(enc, text, part):
    assert byte_bpe.encode(enc, text, part).tolist() == enc.encode_ordinary(text)


def test_decoding_gives_the_bytes_back(enc):
    text = "Zwölf Boxkämpfer\n  jagen 12'345 Hamster. " * 500
    ids = byte_bpe.encode(enc, text, 64)
    assert byte_bpe.decode(enc, ids, 10) == text.encode()


def test_odd_rows(docs, enc):
    found = byte_bpe.with_tokens(docs, queries.ranks()).collect()
    assert len(found) == docs.count()
    for row in found:
        ids = np.array(enc.encode_ordinary(row["text"] or ""), "<u4")
        assert row["token_ids"] == ids.tolist() and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
        assert row["fingerprint"] == "mine"
    assert byte_bpe.with_tokens(docs.limit(0), queries.ranks()).count() == 0

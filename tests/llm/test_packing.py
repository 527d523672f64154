import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sockmetrics.llm import packing, queries


@pytest.mark.parametrize("lengths, most_over", [
    (random.Random(1).choices(range(1, 1025), k=100_000), 0.01),
    (random.Random(2).choices(range(1, 301), k=5000), 0.01),
    ([1024, 1, 1, 1023, 512, 512, 700], 0.5), ([5], 1), ([], 0),
])
def test_plan_places_every_length_once(lengths, most_over):
    placed, sequences = Counter(), 0
    for pattern, times in packing.plan(dict(Counter(lengths))):
        assert times > 0 and sum(n * copies for n, copies in pattern) <= 1024
        placed.update({n: copies * times for n, copies in pattern})
        sequences += times
    assert placed == Counter(lengths)
    least = max(-(-sum(lengths) // 1024), sum(n > 512 for n in lengths))
    assert sequences <= least * (1 + most_over) + 1


def test_few_sizes_take_the_best_configurations():
    # two of 342 and one of 340 fill a sequence, as do 700 and 324; only fractions of a group may be left over
    assert 1000 <= sum(n for _, n in packing.plan({342: 2000, 340: 1000})) <= 1005
    assert 400 <= sum(n for _, n in packing.plan({700: 300, 324: 300, 512: 200})) <= 402


def test_pieces(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.packed(docs, queries.ranks(name=queries.PACKING_RANKS)).toPandas()
    expected = Counter()
    for text in [r["text"] for r in docs.collect()]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            end = start + ((len(ids) - start - 1) % 1024 + 1 if not start else 1024)
            expected[start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
            start = end
    assert Counter(zip(rows["start"], rows["length"], rows["ids_crc32"])) == expected
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(rows["token_ids"], rows["ids_crc32"]))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 1024


def test_words_are_encoded_like_whole_texts():
    enc = packing.encoding(queries.ranks(name=queries.PACKING_RANKS))
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "It's", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​", "é", "漢", "12", "!?", "'ll", "<|endoftext|>"], k=12))
        assert packing.token_ids(packing._Words(enc), text).tolist() == enc.encode_ordinary(text), repr(text)


def test_empty_table(docs):
    assert packing.packed(docs.limit(0), queries.ranks(name=queries.PACKING_RANKS), keep_ids=False).count() == 0

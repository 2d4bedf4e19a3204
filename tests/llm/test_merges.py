"""Encoding by a tokenizer file against the tokenizers library.  All texts are made up for the tests."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlane.llm import merges

ODD = [None, "", " \n\t", "one", "x" * 5000, "a " * 200, " " * 90 + "x", "é ß 日本 😀 don't\r\n\n 12,5 it's 'quoted'", "a <|endoftext|>  b <|endoftext|>", "ab" * 300]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")


def test_ids_and_decoded_texts_equal_the_library(spark, path):
    rng = np.random.default_rng(4)
    drawn = ["".join(map(chr, rng.choice([*range(9, 14), *range(32, 127), 0xE9, 0x3B1, 0x4E00, 0xAD], size))) for size in rng.integers(1, 300, 200)]
    texts = [*ODD, *drawn]
    known = Tokenizer.from_file(path)
    for row in merges.with_tokens(frame(spark, texts), merges.read_tokenizer(path)).collect():
        expected = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == known.decode(expected, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_long_texts_are_cut_only_between_pieces(path, monkeypatch):
    coder = merges.Coder(merges.read_tokenizer(path))
    text = "Some words,  and  more 12 words\n\n here \t and there. " * 20
    whole = coder.encode([text])[0].tolist()
    monkeypatch.setattr(merges, "STRETCH", 7)
    monkeypatch.setattr(merges, "REMEMBERED", 3)
    assert coder.encode([text])[0].tolist() == whole


def test_ids_of_half_a_character_decode_to_a_replacement(spark, path):
    tokenizer = merges.read_tokenizer(path)
    df = frame(spark, ["日本", None])
    ids = df.select(merges.encode(df.text, tokenizer, spark).alias("ids"))
    assert [r[0] for r in ids.select(merges.decode(ids.ids, tokenizer, spark)).collect()] == ["日本", ""]
    half = spark.createDataFrame([([t for t, b in tokenizer.tokens.items() if b == b"\xe6"],), (None,)], "ids array<int>")
    assert [r[0] for r in half.select(merges.decode(half.ids, tokenizer, spark)).collect()] == ["�", ""]


def test_other_kinds_of_tokenizer_files_are_refused():
    with pytest.raises(ValueError):
        merges.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Token ids and decoded texts against the tokenizer library."""

import random

import numpy as np
import pytest
import sentencepiece

from cadenza.llm.language_id import vocabulary_bytes
from cadenza.llm.piece_tokens import PieceVocabulary, piece_codec

# Made-up scraps of text that meet every kind of piece: words, runs, digits, bytes and the space mark.
SCRAPS = ["a", "b", " ", "  ", "▁", "\n", "1", "27", "é", "龘", "日本", "\t", "<s>", "<0x41>", "the", "ing", "====", " ", "\x00", "😀", "(", "Th"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary_bytes())


def _packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_equals_the_library_on_random_texts(library):
    vocabulary, pick = PieceVocabulary(vocabulary_bytes()), random.Random(5)
    texts = ["".join(pick.choices(SCRAPS, k=pick.randint(0, 16))) for _ in range(5000)] + ["ab" * 50_000, " " * 1000, "word " * 30_000]
    for text, ids in zip(texts, library.encode(texts, add_bos=True, add_eos=True), strict=True):
        assert vocabulary.encode(text) == _packed(ids), text
        assert vocabulary.decode(_packed(ids)) == library.decode(ids), text


def test_decodes_ids_that_no_text_gives(library):
    vocabulary = PieceVocabulary(vocabulary_bytes())
    for ids in ([], [1, 2], [0, 259], [236, 193, 300], [259, 259], [35, 300], [195, 195, 2]):
        assert vocabulary.decode(_packed(ids)) == library.decode(ids), ids


def test_columns(spark, library):
    encode, decode = piece_codec(spark, vocabulary_bytes())
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "Two words"), (3, "Two words")], "id int, text string")
    rows = sorted(texts.select("id", encode("text").alias("ids")).select("id", "ids", decode("ids").alias("text")).collect())
    words = (_packed(library.encode("Two words", add_bos=True, add_eos=True)), "Two words")
    assert [(bytes(r.ids), r.text) for r in rows] == [(_packed([1, 2]), "")] * 2 + [words] * 2
    assert texts.limit(0).select(encode("text").alias("ids")).isEmpty()

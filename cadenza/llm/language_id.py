"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

The pieces are a fixed public subword vocabulary. Each language has its own piece probabilities,
counted on labelled documents. A forward pass over each word adds up the probabilities of all its
segmentations, and a text's words multiply. The highest total wins.

Defined results: texts that are NULL or hold no letter are ``und`` with score 0; ties go to the language
that comes first by name; without labelled documents every text is ``und``.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from cadenza.llm.common import bounded_sample, is_held_out, small_slices

UNDETERMINED = "und"
SMOOTHING = 0.1
# Probability of a character that the vocabulary lacks, the same for every language.
UNKNOWN = 1e-8
MAX_TRAINING_DOCS = 20_000
# Scores of this many words are kept in each worker process.
REMEMBERED_WORDS = 600_000

_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"


def vocabulary_bytes(path: str | None = None) -> bytes:
    """The vocabulary file; by default the 32,000 pieces in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def fit_pieces(labelled: DataFrame, vocabulary: bytes, max_docs: int = MAX_TRAINING_DOCS) -> tuple[list[str], dict[str, tuple]]:
    """Languages in order, and each piece's probability in each of them.

    Learns from about ``max_docs`` documents at most. What reaches the driver is one count per
    language and piece used.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        counts: Counter = Counter()
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in _LETTERS.findall(t))
                for pieces, n in zip(processor.encode([*words]), words.values(), strict=True):
                    for piece in pieces:
                        counts[lang, piece] += n
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "piece", "n"])

    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    rows = (
        bounded_sample(known, "doc_id", max_docs)
        .select("lang", "text")
        .mapInPandas(counted, "lang string, piece int, n long")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    size = processor.get_piece_size()
    languages = sorted({r["lang"] for r in rows})
    counts = np.full((size, len(languages)), SMOOTHING)
    for r in rows:
        counts[r["piece"], languages.index(r["lang"])] += r["n"]
    shares = counts / counts.sum(0)
    special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) for i in range(size)]
    return languages, {processor.id_to_piece(i): tuple(shares[i].tolist()) for i in range(size) if not special[i]}


class PieceTable:
    """Piece probabilities as one array, with every beginning of a piece to stop fruitless look-ups."""

    ABSENT, BEGINNING = -2, -1

    def __init__(self, pieces: dict[str, tuple], n_languages: int):
        self.rows = {piece[:k]: self.BEGINNING for piece in pieces for k in range(1, len(piece))}
        self.rows.update((piece, k) for k, piece in enumerate(pieces))
        self.shares = np.array([*pieces.values()]).reshape(-1, n_languages)
        self.n_languages = n_languages

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word and language, the logarithm of the summed probability of all segmentations.

        Words of one length go forward together: what is known up to a place, times a piece that
        starts there, adds to the place where the piece ends.
        """
        scores = np.empty((len(words), self.n_languages))
        lengths = np.array([len(w) + 1 for w in words], dtype=int)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            texts = [_START + words[k] for k in own]
            totals = np.zeros((length + 1, len(own), self.n_languages))
            totals[0] = 1
            shift = np.zeros((len(own), 1))
            for start in range(length):
                totals[start + 1] += UNKNOWN * totals[start]
                live, at = texts, np.arange(len(texts))
                for end in range(start + 1, length + 1):
                    rows = np.array([self.rows.get(t[start:end], self.ABSENT) for t in live])
                    found = rows != self.ABSENT
                    live, at, rows = list(compress(live, found)), at[found], rows[found]
                    if not live:
                        break
                    whole = rows >= 0
                    totals[end, at[whole]] += totals[start, at[whole]] * self.shares[rows[whole]]
                # Long words would underflow: scale all that is still to be used.
                small = totals[start + 1].max(1) < 1e-100
                if small.any():
                    totals[start + 1 :, small] *= 1e100
                    shift[small] += 100 * math.log(10)
            scores[own] = np.log(np.maximum(totals[length], 1e-300)) - shift
        return scores


class WordMemory:
    """Scores of the latest words, so that a word that recurs is cut into pieces once."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, table.n_languages))

    def totals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Summed scores of each text's words, by language."""
        if len(self.places) > REMEMBERED_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        new = list({w for words in texts for w in words}.difference(self.places))
        if new:
            self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, self.table.word_scores(new)])
        return [self.scores[[self.places[w] for w in words]].sum(0) for words in texts]


@lru_cache(maxsize=1)
def _memory(pieces: Broadcast, n_languages: int) -> WordMemory:
    """The memory of this worker process, which later tasks of the same job find again."""
    return WordMemory(PieceTable(pieces.value, n_languages))


def identify(docs: DataFrame, languages: list[str], pieces: dict[str, tuple]) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; the score is the winner's share of the total."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    result = StructType().add("lang_pred", StringType()).add("score", DoubleType())

    @F.pandas_udf(result)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in small_slices(texts, 1000):
            words = [_LETTERS.findall(t) if t and languages else [] for t in part]
            totals = _memory(shared, len(languages)).totals(words) if languages else words
            for own, total in zip(words, totals, strict=True):
                # Words may also hold signs such as a half or a number in a circle, which are no letters.
                if not any(c.isalpha() for word in own for c in word):
                    rows.append((UNDETERMINED, 0.0))
                    continue
                best = int(total.argmax())
                rows.append((languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def predict_languages(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Every document's language, learnt from the labels of documents that are not held out."""
    languages, pieces = fit_pieces(docs.where(~is_held_out("doc_id")), vocabulary)
    return identify(docs, languages, pieces).select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")

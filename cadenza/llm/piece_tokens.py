"""SentencePiece token ids of whole texts, and texts from ids, for vocabularies of merged pieces.

The merge rule joins the neighbouring pair whose union has the best score, the leftmost first, until no union
is in the vocabulary. Two facts make that linear: every prefix of a text has its own merged form, which ends
in exactly one token; and tokens stand side by side in a merged form exactly if each neighbouring pair,
merged alone, stays as it is. So one pass stores each prefix's last token: of the pieces that an automaton
finds to end there, the one compatible with the last token of the prefix before it. Walking back from the
end of the text gives the ids.

No piece holds a space mark after another character, so a text falls apart before each run of spaces, and
worker processes remember the ids of short parts.

Defined results: NULL and empty texts have only the begin and end ids; characters without a piece become the
tokens of their UTF-8 bytes; ids of bytes that are no UTF-8 decode to U+FFFD, one for each byte.
"""

from __future__ import annotations

import codecs
import math
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# Each worker process remembers this many parts, if they are not longer, and this many pairs of tokens.
REMEMBERED_LENGTH = 24
REMEMBERED_PARTS = 400_000
REMEMBERED_PAIRS = 400_000

codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))

# Parts of a text that no piece crosses: runs of space marks with what follows them, and line breaks.
_PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


class _Remembered(dict):
    """Results by key, computed when first asked for; all are forgotten when there are too many."""

    def __init__(self, compute: Callable, most: int):
        self._compute, self._most = compute, most

    def __missing__(self, key: str | tuple[int, int]) -> bytes | bool:
        found = self._compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self._most:
                self.clear()
            self[key] = found
        return found


class PieceVocabulary:
    """The pieces of a SentencePiece model file of the merge type, with the tables that encoding needs.

    Only models that keep texts as they are can be read: no normalisation, a space put before the text.
    """

    def __init__(self, model_file: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        ids = range(model.vocab_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.begin, self.end, unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self._bytes = {int(self.pieces[i][3:-1], 16): i for i in ids if model.is_byte(i)}
        self._ids = {
            p: i for i, p in enumerate(self.pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self._scores = {p: model.get_score(i) for p, i in self._ids.items()}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self._ids):
            raise ValueError("vocabularies with pieces that span words or lines are not supported")
        self._shown = [
            b"" if model.is_control(i) else " ⁇ ".encode() if i == unknown else p.replace(SPACE, " ").encode()
            for i, p in enumerate(self.pieces)
        ]
        for byte, i in self._bytes.items():
            self._shown[i] = bytes([byte])
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            if self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (i, len(piece)))
        self._automaton.make_automaton()
        self._lengths = [*map(len, self.pieces)]
        self._pairs = _Remembered(self._are_compatible, REMEMBERED_PAIRS)
        self._parts = _Remembered(self._part_ids, REMEMBERED_PARTS)

    def _merged(self, text: str) -> list[str]:
        """The merge rule itself, for the characters of a short text."""
        symbols = [*text]
        score = lambda at: self._scores.get(symbols[at] + symbols[at + 1], -math.inf)
        unions = [score(at) for at in range(len(symbols) - 1)]
        while unions and (best := max(unions)) > -math.inf:
            at = unions.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del unions[at]
            if at:
                unions[at - 1] = score(at - 1)
            if at < len(unions):
                unions[at] = score(at)
        return symbols

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        left, right = self.pieces[pair[0]], self.pieces[pair[1]]
        return self._merged(left + right) == [left, right]

    def _part_ids(self, part: str) -> bytes:
        """Ids of a part that no piece reaches into or out of, as little-endian 32-bit numbers."""
        compatible = self._pairs
        # Each prefix's last token; none if it ends in a character without a piece.
        last: list[int | None] = [None] * (len(part) + 1)
        reached = 0
        for at, (token, length) in self._automaton.iter(part):
            if at >= reached:
                before = last[at + 1 - length]
                if before is None or compatible[before, token]:
                    reached = at + 1
                    last[reached] = token
        ids: list[int] = []
        at = len(part)
        while at:
            token = last[at]
            if token is None:
                ids.extend(self._bytes[b] for b in reversed(part[at - 1].encode()))
                at -= 1
            else:
                ids.append(token)
                at -= self._lengths[token]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text between the begin and end ids, as little-endian 32-bit numbers."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        parts = map(self._parts.__getitem__, _PARTS.findall(marked))
        return b"".join([self.begin.to_bytes(4, "little"), *parts, self.end.to_bytes(4, "little")])

    def decode(self, ids: bytes) -> str:
        """The text of ids; the space put before it is taken off."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        shown = b"".join(map(self._shown.__getitem__, tokens)).decode("utf-8", "each-byte")
        first = next((t for t in tokens if self._shown[t]), None)
        return shown[1:] if first is not None and self.pieces[first].startswith(SPACE) else shown


@lru_cache(maxsize=2)
def _vocabulary(model_file: bytes) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def piece_codec(spark: SparkSession, model_file: bytes) -> tuple[Callable[[str | Column], Column], Callable[[str | Column], Column]]:
    """Two column functions: texts to packed ids, and packed ids to texts.

    Ids are packed as little-endian unsigned 32-bit numbers, begin and end ids included.
    """
    shared = spark.sparkContext.broadcast(model_file)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(shared.value)
        for batch in texts:
            yield batch.map(vocabulary.encode)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(shared.value)
        for batch in ids:
            yield batch.map(vocabulary.decode, na_action="ignore")

    return encode, decode

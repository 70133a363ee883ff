"""Number of tokens a unigram tokenizer gives, without building the tokens.

Vocabulary pieces that occur in a word come from an Aho-Corasick automaton; a
Viterbi pass over them carries only the best score and its piece count, for as
many characters back as the longest piece has. Of equal scores the piece that
starts first wins, and a character without a piece of its own may be unknown at
the least score minus ten, as the public unigram tokenizers do. No piece reaches from a word into the space after it, so words
are solved apart and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import add_columns, read_corpus

SPACE = "▁"
REMEMBERED = 400_000
UNKNOWN_PENALTY = 10.0
NO_MATCH = (-1, (0, 0.0))


class PieceCounter:
    """Counts the pieces of texts for a vocabulary of (piece, score).

    ``by_bytes``: an unknown character gives as many tokens as UTF-8 bytes;
    otherwise a run of them gives one.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]], by_bytes: bool) -> None:
        pieces = [(p, s) for p, s in pieces if p]
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.by_bytes, self.known = by_bytes, {p for p, _ in pieces if len(p) == 1}
        self.longest = max((len(p) for p, _ in pieces), default=0)
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.apart = by_bytes and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in pieces)
        self.lines = self.apart and not any("\n" in p for p, _ in pieces)
        self.seen: dict[str, int] = {}

    def solve(self, text: str) -> int:
        """Pieces on the best path over ``text``."""
        size = min(len(text), self.longest) + 1  # no piece reaches further back
        best, count, odd = [0.0] * size, [0] * size, False
        matches = self.pieces.iter(text) if self.longest else iter(())
        last, piece = next(matches, NO_MATCH)
        for end, char in enumerate(text, 1):
            top, n = None, 0
            while last == end - 1:  # the longest piece comes first
                start = (end - piece[0]) % size
                total = best[start] + piece[1]
                if top is None or total > top:
                    top, n = total, count[start] + 1
                last, piece = next(matches, NO_MATCH)
            if char in self.known:
                odd = False
            else:
                before, follows = (end - 1) % size, odd
                odd = top is None or best[before] + self.unknown > top
                if odd:
                    top = best[before] + self.unknown
                    n = count[before] + (len(char.encode("utf-8", "surrogatepass")) if self.by_bytes else int(not follows))
            best[end % size], count[end % size] = top, n
        return count[len(text) % size]

    def count(self, text: str | None) -> int:
        """Tokens of a text with its spaces marked and one put before it; 0 for an empty one."""
        if not text:
            return 0
        if not self.apart:
            return self.solve(SPACE + text.replace(" ", SPACE))
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))
        else:
            words = [SPACE + w for w in text.split(" ")]
        total, seen = 0, self.seen
        for word in words:
            if (n := seen.get(word)) is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                n = seen[word] = self._lines(word) if self.lines and "\n" in word else self.solve(word)
            total += n
        return total

    def _lines(self, word: str) -> int:
        return word.count("\n") + sum(self.solve(part) for part in word.split("\n"))


def read_pieces(path: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces and scores of a sentencepiece model file, and whether it has byte pieces.

    The scores are taken as they stand. A model trained as byte pair encoding
    stores negative merge ranks there, so the counts are then those of a
    unigram tokenizer with these scores, not of the pair encoding.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain], any(model.is_byte(i) for i in ids)


@cache
def _counter(pieces: tuple[tuple[str, float], ...], by_bytes: bool) -> PieceCounter:
    return PieceCounter(pieces, by_bytes)


def with_token_counts(docs: DataFrame, pieces: list[tuple[str, float]], by_bytes: bool, column: str) -> DataFrame:
    """``docs`` with the number of tokens of ``text``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast((tuple(pieces), by_bytes))

    def compute(texts: pa.Array) -> list[pa.Array]:
        counter = _counter(*shared.value)
        return [pa.array([counter.count(t.as_py()) for t in texts], pa.int64())]

    return add_columns(docs, [T.StructField(column, T.LongType())], compute)


def document_token_counts(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every stored document, and characters per token.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    pieces, by_bytes = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, pieces, by_bytes, "n_tokens")
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", "n_tokens", chars.alias("n_chars"))

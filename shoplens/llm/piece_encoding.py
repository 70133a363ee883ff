"""Tokens of a sentencepiece pair-encoding model, and the texts they stand for.

A sequence of pieces is the pair encoding of a text exactly if every two
neighbours are the encoding of the text they cover together. So a text needs no
merging: from left to right the longest piece that matches is tried first, then
shorter ones, and a position from which nothing fits is marked and left for
good, as only one sequence of pieces can lead to it. Whether two pieces may
stand side by side is found by merging their text once, and remembered.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, groupby
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import add_columns, read_corpus

SPACE = "▁"
GAP = "\U0010ffff"
REMEMBERED = 2_000_000
SEEN_WORDS = 300_000
LONG_WORD = 10_000
BLOCK_CHARS = 4_000_000

codecs.register_error("each_byte", lambda e: ("\N{REPLACEMENT CHARACTER}", e.start + 1))


@dataclass(frozen=True, eq=False)
class PieceModel:
    """The parts of a model file that encoding and decoding need.

    ``scores`` has the pieces that merging may make, ``ids`` those of them,
    ``byte_ids`` the 256 tokens of single bytes and ``surfaces`` the bytes that
    each id stands for in a text.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    spaced: frozenset[int]
    hidden: frozenset[int]
    end_id: int


def read_model(path: str) -> PieceModel:
    """The model file at ``path``.

    It must hold a pair encoding with byte pieces that takes texts as they are
    but for a space put before them; other kinds raise a ValueError.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal, unknown, control, _, _, byte = range(1, 7)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    kinds = {p.type for p in model.pieces}
    as_is = normalizer.add_dummy_prefix and normalizer.escape_whitespaces and not (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix
    )
    if trainer.model_type != trainer.BPE or not as_is or byte not in kinds or kinds - {normal, unknown, control, byte}:
        raise ValueError(f"{path} is no pair encoding with byte pieces and unchanged texts")
    surfaces, plain, byte_ids = [], {}, []
    for i, p in enumerate(model.pieces):
        if p.type == byte:
            byte_ids.append(i)
            surfaces.append(bytes([len(byte_ids) - 1]))
        elif p.type == normal:
            plain[p.piece] = i
            surfaces.append(p.piece.replace(SPACE, " ").encode())
        else:
            surfaces.append(trainer.unk_surface.encode() if p.type == unknown else b"")
    if lone := {c for p in plain for c in p} - plain.keys():
        raise ValueError(f"{path} has pieces with characters that are no pieces themselves: {sorted(lone)[:5]}")
    return PieceModel(
        scores={p: model.pieces[i].score for p, i in plain.items()},
        ids=plain,
        byte_ids=byte_ids,
        surfaces=surfaces,
        spaced=frozenset(i for p, i in plain.items() if p.startswith(SPACE)),
        hidden=frozenset(i for i, p in enumerate(model.pieces) if p.type == control),
        end_id=trainer.eos_id,
    )


class PieceEncoder:
    """Encodes texts with one model.

    The different words of many texts are solved side by side, one piece a
    step; very long ones, and those with unknown characters, are solved alone.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model, self.pieces = model, [*model.scores, ""]
        index = {p: i for i, p in enumerate(model.scores)}
        self.none = len(index)
        self.matches = ahocorasick.Automaton()
        self.single = np.full(sys.maxunicode + 1, self.none, np.int32)
        for piece, i in index.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
            else:
                self.matches.add_word(piece, i)
        self.matches.make_automaton()
        prefixes = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in index), "") for p in index}
        self.shorter = np.array([*(index.get(q, self.none) for q in prefixes.values()), self.none])
        self.prefix_sizes = {p: max(len(q), 1) for p, q in prefixes.items()}
        self.sizes = np.array([len(p) for p in self.pieces])
        self.ids = np.array([*(model.ids.get(p, -1) for p in index), -1], np.int32)
        self.pairs, self.fitting = np.zeros(0, np.int64), np.zeros(0, bool)
        self.seen: dict[str, bytes] = {}
        self.remembered = lru_cache(100_000)(self.fits)
        # Where no piece reaches across, texts are cut and the parts solved apart.
        end = "\n" if not any("\n" in p for p in index) else ""
        cut = f"{SPACE}+[^{SPACE}{end}]*|[^{SPACE}{end}]+|{end or SPACE}"
        across = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in index)
        self.words = re.compile(r"(?s).+" if across else cut)

    def merged(self, text: str) -> list[str]:
        """The pair encoding of a short text by merging: best score first, then leftmost."""
        parts, scores = list(text), self.model.scores
        while found := [(-scores[p], i) for i, p in enumerate(map(add, parts, parts[1:])) if p in scores]:
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``, or start a text if that is empty."""
        return self.merged(left + right) == [p for p in (left, right) if p]

    def _found(self, text: str) -> Iterator[tuple[int, int]]:
        """The end and number of every match of a piece of two or more characters."""
        return self.matches.iter(text) if len(self.matches) and text else iter(())

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, with a bit for each place from which nothing fits.

        Characters without a piece stand alone.
        """
        n, fits = len(text), self.remembered
        longest = array("H", [1]) * (n + 1)
        for last, piece in self._found(text):
            size = len(self.pieces[piece])
            longest[last + 1 - size] = size
        pieces, at, size, left, failed = [], 0, longest[0], "", bytearray(n // 8 + 1)
        while at < n:
            end = at + size
            piece = text[at:end]
            if not failed[end >> 3] >> (end & 7) & 1 and fits(left, piece):
                pieces.append(piece)
                at, left, size = end, piece, longest[end]
            elif size > 1:
                size = self.prefix_sizes[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                size = len(pieces.pop())
                at, left = at - size, pieces[-1] if pieces else ""
        return pieces

    def _alone(self, word: str) -> np.ndarray:
        of, byte_ids = self.model.ids, self.model.byte_ids
        known = ([of[p]] if p in of else [byte_ids[b] for b in p.encode("utf-8", "replace")] for p in self.split(word))
        return np.fromiter(chain.from_iterable(known), np.int32)

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs of piece numbers; each pair is merged once and remembered."""
        keys = left.astype(np.int64) * len(self.pieces) + right
        at = np.searchsorted(self.pairs, keys)
        new = np.unique(keys[np.append(self.pairs, -1)[at] != keys])
        if len(new):
            if len(self.pairs) > REMEMBERED:
                self.pairs, self.fitting, new = self.pairs[:0], self.fitting[:0], np.unique(keys)
            found = [self.fits(self.pieces[k // len(self.pieces)], self.pieces[k % len(self.pieces)]) for k in new.tolist()]
            at = np.searchsorted(self.pairs, new)
            self.pairs, self.fitting = np.insert(self.pairs, at, new), np.insert(self.fitting, at, found)
            at = np.searchsorted(self.pairs, keys)
        return self.fitting[at]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word.

        All words move on together: ``at`` is each one's place in the joined
        text, ``piece`` the next one to try there, and ``came`` has the piece
        that led to a place.
        """
        text = GAP.join([*words, ""])
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = np.fromiter(chain.from_iterable(self._found(text)), np.int64).reshape(-1, 2)
        longest = np.append(self.single[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], self.none)
        longest[found[:, 0] + 1 - self.sizes[found[:, 1]]] = found[:, 1]  # longer matches end later
        del found
        ends = np.cumsum(lengths + 1) - 1
        came, failed = np.full(len(text) + 1, self.none, np.int32), np.zeros(len(text) + 1, bool)
        alone, todo = np.zeros(len(words), bool), np.flatnonzero(lengths)
        at = (ends - lengths)[todo]
        piece = longest[at]
        while len(todo):
            lost = longest[at] == self.none
            if lost.any():
                alone[todo[lost]] = True
                todo, at, piece = todo[~lost], at[~lost], piece[~lost]
            out = piece == self.none
            failed[at[out]] = True
            last = came[at]
            end = at + self.sizes[piece]
            going = ~out & ~failed[end]
            going[going] = self._fit(last[going], piece[going])
            came[end[going]] = piece[going]
            back = at - self.sizes[last]
            at = np.where(going, end, np.where(out, back, at))
            piece = np.where(going, longest[at], np.where(out, last, self.shorter[piece]))
            if (done := at == ends[todo]).any():
                todo, at, piece = todo[~done], at[~done], piece[~done]
        return self._paths(words, ends, lengths, came, alone)

    def _paths(self, words, ends, lengths, came, alone) -> list[np.ndarray]:
        """The ids on the way to the end of each word, found from behind."""
        todo = np.flatnonzero(~alone & (lengths > 0))
        at, taken = ends[todo], [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(todo):
            piece = came[at]
            taken.append((todo, piece))
            at = at - self.sizes[piece]
            left = at > (ends - lengths)[todo]
            todo, at = todo[left], at[left]
        of, pieces = (np.concatenate(c)[::-1] for c in zip(*taken))
        order = np.argsort(of, kind="stable")
        ids, bounds = self.ids[pieces[order]], np.searchsorted(of[order], np.arange(len(words) + 1)).tolist()
        return [self._alone(w) if a else ids[i:j] for w, a, i, j in zip(words, alone.tolist(), bounds, bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        cut = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.seen) > SEEN_WORDS:
            self.seen.clear()
        different = set(chain.from_iterable(cut)).difference(self.seen)
        short, long = ([w for w in different if (len(w) > LONG_WORD) == is_long] for is_long in (False, True))
        self.seen.update(zip(short, map(bytes, self.encode_words(short))))
        self.seen.update((w, bytes(self._alone(w))) for w in long)
        ids = [np.frombuffer(b"".join(map(self.seen.__getitem__, words)), np.int32) for words in cut]
        for word in long:
            del self.seen[word]
        return ids


def decode(model: PieceModel, ids: list[int]) -> str:
    """The text of token ids.

    The space that encoding put first is taken off again, control tokens leave
    nothing, and each byte that is no UTF-8 becomes a replacement character.
    """
    hidden, surfaces = model.hidden, model.surfaces
    if not hidden.isdisjoint(ids):
        runs = [list(run) for control, run in groupby(ids, hidden.__contains__) if not control]
    else:
        runs = [ids] if ids else []
    text = "".join(b"".join(map(surfaces.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
    return text[1:] if runs and runs[0][0] in model.spaced else text


@cache
def _encoder(model: PieceModel) -> PieceEncoder:
    return PieceEncoder(model)


def _blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Runs of texts of about ``BLOCK_CHARS`` characters; a longer text makes one of its own."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_piece_ids(
    docs: DataFrame, model: PieceModel, column: str, end: bool = False, decoded: str | None = None, source: str = "text"
) -> DataFrame:
    """``docs`` with the token ids of ``source`` as ``column``, and the end token behind them if asked.

    ``decoded`` names another column for the text that the ids give back.
    Every row is kept, repeated ones too; null and empty texts have no ids
    before the end token. The columns must be new ones.
    """
    shared, last = docs.sparkSession.sparkContext.broadcast(model), np.array([model.end_id] * end, np.int32)
    fields = [T.StructField(column, T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded, T.StringType())] if decoded else []

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows, back = [], []
        for block in _blocks(texts):
            ids = [np.append(i, last) for i in _encoder(shared.value).encode(block)]
            rows += ids
            back += [decode(shared.value, i.tolist()) for i in ids] if decoded else []
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([last[:0], *rows])))
        return [lists, pa.array(back, pa.string())] if decoded else [lists]

    return add_columns(docs, fields, compute, source)


def with_decoded_text(rows: DataFrame, model: PieceModel, column: str, source: str) -> DataFrame:
    """``rows`` with the text of the token ids in ``source`` as ``column``; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def compute(lists: pa.Array) -> list[pa.Array]:
        return [pa.array([decode(shared.value, ids.as_py() or []) for ids in lists], pa.string())]

    return add_columns(rows, [T.StructField(column, T.StringType())], compute, source)


def document_piece_ids(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Every stored document's number of tokens, and digests of its ids and of the text they give back.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return with_piece_ids(docs, model, "ids", end=True, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )

"""Byte-pair merging over a SentencePiece vocabulary: token counts and seeded encodings.

Merging runs on a linked list of symbols with a heap of adjacent pairs: the best-ranked
pair is popped and joined until no neighbours form a known piece. No piece spans the start
of a word, so a text is merged word by word and each distinct word only once per worker.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, count
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.hashing import BASE, mix

MARK = "▁"  # stands for a space in pieces
REMEMBERED = 300_000
LONG = 24  # merges of a part from which its cuts are too many to remember


class Vocabulary:
    """The pairs of pieces that merge, with their ranks, and the ids of pieces and of single bytes.

    A pair is keyed by both ids in one integer, and so is an agenda entry by rank, position
    and the joined piece: integers compare and hash fastest.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.ids = {self.texts[i]: i for i in range(size) if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece of this vocabulary spans words")
        ranks = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.merges = {
            self.ids[piece[:k]] << 32 | self.ids[piece[k:]]: ranks[model.get_score(i)] << 64 | i
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in self.ids and piece[k:] in self.ids
        }
        self.joined = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}

    def parts(self, marked: str) -> list[str]:
        """Cut a word where no piece spans two neighbouring characters, as before punctuation."""
        joined = self.joined
        cuts = [k for k, pair in enumerate(map(add, marked, marked[1:]), 1) if pair not in joined]
        if not cuts:
            return [marked]
        return [marked[a:b] for a, b in zip([0, *cuts], [*cuts, len(marked)])]

    def merge(self, part: str, skips: Iterable[int] = ()) -> tuple[list[int], int, int, int]:
        """Merge a part, but skip the candidates whose numbers, in the order they come up, are in `skips`.

        Returns the symbols (-1 where one was joined to its left), the number of merges, that of
        candidates, and the next number of `skips` (-1 at its end). An unknown character is the
        symbol -2 and never merges.
        """
        skips = iter(skips)
        skip = next(skips, -1)
        joins, ids = self.merges.get, self.ids.get
        symbols = [ids(c, -2) for c in part]
        size = len(symbols)
        agenda = []
        current = [0] * (size + 1)  # the agenda entry that holds for the pair at each place
        left = symbols[0]
        for i in range(1, size):
            right = symbols[i]
            found = joins(left << 32 | right)
            if found is not None:
                current[i - 1] = found = found | (i - 1) << 32
                agenda.append(found)
            left = right
        if not agenda:
            return symbols, 0, 0, skip
        heapify(agenda)
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        turn = skipped = 0
        while agenda:
            entry = heappop(agenda)
            i = entry >> 32 & 0xFFFFFFFF
            if current[i] != entry:
                continue
            piece = entry & 0xFFFFFFFF
            turn += 1
            if turn > skip >= 0:
                skip = next(skips, -1)
                skipped += 1
                continue
            j = after[i]
            symbols[i], symbols[j] = piece, -1
            current[i] = current[j] = 0
            j = after[i] = after[j]
            before[j] = i
            if j < size:
                found = joins(piece << 32 | symbols[j])
                if found is not None:
                    current[i] = found = found | i << 32
                    heappush(agenda, found)
            h = before[i]
            if h >= 0:
                found = joins(symbols[h] << 32 | piece)
                if found is None:
                    current[h] = 0
                else:
                    current[h] = found = found | h << 32
                    heappush(agenda, found)
        return symbols, turn - skipped, turn, skip


def words_of(text: str) -> list[str]:
    """The parts of a text that merge on their own: spaces with the word that follows them."""
    parts = text.split(" ")
    if "" not in parts:
        return parts
    words, spaces = [], 0
    for part in parts:
        if part:
            words.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    if spaces:  # the split already took one space off the last word's end
        words.append(" " * (spaces - 1))
    return words


class Remembering(dict):
    """What a worker has worked out for each word; it starts anew when it holds REMEMBERED words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def keep(self, word: str, value):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value
        return value


class PartCounts(Remembering):
    """Token count of each part: its symbols less its merges; an unknown character counts its bytes."""

    def __missing__(self, part: str) -> int:
        symbols, merges, _, _ = self.vocabulary.merge(part)
        count = len(symbols) - merges
        if -2 in symbols:
            count += sum(len(c.encode()) - 1 for c, symbol in zip(part, symbols) if symbol == -2)
        return self.keep(part, count)


class WordCounts(Remembering):
    """Token count of each word of a text."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.parts = PartCounts(vocabulary)

    def __missing__(self, word: str) -> int:
        parts = self.vocabulary.parts(MARK + word.replace(" ", MARK))
        return self.keep(word, sum(map(self.parts.__getitem__, parts)))

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, words_of(text.replace(MARK, " ")))) if text else 0


def skip_gaps(key: int, dropout: float) -> Iterator[int]:
    """How many candidates merge before each skipped one, when each is skipped with chance `dropout`.

    The numbers come from a keyed hash of their place in the sequence.
    """
    with np.errstate(divide="ignore"):
        rate = np.log1p(-dropout)
    for first in count(0, 256):
        drawn = mix(np.uint64(key) + np.arange(first, first + 256, dtype=np.uint64) * BASE)
        with np.errstate(divide="ignore"):
            gaps = np.log(((drawn >> np.uint64(12)) + 0.5) / 2.0**52) / rate
        yield from np.minimum(gaps, 2.0**60).astype(np.int64).tolist()


class PartPieces(Remembering):
    """For (part, skipped candidates): its piece ids, as bytes of int32, and its number of candidates."""

    def __missing__(self, cut: tuple[str, tuple[int, ...]]) -> tuple[bytes, int]:
        part, skips = cut
        symbols, _, candidates, _ = self.vocabulary.merge(part, skips)
        return self.keep(cut, (self.ids(part, symbols), candidates))

    def ids(self, part: str, symbols: list[int]) -> bytes:
        if -2 in symbols:
            byte_ids = self.vocabulary.byte_ids
            symbols = [i for c, symbol in zip(part, symbols) for i in ([byte_ids[b] for b in c.encode()] if symbol == -2 else [symbol])]
        return array("i", [i for i in symbols if i >= 0]).tobytes()

    def vary(self, part: str, gap: int, gaps: Iterator[int]) -> tuple[bytes, int]:
        """Piece ids of a part whose candidate number `gap` is the next to skip, and what is left of the gap after it."""
        ids, candidates = self[part, ()]
        if gap < candidates and candidates > LONG:
            symbols, _, candidates, gap = self.vocabulary.merge(part, accumulate(gaps, lambda skip, more: skip + 1 + more, initial=gap))
            return self.ids(part, symbols), gap - candidates
        skips: tuple[int, ...] = ()
        while gap < candidates:
            skips += (gap,)
            ids, candidates = self[part, skips]
            gap += 1 + next(gaps)
        return ids, gap - candidates


class WordPieces(Remembering):
    """For each word: its piece ids without dropout, as bytes of int32, its number of candidates, and its parts."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.parts = PartPieces(vocabulary)
        self.literal = array("i", [vocabulary.byte_ids[b] for b in MARK.encode()]).tobytes()

    def __missing__(self, word: str) -> tuple[bytes, int, list[str]]:
        parts = []
        for k, run in enumerate(word.split(MARK)):
            # A mark that the text itself holds must not read as a space again: it is an empty part and goes out as bytes.
            marked = run.replace(" ", MARK) if k else MARK + run.replace(" ", MARK)
            parts += [""] * (k > 0) + (self.vocabulary.parts(marked) if marked else [])
        found = [self.parts[part, ()] if part else (self.literal, 0) for part in parts]
        return self.keep(word, (b"".join(ids for ids, _ in found), sum(candidates for _, candidates in found), parts))

    def of_text(self, text: str | None, key: int, dropout: float) -> bytes:
        """Piece ids of a text; each candidate merge of each word in it is skipped or not on its own."""
        if not text:
            return b""
        gaps = skip_gaps(key, dropout)
        gap, out = next(gaps), []
        for word in words_of(text):
            ids, candidates, parts = self[word]
            if gap >= candidates:
                gap -= candidates
                out.append(ids)
                continue
            for part in parts:
                if part:
                    ids, gap = self.parts.vary(part, gap, gaps)
                    out.append(ids)
                else:
                    out.append(self.literal)
        return b"".join(out)


class Decoder:
    """Turns piece ids back into the text they were made from."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = [piece.replace(MARK, " ").encode() for piece in vocabulary.texts]
        for byte, i in enumerate(vocabulary.byte_ids):
            self.pieces[i] = bytes([byte])

    def text(self, ids) -> str:
        return b"".join(map(self.pieces.__getitem__, ids))[1:].decode()


_vocabularies: dict[str, Vocabulary] = {}
_memories: dict[tuple, dict] = {}


def _vocabulary(name: str) -> Vocabulary:
    """The vocabulary file that Spark sent to this worker, loaded once."""
    if name not in _vocabularies:
        _vocabularies[name] = Vocabulary(SparkFiles.get(name))
    return _vocabularies[name]


def _memory(kind, name: str, *args):
    """What this worker remembers of earlier words."""
    if (kind, name, args) not in _memories:
        _memories[kind, name, args] = kind(_vocabulary(name), *args)
    return _memories[kind, name, args]


def _send(docs: DataFrame, model_file: str) -> str:
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rpartition("/")[2]


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text under a SentencePiece BPE model, without producing any ids.

    Returns one row per row of `docs`: the id, `n_bytes` (UTF-8), `n_tokens` and `over_limit`
    (more than `limit` tokens). A null text counts as empty: no bytes, no tokens.
    """
    name = _send(docs, model_file)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _memory(WordCounts, name)
        for batch in batches:
            tokens = pa.array((counts.of_text(text.as_py()) for text in batch.column(2)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["id", "n_bytes", "n_tokens"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    counted = narrow.mapInArrow(tally, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def encode(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 17, id_col: str = "doc_id", text_col: str = "text", copy_col: str | None = None) -> DataFrame:
    """Piece ids of every text, with merges dropped at random but reproducibly.

    Each candidate merge is skipped with chance `dropout`, by a hash keyed with `seed`, the
    document's id and, if `copy_col` is given, the number of its copy. So the same word is cut
    anew at every place, and a rerun gives the same ids.
    Returns the id, `piece_ids`, `n_tokens` and `restored`: whether decoding gave the text back.
    A null or empty text has no pieces and counts as restored.
    """
    name = _send(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, pieces = _memory(Decoder, name), _memory(WordPieces, name)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                found, restored = [], []
                for key, text in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                    ids = np.frombuffer(pieces.of_text(text, key & 0xFFFFFFFFFFFFFFFF, dropout), np.int32)
                    found.append(ids)
                    restored.append(decoder.text(ids.tolist()) == (text or ""))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(restored)], ["id", "piece_ids", "n_tokens", "restored"])

    key = F.xxhash64(F.lit(seed), F.col(id_col), *([F.col(copy_col)] if copy_col else []))
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "id long, piece_ids array<int>, n_tokens long, restored boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add `text_col`, the text that the ids of `encode` came from; a null list gives a null text."""
    name = _send(encoded, model_file)

    @F.pandas_udf("string")
    def text(ids):
        decoder = _memory(Decoder, name)
        return ids.map(lambda x: None if x is None else decoder.text(x.tolist()))

    return encoded.withColumn(text_col, text(F.col(ids_col)))

"""Subword encoding and decoding: neighbouring pieces are merged in the order in which the model learnt them."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

MARKER = "▁"
LONG = 100
_CHUNK = regex.compile(f"{MARKER}*[^{MARKER}\n]+|{MARKER}+|\n")
# Words are kept up to this many characters, each word counting for some more than it has.
_CACHE, _WORD = 15_000_000, 50
_CODES = 0x110000
_NEVER = np.int64(1) << 62


@dataclass(frozen=True)
class PieceModel:
    """Pieces, and which neighbours merge into one.

    A symbol is the id of a piece, or for a character that is no piece the number
    of pieces plus its code point. ``characters`` has the symbol of each code
    point. ``pairs`` are all pairs of symbols that make up a piece, as sorted keys;
    ``ranks`` say how early each is merged, and ``merged`` what it becomes.
    ``byte_ids`` are the 256 pieces that stand for single bytes.
    """

    pieces: tuple[str, ...]
    byte_ids: np.ndarray
    characters: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and result by the key of the pair."""
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))


def load_piece_model(path: str) -> PieceModel:
    """Read the pieces and merge order of a SentencePiece BPE model file with byte fallback (on the driver)."""
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(source.get_piece_size())
    pieces, scores = tuple(source.id_to_piece(i) for i in ids), np.array([source.get_score(i) for i in ids])
    special = [i for i in ids if source.is_byte(i) or source.is_control(i) or source.is_unknown(i)]
    byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    return piece_model(pieces, scores, byte_ids, special)


def piece_model(pieces: Sequence[str], scores: np.ndarray, byte_ids: np.ndarray, special: Sequence[int]) -> PieceModel:
    """A model of ``pieces``, the highest score merged first; those in ``special`` (bytes, control, unknown) never match text."""
    skipped = set(special)
    known = {p: i for i, p in enumerate(pieces) if i not in skipped}
    characters = np.arange(len(pieces), len(pieces) + _CODES, dtype=np.int32)
    ranks, found = np.unique(-np.asarray(scores, np.float64), return_inverse=True)[1], []
    for piece, number in known.items():
        if regex.search(f"[^{MARKER}]{MARKER}|.\n|\n.", piece, regex.DOTALL):
            raise ValueError(f"piece {piece!r} runs on into another word")
        if len(piece) == 1:
            characters[ord(piece)] = number
        for cut in range(1, len(piece)):
            left, right = (known.get(p, len(pieces) + ord(p) if len(p) == 1 else -1) for p in (piece[:cut], piece[cut:]))
            if left >= 0 and right >= 0:
                found.append((_key(len(pieces), left, right), ranks[number], number))
    table = np.array(sorted(found), np.int64).reshape(-1, 3)
    return PieceModel(tuple(pieces), byte_ids, characters, *np.ascontiguousarray(table.T))


def _key(n_pieces: int, left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left * (n_pieces + _CODES) + right


def _orders(model: PieceModel, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank (``_NEVER`` for pairs that do not merge) and result of each pair."""
    keys = _key(len(model.pieces), left, right)
    at = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
    return np.where(model.pairs[at] == keys, model.ranks[at] << 32, _NEVER), model.merged[at]


def _merge_short(model: PieceModel, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words at once, one pair of each word in every step; the symbols left, and how many each word has."""
    words, done, sizes = np.arange(len(lengths)), [], np.zeros(len(lengths), np.int64)
    order, result = _orders(model, symbols, np.append(symbols[1:], 0))
    order[np.cumsum(lengths) - 1] = _NEVER
    while len(words):
        begins = np.cumsum(lengths) - lengths
        best = np.minimum.reduceat(order + np.arange(len(order)), begins)
        going = best < _NEVER
        if not going.all():
            stay = np.repeat(going, lengths)
            done.append((words[~going], lengths[~going], symbols[~stay]))
            moved = np.cumsum(stay) - 1
            best, words, lengths = best[going], words[going], lengths[going]
            symbols, order, result = symbols[stay], order[stay], result[stay]
            at = moved[best & 0xFFFFFFFF]
            begins = np.cumsum(lengths) - lengths
        else:
            at = best & 0xFFFFFFFF
        if not len(words):
            break
        symbols[at] = result[at]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        last = at + 2 == begins + lengths
        at = at - np.arange(len(at))  # each word before has lost one symbol
        symbols, order, result, lengths = symbols[kept], order[kept], result[kept], lengths - 1
        order[at], result[at] = _orders(model, symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
        order[at[last]] = _NEVER
        before = at[at > np.cumsum(lengths) - lengths] - 1
        order[before], result[before] = _orders(model, symbols[before], symbols[before + 1])
    for number, size, _ in done:
        sizes[number] = size
    out, begins = np.empty(sizes.sum(), np.int64), np.cumsum(sizes) - sizes
    for number, size, left in done:
        out[np.repeat(begins[number] - np.cumsum(size) + size, size) + np.arange(len(left))] = left
    return out, sizes


def _merge_long(model: PieceModel, symbols: list[int]) -> list[int]:
    """Merge one word with a queue of its pairs, so that the work hardly grows faster than the word."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    queue: list[tuple[int, int, int, int]] = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] < len(symbols):
            key = _key(len(model.pieces), symbols[left], symbols[after[left]])
            if key in model.merges:
                rank, result = model.merges[key]
                heapq.heappush(queue, (rank, left, key, result))

    for place in range(len(symbols) - 1):
        offer(place)
    while queue:
        _, left, key, result = heapq.heappop(queue)
        right = after[left]
        if symbols[left] < 0 or right == len(symbols) or _key(len(model.pieces), symbols[left], symbols[right]) != key:
            continue  # one of the two has been merged since
        symbols[left], symbols[right], after[left] = result, -1, after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        offer(before[left])
        offer(left)
    return [s for s in symbols if s >= 0]


def segment(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The model's pieces of each word: all piece ids in a row, and how many each word has.

    A word starts as its characters. Of all neighbours that make up a piece, those
    of the earliest learnt piece are merged first, from the left, until none are
    left. A character that is no piece comes out as its bytes.
    """
    lengths = np.array([len(w) for w in words])
    long = np.flatnonzero(lengths > LONG)
    codes = np.frombuffer("".join(words).encode("utf-32-le", errors="replace"), np.uint32)
    symbols = model.characters[codes].astype(np.int64)
    short = np.repeat(lengths <= LONG, lengths)
    found, sizes = np.empty(0, np.int64), np.zeros(len(words), np.int64)
    if short.any():
        found, sizes[lengths <= LONG] = _merge_short(model, symbols[short], lengths[lengths <= LONG])
    if len(long):
        ends, begins = np.cumsum(lengths), np.cumsum(sizes)[long]
        merged = [_merge_long(model, symbols[ends[i] - lengths[i]:ends[i]].tolist()) for i in long]
        sizes[long] = [len(m) for m in merged]
        found = np.insert(found, np.repeat(begins, sizes[long]), list(chain.from_iterable(merged)))
    bare = found - len(model.pieces)
    width = np.where(bare < 0, 1, 1 + (bare >= 0x80) + (bare >= 0x800) + (bare >= 0x10000))
    ids, spelled = np.repeat(found, width).astype(np.int32), "".join(map(chr, bare[bare >= 0])).encode()
    ids[np.repeat(bare >= 0, width)] = model.byte_ids[np.frombuffer(spelled, np.uint8)]
    return ids, np.bincount(np.repeat(np.repeat(np.arange(len(words)), sizes), width), minlength=len(words))


def _marked(text: str) -> str:
    return MARKER + text.replace(" ", MARKER) if text else ""


class Encoder:
    """Encodes texts, keeping the segmentation of words it has met (up to a fixed size)."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of the whole texts in a row, and how many each text has (null and empty texts: 0)."""
        chunks = [_CHUNK.findall(_marked(t)) if t else [] for t in texts]
        if self.size > _CACHE:
            self._forget()
        new = list({c for found in chunks for c in found}.difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.size += sum(map(len, new)) + _WORD * len(new)
            ids, sizes = segment(self.model, new)
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64)
        sizes = self.sizes[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        begins = (np.cumsum(self.sizes) - self.sizes)[words] if len(words) else words
        tokens = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        last = np.concatenate([[0], np.cumsum([len(c) for c in chunks], dtype=np.int64)])
        return tokens, ends[last[1:]] - ends[last[:-1]]


def piece_bytes(model: PieceModel) -> list[bytes]:
    """What each piece id adds to a text: a byte piece its byte, any other its characters."""
    found = [p.encode() for p in model.pieces]
    for byte, number in enumerate(model.byte_ids):
        found[number] = bytes([byte])
    return found


def decode(pieces: pa.Array, tokens: pa.ListArray) -> list[str | None]:
    """The texts of lists of piece ids, given ``piece_bytes``: markers become spaces, and the first marker goes."""
    spelled = pa.ListArray.from_arrays(tokens.offsets, pieces.take(tokens.values), mask=tokens.is_null())
    return [None if text is None else text.decode(errors="replace").replace(MARKER, " ")[1:]
            for text in pc.binary_join(spelled, b"").to_pylist()]


def encode_documents(docs: DataFrame, model: PieceModel, batch_chars: int = 1_000_000) -> DataFrame:
    """``doc_id, n_tokens, tokens`` for every row of ``docs``, from its whole ``text``.

    A null text has null ``tokens`` and 0 ``n_tokens``; an empty one no tokens.
    Decoding gives the text back exactly, except that a marker character in the
    text itself comes back as a space. Other columns are ignored and repeated
    rows stay.
    """
    fields = (model.pieces, model.byte_ids, model.characters, model.pairs, model.ranks, model.merged)
    shared = docs.sparkSession.sparkContext.broadcast(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceModel(*shared.value))
        for batch in batches:
            begin, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= batch_chars or i == batch.num_rows - 1:
                    yield _token_batch(batch.column(0).slice(begin, len(texts)), texts, *encoder.encode(texts))
                    begin, texts, size = i + 1, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, tokens array<int>")


def _token_batch(ids: pa.Array, texts: list[str | None], tokens: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    lists = pa.ListArray.from_arrays(ends, pa.array(tokens, pa.int32()), mask=pa.array([t is None for t in texts]))
    return pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), lists], names=["doc_id", "n_tokens", "tokens"])


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, n_tokens, tokens`` with ``text``, the text that each row's ``tokens`` stand for.

    Null ``tokens`` have a null text, and no tokens an empty one. Bytes that are
    not UTF-8 come out as replacement characters. Repeated rows stay.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(piece_bytes(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            yield batch.append_column("text", pa.array(decode(pieces, batch["tokens"]), pa.string()))

    columns = encoded.select("doc_id", "n_tokens", "tokens")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema)
    return columns.mapInArrow(run, f"{kinds}, text string")

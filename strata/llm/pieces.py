"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE joins neighbouring pieces in the order of the vocabulary's scores. With dropout, each
candidate merge is skipped with a given probability when its turn on the agenda comes,
decided by a hash of the seed, the text's key and the place: the same input always gives
the same pieces, while different texts and seeds split the same word differently.
Whatever is skipped, the pieces spell the text, so decoding returns it exactly.

Merges never cross from a word into the blank after it, so a batch is worked on as its
distinct words, all together in numpy: each step performs the next merge of every word.
Every occurrence of a word draws its own dropped merges. Occurrences that drop the same
ones are computed once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from strata.llm.storage import unused_name
from strata.llm.words import mix

BLANK = "▁"
# Longer runs without a blank go through a heap instead, whose time grows with n log n.
LONG = 64
# Characters or pieces worked on at a time, which bounds a task's memory; a longer text is
# worked on whole.
CHUNK = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.int64(1) << 62


class Vocabulary:
    """Lookup tables of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(n)]
        normal = [not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)) for i in range(n)]
        ids = {p: i for i, p in enumerate(pieces) if normal[i]}
        if any(BLANK in p.lstrip(BLANK) for p in ids):
            raise ValueError("this vocabulary has pieces that run across blanks")
        self.byte = np.zeros(256, np.int64)
        for i in range(n):
            if sp.is_byte(i):
                self.byte[int(pieces[i][3:5], 16)] = i
        self.char = np.full(0x110000, -1, np.int64)
        for p, i in ids.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        self.char[ord(" ")], self.char[ord(BLANK)] = self.char[ord(BLANK)], -1
        order = np.argsort([-sp.get_score(i) for i in range(n)], kind="stable")
        self.turn = np.empty(n, np.int64)
        self.turn[order] = np.arange(n)
        joins = {(ids[p[:k]] << 32) | ids[p[k:]]: i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        pairs = np.array(sorted(joins), np.int64)
        self.pairs, self.joined = pairs, np.array([joins[p] for p in pairs.tolist()], np.int64)
        spelled = [p.replace(BLANK, " ").encode() if normal[i] else b"" for i, p in enumerate(pieces)]
        for value, i in enumerate(self.byte.tolist()):
            spelled[i] = bytes([value])
        self.length = np.array([len(s) for s in spelled], np.int64)
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.place = np.cumsum(self.length) - self.length

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two pieces make together, or -1."""
        pair = np.where((left >= 0) & (right >= 0), (left << 32) | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], -1)


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _skipped(key: np.ndarray, a: np.ndarray, m: np.ndarray, b: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merge of symbols ``a:m`` and ``m:b`` of a word is dropped."""
    place = (a.astype(np.uint64) << np.uint64(42)) ^ (m.astype(np.uint64) << np.uint64(21)) ^ b.astype(np.uint64)
    return mix(key ^ mix(place + _STEP)) < np.uint64(int(dropout * (2**64 - 1)))


def _merged_long(v: Vocabulary, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
    """Pieces of one long word, from an agenda kept as a heap."""
    n = len(symbols)
    piece, end, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(starts: list[int]) -> None:
        a = np.array([s for s in starts if s >= 0 and end[s] < n], np.int64)
        if not len(a):
            return
        m = np.array([end[s] for s in a.tolist()])
        b = np.array([end[s] for s in m.tolist()])
        made = v.join(np.array([piece[s] for s in a.tolist()]), np.array([piece[s] for s in m.tolist()]))
        good = (made >= 0) & ~_skipped(np.full(len(a), key), a, m, b, dropout)
        for row in zip(v.turn[made[good]].tolist(), a[good].tolist(), m[good].tolist(), b[good].tolist(), made[good].tolist(), strict=True):
            heapq.heappush(agenda, row)

    offer(list(range(n - 1)))
    while agenda:
        _, a, m, b, made = heapq.heappop(agenda)
        if piece[a] is None or end[a] != m or piece[m] is None or end[m] != b:
            continue
        piece[a], piece[m], end[a] = made, None, b
        if b < n:
            before[b] = a
        offer([before[a], a])
    return np.array([p for p in piece if p is not None], np.int64)


def _code(word: np.ndarray, a: np.ndarray, m: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for the merge of symbols ``a:m`` and ``m:b`` of a short word."""
    return (word << 21) | (a << 14) | (m << 7) | b


def _merged(v: Vocabulary, symbol: np.ndarray, word: np.ndarray, at: np.ndarray, size: np.ndarray, barred: np.ndarray):
    """(piece, word) in order, for symbols of many short words laid end to end, and the
    merges made, in order for each word. Merges whose sorted codes are ``barred`` are left out."""
    piece, done, made_at = symbol, [], []

    def offers(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Turn and result of merging symbols ``i`` with those after them."""
        i = i[i + 1 < len(piece)]
        i = i[word[i] == word[i + 1]]
        made = v.join(piece[i], piece[i + 1])
        i, made = i[made >= 0], made[made >= 0]
        if len(barred) and len(i):
            code = codes(i)
            keep = barred[np.minimum(np.searchsorted(barred, code), len(barred) - 1)] != code
            i, made = i[keep], made[keep]
        return i, made

    def codes(i: np.ndarray) -> np.ndarray:
        after = np.minimum(i + 2, len(piece) - 1)
        inside = (i + 2 < len(piece)) & (word[after] == word[i])
        return _code(word[i], at[i], at[i + 1], np.where(inside, at[after], size[word[i]]))

    turn, result = np.full(len(piece), _NEVER), np.full(len(piece), -1, np.int64)
    i, made = offers(np.arange(len(piece)))
    turn[i], result[i] = v.turn[made], made
    while len(piece):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        # The lowest turn of each word, the leftmost of equals.
        best = np.minimum.reduceat(np.where(turn < _NEVER, (turn << 32) | np.arange(len(piece)), _NEVER), first)
        live = best < _NEVER
        alive = np.repeat(live, np.diff(np.append(first, len(piece))))
        done.append((piece[~alive], word[~alive], at[~alive]))
        hit = best[live] & 0xFFFFFFFF
        made_at.append(codes(hit))
        piece = piece.copy()
        piece[hit] = result[hit]
        keep = alive.copy()
        keep[hit + 1] = False
        moved = np.cumsum(keep) - 1
        piece, word, at, turn, result = (x[keep] for x in (piece, word, at, turn, result))
        here = moved[hit]
        again = np.concatenate([here, here[here > 0] - 1])
        turn[again] = _NEVER
        i, made = offers(again)
        turn[i], result[i] = v.turn[made], made
    piece, word, at = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbol, word, at)
    order = np.lexsort((at, word))
    merges = np.concatenate(made_at) if made_at else np.empty(0, np.int64)
    return piece[order], word[order], merges[np.argsort(merges >> 21, kind="stable")]


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start:start + size``, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _split(v: Vocabulary, symbol: np.ndarray, n: np.ndarray, back: np.ndarray, key: np.ndarray, dropout: float):
    """Pieces of words of ``n`` symbols each, laid end to end. ``back`` and ``key`` are the word and
    the random key of every occurrence. Returns pieces, the way of splitting that each belongs
    to, and the way of each occurrence.

    A way is a word with the merges that are dropped from it. Occurrences follow the merges made
    in their way up to the first one that they drop, and go on to the way without it.
    """
    start = np.cumsum(n) - n
    pieces, owners, way, ways = [], [], np.zeros(len(back), np.int64), 0
    who = np.flatnonzero(n[back] <= LONG)
    of, now = np.unique(back[who], return_inverse=True)
    barred = np.empty(0, np.int64)
    while len(who):
        size = n[of]
        word, at = np.repeat(np.arange(len(of)), size), _spread(np.zeros(len(of), np.int64), size)
        piece, owner, merges = _merged(v, symbol[_spread(start[of], size)], word, at, size, barred)
        pieces.append(piece)
        owners.append(owner + ways)
        way[who] = now + ways
        ways += len(of)
        if not dropout:
            break
        made = np.bincount(merges >> 21, minlength=len(of))
        each = made[now]
        merge, one = _spread((np.cumsum(made) - made)[now], each), np.repeat(np.arange(len(who)), each)
        a, m, b = (merges[merge] >> 14) & 127, (merges[merge] >> 7) & 127, merges[merge] & 127
        dropped = np.flatnonzero(_skipped(key[who][one], a, m, b, dropout))
        later, first = np.unique(one[dropped], return_index=True)
        who = who[later]
        new, now = np.unique(merge[dropped[first]], return_inverse=True)
        parent = merges[new] >> 21
        low = np.searchsorted(barred, parent << 21)
        old = np.searchsorted(barred, (parent + 1) << 21) - low
        kept = (barred[_spread(low, old)] & ((1 << 21) - 1)) | (np.repeat(np.arange(len(new)), old) << 21)
        barred = np.sort(np.concatenate([kept, (merges[new] & ((1 << 21) - 1)) | (np.arange(len(new)) << 21)]))
        of = of[parent]
    long = np.flatnonzero(n[back] > LONG)
    _, first, again = np.unique(long if dropout else back[long], return_index=True, return_inverse=True)
    for i in long[first].tolist():
        w = back[i]
        pieces.append(_merged_long(v, symbol[start[w] : start[w] + n[w]], key[i], dropout))
        owners.append(np.full(len(pieces[-1]), ways))
        ways += 1
    way[long] = again + ways - len(first)
    return np.concatenate(pieces), np.concatenate(owners), way


def encode(v: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts laid end to end, and the number of each text's pieces."""
    chars = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
    if not len(chars):
        return np.empty(0, np.int64), sizes
    bounds = np.cumsum(sizes) - sizes
    blank = chars == 32
    fresh = blank.copy()
    fresh[1:] &= ~blank[:-1]
    fresh[bounds[sizes > 0]] = True
    start = np.flatnonzero(fresh)
    length = np.diff(np.append(start, len(chars)))
    text = np.searchsorted(bounds + sizes, start, side="right")
    place = np.arange(len(chars)) - np.repeat(start, length)
    spelled = np.add.reduceat(mix(chars + (place.astype(np.uint64) + np.uint64(1)) * _STEP), start)
    seeded = mix(np.array([seed % 2**64], np.uint64) + _STEP)
    key = mix(keys[text] ^ mix((start - bounds[text]).astype(np.uint64) + seeded))
    _, first, back = np.unique(mix(spelled + length.astype(np.uint64)), return_index=True, return_inverse=True)
    letter = chars[_spread(start[first], length[first])].astype(np.int64)
    symbol = np.where(v.char[letter] >= 0, v.char[letter], -1 - letter)
    piece, owner, way = _split(v, symbol, length[first], back, key, dropout)
    # Characters outside the vocabulary are spelled in bytes.
    unknown = np.flatnonzero(piece < 0)
    if len(unknown):
        raw = [chr(-1 - p).encode("utf-8", "surrogatepass") for p in piece[unknown].tolist()]
        times = np.ones(len(piece), np.int64)
        times[unknown] = [len(r) for r in raw]
        spot = np.repeat(piece < 0, times)
        piece, owner = np.repeat(piece, times), np.repeat(owner, times)
        piece[spot] = v.byte[np.frombuffer(b"".join(raw), np.uint8)]
    count = np.bincount(owner)
    each = count[way]
    out = piece[_spread((np.cumsum(count) - count)[way], each)]
    return out, np.bincount(text, each, len(texts)).astype(np.int64)


def decode(v: Vocabulary, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts that pieces laid end to end spell."""
    length = v.length[pieces]
    ends = np.cumsum(length)
    raw = v.spelling[np.repeat(v.place[pieces] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
    stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    # Every text that isn't empty starts with a blank of its own.
    return [raw[a + 1 : b].decode() if b > a else "" for a, b in zip(stops[:-1], stops[1:], strict=True)]


def _portions(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of at most ``CHUNK`` together, or of one text."""
    a = total = 0
    for i, size in enumerate(sizes):
        if i > a and total + size > CHUNK:
            yield a, i
            a, total = i, 0
        total += size
    if a < len(sizes):
        yield a, len(sizes)


def encoded(
    docs: DataFrame, model: bytes, *, key: str = "doc_id", text: str = "text", dropout: float = 0.1, seed: int = 0, into: str = "pieces"
) -> DataFrame:
    """``docs`` with the piece ids of each text in ``into``. Null gives null, an empty text no
    pieces. ``dropout`` 0 gives the model's own segmentation. A column of that name is replaced."""
    hashed = unused_name(docs, "_key")
    rows = docs.withColumn(hashed, F.xxhash64(F.col(key).cast("string"))).drop(into)
    schema = StructType([*docs.drop(into).schema.fields, StructField(into, ArrayType(IntegerType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for batch in batches:
            column = batch.column(text)
            texts = [t or "" for t in column.to_pylist()]
            keys = batch.column(hashed).to_numpy().view(np.uint64)
            for a, b in _portions([len(t) for t in texts]):
                ids, counts = encode(v, texts[a:b], keys[a:b], dropout, seed)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()), mask=column.slice(a, b - a).is_null())
                rest = batch.slice(a, b - a).drop_columns([hashed])
                yield pa.RecordBatch.from_arrays([*rest.columns, lists], [*rest.schema.names, into])

    return rows.mapInArrow(work, schema)


def decoded(docs: DataFrame, model: bytes, *, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``pieces`` spell in ``into``; null gives null."""
    schema = StructType([*docs.drop(into).schema.fields, StructField(into, StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for batch in batches:
            sizes = batch.column(pieces).value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b in _portions(sizes.tolist()):
                part = batch.slice(a, b - a)
                lists = part.column(pieces)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                texts = pc.if_else(lists.is_valid(), pa.array(decode(v, ids, sizes[a:b]), pa.string()), None)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, into])

    return docs.drop(into).mapInArrow(work, schema)

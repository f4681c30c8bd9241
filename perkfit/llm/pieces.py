"""SentencePiece encoding with seeded merge dropout, and exact decoding.

A merge-type model joins neighbouring pieces, best score first.  With dropout,
a keyed hash skips some of the candidate merges, so the same word is cut in
different ways in different places; the same seed always gives the same
pieces, on any machine.  Whatever is skipped, the pieces spell the text.

Pieces never reach across the start of a word.  A block's different words are
therefore segmented once each, all at the same time, and every place of a word
takes one of ``draws`` keyed segmentations.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.llm.texts import concat_ranges, hash_spans, mix, text_blocks

SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words with more characters than this are segmented one by one with a priority queue.
LONG_WORD = 64
NEVER = np.int64(1) << np.int64(40)


def _packed(character: str) -> int:
    return int.from_bytes(character.encode(), "little")


class _LookupTable:
    """Numbers by key, for whole arrays of keys: each key has a slot of its own in one of a few tables."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = int(16 * len(keys)).bit_length()
            slots, first = np.unique(self._slot(keys, bits, len(self.tables)), return_index=True)
            known, held = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)
            known[slots], held[slots] = keys[first], values[first]
            self.tables.append((bits, known, held))
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _slot(keys: np.ndarray, bits: int, table: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * table)) >> np.uint64(64 - bits)).astype(np.int64)

    def get(self, keys: np.ndarray, missing: np.int64) -> np.ndarray:
        result = np.full(len(keys), missing)
        for table, (bits, known, held) in enumerate(self.tables):
            slot = self._slot(keys, bits, table)
            found = np.flatnonzero(known[slot] == keys)
            result[found] = held[slot[found]]
        return result


class PieceModel:
    """Pieces and merges of a merge-type SentencePiece model with byte fallback and unaltered text."""

    def __init__(self, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        ids = range(model.vocab_size())
        self.size = len(ids)
        self.byte_ids = np.zeros(256, np.int64)
        spelled, normal = [], {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                normal[piece] = i
                spelled.append(piece.replace(SPACE_MARK, " ").encode())
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(s) for s in spelled])
        self.begins = np.cumsum(self.lengths) - self.lengths

        letters = {_packed(" " if p == SPACE_MARK else p): i for p, i in normal.items() if len(p) == 1}
        self.letters = np.array(sorted(letters), np.uint64)
        self.letter_ids = np.array([letters[k] for k in sorted(letters)], np.int64)
        self.ascii_ids = np.array([letters.get(b, i) for b, i in enumerate(self.byte_ids)])
        by_score = sorted(normal.values(), key=lambda i: (-model.get_score(i), i))
        self.by_rank = np.array(by_score)
        rank = {i: r for r, i in enumerate(by_score)}
        merges = {normal[p[:k]] * self.size + normal[p[k:]]: rank[i] for p, i in normal.items()
                  for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        self.merges = _LookupTable(np.array(list(merges)), np.array(list(merges.values())))
        # ASCII characters without a piece, line breaks among them, never merge and stand alone.
        self.alone = np.zeros(256, bool)
        self.alone[[b for b in range(128) if b not in letters]] = True

    def _candidates(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, middle: np.ndarray,
                    key: np.ndarray, dropout: float) -> np.ndarray:
        """Rank of the merge of each pair of neighbours; ``NEVER`` if there is none or it is dropped."""
        rank = self.merges.get(left * self.size + right, NEVER)
        if dropout > 0:
            drawn = mix(mix(key + start.astype(np.uint64)) + (middle * self.size).astype(np.uint64) + rank.astype(np.uint64))
            rank[drawn < np.uint64(dropout * (2.0 ** 64 - 2048))] = NEVER
        return rank

    def _symbols(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First pieces, one for a known character and one for each byte of others, and their places."""
        symbols = self.ascii_ids[data]
        inner = np.zeros(len(data), bool)
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint64)
            size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0).astype(np.int64)
            packed = np.zeros(len(lead), np.uint64)
            for k in range(4):
                packed |= np.where(size > k, padded[np.minimum(lead + k, len(data))] << np.uint64(8 * k), np.uint64(0))
            at = np.minimum(np.searchsorted(self.letters, packed), len(self.letters) - 1)
            known = self.letters[at] == packed
            symbols[lead[known]] = self.letter_ids[at[known]]
            inner[concat_ranges(lead[known] + 1, size[known] - 1)] = True
        place = np.flatnonzero(~inner)
        return symbols[place], place

    def segment(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray,
                dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each word, one after the other, and where each word's pieces begin (one more than words)."""
        symbol, place = self._symbols(data)
        word = np.searchsorted(offsets, place, "right") - 1
        place = place - offsets[word]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        sizes = np.bincount(word, minlength=len(offsets) - 1)
        long = sizes > LONG_WORD
        if long.any():
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            for w in np.flatnonzero(long):
                part = slice(bounds[w], bounds[w + 1])
                pieces = self._agenda(symbol[part].tolist(), place[part].tolist(), keys[w], dropout)
                done.append((np.full(len(pieces), w), np.array(pieces)))
            short = ~long[word]
            symbol, place, word = symbol[short], place[short], word[short]

        rank = np.full(len(symbol), NEVER)  # of merging each symbol with the next
        near = np.flatnonzero(word[1:] == word[:-1])
        rank[near] = self._candidates(symbol[near], symbol[near + 1], place[near], place[near + 1], keys[word[near]], dropout)
        while len(symbol):
            heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank * (1 << 22) + np.arange(len(rank)) - np.repeat(heads, np.diff(np.append(heads, len(rank)))), heads)
            goes_on = best < NEVER * (1 << 22)
            if not goes_on.all():
                stays = np.repeat(goes_on, np.diff(np.append(heads, len(rank))))
                done.append((word[~stays], symbol[~stays]))
                sizes = np.diff(np.append(heads, len(rank)))[goes_on]
                symbol, place, word, rank = symbol[stays], place[stays], word[stays], rank[stays]
                heads, best = np.cumsum(sizes) - sizes, best[goes_on]
                if not len(symbol):
                    break
            at = heads + (best & ((1 << 22) - 1))
            symbol[at] = self.by_rank[best >> 22]
            left = np.ones(len(symbol), bool)
            left[at + 1] = False
            at = at - np.arange(len(at))  # one symbol has gone from each word before
            symbol, place, word, rank = symbol[left], place[left], word[left], rank[left]
            around = np.concatenate((at, at[at > 0] - 1))
            around = around[around + 1 < len(symbol)]
            same = word[around] == word[np.minimum(around + 1, len(word) - 1)]
            rank[at] = NEVER
            around = around[same]
            rank[around] = self._candidates(symbol[around], symbol[around + 1], place[around], place[around + 1],
                                            keys[word[around]], dropout)
        if not done:
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        owner, pieces = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return pieces[order], np.searchsorted(owner[order], np.arange(len(offsets)))

    def _agenda(self, symbols: list[int], places: list[int], key: np.uint64, dropout: float) -> list[int]:
        """Segment one word of any length: take the best merge from a queue until none is left."""
        count = len(symbols)
        after, before = [*range(1, count), -1], list(range(-1, count - 1))
        symbol, place = np.array(symbols), np.array(places)

        def ranked(left: np.ndarray, right: np.ndarray) -> list[int]:
            return self._candidates(symbol[left], symbol[right], place[left], place[right],
                                    np.full(len(left), key), dropout).tolist()

        first = np.arange(count - 1)
        agenda = [(rank, i, i + 1, symbols[i], symbols[i + 1]) for i, rank in enumerate(ranked(first, first + 1)) if rank < NEVER]
        heapq.heapify(agenda)
        while agenda:
            rank, i, j, a, b = heapq.heappop(agenda)
            if symbol[i] != a or symbol[j] != b or after[i] != j:
                continue  # one of the two has been merged meanwhile
            symbol[i], symbol[j] = self.by_rank[rank], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    again = ranked(np.array([left]), np.array([right]))[0]
                    if again < NEVER:
                        heapq.heappush(agenda, (again, left, right, int(symbol[left]), int(symbol[right])))
        return [int(s) for s in symbol if s >= 0]

    def encode(self, data: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray, seed: int = 0, dropout: float = 0.0,
               draws: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts and where each text's begin; every text gets a space in front, as the model expects."""
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        alone = self.alone[data]
        begins = (data == 32) | alone
        begins[1:] &= (data[1:] != 32) | (data[:-1] != 32)
        begins[1:] |= alone[:-1]
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        first = np.searchsorted(starts, offsets)
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        keys = hash_spans(data, starts, ends) + np.uint64(seed)
        if dropout > 0 and draws > 1:
            place = mix(doc_keys.view(np.uint64)[doc] + (np.arange(len(doc)) - first[doc]).astype(np.uint64))
            keys = mix(keys + place % np.uint64(draws))
        keys, where, index = np.unique(keys, return_index=True, return_inverse=True)
        sizes = (ends - starts)[where]
        pieces, bounds = self.segment(data[concat_ranges(starts[where], sizes)], np.concatenate(([0], np.cumsum(sizes))),
                                      keys, dropout)
        counts = np.diff(bounds)[index]
        before = np.concatenate(([0], np.cumsum(counts)))
        return pieces[concat_ranges(bounds[index], counts)], before[first]

    def decode(self, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each text and where they begin, without the space put in front."""
        lengths = self.lengths[pieces]
        data = self.spelling[concat_ranges(self.begins[pieces], lengths)]
        offsets = np.concatenate(([0], np.cumsum(lengths)))[offsets]
        heads = offsets[:-1][np.diff(offsets) > 0]
        heads = heads[data[heads] == 32]
        gone = np.zeros(len(data) + 1, np.int64)
        gone[heads + 1] = 1
        keep = np.ones(len(data), bool)
        keep[heads] = False
        return data[keep], offsets - np.cumsum(gone)[offsets]


def encode_documents(docs: DataFrame, model: PieceModel | None = None, seed: int = 0, dropout: float = 0.1,
                     draws: int = 16) -> DataFrame:
    """``doc_id, text, pieces, lossless``: the piece numbers of every text, and whether they decode to it exactly.

    ``dropout`` is the share of candidate merges skipped; 0 gives the model's usual pieces. The choice hangs on
    ``seed``, ``doc_id`` and the word's place, so repeated rows are cut alike. A text may hold any characters,
    the model's own space mark included. The pieces of a NULL text are NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or PieceModel())
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("key"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            pieces, bounds = shared.value.encode(data, offsets, rows.column("key").to_numpy(), seed, dropout, draws)
            text = rows.column("text")
            decoded, ends = shared.value.decode(pieces, bounds)
            lossless = [np.array_equal(decoded[a:b], data[c:d]) for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pieces.astype(np.int32)),
                                             mask=text.is_null())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), text, lists, pa.array(lossless, pa.bool_())],
                                             ["doc_id", "text", "pieces", "lossless"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, text string, pieces array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model: PieceModel | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``pieces`` spell; NULL where they are NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(model or PieceModel())
    schema = encoded.withColumn("decoded", F.lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            data, bounds = shared.value.decode(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes))))
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
            text = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), text)
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)

"""SentencePiece byte-pair encoding with seeded merge-dropout.

A text's characters are merged pair by pair, the best-scored piece first. Each
candidate merge is skipped with the same chance, whatever the word and wherever
it stands, by a hash of the seed, the document and the word's place in it. A
document therefore gets other pieces under another seed, and the same ones under
the same seed, and a word's repeats vary within a document and between documents.
With a dropout of 0 the pieces are those of the SentencePiece library. Every
encoding decodes to the exact text.

Pieces hold a space only at their start, so a text is encoded word by word. The
hash gives the number of candidates that are taken before the next skipped one.
For most words that is beyond their last candidate, and the library's own pieces
serve. The others depend only on the word and the numbers of its skipped
candidates, so each such case is merged once and looked up from then on. Hashes
and lookups are done for all words of a block of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, repeat
from math import inf, log1p
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newsdesk.llm.ngrams import text_blocks
from newsdesk.llm.word_cache import WordCache, as_binary, lay_out

DROPOUT = 0.1
SEED = 17
LONGEST_KEPT = 40
SPACE = "▁"
FAR = 1 << 40
UNKNOWN = -2
BLOCK_BYTES = 1 << 22


def _mixed(keys: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers in which every bit depends on all others."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(factor)
    return keys ^ keys >> np.uint64(31)


def _times_step(number: int) -> np.uint64:
    """Numbers far apart for numbers in a row."""
    return np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64))


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at a line break, after one, and at a space that follows another character."""
    line, space = data == 10, data == 32
    begins = line.copy()
    begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class MergeEncoder:
    """Texts to piece ids and back, for one model file of the byte-pair kind with byte fallback."""

    def __init__(self, model: str, dropout: float = DROPOUT, seed: int = SEED):
        pieces = SentencePieceProcessor(model_file=model)
        names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
        self._byte_ids = [pieces.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = {i for i in range(len(names)) if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)}
        ids = {name.replace(SPACE, " "): i for i, name in enumerate(names) if i not in special}
        self._packed = {name: pack("<I", i) for name, i in ids.items()}
        self._ranks = {name: -pieces.get_score(i) for name, i in ids.items()}
        self._texts = [b"" if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(self._byte_ids):
            self._texts[i] = bytes([byte])
        self._char_ids = np.full(max((ord(name) for name in ids if len(name) == 1), default=0) + 2, UNKNOWN, np.int32)
        self._char_ids[0] = -1
        for name, i in ids.items():
            if len(name) == 1:
                self._char_ids[ord(name)] = i
        pairs = sorted((ids[name[:k]] << 32 | ids[name[k:]], self._ranks[name], i)
                       for name, i in ids.items() for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids)
        self._pair_keys, self._pair_ranks, self._pair_ids = (np.array(column) for column in zip(*pairs))
        self._pair_ids = self._pair_ids.astype(np.int32)
        self._pieces, self._bytes_or_unknown = pieces, frozenset(special)
        self._dropout, self._seed = dropout, seed
        self._words = WordCache(lambda word: self._merge_short((word,)))
        self._varied = WordCache(self._merge_short)

    def _gaps(self, keys: np.ndarray, turn: int) -> np.ndarray:
        """How many candidate merges are taken before the skipped one number ``turn``, for words with these ``keys``."""
        if not 0 < self._dropout < 1:
            return np.full(len(keys), 0 if self._dropout else FAR)
        chance = ((_mixed(keys + _times_step(turn)) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        return np.minimum(np.log(chance) / log1p(-self._dropout), FAR).astype(np.int64)

    def _skips(self, key: np.ndarray) -> Iterator[int]:
        """The numbers of the skipped candidates of one word."""
        last = -1
        for turn in count():
            last += 1 + int(self._gaps(key, turn)[0])
            yield last

    def _plain(self, words: list[str]) -> list[tuple[bytes, int]]:
        """What ``_merge_short`` returns for each word without skips, from the library where it cuts alike."""
        usual = [word for word in words if word[0] == " " and len(word) > 1 and word.count(" ") == 1 and SPACE not in word]
        known = {}
        for word, ids in zip(usual, self._pieces.encode([word[1:] for word in usual], num_threads=1)):
            if self._bytes_or_unknown.isdisjoint(ids):
                known[word] = pack(f"<{len(ids)}I", *ids), len(word) - len(ids)
        rest = [word for word in words if word not in known]
        known.update(zip(rest, map(self._merge_short, ((word,) for word in rest))))
        return [known[word] for word in words]

    def _merge_short(self, key: tuple) -> tuple[bytes, int]:
        """What ``_merge`` returns, for a ``key`` of the word and its skips.

        Faster on short words, but its time grows with the square of the length.
        """
        symbols, skips, rank = list(key[0]), key[1:], self._ranks.get
        waiting = [*map(rank, map(str.__add__, symbols, symbols[1:]), repeat(inf)), inf]
        tried = 0
        while (best := min(waiting)) < inf:
            left = waiting.index(best)
            tried += 1
            if tried - 1 in skips:
                waiting[left] = inf
                continue
            merged = symbols[left] = symbols[left] + symbols.pop(left + 1)
            del waiting[left]
            waiting[left] = rank(merged + symbols[left + 1], inf) if left + 1 < len(symbols) else inf
            if left:
                waiting[left - 1] = rank(symbols[left - 1] + merged, inf)
        return self._symbol_ids(symbols), tried

    def _merge_many(self, cases: list[tuple]) -> list[tuple[bytes, int]]:
        """What ``_merge_short`` returns for each case; cases of similar length are merged side by side."""
        results: list = [None] * len(cases)
        lengths = np.fromiter((len(case[0]) for case in cases), np.int64, len(cases))
        for least, most in ((1, 8), (9, 14), (15, LONGEST_KEPT)):
            own = np.flatnonzero((lengths >= least) & (lengths <= most))
            if not len(own):
                continue
            text = "".join([cases[k][0].ljust(most, "\0") for k in own.tolist()])
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(own), most)
            symbols = self._char_ids[np.minimum(codes, len(self._char_ids) - 1)]
            known = (symbols != UNKNOWN).all(1)
            for k in own[~known].tolist():
                results[k] = self._merge_short(cases[k])
            own, symbols = own[known], symbols[known]
            skips = np.full((len(own), max((len(cases[k]) for k in own.tolist()), default=1)), -1)
            for row, k in enumerate(own.tolist()):
                skips[row, 1:len(cases[k])] = cases[k][1:]
            tried = self._merge_rows(symbols, skips)
            packed, edges = symbols[symbols >= 0].astype("<u4").tobytes(), np.concatenate([[0], np.cumsum((symbols >= 0).sum(1))]) * 4
            for k, a, b, number in zip(own.tolist(), edges.tolist(), edges[1:].tolist(), tried.tolist()):
                results[k] = packed[a:b], number
        return results

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of joining two symbols, and the piece they become; infinite where they become none."""
        key = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        place = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        joins = (self._pair_keys[place] == key) & (left >= 0) & (right >= 0)
        return np.where(joins, self._pair_ranks[place], np.inf), self._pair_ids[place]

    def _merge_rows(self, symbols: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols`` in place, padded with -1 at its end, and count its candidates."""
        tried, rows = np.zeros(len(symbols), np.int64), np.arange(len(symbols))
        now, end = symbols.copy(), np.full((len(symbols), 1), -1, symbols.dtype)
        ranks, merged = self._ranked(now, np.hstack([now[:, 1:], end]))
        columns = np.arange(symbols.shape[1])
        while len(rows):
            left = ranks.argmin(1)
            all_rows = np.arange(len(rows))
            live = np.isfinite(ranks[all_rows, left])
            symbols[rows[~live]] = now[~live]
            rows, now, ranks, merged, left = rows[live], now[live], ranks[live], merged[live], left[live]
            skipped = (skips[rows] == tried[rows][:, None]).any(1)
            tried[rows] += 1
            ranks[np.flatnonzero(skipped), left[skipped]] = np.inf
            join = np.flatnonzero(~skipped)
            at, piece = left[join], merged[join, left[join]]
            source = np.minimum(columns + (columns > at[:, None]), columns[-1])
            for table, last in ((now, -1), (ranks, np.inf), (merged, 0)):
                moved = np.take_along_axis(table[join], source, 1)
                moved[:, -1] = last
                table[join] = moved
            now[join, at] = piece
            after = np.where(at < columns[-1], now[join, np.minimum(at + 1, columns[-1])], -1)
            ranks[join, at], merged[join, at] = self._ranked(piece, after)
            inner = at > 0
            join, at, piece = join[inner], at[inner], piece[inner]
            ranks[join, at - 1], merged[join, at - 1] = self._ranked(now[join, at - 1], piece)
        return tried

    def _merge(self, word: str, skips: Iterator[int]) -> tuple[bytes, int]:
        """The ids of ``word`` when the candidate merges numbered in ``skips`` are skipped, and how many candidates it had."""
        symbols, ranks = list(word), self._ranks
        tried, skip = -1, next(skips, -1)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            _, left, merged = heappop(agenda)
            right = after[left]
            if right >= len(symbols) or symbols[left] is None or symbols[left] + symbols[right] != merged:
                continue
            tried += 1
            if tried == skip:
                skip = next(skips, -1)
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
                pair = merged + symbols[after[left]]
                if pair in ranks:
                    heappush(agenda, (ranks[pair], left, pair))
            if before[left] >= 0:
                pair = symbols[before[left]] + merged
                if pair in ranks:
                    heappush(agenda, (ranks[pair], before[left], pair))
        return self._symbol_ids(filter(None, symbols)), tried + 1

    def _symbol_ids(self, symbols: Iterable[str]) -> bytes:
        """The packed ids of ``symbols``; one that is no piece becomes its UTF-8 bytes."""
        known = self._packed.get
        return b"".join([known(symbol) or pack(f"<{len(symbol.encode())}I", *map(self._byte_ids.__getitem__, symbol.encode()))
                         for symbol in symbols])

    def encode(self, text: str, document: int = 0) -> bytes:
        """Piece ids of ``text`` as little-endian unsigned 32-bit integers; an empty text has none.

        ``document`` is a number that tells the text from others, so that each has its own draws.
        """
        ids, _ = next(self.encode_blocks(pa.array([text]), np.array([document])))
        return ids.tobytes()

    def encode_blocks(self, texts: pa.Array, documents: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, bounds) for blocks of ``texts``: text k of a block has the ids from bounds[k] to bounds[k + 1]."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        none, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        spaced = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
        first = 0
        for data, offsets in text_blocks(spaced, BLOCK_BYTES):
            last = first + len(offsets) - 1
            yield self._encode_block(data, offsets, documents[first:last])
            first = last

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = _word_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        words, case = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(documents)), np.diff(bounds))
        keys = _mixed(_mixed(documents.astype(np.int64).view(np.uint64) + _times_step(self._seed))[owner] + (np.arange(len(starts)) - bounds[owner]).astype(np.uint64))

        long = np.array([len(word) > LONGEST_KEPT for word in words], bool)
        cases = [(word,) for word in words]
        short = np.flatnonzero(~long).tolist()
        found = dict(zip(short, self._words.look_up([words[k] for k in short], self._plain)))
        results = [found.get(k, (b"", 0)) for k in range(len(words))]
        for place in np.flatnonzero(long[case]).tolist():
            results.append(self._merge(words[case[place]], self._skips(keys[place:place + 1])))
            cases.append(())
            case[place] = len(results) - 1

        live = np.flatnonzero(case < len(words))
        skip, turn = self._gaps(keys[live], 0), 0
        tried = np.fromiter((number for _, number in results), np.int64, len(results))[case[live]]
        while True:
            hit = skip < tried
            live, skip, turn = live[hit], skip[hit], turn + 1
            if not len(live):
                break
            # Words with the same skips so far and the same next one share a case.
            pairs, own = np.unique(case[live] << 20 | skip, return_inverse=True)
            new = [cases[pair >> 20] + (pair & 0xFFFFF,) for pair in pairs.tolist()]
            case[live] = len(results) + own
            cases += new
            found = self._varied.look_up(new, self._merge_many)
            results += found
            tried = np.fromiter((number for _, number in found), np.int64, len(found))[own]
            skip = skip + 1 + self._gaps(keys[live], turn)
        return lay_out([ids for ids, _ in results], case, bounds)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``: the pieces' bytes without the space that encoding put in front."""
        return b"".join(map(self._texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode()


@lru_cache(maxsize=2)
def merge_encoder(model: str, dropout: float, seed: int) -> MergeEncoder:
    """One encoder for each setting and Python worker."""
    return MergeEncoder(model, dropout, seed)


def encode_documents(docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) and decode it again.

    The document's id chooses its draws. A null text counts as empty and has no
    pieces. Returns doc_id, ids (little-endian unsigned 32-bit), n_pieces,
    lossless (the decoded text equals the text).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(model, dropout, seed)
        for batch in batches:
            first = 0
            for ids, bounds in encoder.encode_blocks(batch.column("text"), batch.column("document").to_numpy()):
                own = batch.slice(first, len(bounds) - 1)
                first += len(own)
                packed = as_binary(ids, bounds)
                lossless = [encoder.decode(one) == (text or "") for one, text in zip(packed.to_pylist(), own.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), packed, pa.array(np.diff(bounds)), pa.array(lossless, pa.bool_())],
                                                 ["doc_id", "ids", "n_pieces", "lossless"])

    document = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("document")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), document, F.col("text").cast("string").alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary, n_pieces long, lossless boolean"))

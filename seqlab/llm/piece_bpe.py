"""Encodes and decodes text with a merge-type (BPE) sentencepiece vocabulary.

An agenda holds the adjacent symbol pairs of a text that the vocabulary can
merge, best score first and leftmost first among equals; the best pair is
merged and its new neighbours join the agenda until none is left.  No piece
reaches past the end of a word into the next one, so each word has an agenda of
its own, a distinct word is encoded once per batch, and the agendas of all short
words are worked off side by side in numpy.  Characters outside the vocabulary
become their UTF-8 bytes.

``mismatches`` compares the results with the sentencepiece library.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.llm.textarrays import slices, utf8

SPACE = "▁"
_LONG_WORD = 48
_KEPT_WORDS = 150_000
_NONE = np.int64(2**62)

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceVocabulary:
    """Pieces, scores and merges of one model file's content."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        self.begin, self.end = library.bos_id(), library.eos_id()
        special = {i for i in range(self.size) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        if any(library.is_unused(i) for i in range(self.size)) or not any(library.is_byte(i) for i in range(self.size)):
            raise ValueError("the model must have byte pieces and no unused pieces")
        if library.encode(" a  b ", out_type=str) != library.encode(f" a{SPACE} b{SPACE}", out_type=str) or library.decode(library.encode(" ﬁ ")) != " ﬁ ":
            raise ValueError("the model must keep texts as they are")
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.spelling = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i)
                         else bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        ordinary = {p: i for i, p in enumerate(pieces) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in ordinary):
            raise ValueError("the model must not have pieces that reach into the next word")
        #: Ids of characters; one outside the vocabulary gets the id size + code point.
        self.char_ids = np.arange(self.size, self.size + 0x110000)
        for piece, i in ordinary.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        scores = np.array([library.get_score(i) for i in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        symbol = lambda part: ordinary.get(part, self.size + ord(part) if len(part) == 1 else None)
        self.merges = {}
        for piece, i in ordinary.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = int(ranks[i]) << 32 | i
        self._build_table()
        self.lengths = np.array([len(s) for s in self.spelling])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(self.spelling), np.uint8)

    def _build_table(self) -> None:
        """An open-addressing table of the merges for lookups of whole arrays."""
        self.bits = max(4, (4 * len(self.merges)).bit_length())
        self.keys = np.full(1 << self.bits, -1)
        self.values = np.full(1 << self.bits, _NONE)
        left, value = np.array([*self.merges] or [0]), np.array([*self.merges.values()] or [_NONE])
        slot = self._slot(left)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = left[free]
            done = self.keys[slot] == left
            self.values[slot[done]] = value[done]
            left, value, slot = left[~done], value[~done], (slot[~done] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id of the merged piece of each pair (rank in the upper half), or a very large number."""
        keys = left << 32 | right
        slot = self._slot(keys)
        out = np.full(len(keys), _NONE)
        open_ = np.arange(len(keys))
        while len(open_):
            held = self.keys[slot]
            same = held == keys[open_]
            out[open_[same]] = self.values[slot[same]]
            on = ~same & (held != -1)
            open_, slot = open_[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return out

    def _one_agenda(self, symbols: list[int]) -> list[int]:
        """Merge one long word with a heap; linked neighbours make each merge cheap."""
        count = len(symbols)
        before, after = list(range(-1, count - 1)), [*range(1, count), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (value := self.merges.get(symbols[i] << 32 | symbols[j])) is not None:
                agenda.append((value >> 32, i, value & 0xFFFFFFFF, symbols[i], symbols[j])) if not started else heapq.heappush(
                    agenda, (value >> 32, i, value & 0xFFFFFFFF, symbols[i], symbols[j]))

        started = False
        for i in range(count - 1):
            propose(i, i + 1)
        heapq.heapify(agenda)
        started = True
        while agenda:
            _, i, merged, left, right = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, which is taken to follow one space, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        short = [k for k, w in enumerate(words) if len(w) <= _LONG_WORD]
        for k, word in enumerate(words):
            if len(word) > _LONG_WORD:
                codes = np.frombuffer((SPACE + word.replace(" ", SPACE)).encode("utf-32-le"), np.uint32)
                out[k] = self._ids(np.array(self._one_agenda(self.char_ids[codes].tolist()))).tobytes()
        if not short:
            return out
        text = SPACE + SPACE.join([words[k].replace(" ", SPACE) for k in short])
        symbols = self.char_ids[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(words[k]) + 1 for k in short])
        word = np.repeat(np.arange(len(short)), lengths)
        pair = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(word[:-1] == word[1:])
        pair[inner] = self.merge_of(symbols[inner], symbols[inner + 1])
        ended: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            #: Of a word's pairs the lowest rank and then the leftmost.
            best = np.minimum.reduceat((pair >> 32 << 32) + np.arange(len(pair)), begins)
            open_ = best < _NONE
            sizes = np.diff(begins, append=len(symbols))
            live = np.repeat(open_, sizes)
            ended.append((word[~live], symbols[~live]))
            at = best[open_] & 0xFFFFFFFF
            symbols[at] = pair[at] & 0xFFFFFFFF
            live[at + 1] = False
            moved = np.cumsum(live) - 1
            symbols, word, pair, at = symbols[live], word[live], pair[live], moved[at]
            changed = np.concatenate([at, at - 1])
            changed = changed[changed >= 0]
            pair[at] = _NONE
            has_next = changed[changed < len(symbols) - 1]
            has_next = has_next[word[has_next] == word[has_next + 1]]
            pair[has_next] = self.merge_of(symbols[has_next], symbols[has_next + 1])
        word = np.concatenate([w for w, _ in ended])
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], np.concatenate([s for _, s in ended])[order]
        unknown = symbols >= self.size
        odd = set(word[unknown].tolist())
        bounds = np.searchsorted(word, np.arange(len(short) + 1)).tolist()
        plain = np.where(unknown, 0, symbols).astype("<u4").tobytes()
        for n, k in enumerate(short):
            a, b = bounds[n], bounds[n + 1]
            out[k] = self._ids(symbols[a:b]).tobytes() if n in odd else plain[4 * a:4 * b]
        return out

    def _ids(self, symbols: np.ndarray) -> np.ndarray:
        if not (symbols >= self.size).any():
            return symbols.astype("<u4")
        return np.concatenate([self.byte_ids[list(chr(s - self.size).encode())] if s >= self.size else [s] for s in symbols.tolist()]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding puts before a text is taken off."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        spelled = self.letters[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.places[ids] - (ends - lengths), lengths)].tobytes()
        return spelled.decode("utf-8", errors="one_mark_per_byte").removeprefix(" ")


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class Encoder:
    """Encodes texts and remembers the words it has met, up to a bound."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text between the begin and the end id, as little-endian 32-bit integers."""
        split = []
        for text in texts:
            spaced = " " + text.replace(SPACE, " ") if text else ""
            split.append(re.findall(" ( *[^ ]*)", spaced) if "  " in spaced else spaced[1:].split(" ") if text else [])
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.vocabulary.encode_words(new), strict=True))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.vocabulary.begin, self.vocabulary.end))
        return [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in split]


def encode_and_decode(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``ids`` (little-endian 32-bit integers) and ``decoded``.

    Ids include the begin and end ids; a null text counts as empty.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    frame = documents.select(id_col, F.col(text_col).alias("_text"))
    schema = frame.drop("_text").schema.add("ids", "binary").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        encoder = Encoder(vocabulary)
        for batch in batches:
            _, offsets = utf8(batch.column(1))
            for a, b in slices(offsets):
                rows = batch.slice(a, b - a)
                ids = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                decoded = [vocabulary.decode(np.frombuffer(i, "<u4")) for i in ids]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=schema.names)

    return frame.mapInArrow(run, schema)


def mismatches(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of the documents that the sentencepiece library encodes or decodes differently; none are expected."""
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    frame = documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("_text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = Encoder(_vocabulary(model.value)), sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            theirs = library.encode(texts, add_bos=True, add_eos=True, num_threads=1) if texts else []
            ours = encoder.encode(texts)
            differ = [np.frombuffer(a, "<u4").tolist() != b or encoder.vocabulary.decode(np.array(b)) != library.decode(b) for a, b in zip(ours, theirs, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(differ, pa.bool_()))], names=[id_col])

    return frame.mapInArrow(compare, frame.drop("_text").schema)

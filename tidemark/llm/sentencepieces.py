"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

New words of a batch are laid end to end and their suffixes sorted; a binary
search of every vocabulary piece in that order gives the range of its
occurrences. The occurrences are edges from their first to their last character.
They are sorted by the position where they end and relaxed position by position
for all words at once. Relaxing keeps, for each position, the last piece of the
byte-pair encoding up to there: the one edge whose piece stays apart from the
piece before it when the merges of the model are applied to both. The ids equal
those of the SentencePiece library. Known words are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Spaces belong to the word behind them; a line break is never part of a piece.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_TEXT_CHARS = 1_000_000
# The table of known words is emptied beyond either limit; without spaces a whole line is one word.
_KNOWN_WORDS, _KNOWN_CHARS = 400_000, 8_000_000
_LATE = np.iinfo(np.int64).max


class PieceModel:
    """A byte-pair SentencePiece model as arrays, small enough to send to every task.

    Ids from ``size`` on stand for characters outside the vocabulary, which are
    written as their UTF-8 bytes.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        self.bytes_from = model.piece_to_id("<0x00>")
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        found = {name: i for i, name in names.items()}
        if any("\n" in name for name in found):
            raise ValueError("pieces with line breaks are not supported")
        # Merges are applied by falling score; equal scores from the left.
        self.rank = np.full(self.size + 1, -1, np.int64)
        order = {s: n for n, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        for i in plain:
            if len(names[i]) > 1:
                self.rank[i] = order[model.get_score(i)]
        self._merges(names, found)
        self._index(names)
        texts = [names[i].replace(SPACE, " ").encode() if i in names else b"" for i in ids]
        for octet in range(256):
            texts[self.bytes_from + octet] = bytes([octet])
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_ends = np.cumsum([len(t) for t in texts])

    def _merges(self, names: dict[int, str], found: dict[str, int]) -> None:
        """The pairs that merge, and the outermost parts of each piece on either side, smallest first."""
        pairs, halves, dead = {}, {}, set()
        for i, name in names.items():
            for cut in range(1, len(name)):
                left, right = found.get(name[:cut]), found.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.size + 1) + right] = self.rank[i]
        for i, name in names.items():
            parts = [found.get(c) for c in name]
            while len(parts) > 1 and None not in parts:
                ranks = [pairs.get(a * (self.size + 1) + b, _LATE) for a, b in zip(parts, parts[1:], strict=False)]
                at = min(range(len(ranks)), key=ranks.__getitem__)
                if ranks[at] == _LATE:
                    break
                last = parts[at:at + 2]
                parts[at:at + 2] = [found[names[last[0]] + names[last[1]]]]
            if parts == [i]:
                halves[i] = last if len(name) > 1 else None
            else:
                dead.add(i)  # no text is ever encoded to it
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.alive = {i for i in names if i not in dead}
        depth = max(map(len, names.values()))
        self.edge_left, self.edge_right = (np.full((self.size + 1, depth + 1), -1, np.int32) for _ in "lr")
        for i in self.alive:
            for spine, side in ((self.edge_left, 0), (self.edge_right, 1)):
                chain = [i]
                while halves.get(chain[-1]):
                    chain.append(halves[chain[-1]][side])
                spine[i, :len(chain)] = chain[::-1]

    def _index(self, names: dict[int, str]) -> None:
        """The living pieces as rows of character numbers; 0 is any character outside the vocabulary."""
        chars = sorted({c for i in self.alive for c in names[i]})
        self.char_number = np.zeros(0x110001, np.int32)
        self.char_number[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.chars = len(chars) + 1
        self.ids = np.array(sorted(self.alive), np.int64)
        self.lengths = np.array([len(names[i]) for i in self.ids.tolist()])
        width = 1 << int(self.lengths.max() - 1).bit_length()
        self.letters = np.zeros((len(self.ids), width), np.int64)
        for row, i in enumerate(self.ids.tolist()):
            self.letters[row, :len(names[i])] = self.char_number[[ord(c) for c in names[i]]]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether encoding the joined texts of two pieces gives these two pieces again.

        Follows the merges in time on both sides of the border: at each moment
        the outermost parts there could merge across it, which happens if that
        merge comes before the next one on either side.
        """
        apart = (left == self.size) | (right == self.size)
        rows = np.flatnonzero(~apart)
        a, b = left[rows], right[rows]
        i, j = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        while len(rows):
            x, y = self.edge_right[a, i], self.edge_left[b, j]
            above_x, above_y = self.edge_right[a, i + 1], self.edge_left[b, j + 1]
            next_x = np.where(above_x < 0, _LATE, self.rank[above_x])
            next_y = np.where(above_y < 0, _LATE, self.rank[above_y])
            key = x.astype(np.int64) * (self.size + 1) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], _LATE)
            merged = (across < next_x) & (across <= next_y) & (across < _LATE)
            done = (next_x == _LATE) & (next_y == _LATE) & ~merged
            apart[rows[done]] = True
            go = ~(merged | done)
            left_first = next_x <= next_y
            i, j = (i + left_first)[go], (j + ~left_first)[go]
            rows, a, b = rows[go], a[go], b[go]
        return apart

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every piece in a text of character numbers: (start, length, id).

        Suffixes are ranked by their first 1, 2, 4, ... characters, each rank
        from two ranks of half the length, until the longest piece is covered;
        pieces are searched in the same sorted keys. A piece that ends inside
        the second half of a key fits a range of them.
        """
        size = len(text)
        rank = text.astype(np.int64)
        low = self.letters.copy()
        high = low + 1
        high[low == 0] = self.chars
        low[low == 0] = 0
        span, top = 1, self.chars
        while low.shape[1] > 1:
            behind = np.zeros(size, np.int64)
            behind[:max(0, size - span)] = rank[span:]
            key = rank * (top + 1) + behind
            values, rank = np.unique(key, return_inverse=True)
            first_low, first_high = low[:, ::2], high[:, ::2]
            # With a whole first half, the second half bounds the range; else the first half does.
            whole = first_high == first_low + 1
            lows = first_low * (top + 1) + np.where(whole, low[:, 1::2], 0)
            highs = np.where(whole, first_low * (top + 1) + high[:, 1::2], first_high * (top + 1))
            low, high = np.searchsorted(values, lows), np.searchsorted(values, highs)
            # Halves that hold no character of the piece stay unbounded.
            span, top = span * 2, len(values)
            empty = self.lengths[:, None] <= np.arange(low.shape[1]) * span
            low[empty], high[empty] = 0, top
        order = np.argsort(rank)
        ranks = rank[order]
        begin, end = np.searchsorted(ranks, low[:, 0]), np.searchsorted(ranks, high[:, 0])
        counts = np.maximum(end - begin, 0)
        piece = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[begin[piece] + within], self.lengths[piece], self.ids[piece]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Encoder:
    """Encodes texts with a :class:`PieceModel`, remembering the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.pair_slots = np.full(1 << 20, -1, np.int64)
        self.pair_apart = np.zeros(1 << 20, bool)
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.known_chars = 0
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`PieceModel.stay_apart`, with answers kept in a table of fixed size."""
        key = left * (self.model.size + 1) + right
        slot = (key * 0x9E3779B1 >> 11) & (len(self.pair_slots) - 1)
        missing = np.flatnonzero(self.pair_slots[slot] != key)
        out = self.pair_apart[slot]
        if len(missing):
            fresh, back = np.unique(key[missing], return_inverse=True)
            answer = self.model.stay_apart(fresh // (self.model.size + 1), fresh % (self.model.size + 1))
            out[missing] = answer[back]
            slot = (fresh * 0x9E3779B1 >> 11) & (len(self.pair_slots) - 1)
            # Of keys that share a slot the last one stays.
            self.pair_slots[slot] = fresh
            self.pair_apart[slot] = answer
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and where each word's ids end."""
        model = self.model
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A character outside the vocabulary between two words keeps pieces inside them.
        first = np.cumsum(lengths + 1) - lengths - 1
        place = np.arange(len(points)) + np.repeat(np.arange(len(words)), lengths)
        text = np.zeros(len(points) + len(words), np.int32)
        text[place] = model.char_number[points]
        offset = np.zeros(len(text) + 1, np.int64)
        offset[place + 1] = place - np.repeat(first, lengths) + 1
        start, span, piece = model.occurrences(text)
        strange = place[text[place] == 0]
        start = np.concatenate((start, strange))
        span = np.concatenate((span, np.ones(len(strange), np.int64)))
        piece = np.concatenate((piece, np.full(len(strange), model.size)))
        reached = offset[start + span]
        # Small integers are sorted by radix.
        order = np.argsort(reached.astype(np.uint16 if lengths.max(initial=0) < 1 << 16 else np.int64), kind="stable")
        start, span, piece = start[order], span[order], piece[order]
        steps = np.searchsorted(reached[order], np.arange(1, int(lengths.max(initial=0)) + 2))
        last = np.full(len(text) + 1, -1, np.int64)
        length = np.zeros(len(text) + 1, np.int64)
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            s, p = start[a:b], piece[a:b]
            before = last[s]
            good = offset[s] == 0
            inner = np.flatnonzero(~good & (before >= 0))
            good[inner] = self._apart(before[inner], p[inner])
            end = s[good] + span[a:b][good]
            last[end], length[end] = p[good], span[a:b][good]
        # Walk all words back from their ends at once.
        at, used = (first + lengths)[lengths > 0], np.zeros(len(text) + 1, bool)
        while len(at):
            used[at] = True
            at = at - length[at]
            at = at[offset[at] > 0]
        spots = np.flatnonzero(used)
        owners = np.searchsorted(first, spots, side="left") - 1
        ids = last[spots]
        odd = np.flatnonzero(ids == model.size)
        if len(odd):
            code = np.zeros(len(text) + 1, np.uint32)
            code[place + 1] = points
            raw = [chr(c).encode() for c in code[spots[odd]].tolist()]
            repeat = np.ones(len(ids), np.int64)
            repeat[odd] = [len(r) for r in raw]
            ids, owners, was = np.repeat(ids, repeat), np.repeat(owners, repeat), np.repeat(ids, repeat) == model.size
            ids[was] = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64) + model.bytes_from
        return ids.astype(np.int32), np.cumsum(np.bincount(owners, minlength=len(words)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids end."""
        if len(self.known) > _KNOWN_WORDS or self.known_chars > _KNOWN_CHARS:
            self._forget()
        find, before = self.known.__getitem__, len(self.known)
        numbers = []
        for text in texts:
            words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
            numbers.append(np.fromiter(map(find, words), np.int64, len(words)))
        counts = list(map(len, numbers))
        if fresh := list(islice(self.known, before, None)):
            self.known_chars += sum(map(len, fresh))
            flat, ends = self.encode_words(fresh)
            self.ends = np.concatenate((self.ends, ends + len(self.flat)))
            self.flat = np.concatenate((self.flat, flat))
        number = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        begin, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        total = np.concatenate(([0], np.cumsum(size)))
        spots = np.arange(total[-1]) + np.repeat(begin - total[:-1], size)
        return self.flat[spots], total[np.cumsum(counts, dtype=np.int64)]


_ENCODERS: dict[bytes, Encoder] = {}


def _worker_encoder(model: PieceModel) -> Encoder:
    """The encoder of this Python worker: the words it knows serve its later tasks too."""
    key = model.piece_bytes.tobytes()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a sequence of ids; bytes that form no valid character become U+FFFD."""
    ids = np.asarray(ids, np.int64)
    ends = model.piece_ends[ids]
    starts = np.where(ids > 0, model.piece_ends[ids - 1], 0)
    size = ends - starts
    total = np.cumsum(size)
    spots = np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + size, size)
    return model.piece_bytes[spots].tobytes().decode("utf-8", "replace").removeprefix(" ")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Ids of every whole text: doc_id, n_tokens, ids and decoded (whether decoding gives the text back).

    Null and empty texts have no ids. Decoding turns U+2581, the model's sign
    for a space, into a space, so only texts with that character do not come
    back. The model is read once where the job is planned; tasks hold a batch of
    texts of about a million characters, or one longer text, and a table of
    words that is emptied when it is full.
    """
    model = PieceModel(model_file or default_model())

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            begin = 0
            while begin < len(texts):
                end, chars = begin + 1, len(texts[begin])
                while end < len(texts) and chars + len(texts[end]) <= _TEXT_CHARS:
                    chars += len(texts[end])
                    end += 1
                part = texts[begin:end]
                flat, ends = encoder.encode(part)
                bounds = np.concatenate(([0], ends))
                back = [decode(model, flat[a:b]) == text
                        for a, b, text in zip(bounds[:-1], bounds[1:], part, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat)), pa.array(back)],
                    ["doc_id", "n_tokens", "ids", "decoded"])
                begin = end

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {id_type}, n_tokens long, ids array<int>, decoded boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(read_table(spark, data_dir, "documents"))

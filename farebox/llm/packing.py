"""Packing of tokenised documents into few sequences of fixed capacity.

The plan needs only the number of pieces of each length.  Long lengths are rounded up within
groups of equal size (linear grouping); configurations of the few rounded sizes are chosen by
subset sums and repeated as often as stock allows; real pieces take the places of rounded ones;
short pieces then go where they fit best.  Pieces of one length are interchangeable, so the plan
is a list of runs, whose number depends on the capacity and not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.ranks import numbered
from farebox.llm.storage import written

CAPACITY = 4096
END_OF_DOCUMENT = 1
SIZE_GROUPS = 256
# Lengths of at least this share of the capacity are planned by configurations.
LONG_SHARE = 1 / 8
# Ids of words already seen are reused; the table is emptied at this size, which bounds memory.
REMEMBERED_WORDS = 1_000_000


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself where it prints."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in prints else next(others)) for byte in range(256)]


class WordTokens(dict):
    """Maps a word (UTF-8) to its token ids as little-endian 32-bit integers.

    The tokenizer drops white space and never joins what it separates, so a text's ids are
    those of its words in order.  A word of letters, with or without a stop or comma, goes
    straight to the vocabulary, which is several times faster; any other goes through the whole
    tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text[-1:] in (".", ",") and text[:-1].isalpha():
            value = self[word[:-1]] + self[word[-1:]]
        else:
            if text.isalpha() and text.islower() and is_normalized("NFC", text):
                letters = "".join(map(self.letters.__getitem__, word))
                ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            value = pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            self[word] = value
        return value

    def encode(self, text: str | None) -> bytes:
        """The text's ids followed by the end-of-document id; a null text is empty."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        data = (text or "").encode("utf-8", "replace")
        if b"<|" not in data:  # the names of special tokens are the only ones with a case
            data = data.lower()
        words = data.replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.__getitem__, words)) + END_OF_DOCUMENT.to_bytes(4, "little")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces_of(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every tokenised document into pieces of ``capacity`` ids; the last may be shorter.

    Returns doc_id, piece (from 0), start (ids before it), length and the CRC-32 of its ids.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(Tokenizer.from_file(tokenizer_path))
        size = 4 * capacity
        for batch in batches:
            of, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = tokens.encode(text)
                for number, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    of.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())),
                 pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class PackingPlan:
    """Where the n-th piece of each length goes, for given numbers of pieces by length."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = dict(counts)
        self.taken: dict[int, int] = defaultdict(int)
        self.sequences = 0
        # (length, first rank, pieces, first sequence, pieces in each sequence, offset)
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        # Free space -> runs of sequences (first, number) that have just so much of it.
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._pack_long(sorted((n for n in counts if n >= capacity * LONG_SHARE), reverse=True))
        self._pack_short(sorted((n for n in counts if n < capacity * LONG_SHARE), reverse=True))

    def _place(self, length: int, first: int, sequences: int, copies: int, offset: int) -> None:
        pieces = sequences * copies
        self.runs.append((length, self.taken[length], pieces, first, copies, offset))
        self.taken[length] += pieces
        self.left[length] -= pieces

    def _open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def _pack_long(self, lengths: list[int]) -> None:
        groups = self._linear_groups(lengths)
        sizes = [members[0] for members in groups]
        stock = [sum(self.left[n] for n in members) for members in groups]
        for group in range(len(groups)):
            while stock[group]:
                pattern = self._configuration(group, sizes, stock)
                times = min(stock[g] // copies for g, copies in pattern.items())
                segments = [(self._open(times), times, 0)]
                for g, copies in pattern.items():
                    stock[g] -= times * copies
                    for _ in range(copies):
                        segments = self._substitute(segments, groups[g])
                for first, number, used in segments:
                    self.free[self.capacity - used].append((first, number))

    def _linear_groups(self, lengths: list[int]) -> list[list[int]]:
        """Neighbouring lengths, longest first, in groups that hold about as many pieces."""
        share = max(1, sum(self.left[n] for n in lengths) / SIZE_GROUPS)
        groups, held = [], 0.0
        for length in lengths:
            if not groups or held >= share:
                groups.append([])
                held = 0.0
            groups[-1].append(length)
            held += self.left[length]
        return groups

    def _configuration(self, first: int, sizes: list[int], stock: list[int]) -> dict[int, int]:
        """The fullest set of rounded sizes in stock that holds one piece of group ``first``."""
        room = self.capacity - sizes[first]
        mask = (1 << room + 1) - 1
        reachable, steps = 1, []
        for group in range(first, len(sizes)):
            spare = stock[group] - (group == first)
            for _ in range(min(spare, room // sizes[group])):
                grown = (reachable | reachable << sizes[group]) & mask
                if grown == reachable:
                    break
                steps.append((group, reachable))
                reachable = grown
        total, chosen = reachable.bit_length() - 1, defaultdict(int, {first: 1})
        for group, before in reversed(steps):
            if not before >> total & 1:
                chosen[group] += 1
                total -= sizes[group]
        return dict(chosen)

    def _substitute(self, segments: list[tuple[int, int, int]],
                    group: list[int]) -> list[tuple[int, int, int]]:
        """Give each sequence one real piece of the group, splitting runs between lengths."""
        out = []
        for first, number, used in segments:
            while number:
                length = next(n for n in group if self.left[n])
                taken = min(number, self.left[length])
                self._place(length, first, taken, 1, used)
                out.append((first, taken, used + length))
                first, number = first + taken, number - taken
        return out

    def _pack_short(self, lengths: list[int]) -> None:
        spaces = sorted(space for space in self.free if space)
        for length in lengths:
            while self.left[length]:
                at = bisect_left(spaces, length)
                if at == len(spaces):
                    fit = self.capacity // length
                    number = -(-self.left[length] // fit)
                    self.free[self.capacity].append((self._open(number), number))
                    spaces.append(self.capacity)
                space = spaces[at]
                first, number = self.free[space].pop()
                copies = min(space // length, self.left[length])
                filled = min(number, self.left[length] // copies)
                self._place(length, first, filled, copies, self.capacity - space)
                if filled < number:
                    self.free[space].append((first + filled, number - filled))
                if not self.free[space]:
                    spaces.pop(at)
                rest = space - copies * length
                if rest and not self.free[rest]:
                    insort(spaces, rest)
                self.free[rest].append((first, filled))

    def locator(self) -> PieceLocator:
        return PieceLocator(np.array(sorted(self.runs), np.int64).reshape(-1, 6))


class PieceLocator:
    """Finds the sequence and offset of pieces from their lengths and ranks."""

    def __init__(self, runs: np.ndarray):
        self.runs = runs
        self.lengths, self.first_run = np.unique(runs[:, 0], return_index=True)

    def __call__(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences = np.empty(len(lengths), np.int64)
        offsets = np.empty(len(lengths), np.int64)
        ends = np.append(self.first_run[1:], len(self.runs))
        for length in np.unique(lengths):
            own = np.nonzero(lengths == length)[0]
            at = np.searchsorted(self.lengths, length)
            runs = self.runs[self.first_run[at]:ends[at]]
            run = runs[np.searchsorted(runs[:, 1], ranks[own], "right") - 1]
            nth = ranks[own] - run[:, 1]
            sequences[own] = run[:, 3] + nth // run[:, 4]
            offsets[own] = run[:, 5] + nth % run[:, 4] * length
        return sequences, offsets


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row for each piece: those of ``pieces_of`` and its ``sequence_id`` and ``offset``.
    Offsets in a sequence leave no gap.  A null or empty text is one piece of one id, and
    repeated rows are packed as often as they occur.  Only the numbers of pieces by length, at
    most ``capacity`` rows, reach the driver.
    """
    pieces = written(pieces_of(documents, tokenizer_path, capacity, id_column, text_column),
                     "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    locator = PackingPlan(counts, capacity).locator()
    names = [*pieces.columns, "sequence_id", "offset"]
    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, offsets = locator(batch.column("length").to_numpy(),
                                         batch.column("_rank").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences), pa.array(offsets)],
                names=names)

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(placed, f"doc_id {kind}, piece int, start long, length long, "
                                     "ids_crc32 long, sequence_id long, offset long")

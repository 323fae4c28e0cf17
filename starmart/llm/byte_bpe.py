"""Byte-level BPE: encoding by merge ranks and decoding back to the exact bytes.

A text is cut by the split pattern; each cut is merged on its own. The rank of every pair of
neighbours stands in a segment tree over the byte positions, whose root names the lowest rank
and, among equals, the leftmost pair. A merge changes at most three leaves, so a run of n bytes
takes O(n log n) steps however long it is.

New words of many texts are merged side by side: each is a row of a matrix, and a step makes the next
merge of every row at once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: Children of a node of the segment tree; wide nodes keep the tree of a usual word to its root.
CHILDREN = 16
#: Bounds of what one Python worker remembers: number of words and of cuts, and their characters.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64
#: Characters of the texts whose new words are merged together, and rows of one matrix.
TOGETHER = 4_000_000
ROWS = 4_096


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id, from lines of ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line.strip())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece`` after merging its bytes by lowest rank, leftmost first."""
    n, rank_of = len(piece), ranks.get
    none = len(ranks) * n + n  # above every rank, whatever the position
    end = list(range(1, n + 1))  # of the part that starts here
    before = list(range(-1, n - 1))  # start of the part before it
    # A leaf holds rank and position as one number: the least is the leftmost of the lowest.
    pairs = [rank_of(piece[start : start + 2]) for start in range(n - 1)]
    leaves = [none if rank is None else rank * n + start for start, rank in enumerate(pairs)] or [none]
    tree = [leaves]
    while len(tree[-1]) > CHILDREN:
        tree.append([min(tree[-1][i : i + CHILDREN]) for i in range(0, len(tree[-1]), CHILDREN)])
    top, upper = tree[-1], range(1, len(tree))
    while (least := min(top)) < none:
        left = least % n
        right = end[left]
        stop = end[left] = end[right]
        leaves[left] = none
        if stop < n:
            leaves[right] = none
            before[stop] = left
            rank = rank_of(piece[left : end[stop]])
            if rank is not None:
                leaves[left] = rank * n + left
        start = before[left]
        if start >= 0:
            rank = rank_of(piece[start:stop])
            leaves[start] = none if rank is None else rank * n + start
        if upper:
            for node in {start, left, right} - {-1, n - 1}:
                for level in upper:
                    node //= CHILDREN
                    tree[level][node] = min(tree[level - 1][node * CHILDREN : (node + 1) * CHILDREN])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class PairRanks:
    """Ranks of all pairs of tokens that join to a token, for merging many pieces at once."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]) -> None:
        joined = {}
        for token, rank in ranks.items():
            for at in range(1, len(token)):
                left, right = ranks.get(token[:at]), ranks.get(token[at:])
                if left is not None and right is not None:
                    joined[left << 32 | right] = rank
        self._keys = np.array([*sorted(joined), np.iinfo(np.int64).max], np.int64)
        self._ranks = np.array([*map(joined.get, self._keys[:-1].tolist()), self.NONE], np.int32)
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    def _of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, self._ranks[found], self.NONE)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """What :func:`merge_bytes` gives for every piece; none may be empty."""
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        made: list[tuple[int, ...]] = [()] * len(pieces)
        for begin in range(0, len(order), ROWS):
            rows = order[begin : begin + ROWS]
            for row, ids in zip(rows, self._merge_rows([pieces[i] for i in rows])):
                made[row] = ids
        return made

    def _merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[int, ...]]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        wide = int(sizes.max()) + 2  # a column after the last byte, and one that stands before the first
        ids = self._bytes[np.frombuffer(b"".join(piece.ljust(wide, b"\0") for piece in pieces), np.uint8)].reshape(-1, wide)
        ids[np.arange(wide) >= sizes[:, None]] = -1
        if (ids < 0).sum() != ids.size - sizes.sum():
            raise KeyError("a byte has no rank")
        pairs = np.full(ids.shape, self.NONE, np.int32)
        both = (ids[:, :-1] >= 0) & (ids[:, 1:] >= 0)
        pairs[:, :-1][both] = self._of(ids[:, :-1][both], ids[:, 1:][both])
        after = np.tile(np.arange(1, wide + 1), (len(ids), 1))
        before = np.tile(np.arange(-1, wide - 1), (len(ids), 1))
        rows = np.arange(len(ids))
        while len(rows):
            left = pairs[rows].argmin(axis=1)  # the leftmost of the lowest
            rank = pairs[rows, left]
            going = rank < self.NONE
            rows, left, rank = rows[going], left[going], rank[going].astype(np.int64)
            right = after[rows, left]
            stop, start = after[rows, right], before[rows, left]
            ids[rows, left], ids[rows, right] = rank, -1
            after[rows, left], before[rows, stop] = stop, left
            pairs[rows, right] = self.NONE
            for first, second in ((left, stop), (start, left)):
                one, two = ids[rows, first], ids[rows, second]
                pairs[rows, first] = np.where((one >= 0) & (two >= 0), self._of(one, two), self.NONE)
        ends = np.cumsum((ids >= 0).sum(axis=1)).tolist()
        flat = ids[ids >= 0].tolist()
        return (tuple(flat[a:b]) for a, b in pairwise([0, *ends]))


class Remembered(dict):
    """A mapping that makes missing values with ``make`` and forgets all when it is full."""

    def __init__(self, make: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self._make = make

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self._make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value

    def lacking(self, keys: set[str]) -> list[str]:
        """Those of ``keys`` that are to be made and remembered; forgets all if they don't fit in."""
        short = [key for key in keys if len(key) <= REMEMBERED_LENGTH]
        new = [key for key in short if key not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = short[:REMEMBERED]
        return new


class ByteBpe:
    """Encoder and decoder for one set of ranks and one split pattern.

    ``pattern`` must end every cut before a space that follows a visible character, as patterns
    of this family do. The words between such spaces can then be encoded apart and remembered.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._bytes = {i: token for token, i in ranks.items()}
        self.decimal = {i: str(i) for i in self._bytes}
        self._cuts = regex.compile(pattern).findall
        self._cut_ids = Remembered(self._merged)
        self._word_ids = Remembered(lambda word: self._cut_by_cut(" " + word))
        self._pairs = PairRanks(ranks)

    def _merged(self, cut: str) -> tuple[int, ...]:
        piece = cut.encode("utf-8")
        whole = self._ranks.get(piece)  # a cut that is a token needs no merging
        return tuple(merge_bytes(piece, self._ranks)) if whole is None else (whole,)

    def _cut_by_cut(self, text: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._cut_ids.__getitem__, self._cuts(text))))

    def encode(self, text: str) -> list[int]:
        if SPACE_AFTER_SPACE.search(text):
            return list(self._cut_by_cut(text))
        first, *words = text.split(" ")
        return [*self._cut_by_cut(first), *chain.from_iterable(map(self._word_ids.__getitem__, words))]

    def _meet(self, texts: list[str]) -> None:
        """Merge and remember the new words of ``texts`` together."""
        words = set(chain.from_iterable(text.split(" ")[1:] for text in texts if not SPACE_AFTER_SPACE.search(text)))
        new = [word for word in self._word_ids.lacking(words) if word and not word[-1].isspace()]
        cuts = self._cuts(" " + " ".join(new)) if new else []
        pieces = {cut: piece for cut in self._cut_ids.lacking(set(cuts)) if (piece := cut.encode("utf-8")) not in self._ranks}
        self._cut_ids.update(zip(pieces, self._pairs.merge([*pieces.values()])))
        made: list[tuple[int, ...]] = []
        for cut in cuts:
            if cut[0] == " ":  # words hold no space, so that one begins here
                made.append(self._cut_ids[cut])
            else:
                made[-1] += self._cut_ids[cut]
        self._word_ids.update(zip(new, made, strict=True))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Ids of each text, as :meth:`encode` gives them; None is an empty text."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= TOGETHER:
                self._meet(held)
                yield from map(self.encode, held)
                held, size = [], 0
        self._meet(held)
        yield from map(self.encode, held)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


_loaded: dict[tuple[int, str], ByteBpe] = {}


def _codec_of(ranks: bytes, pattern: str) -> ByteBpe:
    """The worker's codec; kept between tasks, one at a time."""
    key = (hash(ranks), pattern)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(parse_ranks(ranks), pattern)
    return _loaded[key]


def encode(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array<int>) of ``text``; NULL and empty texts give an empty list.

    No special token is added or recognised. ``ranks_path`` is read once, by the driver.
    """
    shorten_batches()
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("array<int>")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec_of(ranks, pattern)
        for batch in texts:
            yield pd.Series([np.array(ids, np.int32) for ids in codec.encode_all(batch)], dtype="object")

    return encoded(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes (binary) that ``ids`` stand for; NULL gives no bytes, an unknown id fails."""
    shorten_batches()
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("binary")
    def decoded(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec_of(ranks, SPLIT_PATTERN)
        for batch in lists:
            yield pd.Series([codec.decode([] if one is None else one) for one in batch], dtype="object")

    return decoded(ids)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """Struct of the ``token_ids`` of ``text`` and ``decoded_sha256``, the digest of what they decode to."""
    shorten_batches()
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("token_ids array<int>, decoded_sha256 string")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec_of(ranks, SPLIT_PATTERN)
        for batch in texts:
            lists = list(codec.encode_all(batch))
            digests = [hashlib.sha256(codec.decode(ids)).hexdigest() for ids in lists]
            yield pd.DataFrame({"token_ids": pd.Series([np.array(ids, np.int32) for ids in lists], dtype="object"), "decoded_sha256": digests})

    return coded(text)


def round_trip(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode every row: id, ``n_tokens`` and digests of the ids and of the decoded bytes.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the bytes the
    ids decode to, both in lowercase hex. NULL counts as the empty text. Repeated rows are kept,
    other columns are not read, and an empty table gives an empty result. Ids and bytes stay in the
    Python worker, so a long text is never held as a wide row.
    """
    shorten_batches()
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec_of(ranks, pattern)
        for batch in texts:
            rows = []
            for ids in codec.encode_all(batch):
                listed = ",".join(map(codec.decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    made = docs.select(F.col(f"`{id_col}`").alias("id"), digests(F.col(f"`{text_col}`").cast("string")).alias("made"))
    return made.select(F.col("id").alias(id_col), "made.n_tokens", "made.ids_sha256", "made.decoded_sha256")

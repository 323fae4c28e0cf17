"""Token counts for a SentencePiece BPE model without encoding whole texts.

The model marks every space with ``▁`` and none of its pieces holds a ``▁`` after another
character, so no merge ever crosses from one word into the next: a text has as many tokens as its
words have on their own. When the model is loaded, every vocabulary string that stands for a word
is encoded alone, which proves the set of words that are exactly one token. Those are counted by
lookup; only the other words are merged, and their counts are remembered for as long as they fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches

SPACE = "▁"
#: Words after one space, or after several.
SPACED_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Bounds of what one Python worker remembers: number of words, and characters of one word.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64


class WordCounts(dict):
    """Tokens per word (written without its leading space mark); unknown words are merged."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._processor.id_to_piece(i) for i in range(self._processor.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece of this model spans several words; its words can't be counted apart")
        if self._processor.normalize("ﬁ  Ａ\t") != f"{SPACE}ﬁ{SPACE}{SPACE}Ａ\t":
            raise ValueError("this model rewrites its input; its words can't be counted apart")
        words = [p[1:] for p in pieces if p.startswith(SPACE) and not p.startswith(SPACE * 2) and len(p) > 1]
        ids = self._processor.encode(words, num_threads=1)
        self.whole_tokens = {word: 1 for word, found in zip(words, ids) if len(found) == 1}
        self.whole_tokens[""] = 1  # the mark of a space that no word follows
        super().__init__(self.whole_tokens)

    def __missing__(self, word: str) -> int:
        count = len(self._processor.encode(word))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
                self.update(self.whole_tokens)
            self[word] = count
        return count

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE * 2 not in marked:
            return sum(map(self.__getitem__, marked[1:].split(SPACE)))
        # Of several marks before a word the model itself puts the first, so one is left out here.
        return sum(self[word[1:]] for word in SPACED_WORDS.findall(marked))


_loaded: dict[int, WordCounts] = {}


def _counts_of(model: bytes) -> WordCounts:
    """The worker's counts for ``model``; kept between tasks, one model at a time."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordCounts(model)
    return _loaded[key]


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens (bigint) of ``text``, as the model's library counts them.

    No begin, end or other special token is added, and their strings in a text are ordinary text.
    NULL and empty texts have 0 tokens. ``model_path`` is read once, by the driver.
    """
    shorten_batches()
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _counts_of(model)
        for batch in texts:
            yield pd.Series([counts.tokens(text) for text in batch], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    Repeated rows and ids are kept as they are; other columns are not read. An empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    counted = docs.select(
        F.col(f"`{id_col}`"), F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(text, model_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

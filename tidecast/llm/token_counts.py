"""Token counts of texts, as a public tokenizer library gives them.

Texts go to the library in batches of about equal size, inside Arrow functions that return
lengths only. Long texts are first cut where no token can span the cut, so they need no more
memory than short ones. A tokenizer that drops white space treats each word alone; there the
length of a word that comes back is remembered instead of encoding the word again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Places that no normalisation, split pattern or merge crosses: before a single white space
# between visible ASCII and a letter, between a digit and a letter, after CJK punctuation.
SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n][A-Za-z])|(?<=[0-9])(?=[A-Za-z])|(?<=[、。，！？])(?=[ぁ-ゖァ-ヺ一-鿿])")
BATCH_CHARS = 1 << 19
KNOWN_WORDS = 300_000
KNOWN_CHARS = 40  # longer words are rare and not remembered


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def segments(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, ended at safe cuts."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class TokenCounter:
    """Token counts from one tokenizer; keeps the lengths of words that came back."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        if any(SAFE_CUT.search(token.content) for token in self.library.get_added_tokens_decoder().values()):
            raise ValueError("an added token of this tokenizer holds a place where texts are cut")
        self.drops_space = len(set(self.lengths(["a", " \n a \n "]))) == 1
        self.known: dict[str, int] = {}
        self.met_once: set[str] = set()

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.library.encode_batch_fast(texts, add_special_tokens=False)))

    def new_words(self, text: str, again: set[str]) -> tuple[int, str]:
        """Tokens of the text's remembered words, and the others as one text.

        Words met for the second time are added to ``again``.
        """
        total, rest, known, once = 0, [], self.known, self.met_once
        for word in text.replace("\n", " ").split(" "):
            if word in known:
                total += known[word]
            else:
                rest.append(word)
                if word in once:
                    again.add(word)
                elif len(word) <= KNOWN_CHARS:
                    once.add(word)
        return total, " ".join(rest)

    def count(self, texts: list[tuple[int, str]], totals: list[int]) -> None:
        """Add the tokens of every (row, text) to its row's total."""
        again: set[str] = set()
        if self.drops_space:
            parts = [self.new_words(text, again) for _, text in texts]
        else:
            parts = [(0, text) for _, text in texts]
        for (row, _), (remembered, _), new in zip(texts, parts, self.lengths([rest for _, rest in parts]), strict=True):
            totals[row] += remembered + new
        words = list(again)
        self.known.update(zip(words, self.lengths(words), strict=True))
        self.met_once -= again
        if len(self.met_once) > KNOWN_WORDS:
            self.met_once.clear()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()

    def batch(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text. The library gets about ``BATCH_CHARS`` at a time; a NULL text has none."""
        totals: list[int] = []
        held: list[tuple[int, str]] = []
        size = 0
        for row, text in enumerate(texts):
            totals.append(0)
            for part in segments(text or "", BATCH_CHARS):
                held.append((row, part))
                size += len(part)
                if size >= BATCH_CHARS:
                    self.count(held, totals)
                    held, size = [], 0
        self.count(held, totals)
        return totals


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """One counter per tokenizer and Python worker, for all tasks that the worker runs."""
    return TokenCounter(definition)


def with_token_counts(docs: DataFrame, definition: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every whole text as a last column.

    ``definition`` is the content of a tokenizer file. No begin, end or padding tokens are
    added and nothing is cut off; strings of special tokens inside a text count as the library
    treats them by default. A NULL or empty text has 0 tokens. Repeated rows are counted one by
    one, an empty table stays empty, and a column that has the new one's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(shared.value)
        for batch in batches:
            yield pa.array(counter.batch(text.as_py() for text in batch), pa.int64())

    return docs.select(*[c for c in docs.columns if c != count_col], lengths(F.col(text_col)).alias(count_col))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    with open(tokenizer_path(), encoding="utf-8") as source:
        definition = source.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, definition).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))

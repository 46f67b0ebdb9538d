"""Token counts of texts without keeping their tokens.

No token crosses the start of a word with the space before it, so the tokens of a text are
the sum of its words' tokens.  A small table holds the token counts of the corpus's frequent
words and is broadcast; each Python worker encodes other words once and remembers them.
Texts never leave their task: only the frequent words of every task are put together.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.bpe import RUNS, VOCABULARY
from renewcast.llm.corpus import documents, tokenizer_file

# Every word that makes up more than one in FREQUENT_SHARE words of the corpus is in the table.
FREQUENT_SHARE = 20_000
MAX_CACHED = 500_000
TOKEN_LIMIT = 512


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The vocabulary's tokenizer, without truncation or padding, on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def lengths(words: list[str], path: str) -> list[int]:
    return [len(e.ids) for e in load_tokenizer(path).encode_batch_fast(words, add_special_tokens=False)]


def frequent_items(items: Iterable[list[str]], share: int) -> Counter:
    """Counts of all items that make up more than one in ``share``, from one pass in bounded memory.

    When twice ``share`` items are held, the count of the one at place ``share`` is taken off all
    of them.  Each time at least ``share`` times that count goes, so no item loses more than one in
    ``share`` of the total.
    """
    held: Counter = Counter()
    for group in items:
        held.update(group)
        if len(held) > 2 * share:
            least = sorted(held.values(), reverse=True)[share - 1]
            held = Counter({item: n - least for item, n in held.items() if n > least})
    return held


def frequent_words(df: DataFrame, text: str = "text", share: int = FREQUENT_SHARE) -> list[str]:
    """The words, each with the space before it, that make up more than one in ``share`` of all words.

    Each task sends its own frequent words only, at most ``share`` of them; a word that is frequent in
    the corpus is frequent in at least one task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0

        def groups() -> Iterator[list[str]]:
            nonlocal total
            for batch in batches:
                for value in batch.column(0).drop_null():
                    words = RUNS.findall(value.as_py())
                    total += len(words)
                    yield words
        held = frequent_items(groups(), 2 * share)
        kept = [(w, n) for w, n in held.items() if n > total / (2 * share)]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                          pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    found = df.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in found.orderBy(F.desc("n"), "word").limit(share).collect()]


class WordLengths(dict):
    """Token counts of words: the frequent ones given, the others encoded when they first occur.

    The second tier starts afresh beyond ``max_cached`` words; the first one stays.
    """

    def __init__(self, frequent: dict[str, int], path: str, max_cached: int = MAX_CACHED):
        super().__init__(frequent)
        self.path = path
        self.max_cached = max_cached
        self.others: dict[str, int] = {}
        self.special = [t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> int:
        return self.others[word]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; one that holds the string of a special token is encoded as a whole."""
        counts = []
        for text in texts:
            if any(s in text for s in self.special):
                counts += lengths([text], self.path)
                continue
            words = RUNS.findall(text)
            new = [w for w in set(words) if w not in self and w not in self.others]
            if new:
                if len(self.others) + len(new) > self.max_cached:
                    self.others.clear()
                    new = [w for w in set(words) if w not in self]
                self.others.update(zip(new, lengths(new, self.path)))
            counts.append(sum(map(self.__getitem__, words)))
        return counts


def count_tokens(df: DataFrame, text: str = "text", tokens: str = "n_tokens", vocabulary: str | None = None,
                 share: int = FREQUENT_SHARE) -> DataFrame:
    """Add the number of tokens of column ``text`` as bigint column ``tokens``.

    Whole texts count; NULL has no tokens, like an empty text.  Every row gets its own count, repeated
    rows too.  Other columns pass through; an existing column named ``tokens`` is replaced.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)
    words = frequent_words(df, text, share)
    table = df.sparkSession.sparkContext.broadcast(dict(zip(words, lengths(words, path))))

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordLengths(table.value, path)
        for batch in batches:
            yield pa.array(known.count([t.as_py() or "" for t in batch]), pa.int64())

    return df.withColumn(tokens, counted(F.col(text)))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = count_tokens(documents(spark, data_dir).select("doc_id", "text"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))

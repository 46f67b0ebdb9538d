"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of one fixed public vocabulary.  A word's
likelihood is summed over all its segmentations into pieces by the forward algorithm; a
text's likelihood is the product over its words.  The piece probabilities are learned by
expectation maximisation, whose counting runs on Spark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.corpus import documents, in_chunks, tokenizer_file
from renewcast.session import cut_lineage

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
# Words are scored in parts of this many characters, which keeps products of piece
# probabilities within floating-point range.
MAX_PART = 40


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a whole text; none if it has no letter."""
    words = WORD.findall((text or "").lower())
    return words if any(map(str.isalpha, "".join(words))) else []


class PieceLattice:
    """The arcs that a vocabulary's pieces span over words."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size()) if not model.is_byte(i) and not model.is_control(i)]
        kept = sorted({p for p in pieces if p == p.lower() and WORD.fullmatch(p.replace("▁", "") or "x")})
        self.unknown = len(kept)  # any single character that is no piece
        self.size = len(kept) + 1
        # The pieces as a tree of characters: sorted (node, character) keys with the node each leads to.
        self.letters = np.zeros(0x110000, np.int64)
        alphabet = sorted(set("".join(kept)))
        self.letters[[ord(c) for c in alphabet]] = range(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        nodes, piece_at = {}, [-1]
        for i, piece in enumerate(kept):
            node = 0
            for c in piece:
                key = node * self.width + int(self.letters[ord(c)])
                node = nodes.setdefault(key, len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = i
        self.keys = np.array(sorted(nodes), np.int64)
        self.children = np.array([nodes[k] for k in self.keys], np.int64)
        self.piece_at = np.array(piece_at, np.int64)

    def parts(self, words: list[str]) -> tuple[list[str], list[int]]:
        """Word parts of bounded length, the first one marked as a word start, and their words."""
        parts, owners = [], []
        for k, word in enumerate(words):
            marked = "▁" + word
            for a in range(0, len(marked), MAX_PART):
                parts.append(marked[a:a + MAX_PART])
                owners.append(k)
        return parts, owners

    def arcs(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each start position the arcs leaving it: part number, end position, piece."""
        sizes = np.array([len(x) for x in parts], np.int64)
        letters = self.letters[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(parts)), sizes)
        begin = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, node, length, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0, []
        while len(at):  # all starts walk down the tree together until no piece goes on
            key = node * self.width + letters[at + length]
            where = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[where] == key
            length += 1
            node = self.children[where]
            piece = np.where(known, self.piece_at[node], -1)
            if length == 1:
                piece[piece < 0] = self.unknown
            ends = piece >= 0
            found.append((owner[at[ends]], begin[at[ends]], begin[at[ends]] + length, piece[ends]))
            on = known & (begin[at] + length < sizes[owner[at]])
            at, node = at[on], node[on]
        if not found:
            return []
        rows, starts, ends, pieces = map(np.concatenate, zip(*found))
        order = np.argsort(starts, kind="stable")
        cuts = np.searchsorted(starts[order], np.arange(1, sizes.max()))
        return list(zip(*(np.split(x[order], cuts) for x in (rows, ends, pieces))))

    def forward(self, parts: list[str], arcs: list, p: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations of every prefix: part x end x language."""
        alpha = np.zeros((len(parts), len(arcs) + 1, p.shape[1]))
        alpha[:, 0] = 1
        for a, (rows, ends, pieces) in enumerate(arcs):  # one arc at most for a part and an end
            alpha[rows, ends] += alpha[rows, a] * p[pieces]
        return alpha

    def log_likelihoods(self, words: list[str], p: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        parts, owners = self.parts(words)
        alpha = self.forward(parts, self.arcs(parts), p)
        out = np.zeros((len(words), p.shape[1]))
        np.add.at(out, owners, np.log(alpha[np.arange(len(parts)), [len(x) for x in parts]]))
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, given how often each language has each word."""
        parts, owners = self.parts(words)
        arcs = self.arcs(parts)
        alpha = self.forward(parts, arcs, p)
        ends_at = np.array([len(x) for x in parts])
        beta = np.zeros_like(alpha)
        beta[np.arange(len(parts)), ends_at] = counts[owners] / alpha[np.arange(len(parts)), ends_at]
        out = np.zeros((self.size, p.shape[1]))
        for a in range(len(arcs) - 1, -1, -1):
            rows, ends, pieces = arcs[a]
            flow = p[pieces] * beta[rows, ends]
            np.add.at(beta[:, a], rows, flow)
            np.add.at(out, pieces, alpha[rows, a] * flow)
        return out


@lru_cache(maxsize=1)
def load_lattice(path: str) -> PieceLattice:
    return PieceLattice(path)


class LanguageModel:
    """Piece probabilities by language, ready to score texts inside tasks."""

    def __init__(self, path: str, languages: list[str], probabilities: np.ndarray):
        self.path, self.languages, self.probabilities = path, languages, probabilities

    def score(self, texts: Iterable[str | None], max_cached: int = 300_000) -> Iterator[tuple[str, float]]:
        """The likeliest language of each whole text and its share of the likelihood."""
        lattice = load_lattice(self.path)
        rows: dict[str, int] = {}
        known = np.zeros((0, len(self.languages)))
        for group in in_chunks((t or "" for t in texts)):
            texts_words = [words_of(t) for t in group]
            if len(rows) > max_cached:
                rows, known = {}, known[:0]
            new = list(set().union(*texts_words).difference(rows))
            for a in range(0, len(new), 20_000):
                some = new[a:a + 20_000]
                rows.update(zip(some, range(len(known), len(known) + len(some))))
                known = np.concatenate([known, lattice.log_likelihoods(some, self.probabilities)])
            for words in texts_words:
                if not words or not self.languages:
                    yield UNDETERMINED, 0.0
                    continue
                total = known[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0)
                share = np.exp(total - total.max())
                best = int(total.argmax())
                yield self.languages[best], float(share[best] / share.sum())


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled texts of each language, or all of a rarer one.

    A text is taken if the hash of its doc_id falls into its language's share.  Only counts
    are exchanged, so a language with most of the corpus burdens no single task.
    """
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()  # a row for each language of the model
    shares = chain.from_iterable((F.lit(r.lang), F.lit(per_language / r.n)) for r in counts)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    return labelled.where(draw < F.element_at(F.create_map(*shares), F.col("lang")) if counts else F.lit(False)).select("lang", "text")


def fit(labelled: DataFrame, per_language: int = 1000, iterations: int = 2, smoothing: float = 0.1,
        vocabulary: str | None = None) -> LanguageModel:
    """Learn piece probabilities from rows (doc_id, text, lang).

    ``per_language`` is the expected number of training texts of a language with more.  Rows without a language or
    text are left out.  Only the summed piece counts (languages x vocabulary) reach the driver.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)
    sample = cut_lineage(training_sample(labelled.where("lang is not null and text is not null"), per_language))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    lattice = load_lattice(path)
    p = np.full((lattice.size, len(languages)), 1 / lattice.size)
    for _ in range(iterations if languages else 0):
        def count(batches: Iterator[pa.RecordBatch], p: np.ndarray = p) -> Iterator[pa.RecordBatch]:
            pieces = load_lattice(path)
            total = np.zeros_like(p)
            for batch in batches:
                by_word: Counter = Counter()
                for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                    by_word.update((w, languages.index(lang)) for w in words_of(text))
                words = sorted({w for w, _ in by_word})
                at = {w: i for i, w in enumerate(words)}
                counts = np.zeros((len(words), len(languages)))
                for (w, k), n in by_word.items():
                    counts[at[w], k] = n
                for a in range(0, len(words), 20_000):
                    total += pieces.expected_counts(words[a:a + 20_000], counts[a:a + 20_000], p)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        counted = np.full_like(p, smoothing)
        for r in sample.mapInArrow(count, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toLocalIterator():
            counted[r.piece, r.lang] += r.n
        p = counted / counted.sum(0)
    return LanguageModel(path, languages, p)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the whole text only.

    ``und`` with score 0 marks texts that are NULL or have no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = zip(*shared.value.score(t.as_py() for t in batch)) if len(batch) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return (docs.withColumn("_language", scored(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents kept out of training, by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = documents(spark, data_dir)
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")

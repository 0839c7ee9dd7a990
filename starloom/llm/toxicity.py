"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A text is cut into passages of a few words. The n-grams of a passage's words
are hashed to embeddings, their mean goes through a linear softmax, and the
text's score is that of its most toxic passage. Embeddings and softmax are
trained together in numpy, on a bounded sample of labelled texts. Misspelt or
inflected words that training never saw share n-grams with those it saw.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import add_columns, read_documents, words_of

PASSAGE_WORDS = 12
GRAMS = (3, 4, 5, 6)  # bytes, with the space on either side of a word
SLOTS = 18  # log2 of the number of embeddings
SIZE = 8  # of one embedding
#: Labelled texts to learn from, for each label, and their greatest length in characters.
SAMPLE_ROWS = 1500
SAMPLE_CHARS = 20_000
STEPS = 40
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """The words of some texts in one buffer, with the start of each passage and each text's first passage."""

    def __init__(self, texts: list[str | None]):
        words = [words_of(text) for text in texts]
        joined = b"".join(b" " + b" ".join(w) + b" " for w in words if w)
        self.data = np.frombuffer(joined + bytes(8), np.uint8)
        self.size = len(joined)
        counts = np.array([*map(len, words)], np.int64)
        passages = -(-counts // PASSAGE_WORDS)
        gaps = np.flatnonzero(self.data[:self.size] == 32)
        spaces = np.where(counts > 0, counts + 1, 0)
        self.bounds = np.append(0, np.cumsum(passages))
        number = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], passages)
        self.starts = gaps[np.repeat(np.cumsum(spaces) - spaces, passages) + number * PASSAGE_WORDS]
        self.ends = np.append(self.starts[1:], self.size)

    def grams(self):
        """For each gram size the slot at every position, and whether the gram lies in one word."""
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))[:self.size]
        seen = np.cumsum(self.data == 32, dtype=np.int32)
        for size in GRAMS:
            slot = ((blocks & np.uint64((1 << 8 * size) - 1)) * _MIX >> np.uint64(64 - SLOTS)).astype(np.int32)
            within = seen[size - 2:size - 2 + self.size] == seen[:self.size]
            within[max(0, self.size - size + 1):] = False
            yield slot, within

    def means(self, weight: np.ndarray) -> np.ndarray:
        """The mean weight of each passage's grams."""
        if not len(self.starts):
            return np.zeros(0, np.float32)
        total, count = np.zeros(self.size, np.float32), np.zeros(self.size, np.float32)
        for slot, within in self.grams():
            total += weight[slot] * within
            count += within
        return np.add.reduceat(total, self.starts) / np.maximum(np.add.reduceat(count, self.starts), 1)

    def worst(self, means: np.ndarray) -> np.ndarray:
        """Each text's passage of highest mean, -1 for a text without words."""
        best = np.full(len(self.bounds) - 1, -1)
        full = np.flatnonzero(np.diff(self.bounds))
        if len(full):
            owner = np.repeat(np.arange(len(best)), np.diff(self.bounds))
            order = np.lexsort((means, owner))
            best[full] = order[self.bounds[full + 1] - 1]
        return best


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax together; returns the weight of every slot and the bias.

    With two classes the softmax of a mean embedding m is a sigmoid of
    m(w1 - w0) + b, so for scoring each embedding folds into one number.
    """
    passages, slots = Passages(texts), 1 << SLOTS
    if not len(passages.starts) or toxic.min() == toxic.max():
        return np.zeros(slots, np.float32), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    # First embedding entry: how much more often a gram's texts are toxic, shrunk for rare grams.
    owner = np.repeat(np.arange(len(texts)), np.diff(passages.bounds))
    owner = np.repeat(owner, passages.ends - passages.starts)
    seen = np.zeros((2, slots))
    for slot, within in passages.grams():
        pairs = np.unique(owner[within].astype(np.int64) << SLOTS | slot[within])
        for label in (0, 1):
            seen[label] += np.bincount(pairs[toxic[pairs >> SLOTS] == label] & (slots - 1), minlength=slots)
    share = np.array([1 - toxic.mean(), toxic.mean()])
    odds = np.log((seen[1] + 4 * share[1]) / (seen[0] + 4 * share[0])) - np.log(share[1] / share[0])
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.01, (slots, SIZE)).astype(np.float32)
    vectors[:, 0] = odds
    softmax, bias = rng.normal(0, 0.1, SIZE).astype(np.float32), -4.0
    softmax[0] = 10.0
    state = [[0.0, 0.0] for _ in range(3)]

    def adam(i: int, gradient, rate: float, step: int):
        state[i][0] = 0.9 * state[i][0] + 0.1 * gradient
        state[i][1] = 0.99 * state[i][1] + 0.01 * gradient ** 2
        return rate * (state[i][0] / (1 - 0.9 ** step)) / (np.sqrt(state[i][1] / (1 - 0.99 ** step)) + 1e-8)

    balance = np.where(toxic == 1, 0.5 / share[1], 0.5 / share[0])
    for step in range(1, steps + 1):
        if step % 10 == 1:  # each text is judged by its worst passage so far
            worst = passages.worst(passages.means(vectors @ softmax))
            text = np.flatnonzero(worst >= 0)
            inside = np.zeros(passages.size + 1, np.int32)
            np.add.at(inside, passages.starts[worst[text]], 1)
            np.add.at(inside, passages.ends[worst[text]], -1)
            inside = np.cumsum(inside[:-1]) > 0
            chosen = [(slot[within & inside], owner[within & inside]) for slot, within in passages.grams()]
            slot, of = (np.concatenate(x) for x in zip(*chosen))
            count = np.maximum(np.bincount(of, minlength=len(texts)), 1)
        mean = np.stack([np.bincount(of, vectors[slot, k], len(texts)) for k in range(SIZE)], 1) / count[:, None]
        error = (_sigmoid(mean @ softmax + bias) - toxic) * balance / len(texts)
        back = (error / count)[of]
        pull = np.bincount(slot, back, slots)
        softmax_gradient = error @ mean
        vectors -= adam(0, pull[:, None] * softmax + 1e-7 * vectors, 0.02, step).astype(np.float32)
        softmax -= adam(1, softmax_gradient, 0.3, step).astype(np.float32)
        bias -= float(adam(2, error.sum(), 0.1, step))
    return (vectors @ softmax).astype(np.float32), float(bias)


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``rows`` texts of each label, picked by a hash of their ids.

    Labels other than 0 and 1 and null ids are left out. Without labels every text scores 0.5.
    """
    picked = None
    for label in (0, 1):
        some = (labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull())
                .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        picked = some if picked is None else picked.union(some)
    sample = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text", "toxic").collect())
    if not sample:
        return np.zeros(1 << SLOTS, np.float32), 0.0
    sample.sort(key=lambda row: (row.doc_id, row.text))
    return train([row.text for row in sample], np.array([row.toxic for row in sample], np.int64))


def score(df: DataFrame, text: str, model: tuple[np.ndarray, float], out: str = "toxicity") -> DataFrame:
    """Add ``out``: how likely each whole text is toxic, 0 to 1.

    Null, empty and wordless texts score as an average passage without any known gram.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        weight, bias = shared.value

        def scores(values):
            passages = Passages(values.to_pylist())
            means = passages.means(weight)
            worst = passages.worst(means)
            return [_sigmoid(np.where(worst >= 0, np.append(means, 0)[worst], 0).astype(float) + bias)]
        return scores

    return add_columns(df, text, prepare, f"{out} double")


def held_out() -> F.Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the labels of the held-out fifth."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    model = learn(documents, read_documents(spark, folder, "labels").where(~held_out()))
    return (score(documents, "text", model, "score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))

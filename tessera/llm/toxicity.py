"""Toxicity of texts by a small convolutional network, trained with numpy.

A word's embedding is the sum of hashed embeddings of the word and of its
beginnings. Filters over one, two and three neighbouring words give their
largest response in the text, and a logistic unit weighs these.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow import utf8
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

REJECT_FROM = 0.3
TRAINING_ROWS = 3000
BUCKETS = 1 << 17
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 12
BEGINNINGS = (4, 6)
EPOCHS = 10
BATCH = 32
KEPT_WORDS = 150_000
# Logits are counted in steps of a hundredth.
STEPS = 100
# The common cut weighs as much as this many toxic texts of a language.
COMMON_TEXTS = 20
# Characters other than letters, digits and bytes of longer UTF-8 characters part words.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def buckets_of(word: bytes) -> list[int]:
    """Embedding rows of a word: its own and those of its beginnings."""
    parts = [word, *(word[:n] + b"*" for n in BEGINNINGS)]
    return [xxhash.xxh64_intdigest(p) % BUCKETS for p in parts]


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


@dataclass
class Model:
    """Weights of the network, and what tells languages apart.

    ``languages`` maps frequent words to one log frequency for each of the
    ``spoken`` languages.
    """

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float
    languages: dict[bytes, np.ndarray]
    spoken: int


class Scorer:
    """Scores texts with each word's share of all filters computed once."""

    def __init__(self, model: Model):
        self._model = model
        self._mix = np.concatenate([model.filters[w][j] for w in WIDTHS for j in range(w)], axis=1)
        self._nothing = np.zeros(model.spoken, dtype=np.float32)
        self._start()

    def _start(self) -> None:
        self._row: dict[bytes, int] = {}
        self._shares = np.zeros((1024, self._mix.shape[1] + len(self._nothing)), dtype=np.float32)

    def _learn(self, words: list[bytes]) -> None:
        rows = np.array([buckets_of(w) for w in words])
        shares = self._model.embeddings[rows].sum(axis=1) @ self._mix
        spoken = np.array([self._model.languages.get(w, self._nothing) for w in words])
        first = len(self._row)
        while first + len(words) > len(self._shares):
            self._shares = np.concatenate([self._shares, np.zeros_like(self._shares)])
        self._shares[first:first + len(words)] = np.concatenate([shares, spoken], axis=1)
        self._row.update(zip(words, range(first, first + len(words))))

    def raw(self, text: bytes) -> tuple[float, int]:
        """Logit before calibration, and the language the words are most like."""
        words = words_of(text)
        top = np.full(len(WIDTHS) * FILTERS, -np.inf, dtype=np.float32)
        spoken = self._nothing.copy()
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000 + max(WIDTHS) - 1]
            if len(self._row) > KEPT_WORDS:
                self._start()
            missing = [w for w in dict.fromkeys(part) if w not in self._row]
            if missing:
                self._learn(missing)
            shares = self._shares[[self._row[w] for w in part]]
            spoken += shares[:50_000, self._mix.shape[1]:].sum(axis=0)
            column = 0
            for k, width in enumerate(WIDTHS):
                total = np.zeros((len(part), FILTERS), dtype=np.float32)
                for j in range(width):
                    total[:len(part) - j] += shares[j:, column:column + FILTERS]
                    column += FILTERS
                span = slice(k * FILTERS, (k + 1) * FILTERS)
                top[span] = np.maximum(top[span], total.max(axis=0))
        pooled = np.maximum(top, 0)
        return float(pooled @ self._model.output + self._model.bias), int(spoken.argmax())


def fit(texts: list[bytes], toxic: np.ndarray, languages: list[str],
        seed: int = 7) -> tuple[Model, np.ndarray]:
    """Train on four fifths of the rows; return the model and which rows it learned from.

    The rest is left for calibration. Languages are only used to learn what
    texts of each look like.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    kept = order[len(order) // 5:]
    frequent, names = _language_words(texts, languages)
    model = Model(rng.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32),
                  {w: rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
                  rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
                  0.0, frequent, len(names))
    known: dict[bytes, list[int]] = {}
    rows = []
    for text in texts:
        words = words_of(text) or [b""]
        for w in words:
            if w not in known:
                known[w] = buckets_of(w)
        rows.append(np.array([known[w] for w in words], dtype=np.int32))
    _train(model, rows, toxic, kept, rng)
    return model, kept


def _train(model: Model, rows: list[np.ndarray], toxic: np.ndarray, kept: np.ndarray, rng) -> None:
    """Stochastic gradient descent with Adagrad steps.

    Only the places that won the pooling get a gradient.
    """
    seen = {"e": np.full((BUCKETS, 1), 1e-2, np.float32), "o": np.full_like(model.output, 1e-2), "b": 1e-2}
    seen |= {w: np.full_like(f, 1e-2) for w, f in model.filters.items()}
    for epoch in range(EPOCHS):
        rate = 0.1 / (1 + epoch / 4)
        for batch in np.array_split(rng.permutation(kept), max(1, len(kept) // BATCH)):
            slopes = {w: np.zeros_like(f) for w, f in model.filters.items()}
            output, bias, places, steps = np.zeros_like(model.output), 0.0, [], []
            for i in batch:
                x = model.embeddings[rows[i]].sum(axis=1)
                top, won = [], []
                for w in WIDTHS:
                    total = np.zeros((len(x), FILTERS), dtype=np.float32)
                    for j in range(min(w, len(x))):
                        total[:len(x) - j] += x[j:] @ model.filters[w][j]
                    won.append(total.argmax(axis=0))
                    top.append(total[won[-1], np.arange(FILTERS)])
                pooled = np.maximum(np.concatenate(top), 0)
                wrong = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - toxic[i]
                output += wrong * pooled
                bias += wrong
                back = (wrong * model.output * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
                for k, w in enumerate(WIDTHS):
                    for j in range(w):
                        f = np.flatnonzero((won[k] + j < len(x)) & (back[k] != 0))
                        at = won[k][f] + j
                        slopes[w][j][:, f] += (x[at] * back[k][f, None]).T
                        places.append(rows[i][at])
                        steps.append(model.filters[w][j][:, f].T * back[k][f, None])
            for name, value, slope in [*((w, model.filters[w], slopes[w]) for w in WIDTHS),
                                       ("o", model.output, output)]:
                seen[name] += slope ** 2
                value -= rate * slope / np.sqrt(seen[name])
            seen["b"] += bias ** 2
            model.bias -= float(rate * bias / np.sqrt(seen["b"]))
            where = np.concatenate(places)
            step = np.repeat(np.concatenate(steps), where.shape[1], axis=0)
            touched, slot = np.unique(where.ravel(), return_inverse=True)
            slope = np.zeros((len(touched), SIZE), dtype=np.float32)
            np.add.at(slope, slot, step)
            seen["e"][touched] += (slope ** 2).mean(axis=1, keepdims=True)
            model.embeddings[touched] -= rate * slope / np.sqrt(seen["e"][touched])


def _language_words(texts: list[bytes], languages: list[str]):
    """Log frequencies, by language, of the words most often used in each."""
    names = sorted(set(languages)) or [""]
    counts = [dict() for _ in names]
    for text, language in zip(texts, languages):
        count = counts[names.index(language)]
        for word in words_of(text):
            count[word] = count.get(word, 0) + 1
    frequent = {w for c in counts for w in sorted(c, key=c.get, reverse=True)[:200]}
    totals = [sum(c.values()) + len(frequent) for c in counts]
    table = {w: np.log([(c.get(w, 0) + 1) / t for c, t in zip(counts, totals)]) for w in frequent}
    return {w: (v - v.mean()).astype(np.float32) for w, v in table.items()}, names


def language_cuts(logits: DataFrame, labels: DataFrame, spoken: int) -> np.ndarray:
    """The logit from which texts of each language are rejected.

    It is where the F1 measure of the labelled texts in ``logits`` is best. The fewer
    toxic ones a language has, the closer its cut is to the one that is best over all
    languages. ``labels`` (``doc_id, toxic, weight``) says how many labelled texts each
    one stands for. Only counts of logits, in steps of 1 / ``STEPS``, are gathered.
    """
    step = F.round(F.greatest(F.least("logit", F.lit(30)), F.lit(-30)) * STEPS).cast("int").alias("step")
    found = logits.join(labels, "doc_id").groupBy("toxic", "language", step).agg(
        F.count(F.lit(1)), F.sum("weight")).collect()
    toxic, spoken_in, steps, rows, weights = np.array(found, dtype=np.float64).reshape(-1, 5).T
    overall = _best_cut(steps / STEPS, toxic, weights)
    cuts = np.full(spoken, overall)
    for language in range(spoken):
        own = spoken_in == language
        known = rows[own & (toxic == 1)].sum()
        cut = _best_cut(steps[own] / STEPS, toxic[own], weights[own]) if known else overall
        cuts[language] = (known * cut + COMMON_TEXTS * overall) / (known + COMMON_TEXTS)
    return cuts


def _best_cut(values: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    if not 0 < toxic.sum() < len(toxic):
        return 0.0
    values, slot = np.unique(-values, return_inverse=True)
    values, hit, weight = -values, np.bincount(slot, toxic * weights), np.bincount(slot, weights)
    f1 = 2 * np.cumsum(hit) / (np.cumsum(weight) + hit.sum())
    best = np.flatnonzero(f1 == f1.max())[-1]
    below = values[best + 1] if best + 1 < len(values) else values[best] - 1
    return float((values[best] + below) / 2)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Model, DataFrame]:
    """Fit the network on at most ``rows`` labelled documents of each class.

    They are drawn by a hash of doc_id, so the same tables give the same model. Also
    returns ``doc_id, toxic, weight`` of the labelled documents that it has not learned
    from; with their weights they have as many toxic ones among them as all labels.
    Labels without a document, or other than 0 and 1, are left out.
    """
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")) \
        .agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    sample = sorted(texts.join(F.broadcast(drawn), "doc_id").collect(), key=lambda r: (r.doc_id, r.text or ""))
    if not sample:
        return Model(np.zeros((BUCKETS, SIZE), np.float32),
                     {w: np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS},
                     np.zeros(len(WIDTHS) * FILTERS, np.float32), -1.0, {}, 1), known.selectExpr("*", "1 as weight")
    toxic = np.array([r.toxic for r in sample], dtype=np.float64)
    model, learned = fit([(r.text or "").encode() for r in sample], toxic, [r.lang for r in sample])
    seen = docs.sparkSession.createDataFrame([(sample[i].doc_id,) for i in learned], "doc_id bigint")
    others = known.join(F.broadcast(seen), "doc_id", "left_anti")
    every, left = ({r.toxic: r["count"] for r in t.groupBy("toxic").count().collect()} for t in (known, others))
    weight = F.when(F.col("toxic") == 1, every.get(1, 0) / left.get(1, 1)).otherwise(every.get(0, 0) / left.get(0, 1))
    return model, others.withColumn("weight", weight)


def rated(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, content, score`` of every document; ``content`` is the 64-bit hash of the text.

    Scores go from 0 to 1; toxic texts have ``REJECT_FROM`` or more. The model learns from
    ``labels`` (``doc_id, toxic``), as ``train`` says. Every text is read once, and what the
    network says is stored, without the text; the labels then set each language's cut. Null
    texts are scored like empty ones. Without any labelled document every text gets the same
    score, below the cut.
    """
    model, labelled = train(docs, labels, rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            raw = [scorer.raw(text) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"),
                 pa.array([v for v, _ in raw], pa.float64()), pa.array([s for _, s in raw], pa.int32())],
                ["doc_id", "content", "logit", "language"])

    texts = docs.select(F.col("doc_id").cast("bigint"), _content(docs).alias("content"), F.col("text").cast("string"))
    logits = stored(texts.mapInArrow(run, "doc_id bigint, content bigint, logit double, language int"),
                    "toxicity_logits")
    cuts = language_cuts(logits.select("doc_id", "logit", "language"), labelled, model.spoken)
    cut = F.element_at(F.array(*map(F.lit, cuts.tolist())), F.col("language") + 1)
    # The cut of every language comes to lie at the same score.
    value = F.greatest(F.least(F.col("logit") - cut + logit(REJECT_FROM), F.lit(30)), F.lit(-30))
    return logits.select("doc_id", "content", (1 / (1 + F.exp(-value))).alias("score"))


def _content(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier scores as toxic.

    Rows that share a doc_id, or have none, are each judged by their own text.
    """
    toxic = rated(docs, labels).where(F.col("score") >= REJECT_FROM) \
        .select(F.col("doc_id").alias("_doc"), F.col("content").alias("_content")).distinct()
    same = docs["doc_id"].cast("bigint").eqNullSafe(toxic["_doc"]) & (_content(docs) == toxic["_content"])
    return docs.join(toxic, same, "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen a quarter of the labels.

    ``held_out`` marks that quarter, for measuring the model.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = rated(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))

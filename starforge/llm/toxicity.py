"""Toxicity scores from a small convolutional text classifier, in numpy.

Words are embedded by two hashes each, so that two words are confused only if
both collide. Filters of several widths slide over a text, the largest answer
of each is kept, and a logistic layer turns them into a score. Thresholds are
set for each language, which is told from the letters of the text itself.

All labelled texts are learned from. In every round each task improves a copy
of the network on its own texts, and the mean of all changes is applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.storage import Workspace
from starforge.llm.words import byte_table, find_words, text_blocks

#: About how many texts one task learns from, and into how many parts it cuts its changes.
TASK_ROWS = 40_000
PARTS = 64
#: About how many documents one task joins with their labels.
JOIN_ROWS = 10_000
#: Size of the bitmap that tells which documents may have a label: for each label, and at most.
MARK_BITS, MAX_BITS = 16, 1 << 27
FOLDS = 5
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
EPOCHS, BATCH, BATCH_WORDS, RATE = 12, 64, 1_000_000, 0.1
#: Steps between the outputs that thresholds are chosen from.
OUTPUT_STEP = 0.01
LETTERS = {"fr": "éèêàçùœ", "es": "ñóíáú¿¡", "de": "äöüß"}
_WORD_BYTES = {*b"0123456789", *range(65, 91), *range(97, 123), *range(0x80, 0x100)}
_WORDS = byte_table(bytes(set(range(256)) - _WORD_BYTES))
#: The bits of a word's hash that its two embeddings are chosen by; no others are stored.
_USED_BITS = np.uint64(BUCKETS - 1 | (BUCKETS - 1) << 32)
_SCORES = "doc_id long, score double, predicted int"


def language_of(text: str) -> str:
    """Language group by accented letters; 'other' for texts with hardly any."""
    head, count = max(((name, sum(map(text.count, letters))) for name, letters in LETTERS.items()), key=lambda x: x[1])
    return head if count * 200 > len(text) else "other"


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """Two embedding rows for each word hash."""
    low = (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)
    return np.stack([low, ((hashes >> np.uint64(32)) & np.uint64(BUCKETS - 1)).astype(np.int32) + BUCKETS])


@dataclass
class Network:
    """Weights of the classifier; `thresholds` are in units of its output."""

    words: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    shifts: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def initial(cls, seed: int = 0) -> Network:
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
        return cls(draw(0.05, 2 * BUCKETS, SIZE), [draw(0.5, w, SIZE, FILTERS) for w in WIDTHS], np.zeros(len(WIDTHS) * FILTERS, np.float32), np.abs(draw(0.3, len(WIDTHS) * FILTERS)), np.zeros(1, np.float32))

    def answers(self, buckets: np.ndarray) -> list[np.ndarray]:
        """Answers of the filters at each word; sequences may span texts."""
        vectors = self.words[buckets[0]] + self.words[buckets[1]]
        out = []
        for filters in self.filters:
            answer = vectors @ filters[0]
            for k in range(1, len(filters)):
                answer[:-k] += vectors[k:] @ filters[k]
            out.append(answer)
        return out

    def pooled(self, answers: list[np.ndarray], first: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest answer of each filter in each text, and optionally where it is (-1: nowhere)."""
        texts = len(first) - 1
        best = np.zeros((texts, len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1, np.int64) if places else None
        for n, (width, answer) in enumerate(zip(WIDTHS, answers, strict=True)):
            part = slice(n * FILTERS, (n + 1) * FILTERS)
            filled = np.flatnonzero(np.diff(first) >= width)
            for i in filled:
                own = answer[first[i] : first[i + 1] - width + 1]
                if places:
                    at = own.argmax(0)
                    where[i, part] = first[i] + at
                    best[i, part] = own[at, np.arange(FILTERS)]
                else:
                    best[i, part] = own.max(0)
            best[filled, part] += self.shifts[part]
        return np.maximum(best, 0), where

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(self.answers(buckets), first)[0] @ self.output + self.bias


@dataclass
class Training:
    """A network, and for each of its weights the sum of squared gradients so far.

    Both embeddings of a word share one such sum for all their components.
    """

    net: Network
    past: Network

    @classmethod
    def initial(cls) -> Training:
        net = Network.initial()
        full = lambda x: np.full(x.shape, 1e-2, np.float32)
        return cls(net, Network(full(net.words[:, :1]), [full(f) for f in net.filters], full(net.shifts), full(net.output), full(net.bias)))

    def _small(self) -> list[np.ndarray]:
        return [x for part in (self.net, self.past) for x in (*part.filters, part.shifts, part.output, part.bias)]

    def table(self) -> np.ndarray:
        """All numbers in rows: one for each embedding, then the other weights."""
        small = np.concatenate([x.ravel() for x in self._small()])
        small = np.pad(small, (0, -len(small) % (SIZE + 1))).reshape(-1, SIZE + 1)
        return np.concatenate([np.hstack([self.net.words, self.past.words]), small])

    def add(self, change: np.ndarray) -> None:
        """Add a change of the whole table."""
        words, rest = change[: len(self.net.words)], change[len(self.net.words) :].ravel()
        self.net.words += words[:, :SIZE]
        self.past.words += words[:, SIZE:]
        for x in self._small():
            x += rest[: x.size].reshape(x.shape)
            rest = rest[x.size :]

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, order: np.ndarray) -> None:
        """Take adaptive gradient steps over texts (word hashes) and labels 0 or 1."""
        net, past = self.net, self.past

        def step(weights, seen, gradient):
            seen += gradient**2
            weights -= RATE * gradient / np.sqrt(seen)

        for batch in mini_batches(order, [len(t) for t in texts]):
            buckets = word_buckets(np.concatenate([texts[i] for i in batch]))
            first = np.cumsum([0, *(len(texts[i]) for i in batch)])
            if not first[-1]:
                continue
            best, where = net.pooled(net.answers(buckets), first, places=True)
            error = ((1 / (1 + np.exp(-(best @ net.output + net.bias))) - labels[batch]) / len(batch)).astype(np.float32)
            back = np.outer(error, net.output) * (best > 0)
            step(net.output, past.output, best.T @ error)
            step(net.bias, past.bias, error.sum())
            step(net.shifts, past.shifts, back.sum(0))
            rows, gradients = [], []
            for n, width in enumerate(WIDTHS):
                text, unit = np.nonzero(back[:, n * FILTERS : (n + 1) * FILTERS])
                at, slope = where[text, n * FILTERS + unit], back[text, n * FILTERS + unit]
                by_unit = np.where(unit[:, None] == np.arange(FILTERS), slope[:, None], 0)
                change = np.zeros_like(net.filters[n])
                for k in range(width):
                    vectors = net.words[buckets[0, at + k]] + net.words[buckets[1, at + k]]
                    change[k] = vectors.T @ by_unit
                    own = net.filters[n][k].T[unit] * slope[:, None]
                    rows += [buckets[0, at + k], buckets[1, at + k]]
                    gradients += [own, own]
                step(net.filters[n], past.filters[n], change)
            rows = np.concatenate(rows)
            if not len(rows):
                continue
            sort = np.argsort(rows, kind="stable")
            touched, begin = np.unique(rows[sort], return_index=True)
            total = np.add.reduceat(np.concatenate(gradients)[sort], begin)
            past.words[touched] += (total**2).sum(1, keepdims=True)
            net.words[touched] -= RATE * total / np.sqrt(past.words[touched])


def mini_batches(order: np.ndarray, sizes: list[int]) -> Iterator[list[int]]:
    """Texts in this order, in batches that are bounded in texts and in words."""
    batch, words = [], 0
    for i in order:
        if batch and (len(batch) == BATCH or words + sizes[i] > BATCH_WORDS):
            yield batch
            batch, words = [], 0
        batch.append(i)
        words += sizes[i]
    if batch:
        yield batch


def best_threshold(logits: np.ndarray, counts: np.ndarray, clean_weight: float) -> float:
    """Output that separates the labels with the best F1 score.

    `counts` has the clean and the toxic texts with each of these distinct outputs.
    """
    order = np.argsort(-logits)
    logits, (clean, toxic) = logits[order], counts[order].T
    found, wrong = np.cumsum(toxic), np.cumsum(clean) * clean_weight
    at = int((2 * found / (found + wrong + toxic.sum())).argmax())
    return float(logits[at] + logits[min(at + 1, len(logits) - 1)]) / 2


def usable_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: every fifth row, by the CRC-32 of its doc_id, is held out."""
    return labels.where(f"toxic IN (0, 1) AND doc_id IS NOT NULL AND crc32(CAST(doc_id AS STRING)) % {FOLDS} != 0")


def possibly_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without most of those that have no row in `labels`, and with all others.

    The labels' doc_ids are marked in a bitmap by hash, at MARK_BITS bits for each label.
    It is small enough for every task, so texts needn't be moved to be left out.
    """
    size = min(MARK_BITS * max(1, labels.count()), MAX_BITS)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(size))
    bucket, position = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).cast("int").alias("position")
    marks = labels.select(bucket, position).groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("marks"))
    marked = F.expr("shiftright(CAST(conv(hex(substring(marks, position div 8 + 1, 1)), 16, 10) AS INT), position % 8) % 2 = 1")
    return docs.select("*", bucket, position).join(F.broadcast(marks), "bucket").where(marked).select(*docs.columns)


def training_texts(docs: DataFrame, labels: DataFrame, parts: int, seed: int = 0) -> DataFrame:
    """(toxic, language, words) of all texts with usable labels, shuffled into `parts` parts.

    Texts move once: the parts that they are joined in are those that are returned.
    """
    usable = usable_labels(labels).select("doc_id", "toxic", F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    texts = possibly_labelled(docs.select("doc_id", "text"), usable).repartition(parts, "doc_id").join(usable.repartition(parts, "doc_id").hint("shuffle_hash"), "doc_id")
    texts = texts.select("draw", F.col("toxic").cast("int"), "text").sortWithinPartitions("draw", "toxic", F.xxhash64("text")).drop("draw")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                found = find_words(data, offsets, _WORDS)
                part = batch.slice(row, len(found.first) - 1)
                groups = [language_of(t.as_py() or "") for t in part.column("text")]
                words = pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array((found.hashes & _USED_BITS).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(groups, pa.string()), words], ["toxic", "language", "words"])

    return texts.mapInArrow(hashed, "toxic int, language string, words array<long>")


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Word hashes of each text of a batch."""
    words = batch.column("words")
    first, hashes = words.offsets.to_numpy(), words.values.to_numpy().view(np.uint64)
    return [hashes[a:b] for a, b in zip(first, first[1:], strict=False)]


def packed(change: np.ndarray) -> bytes:
    """A change to be sent: half floats with six significant bits, their upper and lower bytes apart."""
    bits = (np.clip(change, -60_000, 60_000).astype("<f2").view(np.uint16) + 16) & 0xFFE0
    return zstandard.compress(np.stack([bits >> 8, bits & 0xFF]).astype(np.uint8).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    upper, lower = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(2, -1).astype(np.uint16)
    return (upper << 8 | lower).view("<f2").astype(np.float32).reshape(-1, SIZE + 1)


def mean_change(table: pa.Table) -> pa.Table:
    """Mean of the tasks' changes to one part; each row's over the tasks that changed it."""
    total, tasks = 0, 0
    for value in table["change"]:
        change = unpacked(value.as_py())
        total, tasks = total + change, tasks + change.any(1, keepdims=True)
    mean = (total / np.maximum(tasks, 1)).astype(np.float32)
    return pa.table({"part": table["part"][:1], "change": pa.array([mean.tobytes()], pa.binary())})


def train(texts: DataFrame) -> Network:
    """Fit a network to texts (toxic, words) in rounds over all of them."""
    training = Training.initial()
    for number in range(EPOCHS):
        shared = texts.sparkSession.sparkContext.broadcast(training)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            own, random = deepcopy(shared.value), np.random.default_rng(number)
            for batch in batches:
                own.learn(_texts(batch), batch.column("toxic").to_numpy(), random.permutation(batch.num_rows))
            parts = np.array_split(own.table() - shared.value.table(), PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([packed(p) for p in parts], pa.binary())], ["part", "change"])

        changes = texts.select("toxic", "words").mapInArrow(learn, "part int, change binary")
        means = changes.groupBy("part").applyInArrow(mean_change, "part int, change binary").toArrow().sort_by("part")
        training.add(np.concatenate([np.frombuffer(c.as_py(), np.float32) for c in means["change"]]).reshape(-1, SIZE + 1))
        shared.destroy()
    return training.net


def count_outputs(texts: DataFrame, net: Network) -> pa.Table:
    """How many texts of each language and label have each output, in steps of OUTPUT_STEP."""
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [shared.value.logits(word_buckets(t), np.array([0, len(t)]))[0] for t in _texts(batch)]
            steps = np.round(np.clip(np.array(logits, float), -500, 500) / OUTPUT_STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("language"), batch.column("toxic"), pa.array(steps)], ["language", "toxic", "step"])

    outputs = texts.mapInArrow(answer, "language string, toxic int, step long")
    return outputs.groupBy("language", "step").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow()


def fit_toxicity(docs: DataFrame, labels: DataFrame, task_rows: int = TASK_ROWS) -> Network:
    """Train on all texts with usable labels and set the thresholds.

    Both come from all of these texts. A task learns from about `task_rows` of
    them. Without labels of both kinds the network answers the same for every text.
    """
    tasks = 1 + usable_labels(labels).count() // task_rows
    parts = max(tasks, 1 + docs.count() // JOIN_ROWS)
    texts = Workspace(docs.sparkSession).store(training_texts(docs, labels, parts), "texts")
    if texts.select("toxic").distinct().count() < 2:
        net = Network.initial()
        net.output[:] = 0
        net.thresholds = {"": 1.0}
        return net
    net = train(texts.coalesce(tasks))
    outputs = count_outputs(texts, net).to_pandas()

    def threshold(chosen) -> float:
        sums = chosen.groupby("step")[["clean", "toxic"]].sum()
        return best_threshold(sums.index.to_numpy() * OUTPUT_STEP, sums.to_numpy(), 1.0)

    net.thresholds[""] = threshold(outputs)
    for language, own in outputs.groupby("language"):
        if min(own["clean"].sum(), own["toxic"].sum()) >= 30:
            net.thresholds[language] = threshold(own)
    return net


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs` (doc_id, text).

    Scores run from 0 to 1, and from 0.5 on a text counts as toxic. Only the
    text matters; a null or empty one gets the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            logits = [np.zeros(0, np.float32)]
            for _, data, offsets in text_blocks(batch.column("text")):
                words = find_words(data, offsets, _WORDS)
                logits.append(net.logits(word_buckets(words.hashes), words.first))
            common = net.thresholds[""]
            limits = np.array([net.thresholds.get(language_of(t.as_py() or ""), common) for t in batch.column("text")], float)
            margin = np.clip(np.concatenate(logits) - limits, -500, 500)
            scores = 1 / (1 + np.exp(-margin))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, _SCORES)

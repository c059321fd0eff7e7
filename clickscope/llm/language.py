"""Language identification by character models with interpolated Kneser-Ney smoothing.

One model per language gives the probability of a character after the three
before it. All models share sorted arrays of n-gram hashes with one column of
log probabilities per language, so a text is scored for all languages at once.
Models too large to hold in memory stay in tables, which are joined to the
n-grams of the texts; both ways give the same probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.words import mix, slices
from clickscope.session import store

ORDER = 4
DISCOUNT = 0.75
# Models of up to so many different n-grams times languages are held in memory.
MODEL_CELLS = 4_000_000
# Confidence may be so much sharper or softer than the entropies say.
SHARPNESS = [2.0 ** k for k in range(-2, 12)]
UNKNOWN = "und"
FOUND = ["doc_id", "lang_pred", "score", "rejected"]
JUDGED = ["found", "best", *(f"confidence_{k}" for k in range(len(SHARPNESS)))]

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    if not _letters:
        lower = ((c, chr(c).lower()) for c in range(0x110000) if chr(c).isalpha())
        table = np.zeros(0x110000, np.int64)
        for c, low in lower:
            table[c] = ord(low) if len(low) == 1 else c
        _letters.append(table)
    return _letters[0]


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with single gaps (0) for anything between them, and each one's text.

    Every text begins with ``ORDER - 1`` gaps, so that its first letter has a history.
    """
    texts = column.to_pylist()
    codes = np.frombuffer("".join(t or "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t or "") for t in texts])
    letter = _letter_table()[codes]
    keep = letter > 0
    # A gap stays if a letter of the same text stands before it.
    keep[1:] |= (letter[:-1] > 0) & (text[1:] == text[:-1])
    letter, text = letter[keep], text[keep]
    begins = np.repeat(np.searchsorted(text, np.arange(len(texts))), ORDER - 1)
    return np.insert(letter, begins, 0), np.insert(text, begins, np.repeat(np.arange(len(texts)), ORDER - 1))


def _hash(grams: np.ndarray) -> np.ndarray:
    """Hashes of n-grams given as rows of code points."""
    h = np.full(len(grams), grams.shape[1], np.uint64)
    for k in range(grams.shape[1]):
        h = (h ^ grams[:, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return mix(h)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram that ends within a text, and its text."""
    letter, text = characters(column)
    if len(letter) < ORDER:
        return np.zeros((0, ORDER), np.int64), text[:0]
    grams = np.lib.stride_tricks.sliding_window_view(letter, ORDER)
    inside = text[ORDER - 1:] == text[:len(grams)]
    return grams[inside], text[ORDER - 1:][inside]


def _task_counts(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n), added up within each slice of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang = batch.column("lang").dictionary_encode()
            grams, text = _grams(batch.column("text"))
            number = lang.indices.to_numpy()[text]
            _, first, n = np.unique(_hash(grams) ^ mix(number.astype(np.uint64)), return_index=True, return_counts=True)
            packed = grams[first].astype("<u4").tobytes()
            width = 4 * ORDER
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(number[first])),
                pa.array([packed[k:k + width] for k in range(0, len(packed), width)], pa.binary()), pa.array(n)], ["lang", "gram", "n"])

    return labelled.select("lang", "text").mapInArrow(run, "lang string, gram binary, n bigint")


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, gram, n) over all texts; pairs are added up within a task before the shuffle."""
    return _task_counts(labelled).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Scale:
    """What entropies under several languages say about a text."""

    def __init__(self, langs: list[str], sharpness: float = 1.0, worst: float = np.inf):
        self.langs, self.sharpness, self.worst = langs, sharpness, worst

    def confidence(self, entropy: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """Share of the best language among all, by entropy."""
        worse = entropy - entropy.min(axis=1, keepdims=True)
        return 1 / np.exp(-(sharpness or self.sharpness) * worse).sum(axis=1)

    def judge(self, entropy: np.ndarray, lang: np.ndarray) -> pa.RecordBatch:
        """Of texts whose language is ``lang``: whether it is found, the best entropy, and the confidence by each sharpness."""
        right = np.array(self.langs, object)[entropy.argmin(axis=1)] == lang
        columns = [right.astype(float), entropy.min(axis=1), *(self.confidence(entropy, k) for k in SHARPNESS)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in columns], JUDGED)

    def calibrate(self, judged: DataFrame) -> None:
        """Choose the sharpness that makes confidence match accuracy, and the entropy above which a text is rejected."""
        texts = judged.agg(F.count(F.lit(1)).alias("n"), F.sum("found").alias("found"), F.percentile_approx("best", 0.99, 100_000).alias("high"),
                           F.stddev_pop("best").alias("spread"), *(F.avg(c).alias(c) for c in JUDGED[2:])).first()
        if texts["n"]:
            accuracy = (texts["found"] + 1) / (texts["n"] + 2)
            self.sharpness = min(zip(SHARPNESS, texts[4:]), key=lambda k: abs(k[1] - accuracy))[0]
            self.worst = texts["high"] + 4 * texts["spread"] + 0.1

    def decide(self, doc_id: pa.Array, entropy: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        rejected = (entropy.min(axis=1) > self.worst) | (n == 0)
        lang = np.where(n > 0, np.array(self.langs, object)[entropy.argmin(axis=1)], UNKNOWN)
        score = np.where(n > 0, self.confidence(entropy) / (1 + rejected), 0.0)
        return pa.RecordBatch.from_arrays([doc_id, pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)], FOUND)


class Models(Scale):
    """Smoothed models of several languages in sorted hash arrays."""

    def __init__(self, langs: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts`` has, for each language, n-grams as rows of code points and how often each occurs."""
        super().__init__(langs)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.backoffs: list[tuple[np.ndarray, np.ndarray]] = []
        tables = [counts]
        for _ in range(ORDER - 1):
            # Below the highest order, a gram counts once for each different character before it.
            lower = []
            for grams, _ in tables[0]:
                shorter = grams[:, 1:]
                _, first, n = np.unique(_hash(shorter), return_index=True, return_counts=True)
                lower.append((shorter[first], n))
            tables.insert(0, lower)
        alphabet = len(np.unique(np.concatenate([g[:, 0] for g, _ in tables[0]]))) + 1
        self.floor = -np.log(alphabet)
        for table in tables:
            # Contexts first: what they leave to the shorter history.
            contexts, grams = [_hash(g[:, :-1]) for g, _ in table], [_hash(g) for g, _ in table]
            keys = np.unique(np.concatenate(contexts))
            total, kinds = np.zeros((len(keys), len(langs))), np.zeros((len(keys), len(langs)))
            for k, (_, n) in enumerate(table):
                at = np.searchsorted(keys, contexts[k])
                np.add.at(total[:, k], at, n)
                np.add.at(kinds[:, k], at, 1)
            left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            every, first = np.unique(np.concatenate(grams), return_index=True)
            rows = np.concatenate([g for g, _ in table])[first]
            below = np.exp(self._score(rows[:, 1:])) if self.levels else np.exp(self.floor)
            at = np.searchsorted(keys, _hash(rows[:, :-1]))
            p = left[at] * below
            for k, (_, n) in enumerate(table):
                own = np.searchsorted(every, grams[k])
                p[own, k] += (n - DISCOUNT) / total[at[own], k]
            self.backoffs.append((keys, np.log(left).astype(np.float32)))
            self.levels.append((every, np.log(p).astype(np.float32)))

    def _score(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last character, a column per language."""
        order = grams.shape[1]
        if not order:
            return np.full((len(grams), len(self.langs)), self.floor, np.float32)
        keys, values = self.levels[order - 1]
        at, found = _lookup(keys, _hash(grams))
        scores = values[at]
        if not found.all():
            rest = grams[~found]
            contexts, left = self.backoffs[order - 1]
            at, known = _lookup(contexts, _hash(rest[:, :-1]))
            scores[~found] = np.where(known[:, None], left[at], 0) + self._score(rest[:, 1:])
        return scores

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and its number of characters."""
        grams, text = _grams(column)
        n = np.bincount(text, minlength=len(column))
        # A text's own order doesn't matter, so equal grams are looked up once.
        _, first, same = np.unique(_hash(grams), return_index=True, return_inverse=True)
        scores = self._score(grams[first])[same] if len(grams) else np.zeros((0, len(self.langs)))
        sums = np.stack([np.bincount(text, weights=scores[:, k], minlength=len(column)) for k in range(len(self.langs))], axis=1)
        return -sums / np.maximum(n, 1)[:, None], n


def _shorter(gram: Column, order: int) -> Column:
    return F.substring(gram, 5, 4 * (order - 1))


def _context(gram: Column, order: int) -> Column:
    return F.substring(gram, 1, 4 * (order - 1))


class StoredModels(Scale):
    """The same models in tables: for each order, counts by n-gram and by context, with an entry per language."""

    def __init__(self, langs: list[str], counts: DataFrame):
        super().__init__(langs)
        number = F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int") - 1
        counts = counts.select(number.alias("lang"), "gram", "n")
        self.levels: list[tuple[DataFrame, DataFrame]] = []
        for order in range(ORDER, 0, -1):
            if order < ORDER:
                # Below the highest order, a gram counts once for each different character before it.
                counts = store(counts.groupBy("lang", _shorter(F.col("gram"), order + 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")), "grams")
            grams = counts.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("own"))
            contexts = (counts.groupBy("lang", _context(F.col("gram"), order).alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
                        .groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("lang", F.struct("total", "kinds")))).alias("after")))
            self.levels.insert(0, (store(grams, "gram-counts"), store(contexts, "context-counts")))
        self.alphabet = self.levels[0][0].count() + 1

    def _probabilities(self, wanted: DataFrame, order: int = ORDER) -> DataFrame:
        """(gram, p): the probability of each gram's last character under every language."""
        grams, contexts = self.levels[order - 1]
        rows = wanted.select("gram", _shorter(F.col("gram"), order).alias("shorter"), _context(F.col("gram"), order).alias("context"))
        if order > 1:
            below = self._probabilities(rows.select(F.col("shorter").alias("gram")).distinct(), order - 1)
            rows = rows.join(below.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        else:
            rows = rows.withColumn("below", F.array_repeat(F.lit(1 / self.alphabet), len(self.langs)))
        rows = rows.join(grams, "gram", "left").join(contexts, "context", "left")

        def interpolated(below: Column, lang: Column) -> Column:
            after, own = F.try_element_at("after", lang), F.coalesce(F.try_element_at("own", lang), F.lit(0))
            return F.coalesce((F.greatest(own - F.lit(DISCOUNT), F.lit(0.0)) + DISCOUNT * after["kinds"] * below) / after["total"], below)

        return store(rows.select("gram", F.transform("below", interpolated).alias("p")), "probabilities")

    def entropies(self, texts: DataFrame) -> DataFrame:
        """(key, n, entropy) of the texts (key, text) that have letters; texts with the same key must be equal."""
        grams = store(_task_counts(texts.select(F.col("key").alias("lang"), "text")).withColumnRenamed("lang", "key"), "text-grams")
        scored = grams.join(self._probabilities(grams.select("gram").distinct()), "gram")
        sums = [F.sum(-F.col("n") * F.log(F.get("p", F.lit(k)))).alias(f"s{k}") for k in range(len(self.langs))]
        # Equal texts add to both sums alike.
        return scored.groupBy("key").agg(F.sum("n").alias("n"), *sums).select(
            "key", "n", F.array(*(F.col(f"s{k}") / F.col("n") for k in range(len(self.langs)))).alias("entropy"))


def _calibrated(models: Models | StoredModels, labelled: DataFrame) -> Models | StoredModels:
    """Calibrate on every labelled text that has a letter."""
    schema = ", ".join(f"{c} double" for c in JUDGED)
    if isinstance(models, StoredModels):
        scale = Scale(models.langs)
        keyed = labelled.withColumn("key", F.sha2("text", 256))

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entropy = batch.column("entropy").flatten().to_numpy().reshape(-1, len(scale.langs))
                yield scale.judge(entropy, np.array(batch.column("lang").to_pylist(), object))

        models.calibrate(keyed.select("key", "lang").join(models.entropies(keyed), "key").select("lang", "entropy").mapInArrow(judge, schema))
        return models
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            entropy, n = shared.value.entropies(batch.column("text"))
            yield shared.value.judge(entropy[n > 0], np.array(batch.column("lang").to_pylist(), object)[n > 0])

    models.calibrate(labelled.select("text", "lang").mapInArrow(run, schema))
    return models


def learn(labelled: DataFrame) -> Models | StoredModels | None:
    """Models of all languages in ``labelled`` (text, lang); None if there is nothing to learn from."""
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = store(count_grams(labelled), "grams")
    langs = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not langs:
        return None
    if counts.select("gram").distinct().count() * len(langs) > MODEL_CELLS:
        return _calibrated(StoredModels(langs, counts), labelled)
    table = counts.toArrow()
    lang = np.array(table.column("lang").to_pylist(), object)
    grams = np.frombuffer(b"".join(table.column("gram").to_pylist()), "<u4").reshape(-1, ORDER).astype(np.int64)
    n = table.column("n").to_numpy()
    models = Models(langs, [(grams[lang == x], n[lang == x]) for x in langs])
    return _calibrated(models, labelled)


def identify(docs: DataFrame, models: Models | StoredModels | None) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row of ``docs`` (doc_id, text).

    The language is the one whose model needs the fewest bits per character;
    ``score`` (0 to 1) is the confidence in it. A text that even this model finds
    stranger than the texts it was learned from is ``rejected``, and its score is halved.
    Texts without a letter, null and empty ones too, are ``und`` with score 0,
    as is everything if no language was learned.
    """
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if isinstance(models, StoredModels):
        scale, none = Scale(models.langs, models.sharpness, models.worst), F.array_repeat(F.lit(0.0), len(models.langs))

        def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entropy = batch.column("entropy").flatten().to_numpy().reshape(-1, len(scale.langs))
                yield scale.decide(batch.column("doc_id"), entropy, batch.column("n").to_numpy())

        keyed = docs.withColumn("key", F.sha2(F.coalesce("text", F.lit("")), 256))
        found = keyed.select("doc_id", "key").join(models.entropies(keyed), "key", "left")
        return found.select("doc_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("entropy", none).alias("entropy")).mapInArrow(decide, schema)

    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if shared.value:
                yield shared.value.decide(batch.column("doc_id"), *shared.value.entropies(batch.column("text")))
            else:
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array(np.ones(n, bool))], FOUND)

    return docs.mapInArrow(run, schema)

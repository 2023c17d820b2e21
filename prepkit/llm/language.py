"""Language identification by a sparse linear model on character n-grams.

Texts are lower-cased and their runs of one to three characters hashed into a fixed number of
features, weighted by TF-IDF. Document frequencies come from every row to learn from. The model,
a multinomial logistic regression, is fitted on the driver to a bounded sample of these rows: at
most about ``SAMPLE_PER_LANGUAGE`` of each language, chosen by a hash of the id. It learns one
example at a time with the follow-the-regularised-leader rule under an elastic net, which leaves
most weights at zero. A fifth of the sample is kept aside to fit the temperature that makes the
scores match how often the model is right.

Defined results: a null text or one without a letter is ``und`` with score 0; repeated rows get
equal answers; rows without a language are predicted but not learned from; an empty table gives
an empty table. Without any row to learn from, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.sources.tables import read_table

FEATURES = 1 << 15
SAMPLE_PER_LANGUAGE = 1000
PASSES = 3
LEARNING_RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.001
UNDETERMINED = "und"
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, counts) of the hashed runs of one to three characters of a whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    counts, mixed = np.zeros(FEATURES, np.int64), np.zeros(len(codes), np.uint32)
    for n, multiplier in enumerate(MULTIPLIERS[: len(codes)]):
        mixed = (mixed[: len(codes) - n] ^ codes[n:]) * multiplier
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed % FEATURES, minlength=FEATURES)
    found = np.nonzero(counts)[0]
    return found.astype(np.int32), counts[found]


def weigh(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of unit length, with the logarithm of the term counts."""
    x = (1 + np.log(counts)) * idf[found]
    return x / max(np.sqrt(x @ x), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found, counts = ngram_counts(text)
        p = softmax(weigh(found, counts, self.idf) @ self.weights[found] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Texts that hold each feature, over all rows: each task counts, Spark adds up."""
    def run(batches):
        held = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                for text in batch.column(0).slice(first, 256).to_pylist():
                    held[ngram_counts(text)[0]] += 1
        found = np.nonzero(held)[0]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(held[found])], ["feature", "n"])

    held = np.zeros(FEATURES)
    for row in texts.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        held[row["feature"]] = row["n"]
    return held


def fit_weights(examples: list[tuple[int, np.ndarray, np.ndarray]], languages: int, seed: int = 0) -> np.ndarray:
    """Weights (feature, language) after a few passes of follow-the-regularised-leader."""
    z, n = np.zeros((FEATURES, languages)), np.zeros((FEATURES, languages))

    def weights(z, n):
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / LEARNING_RATE + L2), 0.0)

    rng = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in rng.permutation(len(examples)):
            label, found, x = examples[i]
            w = weights(z[found], n[found])
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[found] + gradient**2
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(n[found])) / LEARNING_RATE * w
            n[found] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the right labels are most likely."""
    candidates = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages named in ``docs``, from the rows where ``learn`` holds."""
    rows = docs.filter(learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(FEATURES))
    held = document_frequencies(rows.select("text"))
    idf = np.log((1 + sum(sizes.values())) / (1 + held)) + 1

    def run(batches):
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            found = [ngram_counts(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array([f.tobytes() for f, _ in found], pa.binary()),
                 pa.array([c.tobytes() for _, c in found], pa.binary())], ["lang", "found", "counts"])

    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    drawn = rows.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 32)) < share * float(1 << 32))
    languages, examples = sorted(sizes), []
    for r in drawn.select("text", "lang").mapInArrow(run, "lang string, found binary, counts binary").collect():
        found = np.frombuffer(r["found"], np.int32)
        examples.append((languages.index(r["lang"]), found, weigh(found, np.frombuffer(r["counts"], np.int64), idf)))
    examples.sort(key=lambda e: (e[0], len(e[1]), e[2].sum()))
    aside, rest = examples[::5], [e for i, e in enumerate(examples) if i % 5] or examples
    weights = fit_weights(rest, len(languages))
    scores = np.array([x @ weights[found] for _, found, x in aside]).reshape(-1, len(languages))
    return LanguageModel(languages, weights, idf, fit_temperature(scores, np.array([e[0] for e in aside], int)))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_name: str = "lang_pred",
                      score_name: str = "score") -> DataFrame:
    """``docs`` with the language and its score. The model has a fixed size, whatever it was fitted on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict(F.col(text_col))) \
        .withColumns({lang_name: F.col("_found.lang_pred"), score_name: F.col("_found.score")}).drop("_found")


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the rows, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, with a quarter held out to measure accuracy."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs, ~held_out())
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language the model, fitted on ``docs`` itself, can tell."""
    found = predict_languages(docs, fit_languages(docs, ~held_out()), "text", "_lang", "_score")
    return found.filter((F.col("_lang") != UNDETERMINED) & (F.col("_score") >= min_score)).select(*docs.columns)

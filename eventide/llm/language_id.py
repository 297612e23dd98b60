"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are weighted by TF-IDF over hashed runs of one to three characters. The weights come
from follow-the-regularised-leader updates with an elastic-net penalty, which leaves most
n-grams without one, and a temperature fitted on held-back training rows turns scores into
probabilities. Document frequencies cover every training text; the regression is fitted on a
sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.work import texts_of
from eventide.shipping import ship_with_tasks

BITS = 15  # of the feature hash
ORDERS = (1, 2, 3)
CALIBRATION_SHARE = 5  # every fifth sampled row calibrates
SCALE = 20.0  # sum of a text's TF-IDF weights
UNKNOWN = "und"
BLOCK_CHARS = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def feature_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: number of the first text, features (one row for each order), text offsets.

    The characters are in lower case, runs of anything but letters count as one space, and a
    text begins with a space, so that n-grams see where words begin and end.
    """
    ends = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy().astype(np.int64) + 1)
    first = done = 0
    while first < len(column):
        last = min(int(np.searchsorted(ends, done + BLOCK_CHARS)) + 1, len(column))
        # Only the block's texts become Python strings: a batch may hold far more text than a block.
        some = [" " + (t or "").lower() for t in column[first:last].to_pylist()]
        offsets = np.cumsum([0, *map(len, some)])
        chars = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _is_letter(chars)
        chars = np.where(letter, chars, np.uint32(32))
        keep = letter | np.r_[True, letter[:-1]]
        keep[offsets[:-1]] = True
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        yield first, _features(chars[keep]), offsets
        first, done = last, int(ends[last - 1])


_letters: list[np.ndarray] = []


def _is_letter(chars: np.ndarray) -> np.ndarray:
    if not _letters:  # once per worker
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0][chars]


def _features(chars: np.ndarray) -> np.ndarray:
    """Feature of the n-gram that ends at each character, for every order."""
    found, value = np.zeros((len(ORDERS), len(chars)), dtype=np.int32), np.zeros(len(chars), dtype=np.uint32)
    for k in range(len(ORDERS)):
        value[k:] += chars[: len(chars) - k] * _FACTORS[k]
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * k)
        found[k] = mixed >> np.uint32(32 - BITS)
    return found


@dataclass
class LanguageModel:
    """Weights by feature and language, document-frequency weights and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of every language for each text, and whether the text has a letter."""
        scores, lettered = np.zeros((len(column), len(self.languages))), np.zeros(len(column), dtype=bool)
        tables = [self.idf, *(self.idf[:, None] * self.weights).T.astype(np.float32)]
        for first, features, offsets in feature_blocks(column):
            n = len(offsets) - 1
            # A text of no letter has only the space it begins with.
            lettered[first : first + n] = np.diff(offsets) > 1
            sums = [sum(np.add.reduceat(t[row], offsets[:-1]).astype(np.float64) for row in features) for t in tables]
            scores[first : first + n] = SCALE * np.stack(sums[1:], axis=1) / sums[0][:, None] + self.bias
        return scores, lettered

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return _softmax(scores / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each feature, over all rows, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            for _, features, offsets in feature_blocks(batch.column(0)):
                for a, z in zip(offsets[:-1], offsets[1:]):
                    seen = np.zeros(1 << BITS, dtype=bool)
                    seen[features[:, a:z]] = True
                    held += seen
                    n += 1
        used = np.flatnonzero(held)
        rows = np.r_[-1, used], np.r_[n, held[used]]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["feature", "n"])

    held = np.zeros(1 << BITS)
    total = 0
    for r in texts.mapInArrow(count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        if r["feature"] < 0:
            total = r["n"]
        else:
            held[r["feature"]] = r["n"]
    return held, total


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int, passes: int = 3,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 1e-3,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases from sparse rows of (features, values, language).

    Each weight follows the regularised leader of all gradients so far: it is zero until
    their sum outgrows the ``l1`` penalty.
    """
    z, n = np.zeros((1 + (1 << BITS), n_languages)), np.zeros((1 + (1 << BITS), n_languages))

    def weights(at):
        lead = z[at]
        return np.where(np.abs(lead) > l1, -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features, values, language = rows[i]
            at, x = np.r_[features, 1 << BITS], np.r_[values, 0.1]  # the last feature is the bias
            w = weights(at)
            error = _softmax(x @ w)
            error[language] -= 1
            gradient = x[:, None] * error
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    w = weights(slice(None))
    return w[:-1], 0.1 * w[-1]


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """Temperature under which the probabilities of held-back rows fit best."""
    if not len(scores):
        return 1.0
    candidates = np.geomspace(0.02, 20, 121)
    rows = np.arange(len(scores))
    loss = [-np.log(np.maximum(_softmax(scores / t)[rows, languages], 1e-12)).mean() for t in candidates]
    return float(candidates[int(np.argmin(loss))])


def train(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Fit a model on ``doc_id, text, lang``; rows without a language are left out.

    Document frequencies are counted over all rows. The regression and the temperature use a
    sample of about ``sample_rows`` rows, spread evenly over the languages; it is all that
    reaches the driver.
    """
    labelled = labelled.where("lang is not null and doc_id is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones(1 << BITS, np.float32), np.zeros((1 << BITS, 0)), np.zeros(0))
    held, total = _document_frequencies(labelled.select("text"))
    idf = (np.log((1 + total) / (1 + held)) + 0.1).astype(np.float32)

    share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample_rows / len(languages) / counts[k])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003)
    sample = labelled.where(draw < share[F.col("lang")]).select("doc_id", "text", "lang")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, offsets in feature_blocks(batch.column(1)):
                rows = []
                for a, z in zip(offsets[:-1], offsets[1:]):
                    at, tf = np.unique(features[:, a:z], return_counts=True)
                    x = tf * idf[at]
                    rows.append((at.astype(np.int32), (SCALE * x / x.sum()).astype(np.float32)))
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + n], batch.column(2)[first : first + n], pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))],
                    ["doc_id", "lang", "features", "values"],
                )

    found = sample.mapInArrow(weigh, "doc_id bigint, lang string, features array<int>, values array<float>").toArrow().sort_by("doc_id")
    number = {k: i for i, k in enumerate(languages)}
    rows = [
        (f.values.to_numpy(), v.values.to_numpy(), number[k.as_py()])
        for f, v, k in zip(found["features"], found["values"], found["lang"])
    ]
    weights, bias = fit_ftrl([r for i, r in enumerate(rows) if i % CALIBRATION_SHARE], len(languages))
    model = LanguageModel(languages, idf, weights, bias)
    rest = rows[::CALIBRATION_SHARE]
    scores = np.array([v @ weights[f] + bias for f, v, _ in rest]).reshape(len(rest), len(languages))
    model.temperature = fit_temperature(scores, np.array([k for _, _, k in rest], dtype=int))
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score``, the score between 0 and 1.

    Null texts and texts without a letter are ``und`` with a score of 0, and so is every text
    if the model knows no language. Rows without an id are left out, other columns of ``docs``
    are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            names, best = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
            if model.languages and n:
                scores, lettered = model.scores(batch.column(1))
                chances = model.probabilities(scores)
                names[lettered] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)[lettered]]
                best[lettered] = chances.max(axis=1)[lettered]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"])

    return texts_of(docs, id_col, text_col).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


ship_with_tasks(__name__)

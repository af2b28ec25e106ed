"""Quality of web documents from their text and from the site that they stand on.

A linear text classifier gives each document a probability of good quality and one of being
toxic. The quality of a site is the mean over its documents, which says little for a site with
few of them. Hierarchical empirical Bayes therefore shrinks each path toward its host and each
host toward the whole corpus, by as much as the spread between sites suggests, and the result
serves as the prior for the site's documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm import textblocks as tb
from tiermart.llm.pieces import letter_runs
from tiermart.llm.storage import stored

#: Hash buckets of the classifier's features.
BUCKETS = 1 << 18
#: Labelled documents per combination of labels that the classifier learns from.
SAMPLE_PER_CLASS = 3000
#: Standard errors by which a feature's frequency must differ between classes to count.
MIN_DEVIATION = 5.0
#: A document is rejected below this quality or above this toxicity.
MIN_QUALITY = 0.5
MAX_TOXICITY = 0.5

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_WORDY = np.array([chr(b).isalnum() for b in range(128)] + [True] * 128) | tb.IS_SPACE


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of each text, and the offsets at which each text's begin.

    Features are the letter runs and punctuation runs that occur, and three shares in steps:
    capitals, symbols and repeated words.
    """
    starts, ends, firsts = letter_runs(data, offsets)
    n = len(offsets) - 1
    runs = tb.span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    values, at = tb.distinct_per_text(runs, owner, n)

    def share(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])[offsets]
        return np.diff(total) / np.maximum(np.diff(offsets), 1)

    repeated = 1 - np.diff(at) / np.maximum(np.diff(firsts), 1)
    steps = [np.searchsorted([0.01, 0.05, 0.1, 0.2, 0.4, 0.6], share(_UPPER[data])), np.searchsorted([0.02, 0.04, 0.08, 0.15, 0.3], share(~_WORDY[data])), np.searchsorted([0.3, 0.6, 0.8, 0.9, 0.95], repeated)]
    shape = np.stack([10 * k + s for k, s in enumerate(steps)], axis=1).astype(np.int64)
    words = 32 + (values >> np.uint64(8)).astype(np.int64) % (BUCKETS - 32)
    buckets = np.insert(words, np.repeat(at[:-1], shape.shape[1]), shape.ravel())
    return buckets, at + shape.shape[1] * np.arange(n + 1)


@dataclass(frozen=True)
class LinearModel:
    """Weights of a logistic regression over the feature buckets, one row per label."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
        scores = [np.add.reduceat(w[buckets], at[:-1]) if len(at) > 1 else np.zeros(0) for w in self.weights]
        return 1 / (1 + np.exp(-np.clip(np.array(scores) + self.bias[:, None], -30, 30)))


def _fit(buckets: np.ndarray, at: np.ndarray, labels: np.ndarray, weight: np.ndarray, rounds: int = 80, penalty: float = 1e-5) -> LinearModel:
    """Logistic regression by full-batch adaptive gradient steps.

    Only features whose frequency differs between the classes by :data:`MIN_DEVIATION` standard
    errors take part: most words are rare, and a model would learn single documents by them.
    """
    n = np.diff(at)
    all_weights, all_bias = [], []
    for y in labels:
        w, b = np.zeros(BUCKETS), float(np.log((weight[y == 1].sum() + 1) / (weight[y == 0].sum() + 1)))
        ones, zeros = max(int((y == 1).sum()), 1), max(int((y == 0).sum()), 1)
        in_ones = np.bincount(buckets, np.repeat(y == 1, n), minlength=BUCKETS)
        in_zeros = np.bincount(buckets, np.repeat(y == 0, n), minlength=BUCKETS)
        common = (in_ones + in_zeros + 1) / (ones + zeros + 2)
        error_size = np.sqrt(common * (1 - common) * (1 / ones + 1 / zeros))
        telling = np.abs(in_ones / ones - in_zeros / zeros) > MIN_DEVIATION * error_size
        square, square_b = np.full(BUCKETS, 1e-8), 1e-8
        for _ in range(rounds if len(y) else 0):
            p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(w[buckets], at[:-1]) + b, -30, 30)))
            error = weight * (p - y) / weight.sum()
            slope = np.bincount(buckets, np.repeat(error, n), minlength=BUCKETS) * telling + penalty * w
            square += slope**2
            square_b += error.sum() ** 2
            w -= 0.3 * slope / np.sqrt(square)
            b -= 0.1 * error.sum() / np.sqrt(square_b)
        all_weights.append(w.astype(np.float32))
        all_bias.append(b)
    return LinearModel(np.array(all_weights), np.array(all_bias))


def _collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in tb.text_blocks(batch, "text"):
            buckets, at = text_features(*tb.utf8(block.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(buckets, pa.int32()))
            yield pa.RecordBatch.from_arrays([block.column("quality"), block.column("toxic"), block.column("stands_for"), lists], names=["quality", "toxic", "stands_for", "buckets"])


def learn_classifier(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> LinearModel:
    """Fit the text classifier to ``labels`` (doc_id, quality 0/1, toxic 0/1) of ``docs``.

    At most ``per_class`` documents of each combination of labels are used, drawn by a hash of
    doc_id and weighted back to the combination's share. Rows with a null are left out. Without
    labels every document gets probability one half.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality"), F.col("toxic").cast("int").alias("toxic")).dropna()
    kinds = Window.partitionBy("quality", "toxic")
    drawn = known.withColumn("place", F.row_number().over(kinds.orderBy(F.xxhash64("doc_id"), "doc_id"))).where(F.col("place") <= per_class)
    sizes = known.groupBy("quality", "toxic").agg(F.count(F.lit(1)).alias("size"))
    sample = drawn.join(sizes, ["quality", "toxic"]).withColumn("stands_for", F.col("size") / F.least("size", F.lit(per_class))).drop("place", "size")
    # The sample has at most 4 * per_class rows of four numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality", "toxic", "stands_for")
    rows = texts.mapInArrow(_collect_features, "quality int, toxic int, stands_for double, buckets array<int>").toArrow()
    if not rows.num_rows:
        return LinearModel(np.zeros((2, BUCKETS), np.float32), np.zeros(2))
    lists = rows.column("buckets").combine_chunks()
    at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    y = np.array([rows.column("quality").to_numpy(), rows.column("toxic").to_numpy()])
    return _fit(lists.flatten().to_numpy(), at, y, rows.column("stands_for").to_numpy())


def _classify(model, sites: list[str]):
    schema = pa.schema([("doc_id", pa.int64()), *((s, pa.string()) for s in sites), ("text_quality", pa.float64()), ("toxicity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.text_blocks(batch, "text"):
                quality, toxicity = model.value.probabilities(*text_features(*tb.utf8(block.column("text"))))
                own = [block.column(c) for c in ["doc_id", *sites]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(quality, pa.float64()), pa.array(toxicity, pa.float64())], schema=schema)

    return run


def _strength(groups: DataFrame, mean: Column) -> float:
    """Documents that the prior of a level is worth, by the method of moments.

    Sites that differ more than chance explains get a weak prior, alike ones a strong one.
    """
    size, share = F.col("n"), F.col("total") / F.col("n")
    row = groups.agg(
        F.sum(size * (share - mean) ** 2).alias("between"), F.sum(mean * (1 - mean)).alias("chance"), F.sum(size).alias("n"), F.sum(mean * (1 - mean) * size).alias("spread")
    ).first()
    if not row["n"]:
        return 1.0
    excess = max(row["between"] - row["chance"], 0.0) / row["n"]
    return float(min(max(row["spread"] / row["n"] / max(excess, 1e-9) - 1, 1.0), 1e6))


def site_priors(scored: DataFrame, host: str, path: str) -> DataFrame:
    """Posterior quality of every host and of every path on it: host, path, host_quality, path_quality.

    ``scored`` has the two site columns and ``text_quality``. A null site is a site of its own.
    """
    paths = stored(scored.groupBy(host, path).agg(F.count(F.lit(1)).alias("n"), F.sum("text_quality").alias("total")), "site-paths")
    hosts = paths.groupBy(host).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    overall = paths.agg((F.sum("total") / F.sum("n")).alias("mean")).first()["mean"]
    mean = F.lit(0.5 if overall is None else overall)
    worth = _strength(hosts, mean)
    hosts = hosts.select(F.col(host).alias("_site"), ((F.col("total") + worth * mean) / (F.col("n") + worth)).alias("host_quality"))
    joined = paths.join(hosts, F.col(host).eqNullSafe(F.col("_site"))).drop("_site")
    worth = _strength(joined, F.col("host_quality"))
    return joined.select(
        host, path, mean.alias("overall_quality"), "host_quality", ((F.col("total") + worth * F.col("host_quality")) / (F.col("n") + worth)).alias("path_quality")
    )


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def judge_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Quality and toxicity of every document of ``docs`` (doc_id, text and the two site columns).

    ``host`` and ``path`` name the columns of the wider and the narrower site. Returns one row
    per input row: doc_id, ``text_quality``, ``toxicity``, ``host_quality``, ``path_quality``,
    ``quality`` (text and site combined) and ``kept``. A null text counts as an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_classifier(docs, labels))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(host).cast("string").alias("_host"), F.col(path).cast("string").alias("_path"), "text")
    scored = stored(rows.mapInArrow(_classify(model, ["_host", "_path"]), "doc_id bigint, _host string, _path string, text_quality double, toxicity double"), "text-quality")
    priors = site_priors(scored, "_host", "_path").withColumnsRenamed({"_host": "_h", "_path": "_p"})
    both = scored.join(priors, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_p")), "left")
    # The classifier's own prior is the overall quality: replace it by the site's.
    odds = _logit(F.col("text_quality")) + _logit(F.col("path_quality")) - _logit(F.col("overall_quality"))
    quality = 1 / (1 + F.exp(-odds))
    return both.withColumn("quality", quality).select(
        "doc_id", "text_quality", "toxicity", "host_quality", "path_quality", "quality", ((F.col("quality") >= MIN_QUALITY) & (F.col("toxicity") <= MAX_TOXICITY)).alias("kept")
    )

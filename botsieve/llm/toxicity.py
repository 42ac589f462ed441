"""Score toxicity with a model trained on confirmed toxic texts and unlabelled texts.

A *cue* is a word or word stem used as a feature. Spark computes each cue's document frequency in
both sets, the top-ranked cues of each confirmed text are selected, and their weights are fitted
with non-negative positive-unlabelled (PU) learning. No negative labels are required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    map_texts,
    split_batches,
)
from botsieve.llm.pu_learning import (
    FitConfig,
    SparseMatrix,
    fit_linear,
    log_odds,
    sigmoid,
)
from botsieve.llm.training import sample_texts
from botsieve.llm.words import Words, least_shingle_hashes
from botsieve.sources.folders import ScratchSpace

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
_TYPICAL_WORD_COUNT = 250

_CUE_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["cue", "confirmed", "unlabelled", "checksum"], pa.int64())
)
_COUNTS_TYPE = pa.list_(pa.struct({"column": pa.int64(), "count": pa.int64()}))


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training limits and hyperparameters. Scoring always uses the full text.

    Training uses at most ``sample_size`` texts from each of the confirmed and unlabelled sets. A
    cue is a candidate if its precision, estimated from the class prior, exceeds ``min_precision``
    and its log-likelihood ratio exceeds ``min_evidence``. The top ``max_candidates`` are retained,
    and each confirmed text contributes its top ``nominations`` candidates to the feature set.
    """

    sample_size: int = 16_000
    min_precision: float = 0.35
    min_evidence: float = 5.5
    max_candidates: int = 20_000
    nominations: int = 2
    fitting: FitConfig = FitConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per cue and a final weight for an inverse length feature.

    A cue contributes only in excess of its per-word background rate in ``chance_rates``, so
    incidental occurrences in a very long text do not inflate the score.
    """

    cues: np.ndarray
    chance_rates: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        features = _features(_counts(texts, self.cues), self.chance_rates)
        margins = features.times(self.weights) + self.bias
        # Cues count for more in short texts, but length alone must not raise the score.
        has_no_cues = np.bincount(features.rows) == 1
        return sigmoid(np.where(has_no_cues, np.minimum(margins, self.bias), margins))


def class_prior(labelled_df: DataFrame) -> float:
    """Estimate the toxic fraction from a random sample with ``text`` and ``toxic`` (0, 1 or null).

    Duplicates and near-duplicates count once, as in training. Returns 0 if there are no labels.
    """
    grouped = labelled_df.select(_minhash_key(labelled_df), "toxic").groupBy("family")
    return (
        grouped.agg(F.max("toxic").alias("toxic")).agg(F.avg("toxic")).first()[0] or 0.0
    )


def train_toxicity_model(
    confirmed_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of both inputs. ``prior`` is the toxic fraction of ``unlabelled_df``.

    Duplicates and near-duplicates count once, so a heavily repeated text cannot dominate the
    feature set. If either sample is empty, the model scores every text at the prior.
    """
    texts_df = confirmed_df.select("text", F.lit(True).alias("confirmed")).union(
        unlabelled_df.select("text", F.lit(False))
    )
    sample_df = sample_texts(texts_df, "confirmed", config.sample_size)
    grouped = sample_df.select("*", _minhash_key(sample_df)).groupBy(
        "confirmed", "family"
    )
    with ScratchSpace(texts_df.sparkSession) as scratch:
        deduplicated_df = scratch.keep(grouped.agg(F.min("text").alias("text")))
        class_counts = dict(deduplicated_df.groupBy("confirmed").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(
                np.empty(0, np.int64), np.zeros(1), np.zeros(1), log_odds(prior)
            )
        candidates = _candidates(
            deduplicated_df, class_counts[True] / class_counts[False], prior, config
        )
        cues = _select_candidate_cues(
            deduplicated_df.filter("confirmed"), candidates, config.nominations
        )
        return _fit(
            cues, *_collect_examples(deduplicated_df, cues), prior, config.fitting
        )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on each row's full text, not its id.

    A null or empty text is scored like any other short text without cues.
    """
    return documents.withColumn(
        "score", map_texts(documents, model.scores, pa.float64())
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return documents.filter(
        map_texts(documents, model.scores, pa.float64()) < threshold
    )


def _fit(
    cues: np.ndarray,
    counts: SparseMatrix,
    is_confirmed: np.ndarray,
    prior: float,
    config: FitConfig,
) -> ToxicityModel:
    """Fit, estimate background cue rates from unlabelled texts predicted non-toxic, and refit."""
    initial_features = _features(counts, np.zeros(len(cues) + 1))
    weights, bias = fit_linear(initial_features, is_confirmed, prior, config)
    totals = counts.transposed_times(
        ~is_confirmed & (initial_features.times(weights) + bias < 0)
    )
    background_rates = totals / max(totals[-1], 1)
    refitted = fit_linear(
        _features(counts, background_rates),
        is_confirmed,
        prior,
        config,
        (weights, bias),
    )
    return ToxicityModel(cues, background_rates, *refitted)


def _minhash_key(df: DataFrame) -> Column:
    """Return a MinHash key whose collision probability is the shingle sets' Jaccard similarity."""
    return map_texts(df, least_shingle_hashes, pa.int64()).alias("family")


def _cue_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's text index and cue hash. Words and stems are distinct cues."""
    rows, hashes = [words.rows], [~words.hashes()]
    for length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= length)
        rows.append(words.rows[word_indices])
        hashes.append(words.stem_hashes(word_indices, length))
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _counts(texts: list[str], cues: np.ndarray) -> SparseMatrix:
    """Build a text-by-cue count matrix, sorted by text, with word counts in the last column."""
    words = Words(texts)
    rows, hashes = _cue_occurrences(words)
    columns = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    n_columns = len(cues) + 1
    in_vocabulary = columns >= 0
    word_count_indices = np.arange(len(texts)) * n_columns + len(cues)
    flat_indices = np.append(
        rows[in_vocabulary] * n_columns + columns[in_vocabulary], word_count_indices
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, n_columns)
    counts[columns == len(cues)] = np.diff(words.first)
    return SparseMatrix(rows, columns, counts, (len(texts), n_columns))


def _features(counts: SparseMatrix, background_rates: np.ndarray) -> SparseMatrix:
    """Convert counts to features. The square root stabilises variance across text lengths."""
    is_word_count = counts.columns == counts.shape[1] - 1
    n_words = counts.values[is_word_count]
    expected = background_rates[counts.columns] * n_words[counts.rows]
    values = np.maximum(np.sqrt(counts.values) - np.sqrt(expected), 0)
    values[is_word_count] = np.log(_TYPICAL_WORD_COUNT / (n_words + 1))
    return counts._replace(values=values)


def _count_cues(batches: Batches) -> Iterator[list]:
    """Yield each cue's document frequency per class and a checksum of its confirmed texts."""
    for batch in split_batches(batches):
        rows, hashes = _cue_occurrences(Words(batch["text"].to_pylist()))
        encoded = pa.array(hashes).dictionary_encode()
        flat_indices = pc.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows
        )
        cue_indices, rows = np.divmod(flat_indices.to_numpy(), len(batch))
        is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[rows]
        fingerprints = batch["family"].to_numpy()[rows] % 2**30
        terms = (is_confirmed, ~is_confirmed, is_confirmed * fingerprints)
        yield [
            encoded.dictionary,
            *(np.bincount(cue_indices, term).astype(np.int64) for term in terms),
        ]


def _candidates(
    sample_df: DataFrame,
    confirmed_per_unlabelled: float,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Return the cues over-represented in confirmed texts, by descending log-likelihood ratio.

    Cues that occur in exactly the same confirmed texts, as a word and its stems may, are
    deduplicated to the highest-ranked one.
    """
    sum_exprs = (F.sum(name).alias(name) for name in _CUE_COUNT_SCHEMA.names[1:])
    counts_df = (
        map_batches(sample_df, _count_cues, _CUE_COUNT_SCHEMA)
        .groupBy("cue")
        .agg(*sum_exprs)
    )
    observed = F.col("confirmed")
    expected = (F.col("unlabelled") + 1) * confirmed_per_unlabelled
    llr = observed * F.log(observed / expected) - observed + expected
    high_precision_df = counts_df.filter(
        prior * observed / expected > config.min_precision
    )
    ranked_df = high_precision_df.filter(llr > config.min_evidence).orderBy(
        llr.desc(), "cue"
    )
    cue_by_checksum = {}
    for row in ranked_df.take(config.max_candidates):
        cue_by_checksum.setdefault(row.checksum, row.cue)
    return np.array([*cue_by_checksum.values()], np.int64)


def _select_candidate_cues(
    confirmed_df: DataFrame, candidates: np.ndarray, cues_per_text: int
) -> np.ndarray:
    top_indices = F.slice(
        _counts_column(confirmed_df, candidates)["column"], 1, cues_per_text
    )
    index_rows = (
        confirmed_df.select(F.explode(top_indices).alias("column")).distinct().collect()
    )
    return candidates[
        sorted(row.column for row in index_rows if row.column < len(candidates))
    ]


def _counts_column(df: DataFrame, cues: np.ndarray) -> Column:
    def build_sparse_counts(texts: list[str]) -> pa.Array:
        counts = _counts(texts, cues)
        entries = pa.StructArray.from_arrays(
            [counts.columns, counts.values], type=_COUNTS_TYPE.value_type
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(counts.rows)), entries
        )

    return map_texts(df, build_sparse_counts, _COUNTS_TYPE)


def _collect_examples(
    sample_df: DataFrame, cues: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the count matrix and labels to the driver, ordered independently of partitioning."""
    counts_df = sample_df.select(
        "confirmed", "family", _counts_column(sample_df, cues).alias("counts")
    )
    table = counts_df.toArrow().sort_by(
        [("confirmed", "ascending"), ("family", "ascending")]
    )
    count_lists = table["counts"].combine_chunks()
    coo_arrays = (pc.list_parent_indices(count_lists), *count_lists.flatten().flatten())
    examples = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(cues) + 1)
    )
    return examples, table["confirmed"].to_numpy()

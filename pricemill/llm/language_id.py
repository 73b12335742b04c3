"""Language identification with interpolated Kneser-Ney character models, one per language.

Spark counts the character n-grams of all labelled texts and derives the smoothed probabilities. Each model is
stored as sorted arrays of n-gram hashes and broadcast to the executors. A text is assigned the language with the
lowest per-character cross-entropy, and is rejected if that cross-entropy is unusually high for the language.

Texts are normalized to lowercase letters and combining marks; any run of other characters becomes a single space.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    least,
    left,
    lit,
    log,
    log2,
    map_from_arrays,
    percentile_approx,
    pmod,
    right,
    sequence,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from pricemill.llm.batches import (
    factorize,
    get_data_and_offsets,
    to_list_array,
    map_texts,
    configure_python_workers,
    iter_text_slices,
)
from pricemill.llm.corpus import bind_once
from pricemill.operators.joins import join_lookup
from pricemill.session import materialize

UNDETERMINED = "und"

_START_MARKER = "^"
_ALPHABET_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2 << 20
_RARITY_BINS_PER_BIT = 16

# A task merges its buffered counts when they exceed this many rows, and flushes them if over half this many remain.
_MAX_BUFFERED_COUNTS = 500_000

# One in ten labelled texts is held out to calibrate the rejection threshold and the softmax temperature.
_CALIBRATION_FOLDS = 10
_TEMPERATURES = [2.0**power for power in range(-2, 6)]

# Beyond this length, variation in cross-entropy comes from the text's topic rather than from sampling noise.
_SATURATION_CHARACTERS = 1000


@dataclass(frozen=True)
class SortedHashes:
    """Lookup table from n-gram hash to value, backed by sorted arrays and binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> "SortedHashes":
        keys, inverse = np.unique(hashes, return_inverse=True)
        return cls(keys, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each of ``hashes``, or 0 if the hash is missing."""
        indices = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and their sum per context. The remaining mass backs off to the shorter context."""

    grams: SortedHashes
    contexts: SortedHashes

    @classmethod
    def of(cls, ngram_probs: pd.DataFrame) -> "CharacterModel":
        ngram_hashes, context_hashes, values = [], [], []
        for length, rows in ngram_probs.groupby(ngram_probs["gram"].str.len()):
            code_points = (
                rows["gram"].to_numpy(f"U{length}").view(np.uint32).reshape(-1, length)
            )
            ngram_hashes.append(_hash_ngrams(code_points))
            context_hashes.append(_hash_ngrams(code_points[:, :-1]))
            values.append(rows["share"].to_numpy())
        return cls(
            *(
                SortedHashes.summing(np.concatenate(keys), np.concatenate(values))
                for keys in (ngram_hashes, context_hashes)
            )
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each row of code points, the probability of the last one given the preceding ones."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            backoff_weight = 1 - self.contexts.get(_hash_ngrams(ngrams[:, start:-1]))
            probability = (
                self.grams.get(_hash_ngrams(ngrams[:, start:]))
                + backoff_weight * probability
            )
        return probability


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with calibration parameters estimated on held-out texts."""

    order: int
    models: Mapping[str, CharacterModel]
    usual_entropies: Mapping[str, float]
    excess_limit: float
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score, cross_entropy, rejected`` for each input row, based only on its text.

        ``score`` is the calibrated probability of ``lang_pred`` among the trained languages, and ``rejected``
        flags a text that is an outlier even for that language. Ties go to the language that sorts first. Texts that
        are null or have no letters, and all texts if there are no models, get ``und`` with score 0 and are rejected.
        Null and duplicate ids pass through, empty input gives empty output, and other columns are ignored.
        """
        min_entropy = array_min("entropies")
        languages = lit(list(self.models)).cast("array<string>")
        language = F.get(
            languages, (array_position("entropies", min_entropy) - 1).cast("int")
        )
        has_prediction = col("has_letter") & language.isNotNull()
        is_outlier = coalesce(
            _normalized_excess_entropy(min_entropy, language, self.usual_entropies)
            > self.excess_limit,
            lit(False),
        )
        return _with_cross_entropies(
            docs.select("doc_id", "text"), self.models, self.order
        ).select(
            "doc_id",
            when(has_prediction, language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(
                has_prediction,
                exp(-_negative_log_probability(min_entropy, self.temperature)),
            )
            .otherwise(0.0)
            .alias("score"),
            when(has_prediction, min_entropy).alias("cross_entropy"),
            (~has_prediction | is_outlier).alias("rejected"),
        )


def train_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    max_grams: int | None = None,
    false_rejection_rate: float = 0.002,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a ``lang`` and a letter. Rows are not deduplicated.

    By default the models keep every n-gram, and they are collected to the driver and broadcast. Set ``max_grams``
    to bound their size: at most that many n-grams are kept, the most frequent within their language, and the mass
    of the pruned ones backs off to shorter contexts. About ``false_rejection_rate`` of the texts in a trained
    language are rejected. A language with no held-out texts never rejects.
    """
    if order < 2:
        raise ValueError("A character model needs an order of at least 2")
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    examples = labelled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    examples = examples.select("lang", is_holdout.alias("withheld"), "text")
    counts = materialize(_count_ngrams(examples, order))
    calibration_models = _fit_kneser_ney(
        counts.where(~col("withheld")), order, max_grams
    )
    holdout_df = examples.where(
        col("withheld") & col("lang").isin(list(calibration_models))
    ).select("lang", "text")
    calibration = _calibrate(
        holdout_df, calibration_models, order, false_rejection_rate
    )
    return LanguageIdentifier(
        order, _fit_kneser_ney(counts, order, max_grams), *calibration
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += code_points
    return hashes


def _extract_ngrams(
    texts: pa.LargeStringArray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of code points, the row index at each position, and each text's offset.

    Each text is padded with start markers. An n-gram that ends in a marker spans two texts and must not be counted.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " "
    )
    prefix, suffix, separator = (
        pa.scalar(text, pa.large_string())
        for text in (_START_MARKER * (order - 1), " ", "")
    )
    data, _ = get_data_and_offsets(
        pc.binary_join_element_wise(prefix, normalized, suffix, separator)
    )
    is_space = data == ord(" ")
    data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    windows = sliding_window_view(code_points, order)
    codes = factorize(_hash_ngrams(windows))
    unique_indices = np.empty(codes.max() + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return (
        windows[unique_indices],
        codes,
        np.flatnonzero(code_points == ord(_START_MARKER))[:: order - 1],
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    keys = ["lang", "withheld", "gram"]

    def iter_slice_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for labels, texts in iter_text_slices(batches, 2 * _SLICE_BYTES):
            for label, row_indices in (
                labels.to_pandas().groupby(keys[:2]).indices.items()
            ):
                ngrams, codes, _ = _extract_ngrams(texts.take(row_indices), order)
                columns = [
                    *(pa.repeat(value, len(ngrams)) for value in label),
                    ngrams.view(f"U{order}").ravel(),
                ]
                yield pa.table([*columns, np.bincount(codes)], [*keys, "seen"]).filter(
                    ngrams[:, -1] != ord(_START_MARKER)
                )

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("seen", "sum")])
        )
        return sums.select([*keys, "seen_sum"]).rename_columns([*keys, "seen"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for table in iter_slice_counts(batches):
            buffer.append(table)
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    configure_python_workers(examples.sparkSession)
    counts = examples.mapInArrow(
        count_partition, "lang string, withheld boolean, gram string, seen long"
    )
    return counts.groupBy(*keys).agg(F.sum("seen").alias("seen"))


def _fit_kneser_ney(
    counts: DataFrame, order: int, max_grams: int | None
) -> dict[str, CharacterModel]:
    """Fit a Kneser-Ney model per language, with raw counts at the highest order and continuation counts below it."""
    gram = col("gram")
    length = col("length")
    weight = col("weight")
    suffixes = counts.select("*", explode(sequence(lit(1), lit(order))).alias("length"))
    ngrams = (
        suffixes.groupBy("lang", "length", right(gram, length).alias("suffix"))
        .agg(
            F.sum("seen").alias("seen"),
            count_distinct(right(gram, length + 1)).alias("extensions"),
        )
        .withColumn(
            "weight", when(length == order, col("seen")).otherwise(col("extensions"))
        )
        .withColumnRenamed("suffix", "gram")
    )
    # Add one to both counts to keep the discount strictly between 0 and 1.
    n_singletons = count_if(weight == 1) + 1
    n_doubletons = count_if(weight == 2) + 1
    order_stats = ngrams.groupBy("lang", "length").agg(
        (n_singletons / (n_singletons + 2 * n_doubletons)).alias("discount"),
        F.sum("seen").alias("all_seen"),
    )
    context_window = Window.partitionBy("lang", left(gram, length - 1))
    ngram_probs = join_lookup(ngrams, order_stats, ["lang", "length"]).select(
        "lang",
        "gram",
        ((weight - col("discount")) / F.sum(weight).over(context_window)).alias(
            "share"
        ),
        floor(log2(col("all_seen") / col("seen")) * _RARITY_BINS_PER_BIT).alias(
            "rarity"
        ),
    )
    if max_grams is not None:
        ngram_probs = _keep_most_frequent(materialize(ngram_probs), max_grams)
    probs_pdf = ngram_probs.drop("rarity").toArrow().to_pandas().sort_values("gram")
    return {lang: CharacterModel.of(rows) for lang, rows in probs_pdf.groupby("lang")}


def _keep_most_frequent(ngram_probs: DataFrame, max_grams: int) -> DataFrame:
    """Keep as many complete rarity bins as fit in ``max_grams``. There are at most a thousand bins to collect."""
    total = 0
    for rarity, bin_size in sorted(ngram_probs.groupBy("rarity").count().collect()):
        total += bin_size
        if total > max_grams:
            return ngram_probs.where(col("rarity") < rarity)
    return ngram_probs


def _with_cross_entropies(
    df: DataFrame, models: Mapping[str, CharacterModel], order: int
) -> DataFrame:
    """Replace ``text`` with its bits per character under each model, its scored length and a ``has_letter`` flag."""
    broadcast_models = df.sparkSession.sparkContext.broadcast(list(models.values()))

    def score_texts(texts: pa.LargeStringArray) -> list:
        ngrams, codes, starts = _extract_ngrams(texts, order)
        is_within_text = ngrams[:, -1] != ord(_START_MARKER)
        lengths = np.diff(starts, append=len(codes) + order - 1) - (order - 1)
        entropies = np.empty((len(texts), len(broadcast_models.value)))
        for model_index, model in enumerate(broadcast_models.value):
            bits = -np.log2(model.probabilities(ngrams)) * is_within_text
            entropies[:, model_index] = np.add.reduceat(bits[codes], starts) / lengths
        return [
            to_list_array(entropies),
            lengths,
            pc.match_substring_regex(texts, r"\p{L}"),
        ]

    return map_texts(
        df,
        score_texts,
        "entropies array<double>, characters long, has_letter boolean",
        _SLICE_BYTES,
    )


def _negative_log_probability(entropy: Column, temperature: float) -> Column:
    """Return the negative log probability of the language with ``entropy``, under a softmax scaled by text length."""
    scale = sqrt("characters") / temperature

    def negative_log_softmax(min_entropy: Column) -> Column:
        sum_exp = aggregate(
            "entropies", lit(0.0), lambda acc, x: acc + exp((min_entropy - x) * scale)
        )
        return (entropy - min_entropy) * scale + log(sum_exp)

    return bind_once(array_min("entropies"), negative_log_softmax)


def _normalized_excess_entropy(
    entropy: Column, language: Column, median_entropies: Mapping[str, float]
) -> Column:
    """Return the excess of ``entropy`` over the language's median, scaled to be comparable across text lengths."""
    languages = lit(list(median_entropies)).cast("array<string>")
    median_by_lang = map_from_arrays(
        languages, lit(list(median_entropies.values())).cast("array<double>")
    )
    return (entropy - try_element_at(median_by_lang, language)) * sqrt(
        least("characters", lit(_SATURATION_CHARACTERS))
    )


def _calibrate(
    holdout_df: DataFrame,
    models: Mapping[str, CharacterModel],
    order: int,
    false_rejection_rate: float,
) -> tuple[dict[str, float], float, float]:
    """Return the median entropy per language, the excess entropy limit, and the temperature that minimizes log loss."""
    lang_position = array_position(lit(list(models)).cast("array<string>"), col("lang"))
    scored = _with_cross_entropies(holdout_df, models, order).withColumn(
        "own", element_at("entropies", lang_position.cast("int"))
    )
    scored = materialize(scored)
    label_entropy = col("own")
    median_entropies = dict(
        scored.groupBy("lang").agg(percentile_approx(label_entropy, 0.5)).collect()
    )
    if not median_entropies:
        return median_entropies, float("inf"), 1.0
    excess_limit, *losses = scored.agg(
        percentile_approx(
            _normalized_excess_entropy(label_entropy, col("lang"), median_entropies),
            1 - false_rejection_rate,
        ),
        *(
            avg(_negative_log_probability(label_entropy, temperature))
            for temperature in _TEMPERATURES
        ),
    ).first()
    return median_entropies, excess_limit, _TEMPERATURES[np.argmin(losses)]

"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, and these are averaged per document.
Texts are split into consecutive fixed-size windows, so a task can process about a thousand
sequences per time step regardless of document length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    regexp_like,
    substring,
    when,
    xxhash64,
)

from framewise.llm import gru
from framewise.llm.arrays import enumerate_groups
from framewise.llm.training import Weights, sampling_prefilter, minimise
from framewise.llm.words import get_bytes_and_offsets, encode_utf8
from framewise.operators.relational import top_k_per_group
from framewise.sources.scratch import stage

UNDETERMINED = "und"

_WINDOW_BYTES = 48
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 96
_EXCERPT_BYTES = 2048


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return the padded byte windows beginning at ``starts``, indexed by (position, window)."""
    positions = np.arange(_WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.int16(gru.PAD)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels."""

    languages: list[str]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities by (text, language); empty texts get all zeros."""
        data, offsets = get_bytes_and_offsets(texts)
        lengths = np.diff(offsets)
        text_idx, window_idx = enumerate_groups(-(-lengths // _WINDOW_BYTES))
        starts = offsets[text_idx] + window_idx * _WINDOW_BYTES
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(
            0, len(text_idx) if self.languages else 0, _INFERENCE_BATCH_SIZE
        ):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], offsets[text_idx[batch] + 1]
            )
            window_sums = gru.label_probabilities(self.weights, windows).sum(axis=1)
            np.add.at(totals, text_idx[batch], window_sums.T.astype(np.float64))
        return totals / np.maximum(lengths, 1)[:, None]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (lang_pred) and its probability (score).

        Returns 'und' with a score of 0 if the text is null or has no letters, or if the model has
        no languages. Ties resolve to the language that sorts first.
        """

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            probs = np.pad(self.probabilities(texts), ((0, 0), (1, 0)))
            predictions = pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            )
            scores = pa.array(probs.max(axis=1).clip(0, 1))
            return pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )

        text = col(text) if isinstance(text, str) else text
        return identify_language(encode_utf8(when(_has_letter(text), text)))


def _sample_excerpts(
    docs: DataFrame, max_per_language: int, max_examples: int
) -> pa.Table:
    """Sample excerpts deterministically by text hash, independent of row order and IDs."""
    labelled = (
        docs.select(col("lang").cast("string"), "text")
        .filter(_has_letter("text"))
        .dropna()
    )
    text_hash = xxhash64("text")
    text_bytes = encode_utf8("text")
    start = (
        pmod(text_hash, greatest(length(text_bytes) - _EXCERPT_BYTES + 1, lit(1))) + 1
    )
    excerpt = substring(text_bytes, start.cast("int"), lit(_EXCERPT_BYTES))
    excerpts = labelled.select(
        "lang", text_hash.alias("draw"), excerpt.alias("excerpt")
    )
    lang_counts = excerpts.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    lang_counts = stage(
        lang_counts.orderBy(desc("n_texts"), "lang").limit(max_examples)
    )
    excerpts = excerpts.join(broadcast(lang_counts), "lang")
    excerpts = excerpts.filter(
        sampling_prefilter(col("draw"), max_per_language, col("n_texts"))
    ).distinct()
    sample = top_k_per_group(excerpts, ["lang"], ["draw"], max_per_language, "turn")
    return sample.orderBy("turn", "lang").limit(max_examples).toArrow()


def train_language_model(
    docs: DataFrame,
    max_per_language: int = 1000,
    max_examples: int = 50_000,
    hidden_size: int | None = None,
    steps: int | None = None,
) -> LanguageModel:
    """Train a classifier on the text and lang columns, skipping rows with nulls or no letters.

    Uses 2 kB excerpts from at most ``max_per_language`` documents per language and
    ``max_examples`` in total. Languages are sampled uniformly during training. By default,
    ``hidden_size`` and ``steps`` scale with the number of languages.
    """
    sample = _sample_excerpts(docs, max_per_language, max_examples)
    if not sample:
        return LanguageModel([], {})
    sample = sample.sort_by([("lang", "ascending"), ("turn", "ascending")])
    groups = sample["lang"].value_counts()
    languages = groups.field("values").to_pylist()
    lang_counts = groups.field("counts").to_numpy()
    data, offsets = get_bytes_and_offsets(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(0)

    def compute_batch_gradients(weights: Weights) -> Weights:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        excerpt_idx = (
            np.cumsum(lang_counts)[labels] - 1 - rng.integers(lang_counts[labels])
        )
        starts = offsets[excerpt_idx]
        ends = offsets[excerpt_idx + 1]
        window_starts = rng.integers(
            starts, np.maximum(ends - _WINDOW_BYTES, starts), endpoint=True
        )
        return gru.gradients(
            weights, _extract_windows(data, window_starts, ends), labels
        )

    weights = gru.initial_weights(
        hidden_size or max(8, 2 * len(languages)), len(languages), rng
    )
    steps = steps or 100 + 40 * len(languages)
    return LanguageModel(
        languages, minimise(weights, compute_batch_gradients, steps, rate=0.06)
    )

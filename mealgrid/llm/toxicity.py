"""Toxicity scoring with multiple-instance learning: train on document labels and score sentences.

A logistic model scores each sentence from its cues, the hashed words and stems selected as
features. A document is toxic if any of its sentences is or, with a small leak probability, for a
reason the cues do not capture. This noisy-OR model is fitted to the document labels, attributing
toxicity to the sentences that best explain them. Sentences without cues contribute nothing, so
length alone cannot make a document toxic and clean text cannot dilute a toxic sentence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.arrays import (
    Ragged,
    find_in_sorted,
    list_column,
    lengths_to_offsets,
    is_run_start,
    struct_column,
)
from mealgrid.llm.texts import Words, byte_class, map_texts, split_text_batches
from mealgrid.sources.scratch import WorkTable

_ENDS_SENTENCE = byte_class(rb"[.!?\n]")
_STEM_BYTES = (5, 6, 7)
_FEATURE_BITS = 40
_FILTER_BITS = 22
_TOXICITY_RESULT_TYPE = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
# Feature selection thresholds: minimum lift in toxic versus clean documents, and minimum z-score.
_LEAST_LIFT, _LEAST_Z = 4, 3.5
_STEPS, _STEP_SIZE = 400, 0.25
# Cap the bias so that a sentence with only zero-weight cues scores near zero, like one without cues.
_MAX_BIAS = -3.0


def _extract_words(texts: pa.Array) -> Words:
    """Split valid UTF-8 texts into words after Unicode lowercasing, which preserves character positions."""
    return Words.of(pc.utf8_lower(texts))


def _extract_features(words: Words) -> np.ndarray:
    """Return hashes with a row per feature type (word or stem) and a column per word. A short word is its own stem."""
    hashes = np.stack([words.hashes(), *map(words.hashes, _STEM_BYTES)])
    return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class _Bags:
    """The sentences in a batch that contain cues, with their document, cue, first-word and last-word indices."""

    documents: np.ndarray
    cues: Ragged
    first_words: np.ndarray
    last_words: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: np.ndarray) -> "_Bags":
        """Group cues by sentence, as indices into the sorted ``vocabulary``, once per matching word."""
        features = _extract_features(words)
        # Few words are cues, so prefilter with a lookup table on the low bits, which is faster than a search.
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[vocabulary % len(prefilter)] = True
        is_candidate = prefilter[features % len(prefilter)]
        is_candidate[1:] &= features[1:] != features[0]
        word_idx, feature_type = np.nonzero(is_candidate.T)
        cues = find_in_sorted(vocabulary, features[feature_type, word_idx])
        word_idx = word_idx[cues >= 0]
        cues = cues[cues >= 0]

        boundaries = np.append(
            -1,
            np.flatnonzero(np.frombuffer(words.data.translate(_ENDS_SENTENCE), bool)),
        )
        sentence_idx = np.searchsorted(boundaries, words.starts[word_idx])
        run_starts = np.flatnonzero(is_run_start(sentence_idx))
        return cls(
            documents=np.searchsorted(words.offsets, word_idx[run_starts], "right") - 1,
            cues=Ragged(cues, np.append(run_starts, len(cues))),
            first_words=np.searchsorted(
                words.starts, boundaries[sentence_idx[run_starts] - 1]
            ),
            last_words=np.searchsorted(
                words.starts, boundaries[sentence_idx[run_starts]]
            )
            - 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: sorted ``cues``, their ``weights``, and the sentence ``bias`` and ``leak`` as logits."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def assess(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` and its toxic ``sentences``; see :func:`score_toxicity`."""
        return map_texts(
            lambda texts: self._assess(texts, sentence_threshold),
            F.make_valid_utf8(text),
            _TOXICITY_RESULT_TYPE,
        )

    def _assess(self, texts: pa.Array, sentence_threshold: float) -> pa.Array:
        words = _extract_words(texts)
        bags = _Bags.of(words, self.cues)
        logits = (
            self.bias + Ragged(self.weights[bags.cues.values], bags.cues.offsets).sums()
        )
        hazards = np.logaddexp(0, self.leak) + np.bincount(
            bags.documents, np.logaddexp(0, logits), len(texts)
        )

        toxic_idx = np.flatnonzero(_sigmoid(logits) >= sentence_threshold)
        doc_idx = bags.documents[toxic_idx]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).astype(np.int32)

        doc_starts = to_char_offsets(words.text_starts[doc_idx])
        sentences = struct_column(
            start=to_char_offsets(words.starts[bags.first_words[toxic_idx]])
            - doc_starts,
            end=to_char_offsets(words.ends[bags.last_words[toxic_idx]]) - doc_starts,
            score=_sigmoid(logits[toxic_idx]),
        )
        offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
        return struct_column(
            score=-np.expm1(-hazards), sentences=list_column(offsets, sentences)
        )


def _feature_counts(
    examples: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Compute each feature's document frequency, restricted to the sorted ``vocabulary`` if given."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _extract_words(batch["text"])
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        packed_keys = np.sort(
            _extract_features(words) << (63 - _FEATURE_BITS) | doc_idx, axis=None
        )
        features, counts = np.unique(
            packed_keys[is_run_start(packed_keys)] >> (63 - _FEATURE_BITS),
            return_counts=True,
        )
        doc_freqs = pa.record_batch({"feature": features, "documents": counts})
        return (
            doc_freqs
            if vocabulary is None
            else doc_freqs.filter(find_in_sorted(vocabulary, features) >= 0)
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_batch, split_text_batches(batches))

    counts = examples.select("text").mapInArrow(
        count_batches, "feature long, documents long"
    )
    return counts.groupBy("feature").agg(F.sum("documents").alias("documents"))


def _select_toxic_features(
    examples: DataFrame, num_toxic: int, num_clean: int, max_candidates: int
) -> np.ndarray:
    """Return, sorted, the most frequent features of toxic documents that are significantly rarer in clean ones."""
    candidates = _feature_counts(examples.where("toxic")).where("documents > 1")
    top_features = (
        candidates.orderBy(F.desc("documents"), "feature")
        .limit(max_candidates)
        .toArrow()
        .sort_by("feature")
    )
    features = top_features["feature"].to_numpy()
    toxic_counts = top_features["documents"].to_numpy()
    clean_freqs = _feature_counts(examples.where("NOT toxic"), features).toArrow()
    clean_counts = np.zeros(len(features))
    clean_counts[find_in_sorted(features, clean_freqs["feature"].to_numpy())] = (
        clean_freqs["documents"].to_numpy()
    )

    prior = num_toxic / (num_toxic + num_clean)
    total_counts = toxic_counts + clean_counts
    is_significant = toxic_counts - prior * total_counts >= _LEAST_Z * np.sqrt(
        total_counts * prior * (1 - prior)
    )
    return features[
        is_significant
        & (toxic_counts / num_toxic >= _LEAST_LIFT * clean_counts / num_clean)
    ]


def _fit(cues: np.ndarray, bags: pa.Table, penalty: float) -> ToxicityModel:
    """Maximise the noisy-OR likelihood of the labels using Adam, with non-negative, L1-regularised weights."""
    is_toxic = bags["toxic"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    doc_idx = sentences.value_parent_indices().to_numpy()
    sentence_cues = Ragged.from_lists(sentences.flatten())
    sentence_idx = sentence_cues.rows
    parameters = np.append(np.zeros(len(cues)), [-4.0, -4.0])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        logits = (
            bias + Ragged(weights[sentence_cues.values], sentence_cues.offsets).sums()
        )
        hazards = np.logaddexp(0, leak) + np.bincount(
            doc_idx, np.logaddexp(0, logits), len(is_toxic)
        )
        # A clean document's loss is its hazard, and a toxic one's is -ln(1 - exp(-hazard)).
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        logit_grad = hazard_grad[doc_idx] * _sigmoid(logits)
        weight_grad = (
            np.bincount(sentence_cues.values, logit_grad[sentence_idx], len(cues))
            + penalty
        )
        gradient = np.append(
            weight_grad, [logit_grad.sum(), hazard_grad.sum() * _sigmoid(leak)]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= _STEP_SIZE * (1 - step / _STEPS) * direction
        parameters[:-2], parameters[-2] = np.maximum(parameters[:-2], 0), min(
            parameters[-2], _MAX_BIAS
        )
    is_nonzero = parameters[:-2] > 0
    return ToxicityModel(
        cues[is_nonzero], parameters[:-2][is_nonzero], *parameters[-2:]
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 30_000,
    max_bytes: int = 256 << 20,
    max_candidates: int = 200_000,
    penalty: float = 0.6,
) -> ToxicityModel:
    """Train the model on the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a hash-based sample of at most ``max_documents`` labelled IDs and about ``max_bytes``
    of untruncated text. Cues are selected from at most ``max_candidates`` features. Null IDs, labels
    and texts are ignored. Identical texts are deduplicated and count as toxic if any copy is labelled
    toxic. If either class is missing, the model has no cues and scores every text with the smoothed
    fraction of toxic examples, which is below 0.5 if there are none.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) = 1 AS toxic"))
    )
    sampled_labels = (
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .hint("broadcast")
    )
    labelled_df = docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    labelled_df = labelled_df.withColumn("text", F.make_valid_utf8("text"))
    work_table = WorkTable(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
        bytes="sum(octet_length(text))",
    )
    examples = work_table.rows.where(
        F.pmod(F.xxhash64("text"), F.lit(work_table.measured["bytes"] or 1)) < max_bytes
    )
    try:
        num_toxic, num_clean = examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        if not (num_toxic and num_clean):
            return ToxicityModel(
                np.empty(0, np.int64),
                np.empty(0),
                0.0,
                np.log((num_toxic + 0.5) / (num_clean + 1)),
            )
        cues = _select_toxic_features(examples, num_toxic, num_clean, max_candidates)

        def extract_sentence_cues(texts: pa.Array) -> pa.Array:
            bags = _Bags.of(_extract_words(texts), cues)
            return list_column(
                lengths_to_offsets(np.bincount(bags.documents, minlength=len(texts))),
                bags.cues.to_lists(),
            )

        sentences = map_texts(
            extract_sentence_cues, "text", "array<array<long>>"
        ).alias("sentences")
        bags = (
            examples.select(F.xxhash64("text").alias("key"), "toxic", sentences)
            .toArrow()
            .sort_by("key")
        )
        return _fit(cues, bags, penalty)
    finally:
        work_table.discard()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` (0 to 1, over the full ``text``) and ``sentences`` (its toxic sentences).

    Sentences end at a full stop, question mark, exclamation mark or newline. Those scoring at least
    ``sentence_threshold`` are listed with their ``score`` and the character span from first to last
    word, as ``start`` (zero-based) and ``end`` (exclusive). A null or empty text scores the leak
    probability. Rows are scored independently, so duplicates are kept and empty input gives empty output.
    """
    scored_df = docs.withColumn("sentences", model.assess("text", sentence_threshold))
    return scored_df.withColumns(
        {"score": F.col("sentences.score"), "sentences": F.col("sentences.sentences")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.where(model.assess("text")["score"] < threshold)

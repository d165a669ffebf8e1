"""Soft domain classification of texts using multinomial naive Bayes on hashed words.

On a full text, naive Bayes assigns nearly all probability to one domain, even if half the text is from another.
Short passages are classified instead, and a text's posterior is the mean of theirs, weighted by word count.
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
    list_column,
    lengths_to_offsets,
    concat_ranges,
    struct_column,
)
from mealgrid.llm.texts import Words, map_texts, split_text_batches

_BUCKET_BITS = 14
_PASSAGE_WORDS = 16


def _hash_word_buckets(words: Words) -> Ragged:
    return Ragged((words.hashes() >> (64 - _BUCKET_BITS)).view(np.int64), words.offsets)


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model with each domain's log prior (from its share of words) and word-bucket log likelihoods."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def membership(self, text: Column | str) -> Column:
        """Return a struct of the text's word count (``tokens``) and its ``posterior``, in ``domains`` order."""
        return map_texts(
            self._membership, text, "struct<tokens: long, posterior: array<double>>"
        )

    def _membership(self, texts: pa.Array) -> pa.Array:
        buckets = _hash_word_buckets(Words.of(texts))
        passage_counts = np.maximum(-(-buckets.lengths // _PASSAGE_WORDS), 1)
        passage_starts = np.repeat(
            buckets.offsets[:-1], passage_counts
        ) + _PASSAGE_WORDS * concat_ranges(0, passage_counts)
        passage_offsets = np.append(passage_starts, len(buckets.values))
        logits = np.tile(self.log_priors[:, None], len(passage_starts))
        for domain_logits, log_likelihoods in zip(logits, self.log_likelihoods):
            domain_logits += Ragged(
                log_likelihoods[buckets.values], passage_offsets
            ).sums()
        exp_logits = np.exp(logits - logits.max(axis=0, initial=-np.inf))
        weighted_probs = (
            exp_logits
            / exp_logits.sum(axis=0)
            * np.maximum(np.diff(passage_offsets), 1)
        )
        posteriors = (
            np.add.reduceat(
                weighted_probs, lengths_to_offsets(passage_counts)[:-1], axis=1
            )
            / np.maximum(buckets.lengths, 1)
        ).T
        offsets = np.arange(len(texts) + 1) * len(self.domains)
        return struct_column(
            tokens=buckets.lengths, posterior=list_column(offsets, posteriors.ravel())
        )


def train_domain_model(
    labelled_df: DataFrame, label_col: str = "domain", *, max_domains: int = 256
) -> DomainModel:
    """Train a model on the word counts of ``text``, grouped by ``label_col`` (such as a source or language).

    Rows with a null label are ignored. If no row is labelled, the model has no domains.
    Raises ``ValueError`` for more than ``max_domains`` distinct labels, since the model must fit in every task.
    """
    examples = labelled_df.select(
        F.col(label_col).cast("string").alias("domain"), "text"
    ).where("domain IS NOT NULL")
    domains = tuple(
        sorted(
            row["domain"]
            for row in examples.select("domain").distinct().take(max_domains + 1)
        )
    )
    if len(domains) > max_domains:
        raise ValueError(f"the column {label_col} has more than {max_domains} values")
    num_cells = len(domains) << _BUCKET_BITS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in split_text_batches(batches):
            buckets = _hash_word_buckets(Words.of(batch["text"]))
            label_indices = pc.index_in(batch["domain"], pa.array(domains)).to_numpy()
            np.add.at(
                counts,
                np.repeat(label_indices << _BUCKET_BITS, buckets.lengths)
                | buckets.values,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = examples.mapInArrow(count_words, "cell long, words long")
    totals = partial_counts.groupBy("cell").agg(F.sum("words").alias("words")).toArrow()
    smoothed_counts = np.full((len(domains), 1 << _BUCKET_BITS), 0.01)
    smoothed_counts.ravel()[totals["cell"].to_numpy()] += totals["words"].to_numpy()
    domain_totals = smoothed_counts.sum(axis=1)
    return DomainModel(
        domains,
        np.log(domain_totals / domain_totals.sum()),
        np.log(smoothed_counts / domain_totals[:, None]),
    )

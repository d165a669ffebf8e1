"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, then mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. Each stage returns an empty result for empty input,
never truncates text, and passes extra columns through.

As a script, ``corpus_pipeline.py DATA OUTPUT`` runs all stages and writes the shards to a new directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from mealgrid.llm.domains import train_domain_model
from mealgrid.llm.jaccard_join import drop_near_duplicates
from mealgrid.llm.mixing import fit_mixture, resample
from mealgrid.llm.phrase_index import drop_contaminated
from mealgrid.llm.queries import LANGUAGE_WEIGHTS, SHARDS, training_labels
from mealgrid.llm.sharding import assign_shards, build_balanced_tree, write_shards
from mealgrid.llm.tables import read_table
from mealgrid.llm.toxicity import drop_toxic, train_toxicity_model
from mealgrid.session import build_session
from mealgrid.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of at least 0.5, using a model trained on the labelled documents in ``sf_dir``.

    Only the text is scored. Null and empty texts are kept. If no document is labelled toxic, all rows are kept.
    """
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.75).

    Duplicate rows are reduced to one. Texts without words and rows with a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a benchmark item, or a shorter item in full.

    Only the text is checked. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample rows without replacement so that each language reaches its target share of the word count.

    ``lang`` is only used to train the classifier, so a row without it is classified by its text, and a null or
    empty text falls back to the prior. If no row has a language with a target weight, all rows are kept.
    """
    return resample(
        docs,
        fit_mixture(
            docs, train_domain_model(docs, "lang"), LANGUAGE_WEIGHTS, max_rate=1
        ),
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns, overwriting any existing ones.

    Rows with the same id, or a null id, are assigned to the same shard but to distinct slots.
    """
    return assign_shards(docs, build_balanced_tree(SHARDS), shuffle_by=["n_chars"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch.new_scratch_folder(spark, name)
        with scratch.temporary():
            docs, _ = scratch.write_and_measure(stage(spark, docs, sf_dir), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on the input directory, write the shards and clean up scratch data."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        write_shards(run(spark, options.data_dir), options.output)
    finally:
        scratch.clear_scratch(spark)


if __name__ == "__main__":
    main()

"""Queries that run each operator with production settings over a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.domains import train_domain_model
from mealgrid.llm.jaccard_join import jaccard_join
from mealgrid.llm.license_catalogue import known_licenses
from mealgrid.llm.licenses import scan_licenses
from mealgrid.llm.mixing import fit_mixture, with_rates
from mealgrid.llm.phrase_index import build_phrase_index, find_benchmark_passages
from mealgrid.llm.pivot_search import build_pivot_index, top_k
from mealgrid.llm.sharding import assign_shards, build_balanced_tree, placement
from mealgrid.llm.tables import read_table
from mealgrid.llm.token_counts import with_token_counts
from mealgrid.llm.token_files import read_token_files, write_token_files
from mealgrid.llm.toxicity import score_toxicity, train_toxicity_model
from mealgrid.llm.url_filter import Rule, classify_urls, train_url_model
from mealgrid.sources.scratch import materialize, new_scratch_folder

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Target fraction of training words for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}
SHARDS = 40
CONTEXT_TOKENS = 4096


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50.

    Components are quantised to ``floor(256 * x)``. Self-matches and vectors with a null or non-finite
    component are excluded.
    """
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        "transform(embedding, x -> IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS vector",
    )
    return top_k(
        build_pivot_index(vectors),
        vectors.where("vec_id % 50 = 0"),
        k=5,
        skip_own_id=True,
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to a model trained on labelled URLs."""
    classified = classify_urls(pages, train_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (five-word shingles, Jaccard threshold 0.75)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that meet the target language weights without changing the corpus size.

    Languages serve as the domains because every source contains all of them, so the source cannot be
    inferred from the text.
    """
    docs = read_table(spark, data_dir, "documents")
    docs_with_rates = with_rates(
        docs, fit_mixture(docs, train_domain_model(docs, "lang"), LANGUAGE_WEIGHTS)
    )
    return docs_with_rates.select(
        "doc_id", "source", "lang", "tokens", "posterior", "rate", "copies"
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. 20%, selected by a checksum of the id, are held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, flagged sentences, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "sentences",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards. ``grown_shard`` is its shard after a 41st is added.

    ``size`` is the UTF-8 length of the text (0 if null) plus a 16-byte header. ``law`` names the placement
    strategy, always ``key``: the shard depends only on the id and the shard count, and adding a shard
    moves rows only into the new shard.
    """
    records = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    assigned = assign_shards(
        materialize(records), build_balanced_tree(SHARDS), shuffle_by=["text_crc32"]
    )
    grown_shard = placement(F.col("doc_id"), build_balanced_tree(SHARDS + 1))["shard"]
    assigned = assigned.withColumns({"law": F.lit("key"), "grown_shard": grown_shard})
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences that each document either matches or names on a standalone line."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), known_licenses(spark)
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, "byte_bpe_50k.json"
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4,096-token context window."""
    docs_with_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), "piece_bpe_32k.model"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return docs_with_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contamination per document: words covered by ten-word benchmark passages, and the items matched."""
    index = build_phrase_index(read_table(spark, data_dir, "documents"))
    return find_benchmark_passages(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )

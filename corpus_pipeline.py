"""Turn raw documents into packed training sequences: toxicity filter, exact and near dedup, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. Null and empty texts are treated as duplicates, so one of them reaches the mixing
stage, which drops texts with no words. Exact dedup removes duplicate rows, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from freehold.llm import queries
from freehold.llm.corpus import materialize_and_release_shuffles
from freehold.llm.exact_dedup import drop_exact_duplicates
from freehold.llm.simhash import drop_near_duplicates
from freehold.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, queries.fit_chain_from_labels(spark, sf_dir), queries.REJECT_CATEGORIES
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixture weights, returning each zero to three times."""
    return queries.build_weighted_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including those of repeated rows, a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs

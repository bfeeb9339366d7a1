"""Run the corpus operators with their production settings on a directory of ``<table>.parquet`` inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lower,
    lpad,
    sha2,
    transform,
)

from freehold.llm.encoders import Vocabulary
from freehold.llm.exact_dedup import find_exact_duplicate_groups
from freehold.llm.licenses import fit_license_model, scan_licenses
from freehold.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from freehold.llm.packing import tokenize_into_pieces, pack_best_fit
from freehold.llm.search import is_finite_vector, top_k
from freehold.llm.simhash import find_simhash_groups
from freehold.llm.substrings import remove_repeated_passages
from freehold.llm.token_counts import count_tokens
from freehold.llm.toxicity import ClassifierChain, fit_chain, score_toxicity
from freehold.llm.wrappers import extract_main_text

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
REJECT_CATEGORIES = ("toxic",)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as 16 hex digits and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_simhash_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word spans repeated from an earlier document, and checksum the rest."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"), window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product of every 50th vector, with components quantized to 1/256."""
    finite = read(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    vectors = finite.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), Vocabulary.read("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return build_weighted_mix(read(spark, data_dir, "documents")).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its toxicity and low-quality probabilities."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"),
        fit_chain_from_labels(spark, data_dir),
        REJECT_CATEGORIES,
    )
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "low_quality_probability"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families each document declares, with the matching paragraphs."""
    docs = read(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicate_groups(read(spark, data_dir, "documents"))


def fit_chain_from_labels(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two categories in ``labels``: low quality first, then toxicity."""
    labels = read(spark, data_dir, "labels").withColumn(
        "low_quality", col("quality") == 0
    )
    return fit_chain(
        read(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )


def build_weighted_mix(docs: DataFrame) -> MixResult:
    """Build a corpus-sized mix with source weights cycling through 5, 2 and 1, and at most three epochs."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(
        docs, Vocabulary.read("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )

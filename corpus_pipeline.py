"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels``
and ``benchmark``. The first four only filter rows and preserve all columns, regardless of name.
Null and empty texts count as duplicates of each other, so only one is kept. Identical rows are also
deduplicated. Rows with a null ID are filtered by text like any other, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.decontamination import drop_contaminated
from botsieve.llm.exact_dedup import DigestIndex, deduplicate
from botsieve.llm.near_dedup import near_duplicate_groups
from botsieve.llm.packing import pack_pieces
from botsieve.llm.survivors import drop_duplicate_documents
from botsieve.llm.toxicity import drop_toxic
from botsieve.session import new_folder_path
from botsieve.sources.folders import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and their labels, then drop those it flags."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(docs, queries.toxicity_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest ID."""
    index = DigestIndex.sized_for(docs, new_folder_path(spark, "digest-index"))
    return drop_duplicate_documents(docs, deduplicate(docs, index))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return drop_duplicate_documents(docs, groups.withColumn("kept", is_canonical))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs

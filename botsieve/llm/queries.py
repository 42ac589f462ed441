"""Predefined queries over a directory with ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each query applies one operator to a full table. Texts and token ids are replaced with checksums
where the output would be as large as the corpus. Vocabularies are read from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm import packing, token_counts, token_files, toxicity
from botsieve.llm.decontamination import with_leaks
from botsieve.llm.encoding import tokenizer_file
from botsieve.llm.exact_dedup import DigestIndex, deduplicate
from botsieve.llm.html_text import with_main_text
from botsieve.llm.language import train_language_model, with_language
from botsieve.llm.line_dedup import remove_repeated_chunks
from botsieve.llm.near_dedup import near_duplicate_groups
from botsieve.operators.joins import broadcast_if_small
from botsieve.session import new_folder_path

END_ID = 1
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096

STORAGE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a column that flags the third of document ids held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def toxicity_model(docs_df: DataFrame, labels_df: DataFrame) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training split. Non-toxic labels are only used for the prior."""
    unlabelled_df = docs_df.filter(~held_out()).select("doc_id", "text")
    train_labels_df = labels_df.filter(~held_out()).select("doc_id", "toxic")
    labelled_df = unlabelled_df.join(broadcast_if_small(train_labels_df), "doc_id")
    prior = toxicity.class_prior(labelled_df)
    return toxicity.train_toxicity_model(
        labelled_df.filter("toxic = 1"), unlabelled_df, prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    docs_df = read_corpus_table(spark, data_dir)
    model = toxicity_model(docs_df, read_corpus_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.with_toxicity(docs_df, model).select(
        "doc_id", held_out(), "score", predicted
    )


def arrow_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and checksum each document."""
    path = new_folder_path(spark, "tokens")
    docs_df = read_corpus_table(spark, data_dir)
    tokenizer = tokenizer_file(STORAGE_TOKENIZER)
    token_files.write_token_files(docs_df, path, tokenizer, END_ID, SEQUENCE_TOKENS)
    return _with_checksum(token_files.read_token_files(spark, path))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    leaks_df = with_leaks(read_corpus_table(spark, data_dir), benchmark_df)
    ranked = F.transform(
        "leaks", lambda leak: F.struct(-leak.similarity, leak.alias("leak"))
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_min(ranked).leak.alias("closest"),
    ).select("doc_id", "contaminated", "n_items", "closest.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs_df = read_corpus_table(spark, data_dir)
    model = train_language_model(docs_df.filter(~held_out()))
    return with_language(docs_df, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new digest index in two loads and map each document to its retained copy."""
    docs_df = read_corpus_table(spark, data_dir)
    index = DigestIndex.sized_for(docs_df, new_folder_path(spark, "digest-index"))
    return deduplicate(docs_df, index, loads=2).drop("row_key")


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces_df = training_pieces(read_corpus_table(spark, data_dir))
    return packing.pack_pieces(pieces_df, SEQUENCE_TOKENS)


def training_pieces(docs_df: DataFrame) -> DataFrame:
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    return _with_checksum(
        packing.split_documents(docs_df, tokenizer, END_ID, SEQUENCE_TOKENS)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in the context window."""
    docs_df = read_corpus_table(spark, data_dir)
    tokenizer = tokenizer_file(COUNTING_TOKENIZER)
    return token_counts.prefix_token_counts(docs_df, tokenizer).select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")

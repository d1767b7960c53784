"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last preserve their input columns. Edge cases are handled by the underlying operators: the first stage
drops null or blank texts, and the second keeps one row from each set of duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from yieldmart import filesystem
from yieldmart.llm.bpe import Vocabulary, resolve_tokenizer_path
from yieldmart.llm.corpus import WORD_PATTERN, read_corpus, temp_column_name
from yieldmart.llm.near_duplicates import drop_near_duplicates
from yieldmart.llm.packing import chunk_documents, pack_pieces
from yieldmart.llm.quality import filter_by_policy
from yieldmart.llm.queries import VOCABULARY_FILE
from yieldmart.llm.repeats import remove_repeats
from yieldmart.llm.secret_scan import redact_secrets
from yieldmart.session import build_session, tune_shuffle_partitions
from yieldmart.sinks.scratch import ScratchSpace
from yieldmart.sources.tables import require_path, table_path

# A passage counts as long once it reaches either threshold. Common phrases and license lines are shorter and are kept.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250
# On-disk document bytes per shuffle partition. The derived sketches and passages are several times larger.
TARGET_PARTITION_BYTES = 10**7


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after the text has been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy."""
    return filter_by_policy(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages, and drop documents left with no words as a result."""
    had_words_col = temp_column_name("had_words")
    has_words = col("text").rlike(WORD_PATTERN)
    deduped_df = remove_repeats(
        docs.withColumn(had_words_col, has_words),
        window=PASSAGE_BYTES,
        words=PASSAGE_WORDS,
    )
    return _recompute_n_chars(
        deduped_df.filter(has_words.eqNullSafe(col(had_words_col))).drop(had_words_col)
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace private secrets with a placeholder, leaving widely copied example credentials unchanged."""
    return _recompute_n_chars(redact_secrets(docs, keep_examples=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's ``ids`` with its position in a 2048-token sequence."""
    vocabulary = Vocabulary.from_json_file(resolve_tokenizer_path(VOCABULARY_FILE))
    packed_df = pack_pieces(chunk_documents(docs, vocabulary))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each intermediate result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        # Packing materialises its own chunks, so its result stays valid after the scratch tables are deleted.
        return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the documents table")
    parser.add_argument("result_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    documents_path = require_path(spark, table_path(args.data_dir, "documents"))
    tune_shuffle_partitions(
        spark, filesystem.size_bytes(spark, documents_path), TARGET_PARTITION_BYTES
    )
    run(spark, args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()

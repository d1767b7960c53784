"""Reports that run each corpus operator on its full table and replace large outputs with digests.

The reports are small enough to store alongside a data release and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from yieldmart.llm.bpe import (
    Vocabulary,
    decode_ids,
    encode_texts,
    resolve_tokenizer_path,
)
from yieldmart.llm.chat import format_conversations, summarize_formatted_conversations
from yieldmart.llm.class_model import score_texts, train_class_model
from yieldmart.llm.corpus import read_corpus, text_or_empty
from yieldmart.llm.near_duplicates import near_duplicate_groups
from yieldmart.llm.neighbours import nearest_neighbours
from yieldmart.llm.packing import chunk_documents, pack_pieces
from yieldmart.llm.parity import Similarity
from yieldmart.llm.quality import BASE_POLICY, apply_policy, evaluate_rules
from yieldmart.llm.repeats import find_repeats
from yieldmart.llm.secret_scan import BASE_DETECTORS, scan_secrets
from yieldmart.llm.sharding import assign_shards

RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, their spans, and how many look live versus like examples.

    Spans from base detectors cover the full match, so an assignment's span starts at its keyword.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def expand_to_full_match(span: Column) -> Column:
        return when(
            span.kind.isin(base_kinds), span.withField("start", span.match_start)
        ).otherwise(span)

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, expand_to_full_match))
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, base_kinds),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind.isin(base_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(F.filter("secrets", lambda span: ~span.is_example))
        .cast("long")
        .alias("n_live"),
        size(F.filter("secrets", lambda span: span.is_example))
        .cast("long")
        .alias("n_examples"),
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations and summarise each one by parsing the formatted output."""
    return summarize_formatted_conversations(
        format_conversations(turns, section_turns=None), in_order=True
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    encoded = encode_texts(
        read_corpus(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeat_report(
    spark: SparkSession, data_dir: str, passage_words: int = 51
) -> DataFrame:
    """Report how much of each document is duplicated anywhere in the corpus, with a digest of the remaining text.

    Only repeats of 400 bytes or more are removed. Runs of ``passage_words`` words are usually shorter than that, so
    ``n_passages`` and ``n_passage_bytes`` count the text covered by such repeated runs whether or not it is removed.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    passage_bytes = aggregate(
        "passages", lit(0), lambda total, span: total + (span.end - span.start)
    )
    return find_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text"),
        passage_words=passage_words,
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_passages"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failure bitmask, and results under the base and standard policies."""
    return apply_policy(evaluate_rules(read_corpus(spark, data_dir))).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (BASE_POLICY.violations() != 0).alias("base_failed"),
        *["kept", "failures", "policy"],
    )


def neighbour_report(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Report the ten nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot assignment across eight shards.

    ``law`` names the balancing criterion, which is equal bytes per shard. ``grown_shard`` is null because adding
    a shard requires recomputing the assignment.
    """
    return assign_shards(read_corpus(spark, data_dir)).select(
        *["doc_id", "size", "text_crc32"],
        lit("bytes").alias("law"),
        *["shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk with the checksum of its token ids and its position in a training sequence."""
    vocabulary = Vocabulary.from_json_file(
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    )
    chunks = chunk_documents(read_corpus(spark, data_dir), vocabulary)
    packed = pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model trained on about 80% of them."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", fold.eqNullSafe(1).alias("held_out")
    )
    model = train_class_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        *["doc_id", "held_out", "n_tokens", "n_known"],
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        *["base_score", "score", "perplexity"],
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a 90% Jaccard threshold on three-word shingles."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), Similarity(shingle_words=3, percent=90)
    )
    return groups.select("doc_id", "n_shingles", "component_id")

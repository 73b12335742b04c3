"""Predefined queries that run the corpus operators on a directory with ``documents`` and ``benchmark`` tables.

Each query returns a report with counts and digests instead of large text and token id columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from pricemill.llm import chat
from pricemill.llm.corpus import DOC_KEY_COL, read_table
from pricemill.llm.decontamination import flag_contamination
from pricemill.llm.language_id import train_language_identifier
from pricemill.llm.line_dedup import remove_repeated_lines
from pricemill.llm.near_duplicates import cluster_near_duplicates
from pricemill.llm.packing import tokenize_and_split, pack_pieces
from pricemill.llm.quality import assess_quality
from pricemill.llm.token_files import read_documents, write_token_files
from pricemill.llm.tokens import token_count, get_tokenizer_path
from pricemill.session import make_scratch_path

VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the third marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = train_language_identifier(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, then read back each document's offset, length and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(VOCABULARY),
        FILE_END_ID,
    )
    stored_docs = read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from each formatted conversation.

    Hashing needs the full text in a single value, so the few multi-segment conversations are concatenated last.
    """
    segments, unsplit_conversations = map(_parse_segments, chat.format_by_length(turns))
    listagg_template = "listagg({0}) WITHIN GROUP (ORDER BY segment NULLS LAST) AS {0}"
    merged_conversations = segments.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(expr(listagg_template.format(name)) for name in ("transcript", "loss")),
    )
    return merged_conversations.unionByName(
        unsplit_conversations.drop("segment")
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_segments(segments: DataFrame) -> DataFrame:
    formatted = col("formatted")
    turn_texts = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return segments.withColumn("turns", chat.parse_turns(formatted)).select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        array_join(turn_texts, "").alias("transcript"),
        array_join(chat.extract_loss_texts(formatted, col("loss_spans")), "").alias(
            "loss"
        ),
        length(formatted).alias("formatted_chars"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and return each document's text and removed line count."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        DOC_KEY_COL
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(VOCABULARY),
        PACKING_END_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")

"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. All stages except the last preserve their input columns, including extra ones. Every stage
accepts an empty table, and null ids, languages and sources are treated like any other value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pricemill.llm.corpus import ROW_COL, read_table
from pricemill.llm.decontamination import drop_contaminated
from pricemill.llm.line_dedup import remove_repeated_lines
from pricemill.llm.near_duplicates import drop_near_duplicates
from pricemill.llm.packing import pack_documents
from pricemill.llm.quality import drop_low_quality
from pricemill.llm.queries import PACKING_END_ID, VOCABULARY
from pricemill.llm.tokens import get_tokenizer_path
from pricemill.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers for their language and source.

    Rows with the same id and text are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and update ``n_chars``, dropping documents that are left with only whitespace.

    Texts that were already null or empty are kept, as are duplicate rows, which count as a single document.
    """
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias(ROW_COL))
    )
    is_unchanged = col("n_removed_lines") == 0
    columns = {name: col(ROW_COL)[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position. Null or empty text yields only the end token."""
    return pack_documents(docs, get_tokenizer_path(VOCABULARY), PACKING_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

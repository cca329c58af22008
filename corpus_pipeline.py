"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame`` over everything the stage
before it kept.  Between stages the documents are written as Parquet and read back, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, decontamination, line_dedup, near_dedup, toxicity
from tickframe.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below 0.5 by a model fitted on the table ``labels``.

    Where labels teach nothing, as in an empty table, all documents stay.  Null texts count
    as empty ones; all columns of ``docs`` are returned as they are.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    if not toxicity.has_learned(model):
        return docs
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where("toxicity < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with each repeated line left in one place only; ``n_chars`` follows the text."""
    left = line_dedup.without_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return left
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are free of passages from the table ``benchmark``."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token_ids, n_tokens and the decoded text of every document."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "text"), bpe.tokenizer_path())
    return coded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs

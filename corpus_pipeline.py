"""From raw documents to training tokens, in stages that each work on what the last one kept.

Each stage takes a session, the documents left so far and the folder of the landed tables, and
returns a DataFrame. ``run`` writes every stage's result to the session's shared folder and reads
it again, so a lost executor never costs more than the stage it was working on.

Ids may be missing or repeat. So the first stage numbers the rows it keeps, in the column ``kept_row``, and
later stages decide by that number which rows to drop. Documents may have any other columns; only one that is
itself called ``kept_row`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import vocabulary_file
from civicflow.llm.bpe import encode_documents
from civicflow.llm.contamination import find_leaks
from civicflow.llm.language import identify_languages
from civicflow.llm.simhash import near_duplicates
from civicflow.llm.toxicity import flag_toxic
from civicflow.session import new_run_dir
from civicflow.tables import table_path


def _packed(docs: DataFrame) -> DataFrame:
    """What the text operators read, and the whole row in ``row``, where no column clashes with their results."""
    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    return docs.select("doc_id", "text", "lang", row)


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c == "text" else F.col("row")[c].alias(c) for c in columns))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents whose ``kept_row`` is not among ``rows``. These are written first, so that Spark knows their
    size and moves the texts only if the rows are too many to send to every task."""
    path = new_run_dir(docs.sparkSession, "removed")
    rows.select("kept_row").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "kept_row", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter, fill in missing languages and number the rows.

    If no document has a language to learn from, those with letters stay, as ``und``.
    """
    found = identify_languages(_packed(docs), F.col("lang").isNotNull(), keep=["text", "row"])
    kept = found.where(F.col("text").rlike(r"\p{L}"))
    kept = kept.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")))
    return _unpacked(kept, docs.columns).withColumn("kept_row", F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity chain flags; without labels it flags none."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return _unpacked(flag_toxic(_packed(docs), labels, keep=["text", "row"]).where(~F.col("toxic")), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the first with the smallest id, if any has one."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "kept_row").alias("doc_id")
    copies = near_duplicates(docs.select(key, "text"), shingle=3, distance=3)
    return _without(docs, copies.where("doc_id.kept_row <> component_id.kept_row").select("doc_id.kept_row"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = docs.select(F.col("kept_row").alias("doc_id"), "text")
    leaks = find_leaks(rows, spark.read.parquet(table_path(root, "benchmark")))
    return _without(docs, leaks.select(F.col("doc_id").alias("kept_row")))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    coded = encode_documents(docs, vocabulary_file("byte_bpe_50k.json"), decode=True,
                             keep=["doc_id", "lang", "source", "text"])
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

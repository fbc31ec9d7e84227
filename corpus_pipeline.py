"""From raw documents to encoded training text, one operator per stage.

Each stage is a function of ``(spark, docs, sf_dir)`` that returns the rows it
keeps with all columns of ``documents``; the last returns their encodings.
:func:`run` writes each stage's result as Parquet to the shared work folder
and reads it back as the next stage's documents.

Rows are judged and dropped one by one, also where their ``doc_id`` is null or
repeated: a stage numbers its input's rows and gives the numbers to the operator
as ids.  It writes the numbers that go, which are few next to the texts, and
removes them with a join whose strategy follows from their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm import byte_bpe, decontaminate, language_id, ngram_join, quality
from skymetrics.session import new_work_dir
from skymetrics.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row`` that stays the same whenever the rows are read."""
    is_table = docs._jdf.queryExecution().analyzed().children().isEmpty()
    if not is_table or not docs.inputFiles():
        path = new_work_dir(spark, "numbered_rows")
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path)
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    numbers = spark.createDataFrame([(name, i << 40) for i, name in enumerate(files)], "_file string, _first long")
    return placed.join(F.broadcast(numbers), "_file").select(*docs.columns, (F.col("_first") + F.col("_row")).alias("_row"))


def _by_row(numbered: DataFrame) -> DataFrame:
    """The documents with their row numbers for ids."""
    return numbered.withColumn("doc_id", F.col("_row")).drop("_row")


def _without(spark: SparkSession, numbered: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """The documents without the rows whose numbers are the ids in ``dropped``."""
    path = new_work_dir(spark, stage)
    dropped.select(F.col("doc_id").alias("_row")).distinct().write.parquet(path)
    return numbered.join(spark.read.parquet(path), "_row", "left_anti").drop("_row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain enough."""
    rows = _numbered(spark, docs)
    return _without(spark, rows, language_id.identify_documents(_by_row(rows)).where("NOT kept"), "known_language")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition and compression rules."""
    return quality.good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    rows = _numbered(spark, docs)
    path = new_work_dir(spark, "groups")
    ids = rows.select(F.col("_row").alias("doc_id"), F.col("doc_id").alias("_id"))
    ngram_join.near_duplicate_groups(_by_row(rows)).select("doc_id", "component_id").join(ids, "doc_id").write.parquet(path)
    groups = spark.read.parquet(path)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("_id").alias("no_id"), "_id", "doc_id")).alias("first"))
    others = groups.where("component_id IS NOT NULL").join(first.select(F.col("first.doc_id").alias("doc_id")), "doc_id", "left_anti")
    return _without(spark, rows, others, "one_of_each_group")


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    rows = _numbered(spark, docs)
    leaks = decontaminate.find_leaks(_by_row(rows), read_table(spark, sf_dir, "benchmark"))
    return _without(spark, rows, leaks, "no_benchmark_items")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of each document's encoding."""
    return byte_bpe.encoding_digests(docs)


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("ngram_jaccard_join", one_of_each_group),
    ("benchmark_decontamination", no_benchmark_items),
    ("byte_level_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

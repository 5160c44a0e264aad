"""The corpus pipeline: from raw documents to token files for training.

Each stage takes (spark, docs, sf_dir) and returns a table that is written and
read again before the next one, so a failed run resumes at a stage and lost
executors cost no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.llm import decontamination, languages, mixing, near_duplicates, token_files
from comove.llm.corpus import read, stored
from comove.session import new_run_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among ``ids``."""
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped_ids"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, null and letterless texts among them."""
    dictionaries = languages.fit_dictionaries(docs)
    return docs.where(languages.identified("text", dictionaries)["accepted"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates.

    Rows that repeat a doc_id count once.  Rows without one cannot be told apart and all stay.
    """
    classes = stored(near_duplicates.near_duplicate_classes(docs), "classes")
    kept = _without(docs, classes.where("doc_id != class_id"))
    repeated = stored(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return _without(kept, repeated).unionByName(once)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, decontamination.find_benchmark_items(docs, read(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order in which training should read them.

    The files follow that order, which is how the next stage takes it up.
    """
    mixed = mixing.scheduled(docs)
    return (mixed.repartitionByRange("slot", "source", F.xxhash64("row.doc_id"))
            .sortWithinPartitions("slot", "source", F.xxhash64("row.doc_id")).select("row.*"))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the ids of all documents in the order of their files, and describe them."""
    folder = new_run_path(spark, "llm", "training_tokens")
    in_file_order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    token_files.write_tokens(docs, folder, token_files.default_tokenizer(), in_file_order)
    return token_files.described(token_files.read_tokens(spark, folder))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one wrote."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs

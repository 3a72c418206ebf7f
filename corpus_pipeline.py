"""From raw documents to packed training sequences: each stage reads what the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm import jaccard_join, line_dedup, packing, quality, toxicity
from monthline.llm.graph import written
from monthline.session import run_dir
from monthline.sources.tables import table_path


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    while name.lower() in {x.lower() for x in docs.columns}:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    name = free_name(docs, "quality")
    return quality.rate_quality(docs, column=name).where(F.col(name)["kept"]).drop(name)


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a network trained on the labelled ones among them."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic").where(toxicity.third("doc_id") != 1)
    weights = toxicity.fitted(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "toxic")
    name = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, weights, column=name).where(F.col(name) < 0.7).drop(name)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line that several of them hold left in the first one only."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-equal documents: that with the smallest id.

    Documents link when four fifths of their five-word shingles are equal.  Rows
    are numbered for this, since ids can repeat or be null.
    """
    row = free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), run_dir(spark, "numbered"))
    groups = jaccard_join.similar_groups(numbered, row, width=5, percent=80)
    smallest = F.min(F.struct(F.isnull("doc_id"), "doc_id", row))[row].alias(row)
    first = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(smallest)
    return numbered.join(first, row, "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with its token ids."""
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("quality", good_quality),
    ("toxicity", harmless),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs

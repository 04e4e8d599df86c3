"""Prepares a text corpus for training, stage by stage.

Each stage reads what the one before it kept, as a stored table, and returns a new one: toxic
documents go, then passages that earlier documents already have, near-duplicates and contaminated
documents; what is left is packed into training sequences. ``run`` applies all stages to the table
``documents`` of a folder, which also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontaminate import decontaminate
from sluice.llm.line_dedup import remove_repeated_passages
from sluice.llm.packing import pack_documents
from sluice.llm.simhash import keep_one_per_group
from sluice.llm.staging import stage
from sluice.llm.tokens import tokenizer_file
from sluice.llm.toxicity import remove_toxic
from sluice.sources.tables import read_table


#: Workers stay from stage to stage with what they remember, so packing is kept small here.
REMEMBERED_WORDS = 200_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return remove_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents free of test items, single shared spans cut out."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in pieces, each with its place in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), remembered=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of ``documents``; every stage's result is stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

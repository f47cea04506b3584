"""From raw documents to training files: the stages of the corpus, one after another.

Toxic documents go, one document of each group of near duplicates stays, benchmark
passages are cut out, sources are mixed to their target weights, and the mix is written as
token files. Each stage reads what the one before has stored.

All stages but the last keep the columns of the documents, further ones among them. Repeated
rows are documents of their own until the near duplicates go. Tables without rows, and labels
or a benchmark without any, are fine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emporium.llm.decontamination import remove_leaks
from emporium.llm.mixing import mixed_texts
from emporium.llm.near_texts import without_near_texts
from emporium.llm.token_files import END_OF_TEXT, read_token_files, token_id, write_token_files
from emporium.llm.toxicity import learn_toxicity, with_labels, without_toxic
from emporium.session import scratch_dir
from emporium.sources.files import file_system


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not find toxic; texts without words stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic(docs, learn_toxicity(with_labels(docs, labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words have none, and stay."""
    return without_near_texts(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``; those that are mostly such passages go."""
    return remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Stretches of the documents, with each source as often as its weight asks for; texts without words give none."""
    return mixed_texts(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token files, in its order; returns where each stretch is in them."""
    folder = scratch_dir(spark, "corpus-tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, folder, tokenizer, token_id(tokenizer, END_OF_TEXT), ordered=False, special_names=False)
    return read_token_files(spark, folder, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("mixing sources", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; returns what the last one does.

    What a stage has stored is removed once the next one is done with it.
    """
    docs, stored = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        result, folder = stage(spark, docs, sf_dir), scratch_dir(spark, name.replace(" ", "-"))
        result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
        if stored:
            files, path = file_system(spark, stored)
            files.delete(path, True)
        stored = folder
    return docs

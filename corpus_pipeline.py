"""From raw documents to training input: filter, clean, deduplicate, mix and tokenise.

Every stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. ``run`` writes each result as Parquet to the shared
folder and reads it again as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.llm.common import shared_dir
from floodcast.llm.language_id import has_letter, identify_languages
from floodcast.llm.line_dedup import drop_frequent_lines
from floodcast.llm.mixing import mix_sources
from floodcast.llm.pieces import encode_texts, row_key
from floodcast.llm.queries import prose_quality, tokenizer_file, word_count
from floodcast.llm.simhash import near_duplicates
from floodcast.sources.tables import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter. The prediction fills a missing ``lang``; without any labels to learn from it is ``und``."""
    found = identify_languages(docs, docs).filter(has_letter(F.col("text")))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each line that at least ten of them have only in the first of these; ``n_chars`` follows the text.

    So the lines of a text with many copies stay, in its first copy.
    """
    return drop_frequent_lines(docs, keep_first=True).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; a repeated row stays once."""
    kept = near_duplicates(docs).filter("id = component").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares: documents taken several times are repeated, others are left out."""
    size = word_count(F.col("text"))
    mixed = mix_sources(docs, size, prose_quality(F.col("text"), size)).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document instead of its text, with a check that they decode to it."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(), row_key("doc_id"))
    return encoded.withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("language", in_a_language),
    ("lines", without_shared_lines),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_by_source),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the whole table ``documents`` of ``sf_dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

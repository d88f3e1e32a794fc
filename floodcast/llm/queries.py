"""The corpus operators applied to the tables of a data folder, one function per result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodcast.llm.alignment import align_tokens, link_counts, support
from floodcast.llm.ann import nearest_neighbours
from floodcast.llm.common import checkpointed, shared_dir, stored
from floodcast.llm.language_id import identify_languages
from floodcast.llm.line_dedup import drop_frequent_lines
from floodcast.llm.mixing import mix_sources
from floodcast.llm.phrases import collocations
from floodcast.llm.pieces import encode_texts, row_key
from floodcast.llm.simhash import near_duplicates
from floodcast.llm.topk import exact_top_k
from floodcast.llm.url_filter import judge_urls
from floodcast.llm.vector_groups import near_duplicate_vectors
from floodcast.llm.warc import read_archives, write_archives
from floodcast.sources.tables import read_table


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def prose_quality(text: Column, words: Column) -> Column:
    """Weight of a document in the draw: 1 if its mean word length is usual in prose, else a quarter."""
    mean = F.char_length(text) / F.greatest(words, F.lit(1))
    return F.when(mean.between(3.5, 12), 1.0).otherwise(0.25)


def frequent_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the digest of what stays."""
    kept = drop_frequent_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    docs = read_table(spark, data_dir, "documents").withColumn("size", word_count(F.col("text")))
    sized = checkpointed(docs.select("doc_id", "source", "size", prose_quality(F.col("text"), F.col("size")).alias("quality")))
    mixed = mix_sources(sized, F.col("size"), F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs.drop("lang"), docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most often beyond chance."""
    return collocations(read_table(spark, data_dir, "documents"), 2000)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_file(), row_key("doc_id"))
    return encoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids", "lossless")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual the pairs are that end together."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"))
    links = F.size("links").cast("bigint")  # a group has one pair of tokens that end together
    counted = kept.withColumn("support", support(link_counts(kept)))
    return counted.select("doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "support.*", "groups_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector by Euclidean distance, found by the multi-index."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, 10, vector_col="embedding")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every vector, with its smallest member kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9, vector_col="embedding")
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def in_steps(vector: Column, steps: int) -> Column:
    """Each component times ``steps``, rounded down; kept as a double, since large ones don't fit into a long."""

    def down(x: Column) -> Column:
        scaled = x.cast("double") * steps
        cut = scaled % 1.0  # 0 for all large numbers; it has the sign of the number
        return F.when(F.abs(scaled) < float("inf"), scaled - cut - F.when(cut < 0, 1.0).otherwise(0.0)).otherwise(x.cast("double"))

    return F.transform(vector, down)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector, on components in steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors.select("vec_id", in_steps(F.col("embedding"), 64).alias("vector")), F.col("vec_id") % 20 == 0, 20)


#: Hosts and paths that are decided without a score.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    archives = f"{shared_dir(spark)}/archives-{uuid.uuid4()}"
    write_archives(read_table(spark, data_dir, "pages"), archives)
    found = read_archives(spark, archives)
    page = lambda c: F.nullif(F.regexp_extract(c, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("bigint")
    digest = F.when(F.col("record_type") == "revisit", F.regexp_extract("payload_digest", "^sha256:(.*)$", 1)).otherwise(F.sha2("payload", 256))
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )

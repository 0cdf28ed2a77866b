"""The corpus operators over stored tables: one function of (spark, folder) per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationmaster.llm import (
    budget_mix,
    chunk_reuse,
    compression_quality,
    hash_tree,
    neighbour_graph,
    ngram_ratio,
    prefix_tree_join,
    repeated_lines,
    repeated_passages,
    token_store,
    warc,
)
from stationmaster.llm.text import whole, words
from stationmaster.session import configure, fresh_dir
from stationmaster.sources.tables import table_path

#: Every fifth labelled document is held out of training.
FOLDS = 5
GOOD_FROM = 0.3
#: Target weights of the mix, by form, language and source; all others weigh 1.
MIX_LEVELS = ("form", "lang", "source")
MIX_WEIGHTS = {("article",): 3.0, ("book",): 2.0, ("article", "en"): 2.0, ("book", "en"): 2.0, ("article", "en", "src0"): 3.0}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 40 shards by its key, and in one of 41 after the tree has grown by one."""
    docs = _read(spark, folder, "documents")
    tree = hash_tree.layout(40)
    data = whole("text").cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(data) + 16).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"), hash_tree.shard_of(F.col("doc_id"), hash_tree.grown(tree)).alias("grown_shard"),
    )
    return hash_tree.place(rows, tree).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def encode_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    coded = chunk_reuse.encode_documents(docs, _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def _formed(docs: DataFrame) -> DataFrame:
    """Documents with `n_words` and `form`: note, article or book by their length."""
    n = F.col("n_words")
    form = F.when(n < 100, "note").when(n < 2000, "article").otherwise("book")
    return docs.withColumn("n_words", F.size(words(whole("text")))).withColumn("form", form)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many times each document is taken into a mix of half the corpus's words at the target weights."""
    docs = _formed(_read(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return budget_mix.mix(docs, MIX_LEVELS, F.col("n_words"), MIX_WEIGHTS, share=0.5, max_epochs=4.0)


def judge_by_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word figures and verdict of every document; documents labelled good are the trusted ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    trusted = _read(spark, folder, "labels").where("quality = 1")
    return ngram_ratio.judge(docs, trusted).drop("text")


def _quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> compression_quality.CompressionModel:
    return compression_quality.fit_from_tables(docs, _read(spark, folder, "labels"), allowed=~_held_out())


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learnt from four fifths of the labels."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scored = compression_quality.score(docs, _quality_model(spark, docs, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return prefix_tree_join.similar_texts(_read(spark, folder, "documents"))


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what is left of every document without lines that many share."""
    left = repeated_lines.drop_shared_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back place, length and checksum of each."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(_read(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    rows = token_store.read_tokens(spark, path)
    return rows.select("doc_id", "start", "n_tokens", token_store.ids_crc32("tokens").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere too."""
    left = repeated_passages.drop_repeated_passages(_read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector; the first of each group is kept."""
    found = neighbour_graph.near_vectors(_read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then read back size, digest and kind of each record.

    Each file is read by one task, so files of 32 MB keep the tasks short.
    """
    path = fresh_dir(spark, "archives")
    pages = _read(spark, folder, "pages")
    warc.write_warc(pages, path, file_mb=32)
    kind = pages.schema["page_id"].dataType
    return warc.read_warc(spark, path).select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


# The stages of a corpus pipeline: documents in, documents out.


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = compression_quality.score(docs, _quality_model(spark, docs, folder), name="_score")
    return scored.where(F.col("_score") >= GOOD_FROM).select(docs.columns)


def keep_own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many share, with `n_chars` counted anew."""
    return repeated_lines.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each near-duplicate group."""
    firsts = prefix_tree_join.similar_texts(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def keep_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Nine tenths of the words, at the target weights as far as the sources go; none is repeated."""
    taken = budget_mix.mix(_formed(docs), MIX_LEVELS, F.col("n_words"), MIX_WEIGHTS, share=0.9, max_epochs=1.0)
    return docs.join(taken.where("epochs > 0").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    coded = chunk_reuse.encode_documents(docs, _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")

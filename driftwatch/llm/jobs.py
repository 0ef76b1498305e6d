"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm import (
    decontaminate, fill_middle, language_id, mixing, neighbours, ngram_join, quality, repeats, resample, secrets, tokens,
    toxicity, url_filter)
from driftwatch.session import checkpoint_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


DOMAINS = {"reference": range(0, 5), "web": range(5, 15), "forum": range(15, 20)}
DOMAIN_WEIGHTS = {"reference": 0.5, "web": 0.35, "forum": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
TOKEN_SHARE = 0.9
MAX_EPOCHS = 2
SEED = 20
TOXIC_SCORE = 0.7


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return quality.score_quality(table(spark, folder, "documents"), trusted)


def mixing_weights(spark: SparkSession) -> DataFrame:
    """Domains by ``DOMAIN_WEIGHTS``, in each the languages by ``LANGUAGE_WEIGHTS``,
    in each of those all sources alike."""
    rows = [([d], w) for d, w in DOMAIN_WEIGHTS.items()]
    rows += [([d, lang], w) for d in DOMAIN_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()]
    return spark.createDataFrame(rows, mixing.WEIGHTS_SCHEMA)


def source_domain(source: Column) -> Column:
    """The domain of a source; ``other`` for one that ``DOMAINS`` does not list."""
    domain = F.lit("other")
    for name, numbers in DOMAINS.items():
        domain = F.when(source.isin([f"src{i}" for i in numbers]), name).otherwise(domain)
    return domain


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, and how often each, that meet the target weights."""
    docs = table(spark, folder, "documents").withColumn("domain", source_domain(F.col("source")))
    return mixing.mix_sources(docs, ["domain", "lang", "source"], mixing_weights(spark), TOKEN_SHARE, MAX_EPOCHS, SEED).select(
        "doc_id", "domain", "lang", "source", "epoch")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by ``URL_RULES`` and by its aliases."""
    return url_filter.judge_urls(table(spark, folder, "pages"),
                                 spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with their spans."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of three-word runs are alike by nine tenths, as groups."""
    return ngram_join.similar_groups(table(spark, folder, "documents"), words=3, percent=90)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that one
    with a smaller id has."""
    return repeats.drop_repeats(table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other names and numbers."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn by it."""
    return resample.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut to fill in its middle, with digests of the output and of
    the text restored from it."""
    cut = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a third is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids and report, from the files, where each
    document starts, its number of ids and their checksum."""
    return token_report(table(spark, folder, "documents"))


def token_report(docs: DataFrame) -> DataFrame:
    """``encode_documents`` for any documents."""
    path = tokens.fresh_path(checkpoint_dir(docs.sparkSession))
    tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path, END_ID)
    return (tokens.read_tokens(docs.sparkSession, path, tokens.ids_crc32)
            .withColumnRenamed("summary", "ids_crc32").withColumn("path", F.lit(path)))

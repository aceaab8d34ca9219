"""Jobs that run each corpus operator on a folder with the ``documents`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, explode, lit, sha2

from waylake.llm import presets
from waylake.llm.bpe import encode_documents
from waylake.llm.exact_dedup import duplicate_groups
from waylake.llm.jaccard_join import similarity_classes
from waylake.llm.language_id import identify_languages
from waylake.llm.line_dedup import drop_repeated_lines
from waylake.llm.lm_scoring import score_documents
from waylake.llm.mixing import plan_mix
from waylake.llm.token_counts import count_tokens
from waylake.llm.url_filter import apply_url_rules


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the labels for evaluation."""
    docs = read_documents(spark, folder).withColumn("held_out", _is_held_out(4))
    identifier = presets.language_identifier(docs.where("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page according to the longest rule that matches its URL."""
    pages_df = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules_df = spark.range(1).select(explode(lit(list(map(list, presets.URL_RULES)))))
    rules_df = rules_df.selectExpr(
        "col[0] AS host", "col[1] AS path", "col[2] AS verdict"
    )
    return apply_url_rules(pages_df, rules_df).drop("url")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens using a unigram tokenizer."""
    token_count = count_tokens("text", presets.unigram_scores())
    return read_documents(spark, folder).select("doc_id", token_count.alias("n_tokens"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that also occur in a document with a smaller id, and hash the remaining text."""
    docs = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's near-duplicate cluster and its number of similarity links."""
    return similarity_classes(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and hash the token ids and decoded text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    encoded_df = encode_documents(docs, presets.byte_level_tokenizer(), decode=True)
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan_df = plan_mix(read_documents(spark, folder), presets.training_mixture())
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an n-gram model trained on six of the corpus's seven folds."""
    scores_df = score_documents(
        read_documents(spark, folder), train_on=~_is_held_out(7)
    )
    return scores_df.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicate texts, keeping the document with the largest id in each group."""
    groups_df = duplicate_groups(read_documents(spark, folder), keep="largest")
    return groups_df.withColumnRenamed("digest", "text_sha256")

"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return rows unmodified, including any extra columns. Null text is treated as empty,
null IDs rank last in tie-breaks, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from waylake.llm import presets
from waylake.llm.bpe import encode_documents
from waylake.llm.documents import text_or_empty
from waylake.llm.exact_dedup import drop_exact_duplicates
from waylake.llm.jaccard_join import drop_near_duplicates
from waylake.llm.language_id import filter_by_language_score
from waylake.llm.mixing import mix
from waylake.llm.queries import read_documents
from waylake.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled rows and keep documents in a known language.

    Documents with no letters are dropped, and unlabelled rows can still pass. If no row is
    labelled, every document containing a letter is kept.
    """
    presets.use_small_arrow_batches(spark)
    return filter_by_language_score(docs, presets.language_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the largest ID."""
    presets.use_small_arrow_batches(spark)
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest ID per cluster."""
    presets.use_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so each source, including null, nears its target word share."""
    return mix(docs, presets.training_mixture())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` validation flag."""
    presets.use_small_arrow_batches(spark)
    encoded_df = encode_documents(docs, presets.byte_level_tokenizer(), decode=True)
    round_trip = encoded_df["decoded"] == text_or_empty("text")
    return encoded_df.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

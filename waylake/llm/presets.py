"""Preset vocabularies and parameters for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from waylake.llm.bpe import ByteLevelBpe
from waylake.llm.language_id import LanguageIdentifier, fit_identifier
from waylake.llm.mixing import Mixture, cyclic_weights
from waylake.llm.tokenizer_files import read_piece_scores, read_ranks, tokenizer_file
from waylake.llm.url_filter import ALLOW, BLOCK

# URL filter rules for the crawl, as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

ARROW_BATCH_BYTES = 4 << 20


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python workers. This does not affect results.

    Both the JVM buffers and the Python workers retain memory for the largest batch they have
    processed, which adds up when one executor runs several operators in sequence.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def language_identifier(
    labelled_df: DataFrame, tokenizer_dir: str | None = None
) -> LanguageIdentifier:
    """Fit a language identifier using the multilingual byte-level vocabulary."""
    pieces = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return fit_identifier(labelled_df, list(pieces))


def unigram_scores(tokenizer_dir: str | None = None) -> dict[str, float]:
    """Load the pieces and scores of the 32k SentencePiece vocabulary."""
    return read_piece_scores(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def byte_level_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    """Load the 50k byte-level BPE tokenizer."""
    return ByteLevelBpe(
        read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    )


def training_mixture() -> Mixture:
    """Return a 1.5x mixture with round-robin weights 3, 1, 2 and at most 2 copies per document."""
    return Mixture(cyclic_weights(3, 1, 2), budget=1.5, max_repeats=2)

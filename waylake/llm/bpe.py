"""Byte-level BPE encoding and decoding of text columns. Both are row-wise and need no shuffle."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size, struct

from waylake.llm.batches import (
    gather_runs,
    chunk_strings,
    strings_to_bytes,
    chunk_slices,
)
from waylake.llm.bpe_split import PatternSplitter
from waylake.llm.bpe_transducer import MergeTable, Transducer
from waylake.llm.documents import packed, text_or_empty, unpack_rows
from waylake.llm.utf8_stream import Utf8StreamDecoder
from waylake.operators.frames import with_pushdown_barrier

# Input size per output batch: bytes of text when encoding, token ids when decoding.
_BATCH_SIZE = 1 << 20


class ByteLevelBpe:
    """A byte-level BPE tokenizer that uses merge ranks as token ids and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merges = MergeTable(ranks)
        self._decoder = _Decoder(ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an ``array<int>`` of token ids, empty for null or empty text.

        Each match of ``bpe_split.SPLIT_PATTERN`` is encoded independently.
        """
        merges, splitter = self._merges, PatternSplitter()

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, splitter, merges)

        return bpe_encode(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text, treating a null array as empty.

        Null ids, out-of-vocabulary ids and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        decoder = self._decoder

        @arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (texts for batch in batches for texts in decoder.texts(batch))

        return bpe_decode(coalesce(ids, array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text, returning a struct of ``token_ids`` and ``decoded``.

        Equivalent to ``encode`` followed by ``decode``, but uses one Python worker instead of two.
        """
        merges = self._merges
        splitter = PatternSplitter()
        decoder = self._decoder

        @arrow_udf("token_ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _encode_batches(batches, splitter, merges):
                decoded = pa.concat_arrays(decoder.texts(ids))
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded"]
                )

        return bpe_round_trip(text_or_empty(text))

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode ids incrementally: yield the text each chunk completes, then flush the rest."""
        return self._decoder.stream(np.fromiter(chunk, np.int64) for chunk in chunks)


def _encode_batches(
    batches: Iterator[pa.Array], splitter: PatternSplitter, merges: MergeTable
) -> Iterator[pa.ListArray]:
    transducer = Transducer(merges)
    for texts in chunk_strings(batches, _BATCH_SIZE):
        matches = splitter.split(texts)
        ids, id_offsets = gather_runs(*transducer.encode(matches.distinct), matches.ids)
        yield pa.ListArray.from_arrays(
            id_offsets[matches.offsets].astype(np.int32), ids
        )


class _Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        replacement = "�".encode()
        self._unknown_id = max(id_to_token) + 1
        token_bytes = [
            id_to_token.get(rank, replacement) for rank in range(self._unknown_id + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown_id), ids, self._unknown_id
            )
            yield utf8_decoder.feed(
                strings_to_bytes(self._spellings.take(lookup_ids))[0].tobytes()
            )
        yield utf8_decoder.finish()

    def texts(self, batch: pa.ListArray) -> Iterator[pa.Array]:
        for row_slice in chunk_slices(batch.value_lengths().to_numpy(), _BATCH_SIZE):
            yield pa.array(
                [self._text(row.values) for row in batch[row_slice]], pa.string()
            )

    def _text(self, ids: pa.Array) -> str:
        values = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
        chunks = (
            values[i : i + _BATCH_SIZE] for i in range(0, len(values), _BATCH_SIZE)
        )
        return "".join(self.stream(chunks))


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and the token count ``n_tokens`` to every row, including duplicates.

    If ``decode`` is true, also add the text decoded from those ids as ``decoded``.
    """
    if decode:
        result = tokenizer.round_trip("text")
    else:
        result = struct(tokenizer.encode("text").alias("token_ids"))
    df = with_pushdown_barrier(packed(docs, text=col(text_col)), result=result)
    result_cols = {
        name: col("result")[name] for name in df.schema["result"].dataType.names
    }
    return unpack_rows(
        df, **result_cols, n_tokens=size("result.token_ids").cast("long")
    )

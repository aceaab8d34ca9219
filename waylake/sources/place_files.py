"""Read the place dump and province code file as numbered lines from text files or ZIP archives."""

import io
import itertools
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from waylake.operators.ordering import Ordering
from waylake.scratch import materialize

# Member of the downloaded archive that contains the country's place records.
DUMP_MEMBER = "ES.txt"

_LINES_PER_BATCH = 10_000
_LINE_SCHEMA = pa.schema(
    [("member_line", pa.int64()), ("line", pa.string()), ("problem", pa.string())]
)

# Exceptions the standard library raises for corrupt, encrypted or incorrectly encoded archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_member_text(content: bytes, member: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        zipfile.ZipFile(io.BytesIO(content)).open(member), "utf-8", newline="\n"
    )


def _find_archive_error(content: bytes | None, member: str) -> str | None:
    """Return an error code if the archive member is unreadable, otherwise ``None``.

    Reads the entire member, because a checksum mismatch is only detected at the end.
    """
    if not content:
        return "empty"
    try:
        with _open_member_text(content, member) as reader:
            while reader.read(1 << 20):
                pass
    except KeyError:
        return "missing_member"
    except _ARCHIVE_ERRORS:
        return "damaged"
    return None


def _iter_member_lines(contents: pa.Array, member: str) -> Iterator[tuple]:
    for row_index, scalar in enumerate(contents):
        content = scalar.as_py()
        if error_code := _find_archive_error(content, member):
            yield row_index, None, None, error_code
            continue
        with _open_member_text(content, member) as reader:
            for line_no, line in enumerate(reader, start=1):
                if line := line.removesuffix("\r\n").removesuffix("\n"):
                    yield row_index, line_no, line, None


def unpack_archives(archives_df: DataFrame, member: str = DUMP_MEMBER) -> DataFrame:
    """Replace the ZIP bytes in ``content`` with one row per non-empty line of ``member``.

    Adds ``member_line`` (1-based) and ``line``. An archive that cannot be fully read yields only
    an error row, with ``problem`` set to ``empty``, ``missing_member`` or ``damaged``.
    Archives are unpacked in parallel, and each is streamed rather than fully decompressed in memory.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _iter_member_lines(batch["content"], member)
            while chunk := list(itertools.islice(records, _LINES_PER_BATCH)):
                row_indices, *columns = zip(*chunk)
                output_batch = batch.drop_columns(["content"]).take(
                    pa.array(row_indices)
                )
                for field, values in zip(_LINE_SCHEMA, columns):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    line_schema = StructType.fromDDL("member_line bigint, line string, problem string")
    return archives_df.mapInArrow(
        unpack_batches, StructType([*archives_df.drop("content").schema, *line_schema])
    )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the ``.zip`` files in a directory as ``archive_id``, ``fetched_at`` and ``content``."""
    return spark.read.load(
        archive_dir, format="binaryFile", pathGlobFilter="*.zip"
    ).selectExpr(
        "xxhash64(path) AS archive_id",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        "content",
    )


def read_lines(spark: SparkSession, path: str, member: str = DUMP_MEMBER) -> DataFrame:
    """Read text files, or a member of ``.zip`` files, as ``line_no`` and ``line`` in file order.

    Raises ``ValueError`` for an unreadable archive so that it is not mistaken for an empty dump.
    """
    if path.lower().endswith(".zip"):
        archives_df = spark.read.load(path, format="binaryFile").select(
            "path", "content"
        )
        lines_df = materialize(unpack_archives(archives_df, member))
        if error_row := lines_df.where("problem IS NOT NULL").first():
            raise ValueError(
                f"cannot read {member} from {error_row.path}: {error_row.problem}"
            )
        order_cols = ["path", "member_line"]
    else:
        # IDs increase within each file split, and splits are ordered by byte offset.
        lines_df = materialize(
            spark.read.text(path).select(
                "_metadata.file_path",
                "_metadata.file_block_start",
                monotonically_increasing_id().alias("read_no"),
                col("value").alias("line"),
            )
        )
        order_cols = ["file_path", "file_block_start", "read_no"]
    return (
        Ordering.of(lines_df, [], order_cols)
        .number(lines_df, "line_no")
        .select("line_no", "line")
    )

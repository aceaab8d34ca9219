"""An exact edit distance join that only compares strings sharing a segment.

By the pigeonhole principle, if a string is split into k + 1 segments, k edits leave at least one
unchanged and at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Join two single-column DataFrames on a Levenshtein distance of at most ``max_edits``.

    The input columns must have different names. The result contains both, plus the distance in code
    points as ``edits``.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    num_segments = max_edits + 1
    explode_segments = f"explode(sequence(0, {max_edits})) AS piece"
    start = f"length * piece DIV {num_segments}"
    size = f"length * (piece + 1) DIV {num_segments} - {start}"

    index = right.selectExpr(
        right_col, f"length({right_col}) AS length", explode_segments
    ).selectExpr(
        right_col,
        "length",
        "piece",
        f"substring({right_col}, {start} + 1, {size}) AS text",
    )
    # At least one unchanged segment has no more edits than segments on each side of it.
    offsets = f"explode(sequence({-max_edits}, {max_edits}))"
    probes = (
        left.selectExpr(left_col, f"{offsets} AS growth")
        .selectExpr("*", f"length({left_col}) - growth AS length", explode_segments)
        .selectExpr("*", f"{offsets} AS shift")
        .where(f"abs(shift) <= piece AND abs(growth - shift) <= {max_edits} - piece")
        .where(f"length >= 0 AND {start} + shift >= 0")
        .selectExpr(
            left_col,
            "length",
            "piece",
            f"substring({left_col}, {start} + shift + 1, {size}) AS text",
        )
    )
    return (
        probes.join(index, ["length", "piece", "text"])
        .select(
            left_col,
            right_col,
            levenshtein(left_col, right_col, max_edits).alias("edits"),
        )
        .where("edits >= 0")
        .distinct()
    )

"""Allow and block rules for URLs, applied through a Bloom filter cascade instead of a join.

Every rule that could match a URL is encoded as a candidate key, such as ``block example.com/en/``.
The candidate keys of all URLs form the cascade's universe, so membership tests on them are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    instr,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    transform,
)

from waylake.llm.bloom_cascade import build_cascade
from waylake.llm.documents import ascii_lower, packed, unpack_rows
from waylake.operators.frames import with_pushdown_barrier

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def host_of(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def path_of(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    is_well_formed = expr("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
    return rules.where(is_well_formed & col("verdict").isin(ALLOW, BLOCK))


def _candidate_keys(rules: DataFrame) -> Column:
    """Build lookup keys by truncating a row's ``host`` and ``path`` to each distinct rule shape.

    A shape consists of a verdict, a host label count and a path length.
    """
    shape = expr("concat_ws(' ', verdict, size(split(host, '[.]')), length(path))")
    shapes = sorted(row[0].split() for row in rules.select(shape).distinct().collect())

    def build_key(shape: Column) -> Column:
        host = call_function(
            "substring_index", col("host"), lit("."), -shape[1].cast("int")
        )
        return _rule_key(shape[0], host, left("path", shape[2].cast("int")))

    return array_distinct(
        transform(lit(shapes).cast("array<array<string>>"), build_key)
    )


def _precedence(key: Column) -> Column:
    rule = substr(key, instr(key, " ") + 1)
    return struct(
        length(rule),
        length(substring_index(rule, "/", 1)),
        substring_index(key, " ", 1).alias("verdict"),
        rule.alias("rule"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by longer host, then block over allow. If no rule matches, the rule is null and the
    verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path. A null
    rule path is treated as empty. Rules with an invalid host, verdict or path are ignored.

    ``pages`` is scanned three times, so it must be deterministic. It is never shuffled.
    """
    rules = _filter_valid_rules(rules)
    packed_pages = packed(pages, host=host_of(url_col), path=path_of(url_col))
    candidates = _candidate_keys(rules)
    cascade = build_cascade(
        listed=rules.select(_rule_key(col("verdict"), col("host"), col("path"))),
        universe=packed_pages.select(explode(candidates)),
    )
    best_match = array_max(transform(cascade.listed_among(candidates), _precedence))
    return unpack_rows(
        with_pushdown_barrier(packed_pages, best=best_match),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )

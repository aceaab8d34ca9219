"""Test that the Bloom filter cascade is exact over its universe and URL verdicts match brute force."""

import random
import re

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from waylake.llm.bloom_cascade import build_cascade
from waylake.llm.presets import URL_RULES
from waylake.llm.url_filter import apply_url_rules
from waylake.settings import BROADCAST_BYTES

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


def expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, rule, verdict


def collect_verdicts(pages, rules: list[tuple]) -> list:
    rules = pages.sparkSession.createDataFrame(rules, RULES)
    return apply_url_rules(pages, rules).collect()


def test_deep_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("concat('key ', id)")
    listed_df = spark.range(0, 24_000, 40).selectExpr("concat('key ', id)")
    cascade = build_cascade(listed_df.union(listed_df), universe_df, probes=3)
    keys = pa.array([f"key {n}" for n in [*range(20_000), *range(20_000, 24_000, 40)]])
    expected = [int(key[4:]) % 40 == 0 for key in keys.to_pylist()]
    assert len(cascade.levels) >= 4 and cascade.levels[0].passes(keys).sum() > sum(
        expected
    )
    assert cascade.is_listed(keys).tolist() == expected
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * sum(expected)


def test_build_cascade_raises_when_broadcast_limit_is_exceeded(session_with):
    keys = session_with({BROADCAST_BYTES.key: 64}).range(2000).selectExpr("string(id)")
    with pytest.raises(ValueError, match=BROADCAST_BYTES.key):
        build_cascade(keys, keys)


def test_verdicts_match_brute_force_for_random_rules(spark):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/a", "/b", "/", "/ab"], k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/a', '#/b'])}"
        for _ in range(3000)
    ]
    actual = collect_verdicts(
        spark.createDataFrame(list(enumerate(urls)), PAGES), rules
    )
    assert_same_rows(
        [row[1:] for row in actual], [expected_verdict(url, rules) for url in urls]
    )


def test_handles_edge_case_urls_and_invalid_rules(spark, capsys):
    # All of these URLs are synthetic.
    urls = [None, "", "example.com/en/", "://", "x://com", "x://com/", "x://notcom/"]
    urls += [
        "HTTP://A.WWW.Example.COM/en/x",
        "a://awww.example.com/en/",
        "a://example.com/EN/",
    ]
    urls += ["a://example.com:80/en/", "a://example.com?/en/", "a?b://net/fr/\n://c#d"]
    urls += ["x://É.NET/es/", "a://net./es/"]
    urls += ["a://" + "x." * 50_000 + "net/es/" + "y" * 100_000]
    rows = [(None if n % 5 == 0 else n, url) for n, url in enumerate(urls)] * 2
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES))
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("co", "m/", "block"),
    ]

    verdicts_df = apply_url_rules(
        pages, spark.createDataFrame([*URL_RULES, *invalid_rules], RULES)
    )
    actual = verdicts_df.collect()
    assert_conflicting_columns_preserved(actual, "host")
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        [expected_verdict(url, URL_RULES) for _, url in rows],
    )
    verdicts_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([(1, "a://b/c")], PAGES)
    assert_same_rows(
        collect_verdicts(pages, []), [(1, "a://b/c", "b", "/c", None, "allow")]
    )
    assert collect_verdicts(pages.where("page_id > 1"), list(URL_RULES)) == []

import random
import re

import pytest
from pyspark.sql import functions as F

from caskledger.llm.bloom_cascade import build_cascade, contains
from caskledger.llm.queries import URL_RULES
from caskledger.llm.url_filter import apply_url_rules
from tests.support import assert_same_rows, final_plan, values

VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def run_url_filter(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(zip(urls), "url string").coalesce(2)
    rules_df = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(2)
    return apply_url_rules(pages_df, rules_df, **options)


def brute_force(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_example_urls_get_expected_verdicts_without_join_or_shuffle(spark):
    expected = [
        (
            "https://A.Example.NET/en/x?q=/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        (
            "http://example.com/de/#://b.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É\n.org/fr/ a\n", "É\n.org", "/fr/ a\n", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected], URL_RULES)
    assert_same_rows(values(result_df, *VERDICT_COLUMNS), expected)
    assert not re.search("Join|Exchange", final_plan(result_df))


@pytest.mark.parametrize(
    "cascade_bytes", [1 << 20, 500], ids=["one cascade", "in shares"]
)
def test_large_rule_set_matches_brute_force(spark, cascade_bytes):
    rng = random.Random(3)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefg", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy /", k=rng.randrange(4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["http://%s%s" % random_host_and_path() for _ in range(3000)] + [
        "http://" + "a." * 50_000 + "b/"
    ]
    result_df = run_url_filter(spark, urls, rules, cascade_bytes=cascade_bytes)
    assert_same_rows(
        values(result_df, *VERDICT_COLUMNS), [brute_force(url, rules) for url in urls]
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("A.org", None, "allow"),
        (None, "/", "allow"),
        ("b", "/", None),
        ("b", "c/", "allow"),
    ]
    result_df = run_url_filter(
        spark, ["x://a.org", "x:///", "x://b/", "x://bc/"], rules, default="block"
    )
    assert values(result_df, "rule", "verdict") == [
        ("a.org", "allow"),
        *[(None, "block")] * 3,
    ]
    assert values(run_url_filter(spark, ["x://a/"], []), "rule", "verdict") == [
        (None, "allow")
    ]
    assert run_url_filter(spark, [], URL_RULES).isEmpty()


def test_extra_columns_pass_through_without_internal_name_collisions(spark):
    columns = ["url", "row", "keys", "a.b", "host"]
    pages_df = spark.createDataFrame([("x://a.net/", 1, 2, 3, 4)], columns)
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(URL_RULES, ["host", "path", "verdict"])
    )
    assert values(result_df) == [("x://a.net/", 1, 2, 3, "a.net", "/", "net/", "block")]


def test_later_cascade_levels_correct_earlier_false_positives(spark):
    universe_df = spark.range(200_000).select(F.col("id").cast("string").alias("key"))
    levels = build_cascade(
        universe_df.filter("key LIKE '%7'"), universe_df, max_bytes=50_000
    )
    is_member = contains(levels, [b"%d" % i for i in range(200_000)])
    assert len(levels) >= 3
    assert is_member.nonzero()[0].tolist() == list(range(7, 200_000, 10))

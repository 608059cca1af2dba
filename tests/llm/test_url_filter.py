"""Test URL classification against brute-force matching of every rule with every URL."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from race_lake.llm.url_filter import DigestArray, classify_urls, write_rule_index
from tests.llm.corpus import PAGES_SCHEMA, row_counts, frame

RULES_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "verdict": pa.string()}
)

parametrize_index_modes = pytest.mark.parametrize(
    "max_index_bytes", [1 << 30, 0], ids=["in_place", "by_shard"]
)


def run_url_filter(spark, folder, rules, rows, shard_rules=1000, **options):
    write_rule_index(
        frame(spark, RULES_SCHEMA, rules), str(folder / "index"), shard_rules
    )
    return classify_urls(
        frame(spark, PAGES_SCHEMA, rows), str(folder / "index"), **options
    )


def test_digest_collisions_are_resolved_by_rule_text():
    digest_array = DigestArray(
        np.array([-5, 7, 7, 7, 9]), pa.array(list("abcde")), pa.array(["block"] * 5)
    )
    expected = {
        (7, "d"): 3,
        (7, "b"): 1,
        (7, "e"): -1,
        (9, "x"): -1,
        (10, "e"): -1,
        (-6, "a"): -1,
        (-5, "a"): 0,
    }
    digests, rules = zip(*expected)
    assert digest_array.find(np.array(digests), pa.array(rules)).tolist() == list(
        expected.values()
    )


@parametrize_index_modes
def test_parses_urls_and_matches_rules(spark, tmp_path, max_index_bytes):
    rules = [
        ("NET", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("ads.example", None, "block"),
    ]
    rules += [
        ("ads.example", "", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
    ]
    expected = {
        "https://WWW.Example.NET/en/É?q=/x#y": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?to=http://a.net/": ("example.net", "", None, "unknown"),
        "https://example.net:80/en/": ("example.net:80", "/en/", None, "unknown"),
        "x://ÄDS.ads.example#/": ("Äds.ads.example", "", "ads.example", "block"),
        f"http://{'a.' * 50_000}net/{'b/' * 50_000}": (
            f"{'a.' * 50_000}net",
            f"/{'b/' * 50_000}",
            "net/",
            "block",
        ),
        "http://a.org/\n": ("a.org", "/\n", None, "unknown"),
        "file:///net/": ("", "/net/", None, "unknown"),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "unknown")),
    }
    rows = [(page_id, url) for url in expected for page_id in (1, 1, None)]
    result_df = run_url_filter(
        spark, tmp_path, rules, rows, default="unknown", max_index_bytes=max_index_bytes
    )
    assert row_counts(result_df) == Counter(
        (page_id, *expected[url]) for page_id, url in rows
    )


@parametrize_index_modes
def test_sharded_index_matches_brute_force(spark, tmp_path, max_index_bytes):
    rng = random.Random(1)

    def make_host_and_path(num_labels, path_length):
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=num_labels)
        ), "/" + "".join(rng.choices("xy/", k=path_length))

    rules = {
        make_host_and_path(rng.randint(2, 4), rng.randrange(4)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(150)
    }
    urls = [
        make_host_and_path(rng.randint(1, 5), rng.randrange(6)) for _ in range(2000)
    ]

    def classify_brute_force(host, path):
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )

    rows = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    result_df = run_url_filter(
        spark,
        tmp_path,
        rule_rows,
        rows,
        shard_rules=20,
        max_index_bytes=max_index_bytes,
    )
    assert len(list(tmp_path.glob("index/*.arrow"))) > 4
    assert row_counts(result_df) == Counter(
        (page_id, *url, *classify_brute_force(*url)) for page_id, url in enumerate(urls)
    )


def test_oversized_index_is_not_copied_to_executors(spark, tmp_path):
    result_df = run_url_filter(
        spark,
        tmp_path,
        [("net", "/", "block")],
        [(1, "http://a.net/")],
        max_index_bytes=1,
    )
    assert row_counts(result_df, "rule", "verdict") == Counter([("net/", "block")])
    assert not [path for path in spark.sparkContext.listFiles if str(tmp_path) in path]


@parametrize_index_modes
def test_handles_empty_tables_and_rejects_malformed_rule(
    spark, tmp_path, max_index_bytes
):
    rule = ("net", "/", "block")
    page = (1, "http://a.net/")
    options = {"max_index_bytes": max_index_bytes}
    assert row_counts(
        run_url_filter(spark, tmp_path / "a", [], [page], **options), "rule", "verdict"
    ) == Counter([(None, "allow")])
    assert run_url_filter(spark, tmp_path / "b", [rule], [], **options).isEmpty()
    with pytest.raises(ValueError, match="slash"):
        run_url_filter(spark, tmp_path / "d", [("net", "work", "block")], [page])

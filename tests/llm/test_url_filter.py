import re

import pytest

from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, physical_plan, rows, table
from tradeflow.llm.plans import URL_RULES, url_verdicts
from tradeflow.llm.url_filter import Rule, classify_urls


def run_url_filter(spark, pages, outcomes=(), rules=URL_RULES):
    pages = with_conflicting_columns(table(spark, pages, "page_id long, url string"))
    return classify_urls(
        pages,
        with_conflicting_columns(table(spark, outcomes, "url string, bad boolean")),
        rules,
    )


def make_outcomes(host, bad_count, good_count):
    return [(f"https://{host}/", True)] * bad_count + [
        (f"https://{host}/", False)
    ] * good_count


def test_url_verdicts_use_longest_matching_rule(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    rows_by_page_id = {row["page_id"]: row for row in collect_dicts(verdicts_df)}
    assert not re.search("Python|Arrow|Pandas", physical_plan(verdicts_df))
    for page_id, url in read_sample_rows(data_dir, "pages", "page_id", "url"):
        row = rows_by_page_id.pop(page_id)
        host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        assert (row["host"], row["path"]) == (host.lower(), slash + rest)
        host_rules = [
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [
            rule for rule in host_rules if row["path"].startswith(rule.path)
        ]
        if best_match := max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            assert (row["rule"], row["verdict"]) == (
                best_match.host + best_match.path,
                best_match.verdict,
            )
        else:
            assert row["rule"] is None and (row["verdict"] == "block") == (
                row["bad_rate_bound"] > 0.5
            )
    assert not rows_by_page_id


def test_classifies_edge_case_urls(spark):
    # All URLs are synthetic.
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        ("HTTP://WWW.Éxample.NET/En/#/en/", "www.Éxample.net", "/En/", "net/", "block"),
        (
            "://a.example.net/en/x?u=http://b/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://me@example.com:80/de/", "me@example.com:80", "/de/", None, "allow"),
        ("http://org/fr/\nline", "org", "/fr/\nline", "org/fr/", "allow"),
        ("http://[::1]:80/", "[::1]:80", "/", None, "allow"),
        ("http://../", "..", "/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ] * 2
    verdicts_df = run_url_filter(
        spark, [(None, case[0]) for case in cases], [(None, True), ("http://a/", None)]
    )
    assert rows(verdicts_df.select("host", "path", "rule", "verdict")) == rows(
        [case[1:] for case in cases]
    )


def test_hosts_with_few_observations_shrink_toward_parent_domain_rate(
    spark, many_tasks
):
    outcomes = make_outcomes("new.good0.co.uk", 1, 0) + make_outcomes(
        "rogue.good1.co.uk", 300, 20
    )
    for n in range(6):
        for sub in "abcde":
            outcomes += make_outcomes(f"{sub}.good{n}.co.uk", 2, 38) + make_outcomes(
                f"{sub}.farm{n}.test", 37, 3
            )
    outcomes += make_outcomes("a.spam.co.uk", 40, 1) + make_outcomes(
        "b.spam.co.uk", 40, 1
    )
    outcomes += make_outcomes("c.spam.co.uk", 1, 0)
    hosts = [
        "new.good0.co.uk",
        "c.spam.co.uk",
        "me@rogue.good1.co.uk.:8080",
        "a.good1.co.uk",
        "a.farm0.test",
    ]
    hosts += ["unseen.good2.co.uk", "unseen.spam.co.uk", "unseen.co.uk", "unseen.test"]
    verdicts_df = run_url_filter(
        spark,
        [(n, f"http://{host}/") for n, host in enumerate(hosts)],
        outcomes,
        rules=(),
    )
    actual = sorted(collect_dicts(verdicts_df), key=lambda row: row["page_id"])
    rates = [row["bad_rate"] for row in actual]
    assert [actual[n]["verdict"] for n in (0, 2, 3, 4, 5)] == [
        "allow",
        "block",
        "allow",
        "block",
        "allow",
    ]
    assert rates[0] < 0.5 < rates[1] and rates[5] < rates[7] < 0.5 < min(
        rates[6], rates[8]
    )


def test_single_host_posteriors_match_hand_computed_values(spark):
    # Without siblings, each prior has a weight of 10 pages; the host's 10 pages have a domain-level weight of 5.5.
    pages = [(1, "http://a.b.test/"), (2, "http://unseen.b.test/")]
    verdicts_df = run_url_filter(spark, pages, make_outcomes("a.b.test", 9, 1)).select(
        "page_id", "verdict", "bad_rate"
    )
    assert_same_rows(
        verdicts_df,
        [(1, "block", (9 + 5) / (10 + 10)), (2, "allow", (0.9 * 5.5 + 5) / (5.5 + 10))],
    )


def test_empty_input_returns_no_rows_and_invalid_verdict_is_rejected(spark):
    assert run_url_filter(spark, []).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], rules=[Rule("deny", "net")])

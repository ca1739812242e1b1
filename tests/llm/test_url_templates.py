"""URL parts and rules against plain string code; learned templates on an invented site."""

import pytest

from fareflow.llm import url_templates as u

URLS = [
    None, "", "no scheme", "a://", "http://Example.ORG", "http://example.org?x=/en/1", "http://www.example.org/es/5#/en/1", "http://example.org/en/12/a//b?c",
    "http://badexample.org/en/1", "HTTPS://X.com/fr/", "http://x.com/fr", "x.com://y.com/de/1?://z.org/", "http://ÀB.com/de/é\nf", "http://org/", "http://a.net/de/1",
    "http://org/" + "a/" * 5000, "http://x.com/de/1", "http://x.com/de/1",
]


def plain(url):
    """Host, path, rule and its verdict."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    tail = rest[end:]
    path = tail[: min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
    fit = [r for r in u.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_decide_first(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in u.judged_urls(pages).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_templates_follow_the_labelled_pages_of_their_host(spark):
    """Pages of one section are blocked by a rule for some of its numbers; titles vary freely."""
    rules = [u.Rule("a.com", "/ads/x", "block"), u.Rule("a.com", "/news/x", "allow"), u.Rule("b.com", "/ads/x", "allow")]
    urls = [f"http://{host}/{part}/{start}{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'klmnopqrst'[i // 26]}/{i}"
            for host in ("a.com", "b.com") for part in ("ads", "news", "blog") for start in "xy" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = u.judged_urls(pages, rules).collect()
    assert {r["verdict"] for r in found if r["path"].startswith("/ads/y") and r["host"] == "a.com"} == {"block"}
    assert {r["verdict"] for r in found if r["path"].startswith("/news/y")} == {"allow"}
    assert {r["verdict"] for r in found if r["host"] == "b.com"} == {"allow"}
    assert {r["template"] for r in found if r["host"] == "a.com"} == {"/ads/*/#", "/news/*/#", "/*/*/*"}


@pytest.mark.parametrize("own, groups", [
    ([("a", 50, 50), ("b", 50, 49), ("c", 50, 1), ("d", 0, 0)], {("a", "b"), ("c",), (None, "d")}),
    ([], {(None,)}),
])
def test_similar_branches_merge(own, groups):
    found = u.merged_branches(0.5, sum(s for _, s, _ in own), sum(b for _, _, b in own), own)
    names = {}
    for segment, name, purity in found:
        names.setdefault((name, purity), []).append(segment)
    assert {tuple(sorted(g, key=str)) for g in names.values()} == {tuple(sorted(g, key=str)) for g in groups}


def test_an_empty_table(spark, tmp_root):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_root}/pages.parquet")
    assert u.judge_pages(spark, tmp_root).collect() == []

"""URL rules by hand-made cases, learned templates on a made-up site."""

from __future__ import annotations

from factorlab.llm.urls import judge_urls


def test_rules_and_odd_urls(spark):
    urls = [
        ("https://A.Example.ORG/en/17?x", "a.example.org", "/en/17", "example.org/en/1", "block"),
        ("http://example.org/en/2#a", "example.org", "/en/2", "org/", "allow"),
        ("x://myexample.org/es/1", "myexample.org", "/es/1", "org/", "allow"),
        ("http://b.com/de/", "b.com", "/de/", "com/de/", "block"),
        ("http://b.com/fr/://c.org/", "b.com", "/fr/://c.org/", "com/fr/", "allow"),
        ("http://b.org", "b.org", "", None, None), ("http://b.net?/fr/", "b.net", "", None, None),
        ("b.org/x", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
        ("http://b.org/" + "a/" * 20_000, "b.org", "/" + "a/" * 20_000, "org/", "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "t", "s") for i, u in enumerate(urls)], "page_id long, url string, template string, segment string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_learns_templates_per_host(spark):
    rules = {"shop.test/ad/1": "block", "shop.test/item/1": "allow"}
    urls = [f"http://shop.test/{kind}/{n}" for kind in ("ad", "item") for n in range(100, 400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, rules).collect()
    assert all(r.verdict == ("block" if r.path.startswith("/ad/") else "allow") for r in got)
    assert {r.template for r in got} == {"/ad/*", "/item/*"}


def test_branches_without_labels_are_judged_by_the_same_segment_elsewhere(spark):
    rules = {"a.test/de/": "block", "a.test/en/": "allow", "b.test/de/": "block"}
    sites = {("a.test", "de"): 60, ("a.test", "en"): 80, ("b.test", "de"): 40, ("b.test", "en"): 500, ("c.test", "de"): 50, ("c.test", "en"): 50}
    urls = [f"http://{host}/{part}/{n}" for (host, part), count in sites.items() for n in range(count)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    assert all(r.verdict == ("block" if r.path.startswith("/de/") else "allow") for r in got)


def verdicts(spark, rules, urls):
    return {r.path: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}


def test_rare_segments_with_labels_get_their_own_branch(spark):
    """A section with one URL in a thousand, and sections of a large host that has hundreds of them."""
    rules = {"big.test/": "allow", "big.test/ad/": "block", "other.test/a": "allow"}
    urls = [f"http://big.test/s{n % 300}/{n}" for n in range(20_000)] + [f"http://big.test/ad/{n}" for n in range(20)]
    urls += [f"http://other.test/{part}/{n}" for part in ("ad", "s1") for n in range(3)]
    urls += [f"http://new.test/{part}/{n}" for part in ("ad", "s1") for n in range(3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, rules).filter("host = 'new.test'").collect()
    assert {(r.template, r.verdict) for r in got} == {("/ad/*", "block"), ("/*/*", "allow")}


def test_deep_paths_split_where_labels_differ(spark):
    rules = {f"deep.test/a/b/c/d/{kind}/{n}": verdict for kind, verdict in (("x", "block"), ("y", "allow")) for n in (1, 2)}
    urls = [f"http://deep.test/a/b/c/d/{kind}/{n}" for kind in "xy" for n in range(10, 60)]
    got = verdicts(spark, rules, urls)
    assert all(verdict == ("block" if "/x/" in path else "allow") for path, verdict in got.items())


def test_templates_equal_a_plain_tree(spark):
    """The learned verdicts of two hosts against a tree built with dictionaries."""
    rules = {"p.test/u/1": "allow", "p.test/v/1": "block", "q.test/v/2": "block", "q.test/w/2": "allow"}
    urls = [f"http://{host}/{part}/{n}" for host in ("p.test", "q.test") for part in "uvw" for n in range(100, 300)]
    labels = {}
    for url in urls:
        host, part, n = url.split("//")[1].split("/")
        rule = f"{host}/{part}/{n[0]}"
        if rule in rules:
            labels.setdefault((host, part), []).append(rules[rule] == "block")
            labels.setdefault(part, []).append(rules[rule] == "block")
    overall = (sum(sum(v) for k, v in labels.items() if isinstance(k, str)) + 0.5) / (sum(len(v) for k, v in labels.items() if isinstance(k, str)) + 1)
    smooth = lambda found, usual: (sum(found) + 10 * usual) / (len(found) + 10)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, rules).collect():
        part = r.path.split("/")[1]
        assert abs(r.block_share - smooth(labels.get((r.host, part), []), smooth(labels.get(part, []), overall))) < 1e-9


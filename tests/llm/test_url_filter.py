import re

from pyspark.sql import functions as F

from showroom.llm import url_filter

SCHEMA = "page_id long, url string"


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


# Made up for the test: hosts, paths and schemes at the edges of the rules.
URLS = [
    None, "", "no-scheme.com/en/", "http://", "http://com/x", "https://WWW.Example.COM/en/1", "http://m.example.com/en/1",
    "http://example.com/en", "http://badexample.com/en/2", "http://a.net/es/", "http://a.net/es", "http://a.net?x=/es/",
    "http://a.net/fr/x://b.com/", "http://x.org/en/#t", "http://É.com/", "http://x.com", "http://x.com?q", "a\nb://c.com/\nd",
    "http://x.com//en/", "http://com./",
]


def test_rules_and_parts(spark):
    urls = URLS + [f"http://s{i % 7}.net/{'es' if i % 2 else 'de'}/{i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(urls)) + [(0, None)], SCHEMA).selectExpr("*", "'z' as host", "1 as label")
    got = url_filter.judge(df).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        host, path, rule, verdict = by_hand(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_trees_learn_what_blocked_urls_look_like(spark):
    rules = (("good.test", "/", "allow"), ("bad.test", "/", "block"))
    urls = []
    for i in range(600):
        long = f"/{i * 7919}/{i * 104729}?a={i}&b={i * 31}&c={i * 17}"
        urls += [f"http://good.test/page{i % 9}", f"http://bad.test{long}", f"http://new{i}.org/page{i % 9}", f"http://new{i}.org{long}"]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == (r.page_id % 4 == 3) for r in got)
    assert len(got) == 1200 and right >= 1140


def test_each_domain_has_its_own_rate(spark):
    # Made up for the test: 3,000 domains, each with ten labelled URLs of one verdict and one URL without a label.
    rows = [(d * 11 + i, f"http://d{d}.test/{i}", None if i == 10 else float(d % 2)) for d in range(3000) for i in range(11)]
    urls = spark.createDataFrame(rows, "page_id long, url string, label double").selectExpr(
        "*", "split_part(url, '/', 3) as domain", "if(label is null, null, pmod(xxhash64(url), 2)) as half")
    got = url_filter.with_blocked_rates(urls, "domain", "rate", F.lit(1.0)).where("label is null").collect()
    assert len(got) == 3000
    assert all(r.rate == (0.75 if r.page_id // 11 % 2 else 0.25) for r in got)


def test_rare_domains_do_not_give_their_label_away(spark):
    # Made up for the test: every labelled domain has one URL, and only the path tells the verdict.
    rules = (("test", "/good", "allow"), ("test", "/bad/", "block"))
    paths = ("good", "bad/b/c/d/e")
    urls = [f"http://h{i}.test/{paths[i % 2]}" for i in range(400)] + [f"http://x{i}.org/{paths[i % 2]}" for i in range(40)]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).where("rule is null").collect()
    assert len(got) == 40 and all((r.verdict == "block") == (r.page_id % 2 == 1) for r in got)


def test_without_examples_everything_is_allowed(spark):
    assert url_filter.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.verdict for r in url_filter.judge(spark.createDataFrame([(1, "http://x.org/")], SCHEMA)).collect()] == ["allow"]

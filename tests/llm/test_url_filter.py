from galecast.llm.url_filter import RULES, judge_addresses, page_links, rule_table


def plain_rule(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [rule for rule, _ in RULES if (host == (at := rule.split("/", 1))[0] or host.endswith("." + at[0])) and path.startswith("/" + at[1])]
    return host, path, max(fits, key=len, default=None)


URLS = [
    "http://a.example.com/en/1", "https://WWW.Example.com/en/1#x", "https://www.example.com/de", "http://x.net/es/1?y=/en/", "http://x.net/ES/1", "http://net/fr/", "http://x.org/en/", "a://b.com", "a://b.com?x/",
    "http://telecom/en/", "nothing", "", None, "x://y://com/en", "http://x.org/moved", "http://x.org/free", "http://old.org/a?utm_source=b", "https://www.old.org/a/", "http://x.org/en/",
]


def test_rules_and_groups(spark):
    pages = spark.createDataFrame([(k, url, k) for k, url in enumerate(URLS)], "page_id long, url string, host long")
    redirects = [("http://x.org/moved", "http://x.net/es/9"), ("http://x.net/es/9", "http://x.net/es/8"), ("http://x.org/free", "http://x.net/fr/1"), ("http://x.net/fr/1", "http://b.com/"),
                 ("http://old.org/a", "http://y.net/es/"), (None, "http://q.org/"), ("http://x.org/en/", "http://x.org/en/")]
    links = spark.createDataFrame(redirects, "src string, dst string")
    rows = {r.page_id: r for r in judge_addresses(pages, rule_table(spark), links).collect()}
    assert len(rows) == len(URLS)
    for k, url in enumerate(URLS):
        assert (rows[k].host, rows[k].path, rows[k].rule) == plain_rule(url), url
        if rows[k].rule:
            assert rows[k].verdict == dict(RULES)[rows[k].rule]
    verdict = {URLS[k]: r.verdict for k, r in rows.items() if r.rule is None}
    blocked = {url for url, v in verdict.items() if v == "block"}
    assert blocked == {"http://x.org/moved", "http://old.org/a?utm_source=b", "https://www.old.org/a/"}
    assert judge_addresses(pages.limit(0), rule_table(spark), links.limit(0)).count() == 0


def test_links_that_pages_state(spark):
    html = [
        '<head><link rel="canonical" href="http://a.com/x"></head>', "<LINK href='http://b.com/' rel=canonical>", '<meta http-equiv="Refresh" content="0; url=http://c.com/1">',
        '<link rel="canonical" href="/relative">', "canonical refresh", None, "",
        '<link rel="Canonical" href="http://d.com/">', '<link rel="CANONICAL" href="../up?x=1">', '<link rel="canonical" href="http://[bad">',
    ]
    pages = spark.createDataFrame([(f"http://p/{k}", h) for k, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == [("http://p/0", "http://a.com/x"), ("http://p/1", "http://b.com/"), ("http://p/2", "http://c.com/1"), ("http://p/3", "http://p/relative"), ("http://p/7", "http://d.com/"), ("http://p/8", "http://p/up?x=1")]

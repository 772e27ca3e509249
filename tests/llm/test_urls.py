"""URL rules and host reputation."""

from ledgerlens.llm.urls import domain_of, filter_urls, host_reputation, page_outcomes


def test_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/9#a": ("m.example.com", "/de/9", "example.com/de/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "http://x.org/fr/http://net/": ("x.org", "/fr/http://net/", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"), "http://net/": ("net", "/", "net/", "block"),
        "http://x.net?a/b": ("x.net", "", None, "allow"), "http://ÉA.org": ("Éa.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), "a\n://h/\np": ("h", "/\np", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    none = spark.createDataFrame([], "page_id long, bad int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, none).collect()}
    assert found == dict(enumerate([*cases.values(), ("", "", None, "allow")]))
    assert filter_urls(pages.limit(0), none).count() == 0


def test_bad_hosts_are_blocked_and_small_ones_follow_their_domain(spark):
    urls = [f"http://h{i % 5}.good.com/{i}" for i in range(100)] + [f"http://h{i % 5}.bad.com/{i}" for i in range(100)] + ["http://new.bad.com/", "http://one.good.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int("bad.com" in u) if i != 201 else 1) for i, u in enumerate(urls) if i != 200] + [(0, 0), (None, 1)], "page_id long, bad int")
    found = {r.page_id: r.verdict for r in filter_urls(pages, labels).collect()}
    assert {found[i] for i in range(100)} == {"allow"} and {found[i] for i in range(100, 200)} == {"block"}
    assert found[201] == "allow"


def test_reputation_shrinks_to_the_prior(spark):
    rows = [("a.x.com", b) for b in [1] * 50 + [0] * 50] + [("b.x.com", 1)] + [("c.y.com", 0)] * 60
    by_host = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert by_host["c.y.com"]["mean"] < by_host["a.x.com"]["mean"] < by_host["b.x.com"]["mean"] < 0.9
    assert by_host["a.x.com"]["sd"] < by_host["b.x.com"]["sd"]


def test_registered_domain(spark):
    hosts = spark.createDataFrame([("a.b.example.co.uk",), ("example.com",), ("x.example.com",), ("localhost",)], "host string")
    assert [r[0] for r in hosts.select(domain_of(hosts.host)).collect()] == ["example.co.uk", "example.com", "example.com", "localhost"]


def test_a_host_is_blocked_for_its_own_pages(spark):
    """Made-up pages: one host has thin pages and stuffed ones, hidden text doesn't count."""
    prose = "<p>" + " ".join(f"word{i}" for i in range(80)) + "</p>"
    thin = "<script>" + "var a; " * 90 + "</script><!-- " + "x y " * 60 + " --><p>Buy now</p>"
    html = {"good.com": prose, "thin.com": thin, "stuffed.com": "<b>cheap pills</b> " * 60, "mixed.com": None}
    rows = [(100 * k + i, f"http://{host}/{i}", text) for k, (host, text) in enumerate(html.items()) for i in range(60)] + [(999, None, None), (998, "http://new.com/", "")]
    rows += [(1000 + i, f"http://site{i % 9}.com/{i}", prose) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    outcomes = page_outcomes(pages)
    assert {(r.page_id // 100, r.bad) for r in outcomes.where("page_id < 1000").collect()} == {(0, 0), (1, 1), (2, 1), (9, 1)}
    verdicts = {(r.host, r.verdict) for r in filter_urls(pages, outcomes).where("page_id < 1000").collect()}
    assert verdicts == {("good.com", "allow"), ("thin.com", "block"), ("stuffed.com", "block"), ("mixed.com", "allow"), ("new.com", "allow"), ("", "allow")}


def test_reputation_equals_a_plain_computation(spark):
    """All levels of made-up hosts, by the same formulas in plain Python."""
    outcomes = {"a.x.com": (9, 10), "b.x.com": (1, 20), "c.y.com": (0, 30), "d.z.org": (5, 6), "e.z.org": (4, 4)}
    rows = [(h, int(i < bad)) for h, (bad, n) in outcomes.items() for i in range(n)]

    def level(groups, prior):
        p = {g: min(max(prior[g], 1e-6), 1 - 1e-6) for g in groups}
        over = sum((bad - n * p[g]) ** 2 / (p[g] * (1 - p[g])) - n for g, (bad, n) in groups.items())
        spread = over / sum(n * (n - 1) for _, n in groups.values())
        weight = min(1000.0, max(2.0, 1 / spread - 1)) if spread > 0 else 1000.0
        return {g: (bad + weight * p[g]) / (n + weight) for g, (bad, n) in groups.items()}, weight

    def summed(cut):
        out = {}
        for host, (bad, n) in outcomes.items():
            b, m = out.get(cut(host), (0, 0))
            out[cut(host)] = (b + bad, m + n)
        return out

    suffixes, domains = summed(lambda h: h[-3:]), summed(lambda h: h[2:])
    by_suffix, _ = level(suffixes, dict.fromkeys(suffixes, 19 / 70))
    by_domain, _ = level(domains, {d: by_suffix[d[-3:]] for d in domains})
    mean, weight = level(outcomes, {h: by_domain[h[2:]] for h in outcomes})
    for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect():
        assert abs(r["mean"] - mean[r.host]) < 1e-12
        assert abs(r["sd"] ** 2 - mean[r.host] * (1 - mean[r.host]) / (r.n + weight + 1)) < 1e-12

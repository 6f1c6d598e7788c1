from landform.llm.url_filter import host_distrust, judge_urls


def test_rules(spark):
    # Made-up addresses.
    urls = {1: ("HTTP://a.Example.org/es/x?q=1", "a.example.org", "/es/x", "example.org/es/", "block"), 2: ("http://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
            3: ("http://b.org", "b.org", "", None, "allow"), 4: ("http://x.com/fr/://y", "x.com", "/fr/://y", "com/fr/", "allow"), 5: (None, "", "", None, "allow"), 6: ("no address", "", "", None, "allow"),
            7: ("http://notorg/", "notorg", "/", None, "allow"), 8: ("s://org?a", "org", "", None, "allow"), 9: ("\ns://É.org/a\nb", "É.org", "/a\nb", "org/", "allow")}
    pages = spark.createDataFrame([(i, u[0], None, "x") for i, u in urls.items()], "page_id long, url string, html string, rule string")
    got = judge_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1"]).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), [], []).count() == 0


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    rows = [("http://good.net/ok/1", link("fine.net", "Fine.net", "good.net")), ("http://fine.net/", ""), ("http://farm.net/", link("bad.net", "fine.net")), ("http://bad.net/spam/", link("good.net")), ("http://far.net/", "")]
    pages = spark.createDataFrame(rows, "url string, html string")
    got = {r.host: r.verdict for r in judge_urls(pages, ["good.net/ok/"], ["bad.net/spam/"], most_distrust=0.5).collect()}
    assert got == {"good.net": "allow", "fine.net": "allow", "farm.net": "block", "bad.net": "block", "far.net": "allow"}


def test_distrust_of_a_chain(spark):
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0)], "a string, b string, weight double")
    seeds = spark.createDataFrame([("a", 1, 0), ("c", 0, 1)], "host string, trusted long, blocked long")
    got = {r.host: r.distrust for r in host_distrust(links, seeds, damping=0.5).collect()}
    assert abs(got["b"] - 0.5) < 1e-9 and abs(got["a"] - 0.25 / 1.25) < 1e-9 and abs(got["c"] - 0.8) < 1e-9


def test_distrust_reaches_hosts_far_away(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(20)], "a string, b string, weight double")
    seeds = spark.createDataFrame([("h20", 0, 1)], "host string, trusted long, blocked long")
    assert {r.host: r.distrust for r in host_distrust(links, seeds).collect()} == {f"h{i}": 1.0 for i in range(21)}

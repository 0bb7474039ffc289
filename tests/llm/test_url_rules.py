import re

from salesboard.llm import queries, url_rules

# Made-up addresses with ports, odd cases, missing parts and look-alikes of the rules' hosts.
URLS = [
    None, "", "example.org/es/1", "http://example.org", "http://example.org/", "http://EXAMPLE.org/es/a", "http://a.b.example.org/en/123?x#y",
    "http://example.org/en/2", "http://notexample.org/es/1", "x://example.org:80/es/1", "http://a.com/FR/", "http://a.com/fr/1", "http://com/de/x",
    "http://a.com?/de/", "http://a.com#://b.org/", "a://b://c.org/", "http://m.free-bets.net/en/1", "http://free-betsy.net/", "http://ads-track.org/",
    "http://example.org/\nes/1", "http://É.com/de/é",
]
PLACES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def expected(url):
    _, found, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule in PLACES:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append(rule)
    best = max(fits, key=len, default=None)
    unwanted = re.search(r"(^|[.-])(casino-win|free-bets|cheap-pills|adult-x|ads-track|spam-farm)([.:-]|$)", host)
    return host, path, best, PLACES[best] if best else "block" if unwanted else "allow"


def test_verdicts_equal_a_plain_scan(spark, tmp_path):
    rows = [(i, u) for i, u in enumerate([*URLS, *URLS])]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: expected(u) for i, u in rows}


def test_pages(spark, odd_dir):
    urls = [(r.page_id, r.url) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()]
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(((i, *expected(u)) for i, u in urls), key=str)


def test_clashing_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.org/", "x", 2)], "rank int, url string, verdict string, word int")
    judged = url_rules.judge(rows, url_rules.PLACES)
    assert [(r.rank, r.word, r.rule, r.verdict) for r in judged.collect()] == [(1, 2, "org/", "allow")]
    assert url_rules.judge(rows.limit(0), url_rules.PLACES).count() == 0


def test_rules_are_filed_under_their_rarest_word(spark):
    places = spark.createDataFrame([(["example", "org"],), (["example"],)], "words array<string>")
    filed = {r.rule: r.word for r in url_rules.rule_index(places, url_rules.PLACES).collect()}
    assert filed["example.org/es/"] == "es" and filed["org/"] == "org"

import re

import pytest

from riskatlas.llm.url_filter import SITE_RULES, judged

URLS = [None, "", "no scheme.org/es/", "http://example.org/es/1", "HTTP://Sub.Example.ORG/en/148?x=/es/", "https://example.org/en/2",
        "https://badexample.org/es/1", "http://a.com/fr/", "http://a.com/de/x", "http://a.com/DE/x", "http://com/de/x", "http://a.com",
        "http://x.org", "http://x.org?q", "http://x.org#/es/", "x://y.org/://z.com/de/", "http://cheap-pills.example.net/en/1",
        "http://cheap-pills.example.org/en/7", "http://pills.net/", "http://ex.net/a\nb?c", "://org/", "http://example.org/en/1",
        "http://w.casino-win.net/", "http://m.ads-track.com/en", "http://downloads-x.net/", "http://spam-farm.com/en/1", "http://org:80/"]


def brute_force(url):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fitting = [(len(rule), rule, verdict) for verdict, rule in SITE_RULES
               if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_rules_equal_brute_force(spark):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS + URLS)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in judged(pages).collect()}
    assert len(got) == 2 * len(URLS)
    for k, r in got.items():
        host, path, rule, verdict = brute_force(URLS[k % len(URLS)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict == ("block" if r.pattern else "allow")
    blocked = {URLS[k] for k, r in got.items() if k < len(URLS) and r.pattern}
    assert blocked == {"http://cheap-pills.example.net/en/1", "http://pills.net/", "http://w.casino-win.net/", "http://m.ads-track.com/en",
                       "http://spam-farm.com/en/1"} - {u for u in URLS if brute_force(u)[2]}


def test_patterns_match_every_spelling_and_case(spark):
    urls = ["http://freebets.com/", "http://free-bets.com/", "http://a.net/Casino/", "http://a.net/FreeBets", "http://a.net/free/bets", "http://a.net/freebetsy"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [r.verdict for r in judged(pages).orderBy("page_id").collect()] == ["block"] * 4 + ["allow"] * 2


def test_unwanted_sites_of_many_names_are_blocked(spark):
    # Made-up addresses.
    blocked = ["http://payday-loans.net/", "http://best.viagra4u-viagra.com/", "http://a.net/warez/x", "http://ads.b.com/1", "http://replicawatches.net/", "http://bet.c.com/"]
    allowed = ["http://a.net/classified/ads/7", "http://a.net/betting-shop-to-let", "http://downloads.b.com/", "http://homes.net/loans/guide"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    assert [r.verdict for r in judged(pages).orderBy("page_id").collect()] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_harmless_addresses_with_doubtful_words_are_allowed(spark):
    # Made-up pages of public bodies, shops and charities.
    urls = ["https://www.kent.gov.uk/adult-social-care", "https://www.kent.gov.uk/adult-education", "https://adult-education.kent.gov.uk/", "https://shop.uk/anti-spam-policy",
            "https://tracking.royalmail.co.uk/", "https://www.nhs.uk/medicines/water-pills", "https://sexual-health.org.uk/clinics", "https://www.bristol.ac.uk/pharmacy"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.verdict for r in judged(pages, site_rules=[("block", "example.org/")]).collect()} == {"allow"}


def test_empty_table_and_rules_without_words(spark):
    pages = spark.createDataFrame([(1, "http://a.org/b")], "page_id long, url string")
    assert judged(pages.limit(0)).count() == 0
    with pytest.raises(Exception, match="no whole word"):
        judged(pages, patterns=[("block", "-", "p.lls")]).collect()

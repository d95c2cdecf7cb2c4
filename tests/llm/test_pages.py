"""URL rules against a direct evaluation, and archives read back as written."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from prepcast.llm.url_rules import address_rule, host_word_rule, judge_urls
from prepcast.llm.warc import archive_folder, page_record, parse_record, read_archives, write_archives

# Made-up addresses.
URLS = ["http://A.example.net/en/1?x=/de/", "https://example.net", "https://example.net/", "http://b.example.com/de/x",
        "http://b.example.com/den", "ftp://x.org/fr/#a", "http://x.org/FR/", "net/", None, "", "http://", "http://cheap-pills.org/fr/",
        "http://pillsbury.org/", "http://notexample.net/en/", "x://h.example.com?de/", "http://Éa.net/é", "http://a.com/b\n/c://d/"]
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de": "block", "org/fr/": "allow"}


def expected_verdict(url):
    _, mark, rest = (url or "").partition("://")
    host, path = (re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()) if mark else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in RULES:
        name, slash, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            fits.append(rule)
    best = max(fits, key=len, default=None)
    return host, path, best


def test_urls_match_direct_evaluation(spark):
    pages = spark.createDataFrame([(i % 15, u, "h") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = [address_rule(a, v) for a, v in RULES.items()] + [host_word_rule("pills")]
    rows = judge_urls(pages, rules).collect()
    expected = []
    for i, url in enumerate(URLS):
        host, path, rule = expected_verdict(url)
        if rule is None and re.search(r"(^|[.-])pills([.-]|$)", host):
            rule, verdict = "pills", "block"
        else:
            verdict = RULES.get(rule, "allow")
        expected.append((i % 15, host, path, rule, verdict))
    assert sorted(map(str, ((r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows))) == sorted(map(str, expected))
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_archives_return_every_page(spark):
    # Made-up pages, with equal payloads, nulls and a payload that looks like a header.
    html = ["<p>a</p>", "<p>b</p>", None, "", "<p>a</p>", "x\r\n\r\ny\r\nContent-Length: 5\r\n\r\n", "é" * 200_000]
    pages = [(i, f"http://a/{i} \n" if i % 3 else None, html[i % len(html)]) for i in range(60)]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    for smallest in (0, 5):
        archives = write_archives(table.repartition(2), archive_folder(spark), smallest)
        records = {int(r.page_id): r for r in read_archives(spark, archives).collect()}
        assert len(records) == len(pages)
        first = {}
        for page_id, url, text in pages:
            payload = (text or "").encode()
            r = records[page_id]
            assert r.payload_bytes == len(payload)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            response = first.setdefault(payload, page_id) if len(payload) >= smallest else page_id
            assert (r.record_type, r.refers_to) == (("response", None) if response == page_id else ("revisit", str(response)))
            assert bytes(r.payload) == (payload if response == page_id else b"")
            assert (r.url is None) == (url is None)
    assert read_archives(spark, write_archives(table.limit(0), archive_folder(spark))).count() == 0


def test_damaged_records_are_refused():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    record = page_record(1, "http://a/", b"abc", 3, digest, None)
    assert parse_record(record)["payload"] == b"abc"
    for damaged in (record[:-1], record.replace(b"abc", b"abd"), record.replace(b"WARC/1.1", b"WARC"), record.replace(b"Content-Length: 3", b"Content-Length: 4")):
        with pytest.raises(ValueError):
            parse_record(damaged)

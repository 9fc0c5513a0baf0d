"""Listing ingest checked against a brute-force Python version of every rule.

The expected rows are built in plain Python from the Parquet files: feed text
is typed with Python's own number parsing, page features come from the
``html.parser`` reader of ``test_pages``, the manifest, join, anti join and
reject rules are loops.  The Spark jobs must return the same multisets.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from placerank.plans import listings
from tests.conftest import folder
from tests.test_pages import expected as expected_pages

SORT_TOKENS = {"newest": "date", "price_asc": "priceasc", "price_desc": "pricedsc"}


def read(name: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder(name)}/{table}.parquet").to_pylist()


def as_int(text):
    """Integer value of the text, or the string ``"bad"`` when it is not one."""
    if text is None:
        return None
    s = text.strip()
    digits = s[1:] if s[:1] in "+-" else s
    if not (digits.isascii() and digits.isdigit()):
        return "bad"
    return int(s)


def as_price(text):
    if text is None:
        return None
    rest = text[1:].replace(",", "").strip()
    if not rest or "_" in rest or any(w in rest.lower() for w in ("nan", "inf")):
        return "bad"
    try:
        return float(rest)
    except ValueError:
        return "bad"


def manifest_urls(name: str) -> set[str]:
    urls = set()
    for s in read(name, "searches"):
        for page in range(s["limit"] // 120):
            sort = f"sort={SORT_TOKENS[s['sort_by']]}"
            query = sort if page == 0 else f"s={page * 120}&{sort}"
            urls.add(f"https://{s['site']}.boards.example/search/{s['area']}/{s['category']}?{query}")
    return urls


def expected_ingest(name: str):
    """(new rows, rejects) as multisets, the way the ingest rules define them."""
    _, _, _, features = expected_pages(name)
    urls = manifest_urls(name)
    by_id: dict[str, list[tuple]] = {}
    for (url, _fetched, pid, br, ft), n in features.items():
        if url in urls:
            by_id.setdefault(pid, []).extend([(br, ft)] * n)
    stored = {r["id"] for r in read(name, "listings") if r["id"] is not None}

    new_rows, rejects = Counter(), Counter()
    for f in read(name, "listing_feed"):
        typed = {"id": as_int(f["id"]), "repost_of": as_int(f["repost_of"]), "price": as_price(f["price"])}
        failed = [c for c in ("id", "repost_of", "price") if typed[c] == "bad"]
        if failed:
            rejects[("feed", f["id"], f["site"], f["url"], tuple(failed))] += 1
            continue
        geo = f["geotag"]
        base = (
            typed["id"], typed["repost_of"], f["name"], f["url"], f["datetime"], f["last_updated"], typed["price"],
            f["has_image"], geo[0] if geo is not None else 0.0, geo[1] if geo is not None else 0.0, f["site"],
        )
        for br, ft in by_id.get(f["id"], []):
            if typed["id"] in stored:
                continue
            bad = [c for c, v in (("bedrooms", br), ("square_feet", ft)) if as_int(v) == "bad"]
            if bad:
                rejects[("insert", f["id"], f["site"], f["url"], tuple(bad))] += 1
            else:
                new_rows[base + (br, ft)] += 1
    return new_rows, rejects


def multiset(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_new_rows_and_rejects_match_brute_force(spark, name):
    new_rows, rejects = expected_ingest(name)
    root = folder(name)
    assert new_rows, "the sample should hold new postings"
    assert multiset(listings.new_listing_rows(spark, root)) == new_rows
    assert multiset(listings.listing_rejects(spark, root)) == rejects


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_appends_new_rows_once(spark, name, tmp_path):
    new_rows, _ = expected_ingest(name)
    root = folder(name)
    target = str(tmp_path / "appended")
    stored_before = multiset(listings.Tables(spark, root).listings)

    appended = listings.ingest_listings(spark, root, target)
    cast = Counter({r[:11] + (as_int(r[11]), as_int(r[12])): n for r, n in new_rows.items()})
    assert appended.columns == listings.LISTING_COLUMNS
    assert multiset(appended) == cast
    assert multiset(listings.read_listing_table(spark, target)) == cast

    again = listings.ingest_listings(spark, root, target)
    assert again.count() == 0
    assert multiset(listings.read_listing_table(spark, target)) == cast
    # The stored table itself is read, never changed.
    assert multiset(listings.Tables(spark, root).listings) == stored_before


def test_rerunning_a_part_rewrites_it(spark, sf001, tmp_path):
    """A repeated attempt of one part (a replayed micro-batch) replaces its
    own rows instead of adding them again."""
    t = listings.Tables(spark, sf001)
    run = str(tmp_path)
    target = os.path.join(run, "appended")
    features = listings.manifest_page_features_of(t.listing_pages, t.searches)

    def attempt():
        return listings.ingest_into(
            t.listing_feed, features, target, "part-1", os.path.join(run, "work"), base=t.listings
        )

    first = multiset(attempt())
    n = sum(first.values())
    assert n > 0
    assert multiset(attempt()) == first
    assert listings.read_listing_table(spark, target).count() == n


def test_both_ways_of_checking_stored_ids_agree(spark, tmp_path):
    """Filtering stored ids by the broadcast feed ids, and comparing with
    every stored id, append the same rows."""
    root = folder("odd")
    t = listings.Tables(spark, root)
    features = listings.manifest_page_features_of(t.listing_pages, t.searches)
    results = []
    for limit, name in ((5_000_000, "broadcast"), (0, "shuffle")):
        run = str(tmp_path / name)
        target = os.path.join(run, "appended")
        out = listings.ingest_into(
            t.listing_feed, features, target, "p", os.path.join(run, "work"), limit, base=t.listings
        )
        results.append(multiset(out))
    assert results[0] == results[1] and results[0]

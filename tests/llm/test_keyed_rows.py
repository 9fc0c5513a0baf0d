"""Vector search and url rules against plain versions, odd rows included."""

from __future__ import annotations

import numpy as np

from placerank.llm import url_filter, vector_search


def test_neighbours_reach_the_wanted_recall(spark):
    draw = np.random.default_rng(1)
    good = {i: draw.standard_normal(16).tolist() for i in range(600)} | {700: [1.0] * 16, 701: [1.0] * 16, 702: [1.0] * 16}
    odd = {800: None, 801: [], 802: [0.0] * 16, 803: [None] * 16, 804: [float("nan")] * 16, 805: [float("inf")] * 16, 806: [1.0]}
    vectors = spark.createDataFrame(list((good | odd).items()), "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    ids, rows = np.array(list(good)), np.array(list(good.values()))
    unit, right, total = rows / np.linalg.norm(rows, axis=1)[:, None], 0, 0
    for i in [i for i in good if i % 50 == 0]:
        cosine = unit @ unit[ids == i][0]
        cosine[ids == i] = -2
        best = ids[np.lexsort((ids, -cosine.round(12)))[:5]].tolist()
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], [cosine[ids == v][0] for v in own["vec_id"]])
        right, total = right + len(set(best) & set(own["vec_id"])), total + 5
    assert right >= 0.9 * total and set(found["query_id"]) == {i for i in good if i % 50 == 0}
    assert found[found["query_id"] == 700].sort_values("rank")["vec_id"].tolist()[:2] == [701, 702]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {
        "http://a.b.NET/x?y": ("a.b.net", "/x", "net/", "block"), "https://example.net/en/1#t": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net": ("example.net", "", None, "allow"), "x://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://some.org/fr/a": ("some.org", "/fr/a", "org/fr/", "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://?q": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).selectExpr("cast(id as string) as key", "id").select("id", *url_filter.hashed("key"))
    levels = url_filter.build_cascade(keys.where("id % 100 = 0").drop("id"), keys.where("id % 100 != 0").drop("id"))
    table = keys.toPandas()
    first, second = (table[c].to_numpy().view(np.uint64) for c in ("first", "second"))
    assert (url_filter.is_listed(levels, first, second) == (table["id"] % 100 == 0)).all() and len(levels) > 1

"""Vector searches against brute force, and pages and chats that are made up for the tests."""

from __future__ import annotations

import itertools
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import chat, products
from cohortspark.llm.html_blocks import blocks
from cohortspark.llm.main_text import Labeller, extract_text
from cohortspark.llm.neighbours import nearest
from cohortspark.llm.products import UNBOUND, largest_products, search_cell


def vectors(spark):
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(300, 8)), 1)
    x[50:120] = x[0]  # many equal vectors, so ids decide
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [(300, None), (310, [0.0] * 8), (320, [float("nan")] * 8), (330, [1.0, None] * 4), (340, []), (350, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), x.astype(np.float32).astype(float)


def test_nearest_matches_brute_force(spark):
    df, x = vectors(spark)
    found = nearest(df, F.col("vec_id") % 10 == 0, k=10).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 10):
        d = np.sqrt(((x - x[q])**2).sum(axis=1))
        expected += [(q, r + 1, int(i), d[i]) for r, i in enumerate([i for i in np.lexsort((np.arange(300), d)) if i != q][:10])]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert np.allclose([r["score"] for r in found], [e[3] for e in expected], rtol=1e-12)


def test_products_match_brute_force(spark):
    df, x = vectors(spark)
    found = largest_products(df, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.vstack([np.floor(256 * x).astype(int), np.zeros((1, 8), int)])
    ids, expected = np.array([*range(300), 310]), []
    for q, own in zip(whole[ids % 10 == 0], ids[ids % 10 == 0]):
        p = whole @ q
        expected += [(own, r + 1, ids[i], p[i]) for r, i in enumerate([i for i in np.lexsort((ids, -p)) if ids[i] != own][:5])]
    assert [tuple(r) for r in found] == expected


def test_products_in_small_blocks_equal_those_in_one(spark, monkeypatch):
    df, _ = vectors(spark)
    whole = largest_products(df, F.lit(True)).orderBy("query_id", "rank").collect()
    table = products.heap_table

    def bounded(heaps, queries, names):
        assert len(queries) <= 60, "a group holds too many of the 301 queries"
        return table(heaps, queries, names)
    monkeypatch.setattr(products, "heap_table", bounded)
    monkeypatch.setattr(products, "CELL_ROWS", 40)
    monkeypatch.setattr(products, "QUERY_ROWS", 30)
    assert largest_products(df, F.lit(True)).orderBy("query_id", "rank").collect() == whole


def test_queries_get_their_bounds_before_they_are_repeated_for_each_cell(spark):
    plan = largest_products(vectors(spark)[0].where("size(embedding) = 8"), F.lit(True))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
    assert plan.index("explode(map") < plan.index("Join LeftOuter")  # a plan lists later steps first


@pytest.mark.parametrize("kind", [np.float64, np.int64])
@pytest.mark.parametrize("rows", [1, 5, 400])
def test_a_cell_is_searched_for_many_queries_at_once(kind, rows):
    rng = np.random.default_rng(rows)
    x = rng.integers(-40, 40, (rows, 4)) * rng.choice([1, 20], (rows, 1))  # short vectors lie in another ring than long ones
    x[rows // 2:rows // 2 + 60] = x[0]
    ids, length = rng.permutation(rows), float((x**2).sum(axis=1).max())
    last = np.sqrt(length - (x**2).sum(axis=1))
    pivot = np.append(x[0], last[0]).astype(float)
    distance = np.sqrt(((x - pivot[:-1])**2).sum(axis=1) + (last - pivot[-1])**2)
    order = np.argsort(distance)
    x, ids, distance = x[order], ids[order], distance[order]
    queries, own = np.vstack([x[:90], 3 * x[:1] // 4]), np.append(ids[:90], -1)
    products = queries @ x.T
    bounds = np.where(np.arange(len(own)) % 3 == 0, products.max(axis=1) - 50, UNBOUND)
    heaps = search_cell(queries.astype(kind), own, bounds.astype(kind), x.astype(kind), ids, distance, length, pivot, 5)
    for i, heap in enumerate(heaps):
        expected = [(p, -j, p) for p, j in zip(products[i].tolist(), ids.tolist()) if j != own[i] and p >= bounds[i]]
        assert sorted(heap, reverse=True) == sorted(expected, reverse=True)[:5]


def test_searches_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(empty, F.lit(True)).count() == 0 and largest_products(empty, F.lit(True)).count() == 0


def test_blocks_of_untidy_markup():
    page = '<p>a&amp;b<br>c<p>d <b>e</b>\n f<script>if (a<b) "</p>"</script><ul><li>1<li><a href="x>y">2</a></ul>g'
    assert [b.text for b in blocks(page)] == ["a&b c", "d e f", "1", "2", "g"]


def test_text_after_a_self_closed_svg():
    page = '<svg class="icon"/><p>a</p><SVG viewBox="0 0 1 1" /><p>b<svg><text>unseen</text></svg><p>c<script src="x"/>unseen</script>d'
    assert [b.text for b in blocks(page)] == ["a", "b", "c", "d"]


def test_main_text(spark):
    text = "The river rose in the night and the village woke to water in the lanes, said those who live there."
    page = ('<html><head><title>t</title></head><body><div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>'
            f'<article><h1>Flood</h1><p>{text}<p>{text}<div class="ad">Buy now</div></article><div class="comments"><p>Great article</div>'
            '<footer>Copyright</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()]
    expected = f"Flood\n{text}\n{text}"
    assert found == [(1, "u", expected, len(expected)), (2, None, "", 0), (3, "v", "", 0)]


def test_repair_is_cheapest():
    def cost(roles, state):
        if not roles:
            return 0
        return min(c + cost(roles[1:], s) for c, s, _ in chat.MOVES[state, roles[0]])
    for roles in itertools.product(["system", "user", "assistant", None], repeat=4):
        found = chat.repair(list(roles))
        assert min(c for c, _ in found.values()) == cost(roles, "")
        for _, opened in found.values():
            turns = [r for turn in opened for r in turn]
            assert all(b in chat.NEXT[a] for a, b in zip(["", *turns], turns))


def test_long_chat_in_parts_equals_one(spark, monkeypatch):
    # Invented turns with missing, doubled and unknown roles.
    roles = ["user", "user", "gpt", None, "assistant", "system", "user"] * 5
    turns = spark.createDataFrame([(1, i, r, f"t{i}<|") for i, r in enumerate(roles)] + [(2, None, "user", None)],
                                  "conv_id long, turn long, role string, text string")
    whole = {r["conv_id"]: r for r in chat.format_chats(turns).collect()}
    monkeypatch.setattr(chat, "PART_TURNS", 4)
    parts = chat.format_chats(turns).where("conv_id = 1").orderBy("part").collect()
    assert len(parts) == 9 and sum(p["cost"] for p in parts) == whole[1]["cost"]
    assert "".join(p["text"] for p in parts).count("<|end|>") == sum("".join(p["text"] for p in parts).count(f"<|{r}|>") for r in chat.STATES[1:])
    assert whole[2]["text"] == "<|user|>\n\n<|end|>\n"


def test_blocks_of_a_tag_without_its_end_are_text():
    assert [b.text for b in blocks("<p>a <b and <!x")] == ["a <b and <!x"]
    assert [b.text for b in blocks("<p>a<!-- never closed <p>b")] == ["a"]


def test_reading_time_grows_with_the_page():
    """Made-up pages whose tags are never closed, or nested thousands deep."""
    shapes = ("<a ", "<!", "<div>x", "<b>", '<a ">" ', "</i>")
    for shape in shapes:
        page = "<div><b>" * 20_000 + shape * 40_000 + "'>end"
        start = time.process_time()
        blocks(page)
        assert time.process_time() - start < 10, f"{shape!r}: 40 thousand tags took too long"


def test_a_very_long_page_among_short_ones_needs_bounded_memory():
    labeller = Labeller()
    short = blocks("<p>a short page")
    pages = [short] * 60 + [blocks("<table>" + "<td>cell" * 20_000)] + [short] * 60
    tracemalloc.start()
    chances = labeller.predict(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    assert [len(c) for c in chances] == [len(p) for p in pages]
    assert np.allclose(chances[0], labeller.predict([short])[0])

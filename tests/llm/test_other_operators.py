"""Vector search, url rules and chat repair on small made-up rows."""

from itertools import combinations, product
from time import time

import numpy as np
from pyspark.sql import functions as F

from starweave.llm.chat_repair import CLOSING, INSERT, START, _cost, cheapest_states, render, repair_conversations, stretch_costs
from starweave.llm.url_rules import host_of, judge_urls, learned_rules, path_of
from starweave.llm.vector_search import top_products

RULES = {"org/": "allow", "bad.org/x/": "block", "com/a/": "allow", "com/b/": "block"}


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 400)]
    odd = [(500, None), (520, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (540, [float("nan")] * 6), (560, [float("inf")] * 6), (None, [1.0] * 6)]
    found = {}
    for r in top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    want = {q: sorted(((int(whole[q] @ x), i) for i, x in whole.items() if i != q), key=lambda p: (-p[0], p[1]))[:20] for q in whole if q % 20 == 0}
    assert found == want
    twice = top_products(spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")).collect()
    assert len(twice) == sum(map(len, want.values())) and {(r["query_id"], r["rank"], r["vec_id"]) for r in twice} == {(q, n + 1, i) for q, some in want.items() for n, (_, i) in enumerate(some)}
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_urls_follow_rules_and_then_what_was_learned(spark):
    urls = [f"https://h{i % 7}.com/{'ab'[i % 2]}/{i}" for i in range(200)] + ["https://n.net/a/1", "https://n.net/b/1", "http://BAD.org/x/y?z#q", "http://xbad.org/x/1", "http://q.org", "no url", "", None, "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    get = lambda url: found[urls.index(url)]
    assert get("https://n.net/a/1")["verdict"] == "allow" and get("https://n.net/b/1")["verdict"] == "block"
    assert get("http://BAD.org/x/y?z#q")["rule"] == "bad.org/x/" and get("http://xbad.org/x/1")["rule"] == "org/"
    assert get("http://q.org")["rule"] is None and (get(None)["host"], get("no url")["path"]) == ("", "")
    assert get("a://b://c/d")["host"] == "b:"
    assert judge_urls(pages.where("false"), RULES).count() == 0


def test_urls_with_many_common_names_are_mined_in_time(spark):
    """Made-up tracking links: 20 names in every url, or each in most of them."""
    rng = np.random.default_rng(3)
    for share in (1.0, 0.9):
        names = ["&".join(f"utm{k}=1" for k in range(20) if rng.random() < share) for _ in range(400)]
        urls = [f"https://s{i % 9}.com/{'ab'[i % 2]}/{i}?{q}" for i, q in enumerate(names)] + ["https://n.net/b/?utm1=2", "https://n.net/a/?utm1=2"]
        pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
        begun = time()
        found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, RULES).collect()}
        assert (found[400], found[401]) == ("block", "allow") and time() - begun < 60


def test_learned_rules_equal_a_plain_search(spark):
    """All combinations of up to five tokens, counted one by one."""
    rng = np.random.default_rng(11)
    rows = [(sorted({f"t{k}" for k in rng.integers(0, 5, 4)}), "block" if rng.random() < 0.4 else "allow") for _ in range(120)]
    rows = [(t, "block" if {"t0", "t1"} <= set(t) else v) for t, v in rows]
    found = {(tuple(r["tokens"]), r["verdict"]): round(r["confidence"], 9) for r in learned_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), support=0.05, confidence=0.6).collect()}
    every = {}
    for size in range(1, 6):
        for some in combinations([f"t{k}" for k in range(5)], size):
            held = [v for t, v in rows if set(some) <= set(t)]
            for verdict in ("allow", "block"):
                n = held.count(verdict)
                if n >= 0.05 * len(rows) and n >= 0.6 * len(held):
                    every[some, verdict] = round(n / len(held), 9)
    # A rule is needless if leaving out one token gives another that is as sure.
    want = {(t, v): c for (t, v), c in every.items() if not any(every.get((tuple(x for x in t if x != y), v), -1) >= c for y in t)}
    assert found == want and len(want) == 3


def test_repair_costs_least():
    """Every way to choose states for five turns, against the dynamic program."""
    roles = ["assistant", "user", "user", None, "system"]
    def total(states):
        return sum(_cost(r)[a, b] for r, a, b in zip(roles, (START, *states), states)) + INSERT * len(CLOSING[states[-1]])
    best = min(total(s) for s in product(range(1, 4), repeat=5))
    assert total(cheapest_states(roles, START, None)) == best
    halves = (stretch_costs(roles[:2])[:, :, None] + stretch_costs(roles[2:])[None, :, :]).min(axis=1)
    assert (halves == stretch_costs(roles)).all()


def test_conversations_split_over_tasks_render_like_whole_ones(spark):
    rng = np.random.default_rng(2)
    # Invented turns; conversation 1 holds nearly all of them.
    rows = [(1, t, str(rng.choice(["user", "assistant", "system", "bot"])), f"text {t}") for t in range(3000)]
    rows += [(2, 0, "user", None), (3, 0, "assistant", "<|im_end|>"), (None, 0, "user", "x")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("position").collect()
    assert len(found) == len(rows)
    joined = "".join(r["rendered"] for r in found if r["conv_id"] == 1)
    whole = "".join(piece for _, _, piece in render([r[2] for r in rows[:3000]], [r[3] for r in rows[:3000]], START, None))
    assert joined.count("<|im_start|>") == joined.count("<|im_end|>") and len(joined) == len(whole)
    assert "".join(r["rendered"] for r in found if r["conv_id"] == 2) == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"


def test_hosts_and_paths(spark):
    row = spark.range(1).select(host_of(F.lit("HTTP://É.Com\n/a?b")).alias("h"), path_of(F.lit("x://h/p\nq#r")).alias("p")).first()
    assert (row["h"], row["p"]) == ("É.com\n", "/p\nq")

"""What the branching of near-duplicate candidates moves between its levels."""

from __future__ import annotations

import random

from panelkit.llm import near_duplicates as N


def test_levels_take_shared_nodes_and_their_own_tokens(spark, monkeypatch):
    # Made-up texts: all share a passage, and every second one is a near copy of the one before.
    rng = random.Random(5)
    common, texts = [f"c{i}" for i in range(120)], []
    for i in range(40):
        own = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        texts += [" ".join(common + own), " ".join(common + own + ["more"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    plans, dense_plans, tables = [], [], []

    def stored(df, name, store=N.stored):
        if name == "children":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        if name == "tokens":
            dense_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        out = store(df, name)
        if name == "shared":
            tables.append(out)
        return out

    monkeypatch.setattr(N, "stored", stored)
    monkeypatch.setattr(N, "NODE_SIZE", 8)
    found = {r.doc_id: r.component_id for r in N.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(80)}
    # Tokens are cut to the level's pool below the join that moves them.
    assert plans and all("substring(tokens" in plan.split("Join")[-1] for plan in plans)
    assert tables and all(table.where("n < 2").isEmpty() for table in tables)
    # The few members of dense nodes are at hand when they fetch their tokens.
    assert dense_plans and all(plan.count("Join") == 1 for plan in dense_plans)

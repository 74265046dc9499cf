"""The tree of common beginnings against one built in plain Python, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docsift.llm.prefix_trie import rank_list, running_totals, shared_prefixes

SCHEMA = "node string, conv_id long, turn long, role string, text string, depth int"


def _turns():
    pick = random.Random(3)
    rows = [(c, t, pick.choice(["user", "assistant", None]), pick.choice(["a", "é", None, "long " * 9]))
            for c in range(60) for t in range(pick.randrange(1, 6))]
    rows += [(100 + c, t, "user", f"common {t}") for c in range(40) for t in range(3)]  # one large group
    rows += [(7, None, "user", "a"), (None, 0, "user", "a"), (200, 0, "user", "deep")]
    return rows + [(200, 5, "user", "again")] * 30 + [(201, 0, "user", "word " * 30_000)]


def _want(turns, more=()):
    found = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in turns:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(x[2:] for x in sorted(v)) for c, v in found.items()}
    members = defaultdict(list)
    for c in sorted(told):
        for d in range(len(told[c]) + 1):
            members[told[c][:d]].append(c)
    out = []
    for start, convs in members.items():
        below = [k for k in members if k[:len(start)] == start]
        children = [k for k in below if len(k) == len(start) + 1]
        ends = ",".join(str(c) for c in convs if told[c] == start)
        out.append((convs[0], len(start), members[start[:-1]][0] if start else None, len(convs), len(children),
                    sum(not any(len(q) == len(k) + 1 and q[:-1] == k for q in below) for k in below),
                    sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("last", [1 << 14, 8])
def test_shared_prefixes(spark, last):
    turns = [t for t in _turns() if t[:2] != (7, None)]
    rows = spark.createDataFrame([("n", *t, 1) for t in turns], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(300,), (7,), (None,)], "conv_id long")
    got = sorted(map(tuple, shared_prefixes(rows, silent, last=last).collect()), key=repr)
    assert got == _want(turns, [300, 7])


def test_null_turns_come_first_and_empty_tables_have_no_nodes(spark):
    rows = spark.createDataFrame([(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a")],
                                 "conv_id long, turn long, role string, text string")
    assert sorted(r.n_convs for r in shared_prefixes(rows).collect()) == [1, 2, 2]
    assert shared_prefixes(rows.limit(0)).count() == 0


def test_lists_are_ranked_in_rounds(spark):
    order = random.Random(1).sample(range(1000), 500)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    assert dict(map(tuple, rank_list(links, last=5).collect())) == {x: i for i, x in enumerate(order)}


def test_totals_run_over_blocks(spark):
    rows = spark.range(1000).selectExpr("id", "id % 2 AS half")
    got = running_totals(rows, ["half"], "id", [], {"total": F.col("id")}, block=7).collect()
    assert all(r.total == sum(range(r.half, r.id + 1, 2)) for r in got)

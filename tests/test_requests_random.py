"""Random request bodies: the Spark validator agrees with the Python one on every body."""

from __future__ import annotations

import datetime as dt
import json
import random

from talentgrid import registry
from talentgrid.sources.requests import parse_requests
from test_requests import SCHEMA, brute_force

VALUES = [1, -7, 0, 2 ** 63 - 1, 2 ** 63, -(2 ** 63), 1.0, 2.5, 1e3, True, False, None, "x", "", "1",
          [1], {"a": 1}]


def _value(rng: random.Random) -> str:
    return json.dumps(rng.choice(VALUES))


def _row(rng: random.Random, table: str) -> str:
    keys = [c for c, _ in registry.REGISTRY[table]]
    roll = rng.random()
    if roll < 0.1:
        keys = keys[:-1]
    elif roll < 0.2:
        keys = keys + ["extra"]
    elif roll < 0.25:
        keys = [k.upper() if i == 0 else k for i, k in enumerate(keys)]
    rng.shuffle(keys)
    if rng.random() < 0.15:
        keys.insert(rng.randrange(len(keys) + 1), rng.choice(keys))
    parts = []
    for k in keys:
        kind = dict(registry.REGISTRY[table]).get(k.lower(), registry.STR)
        good = json.dumps(rng.randint(-5, 10 ** 6)) if kind == registry.INT else json.dumps(f"v{rng.randint(0, 9)}")
        parts.append(f'"{k}": {good if rng.random() < 0.8 else _value(rng)}')
    if rng.random() < 0.05:
        return json.dumps(rng.choice(VALUES))
    return "{" + ", ".join(parts) + "}"


def _body(rng: random.Random) -> str | None:
    if rng.random() < 0.03:
        return None
    table = rng.choice(registry.table_names() + ["Jobs", "other"] if rng.random() < 0.1 else registry.table_names())
    mode = rng.choice(["append", "append", "replace", "fail"] + (["Append", "upsert"] if rng.random() < 0.1 else []))
    values = "[" + ", ".join(_row(rng, table if table in registry.REGISTRY else "jobs")
                             for _ in range(rng.randint(0, 4))) + "]"
    text = f'{{"table": "{table}", "values": {values}, "mode": "{mode}"}}'
    if rng.random() < 0.03:
        text = text[: rng.randint(1, len(text) - 1)]
    return text


def test_random_bodies_agree_with_python(spark):
    # made-up request bodies, generated for the test
    rng = random.Random(11)
    bodies = [_body(rng) for _ in range(300)]
    rows = [(i, dt.datetime(2021, 1, 1), "test", b) for i, b in enumerate(bodies)]
    got = parse_requests(spark, spark.createDataFrame(rows, SCHEMA)).select(
        "request_id", "verdict", "error_row", "error_column").collect()
    verdicts = set()
    for r in got:
        want = brute_force(bodies[r["request_id"]])
        assert (r["verdict"], r["error_row"], r["error_column"]) == want, bodies[r["request_id"]]
        verdicts.add(want[0])
    assert verdicts == {"accepted", "envelope", "structure", "type", "write_failed"}

"""Random backup listings: the newest-snapshot choice agrees with a direct Python choice."""

from __future__ import annotations

import datetime as dt
import random
import re

from talentgrid import registry
from talentgrid.plans import snapshots

NAME = re.compile(r"^backups/([a-z_]+)_\d{8}_\d{6}\.avro$")


def _name(rng: random.Random) -> str:
    table = rng.choice(registry.table_names() + ["jobs_archive", "Jobs", "hired_employees_old"])
    stamp = f"{rng.randint(2020, 2024)}{rng.randint(1, 12):02d}{rng.randint(1, 28):02d}_120000"
    name = f"backups/{table}_{stamp}.avro"
    roll = rng.random()
    if roll < 0.05:
        name += ".part"
    elif roll < 0.1:
        name = name.replace("backups/", "backups/old/")
    return name


def test_random_listings_agree(spark):
    rng = random.Random(3)
    base = dt.datetime(2021, 1, 1)
    names = sorted({_name(rng) for _ in range(300)})
    listing = [(n, base + dt.timedelta(days=rng.randint(0, 20))) for n in names]
    want = {}
    for name, created in listing:
        m = NAME.match(name)
        if m and m.group(1) in registry.REGISTRY:
            best = want.get(m.group(1))
            if best is None or (created, name) > best:
                want[m.group(1)] = (created, name)
    df = spark.createDataFrame(listing, "name string, time_created timestamp")
    got = {r["table_name"]: (r["time_created"], r["snapshot_name"]) for r in snapshots.latest_snapshots(df).collect()}
    assert got == want

"""Groups of handles against a plain search, on made-up events and on the small tables."""

import ipaddress
import os
import random

from pyspark.sql import functions as F

from loglark.operators.handles import linked_handles
from loglark.operators.views import document_fields
from loglark.plans import curated
from loglark.plans.files import all_documents


def plain_groups(rows):
    """Every handle's group, found by walking from handle to handle over their addresses."""
    users, used = {}, {}
    for handle, address in rows:
        if handle is not None:
            used.setdefault(handle, set())
            try:
                number = int(ipaddress.IPv4Address(address))
            except ValueError:
                continue
            used[handle].add(number)
            users.setdefault(number, set()).add(handle)
    found = {}
    for start in sorted(used):
        if start not in found:
            group, ahead = {start}, [start]
            while ahead:
                near = {x for number in used[ahead.pop()] for x in users[number]} - group
                group |= near
                ahead += near
            addresses = set().union(*(used[x] for x in group))
            found |= {x: (start, len(group), len(addresses)) for x in group}
    return found


def as_dict(df):
    rows = df.collect()
    found = {r.user_login: (r.group_name, r.handles, r.addresses) for r in rows}
    assert len(found) == len(rows)
    return found


def test_groups_carry_on_over_chains(spark):
    rng = random.Random(8)
    rows = [(f"chain{k}", f"10.0.0.{k + d}") for k in range(40) for d in (0, 1)]
    rows += [(f"h{rng.randrange(90)}", f"10.1.{rng.randrange(60)}.1") for _ in range(80)]
    rows += [("alone", None), ("odd", "10.0.0"), ("Odd", "10.0.0.999"), (None, "10.0.0.1"), ("many", "10.0.0.3")] * 2
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "user_login string, ip_address string")
    assert as_dict(linked_handles(df)) == plain_groups(rows)
    assert linked_handles(df.limit(0)).count() == 0


def test_groups_of_the_stored_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    documents = document_fields(all_documents(spark, folder)).select("user_login", "ip_address")
    table = spark.read.parquet(f"{folder}/logs_enhanced_base.parquet").select(F.col("gamer_name"), "ip_address")
    rows = [tuple(r) for r in documents.union(table).collect()]
    assert as_dict(curated.linked_handles(spark, folder)) == plain_groups(rows)

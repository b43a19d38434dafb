"""Handles that belong together because they used the same addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions.network import ipv4_to_int
from loglark.operators.links import components, stored


def linked_handles(events: DataFrame) -> DataFrame:
    """The group of every handle in ``user_login``, by the addresses in ``ip_address``.

    Handles that ever used the same valid address are in one group, and groups
    carry on over any chain of shared addresses. Returns each different handle
    with ``group_name`` (the first handle of its group), ``handles`` and
    ``addresses`` (how many of each the group has). A handle without a valid
    address is a group of its own. NULL handles are left out.

    An address links each of its handles to the first one only, so an address
    that everybody uses gives one link a handle, not one for every two.
    """
    used = stored(
        events.where(F.col("user_login").isNotNull())
        .select("user_login", ipv4_to_int("ip_address").alias("address"))
        .distinct()
    )
    known = used.where(F.col("address").isNotNull())
    first = known.groupBy("address").agg(F.min("user_login").alias("b"))
    groups = components(known.join(first, "address").select(F.col("user_login").alias("a"), "b"))
    placed = stored(
        used.join(groups.withColumnRenamed("id", "user_login"), "user_login", "left").select(
            "user_login", "address", F.coalesce("component", "user_login").alias("group_name")
        )
    )
    members = placed.select("user_login", "group_name").distinct()
    handles = members.groupBy("group_name").agg(F.count("*").alias("handles"))
    addresses = (
        placed.select("group_name", "address").distinct().groupBy("group_name").agg(F.count("address").alias("addresses"))
    )
    return members.join(handles.join(addresses, "group_name"), "group_name").select(
        "user_login", "group_name", "handles", "addresses"
    )

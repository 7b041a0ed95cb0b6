"""Greedy order of sites by the users each next one adds, exact for groups of any size.

Users are first counted by the set of sites they were seen on.  A group with few such sets is ordered
in one task.  In a larger one, each round counts the users left by which of the leading sites they were
seen on, a table whose size depends on the number of leading sites alone; it settles the next picks for as
long as they beat every other site's count at the start of the round, which can only have fallen since.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.session import ensure_checkpoint_dir

# Site entries of a group's distinct sets that one task may hold.
TASK_ENTRIES = 2_000_000
# Leading sites of a round; users left fall into at most 2 ** LEADING - 1 sets of them.
LEADING = 12

PICKS = "grp int, site int, nth int, new_users bigint"


def greedy_picks(sites: list[np.ndarray], users: np.ndarray, rival: tuple[int, int] | None = None) -> list[tuple[int, int]]:
    """(site, users it adds) in greedy order, the smaller site at a tie, until no site adds any.

    `sites[i]` are the sites of `users[i]` users.  With `rival`, a (users, site) that may compete,
    picks end before the first one that it could beat.
    """
    owner = np.repeat(np.arange(len(sites)), [len(s) for s in sites])
    names, site = np.unique(np.concatenate(sites), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sites])])
    by_site = np.argsort(site, kind="stable")
    bounds = np.searchsorted(site[by_site], np.arange(len(names) + 1))
    adds = np.zeros(len(names), dtype=np.int64)
    np.add.at(adds, site, users[owner])
    left, picks = np.ones(len(sites), dtype=bool), []
    while True:
        best = int(np.argmax(adds))
        n = int(adds[best])
        if n == 0 or (rival is not None and (n, -int(names[best])) < (rival[0], -rival[1])):
            return picks
        picks.append((int(names[best]), n))
        reached = owner[by_site[bounds[best] : bounds[best + 1]]]
        reached = reached[left[reached]]
        left[reached] = False
        entries = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in reached])
        np.subtract.at(adds, site[entries], users[owner[entries]])


def _picks_of_group(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows.iloc[0]
    rival = (int(first["rival_users"]), int(first["rival_site"])) if "rival_site" in rows and pd.notna(first["rival_site"]) else None
    picks = greedy_picks(list(rows["sites"]), rows["users"].to_numpy(), rival)
    return pd.DataFrame(
        {"grp": first["grp"], "site": [s for s, _ in picks], "nth": range(len(picks)), "new_users": [n for _, n in picks]}
    )


def _leading_sites(sets: DataFrame, leading: int) -> DataFrame:
    """Per group its `leading` sites with most users, and the next one after them as the rival."""
    counts = sets.select("grp", F.explode("sites").alias("site"), "users").groupBy("grp", "site").agg(F.sum("users").alias("users"))
    order = Window.partitionBy("grp").orderBy(F.desc("users"), "site")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= leading + 1)
    rival = F.col("rank") == leading + 1
    return ranked.groupBy("grp").agg(
        F.collect_list(F.when(~rival, F.col("site"))).alias("leading"),
        F.max(F.when(rival, F.col("users"))).alias("rival_users"),
        F.max(F.when(rival, F.col("site"))).alias("rival_site"),
    )


def _first_picks(sets: DataFrame, leading: int) -> DataFrame:
    """The next picks of each group, at least one, from its users counted by leading sites."""
    met = sets.join(F.broadcast(_leading_sites(sets, leading)), "grp")  # one row for each group too large for a task
    met = met.withColumn("sites", F.array_sort(F.array_intersect("sites", "leading"))).filter(F.size("sites") > 0)
    met = met.groupBy("grp", "sites").agg(F.sum("users").alias("users"), F.max("rival_users").alias("rival_users"), F.max("rival_site").alias("rival_site"))
    return met.groupBy("grp").applyInPandas(_picks_of_group, PICKS)


def incremental_reach(seen: DataFrame, task_entries: int = TASK_ENTRIES, leading: int = LEADING) -> DataFrame:
    """Order each group's sites so that each next one adds the most users not reached yet.

    `seen` has grp, site (both int) and user, in any number of copies; rows with a null count for nothing.
    Returns grp, site, position (from 1), site_users, new_users and reached_users.  Sites that add
    nobody come last, by number.
    """
    ensure_checkpoint_dir(seen.sparkSession)
    users = seen.dropna(subset=["grp", "site", "user"]).groupBy("grp", "user").agg(F.array_sort(F.collect_set("site")).alias("sites"))
    sets = users.groupBy("grp", "sites").agg(F.count(F.lit(1)).alias("users")).checkpoint()
    site_users = sets.select("grp", F.explode("sites").alias("site"), "users").groupBy("grp", "site").agg(F.sum("users").alias("site_users"))

    rounds, left = [], sets
    while True:
        entries = left.groupBy("grp").agg(F.sum(F.size("sites")).alias("n"))
        # each group listed here has more than `task_entries` entries, so they are few
        large = [r["grp"] for r in entries.filter(F.col("n") > task_entries).collect()]
        small = left.filter(~F.col("grp").isin(large)).groupBy("grp").applyInPandas(_picks_of_group, PICKS)
        rounds.append(small.withColumn("round", F.lit(len(rounds))))
        if not large:
            break
        left = left.filter(F.col("grp").isin(large))
        picks = _first_picks(left, leading).checkpoint()
        rounds.append(picks.withColumn("round", F.lit(len(rounds))))
        picked = picks.groupBy("grp").agg(F.collect_list("site").alias("picked"))
        left = left.join(F.broadcast(picked), "grp").filter(~F.arrays_overlap("sites", "picked")).drop("picked").checkpoint()

    adding = reduce(DataFrame.unionByName, rounds)
    order = Window.partitionBy("grp").orderBy(F.asc_nulls_last("round"), "nth", "site")
    plan = site_users.join(adding, ["grp", "site"], "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)))
    return plan.select(
        "grp",
        "site",
        F.row_number().over(order).alias("position"),
        "site_users",
        "new_users",
        F.sum("new_users").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("reached_users"),
    )

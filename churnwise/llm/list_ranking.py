"""Sums along a linked list that is spread over the cluster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize

#: A list of up to so many elements is summed in one task.
SHORT = 50_000


def sums_to_end(links: DataFrame, weights: list[str], short: int = SHORT) -> DataFrame:
    """``id`` and, for each of ``weights``, its sum from that element to the end of
    the list.

    ``links`` has ``id``, ``next`` (NULL at the end) and the weights, integers.  Each
    round tosses a coin for every element and lets those with heads absorb a next
    element with tails, which shortens the list by a quarter.  When it is short, one
    task sums it.  Then the absorbed elements get their sums back, round by round:
    what an element had absorbed comes after its own weight.
    """
    names = ["id", "next", *weights]
    links = materialize(links.select(*names))
    absorbed = []
    while links.count() > short:
        heads = lambda column: F.pmod(F.xxhash64(column, F.lit(len(absorbed))), F.lit(2)) == 1
        takes = F.col("next").isNotNull() & heads("id") & ~heads("next")
        taking = links.where(takes).select(F.col("id").alias("taker"), F.col("next").alias("id"), *[F.col(w).alias(f"own_{w}") for w in weights])
        tails = links.where(~heads("id")).join(taking, "id", "left")
        merged = tails.select(
            F.coalesce("taker", "id").alias("id"),
            "next",
            *[(F.col(w) + F.coalesce(f"own_{w}", F.lit(0))).alias(w) for w in weights],
            F.when(F.col("taker").isNotNull(), F.col("id")).alias("gone"),
            *[f"own_{w}" for w in weights],
        )
        step = materialize(merged.unionByName(links.where(heads("id") & ~takes), allowMissingColumns=True))
        absorbed.append(step.where("gone is not null").select("gone", "id", *[f"own_{w}" for w in weights]))
        links = step.select(*names)

    def walk(batches):
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True).sort_values("id", ignore_index=True)
        ids, sums = rows["id"].to_numpy(np.int64), rows[weights].to_numpy(np.int64)
        following = np.append(np.searchsorted(ids, rows["next"].fillna(-1).to_numpy(np.int64)), len(ids))
        following[:-1][rows["next"].isna()] = len(ids)
        sums = np.vstack([sums, np.zeros((1, len(weights)), np.int64)])
        for _ in range(len(ids).bit_length()):  # each element looks twice as far as before
            sums, following = sums + np.where((following < len(ids))[:, None], sums[following], 0), following[following]
        yield pd.DataFrame({"id": ids, **dict(zip(weights, sums[:-1].T))})

    known = materialize(links.coalesce(1).mapInPandas(walk, ", ".join(["id long", *[f"{w} long" for w in weights]])))
    for gone in reversed(absorbed):
        found = gone.join(known, "id").select(F.col("gone").alias("id"), *[(F.col(w) - F.col(f"own_{w}")).alias(w) for w in weights])
        known = known.unionByName(materialize(found))
    return known

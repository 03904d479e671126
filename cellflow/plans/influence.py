"""Influence of numbers in the network of who contacts whom.

A contact passes the sender's influence on to the receiver. The ranking is the
fixed point of that flow, with a small share for everybody, found by repeating
the flow until no value can be further from the fixed point than asked for.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellflow.plans.usage import _tables
from cellflow.storage import written

log = logging.getLogger(__name__)

#: share of a number's influence that its contacts pass on
PASSED_ON = 0.85
#: no influence is further from the exact solution than this part of it
ACCURACY = 0.0005


def rank_by_contacts(contacts: DataFrame, accuracy: float = ACCURACY) -> DataFrame:
    """Rows (number, n_contacted_by, influence) for contacts (sender, receiver), one row for each contact.

    A NULL side or a contact with oneself makes the numbers known but passes
    nothing on. What numbers without contacts of their own hold is shared by all.

    With x' = b + Mx, the step from x to x' bounds the distance to the solution:
    if no value moves by more than d * b, the later steps add up to less than d
    times the solution, as M and b have no negative entries. That ends the loop.
    """
    # the contacts are read once: all that follows needs only their pairs
    contacts = written(contacts.groupBy("sender", "receiver").agg(F.count("*").alias("n")), "contact-pairs")
    pairs = contacts.where("sender != receiver")
    made = pairs.groupBy("sender").agg(F.sum("n").alias("made"))
    shares = pairs.join(made, "sender").select("sender", "receiver", (F.col("n") / F.col("made")).alias("share"))
    # kept in the order in which every round joins them, so that no round moves them again
    parts = int(contacts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = shares.repartition(parts, "sender").sortWithinPartitions("sender").persist(StorageLevel.DISK_ONLY)

    numbers = contacts.select(F.explode(F.array("sender", "receiver")).alias("number")).where("number is not null").distinct()
    known_by = shares.groupBy(F.col("receiver").alias("number")).agg(F.count("*").alias("n_contacted_by"))
    senders = shares.select(F.col("sender").alias("number"), F.lit(False).alias("silent")).distinct()
    nodes = numbers.join(known_by, "number", "left").join(senders, "number", "left")
    nodes = written(nodes.fillna(0, ["n_contacted_by"]).fillna(True, ["silent"]), "contact-numbers")

    n, silent = nodes.agg(F.count("*"), F.count_if("silent")).first()
    ranks = nodes.withColumn("influence", F.lit(1.0 / max(n, 1)))
    held, rounds, moved = silent / max(n, 1), 0, float("inf")
    everybody = (1 - PASSED_ON) / max(n, 1)
    while n and moved > accuracy * everybody:
        passed = shares.join(ranks.select(F.col("number").alias("sender"), "influence"), "sender")
        gained = passed.groupBy(F.col("receiver").alias("number")).agg(F.sum(F.col("influence") * F.col("share")).alias("gained"))
        now = everybody + PASSED_ON * (held / n + F.coalesce("gained", F.lit(0.0)))
        ranks = ranks.withColumnRenamed("influence", "before").join(gained, "number", "left").withColumn("influence", now)
        seen = Observation()
        ranks = ranks.observe(
            seen,
            F.max(F.abs(F.col("influence") - F.col("before"))).alias("moved"),
            F.coalesce(F.sum(F.when(F.col("silent"), F.col("influence"))), F.lit(0.0)).alias("held"),
        )
        ranks = written(ranks.select("number", "n_contacted_by", "silent", "influence"), "contact-influence")
        moved, held, rounds = seen.get["moved"], seen.get["held"], rounds + 1
    shares.unpersist()
    log.info("influence of %d numbers after %d rounds", n, rounds)
    return ranks.select("number", "n_contacted_by", "influence")


def contact_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every number in the network of SMS and calls, and how many others contact it."""
    t = _tables(spark, tables_dir)
    sms, calls = t.sms.distinct(), t.call_data.distinct()
    return rank_by_contacts(
        sms.select("sender", "receiver").union(calls.select(F.col("caller").alias("sender"), "receiver"))
    )

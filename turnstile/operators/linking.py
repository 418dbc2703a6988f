"""Groups of linked rows: connected components of an edge table, and accounts that share contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.text import strip_outer
from turnstile.operators import common as c
from turnstile.session import pin
from turnstile.sources.tables import Tables

PHONE_DIGITS = 9  # a national number without its leading zero or country prefix


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node it can reach) for every node of ``edges`` (a, b: long).

    Nodes have a random order.  In each round every node points to the first among itself and its
    neighbours, and edges are redrawn between the nodes pointed to; edges inside one node vanish.
    A constant share of nodes drops out per round, so rounds grow with the logarithm of the longest
    chain.  Neighbourhoods are only ever reduced by partial aggregates, never gathered, and each
    round is a written table, so a lost executor costs no more than the round at hand.
    """
    left = pin(edges.where("a <> b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while left.take(1):
        both = left.union(left.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("m")).select(
            F.col("a").alias("node"), F.least(rank("a"), F.col("m"))["id"].alias("to"))
        step = pin(first)
        steps.append(step)
        ends = (left.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"))
        left = pin(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("root"))
        found = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    found = pin(found)
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(smallest, "to").select("node", "component")


def linked_accounts(t: Tables) -> DataFrame:
    """People whose accounts share an e-mail or a phone, directly or through others.

    One row per account in a group of two or more, with the group's lowest id and size and whether
    anyone in it has lost the recurring discount.  E-mails ignore case and outer white space; phones
    are compared by their last nine digits.  Each shared contact links its accounts to the lowest
    of them, so a number that very many people give makes one link each, not one per pair.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    mail = F.nullif(F.lower(strip_outer(F.col("email"))), F.lit(""))
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.substr(digits, F.lit(-PHONE_DIGITS)))
    contacts = t.users.select("id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), mail.alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("value")))).alias("contact")).select("id", "contact.*")
    contacts = contacts.filter("value is not null")
    shared = contacts.groupBy("kind", "value").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last")
    links = contacts.join(shared, ["kind", "value"]).select(F.col("id").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group_id"))
    members = t.users.select("id", c.is_true("lost_recurring_discount").alias("lost")).join(groups, "id")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.bool_or("lost").alias("lost_discount"))
    return members.join(sizes, "group_id").select(F.col("id").alias("user_id"), "group_id", "group_size", "lost_discount")

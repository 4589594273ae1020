"""Accounts that one person holds under different email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A phone number, or a similar name in one city, that more accounts share says nothing about who holds them.
RARE = 8


def _pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs ``a``, ``b`` of accounts that share rare values of ``keys``; the higher id first."""
    rare = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n").between(2, RARE)).select(*keys)
    account = F.struct("customer_id", "name", "phone")
    groups = rows.join(rare, keys, "left_semi").groupBy(*keys).agg(F.collect_list(account).alias("_all"))
    return groups.select(F.explode("_all").alias("a"), "_all").select("a", F.explode("_all").alias("b")).where("a.customer_id > b.customer_id")


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts (customer_id, other_id) whose names differ in one letter at most and that share a phone or a city.

    Two accounts with one phone number belong together if their names agree. If
    a number is missing, the same city takes its place, unless many accounts
    there have such a name. Different numbers speak against a link. Case and
    outer blanks of names do not matter; emails and dates are not looked at.

    Similar names meet by the spellings that leave out one letter: two names one
    letter apart have such a spelling in common.
    """
    people = accounts.select("customer_id", F.lower(F.trim("name")).alias("name"), "phone", F.coalesce("city", F.lit("")).alias("city"),
                             F.coalesce("state", F.lit("")).alias("state")).where("name IS NOT NULL")
    name, at = F.col("name"), F.sequence(F.lit(0), F.length("name"))
    shorter = F.transform(at, lambda i: F.when(i == 0, name).otherwise(F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name)))))
    spelled = people.withColumn("spelling", F.explode(F.array_distinct(shorter)))
    by_phone = _pairs(people.where("phone IS NOT NULL"), ["phone"])
    by_name = _pairs(spelled, ["state", "city", "spelling"]).where("a.phone IS NULL OR b.phone IS NULL")
    alike = F.levenshtein("a.name", "b.name", 1) >= 0  # -1: further apart
    return by_phone.unionByName(by_name).where(alike).select(
        F.col("a.customer_id").alias("customer_id"), F.col("b.customer_id").alias("other_id")).distinct()

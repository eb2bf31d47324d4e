"""Find the people behind several member IDs.

No two rows are compared.  Rows that match share a key, and each is tied to the smallest
ID under that key; connected components carry the ties over:

* the same email address;
* the same join date and name;
* the same join date and names that are equal without the character at one place, for a
  replaced character;
* the same join date and a name that equals another one without one character, for an
  inserted or deleted one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import trim_blank
from sluice.operators.components import connected_components
from sluice.sinks.work import stored


def _without(text: str, place: Column) -> Column:
    """Hash of the text without the character at ``place``, counted from 1."""
    return F.xxhash64(F.concat(F.substring(F.col(text), F.lit(1), place - 1), F.substring(F.col(text), place + 1, F.length(text))))


def _ties(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each ID with the smallest one that shares its keys."""
    least = rows.groupBy(*keys).agg(F.min("id").alias("other"))
    return rows.join(least, keys).where("id <> other").select("id", "other")


def link_identities(members: DataFrame) -> DataFrame:
    """One row per ID with the smallest ID of that person: ID and person_id.

    ``members`` has ``ID``, ``Name``, ``Email`` and ``JoinDate``.  Rows are one person if they share
    an email with an ``@``, or a join date and names at most one inserted, deleted or
    replaced character apart.  Both compare in lower case, without white space around them;
    null and empty ones link nothing.  Rows without an ID are left out.
    """
    # Stored, as each kind of tie reads them again and cleaning sign-ups is slow.
    rows = stored(members.where(F.col("ID").isNotNull()).select(
        F.col("ID").cast("long").alias("id"), F.lower(trim_blank("Email")).alias("email"), F.lower(trim_blank("Name")).alias("name"), F.col("JoinDate").alias("day")), "sign-ups")
    emails = rows.where(F.contains("email", F.lit("@"))).select("id", "email").distinct()
    named = rows.where("name <> '' and day is not null").select("id", "day", "name").distinct()
    # From here on, the smallest ID stands for all with one name and day.
    names = named.groupBy("day", "name").agg(F.min("id").alias("id"))
    # Each name stands whole at place 0, and once without the character at each other place.
    whole = F.xxhash64("name")
    texts = names.select("id", "day", "name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("place")).select(
        "id", "day", "place", F.when(F.col("place") == 0, whole).otherwise(_without("name", F.col("place"))).alias("rest"))
    # Names under one key differ in a single character, so there are few of them.
    alike = Window.partitionBy("day", "rest").orderBy("place")
    tied = texts.select("id", F.min("id").over(alike.rangeBetween(0, 0)).alias("replaced"), F.first("id").over(alike).alias("first"), F.first("place").over(alike).alias("first_place"))
    inserted = F.when(F.col("first_place") == 0, F.col("first"))
    near = tied.select("id", F.explode(F.array("replaced", inserted)).alias("other")).where("id <> other")
    people = connected_components(_ties(emails, ["email"]).unionByName(_ties(named, ["day", "name"])).unionByName(near))
    ids = rows.select("id").distinct().join(people, F.col("id") == F.col("node"), "left")
    kind = members.schema["ID"].dataType
    return ids.select(F.col("id").cast(kind).alias("ID"), F.coalesce("component", "id").cast(kind).alias("person_id"))

"""What each upload of an ordered log finds stored, decided from keys alone.

A key exists for an upload if it was stored at the start or an accepted earlier
upload brought it.  Only inserts depend on each other: one is refused if a key
exists, and then brings none.  So all inserts that no undecided earlier one can
affect are decided together, again and again, over a table of nothing but keys.
Upserts are never refused for keys, and updates bring none, so both need no rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.config import Destination
from batchgate.operators.keys import coalesced_key
from batchgate.operators.staging import by_destination


def _tokens(key: Sequence[str], id_field: str) -> list[Column]:
    """A row's business key, null read as empty, and its id (null: none)."""
    id_text = F.col(id_field).cast("string")
    return [F.array(F.lit("key"), *coalesced_key(key)), F.when(id_text.isNotNull(), F.array(F.lit("id"), id_text))]


def key_claims(records: DataFrame, dests: Sequence[Destination], key: Sequence[str], id_field: str) -> DataFrame:
    """``seq``, ``token``, whether the upload ``brings`` it if accepted, and whether its gate ``asks`` for it.

    ``records`` holds ``seq``, ``dest_id``, ``writes`` and the fields as text.
    """
    own_id = by_destination(dests, lambda d: F.col(d.unique_id_field)).isNotNull()
    kind = by_destination(dests, lambda d: F.lit(d.import_type))
    business, named = _tokens(key, id_field)
    claims = F.array(
        F.struct(business.alias("token"), ((kind == "insert") & own_id).alias("asks")),
        F.struct(named.alias("token"), (kind == "update").alias("asks")),
    )
    rows = records.select("seq", "writes", kind.alias("kind"), F.inline(claims)).where("token is not null")
    brings = F.col("writes") & (F.col("kind") != "update")
    return rows.groupBy("seq", "kind", "token").agg(F.max("asks").alias("asks"), F.max(brings).alias("brings")).where("asks or brings")


def stored_tokens(target: DataFrame, key: Sequence[str], id_field: str) -> DataFrame:
    """The keys and ids that ``target`` holds."""
    return target.select(F.explode(F.array(*_tokens(key, id_field))).alias("token")).where("token is not null")


def first_seen(claims: DataFrame, stored: DataFrame, keep: Callable[[str, Callable[[], DataFrame]], DataFrame]) -> DataFrame:
    """Per ``token`` the ``first`` upload after which it exists, 0 for stored ones; tokens that never exist are missing.

    ``keep(name, make)`` stores a step.
    """
    sought = claims.where("asks").select("token").distinct()
    known = stored.join(sought, "token", "left_semi").select("token", F.lit(0).cast("long").alias("seq"))
    brought = claims.where("brings").join(sought, "token", "left_semi")
    known = known.union(brought.where("kind = 'upsert'").select("token", "seq"))
    found = keep("keys-0", lambda: known.groupBy("token").agg(F.min("seq").alias("first")))
    inserts = brought.where("kind = 'insert'").select("seq", "token", "asks")
    waiting, n = keep("waiting-0", lambda: inserts), 0
    while waiting.limit(1).count():
        n += 1
        refused = waiting.where("asks").join(found, "token").where("first < seq").select("seq")
        left = waiting.join(refused, "seq", "left_anti")
        earliest = left.groupBy("token").agg(F.min("seq").alias("earliest"))
        unsure = left.where("asks").join(earliest, "token").where("earliest < seq").select("seq").distinct()
        accepted = left.join(unsure, "seq", "left_anti").select("token", F.col("seq").alias("first"))
        more = found.select("token", "first").union(accepted)
        found = keep(f"keys-{n}", lambda rows=more: rows.groupBy("token").agg(F.min("first").alias("first")))
        waiting = keep(f"waiting-{n}", lambda left=left, unsure=unsure: left.join(unsure, "seq", "left_semi"))
    return found


def gate_facts(claims: DataFrame, first: DataFrame) -> DataFrame:
    """Per ``seq``: whether an insert's key exists already (``_dups``) and whether an update's id does not (``_missing``)."""
    asked = claims.where("asks").join(first, "token", "left")
    there = F.coalesce(F.col("first") < F.col("seq"), F.lit(False))
    return asked.groupBy("seq").agg(F.max((F.col("kind") == "insert") & there).alias("_dups"), F.max((F.col("kind") == "update") & ~there).alias("_missing"))

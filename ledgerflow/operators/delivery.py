"""Reports over the delivered-message log: redeliveries, schema drift and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import MESSAGE_FIELDS
from ledgerflow.sources.messages import MALFORMED, REJECTED


#: Payloads in more sets than this are matched as groups, never set by set.
CROWDED_SETS = 1_000


def _payload_key():
    # Payloads are matched by the SHA-256 digest of their exact UTF-8 bytes: a
    # 32-byte key instead of shuffling texts that can exceed 20,000 characters.
    return F.unhex(F.sha2(F.col("payload"), 256)).alias("payload_key")


def _set_name(shared, size):
    """Name of the set of payloads where `shared` holds: its size and sums of hashes, which combine before a shuffle."""
    low, high = F.when(shared, F.xxhash64("payload_key")), F.when(shared, F.xxhash64("payload_key", F.lit(1)))
    return F.struct(size.alias("size"), F.bit_xor(low).alias("low"), F.bit_xor(high).alias("high"))


def _ids_in_reach(payloads: DataFrame) -> DataFrame:
    """Per set of several payloads, the message ids (its own included) that sent any of them.

    Takes a row (set, ids, payload_key) for each payload of each set. Sets that
    share a payload are paired, which costs at most CROWDED_SETS pairs a row. Payloads in
    more sets than that are left out of the pairs. Instead, sets are grouped by the
    crowded payloads they hold, and whole groups are matched and counted.
    """
    crowded = payloads.groupBy("payload_key").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > CROWDED_SETS)
    crowded_rows = payloads.join(crowded, "payload_key", "left_semi")
    groups = crowded_rows.groupBy("set", "ids").agg(_set_name(F.lit(True), F.count(F.lit(1))).alias("group"))
    sizes = groups.groupBy("group").agg(F.sum("ids").alias("group_ids"), F.min("set").alias("set"))
    held = sizes.join(crowded_rows, "set").select("group", "group_ids", "payload_key")
    met = (
        held.select("group", "payload_key")
        .join(held.withColumnRenamed("group", "other_group"), "payload_key")
        .select("group", "other_group", "group_ids")
        .distinct()
    )
    by_group = groups.join(met, "group").select("set", F.col("group_ids").alias("reached"))

    grouped = payloads.join(crowded, "payload_key", "left_anti").join(groups.select("set", "group"), "set", "left")
    others = grouped.select(F.col("set").alias("other"), F.col("group").alias("other_group"), "ids", "payload_key")
    pairs = (
        grouped.where("set.size > 1")
        .select("set", "group", "payload_key")
        .join(others, "payload_key")
        .select("set", "group", "other", "other_group", "ids")
        .distinct()
    )
    # Sets that also meet in a crowded payload are in the groups' count already.
    by_pair = pairs.join(met, ["group", "other_group"], "left_anti").select("set", F.col("ids").alias("reached"))
    return by_group.where("set.size > 1").unionByName(by_pair).groupBy("set").agg(F.sum("reached").alias("reached"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Per message_id delivered more than once, or whose payload was also
    published under another message id: deliveries, max_attempt and
    other_ids (distinct other message ids sharing one of its payloads).

    Deliveries are first folded per (message id, payload), so copies cost one
    row per task before any shuffle, and the folded table is checkpointed so
    the log is scanned once. Only payloads that several message ids sent can
    add other ids. A message id with one of those needs no pairs: it is the
    payload's id count minus one. Message ids with several of them (not expected
    from the producer) are grouped by their set of shared payloads, and the sets matched.
    """
    # The folded pairs feed every branch below; checkpointing them to the
    # session's checkpoint directory reads the message log once.
    pairs = (
        messages.groupBy("message_id", _payload_key())
        .agg(F.count(F.lit(1)).alias("n"), F.max("delivery_attempt").alias("attempt"))
        .checkpoint()
    )
    senders = pairs.groupBy("payload_key").agg(F.count(F.lit(1)).alias("senders")).where("senders > 1")
    known = pairs.join(senders, "payload_key", "left")
    # Ids with the same shared payloads form one set.
    shared = F.col("senders").isNotNull()
    per_message = known.groupBy("message_id").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.max("attempt").alias("max_attempt"),
        F.max("senders").alias("senders"),
        _set_name(shared, F.count("senders")).alias("set"),
    )
    single = per_message.where("set.size <= 1").select(
        "message_id", "deliveries", "max_attempt", F.coalesce(F.col("senders") - 1, F.lit(0)).alias("other_ids")
    )
    # Sets are matched, not ids: a set counts with its number of ids.
    members = (
        per_message.where("set.size > 0")
        .groupBy("set")
        .agg(F.count(F.lit(1)).alias("ids"), F.min("message_id").alias("message_id"))
    )
    payloads = members.join(known.where(shared), "message_id").select("set", "ids", "payload_key").checkpoint()
    sharing = _ids_in_reach(payloads).select("set", (F.col("reached") - 1).alias("other_ids"))
    several = (
        per_message.where("set.size > 1")
        .join(sharing, "set", "left")
        .select("message_id", "deliveries", "max_attempt", F.coalesce("other_ids", F.lit(0)).alias("other_ids"))
    )
    return (
        single.unionByName(several)
        .where((F.col("deliveries") > 1) | (F.col("other_ids") > 0))
        .select("message_id", "deliveries", "max_attempt", F.col("other_ids").cast("long").alias("other_ids"))
    )


def extra_fields(decoded: DataFrame) -> DataFrame:
    """Per top-level key beyond the five schema fields, over payloads that are
    one strict JSON object (accepted or not): rows carrying it and distinct
    message ids. Keys compare as exact text."""
    objects = decoded.filter(F.coalesce(F.col("reason"), F.lit("")) != F.lit(MALFORMED))
    keys = objects.select("message_id", F.explode(F.json_object_keys("payload")).alias("field_name"))
    return (
        keys.filter(~F.col("field_name").isin(*MESSAGE_FIELDS))
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("message_id").alias("messages"))
    )


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Per rejection reason that occurs: rejected deliveries and distinct message ids."""
    return (
        decoded.filter(F.col("status") == F.lit(REJECTED))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"))
    )

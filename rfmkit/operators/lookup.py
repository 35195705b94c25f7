"""Profile lookups by text id, treating the id strictly as a value.

Ids are matched after trimming surrounding white space and ignoring letter
case; nothing else is normalised. The typed text only ever appears as a
literal or a join key, never as query text, so injection strings simply
match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmkit.functions.ids import lookup_key, strip_space, well_formed


def profile_keys(profiles: DataFrame) -> DataFrame:
    """(key, profile_id, account_id): every profile under its lower-cased id, which no two share."""
    return profiles.select(F.lower("id").alias("key"), F.col("id").alias("profile_id"), "account_id")


def lookup_profile(profiles: DataFrame, id_text: str | None) -> DataFrame:
    """Every column of the profile whose id matches id_text.

    Stored ids are lower case, so the comparison reaches the table scan.
    """
    if id_text is None:
        return profiles.limit(0)
    key = id_text.strip(" \t\n\r\f\v").lower()
    if not key:
        return profiles.limit(0)
    return profiles.where(F.col("id") == F.lit(key))


def resolve_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per request with the matched profile and its account."""
    keyed = requests.withColumn("key", lookup_key("id_user"))
    joined = keyed.join(profile_keys(profiles), "key", "left")
    return joined.select("request_id", "requested_at", "id_user", "profile_id", "account_id",
                         F.col("profile_id").isNotNull().alias("matched"))


def invalid_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests whose id is null, empty, malformed or unknown, with the reason."""
    t = strip_space("id_user")
    staged = requests.select(
        "request_id", "id_user",
        F.when(F.col("id_user").isNull(), F.lit("null"))
        .when(F.length(t) == 0, F.lit("empty"))
        .when(~well_formed(t), F.lit("malformed")).alias("reason"),
        F.lower(t).alias("key"))
    bad = staged.where(F.col("reason").isNotNull()).select("request_id", "id_user", "reason")
    known = profiles.select(F.lower("id").alias("key"))
    unknown = (staged.where(F.col("reason").isNull())
               .join(known, "key", "left_anti")
               .select("request_id", "id_user", F.lit("unknown").alias("reason")))
    return bad.unionByName(unknown)

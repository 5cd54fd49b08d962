"""Entity resolution for accounts that likely belong to the same person."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim

from starcart.functions.text import has_text
from starcart.model import UNKNOWN_EMAIL
from starcart.operators.components import find_component_roots
from starcart.operators.skew import aggregate_for_skew_join


def group_accounts_by_email(accounts: DataFrame) -> DataFrame:
    """Group user ids that have ever shared an email address, directly or transitively.

    `accounts` must have `user_id` and `email` columns. Matching ignores surrounding spaces and ASCII case. Return one
    row per user id, with the lowest id in its group as `group_id`, and the `group_size`.
    """
    accounts = accounts.filter(has_text(col("user_id")))
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    user_emails = accounts.select("user_id", normalized_email.alias("address")).filter(
        ~col("address").isin("", UNKNOWN_EMAIL)
    )

    # Linking each user to the lowest user id with the same email connects them all with only one edge each.
    edges = user_emails.join(
        aggregate_for_skew_join(user_emails, "address", first_user=F.min("user_id")),
        "address",
    ).drop("address")
    roots = find_component_roots(edges).withColumnRenamed("node", "user_id")
    users_with_roots = (
        accounts.select("user_id").distinct().join(roots, "user_id", "left")
    )
    return (
        users_with_roots.select("user_id", coalesce("root", "user_id").alias("root"))
        .join(
            aggregate_for_skew_join(roots, "root", followers=count("*")), "root", "left"
        )
        .select(
            "user_id",
            col("root").alias("group_id"),
            (coalesce("followers", lit(0)) + 1).alias("group_size"),
        )
    )

"""Entity resolution: find the records that refer to the same customer or person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, struct, when

from tallymill.functions.text import ascii_lower, fold
from tallymill.operators.components import assign_components
from tallymill.operators.similarity import find_one_edit_pairs
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize

_PLACEHOLDER_SUFFIX = ".invalid"


def find_similar_customer_names(customers: DataFrame) -> DataFrame:
    """Return all pairs of normalized names at edit distance 1, with the account count for each name."""
    names = (
        customers.groupBy(fold(col("customer_name")).alias("name"))
        .agg(count_distinct("customer_id").alias("accounts"))
        .filter(col("name") != "")
    )
    pairs = find_one_edit_pairs(materialize(names, "names"), "name")
    return pairs.select(
        [
            col(side)[field].alias(f"{field}_{side}")
            for field in ("name", "accounts")
            for side in "ab"
        ]
    )


def resolve_user_identities(users: DataFrame) -> DataFrame:
    """Group distinct `(username, email)` logins by person, identifying each group by its smallest login.

    Logins are linked by a shared username, or by a shared email ignoring ASCII case. Empty values
    and placeholder emails do not create links.
    """
    username = col("username")
    email = ascii_lower(col("email"))
    email_key = when((email != "") & ~email.endswith(_PLACEHOLDER_SUFFIX), email)
    # Logins with the same username share a vertex, so edges are only needed for shared emails.
    vertex = when(username != "", concat(lit("user:"), username)).otherwise(
        concat(lit("mail:"), "email")
    )
    logins = users.select("username", "email").distinct().withColumn("vertex", vertex)
    with_components = assign_components(
        logins, "vertex", users.select(vertex.alias("vertex"), email_key.alias("link"))
    )
    return _with_identity_group(with_components, struct("username", "email")).select(
        "username",
        "email",
        col("smallest.username").alias("group_username"),
        col("smallest.email").alias("group_email"),
        "group_size",
    )


def link_customer_accounts(orders: DataFrame) -> DataFrame:
    """Group customer ids linked directly or transitively by shared orders, using the smallest id as `group_id`."""
    links = orders.filter(col("customer_id").isNotNull()).select(
        "customer_id", col("order_id").alias("link")
    )
    with_components = assign_components(
        links.select("customer_id").distinct(), "customer_id", links
    )
    grouped = _with_identity_group(with_components, col("customer_id"))
    return grouped.select(
        "customer_id", col("smallest").alias("group_id"), "group_size"
    )


def _with_identity_group(with_components: DataFrame, identity: Column) -> DataFrame:
    members = materialize(with_components, "members")
    groups = members.groupBy("component").agg(
        F.min(identity).alias("smallest"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner")

"""Identity resolution for customer accounts that share an email address or phone number."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.components import find_connected_components
from packhouse.operators.joins import lookup_join, union_all
from packhouse.sources.scratch import Workspace, materialize

# Contacts shared by more accounts than this are treated as placeholders, such as a shop's own phone number.
MAX_ACCOUNTS_PER_CONTACT = 20


def identity_groups(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Return each customer's group id (lowest member id) and group size, matching transitively on shared contacts."""
    with Workspace(customers.sparkSession) as workspace:
        components = find_connected_components(
            _contact_links(customers, max_accounts), workspace
        )
        members = materialize(components.toDF("customer_id", "group_id"))
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    linked = union_all(
        [
            lookup_join(members, sizes, "group_id"),
            sizes.withColumn("customer_id", F.col("group_id")),
        ]
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _contact_links(customers: DataFrame, max_accounts: int) -> DataFrame:
    """Link accounts sharing a contact to their lowest id. This yields the same components as linking all pairs."""
    contacts = F.array(
        F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase),
        F.regexp_replace("phone", "[^0-9]", ""),
    )
    accounts = (
        customers.select("customer_id", F.posexplode(contacts).alias("kind", "contact"))
        .filter(F.col("contact") != "")
        .distinct()
    )
    shared = (
        accounts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("low"), F.count("*").alias("accounts"))
        .filter(F.col("accounts").between(2, max_accounts))
    )
    edges = lookup_join(accounts, shared, ["kind", "contact"], "inner").select(
        F.col("customer_id").alias("high"), "low"
    )
    return edges.filter(F.col("high") > F.col("low"))

"""Customer queries: access control, identity resolution and active customer counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.entities import CUSTOMERS, ORDERS
from packhouse.operators import dashboards, identity, sketches
from packhouse.operators.governance import CUSTOMER_POLICY
from packhouse.operators.history import CUSTOMER_HISTORY
from packhouse.operators.joins import union_all
from packhouse.queries.dashboards import REVENUE_SQL
from packhouse.queries.dimensions import CUSTOMER_VERSIONS_SQL
from packhouse.queries.inputs import Inputs
from packhouse.queries.silver import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL
from packhouse.sources.warehouse import Warehouse

RESTRICTED_ROLE = "ANALYST"


def governed_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored customer history with the access policy applied for the admin and restricted roles."""
    dimension_df = Inputs(spark, sf_dir).store_all_versions(
        Warehouse.temporary(spark), CUSTOMER_HISTORY
    )
    versions_df = dimension_df.drop(CUSTOMER_HISTORY.surrogate_key, "opened_at")
    return union_all(
        CUSTOMER_POLICY.apply(versions_df, role).select(
            F.lit(role).alias("reader_role"), "*"
        )
        for role in (CUSTOMER_POLICY.privileged_role, RESTRICTED_ROLE)
    )


_RESTRICTED_VERSIONS_SQL = f"""
SELECT * REPLACE ('****@masked.com' AS email, 'XXXXXX' AS phone) FROM ({CUSTOMER_VERSIONS_SQL}) WHERE state = 'AP'
"""

GOVERNED_CUSTOMERS_SQL = f"""
SELECT 'SYSADMIN' AS reader_role, * FROM ({CUSTOMER_VERSIONS_SQL})
UNION ALL SELECT '{RESTRICTED_ROLE}', * FROM ({_RESTRICTED_VERSIONS_SQL})
"""


def governed_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue by city for a restricted role. Row filters and column masks carry through joins and aggregates."""
    inputs = Inputs(spark, sf_dir)
    return dashboards.revenue_by_city(
        inputs.all_versions(CUSTOMER_HISTORY), inputs.clean(ORDERS), RESTRICTED_ROLE
    )


GOVERNED_REVENUE_SQL = f"""
SELECT city, count(DISTINCT customer_id) AS customers, count(order_id) AS orders, {REVENUE_SQL} AS revenue,
       count(DISTINCT email) AS distinct_emails
FROM ({_RESTRICTED_VERSIONS_SQL}) LEFT JOIN ({SILVER_ORDERS_SQL}) USING (customer_id)
WHERE is_active GROUP BY city
"""


def customer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve customer identities as connected components of accounts that share an email or phone number."""
    return identity.identity_groups(Inputs(spark, sf_dir).clean(CUSTOMERS))


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'email ' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM ({SILVER_CUSTOMERS_SQL})
),
personal AS (SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
reached(customer_id, relative) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT other.customer_id, relative
    FROM reached JOIN personal own USING (customer_id) JOIN personal other ON other.contact = own.contact
    WHERE relative < other.customer_id
)
SELECT customer_id, min(relative) AS group_id, count(*) OVER (PARTITION BY min(relative)) AS group_size
FROM reached GROUP BY customer_id
"""


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who ordered per day and over trailing 7- and 30-day windows."""
    return sketches.active_customers(Inputs(spark, sf_dir).clean(ORDERS))

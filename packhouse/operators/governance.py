"""Row-level security and column masking for the customer dimension.

The policy is applied at read time. The stored dimension is unfiltered because history can't be maintained
from a filtered view, so file system permissions must deny restricted readers access to its directory.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class AccessPolicy:
    """A SQL row filter and column masks that apply to every role except the privileged one."""

    privileged_role: str
    visible_rows: str
    masks: Mapping[str, str]

    def sql(self, rows: str, columns: Sequence[str], role: str) -> str:
        """Build a query that applies the policy to ``rows``. ``role`` is a SQL expression evaluated at query time.

        Nulls are masked too, to avoid revealing which values are missing.
        """
        is_privileged = f"{role} <=> '{self.privileged_role}'"
        select_exprs = (
            (
                f"if({is_privileged}, {name}, '{self.masks[name]}') AS {name}"
                if name in self.masks
                else name
            )
            for name in columns
        )
        return f"SELECT {', '.join(select_exprs)} FROM {rows} WHERE {is_privileged} OR ({self.visible_rows})"

    def apply(self, rows: DataFrame, role: str | None) -> DataFrame:
        """Filter and mask ``rows`` for the given ``role``."""
        return rows.sparkSession.sql(
            self.sql("{rows}", rows.columns, ":role"), {"role": role or ""}, rows=rows
        )


# Non-admin roles see customers from a single state, with contact details masked.
CUSTOMER_POLICY = AccessPolicy(
    privileged_role="SYSADMIN",
    visible_rows="state = 'AP'",
    masks={"email": "****@masked.com", "phone": "XXXXXX"},
)

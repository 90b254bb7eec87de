"""The five source entities and their declared schemas."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A source entity. The first column is its business key, which may be null or duplicated in the source."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def change_schema(self) -> StructType:
        """The change id and load timestamp, followed by all columns of the inserted or updated record."""
        return StructType(
            [
                *_build_schema(change_id=LongType(), loaded_at=TimestampNTZType()),
                *self.schema,
            ]
        )

    @property
    def bronze_schema(self) -> StructType:
        """Load number and file name plus the change schema. Full-load rows have no ``change_id`` or ``loaded_at``."""
        return StructType(
            [
                *_build_schema(load_no=LongType(), file_name=StringType()),
                *self.change_schema,
            ]
        )

    @property
    def silver_schema(self) -> StructType:
        """The entity's columns, plus when the key was first loaded and whether its last merge matched an existing key.

        Both audit columns are null for records unchanged since the full load.
        """
        return StructType(
            [
                *self.schema,
                *_build_schema(known_since=TimestampNTZType(), is_update=BooleanType()),
            ]
        )


CUSTOMERS = Entity(
    "customers",
    _build_schema(
        customer_id=LongType(),
        customer_name=StringType(),
        email=StringType(),
        phone=StringType(),
        city=StringType(),
        state=StringType(),
        segment=StringType(),
        registration_date=DateType(),
    ),
)

EMPLOYEES = Entity(
    "employees",
    _build_schema(
        employee_id=LongType(),
        employee_name=StringType(),
        role=StringType(),
        shift_start=TimestampNTZType(),
        shift_end=TimestampNTZType(),
        hub_id=StringType(),
        join_date=DateType(),
        status=StringType(),
    ),
)

INVENTORY = Entity(
    "inventory",
    _build_schema(
        inventory_id=LongType(),
        sku_id=StringType(),
        sku_name=StringType(),
        category=StringType(),
        on_hand_qty=IntegerType(),
        reserved_qty=IntegerType(),
        reorder_level=IntegerType(),
        last_restock_date=DateType(),
        warehouse_id=StringType(),
    ),
)

ORDERS = Entity(
    "orders",
    _build_schema(
        order_id=LongType(),
        customer_id=LongType(),
        order_date=DateType(),
        promised_ship_date=DateType(),
        order_value=DecimalType(10, 2),
        item_count=LongType(),
        order_channel=StringType(),
        priority_flag=IntegerType(),
        status=StringType(),
    ),
)

EVENTS = Entity(
    "events",
    _build_schema(
        event_id=LongType(),
        order_id=LongType(),
        employee_id=LongType(),
        event_type=StringType(),
        event_time=TimestampNTZType(),
        remarks=StringType(),
    ),
)

# Dependency order: parents come before the entities that reference them.
ENTITIES = (CUSTOMERS, EMPLOYEES, INVENTORY, ORDERS, EVENTS)

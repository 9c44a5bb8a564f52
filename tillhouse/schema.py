"""The five shop tables and their constraints.

These declarations drive the stored schemas, the reading of CSV cells and every integrity check.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

# The values that `orders.status` and `events.event_type` may hold.
ORDER_STATUSES = ("pending", "paid", "cancelled", "shipped")
EVENT_TYPES = ("page_view", "add_to_cart", "purchase")


class FieldType(Enum):
    """What a column holds; the value is the type it is stored as."""

    ID = "bigint"
    MONEY = "decimal(10,2)"
    QUANTITY = "int"
    TIME = "timestamp_ntz"
    TEXT = "string"


@dataclass(frozen=True)
class Field:
    """A column with its constraints. Money is never negative and a quantity is above 0."""

    name: str
    kind: FieldType
    required: bool = True
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    references: Table | None = None


@dataclass(frozen=True)
class Table:
    """A stored table. Its first field is its key; `created_at` follows the last."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    @property
    def reference_fields(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def parents(self) -> list[Table]:
        return [field.references for field in self.reference_fields]

    @property
    def schema(self) -> str:
        declared = [f"{field.name} {field.kind.value}" for field in self.fields]
        return ", ".join([*declared, "created_at timestamp_ntz"])

    @property
    def line_schema(self) -> str:
        """The schema of the lines that are delivered for this table."""
        return ", ".join(
            ["line_no bigint", *(f"{column} string" for column in self.columns)]
        )


USERS = Table(
    "users",
    (
        Field("user_id", FieldType.ID, unique=True),
        Field("email", FieldType.TEXT, unique=True, max_length=255),
        Field("full_name", FieldType.TEXT, max_length=255),
        Field("signup_date", FieldType.TIME),
    ),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id", FieldType.ID, unique=True),
        Field("product_name", FieldType.TEXT, max_length=255),
        Field("category", FieldType.TEXT, required=False, max_length=100),
        Field("price", FieldType.MONEY),
    ),
)
ORDERS = Table(
    "orders",
    (
        Field("order_id", FieldType.ID, unique=True),
        Field("user_id", FieldType.ID, references=USERS),
        Field("order_date", FieldType.TIME),
        Field("status", FieldType.TEXT, max_length=50, allowed=ORDER_STATUSES),
        Field("total_amount", FieldType.MONEY),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_item_id", FieldType.ID, unique=True),
        Field("order_id", FieldType.ID, references=ORDERS),
        Field("product_id", FieldType.ID, references=PRODUCTS),
        Field("quantity", FieldType.QUANTITY),
        Field("unit_price", FieldType.MONEY),
    ),
)
EVENTS = Table(
    "events",
    (
        Field("event_id", FieldType.ID, unique=True),
        Field("user_id", FieldType.ID, references=USERS),
        Field("event_type", FieldType.TEXT, max_length=50, allowed=EVENT_TYPES),
        Field("product_id", FieldType.ID, required=False, references=PRODUCTS),
        Field("event_timestamp", FieldType.TIME),
    ),
)

TABLES = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS, EVENTS)

# Tables of one generation refer only to earlier generations, so they can load side by side.
DEPENDENCY_LEVELS = ((USERS, PRODUCTS), (ORDERS, EVENTS), (ORDER_ITEMS,))

# The stored tables that are partitioned by month: the partition column, and the time it comes from.
MONTH_PARTITIONS = {
    "orders": ("order_month", "order_date"),
    "events": ("event_month", "event_timestamp"),
    "live_sessions": ("session_month", "session_end"),
}

# What a caller says about an event. Events that are equal in all four are copies of each other.
EVENT_DEDUP_KEYS = ("user_id", "event_type", "product_id", "event_timestamp")

EVENT_BATCH_SCHEMA = "batch_id bigint, received_at timestamp_ntz, body string"
FEED_FILE_SCHEMA = (
    "file_name string, site_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "content string"
)

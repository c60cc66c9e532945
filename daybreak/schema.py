"""The tables that the library reads and the layout of the snapshots that it writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def build_schema(**columns: str) -> StructType:
    """Build a flat schema from ``name="type"`` pairs; needs no running session."""
    schema = StructType()
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


# The purchase funnel, from first stage to last. Event types must match these exactly.
FUNNEL_STAGES = ("page_view", "add_to_cart", "checkout", "purchase")

# Lengths in days of the trailing windows of a snapshot.
SNAPSHOT_WINDOWS = (7, 30)

# The columns of a snapshot, in the order that its consumers expect.
SNAPSHOT_SCHEMA = build_schema(
    customer_id="long",
    run_date="string",
    page_view_cnt_7d="long",
    page_view_cnt_30d="long",
    add_to_cart_cnt_7d="long",
    add_to_cart_cnt_30d="long",
    view_to_cart_conv_7d="double",
    view_to_cart_conv_30d="double",
    cart_to_purchase_conv_7d="double",
    cart_to_purchase_conv_30d="double",
    unique_products_7d="long",
    unique_products_30d="long",
    avg_session_duration_sec_30d="double",
    sessions_cnt_7d="long",
    sessions_cnt_30d="long",
    days_since_last_purchase="long",
    orders_cnt_30d="long",
    orders_sum_usd_30d="double",
    orders_avg_usd_30d="double",
)
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_SCHEMA.names)
SNAPSHOT_KEY = SNAPSHOT_COLUMNS[:2]
FEATURES = SNAPSHOT_COLUMNS[2:]

# The value of days_since_last_purchase for a customer who has never ordered.
NO_PURCHASE_SENTINEL = -1


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A named input. Reading fails unless it has the ``required`` columns."""

    name: str
    schema: StructType
    required: tuple[str, ...]

    def __repr__(self) -> str:
        return self.name


@dataclass(frozen=True, eq=False, repr=False)
class ShopTable(Table):
    """A raw extract of the shop's database.

    Besides its own columns an extract normally has ``seq``, the row's position, which decides
    between rows that share an id, and ``loaded_at``, the time at which the row arrived.
    """

    key: str
    time: str
    parent: ShopTable | None = None
    amount: str | None = None

    @property
    def ids(self) -> tuple[str, ...]:
        """The table's own id, followed by the ids of the things that its rows refer to."""
        return tuple(name for name in self.required if name.endswith("_id"))

    def clean_schema(self, columns: Sequence[str] = (), **further: str) -> StructType:
        """The types of some columns after cleaning, followed by further columns.

        By default those are the required columns and ``seq``.
        """
        parsed = {self.time: "timestamp", self.amount: "double"}
        types = {
            name: parsed.get(name, self.schema[name].dataType.typeName())
            for name in columns or (*self.required, "seq")
        }
        return build_schema(**types, **further)


Tables = dict[ShopTable, DataFrame]

CUSTOMERS = ShopTable(
    "shop_customers",
    build_schema(
        seq="long",
        customer_id="long",
        signup_date="string",
        nickname="string",
        loaded_at="timestamp",
    ),
    required=("customer_id", "signup_date"),
    key="customer_id",
    time="signup_date",
)
SESSIONS = ShopTable(
    "shop_sessions",
    build_schema(
        seq="long",
        session_id="long",
        customer_id="long",
        start_time="timestamp",
        device="string",
        loaded_at="timestamp",
    ),
    required=("session_id", "customer_id", "start_time"),
    key="session_id",
    time="start_time",
    parent=CUSTOMERS,
)
EVENTS = ShopTable(
    "shop_events",
    build_schema(
        seq="long",
        event_id="long",
        session_id="long",
        event_time="timestamp",
        event_type="string",
        product_id="long",
        qty="integer",
        payment="string",
        referrer="string",
        loaded_at="timestamp",
    ),
    required=("event_id", "session_id", "event_time", "event_type", "product_id"),
    key="event_id",
    time="event_time",
    parent=SESSIONS,
)
ORDERS = ShopTable(
    "shop_orders",
    build_schema(
        seq="long",
        order_id="long",
        customer_id="long",
        order_time="timestamp",
        total_usd="string",
        note="string",
        loaded_at="timestamp",
    ),
    required=("order_id", "customer_id", "order_time", "total_usd"),
    key="order_id",
    time="order_time",
    parent=CUSTOMERS,
    amount="total_usd",
)
SHOP_TABLES = (CUSTOMERS, SESSIONS, EVENTS, ORDERS)

# The tables that are cut at the run date. Customers never are, so all dates share one customer set.
ACTIVITY_TABLES = (SESSIONS, EVENTS, ORDERS)

ATTRIBUTED_EVENT_COLUMNS = (
    "event_id",
    "session_id",
    "customer_id",
    "event_time",
    "event_type",
    "product_id",
)

RUN_REQUESTS = Table(
    "run_requests",
    build_schema(request_id="long", requested_at="timestamp", run_date="string"),
    required=("request_id", "run_date"),
)

# Stored snapshots are audited, not trusted, so only the date they are filed under is required.
_ARCHIVE_SCHEMA = StructType([*build_schema(folder_date="date"), *SNAPSHOT_SCHEMA])
SNAPSHOT_ARCHIVE = Table("snapshot_archive", _ARCHIVE_SCHEMA, required=("folder_date",))
SNAPSHOT_RERUN = Table("snapshot_rerun", _ARCHIVE_SCHEMA, required=("folder_date",))

EXPORT_FILES = Table(
    "export_files",
    build_schema(object_key="string", body="string"),
    required=("object_key", "body"),
)
EXPORT_RECEIPTS = Table(
    "export_receipts",
    build_schema(
        receipt_id="long", run_date="string", claimed_rows="long", object_key="string"
    ),
    required=("receipt_id", "claimed_rows", "object_key"),
)

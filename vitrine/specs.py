"""Table specifications of the three warehouse layers.

One frozen ``TableSpec`` per table carries its schema, key, incremental time
column and partitioning, so jobs are driven by data rather than by hard-coded
names. Key columns use one type in every layer (ids are ``bigint`` throughout),
so a value never wraps on its way from source to target.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import types as T

# Open-ended type-2 versions end at this sentinel instant.
OPEN_END = datetime(2100, 1, 1, 0, 0, 0)
OPEN_END_TEXT = "2100-01-01 00:00:00"

# Default stamps that the first load gives archive rows.
ARCHIVE_REG_DATE = "2022-08-24"
ARCHIVE_UPDATE_TS = "2022-08-24 00:00:00"

# Declared value domains (matched exactly: case and spaces matter).
GENDERS = ("male", "female")
USER_ACTIONS = ("create_order", "cancel_order")
SELLER_STATUSES = ("basic", "premium")

# Declared sizes: product names fit varchar(50); quantities fit smallint.
PRODUCT_NAME_MAX_CHARS = 50
QUANTITY_RANGE = (1, 32767)

STAGE_PARTITION = "insertion_day"
LOAD_SEQ = "_load_seq"


def schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


@dataclass(frozen=True)
class TableSpec:
    """Name, layer, schema and keys of one warehouse table."""

    name: str
    layer: str
    ddl: str
    key: tuple[str, ...] = ()
    time_col: str | None = None
    partition_cols: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SOURCE = {
    "users": TableSpec("users", "source",
                       "user_id bigint, birth_date date, gender string, reg_date date, update_ts timestamp_ntz",
                       key=("user_id",), time_col="update_ts"),
    "orders": TableSpec("orders", "source", "order_id bigint, creation_time timestamp_ntz",
                        key=("order_id",), time_col="creation_time"),
    "order_items": TableSpec("order_items", "source",
                             "order_id bigint, product_id bigint, product_quant int, creation_time timestamp_ntz",
                             time_col="creation_time"),
    "user_actions": TableSpec("user_actions", "source",
                              "user_id bigint, order_id bigint, action string, action_time timestamp_ntz",
                              time_col="action_time"),
    "products": TableSpec("products", "source",
                          "product_id bigint, name string, price bigint, update_ts timestamp_ntz",
                          key=("product_id",), time_col="update_ts"),
}

STAGE = {
    "users": TableSpec("users", "stage",
                       "user_id bigint, birth_date date, gender string, reg_date date, update_ts timestamp_ntz, "
                       "insertion_ts timestamp_ntz, insertion_day int",
                       time_col="update_ts", partition_cols=(STAGE_PARTITION,)),
    "orders": TableSpec("orders", "stage",
                        "order_id bigint, creation_time timestamp_ntz, insertion_ts timestamp_ntz, insertion_day int",
                        time_col="creation_time", partition_cols=(STAGE_PARTITION,)),
    "order_items": TableSpec("order_items", "stage",
                             "order_id bigint, product_id bigint, product_quant int, creation_time timestamp_ntz, "
                             "insertion_ts timestamp_ntz, insertion_day int",
                             time_col="creation_time", partition_cols=(STAGE_PARTITION,)),
    "user_actions": TableSpec("user_actions", "stage",
                              "user_id bigint, order_id bigint, user_action string, action_time timestamp_ntz, "
                              "insertion_ts timestamp_ntz, insertion_day int",
                              time_col="action_time", partition_cols=(STAGE_PARTITION,),
                              renames={"action": "user_action"}),
    "products": TableSpec("products", "stage",
                          "product_id bigint, name string, price bigint, update_ts timestamp_ntz, "
                          "insertion_ts timestamp_ntz, insertion_day int",
                          time_col="update_ts", partition_cols=(STAGE_PARTITION,)),
    "sellers": TableSpec("sellers", "stage",
                         "feed string, seller_info array<struct<seller_id:bigint,status:string,"
                         "risk_score:decimal(9,4)>>, fetched_at timestamp_ntz, insertion_ts timestamp_ntz, "
                         "insertion_day int",
                         partition_cols=(STAGE_PARTITION, "feed")),
}

TARGET = {
    "users": TableSpec("users", "target",
                       "user_id bigint, birth_date timestamp_ntz, gender string, reg_date date, "
                       "update_ts timestamp_ntz, insertion_ts timestamp_ntz, _load_seq bigint",
                       key=("user_id", "reg_date")),
    "orders": TableSpec("orders", "target",
                        "order_id bigint, creation_time timestamp_ntz, product_ids array<bigint>, "
                        "product_quant array<int>, insertion_ts timestamp_ntz, _load_seq bigint",
                        key=("order_id", "creation_time")),
    "user_actions": TableSpec("user_actions", "target",
                              "user_id bigint, order_id bigint, user_action string, action_time timestamp_ntz, "
                              "insertion_ts timestamp_ntz, _load_seq bigint",
                              key=("order_id", "action_time")),
    "products": TableSpec("products", "target",
                          "product_id bigint, name string, price bigint, record_start timestamp_ntz, "
                          "record_end timestamp_ntz, insertion_ts timestamp_ntz, _load_seq bigint",
                          key=("product_id", "record_start")),
    "sellers": TableSpec("sellers", "target",
                         "seller_id bigint, seller_status string, risk_score decimal(9,4), "
                         "insertion_ts timestamp_ntz, _load_seq bigint",
                         key=("seller_id", "insertion_ts")),
}

# Tie-breakers inside one load, after (insertion_ts, _load_seq): the greatest
# wins, NULLs lowest.
TARGET_TIE_BREAK = {
    "users": ("update_ts", "birth_date", "gender"),
    "user_actions": ("user_action", "user_id"),
    "orders": ("product_ids", "product_quant"),
    "products": ("price", "name"),
    "sellers": ("seller_status", "risk_score"),
}

# Operational tables of the shop's database and the time column each one is
# extracted by; the stage table each one feeds.
EXTRACTS = (
    ("users", "user_updates", "update_ts"),
    ("orders", "order_headers", "creation_time"),
    ("order_items", "order_lines", "creation_time"),
    ("user_actions", "order_actions", "action_time"),
    ("products", "price_updates", "update_ts"),
)

SELLER_RECORD_DDL = "array<struct<seller_id:bigint,status:string,risk_score:decimal(9,4)>>"

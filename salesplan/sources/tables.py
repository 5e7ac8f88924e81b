"""Declared schemas of the ERP extracts and a reader that enforces them.

Reading with a declared schema (instead of inferring it) keeps decimal widths
and timestamp kinds stable across files and lets Parquet prune columns and
push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONEY = "decimal(15,2)"
AMOUNT = "decimal(20,6)"
PCT = "decimal(17,10)"

_PARTNER_IMAGE = (
    "struct<partner_id:bigint, name:string, legal_name:string, tax_number:string, "
    "state_registration:string, street_number:string, address_extra:string, street_id:bigint, "
    f"district_id:bigint, city_id:bigint, flex_balance:{MONEY}, allows_cut:string>"
)

SCHEMAS: dict[str, str] = {
    "invoices": (
        "invoice_id bigint, company_id bigint, partner_id bigint, seller_id bigint, op_code bigint, "
        "op_version_at timestamp_ntz, einvoice_status string, billed_at timestamp_ntz, "
        "changed_at timestamp_ntz, item_factor decimal(7,4)"
    ),
    "invoice_items": (
        f"invoice_id bigint, line_seq bigint, product_id bigint, quantity decimal(15,3), gross {MONEY}, "
        f"discount {MONEY}, rebate {MONEY}, subst_tax {MONEY}, excise_tax {MONEY}"
    ),
    "operation_types": (
        "op_code bigint, op_version_at timestamp_ntz, description string, is_bonus string, "
        "return_sign int, flow_sign int, fiscal_book string"
    ),
    "products": "product_id bigint, leaf_id bigint, name string, is_active string",
    "product_groups": "group_id bigint, parent_id bigint, name string, is_analytic string, is_active string",
    "sellers": (
        "seller_id bigint, name string, manager_id bigint, is_active string, partner_id bigint, "
        "portfolio_note string"
    ),
    "users": (
        "user_id bigint, name string, seller_id bigint, user_group_id bigint, last_access_at timestamp_ntz"
    ),
    "plans": (
        "plan_id bigint, name string, effective_date date, is_active string, "
        f"companies array<struct<company_seq:bigint, company_id:bigint, baseline:{AMOUNT}, growth_pct:{PCT}>>"
    ),
    "plan_groups": (
        f"plan_id bigint, group_seq bigint, group_id bigint, baseline {AMOUNT}, growth_pct {PCT}, "
        f"target {AMOUNT}, user_id bigint, created_at timestamp_ntz"
    ),
    "plan_sellers": (
        f"plan_id bigint, seller_seq bigint, seller_id bigint, share_pct {PCT}, revenue {AMOUNT}, "
        "manager_id bigint, user_group_id bigint"
    ),
    "sessions": "user_id bigint, session_seq bigint, login_at timestamp_ntz, logout_at timestamp_ntz",
    "partner_changes": (
        "change_seq bigint, op string, changed_at timestamp_ntz, user_id bigint, partner_id bigint, "
        f"before {_PARTNER_IMAGE}, after {_PARTNER_IMAGE}"
    ),
    "records": (
        "row_id bigint, source string, partner_id bigint, user_id bigint, region_id bigint, owner_type string, "
        "owner_id bigint, surveyed_at timestamp_ntz"
    ),
    "requests": (
        "request_id bigint, action string, requested_at timestamp_ntz, partner_id bigint, user_id bigint, "
        "new_seller_id bigint, kind string, region_id bigint, restore_code bigint"
    ),
    "portfolios": "partner_id bigint, seller_id bigint",
}

# Audited partner fields, in the order the audit trail walks them; the first
# five are text, the last three ids.
AUDITED_TEXT_FIELDS = ("legal_name", "tax_number", "state_registration", "street_number", "address_extra")
AUDITED_ID_FIELDS = ("street_id", "district_id", "city_id")
PARTNER_FIELDS = (
    "partner_id", "name", "legal_name", "tax_number", "state_registration", "street_number",
    "address_extra", "street_id", "district_id", "city_id", "flex_balance", "allows_cut",
)


def declared(ddl: str) -> StructType:
    """The schema that a list of names and types states."""
    return StructType.fromDDL(ddl)


def schema_of(name: str) -> StructType:
    return declared(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet extracts with its declared schema."""
    if name in SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).invoices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def blank_to_null(col):
    """The ERP stores '' as NULL; normalise text read from other sources alike."""
    return F.when(F.length(col) == 0, F.lit(None)).otherwise(col)

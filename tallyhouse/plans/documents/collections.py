"""Parse the raw lines of a document-store export into a typed DataFrame per collection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.extended_json import (
    flag,
    instant,
    is_present,
    get_nested_field,
    parse_number,
    string,
)
from tallyhouse.functions.ids import normalize_guid, public_id
from tallyhouse.functions.logic import decode, is_true, null_to_empty_array
from tallyhouse.sources.exports import read_documents

SAVED_ITEMS = "items"

# The non-array fields (FIELDS) and array fields (LISTS) to read from each collection.
FIELDS = {
    "accounts": [
        "BusinessName",
        "CreatedTime",
        "CurrencyCode",
        "TimeZone",
        "IsDeleted",
        "IsTechnical",
    ],
    "accountIdentifiers": ["UserId", "FirebaseId", "Idfa", "AppsflyerId", "VendorId"],
    "clients": ["AccountId", "DeletedAt"],
    "estimates": ["AccountId", "Date", "InvoiceId", "IsDeleted"],
    "invoices": "AccountId Date CreatedTime TotalAmount CurrencyCode ClientId Client Notes IsDeleted".split(),
    "masterUser": ["DeletedAt"],
    SAVED_ITEMS: ["AccountId", "Info", "CreatedAt", "DeletedAt"],
}
LISTS = {
    "clients": ["Info"],
    "invoices": ["Items"],
    "masterUser": ["PlatformUserLinks", "OwnedAccounts", "MemberAccounts"],
}

# Enum code mappings for saved items.
ITEM_TYPES = {0: "none", 1: "service", 2: "material"}
UNIT_TYPES = {0: "none", 1: "hours", 2: "days"}


def _parse_documents(lines: DataFrame, collection: str) -> DataFrame:
    fields = [f"{name} variant" for name in FIELDS[collection]]
    array_fields = [f"{name} array<variant>" for name in LISTS.get(collection, [])]
    return read_documents(lines, collection, ", ".join(fields + array_fields))


def _parse_active_documents(lines: DataFrame, collection: str) -> DataFrame:
    return _parse_documents(lines, collection).filter(~is_true(flag("IsDeleted")))


def _transform_entries(
    array_col: str, parse_entry: Callable[[Column], Column]
) -> Column:
    """Apply ``parse_entry`` to every array element, regardless of its type. Non-arrays yield an empty array."""
    return null_to_empty_array(F.transform(array_col, parse_entry))


def _extract_string_fields(array_col: str, **paths: str) -> Column:
    return _transform_entries(
        array_col,
        lambda entry: F.struct(
            *(
                string(get_nested_field(entry, paths[name])).alias(name)
                for name in paths
            )
        ),
    )


def accounts(lines: DataFrame) -> DataFrame:
    """Parse non-deleted accounts, including technical accounts."""
    return _parse_active_documents(lines, "accounts").select(
        F.col("doc_id").alias("account_id"),
        string("BusinessName").alias("business_name"),
        instant("CreatedTime").alias("created_time"),
        string("CurrencyCode").alias("currency_code"),
        string("TimeZone").alias("time_zone"),
        is_true(flag("IsTechnical")).alias("is_technical"),
    )


def identifiers(lines: DataFrame) -> DataFrame:
    """Parse each account's platform user and device IDs, including for accounts that no longer exist."""
    return _parse_documents(lines, "accountIdentifiers").select(
        F.col("doc_id").alias("account_id"),
        string("UserId").alias("user_id"),
        F.upper(string("FirebaseId")).alias("firebase_id"),
        F.upper(string("Idfa")).alias("idfa"),
        string("AppsflyerId").alias("appsflyer_id"),
        string("VendorId").alias("vendor_id"),
    )


def clients(lines: DataFrame) -> DataFrame:
    """Parse non-deleted clients. Their IDs are ``<account>|<GUID>``; ``client_key`` is the join key for invoices."""
    active_clients = _parse_documents(lines, "clients").filter(~is_present("DeletedAt"))
    return active_clients.select(
        F.col("doc_id").alias("client_doc_id"),
        string("AccountId").alias("account_id"),
        normalize_guid(F.get(F.split("doc_id", r"\|"), 1)).alias("client_key"),
        _extract_string_fields("Info", name="Name", address="Address").alias("info"),
    )


def _parse_item(entry: Column) -> Column:
    return F.struct(
        string(get_nested_field(entry, "Name")).alias("item_name"),
        parse_number(get_nested_field(entry, "Quantity")).alias("quantity"),
        parse_number(get_nested_field(entry, "UnitPrice")).alias("unit_price"),
        string(get_nested_field(entry, "Discount.Type")).alias("discount_type"),
        parse_number(get_nested_field(entry, "Discount.Value")).alias("discount_value"),
    )


def invoices(lines: DataFrame) -> DataFrame:
    """Parse non-deleted invoices. The line items in ``items`` are parsed only if the query reads that column."""
    item_names = _transform_entries(
        "Items", lambda entry: string(get_nested_field(entry, "Name"))
    )
    return _parse_active_documents(lines, "invoices").select(
        F.col("doc_id").alias("invoice_id"),
        string("AccountId").alias("account_id"),
        instant("Date").alias("invoice_date"),
        instant("CreatedTime").alias("created_time"),
        parse_number("TotalAmount").alias("total_amount"),
        string("CurrencyCode").alias("currency_code"),
        F.coalesce(
            string("ClientId"), string(get_nested_field("Client", "CatalogId"))
        ).alias("client_id"),
        string("Notes").alias("notes"),
        F.zeroifnull(F.array_size("Items")).alias("line_item_count"),
        F.filter(item_names, lambda name: name != "").alias("item_names"),
        _transform_entries("Items", _parse_item).alias("items"),
    )


def estimates(lines: DataFrame) -> DataFrame:
    """Parse non-deleted estimates."""
    return _parse_active_documents(lines, "estimates").select(
        F.col("doc_id").alias("estimate_id"),
        string("AccountId").alias("account_id"),
        instant("Date").alias("estimate_date"),
        string("InvoiceId").alias("invoice_id"),
    )


def parse_saved_items(lines: DataFrame) -> DataFrame:
    """Parse the non-deleted items of all price lists, without cleaning their values."""
    active_items = _parse_documents(lines, SAVED_ITEMS).filter(~is_present("DeletedAt"))
    return active_items.select(
        F.col("doc_id").alias("item_id"),
        string("AccountId").alias("account_id"),
        string(get_nested_field("Info", "Name")).alias("name"),
        parse_number(get_nested_field("Info", "Price")).alias("price"),
        decode(parse_number(get_nested_field("Info", "Type"), "int"), ITEM_TYPES).alias(
            "item_type"
        ),
        decode(
            parse_number(get_nested_field("Info", "UnitType"), "int"), UNIT_TYPES
        ).alias("unit_type"),
        flag(get_nested_field("Info", "Taxable")).alias("taxable"),
        instant("CreatedAt").alias("created_at"),
    )


def _link(entry: Column) -> Column:
    user_id = string(get_nested_field(entry, "PlatformId"))
    platform = parse_number(get_nested_field(entry, "Platform"), "int")
    return F.struct(
        user_id.alias("platform_user_id"),
        public_id(user_id, platform).alias("public_id"),
        platform.alias("platform"),
        string(get_nested_field(entry, "Product")).alias("product"),
        flag(get_nested_field(entry, "IsFirstLink")).alias("is_first_link"),
        instant(get_nested_field(entry, "CreatedAt")).alias("created_at"),
    )


def master_users(lines: DataFrame) -> DataFrame:
    """Parse master users from every export in ``lines``, including deleted users. Arrays are left unfiltered."""
    owned_accounts = _extract_string_fields(
        "OwnedAccounts",
        account_id="AccountId",
        assigned_by="OwnedAccountMeta.AssignedBy.PlatformId",
    )
    return _parse_documents(lines, "masterUser").select(
        "snapshot_id",
        F.col("doc_id").alias("master_user_id"),
        instant("DeletedAt").isNotNull().alias("user_deleted"),
        _transform_entries("PlatformUserLinks", _link).alias("links"),
        owned_accounts.alias("accounts"),
        _transform_entries(
            "MemberAccounts", lambda entry: string(get_nested_field(entry, "AccountId"))
        ).alias("member_of"),
    )


def mark_converted(estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add a ``converted`` flag, true if the estimate references an invoice or an invoice reuses the estimate's ID."""
    invoice_ids = invoices.select(
        F.col("invoice_id").alias("estimate_id"), F.lit(True).alias("converted")
    )
    joined = estimates.join(invoice_ids, "estimate_id", "left")
    return joined.withColumn(
        "converted", F.isnotnull("invoice_id") | is_true("converted")
    )


def line_items(invoices: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per line item, numbered from 1, keeping the other invoice columns."""
    header_cols = [name for name in invoices.columns if name != "items"]
    exploded = invoices.select(
        *header_cols, F.posexplode("items").alias("position", "item")
    )
    return exploded.select(
        *header_cols, (F.col("position") + 1).alias("line_no"), "item.*"
    )

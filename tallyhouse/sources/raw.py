"""Schemas and readers for the raw tables, each stored at ``<source_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import configure_session

SCHEMAS = {
    "snapshot_lines": "snapshot_id string, collection_name string, raw_line string",
    "invoice_versions": """
        invoice_id string, version_no int, account_id string, client_id string, created_time timestamp,
        modified_time timestamp, invoice_date timestamp, due_days int, status string, mail_status string,
        sent_method string, currency_code string, total_amount decimal(18,2),
        received_payments array<decimal(18,2)>, paid_date timestamp, marked_paid_date timestamp,
        is_deleted boolean, actor_type string""",
    "billing_events": """
        feed string, event_time timestamp, event_name string,
        event_params array<struct<key: string,
            value: struct<string_value: string, int_value: bigint, numeric_value: decimal(18,2)>>>,
        account_id string, environment string, server_time timestamp, revenue decimal(18,2),
        idfa string, appsflyer_id string, firebase_id string""",
    "product_events": """
        insert_id string, source_project string, event_time timestamp, upload_time timestamp,
        event_type string, user_id string, account_id string, device_id string, session_id bigint,
        platform string, app_version string, country string, event_properties string,
        user_properties string""",
    "payment_orders": """
        id bigint, account_id string, status int, payment_provider int, entity_type int, entity_id string,
        amount decimal(18,2), currency_code int, fee_amount decimal(18,2), client_fee_amount decimal(18,2),
        created_at timestamp, updated_at timestamp, visible_at timestamp""",
    "web_charges": """
        txn_id string, pulled_at timestamp, txn_type string, customer_id string, amount bigint,
        currency string, status string, charge_id string, created timestamp""",
    "ad_insights": """
        ad_id string, report_date date, pulled_at timestamp, source_account string, campaign_id string,
        adset_id string, impressions bigint, click_count bigint, spend decimal(18,2), actions string""",
    "ad_snapshots": """
        ad_id string, snapshot_at timestamp, source_account string, campaign_id string, adset_id string,
        ad_name string, ad_status string, adset_status string, campaign_status string, creative_id string,
        object_story_spec string, asset_feed_spec string""",
    "fit_verdicts": """
        account_id string, judge string, judged_at timestamp, prompt_version int, industry string,
        specialization string, on_site_work boolean, labour_billing boolean, scheduling boolean,
        recurring_billing boolean, complex_multi_line_jobs boolean, contract_based_billing boolean,
        difficulty int, expected_tier string, dims array<string>""",
    "request_logs": """
        log_id string, ts timestamp, received_at timestamp, container string, severity string,
        trace_id string, account_id string, master_user_id string, http_method string, route string,
        status_code int, elapsed_ms double, error_code string, issue_id string, error_type string,
        top_frame string, message string, memory_bytes bigint""",
    "payout_accounts": """
        payout_account_id string, account_id string, created timestamp, country string,
        capabilities array<string>, details_submitted boolean, charges_enabled boolean,
        ever_charged boolean, tos_accepted_at timestamp, currently_due array<string>,
        past_due array<string>, error_codes array<string>, disabled_reason string""",
    "service_jobs": """
        job_id string, account_id string, status string, is_deleted boolean, created_time timestamp,
        completed_time timestamp, currency_code string,
        line_items array<struct<name: string, quantity: decimal(18,2), unit_price: decimal(18,2),
            discount: decimal(18,2)>>,
        invoice struct<total_amount: decimal(18,2), total_due: decimal(18,2), currency_code: string>,
        agreement struct<status: string, freq: string, step: int, weekdays: array<int>, month_day: int,
            start_date: date, end_date: date, local_minute: int, time_zone: string, cadence: string,
            planned_through: timestamp, billed_through: date>,
        visits array<struct<visit_time: timestamp, status: string, skipped_at: timestamp>>""",
    "estimate_versions": """
        estimate_id string, version_no int, account_id string, client_id string, created_time timestamp,
        modified_time timestamp, estimate_date timestamp, status string, currency_code string,
        total_amount decimal(18,2), invoice_id string, is_deleted boolean""",
    "saved_item_lines": "snapshot_id string, raw_line string",
    "onboarding_answers": "account_id string, answered_at timestamp, industry string, team_size string, job_mix string",
    "work_notes": """
        note_id bigint, account_id string, body string, marks array<struct<start: int, stop: int, kind: string>>""",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table. Also configures the session, since every job starts by calling this."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{source_dir}/{name}.parquet")
    )


def fingerprint_source(spark: SparkSession, source_dir: str, name: str) -> str:
    """Hash a raw table's file paths, sizes and modification times to detect changes without reading any rows."""
    files = spark.read.format("binaryFile").load(f"{source_dir}/{name}.parquet")
    return files.agg(
        F.format_string(
            "%016x", F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        )
    ).first()[0]

"""Registry of jobs that depend only on raw tables. Each takes ``(spark, source_dir, ...)`` and returns a DataFrame."""

from tallyhouse.plans.accounts.activity import account_activity_monitor
from tallyhouse.plans.accounts.profiles import account_profile_dim
from tallyhouse.plans.accounts.recommendations import similar_account_recommendations
from tallyhouse.plans.accounts.segments import account_segment_report
from tallyhouse.plans.accounts.signals import (
    activation_milestones,
    churn_expansion_features,
    pain_signals,
)
from tallyhouse.plans.ads.creatives import (
    ad_link_audit,
    ad_status_changes,
    ad_status_periods,
)
from tallyhouse.plans.ads.ingest import ad_insights_ingest, ad_status_ingest
from tallyhouse.plans.ads.reports import (
    ad_acquisition_cost,
    ad_landing_report,
    campaign_cost_per_trial,
)
from tallyhouse.plans.daily.rebuild import daily_rebuild
from tallyhouse.plans.documents.intake import snapshot_intake
from tallyhouse.plans.documents.loads import (
    invoice_line_items,
    load_account_identifiers,
    load_accounts,
    load_clients,
    load_estimates,
    load_invoices,
    load_master_users,
    load_saved_items,
)
from tallyhouse.plans.evaluation.classifiers import (
    classifier_flag_eval,
    classifier_industry_eval,
    classifier_vote_agreement,
)
from tallyhouse.plans.evaluation.industry_model import industry_text_classifier
from tallyhouse.plans.evaluation.review import review_quota_sample
from tallyhouse.plans.evaluation.tuning import fit_weight_tuning
from tallyhouse.plans.experiments.assignment import experiment_cohort_assignment
from tallyhouse.plans.experiments.feedback import proposal_feedback
from tallyhouse.plans.experiments.readout import experiment_readout
from tallyhouse.plans.field_work.billing import agreement_period_billing
from tallyhouse.plans.field_work.visits import agreement_visit_generation
from tallyhouse.plans.fit.recurring import (
    recurring_offer_cohort,
    recurring_pattern_funnel,
)
from tallyhouse.plans.fit.trades import top_items_by_industry, unnamed_industry_mining
from tallyhouse.plans.identity.bridges import (
    first_link_accounts,
    master_owned_accounts,
    master_platform_links,
)
from tallyhouse.plans.identity.devices import shared_device_clusters
from tallyhouse.plans.identity.dimensions import (
    account_identity_dim,
    events_resolved,
    platform_user_dim,
)
from tallyhouse.plans.identity.link_history import platform_link_periods
from tallyhouse.plans.invoices.change_feed import invoice_change_feed
from tallyhouse.plans.invoices.estimates import (
    estimate_headline_stats,
    estimate_status_balances,
)
from tallyhouse.plans.invoices.mirror import invoice_mirror_merge
from tallyhouse.plans.invoices.notices import overdue_invoice_notices
from tallyhouse.plans.invoices.reports import (
    headline_stats,
    invoice_balances,
    paid_stats_by_year,
    paid_totals_rollup,
    profit_and_loss,
    sent_invoices_per_person,
    sent_method_by_month,
)
from tallyhouse.plans.invoices.statements import invoice_csv_export
from tallyhouse.plans.invoices.timeline import invoice_timeline
from tallyhouse.plans.logs.errors import (
    error_fingerprints,
    error_neighbourhood,
    failed_trace_summary,
)
from tallyhouse.plans.logs.invitations import invite_outcomes
from tallyhouse.plans.logs.latency import latency_summary_rollup
from tallyhouse.plans.metrics.parity import metrics_parity_gate
from tallyhouse.plans.metrics.rebuild import (
    account_metrics_rebuild,
    invoice_metrics_mart,
)
from tallyhouse.plans.payments.onboarding import (
    connected_accounts_by_country,
    payout_loss_reasons,
    payout_onboarding_funnel,
)
from tallyhouse.plans.payments.repair import payment_orders_reconcile
from tallyhouse.plans.payments.reports import (
    invoice_payment_match,
    payment_monthly_report,
    payments_per_person,
    web_net_revenue,
)
from tallyhouse.plans.payments.sync import payment_orders_sync, web_charges_ingest
from tallyhouse.plans.pricing.audit import (
    price_dispersion_audit,
    state_extraction_audit,
)
from tallyhouse.plans.pricing.baselines import (
    price_interval_calibration,
    price_lookup_baseline,
)
from tallyhouse.plans.pricing.extract import price_training_extract
from tallyhouse.plans.pricing.geography import price_geo_encoding, price_range_check
from tallyhouse.plans.pricing.hashed_model import price_hashed_text_model
from tallyhouse.plans.pricing.lines import price_coverage_funnel, price_line_items
from tallyhouse.plans.pricing.model import price_model_training
from tallyhouse.plans.pricing.neighbours import (
    nearest_vector_join,
    price_neighbour_fallback,
)
from tallyhouse.plans.pricing.release import price_model_release
from tallyhouse.plans.pricing.suggestions import saved_item_price_suggestions
from tallyhouse.plans.pricing.vocabulary import price_name_vocabulary
from tallyhouse.plans.privacy.release import note_leak_eval, work_note_release
from tallyhouse.plans.subscriptions.catalogue import (
    sku_catalogue,
    sku_catalogue_audit,
    sku_catalogue_merge,
)
from tallyhouse.plans.subscriptions.churn import churn_risk_scoring
from tallyhouse.plans.subscriptions.mart import account_subscriptions_rebuild
from tallyhouse.plans.subscriptions.periods import (
    subscribers_on_day,
    subscription_periods,
    subscription_plan_changes,
)
from tallyhouse.plans.subscriptions.primary import (
    account_current_plan,
    user_primary_plan,
)
from tallyhouse.plans.subscriptions.reports import (
    dormant_payers,
    paying_base_by_plan,
    recurring_revenue,
    subscriber_lifetime_value,
    subscription_monthly_trend,
)
from tallyhouse.plans.subscriptions.states import subscription_states
from tallyhouse.plans.subscriptions.top_prices import sku_top_prices
from tallyhouse.plans.usage.behaviour import (
    event_paths,
    step_funnel,
    user_composition,
    user_lifecycle,
    weekly_retention,
)
from tallyhouse.plans.usage.event_import import product_event_import
from tallyhouse.plans.usage.events import (
    all_events_union,
    first_send_flag_audit,
    latest_events_per_actor,
)
from tallyhouse.plans.usage.people import (
    latest_events_per_master,
    monthly_active_senders,
    send_channel_report,
    usage_by_plan,
    weekly_event_counts,
)
from tallyhouse.streaming.billing import stream_payment_upsert
from tallyhouse.streaming.conversions import stream_exposure_conversions
from tallyhouse.streaming.email_limit import stream_email_limit
from tallyhouse.streaming.events import stream_event_intake
from tallyhouse.streaming.service_metrics import (
    stream_latency_quantiles,
    stream_memory_gauge,
    stream_request_rates,
    stream_top_routes,
)
from tallyhouse.streaming.sessions import stream_activity_sessions
from tallyhouse.streaming.subscriptions import stream_subscription_state

__all__ = [
    "account_activity_monitor",
    "account_current_plan",
    "account_identity_dim",
    "account_metrics_rebuild",
    "account_profile_dim",
    "account_segment_report",
    "account_subscriptions_rebuild",
    "activation_milestones",
    "ad_acquisition_cost",
    "ad_insights_ingest",
    "ad_landing_report",
    "ad_link_audit",
    "ad_status_changes",
    "ad_status_ingest",
    "ad_status_periods",
    "agreement_period_billing",
    "agreement_visit_generation",
    "all_events_union",
    "campaign_cost_per_trial",
    "churn_expansion_features",
    "churn_risk_scoring",
    "classifier_flag_eval",
    "classifier_industry_eval",
    "classifier_vote_agreement",
    "connected_accounts_by_country",
    "daily_rebuild",
    "dormant_payers",
    "error_fingerprints",
    "error_neighbourhood",
    "estimate_headline_stats",
    "estimate_status_balances",
    "event_paths",
    "events_resolved",
    "experiment_cohort_assignment",
    "experiment_readout",
    "failed_trace_summary",
    "first_link_accounts",
    "first_send_flag_audit",
    "fit_weight_tuning",
    "headline_stats",
    "industry_text_classifier",
    "invite_outcomes",
    "invoice_balances",
    "invoice_change_feed",
    "invoice_csv_export",
    "invoice_line_items",
    "invoice_metrics_mart",
    "invoice_mirror_merge",
    "invoice_payment_match",
    "invoice_timeline",
    "latency_summary_rollup",
    "latest_events_per_actor",
    "latest_events_per_master",
    "load_account_identifiers",
    "load_accounts",
    "load_clients",
    "load_estimates",
    "load_invoices",
    "load_master_users",
    "load_saved_items",
    "master_owned_accounts",
    "master_platform_links",
    "metrics_parity_gate",
    "monthly_active_senders",
    "nearest_vector_join",
    "note_leak_eval",
    "overdue_invoice_notices",
    "paid_stats_by_year",
    "paid_totals_rollup",
    "pain_signals",
    "paying_base_by_plan",
    "payment_monthly_report",
    "payment_orders_reconcile",
    "payment_orders_sync",
    "payments_per_person",
    "payout_loss_reasons",
    "payout_onboarding_funnel",
    "platform_link_periods",
    "platform_user_dim",
    "price_coverage_funnel",
    "price_dispersion_audit",
    "price_geo_encoding",
    "price_hashed_text_model",
    "price_interval_calibration",
    "price_line_items",
    "price_lookup_baseline",
    "price_model_release",
    "price_model_training",
    "price_name_vocabulary",
    "price_neighbour_fallback",
    "price_range_check",
    "price_training_extract",
    "product_event_import",
    "profit_and_loss",
    "proposal_feedback",
    "recurring_offer_cohort",
    "recurring_pattern_funnel",
    "recurring_revenue",
    "review_quota_sample",
    "saved_item_price_suggestions",
    "send_channel_report",
    "sent_invoices_per_person",
    "sent_method_by_month",
    "shared_device_clusters",
    "similar_account_recommendations",
    "sku_catalogue",
    "sku_catalogue_audit",
    "sku_catalogue_merge",
    "sku_top_prices",
    "snapshot_intake",
    "state_extraction_audit",
    "step_funnel",
    "stream_activity_sessions",
    "stream_email_limit",
    "stream_event_intake",
    "stream_exposure_conversions",
    "stream_latency_quantiles",
    "stream_memory_gauge",
    "stream_payment_upsert",
    "stream_request_rates",
    "stream_subscription_state",
    "stream_top_routes",
    "subscriber_lifetime_value",
    "subscribers_on_day",
    "subscription_monthly_trend",
    "subscription_periods",
    "subscription_plan_changes",
    "subscription_states",
    "top_items_by_industry",
    "unnamed_industry_mining",
    "usage_by_plan",
    "user_composition",
    "user_lifecycle",
    "user_primary_plan",
    "web_charges_ingest",
    "web_net_revenue",
    "weekly_event_counts",
    "weekly_retention",
    "work_note_release",
]

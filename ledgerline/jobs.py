"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import (
    audit,
    current,
    feeds,
    gold,
    gold_history,
    history,
    ingest,
    insights,
    lookback,
    onboarding,
    profiling,
    quality,
    reconciliation,
    release,
    silver,
    spend,
    terms_drift,
    vendors,
)
from ledgerline.streaming import counts, csv_stream, incremental, keyed, profiles, refresh

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Silver and its feeds
    "silver_strict": silver.silver_strict, "silver_traced": silver.silver_traced,
    "conform_sap": silver.conform_sap, "conform_oracle": silver.conform_oracle,
    "conform_baan": silver.conform_baan, "conform_workday": silver.conform_workday,
    "baan_dedup": silver.baan_dedup, "sap_current_state": silver.sap_current_state,
    "source_gate": silver.source_gate, "silver_as_of": silver.silver_as_of,
    "bronze_lookback": lookback.bronze_lookback,
    "silver_change_feed": silver.silver_change_feed, "vendor_entity_spend": vendors.vendor_entity_spend,
    "current_invoices": current.current_invoices, "incomplete_invoices": current.incomplete_invoices,
    # checks
    "check_row_counts": quality.check_row_counts, "check_required": quality.check_required,
    "check_status_distribution": quality.check_status_distribution,
    "check_baan_duplicates": quality.check_baan_duplicates, "check_unknown_status": quality.check_unknown_status,
    "check_currency_by_source": quality.check_currency_by_source, "check_key_unique": quality.check_key_unique,
    "check_schema": quality.check_schema, "check_raw_terms": quality.check_raw_terms,
    "check_status_domain": quality.check_status_domain, "check_currency_codes": quality.check_currency_codes,
    "check_null_keys": quality.check_null_keys, "check_cross_vendor_refs": quality.check_cross_vendor_refs,
    "check_contract": quality.check_contract,
    "guarded_silver_publish": release.guarded_silver_publish,
    "validation_suite_strict": quality.validation_suite_strict,
    "validation_suite_traced": quality.validation_suite_traced,
    # Gold
    "gold_invoices": gold.gold_invoices, "gold_fx": gold.gold_fx, "gold_accounts": gold.gold_accounts,
    "gold_cost_center_map": gold.gold_cost_center_map, "gold_cost_center_regex": gold.gold_cost_center_regex,
    "gold_payment_terms": gold.gold_payment_terms, "flag_high_value": gold.flag_high_value,
    "high_value_alert": gold.high_value_alert, "lookup_table_validation": gold.lookup_table_validation,
    # ingestion and onboarding
    "baan_csv_ingest": ingest.baan_csv_ingest, "baan_csv_quarantine": ingest.baan_csv_quarantine,
    "typed_conform": ingest.typed_conform, "bronze_append": ingest.bronze_append,
    "nightly_refresh": ingest.nightly_refresh,
    "conform_from_mapping": onboarding.conform_from_mapping, "bronze_schema_drift": onboarding.bronze_schema_drift,
    # incremental
    "silver_incremental": incremental.silver_incremental, "gold_incremental": incremental.gold_incremental,
    "high_value_stream_counts": counts.high_value_stream_counts,
    "rolling_feed_profile": profiles.rolling_feed_profile,
    "baan_dedup_stream": keyed.baan_dedup_stream, "sap_current_state_stream": keyed.sap_current_state_stream,
    "continuous_refresh": refresh.continuous_refresh,
    "csv_drop_stream_ingest": csv_stream.csv_drop_stream_ingest,
    "csv_drop_stream_quarantine": csv_stream.quarantined,
    # reports
    "bronze_silver_reconciliation": reconciliation.bronze_silver_reconciliation,
    "status_crosswalk": reconciliation.status_crosswalk, "silver_change_impact": reconciliation.silver_change_impact,
    "audit_sample": audit.audit_sample, "payables_rollforward": audit.payables_rollforward,
    "gold_history": gold_history.gold_history, "vendor_payment_terms_drift": terms_drift.vendor_payment_terms_drift,
    "invoice_history": history.invoice_history, "source_freshness": feeds.source_freshness,
    "late_arrivals": feeds.late_arrivals, "baan_resend_summary": feeds.baan_resend_summary,
    "column_profile": profiling.column_profile, "vendor_name_consistency": vendors.vendor_name_consistency,
    "duplicate_payment_suspects": vendors.duplicate_payment_suspects,
    "terms_due_date_mismatch": profiling.terms_due_date_mismatch,
    "po_coverage_by_source": profiling.po_coverage_by_source, "currency_mix_by_source": spend.currency_mix_by_source,
    "approval_cycle_time": feeds.approval_cycle_time, "monthly_spend_usd": spend.monthly_spend_usd,
    "top_vendors_by_spend": spend.top_vendors_by_spend, "unmapped_gl_accounts": profiling.unmapped_gl_accounts,
    "unmapped_cost_centers": profiling.unmapped_cost_centers, "high_value_by_vendor": spend.high_value_by_vendor,
    "open_payables_aging": spend.open_payables_aging, "approx_distinct_vendors": vendors.approx_distinct_vendors,
    "approx_amount_quantiles": spend.approx_amount_quantiles,
    "approx_frequent_vendors": vendors.approx_frequent_vendors,
    "cross_source_number_collisions": profiling.cross_source_number_collisions,
    "company_code_breakdown": profiling.company_code_breakdown, "unpriced_invoices": spend.unpriced_invoices,
    "vendor_dimension": vendors.vendor_dimension, "vendor_entity_resolution": vendors.vendor_entity_resolution,
    "cash_requirements_forecast": spend.cash_requirements_forecast,
    "amount_anomaly_scores": insights.amount_anomaly_scores,
    "gl_account_suggestion": insights.gl_account_suggestion,
}

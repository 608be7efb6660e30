"""Command-line runner and catalogue of the jobs.

Usage::

    python -m ledgerlens.jobs --list
    python -m ledgerlens.jobs recon_discrepancies /data/erp --out /data/results/discrepancies

Every job reads the source tables from the given folder (``<name>.parquet``
per table) and returns a DataFrame; ``--out`` writes it as Parquet,
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import gateway_reports as gw
from ledgerlens.plans import ledger_checks as lc
from ledgerlens.plans import reconciliation as rc
from ledgerlens.plans import revenue as rv
from ledgerlens.plans import settlement_loading as sl
from ledgerlens.streaming import jobs as st

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Reconciliation of ledger and gateway.
    "recon_ledger_lines": rc.ledger_lines,
    "recon_order_totals": rc.order_totals,
    "recon_discrepancies": rc.discrepancies,
    "recon_ledger_drilldown": rc.ledger_drilldown,
    "recon_gateway_drilldown": rc.gateway_drilldown,
    "recon_review_transactions": rc.review_transactions,
    "recon_final_comparison": rc.final_comparison,
    "finance_review_run": rc.finance_review_run,
    "recon_audit_sample": rc.audit_sample,
    "recon_missing_component": rc.missing_component,
    "recon_tolerance_breaks": rc.tolerance_breaks,
    "recon_break_trend": rc.break_trend,
    "recon_ref_normalized_totals": rc.ref_normalized_totals,
    "recon_presence_status": rc.presence_status,
    "recon_signed_order_balance": rc.signed_order_balance,
    "recon_currency_mismatch": rc.currency_mismatch,
    "recon_partial_settlement_match": rc.partial_settlement_match,
    "recon_amount_matching": rc.amount_matching,
    "recon_three_way": rc.three_way,
    "sales_paid_without_settlement": rc.paid_without_settlement,
    "recon_unreferenced_matching": rc.unreferenced_matching,
    "recon_fx_gain_loss": rc.fx_gain_loss,
    "ledger_correction_run": rc.correction_run,
    "recon_discrepancy_aging": rc.discrepancy_aging,
    # Ledger validation.
    "ledger_transaction_balance": lc.transaction_balance,
    "ledger_quality_report": lc.quality_report,
    "ledger_late_corrections": lc.late_corrections,
    "ledger_open_receivables": lc.open_receivables,
    # Gateway reports and export loading.
    "gateway_duplicate_rows": gw.duplicate_rows,
    "gateway_fee_rate_monthly": gw.fee_rate_monthly,
    "gateway_amount_check": gw.amount_check,
    "gateway_refund_chargeback_monthly": gw.refund_chargeback_monthly,
    "gateway_batch_totals": gw.batch_totals,
    "gateway_gross_quantiles": gw.gross_quantiles,
    "gateway_chargeback_booking": gw.chargeback_booking,
    "gateway_fee_tariff_audit": gw.fee_tariff_audit,
    "settlement_hot_references": gw.hot_references,
    "settlement_csv_ingest": sl.csv_ingest,
    "settlement_merge_upsert": sl.merge_upsert_job,
    "settlement_resend_changes": sl.resend_changes_job,
    "settlement_table_upkeep": sl.table_upkeep,
    # Revenue study.
    "sales_paid_lines": rv.paid_lines,
    "sales_usd_summary": rv.usd_summary,
    "sales_fx_rate_change": rv.fx_rate_change,
    "sales_period_snapshot": rv.period_snapshot,
    "sales_product_revenue": rv.product_revenue,
    "sales_country_change": rv.country_change,
    "sales_declining_countries": rv.declining_countries,
    "sales_product_revenue_change": rv.product_revenue_change,
    "sales_product_metric_deltas": rv.product_metric_deltas,
    "sales_decline_severity": rv.decline_severity,
    "revenue_decline_study": rv.revenue_decline_study,
    "sales_decline_ranking": rv.decline_ranking,
    "sales_volume_revenue_divergence": rv.volume_revenue_divergence,
    "sales_price_change": rv.price_change,
    "sales_fx_conversion_check": rv.fx_conversion_check,
    "sales_fx_attribution": rv.fx_attribution,
    "sales_usd_rollup": rv.usd_rollup,
    "fx_rates_filled": rv.fx_rates_filled,
    "sales_monthly_usd_trend": rv.monthly_usd_trend,
    "sales_currency_mix": rv.currency_mix,
    "sales_usd_asof": rv.usd_asof,
    "sales_license_mix_change": rv.license_mix_change,
    "sales_revenue_bridge": rv.revenue_bridge,
    "sales_customer_retention": rv.customer_retention,
    "sales_distinct_customers_approx": rv.distinct_customers_approx,
    "sales_order_value_quantiles": rv.order_value_quantiles,
    "sales_revenue_forecast": rv.revenue_forecast,
    "sales_late_arrivals": rv.late_arrivals,
    "snapshot_restatement": rv.snapshot_restatement,
    "sales_quality_report": rv.quality_report,
    # Incremental and streaming jobs.
    "recon_incremental_refresh": st.incremental_refresh,
}


def main(argv: list[str] | None = None) -> None:
    from ledgerlens.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = build_session(f"ledgerlens-{args.job}")
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()

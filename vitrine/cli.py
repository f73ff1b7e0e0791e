"""Command line: run one job over a folder of tables and print or save its result.

    python -m vitrine.cli list
    python -m vitrine.cli run daily_sales /data/shop --out /data/marts/daily_sales
"""

from __future__ import annotations

import argparse
import sys

from vitrine.plans import (archive, customers, demand, ledger, load_watch, marts, prices, quality, reconciliation, scoring,
                           sellers, similar_products, users, warehouse)
from vitrine.session import build_session
from vitrine.streaming import alerts
from vitrine.streaming import jobs as streaming_jobs

# Every job callable as job(spark, tables_dir).
JOBS = {
    "prepare_users": archive.prepare_users,
    "prepare_orders": archive.prepare_orders,
    "prepare_actions": archive.prepare_actions,
    "prepare_products": archive.prepare_products,
    "split_order_items": archive.split_order_items,
    "key_gap_summary": archive.key_gap_summary,
    "archive_to_source": archive.archive_to_source,
    "orphan_references": quality.orphan_references,
    "domain_violations": quality.domain_violations,
    "bounds_violations": quality.bounds_violations,
    "remap_duplicate_products": quality.remap_duplicate_products,
    "merge_similar_products": similar_products.merge_similar_products,
    "orders_without_items": quality.orders_without_items,
    "action_key_collisions": quality.action_key_collisions,
    "late_capture_report": quality.late_capture_report,
    "unusual_load_days": load_watch.unusual_load_days,
    "stream_actions_without_lines": alerts.stream_actions_without_lines,
    "reconcile_source_target": reconciliation.reconcile_source_target,
    "current_users": users.current_users,
    "registrations_daily": users.registrations_daily,
    "users_split_by_reg_date": users.users_split_by_reg_date,
    "create_layers": warehouse.create_layers,
    "source_to_stage": warehouse.source_to_stage,
    "initial_full_load": warehouse.initial_full_load,
    "backfill_stage": warehouse.backfill_stage,
    "resume_stopped_backfill": warehouse.resume_stopped_backfill,
    "load_users": warehouse.load_users,
    "load_user_actions": warehouse.load_user_actions,
    "load_orders": warehouse.load_orders,
    "incremental_upsert_users": warehouse.incremental_upsert_users,
    "daily_warehouse_run": warehouse.daily_warehouse_run,
    "daily_runs_replay": warehouse.daily_runs_replay,
    "compact_targets": warehouse.compact_targets,
    "load_audit_stats": warehouse.load_audit_stats,
    "load_products": prices.load_products,
    "current_prices": prices.current_prices,
    "prices_as_of": prices.prices_as_of,
    "price_change_log": prices.price_change_log,
    "products_daily_replay": prices.products_daily_replay,
    "price_grid_daily": prices.price_grid_daily,
    "reload_product_days": prices.reload_product_days,
    "price_history_as_known": prices.price_history_as_known,
    "net_sales_ledger": ledger.net_sales_ledger,
    "api_to_stage": sellers.api_to_stage,
    "load_sellers": sellers.load_sellers,
    "current_sellers": sellers.current_sellers,
    "seller_status_changes": sellers.seller_status_changes,
    "seller_risk_daily": sellers.seller_risk_daily,
    "order_lines_priced": marts.order_lines_priced,
    "order_summary": marts.order_summary,
    "daily_sales": marts.daily_sales,
    "cancellation_rate_daily": marts.cancellation_rate_daily,
    "user_order_stats": marts.user_order_stats,
    "top_products_daily": marts.top_products_daily,
    "weekly_cohort_retention": marts.weekly_cohort_retention,
    "buyer_age_gender_mix": marts.buyer_age_gender_mix,
    "product_pairs": marts.product_pairs,
    "seller_sales_daily": marts.seller_sales_daily,
    "approx_distinct_buyers_daily": marts.approx_distinct_buyers_daily,
    "approx_order_value_quantiles": marts.approx_order_value_quantiles,
    "heavy_hitter_products": marts.heavy_hitter_products,
    "customer_segments": customers.customer_segments,
    "price_change_effect": demand.price_change_effect,
    "demand_forecast": demand.demand_forecast,
    "cancel_risk_scores": scoring.cancel_risk_scores,
    "stream_order_items_to_stage": streaming_jobs.stream_order_items_to_stage,
    "stream_orders_upsert": streaming_jobs.stream_orders_upsert,
    "stream_user_actions_dedup": streaming_jobs.stream_user_actions_dedup,
    "stream_sellers_flatten": streaming_jobs.stream_sellers_flatten,
    "stream_daily_item_totals": streaming_jobs.stream_daily_item_totals,
    "stream_watermarked_counts": streaming_jobs.stream_watermarked_counts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

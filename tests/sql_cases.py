"""Map each query to the reference SQL that defines its expected result."""

from tillscope.queries import (
    health,
    health_sql,
    identity,
    identity_sql,
    incremental,
    incremental_sql,
    jobs,
    jobs_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    pricing,
    pricing_sql,
    profiling,
    profiling_sql,
    promotions,
    promotions_sql,
    scorecards,
    scorecards_sql,
)

SQL_BY_QUERY = {
    jobs.data_quality_job: jobs_sql.HEALTH_BY_LEVEL,
    jobs.promos_job: promotions_sql.PROMO_SUMMARY,
    jobs.pricing_job: pricing_sql.PRICE_INDEX,
    jobs.run_all_job: jobs_sql.CONTROL_TOTALS,
    jobs.run_audit_job: jobs_sql.RUN_AUDIT,
    jobs.repair_sales_job: jobs_sql.REPAIRED_SALES,
    jobs.read_saved_results: jobs_sql.INVENTORY_AFTER_PRICING,
    jobs.profile_job: profiling_sql.COLUMN_SUMMARY,
    jobs.dashboard_job: jobs_sql.HEADLINE_FIGURES,
    jobs.analyst_report_job: jobs_sql.PROMO_FINDINGS,
    loading.load_sales: loading_sql.SALES,
    loading.coerce_text_lines: loading_sql.TYPED_TEXT_LINES,
    loading.coercion_rejects: loading_sql.COERCION_REJECTS,
    loading.save_sales_table: loading_sql.SALES_READ_BACK_FROM_CSV,
    health.line_issue_flags: health_sql.LINE_ISSUE_FLAGS,
    health.duplicate_keys: health_sql.DUPLICATE_KEYS,
    health.daily_issue_rates: health_sql.DAILY_ISSUE_RATES,
    health.rrp_stability: health_sql.RRP_STABILITY,
    health.rrp_history: health_sql.RRP_HISTORY,
    health.health_by_store: health_sql.STORE_HEALTH,
    health.health_by_supplier: health_sql.SUPPLIER_HEALTH,
    health.health_by_store_supplier: health_sql.STORE_SUPPLIER_HEALTH,
    health.monthly_store_health: health_sql.MONTHLY_STORE_HEALTH,
    health.delivered_store_health: health_sql.DELIVERED_STORE_HEALTH,
    health.quarantine_bad_lines: health_sql.QUARANTINE_ACCOUNT,
    health.worst_stores: health_sql.WORST_STORES,
    health.supplier_ranking: health_sql.SUPPLIER_RANKING,
    health.unreliable_stores: health_sql.UNRELIABLE_STORES,
    health.critical_stores: health_sql.CRITICAL_STORES,
    health.median_health_score: health_sql.MEDIAN_HEALTH_SCORE,
    health.unreliable_store_count: health_sql.UNRELIABLE_STORE_COUNT,
    health.health_correlation: health_sql.HEALTH_CORRELATION,
    promotions.line_discounts: promotions_sql.LINE_DISCOUNTS,
    promotions.daily_sales: promotions_sql.DAILY_SALES,
    promotions.promo_days: promotions_sql.PROMO_DAYS,
    promotions.on_promo_pair_count: promotions_sql.ON_PROMO_PAIR_COUNT,
    promotions.promo_uplift: promotions_sql.PROMO_UPLIFT,
    promotions.baseline_promo_price: promotions_sql.BASELINE_PROMO_PRICE,
    promotions.promo_coverage: promotions_sql.PROMO_COVERAGE,
    promotions.price_stats_by_status: promotions_sql.PRICE_STATS_BY_STATUS,
    promotions.item_price_stats: promotions_sql.ITEM_PRICE_STATS,
    promotions.item_attributes: promotions_sql.ITEM_ATTRIBUTES,
    promotions.promo_summary: promotions_sql.PROMO_SUMMARY,
    promotions.promo_threshold_sweep: promotions_sql.PROMO_THRESHOLD_SWEEP,
    promotions.promo_episodes: promotions_sql.PROMO_EPISODES,
    promotions.promo_cannibalisation: promotions_sql.PROMO_CANNIBALISATION,
    promotions.promo_zero_filled: promotions_sql.PROMO_ZERO_FILLED,
    promotions.promo_leaderboard: promotions_sql.PROMO_LEADERBOARD,
    promotions.top_uplift: promotions_sql.TOP_UPLIFT,
    promotions.top_coverage: promotions_sql.TOP_COVERAGE,
    promotions.depth_vs_uplift: promotions_sql.DEPTH_VS_UPLIFT,
    promotions.high_roi_promos: promotions_sql.HIGH_ROI_PROMOS,
    promotions.over_discounted: promotions_sql.OVER_DISCOUNTED,
    pricing.supplier_cell_price: pricing_sql.SUPPLIER_CELL_PRICE,
    pricing.price_index: pricing_sql.PRICE_INDEX,
    pricing.price_index_rollup: pricing_sql.PRICE_INDEX_ROLLUP,
    pricing.indexed_stores: pricing_sql.INDEXED_STORES,
    pricing.store_price_index: pricing_sql.STORE_PRICE_INDEX,
    pricing.store_mean_price_index: pricing_sql.STORE_MEAN_PRICE_INDEX,
    pricing.price_index_extremes: pricing_sql.PRICE_INDEX_EXTREMES,
    pricing.every_supplier_price_index: pricing_sql.EVERY_SUPPLIER_PRICE_INDEX,
    pricing.weekly_price_index: pricing_sql.WEEKLY_PRICE_INDEX,
    pricing.section_price_index: pricing_sql.SECTION_PRICE_INDEX,
    profiling.profile_overview: profiling_sql.TABLE_OVERVIEW,
    profiling.profile_columns: profiling_sql.COLUMN_SUMMARY,
    profiling.profile_numeric: profiling_sql.NUMERIC_STATISTICS,
    profiling.profile_histogram: profiling_sql.HISTOGRAM,
    profiling.profile_top_values: profiling_sql.TOP_VALUES,
    profiling.profile_text: profiling_sql.TEXT_LENGTHS,
    profiling.profile_alerts: profiling_sql.COLUMN_ALERTS,
    scorecards.store_scorecard: scorecards_sql.STORE_SCORECARD,
    scorecards.supplier_scorecard: scorecards_sql.SUPPLIER_SCORECARD,
    scorecards.focal_promos_vs_peers: scorecards_sql.FOCAL_PROMOS_VS_PEERS,
    scorecards.reliable_store_price_index: scorecards_sql.PRICE_INDEX_BY_RELIABILITY,
    incremental.merge_deliveries: incremental_sql.MERGED_HISTORY,
    incremental.refresh_promo_uplift: incremental_sql.MERGED_UPLIFT,
    incremental.stream_daily_sales: incremental_sql.DELIVERED_DAILY_SALES,
    incremental.stream_issue_rates: incremental_sql.SENDING_DAY_ISSUE_RATES,
    incremental.stream_store_health: health_sql.STORE_HEALTH,
    incremental.stream_promo_status: incremental_sql.PROMO_STATUS,
    incremental.stream_price_index: pricing_sql.PRICE_INDEX,
    identity.item_identity_groups: identity_sql.ITEM_IDENTITY_GROUPS,
    identity.similar_supplier_names: identity_sql.SIMILAR_SUPPLIER_NAMES,
    models.price_elasticity: models_sql.PRICE_ELASTICITY,
}

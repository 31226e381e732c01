"""Batch job entry points.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs
that write tables or files also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Business parameters are keyword arguments with defaults from ``lookalike.presets``.
"""

from lookalike.plans.backtest import sales_backtest
from lookalike.plans.campaign import full_run_with_restart, run_campaign
from lookalike.plans.candidates import (
    cross_sell_candidates,
    enterprise_sales_history,
    prospect_conversion,
    prospect_suppression,
)
from lookalike.plans.cohort import (
    buyer_list_consolidation,
    cohort_filter_funnel,
    rolling_cohort_months,
    sales_cohort,
    sales_cohort_ignoring_case,
    segment_buyers,
)
from lookalike.plans.contacts import (
    address_standardisation,
    contact_changes,
    contact_cleanup,
    contact_list,
    contact_quality_report,
    duplicate_contact_groups,
    phone_formatting,
    spreadsheet_export,
    territory_export,
)
from lookalike.plans.evaluation import (
    attribute_importance,
    conversion_by_tier,
    holdout_scores,
    score_cutoffs,
    score_gains,
    score_histograms,
    score_stability,
)
from lookalike.plans.exchange import import_outside_scores, prospect_matrix_export
from lookalike.plans.extracts import dimension_key_lookup, stored_query_extract
from lookalike.plans.features import (
    buyer_categories,
    buyer_features,
    buyer_levels,
    buyer_null_profile,
    column_pruning,
    encoder_fit,
    encoder_refit_diff,
    feature_correlation,
    feature_summary,
    prospect_exclusions,
    prospect_features,
    prospect_level_counts,
    prospect_refit_encoding,
    unseen_levels,
)
from lookalike.plans.linking import (
    account_enrichment,
    buyer_link_audit,
    buyer_profiles,
    corporate_family_roots,
    enterprise_clusters,
    enterprise_primary_account,
)
from lookalike.plans.loading import (
    attribute_file_load,
    buyer_file_load,
    csv_type_inference,
    import_csv_table,
    load_prospect_files,
)
from lookalike.plans.market import (
    attribute_drift,
    buyer_industry_mix,
    industry_penetration,
    level_lift,
    measure_histograms,
)
from lookalike.plans.merging import attribute_refresh_merge, dimension_merge
from lookalike.plans.monthly_sales import sales_month_load
from lookalike.plans.refresh import campaign_refresh
from lookalike.plans.scoring import (
    approx_score_tiers,
    saved_model_market_scores,
    score_prospects,
    score_reasons,
    score_table_upsert,
    segment_scores,
    top_prospects_by_state,
)
from lookalike.plans.similarity import (
    approx_minority_neighbours,
    approx_nearest_buyer,
    minority_neighbours,
    oversample_minority,
)
from lookalike.plans.sketches import (
    approx_buyer_reach,
    approx_frequent_levels,
    approx_level_cardinality,
    approx_measure_quantiles,
)
from lookalike.plans.tailored import (
    database_campaign,
    product_line_campaign,
    score_all_attributes,
)
from lookalike.plans.training import (
    balanced_classifier,
    balanced_training_set,
    buyer_clusters,
    buyer_scores,
    forest_fit,
)
from lookalike.plans.validation import input_key_validation

__all__ = [
    "account_enrichment",
    "address_standardisation",
    "approx_buyer_reach",
    "approx_frequent_levels",
    "approx_level_cardinality",
    "approx_measure_quantiles",
    "approx_minority_neighbours",
    "approx_nearest_buyer",
    "approx_score_tiers",
    "attribute_drift",
    "attribute_file_load",
    "attribute_importance",
    "attribute_refresh_merge",
    "balanced_classifier",
    "balanced_training_set",
    "buyer_categories",
    "buyer_clusters",
    "buyer_features",
    "buyer_file_load",
    "buyer_industry_mix",
    "buyer_levels",
    "buyer_link_audit",
    "buyer_list_consolidation",
    "buyer_null_profile",
    "buyer_profiles",
    "buyer_scores",
    "campaign_refresh",
    "cohort_filter_funnel",
    "column_pruning",
    "contact_changes",
    "contact_cleanup",
    "contact_list",
    "contact_quality_report",
    "conversion_by_tier",
    "corporate_family_roots",
    "cross_sell_candidates",
    "csv_type_inference",
    "database_campaign",
    "dimension_key_lookup",
    "dimension_merge",
    "duplicate_contact_groups",
    "encoder_fit",
    "encoder_refit_diff",
    "enterprise_clusters",
    "enterprise_primary_account",
    "enterprise_sales_history",
    "feature_correlation",
    "feature_summary",
    "forest_fit",
    "full_run_with_restart",
    "holdout_scores",
    "import_csv_table",
    "import_outside_scores",
    "industry_penetration",
    "input_key_validation",
    "level_lift",
    "load_prospect_files",
    "measure_histograms",
    "minority_neighbours",
    "oversample_minority",
    "phone_formatting",
    "product_line_campaign",
    "prospect_conversion",
    "prospect_exclusions",
    "prospect_features",
    "prospect_level_counts",
    "prospect_matrix_export",
    "prospect_refit_encoding",
    "prospect_suppression",
    "rolling_cohort_months",
    "run_campaign",
    "sales_backtest",
    "sales_cohort",
    "sales_cohort_ignoring_case",
    "sales_month_load",
    "saved_model_market_scores",
    "score_all_attributes",
    "score_cutoffs",
    "score_gains",
    "score_histograms",
    "score_prospects",
    "score_reasons",
    "score_stability",
    "score_table_upsert",
    "segment_buyers",
    "segment_scores",
    "spreadsheet_export",
    "stored_query_extract",
    "territory_export",
    "top_prospects_by_state",
    "unseen_levels",
]

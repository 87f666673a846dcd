"""Registry of the jobs available from the command line, keyed by name."""

from panelforge.plans.extracts import loading
from panelforge.plans.factors import layouts, regimes, series, structure
from panelforge.plans.features import merges, panel, ranks
from panelforge.plans.forecasts import (
    classification,
    evaluation,
    returns,
    scoring,
    study,
    windows,
)
from panelforge.plans.fundamentals import profiles
from panelforge.plans.preparation import steps, tables, vendor_files
from panelforge.plans.quality import cells, rows, sizes
from panelforge.plans.signals import checks
from panelforge.plans.stocks import groups, history, identifiers, monthly
from panelforge.plans.updates import deliveries, feature_panel
from panelforge.streaming import live_tables, stock_feed

_JOBS = (
    tables.clean_stock_panel,
    tables.clean_fundamentals,
    tables.clean_factor_returns,
    tables.factor_regime_features,
    tables.prepare_all_datasets,
    vendor_files.clean_vendor_stock_file,
    vendor_files.infer_column_types,
    steps.resolve_headers,
    steps.normalize_headers,
    steps.coerce_numbers,
    steps.parse_dates,
    steps.parse_dates_day_first,
    steps.clean_identifiers,
    steps.coerce_features,
    steps.drop_incomplete,
    steps.return_floor,
    steps.keep_last,
    steps.min_history,
    steps.missing_share,
    steps.drop_sparse_columns,
    steps.parquet_sink,
    steps.panel_summary,
    loading.check_extract_files,
    loading.load_stock_extracts,
    loading.load_factor_extracts,
    loading.load_fundamentals_extracts,
    cells.unparsed_cells,
    rows.rejected_rows,
    rows.cleaning_funnel,
    rows.conflicting_duplicates,
    sizes.approx_panel_summary,
    layouts.factor_return_grid,
    layouts.factor_pivot,
    layouts.factor_wide_table,
    regimes.cross_section_means,
    regimes.return_dispersion,
    regimes.positive_factor_counts,
    regimes.factor_cross_section,
    regimes.regime_window_sweep,
    regimes.regime_features_by_market,
    series.factor_rolling_stats,
    series.rolling_mean,
    series.rolling_volatility,
    series.rolling_sharpe,
    series.factor_performance,
    series.factor_returns_by_regime,
    structure.factor_principal_components,
    structure.factor_clusters,
    structure.regime_states,
    profiles.fundamentals_missing_share,
    profiles.fundamentals_yearly_profile,
    profiles.approx_feature_quantiles,
    profiles.fundamentals_correlations,
    groups.market_return_series,
    groups.approx_return_breakpoints,
    groups.firm_month_returns,
    groups.industry_regime_features,
    history.stock_history_profile,
    history.point_in_time_history_screen,
    identifiers.identifier_history,
    identifiers.link_company_identifiers,
    monthly.monthly_stock_panel,
    monthly.investable_universe,
    monthly.stock_rolling_features,
    monthly.next_month_targets,
    monthly.rolling_market_beta,
    merges.attach_regime_features,
    merges.attach_fundamentals,
    merges.merge_coverage,
    panel.features_panel,
    panel.model_dataset,
    ranks.ranked_accounting_features,
    checks.signal_rank_correlation,
    checks.signal_long_short_returns,
    checks.signal_summary,
    checks.signal_monthly_regressions,
    classification.rolling_classifier_predictions,
    classification.feature_importance,
    evaluation.confidence_threshold_metrics,
    evaluation.classifier_yearly_auc,
    evaluation.prediction_portfolio_returns,
    returns.rolling_return_regression,
    returns.select_model_penalty,
    windows.rolling_train_windows,
    study.run_backtest_study,
    scoring.score_new_months,
    deliveries.upsert_stock_panel,
    deliveries.upsert_fundamentals,
    deliveries.refresh_regime_features,
    deliveries.stock_panel_changes,
    feature_panel.refresh_features_panel,
    live_tables.stream_stock_panel,
    live_tables.stream_regime_features,
    live_tables.stream_latest_fundamentals,
    stock_feed.stream_delivery_monitor,
    stock_feed.stream_attach_regimes,
)

JOBS = {job.__name__: job for job in _JOBS}

"""Each job with expected-result SQL returns what DuckDB computes over the same tables."""

import pytest

from sqlcheck import assert_same
from tidemill.plans import bank, churn, demand, registry

CASES = [
    (bank.ingest_bank_drops, bank.INGEST_BANK_DROPS_SQL),
    (bank.bank_golden_upsert, bank.BANK_GOLDEN_UPSERT_SQL),
    (bank.validate_golden_table, bank.VALIDATE_GOLDEN_TABLE_SQL),
    (bank.expect_not_null_bank, bank.EXPECT_NOT_NULL_BANK_SQL),
    (bank.quality_gate_bank, bank.QUALITY_GATE_BANK_SQL),
    (bank.bank_feature_table, bank.BANK_FEATURE_TABLE_SQL),
    (bank.bank_data_job, bank.BANK_DATA_JOB_SQL),
    (bank.bank_training_prep, bank.BANK_TRAINING_PREP_SQL),
    (bank.clean_surnames, bank.CLEAN_SURNAMES_SQL),
    (bank.rename_bank_columns, bank.RENAME_BANK_COLUMNS_SQL),
    (bank.category_codes_bank, bank.CATEGORY_CODES_BANK_SQL),
    (bank.drop_missing_rows, bank.DROP_MISSING_ROWS_SQL),
    (bank.text_columns_bank, bank.TEXT_COLUMNS_BANK_SQL),
    (bank.drop_file_report, bank.DROP_FILE_REPORT_SQL),
    (churn.churn_preprocess, churn.CHURN_PREPROCESS_SQL),
    (churn.churn_features, churn.CHURN_FEATURES_SQL),
    (churn.churn_split_store, churn.CHURN_SPLIT_STORE_SQL),
    (churn.churn_probability, churn.CHURN_PROBABILITY_SQL),
    (churn.iqr_filter_charges, churn.IQR_FILTER_CHARGES_SQL),
    (churn.zscore_filter_charges, churn.ZSCORE_FILTER_CHARGES_SQL),
    (churn.keep_latest_subscriber, churn.KEEP_LATEST_SUBSCRIBER_SQL),
    (churn.fill_missing_values, churn.FILL_MISSING_VALUES_SQL),
    (churn.column_stats_subscribers, churn.COLUMN_STATS_SQL),
    (churn.quartiles_exact, churn.QUARTILES_EXACT_SQL),
    (churn.select_k_best_features, churn.SELECT_K_BEST_FEATURES_SQL),
    (demand.demand_feature_table, demand.DEMAND_FEATURE_TABLE_SQL),
    (demand.demand_gap_fill, demand.DEMAND_GAP_FILL_SQL),
    (demand.demand_formula_baseline, demand.DEMAND_FORMULA_BASELINE_SQL),
    (demand.naive_forecast_metrics, demand.NAIVE_FORECAST_METRICS_SQL),
    (demand.latest_demand_days, demand.LATEST_DEMAND_DAYS_SQL),
    (registry.run_history_records, registry.RUN_HISTORY_RECORDS_SQL),
    (registry.search_experiments, registry.SEARCH_EXPERIMENTS_SQL),
    (registry.experiment_by_name, registry.EXPERIMENT_BY_NAME_SQL),
    (registry.best_run, registry.BEST_RUN_SQL),
    (registry.best_run_per_experiment, registry.BEST_RUN_PER_EXPERIMENT_SQL),
    (registry.latest_version, registry.LATEST_VERSION_SQL),
    (registry.register_model_versions, registry.REGISTER_MODEL_VERSIONS_SQL),
    (registry.promote_model, registry.PROMOTE_MODEL_SQL),
    (registry.resolve_model, registry.RESOLVE_MODEL_SQL),
    (registry.run_tag_values, registry.RUN_TAG_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_expected_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES[:14], ids=[j.__name__ for j, _ in CASES[:14]])
def test_bank_jobs_on_odd_tables(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)

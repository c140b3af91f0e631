"""Property-based tests for the submitter and retail reporting loads."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import SUBMITTED_AT, WEEK_END, frame, make_master_data
from tests.compare import assert_rows
from tillroll.functions.logic import is_active_and_not_null, is_true, all_not_null
from tillroll.operators.joins import prepare_lookup
from tillroll.plans import catalogue, config, reporting
from tillroll.sources.tables import union_feeds
from tillroll.vocabulary import DELIVERY_KEY, MATCHED, STORE_DELIVERY_KEY_COLUMNS

LINES_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "submitter": st.sampled_from([1, 2, None]),
            "store_id": st.sampled_from(["a", "b", None]),
            "week_end": st.sampled_from([WEEK_END, None]),
            "submitted_at": st.just(SUBMITTED_AT),
            "material_id": st.sampled_from([10, 11, 12, 13, 900, 901, 903, 912, None]),
            "active": st.sampled_from([True, False, None]),
        }
    ),
    min_size=15,
    max_size=60,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_feeds_df(spark, matched, unmatched):
    return union_feeds(frame(spark, MATCHED, matched), frame(spark, MATCHED, unmatched))


@pytest.fixture(scope="module")
def roles(spark):
    tables = {
        name: frame(spark, name, rows) for name, rows in make_master_data().items()
    }
    placeholders_df = config.placeholder_config(
        tables["system_setting"], tables["company"]
    )
    return prepare_lookup(catalogue.material_roles(tables["sku"], placeholders_df))


@HYPOTHESIS_SETTINGS
@given(matched=LINES_STRATEGY, unmatched=LINES_STRATEGY)
def test_flags_are_unaffected_by_duplicates_and_row_order(
    spark, roles, matched, unmatched
):
    flags_df = reporting.store_category_flags(
        make_feeds_df(spark, matched, unmatched), roles
    )
    perturbed_df = make_feeds_df(spark, matched[::-1] + matched[::2], unmatched * 3)
    assert_rows(reporting.store_category_flags(perturbed_df, roles), flags_df.collect())


@HYPOTHESIS_SETTINGS
@given(matched=LINES_STRATEGY, unmatched=LINES_STRATEGY)
def test_rerun_appends_only_inactive_or_null_key_rows(spark, roles, matched, unmatched):
    lines_df = make_feeds_df(spark, matched, unmatched)
    deliveries_df = reporting.find_new_deliveries(
        lines_df, frame(spark, "submitter_reporting", [])
    )
    unmatchable_df = deliveries_df.where(
        ~is_true(is_active_and_not_null(*DELIVERY_KEY))
    )
    assert_rows(
        reporting.find_new_deliveries(lines_df, deliveries_df), unmatchable_df.collect()
    )

    flags_df = reporting.store_category_flags(lines_df, roles)
    rerun_df = reporting.new_retail_rows(
        flags_df, flags_df.selectExpr("*", "true AS active")
    )
    assert_rows(
        rerun_df, flags_df.where(~all_not_null(*STORE_DELIVERY_KEY_COLUMNS)).collect()
    )

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import to_json
from feedloom.functions.names import foreign_key_column, ordinal_column
from feedloom.plans.backfill import backfill
from feedloom.plans.resume import RecordStore
from feedloom.queries.scans import union_windows
from feedloom.rules import LINK_KEYS, detect_key
from feedloom.sinks.folder import FolderDestination
from feedloom.sources.feeds import LandedFeed
from feedloom.sources.registry import Entity
from feedloom.sources.responses import Landing
from feedloom.sources.windows import Period
from tests.support import assert_same_rows, make_response, responses, collect_rows

AS_OF = date(2023, 1, 31)
PERIOD = Period.history(AS_OF)
ORDER = Entity("order", dated=True)
PERSON = Entity("person", dated=False)


@pytest.fixture
def store(spark, tmp_path):
    return FolderDestination(spark, f"{tmp_path}/tables")


def make_feed(spark, *response_rows):
    return LandedFeed(responses(spark, *response_rows))


def join_to_parent(child_df, parent_df, parent_name):
    """Join a stored child table to its parent on the parent's row ordinal if present, else on the foreign key."""
    foreign_key_col = foreign_key_column(parent_name)
    ordinal_col = ordinal_column(parent_name)
    if ordinal_col in child_df.columns:
        return child_df.join(parent_df, ordinal_col)
    return child_df.join(
        parent_df,
        child_df[foreign_key_col]
        == parent_df[
            detect_key(LINK_KEYS, parent_name, parent_df.columns) or ordinal_col
        ],
    )


def test_union_windows_writes_typed_column_for_every_field(spark, tmp_path):
    window_responses = make_response("order", [{"old": 1, "Van": "a"}]), make_response(
        "order", [{"new": {"x": 0.5, "X": 1}, "van": True}]
    )
    responses(spark, *window_responses).write.parquet(
        f"{tmp_path}/feed_responses.parquet"
    )
    union_windows(spark, str(tmp_path), str(tmp_path))
    combined_df = spark.read.parquet(f"{tmp_path}/orders/combined").select(
        "row_no", "old", "new.*", "Van", "van_2"
    )
    assert_same_rows(
        combined_df, [(0, 1, None, None, "a", None), (1, None, 1, 0.5, None, True)]
    )


def test_resumed_extract_matches_uninterrupted_run(spark, tmp_path):
    early_date = date(2023, 1, 1)
    late_date = date(2025, 1, 1)
    responses_df = responses(
        spark,
        make_response("order", [{"deal_id": 1, "id": 1}], begin=late_date),
        make_response(
            "order", [{"id": 2}, {"id": 3}, {"deal_id": 1}], begin=early_date
        ),
        make_response("order", "", status=500, begin=early_date),
        make_response("order", [{"deal_id": 2}], begin=None),
    )

    def read_stored_positions():
        return sorted(
            collect_rows(
                RecordStore(spark, str(tmp_path)).records().select("seq", "position")
            )
        )

    assert (
        RecordStore(spark, str(tmp_path)).extract(
            responses_df, [ORDER], stop_at=late_date
        )
        == 2
    )
    Landing.write(responses_df, f"{tmp_path}/steps/00000002")
    assert read_stored_positions() == [
        (1, 0),
        (1, 1),
        (1, 2),
    ], "a step that was never marked complete must stay unseen"

    # The later window contains the entity's first record, which changes the deduplication key from id to deal_id.
    for n_extracted in (2, 0):
        assert (
            RecordStore(spark, str(tmp_path)).extract(responses_df, [ORDER])
            == n_extracted
        )
        assert read_stored_positions() == [(0, 0), (1, 0), (3, 0)]
    assert RecordStore(spark, str(tmp_path)).landing().rejected().count() == 1


def test_backfilled_records_inherit_seq_of_failed_response(spark, tmp_path):
    responses_df = responses(
        spark,
        make_response("order", "", status=500),
        make_response("order", "", status=500, begin=date(2023, 1, 31)),
        make_response("order", [{"id": 1}], run_mode="retry", retry_of=0),
        make_response("order", [{"id": 2}], run_mode="retry", retry_of=0),
    )
    for _ in range(2):
        backfill(responses_df, [ORDER], str(tmp_path))
    recovered_df = spark.read.parquet(f"{tmp_path}/recovered")
    assert collect_rows(recovered_df.select("seq", "position", to_json("record"))) == [
        (0, 0, '{"id":1}')
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/to_fetch").select("retry_of", "date_begin")
    ) == [(1, AS_OF)]

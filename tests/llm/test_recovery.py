"""Test that corpus results stay correct when shuffle output is lost mid-job and must be recomputed."""

from mealgrid.llm.queries import near_duplicate_groups
from tests.llm.corpus import assert_matches_sql
from tests.support import sample_dir
from tests.test_recovery import losing_shuffle_output


def test_jaccard_join_recovers_from_shuffle_loss_between_chunk_passes(spark):
    with losing_shuffle_output(spark, times=12, seconds_apart=0.5):
        assert_matches_sql(spark, near_duplicate_groups, sample_dir("sf0.001"))

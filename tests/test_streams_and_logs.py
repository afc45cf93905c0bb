"""The check stream over files and folders, and the findings log over several runs."""

from __future__ import annotations

from possum.plans import flat
from possum.sources.changelog import ChangeLog


def test_a_malformed_batch_number_has_no_date(spark, small):
    rows = ChangeLog(spark, small).raw("card_txn_changes").limit(1)
    assert rows.selectExpr("'99zz9901' AS batch_number").select(flat._batch_date("batch_number")).first()[0] is None

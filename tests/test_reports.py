"""The product funnel and the settlement report, with values worked out by hand."""

import datetime as dt

from eventlens.plans import ledgers
from tests.tables import write_tables

DAY = 86_400_000


def test_settlement_per_day_and_shop(spark, tmp_path):
    app = [
        (1, "t1", "s", 100, 0), (2, "t2", "s", None, 1_000), (3, "t3", "s", 70, DAY - 1), (4, "t4", "s", 5, -1),
        (5, "t5", "r", 10, 0), (6, "t5", "r", 11, 1_000),
    ]
    bank = [(1, "t1", 100, 2_000), (2, "t2", 50, 1_000), (3, "t3", 71, DAY + 1), (4, "t9", 8, DAY), (5, "t8", None, DAY)]
    data = write_tables(spark, tmp_path, {"app_ledger": app, "bank_ledger": bank})
    first, before, after = dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 2)
    assert {tuple(r) for r in ledgers.settlement_report(spark, data).collect()} == {
        (first, "s", 3, 2, 0, 0, 0, 170, 221),
        (first, "r", 0, 0, 1, 0, 1, 21, 0),
        (before, "s", 0, 0, 1, 0, 0, 5, 0),
        (after, None, 0, 0, 0, 2, 0, 0, 8),
    }

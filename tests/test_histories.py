"""Order documents against their reference SQL, entry by entry."""

from __future__ import annotations

import pytest

from emporium.plans.histories import ORDER_DOCUMENTS_SQL, run_order_documents
from frames import duck_connection, duck_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_order_documents_hold_every_entry_once(spark, folder, request):
    folder = request.getfixturevalue(folder)

    def plain(rows):
        return sorted((tuple([tuple(e) for e in v] if isinstance(v, list) else v for v in r) for r in rows), key=lambda r: r[0])

    def in_order(entries):
        return sorted(entries, key=lambda e: [(v is not None, v) if v is not None else (False,) for v in e])

    columns, want = duck_rows(duck_connection(folder), ORDER_DOCUMENTS_SQL)
    got = run_order_documents(spark, folder)
    assert got.columns == columns
    want = [tuple(in_order(v) if isinstance(v, list) else v for v in r) for r in plain(want)]
    assert plain(got.collect()) == want

"""Chained queries recomputed in plain Python from their own inputs (sf0.01)."""

from collections import defaultdict

import pytest

from libroflow.plans import jobs, library


@pytest.fixture(scope="module")
def lend(spark, sf001):
    return library.lending_job(spark, sf001)


def test_peak_demand_walk(lend):
    rows = defaultdict(list)
    for r in lend.checkout_work_match.collect():
        rows[r.work_id].append((r.seq, r.medium, r.checkouts))
    want = {}
    for w, rs in rows.items():
        peak = 0
        for _, medium, n in sorted(rs):
            peak = max(peak, n) if medium == "BOOK" else 1
        want[w] = (peak, sorted(rs)[-1][1], len(rs), sum(n for _, _, n in rs))
    got = {r.work_id: (r.peak, r.medium, r.n_rows, r.total_checkouts) for r in lend.peak_demand.collect()}
    assert got == want


def test_first_isbn_match(lend):
    index = {r.isbn: r.work_id for r in lend.cat.isbn_index.collect()}
    want = {}
    for r in lend.book_checkouts.collect():
        for pos, isbn in enumerate(r.isbns):
            if isbn in index:
                want[r.line_no] = (index[isbn], isbn)
                break
    got = {r.line_no: (r.work_id, r.matched_isbn) for r in lend.checkout_work_match.collect()}
    assert got == want


def test_isbn_index_rules(lend):
    cat = lend.cat
    surviving = {r.work_id for r in cat.work_table.select("work_id").collect()}
    work_of_line = {r.line_no: r.work_id for r in cat.editions.join(cat._ids("work", "work_key", "work_id"), "work_key").collect()}
    best = {}
    for r in cat.isbn_normalize.collect():
        w = work_of_line.get(r.line_no)
        if w not in surviving:
            continue
        key = (not r.is_primary, w)
        if r.isbn not in best or key < best[r.isbn]:
            best[r.isbn] = key
    want = {i: (k[1], not k[0]) for i, k in best.items()}
    got = {r.isbn: (r.work_id, r.is_primary) for r in cat.isbn_index.collect()}
    assert got == want


def test_work_dedupe_cascade(lend):
    rows = sorted(lend.cat.edition_rows.collect(), key=lambda r: r.line_no)
    first_per_work = {}
    for r in rows:
        first_per_work.setdefault(r.work_id, r)
    first_per_isbn = {}
    for r in sorted(first_per_work.values(), key=lambda r: r.line_no):
        first_per_isbn.setdefault(r.isbn, r)
    want = {r.work_id: (r.isbn, r.title) for r in first_per_isbn.values() if r.title is not None}
    got = {r.work_id: (r.isbn, r.title) for r in lend.cat.work_table.collect()}
    assert got == want


def test_available_copies(spark, sf001, lend):
    items = {r.item_id: r.work_id for r in lend.inventory_items.collect()}
    returned = {r.loan_id for r in lend.loan_return_table.collect()}
    loans = defaultdict(list)
    for r in lend.loan_table.collect():
        loans[r.item_id].append((r.loaned_at, r.loan_id))
    want = defaultdict(int)
    for item, work in items.items():
        if not loans[item]:
            want[work] += 1
            continue
        latest = max(t for t, _ in loans[item])
        want[work] += sum(1 for t, lid in loans[item] if t == latest and lid in returned)
    got = {r.work_id: r.available for r in jobs.available_copies(spark, sf001).collect()}
    assert got == {w: n for w, n in want.items() if n > 0}


def test_top_k(spark, sf001, lend):
    peak = sorted(((-r.total_checkouts, r.work_id) for r in lend.peak_demand.collect()))[:10]
    got = [(r.rank, r.work_id, r.total_checkouts) for r in jobs.top_checked_out_works(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, w, -t) for i, (t, w) in enumerate(peak)]


def test_publisher_clusters_pick_shortest(lend):
    cat = lend.cat
    fps = {r.publisher_name: r.fingerprint for r in cat.publisher_fingerprints.collect()}
    members = defaultdict(set)
    for name, fp in fps.items():
        members[fp].add(name)
    got = {r.fingerprint: (r.representative, r.n_names) for r in cat.publisher_clusters.collect()}
    assert got == {fp: (min(ns, key=lambda n: (len(n), n)), len(ns)) for fp, ns in members.items()}


def test_reader_loan_history(spark, sf001, lend):
    work_of = {r.item_id: r.work_id for r in lend.inventory_items.collect()}
    back = {r.loan_id: r.returned_at for r in lend.loan_return_table.collect()}
    acc = defaultdict(lambda: [0, set(), 0, 0.0, 0])
    for r in lend.loan_table.collect():
        a = acc[r.user_id]
        a[0] += 1
        a[1].add(work_of[r.item_id])
        if r.loan_id in back:
            a[3] += (back[r.loan_id] - r.loaned_at).total_seconds() / 86400.0
            a[4] += 1
        else:
            a[2] += 1
    got = {r.user_id: r for r in jobs.reader_loan_history(spark, sf001).collect()}
    assert got.keys() == acc.keys()
    for u, (n, works, n_open, days, n_ret) in acc.items():
        r = got[u]
        assert (r.n_loans, r.n_works, r.n_open) == (n, len(works), n_open)
        if n_ret:
            assert abs(r.avg_loan_days - days / n_ret) < 1e-3
        else:
            assert r.avg_loan_days is None


def test_overdue_loans(spark, sf001, lend):
    from datetime import datetime

    as_of = datetime(2026, 1, 1)
    back = {r.loan_id: r.returned_at for r in lend.loan_return_table.collect()}
    want = set()
    for r in lend.loan_table.collect():
        if r.loaned_at > as_of:
            continue
        end = back.get(r.loan_id) or as_of
        if (end - r.loaned_at).total_seconds() / 86400.0 > 14:
            want.add(r.loan_id)
    got = {r.loan_id for r in jobs.overdue_loans(spark, sf001).collect()}
    assert got == want

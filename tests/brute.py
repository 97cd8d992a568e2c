"""Plain-Python versions of the order-dependent folds, for comparison."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby


def failure_bursts(rows, within=2, min_failures=2):
    """rows: (user_id, seq, t, is_fail). Returns (user, first_seq, t0, last, count)."""
    out = []
    for user, group in groupby(sorted(rows), key=lambda r: r[0]):
        span = None
        for _, seq, t, fail in sorted(group, key=lambda r: (r[2], r[1])):
            if span and t > span[1] + within:
                if span[3] >= min_failures:
                    out.append((user, *span))
                span = None
            if span:
                if fail:
                    span[2] = t
                    span[3] += 1
                else:
                    span = None
            elif fail:
                span = [seq, t, t, 1]
        if span and span[3] >= min_failures:
            out.append((user, *span))
    return [(u, s, t0, last, n) for u, s, t0, last, n in out]


def reconcile(pays, receipts, lower=3, upper=5):
    """pays: (seq, tx, order_id, t); receipts: (seq, tx, channel, t)."""
    events = defaultdict(list)
    for seq, tx, order, t in pays:
        events[tx].append((t, seq, "p", order))
    for seq, tx, channel, t in receipts:
        events[tx].append((t, seq, "r", channel))
    out = []
    for tx, evs in events.items():
        waiting_p, waiting_r = [], []
        for t, seq, side, extra in sorted(evs):
            if side == "p":
                hit = next((r for r in waiting_r if lower is None or r[0] >= t - lower), None)
                if hit:
                    waiting_r.remove(hit)
                    out.append(("matched", tx, seq, hit[1], extra, t, hit[0], hit[2]))
                else:
                    waiting_p.append((t, seq, extra))
            else:
                hit = next((p for p in waiting_p if upper is None or t <= p[0] + upper), None)
                if hit:
                    waiting_p.remove(hit)
                    out.append(("matched", tx, hit[1], seq, hit[2], hit[0], t, extra))
                else:
                    waiting_r.append((t, seq, extra))
        out += [("unmatched_payment", tx, s, None, o, t, None, None) for t, s, o in waiting_p]
        out += [("unmatched_receipt", tx, None, s, None, None, t, c) for t, s, c in waiting_r]
    return out


def payment_audit(order_rows, receipts, statuses, lower=3, upper=5):
    """order_rows: (seq, order_id, event_type, tx_id, t); receipts as in
    ``reconcile``; statuses: {order_id: status}. Returns (order_id, status,
    tx_id, receipt_status) rows."""
    pays = [(s, tx, o, t) for s, o, e, tx, t in order_rows if tx not in (None, "")]
    matched = {r[2] for r in reconcile(pays, receipts, lower, upper) if r[0] == "matched"}
    first_pay = {}
    for seq, order, event, tx, t in order_rows:
        if event == "pay" and (order not in first_pay or (t, seq) < first_pay[order][:2]):
            first_pay[order] = (t, seq, tx)
    out = []
    for order, status in statuses.items():
        if order not in first_pay:
            out.append((order, status, None, None))
            continue
        _, seq, tx = first_pay[order]
        state = ("no_transaction" if tx in (None, "") else
                 "matched" if seq in matched else "unmatched")
        out.append((order, status, tx, state))
    return out

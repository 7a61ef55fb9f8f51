"""Onset of distress, dollar values and restatements against plain loops over the same tables."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache

import pytest

from creditlens.functions.accounts import DISTRESS_EVENT_TYPES, PANEL_ACCOUNTS, alias_to_canonical
from creditlens.operators import dollars, labels
from creditlens.plans import panel_jobs
from creditlens.sources.tables import read_table
from tests.compare import close

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _quarter(period):
    return int(period[:4]) * 4 + int(period[5]) - 1 if re.fullmatch(r"[0-9]{4}Q[1-4]", period) else None


def _same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert close(tuple(got[key]), tuple(values)), (key, got[key], values)


def _plain_onset(labelled, events, horizon):
    """``{(ticker, period): (onset, quarters)}`` by stepping through the quarters."""
    struck = {(t, _quarter(p)) for t, p, target in labelled if target == 1} | events
    latest = max(_quarter(p) for _, p, _ in labelled if _quarter(p))
    out = {}
    for ticker, period, target in labelled:
        q = _quarter(period)
        if target == 0 and q is not None:
            ahead = next((n for n in range(1, horizon + 1) if (ticker, q + n) in struck), None)
            out[ticker, period] = (1 if ahead else 0 if q + horizon <= latest else None, ahead)
    return out


@FOLDERS
def test_onset_equals_stepping_through_quarters(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    labelled = [(r.ticker, r.period, r.target) for r in panel_jobs.event_based_target(spark, tables).collect()]
    events = {
        (e.ticker.strip().upper(), e.event_date.year * 4 + (e.event_date.month - 1) // 3)
        for e in read_table(spark, tables, "credit_events").collect()
        if e.event_type and e.event_type.strip().lower() in DISTRESS_EVENT_TYPES
    }
    for horizon in (1, 4):
        got = {(r.ticker, r.period): (r.onset, r.quarters_to_onset) for r in panel_jobs.distress_onset_target(spark, tables, horizon).collect()}
        _same(got, _plain_onset(labelled, events, horizon))


def test_malformed_periods_are_labelled(spark):
    panel = spark.createDataFrame([("A", "annual", 5.0, -1.0), ("A", "2020Q1", -5.0, 1.0)], "ticker string, period string, total_equity double, net_income double")
    events = spark.createDataFrame([], "ticker string, event_date date, event_type string")
    got = labels.event_target(panel, events, labels.loss_runs(panel)).collect()
    assert {(r.period, r.target) for r in got} == {("annual", 0), ("2020Q1", 1)}


@FOLDERS
def test_dollar_panel_equals_a_plain_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    obs = read_table(spark, tables, "macro_series").where("series = 'usd_oficial'").orderBy("published_at", "obs_id").collect()
    days = {o.fecha: o.valor for o in obs if o.fecha is not None}
    days = {d.isoformat(): v for d, v in days.items() if v is not None and v > 0}

    @cache
    def rates(q):
        first, after = (f"{x // 4}-{x % 4 * 3 + 1:02}-01" for x in (q, q + 1))
        past = [d for d in days if d < after]
        within = [days[d] for d in past if d >= first]
        return days[max(past)] if past else None, sum(within) / len(within) if within else None

    panel = {(r.ticker, r.period): r for r in panel_jobs.company_period_panel(spark, tables).collect()}
    over = lambda a, b: None if a is None or not b else a / b
    want = {}
    for key, r in panel.items():
        q = _quarter(key[1])
        if q is None:
            want[key] = (None,) * 7
            continue
        end, mean = rates(q)
        want[key] = (end, mean, *(over(r[c], end) for c in dollars.STOCKS), *(over(r[c], mean) for c in dollars.FLOWS))
    for (ticker, period), values in want.items():
        before = want.get((ticker, f"{int(period[:4]) - 1}{period[4:]}")) if _quarter(period) else None
        growth = over(values[5], before[5]) if before else None
        want[ticker, period] = (*values, None if growth is None else growth - 1)
    _same({(r.ticker, r.period): tuple(r)[2:] for r in panel_jobs.usd_company_panel(spark, tables).collect()}, want)


def test_old_rates_are_carried_forward(spark):
    days = spark.createDataFrame([("2020-02-03", 10.0), ("2020-03-30", 20.0), ("2020-03-31", float("nan")), ("2021-07-01", -1.0)], "fecha string, valor double")
    rates = dollars.quarter_rates(days.withColumn("fecha", days.fecha.cast("date"))).where("quarter between 8079 and 8086").orderBy("quarter").collect()
    assert [(r.end_rate, r.avg_rate) for r in rates] == [(None, None), (20.0, 15.0)] + [(20.0, None)] * 6


@FOLDERS
def test_restatements_equal_a_plain_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    names, history = alias_to_canonical(), defaultdict(list)
    for r in read_table(spark, tables, "statement_lines").collect():
        account = names.get((r.account or "").strip().lower())
        if r.ticker is not None and r.period is not None and account in PANEL_ACCOUNTS and r.value is not None and r.value == r.value:
            history[r.ticker.strip().upper(), r.period, account].append((r.loaded_at, r.line_id, r.value))
    want = {}
    for key, lines in history.items():
        lines.sort()
        first, last = lines[0][2], lines[-1][2]
        if len({v for *_, v in lines}) > 1:
            changed = next(at for at, _, v in lines if v != first)
            want[key] = (first, last, len({v for *_, v in lines}), changed, (last - first) / abs(first) if first else None)
    assert want
    _same({tuple(r)[:3]: tuple(r)[3:] for r in panel_jobs.statement_restatements(spark, tables).collect()}, want)

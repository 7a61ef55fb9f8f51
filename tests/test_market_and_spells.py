"""Market features, the distress backtest, spells, drift and contagion against plain loops over the same tables."""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict

import pytest

from creditlens.functions.accounts import alias_to_canonical
from creditlens.operators import contagion, drift, episodes, market
from creditlens.operators.panel import RATIOS
from creditlens.plans import debt_jobs, panel_jobs, prep_jobs
from creditlens.sources.tables import read_table
from tests.compare import close

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _quarter(period):
    return int(period[:4]) * 4 + int(period[5]) - 1 if re.fullmatch(r"[0-9]{4}Q[1-4]", period) else None


def _quarter_of(day):
    return day.year * 4 + (day.month - 1) // 3


def _same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert close(tuple(got[key]), tuple(values)), (key, got[key], values)


def _days(spark, tables):
    """``{ticker: [(day, close, volume), ...]}`` in day order."""
    best = {}
    for b in read_table(spark, tables, "price_bars").collect():
        if b.ticker is not None and b.trade_date is not None and b.close is not None and b.close > 0:
            key = b.ticker.strip().upper(), b.trade_date
            best[key] = max(best.get(key, (-1,)), (b.bar_id, b.close, b.volume or 0, b.volume is None))
    days = defaultdict(list)
    for (ticker, day), (_, price, volume, missing) in sorted(best.items()):
        days[ticker].append((day, price, None if missing else volume))
    return days


@FOLDERS
def test_market_features_equal_a_plain_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    days, want = _days(spark, tables), {}
    for r in panel_jobs.company_period_panel(spark, tables).select("ticker", "period").collect():
        history = days.get(r.ticker, [])
        at = [i for i, d in enumerate(history) if _quarter_of(d[0]) == _quarter(r.period)]
        if not at:
            want[tuple(r)] = (0, None, None, None, None)
            continue
        prices = [history[i][1] for i in at]
        changes = [history[i][1] / history[i - 1][1] - 1 for i in at if i]
        volumes = [history[i][2] for i in at if history[i][2] is not None]
        want[tuple(r)] = (
            len(at),
            prices[-1] / history[at[0] - 1][1] - 1 if at[0] else None,
            statistics.stdev(changes) if len(changes) > 1 else None,
            max(1 - p / max(prices[: i + 1]) for i, p in enumerate(prices)),
            statistics.fmean(volumes) if volumes else None,
        )
    assert any(v[0] for v in want.values())
    _same({tuple(r)[:2]: tuple(r)[2:] for r in panel_jobs.market_panel_features(spark, tables).collect()}, want)


@FOLDERS
def test_backtest_equals_rebuilding_the_panel_each_quarter(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    closes = {(t, _quarter_of(d)): c for t, history in _days(spark, tables).items() for d, c, _ in history}
    names, lines = alias_to_canonical(), []
    for r in read_table(spark, tables, "statement_lines").collect():
        account = names.get((r.account or "").strip().lower())
        if None not in (r.ticker, r.period, r.value, r.loaded_at, account) and r.value == r.value and _quarter(r.period):
            lines.append((r.line_id, r.ticker.strip().upper(), _quarter(r.period), account, r.value, _quarter_of(r.loaded_at)))
    lines.sort()
    over = lambda a, b: a / b if a is not None and b else None
    want, growth = {}, {0: 1.0, 1: 1.0}
    for q in sorted({q for _, q in closes}):
        panel = defaultdict(dict)
        for _, ticker, period, account, value, loaded in lines:
            if loaded <= q and period <= q:
                panel[ticker, period].setdefault(account, value)
        returns = {0: [], 1: []}
        for ticker, period in {t: p for t, p in sorted(panel)}.items():
            if (ticker, q) in closes and (ticker, q + 1) in closes:
                a = panel[ticker, period].get
                earned = next((a(x) for x in ("ebit", "ebitda", "operating_income") if a(x) is not None), None)
                signs = [
                    (a("total_equity"), lambda v: v < 0),
                    (over(a("total_liabilities"), a("total_equity")), lambda v: v > 5),
                    (over(earned, a("interest_expense")), lambda v: v < 1.5),
                    (over(a("net_income"), a("total_assets")), lambda v: v < -0.1),
                    (over(a("current_assets"), a("current_liabilities")), lambda v: v < 0.5),
                ]
                bad = int(any(v is not None and broken(v) for v, broken in signs))
                returns[bad].append(closes[ticker, q + 1] / closes[ticker, q] - 1)
        for bad, found in returns.items():
            if found:
                growth[bad] *= 1 + statistics.fmean(found)
                want[f"{q // 4}Q{q % 4 + 1}", bad] = (len(found), statistics.fmean(found), growth[bad] - 1)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in panel_jobs.distress_factor_backtest(spark, tables).collect()}
    assert want or folder == "odd"
    _same(got, want)


def test_a_later_correction_counts_only_from_its_own_quarter(spark):
    returns = spark.createDataFrame([("A", q, 0.5) for q in (8080, 8081, 8082, 8083)], "ticker string, quarter int, next_return double")
    # Filed healthy, corrected two quarters later; an older statement that arrives last changes nothing.
    versions = [("A", 8080, 8081, 0), ("A", 8080, 8083, 1), ("A", 8079, 8083, 0)]
    found = market.returns_by_label(returns, spark.createDataFrame(versions, "ticker string, quarter int, known int, target int"))
    assert {(r.quarter, r.distressed, r.cumulative_return) for r in found.collect()} == {("2020Q2", 0, 0.5), ("2020Q3", 0, 1.25), ("2020Q4", 1, 0.5)}


@FOLDERS
def test_episodes_equal_a_plain_loop(spark, data_root, folder):
    tables, histories, want = f"{data_root}/{folder}", defaultdict(list), {}
    for r in panel_jobs.event_based_target(spark, tables).collect():
        if _quarter(r.period):
            histories[r.ticker].append(r)
    for ticker, rows in histories.items():
        spell, before = [], False
        for r in [*sorted(rows, key=lambda r: r.period), None]:
            if r is not None and r.target == 1:
                spell.append(r)
            elif spell:
                first, last = spell[0].period, spell[-1].period
                causes = [c for c in episodes.CAUSES if any(s[c] for s in spell)]
                want[ticker, first] = (last, _quarter(last) - _quarter(first) + 1, r.period if r else None, tuple(causes), before)
                spell, before = [], True
    assert want
    got = panel_jobs.distress_episodes(spark, tables).collect()
    _same({tuple(r)[:2]: (*tuple(r)[2:5], tuple(r.causes), r.relapse) for r in got}, want)


@FOLDERS
def test_drift_equals_a_plain_loop(spark, data_root, folder):
    tables, want = f"{data_root}/{folder}", {}
    split = {(r.ticker, r.period): r.split for r in prep_jobs.chronological_split(spark, tables).collect()}
    panel = panel_jobs.financial_ratios(spark, tables).collect()
    train = [r for r in panel if split[r.ticker, r.period] == "train"]
    for ratio in RATIOS:
        values = sorted(r[ratio] for r in train if r[ratio] is not None)
        cuts = [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)] if values else []

        def shares(rows):
            bins = [10 if r[ratio] is None else sum(c < r[ratio] for c in cuts) for r in rows]
            return [max(bins.count(b) / len(bins), 0.0001) for b in range(11)]

        usual = shares(train)
        for period in {r.period for r in panel}:
            rows = [r for r in panel if r.period == period]
            psi = sum((q - p) * math.log(q / p) for p, q in zip(usual, shares(rows))) if values else None
            want[ratio, period] = (len(rows), psi, psi is not None and psi > 0.25)
    _same({tuple(r)[:2]: tuple(r)[2:] for r in prep_jobs.ratio_panel_drift(spark, tables).collect()}, want)


def test_drift_with_equal_cut_points_missing_and_no_values(spark):
    schema = "period string, x double, none double"
    train = spark.createDataFrame([("a", 1.0, None)] * 9 + [("a", 2.0, float("nan"))], schema)
    assert drift.cut_points(train, ["x"]) == {"x": [1.0] * 9}
    got = {(r.ratio, r.period): r for r in drift.stability_index(train.unionByName(spark.createDataFrame([("b", None, None)], schema)), train, ["x", "none"]).collect()}
    assert got["x", "a"].psi == 0 and not got["x", "a"].stale
    want = sum((q - p) * math.log(q / p) for p, q in [(0.9, 1e-4), (0.1, 1e-4), (1e-4, 1.0)])
    assert math.isclose(got["x", "b"].psi, want) and got["x", "b"].stale
    assert got["none", "b"].psi is None and not got["none", "b"].stale


def _plain_contagion(debts, loss_limit, dependence):
    by_lender, by_debtor = defaultdict(list), defaultdict(list)
    for cuit, entidad, debt, _ in debts:
        by_lender[entidad].append((cuit, debt or 0))
        by_debtor[cuit].append((entidad, debt or 0))
    bad = {cuit for cuit, _, _, situation in debts if situation is not None and situation >= 4}
    owed = lambda lender: sum(d for cuit, d in by_lender[lender] if cuit in bad)
    start, failed, number = {e: owed(e) for e in by_lender}, {}, 1
    while new := [e for e in by_lender if e not in failed and owed(e) > loss_limit * sum(d for _, d in by_lender[e])]:
        failed |= dict.fromkeys(new, number)
        bad |= {c for c, loans in by_debtor.items() if sum(d for e, d in loans if e in failed) > dependence * sum(d for _, d in loans)}
        number += 1
    return {(e,): (failed.get(e), sum(d for _, d in by_lender[e]), start[e], owed(e)) for e in by_lender}


def test_contagion_spreads_over_several_rounds(spark):
    debts = [(1, 10, 40.0, 5), (2, 10, 60.0, 1), (2, 20, 30.0, 1), (3, 20, 50.0, None), (3, 30, 20.0, 2), (4, 30, 30.0, 1), (5, 40, None, 4), (6, 40, 9.0, 1)]
    frame = spark.createDataFrame(debts, "cuit bigint, entidad int, deuda double, situacion int")
    got = {(r.entidad,): tuple(r)[1:] for r in contagion.lender_contagion(frame).collect()}
    assert {e: r[0] for (e,), r in got.items()} == {10: 1, 20: 2, 30: 3, 40: None}
    _same(got, _plain_contagion(debts, 0.3, 0.5))


@FOLDERS
def test_contagion_equals_a_plain_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    parsed = debt_jobs._parsed_replies(spark, tables)
    debts = debt_jobs.signals.current_debts(parsed, debt_jobs.registry.debts(parsed)).select("cuit", "entidad", "deuda", "situacion").collect()
    for limits in ((0.3, 0.5), (0.1, 0.2)):
        got = debt_jobs.lender_contagion_stress(spark, tables, *limits).collect()
        _same({(r.entidad,): tuple(r)[1:] for r in got}, _plain_contagion([tuple(d) for d in debts], *limits))

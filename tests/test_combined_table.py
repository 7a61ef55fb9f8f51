"""The combined training table against a plain loop that looks only at what had arrived by each quarter's end."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from creditlens.operators.combined import MACRO
from creditlens.operators.panel import RATIOS
from creditlens.plans import debt_jobs, panel_jobs
from creditlens.sources.tables import read_table
from tests.compare import close


def _quarter_of(day):
    return day.year * 4 + (day.month - 1) // 3


def _newest(rows, quarter, time):
    """The row that arrived last until the end of a quarter; ``time`` gives when, and its id."""
    return max((r for r in rows if _quarter_of(time(r)[0]) <= quarter), key=time, default=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_looking_back_from_each_quarter(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    cuits, replies, cheques = {}, defaultdict(list), defaultdict(list)
    for c in read_table(spark, tables, "companies").where("ticker is not null and cuit is not null").collect():
        ticker = c.ticker.strip().upper()
        cuits[ticker] = min(c.cuit, cuits.get(ticker, c.cuit))
    for r in debt_jobs._parsed_replies(spark, tables).where("readable and requested_at is not null").collect():
        replies[r.cuit].append(r)
    for r in debt_jobs.cheque_report_parse(spark, tables).where("received_at is not null").collect():
        cheques[r.codigo_entidad, r.numero_cheque].append(r)
    observed = [o for o in read_table(spark, tables, "macro_series").collect() if o.valor is not None and o.valor == o.valor and o.fecha and o.published_at]

    def rejected(quarter):
        found = defaultdict(list)
        for reports in cheques.values():
            last = _newest(reports, quarter, lambda r: (r.received_at, r.report_id))
            if last and last.denunciado:
                found[last.cuit].append(last.monto or 0.0)
        return found

    def macro(quarter, series):
        known = [o for o in observed if o.series == series and _quarter_of(o.published_at) <= quarter]
        return max(known, key=lambda o: (o.fecha, o.published_at, o.obs_id)).valor if known else None

    ratios = {(r.ticker, r.period): tuple(r)[2:] for r in panel_jobs.financial_ratios(spark, tables).collect()}
    want, per_quarter = {}, {}
    for r in panel_jobs.event_based_target(spark, tables).collect():
        cuit, new = cuits.get(r.ticker), [None] * 8
        if re.fullmatch("[0-9]{4}Q[1-4]", r.period):
            q = int(r.period[:4]) * 4 + int(r.period[5]) - 1
            if q not in per_quarter:
                per_quarter[q] = rejected(q), [macro(q, s) for s in MACRO.values()]
            amounts, new[5:] = per_quarter[q]
            if cuit is not None:
                new[3:5] = len(amounts[cuit]), sum(amounts[cuit])
                if last := _newest(replies[cuit], q, lambda a: (a.requested_at, a.reply_id)):
                    debts = [d for d in last.results if d is not None]
                    situations = [d.situacionDeuda for d in debts if d.situacionDeuda is not None]
                    lenders = {d.codigoEntidad for d in debts} - {None}
                    new[:3] = sum(d.montoDeuda or 0.0 for d in debts), max(situations, default=None), len(lenders)
        want[r.ticker, r.period] = (r.target, *ratios[r.ticker, r.period], *new)
    table = debt_jobs.combined_training_table(spark, tables)
    assert table.columns[3:13] == RATIOS
    got = {tuple(r)[:2]: tuple(r)[2:] for r in table.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert close(got[key], values), (key, got[key], values)
    assert any(v[11] for v in want.values()) and any(v[14] for v in want.values())

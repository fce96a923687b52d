"""The firm-month panel and its coverage report against reference SQL of their parts."""

import datetime as dt
import math

import pandas as pd

from checking import duckdb_result
from panelspark.plans import diagnostics, equity, fundamentals, panel


def by_key(sql, data_dir, keys):
    table = duckdb_result(sql, data_dir)
    dates = [pd.to_datetime(table[k]).dt.date if k in ("date", "month") else table[k] for k in keys]
    return dict(zip(zip(*dates), table.to_dict("records")))


def test_panel_rows_agree_with_their_parts(spark, sf001):
    rows = panel.build_firm_month_panel(spark, sf001).collect()
    assert len(rows) > 1000
    assert len({(r.permco, r.date) for r in rows}) == len(rows)  # one security per company and month
    universe = by_key(equity.SECURITY_UNIVERSE_SQL, sf001, ["permno", "date"])
    targets = by_key(equity.FORWARD_EXCESS_TARGET_SQL, sf001, ["permno", "date"])
    companies = by_key(equity.COMPANY_MARKET_EQUITY_SQL, sf001, ["permco", "date"])
    for r in rows:
        valid = universe[r.permno, r.date]
        assert pd.isna(valid["siccd"]) and r.sic is None or r.sic == valid["siccd"] and not 6000 <= r.sic <= 6999
        target = targets.get((r.permno, r.date))
        assert (r.rx_fwd is None) == (target is None) and (target is None or math.isclose(r.rx_fwd, target["target"], rel_tol=1e-9, abs_tol=1e-12))
        size = companies[r.permco, r.date]["company_me"]
        assert pd.isna(size) and r.me_company is None or math.isclose(r.me_company, size, rel_tol=1e-9)


def test_coverage_counts_every_stage(spark, sf001):
    found = {r.step: r for r in diagnostics.coverage_report(spark, sf001).collect()}
    matched = f"SELECT permno, month AS date, gvkey FROM ({fundamentals.ASOF_FUNDAMENTALS_SQL})"
    stages = {
        1: "SELECT permno, date FROM security_months",
        2: "SELECT DISTINCT permno, date FROM security_months",
        3: equity.SECURITY_UNIVERSE_SQL,
        4: f"SELECT * FROM ({equity.SECURITY_UNIVERSE_SQL}) WHERE siccd IS NULL OR siccd NOT BETWEEN 6000 AND 6999",
        5: f"SELECT * FROM ({matched}) WHERE gvkey IS NOT NULL",
    }
    assert sorted(found) == sorted(stages)
    for step, sql in stages.items():
        want = duckdb_result(
            f"""WITH t AS ({sql}) SELECT count(*) AS n, count(DISTINCT permno) AS k, min(date) AS a, max(date) AS b,
                (SELECT avg(m) FROM (SELECT count(DISTINCT permno) AS m FROM t GROUP BY date)) AS per_month FROM t""", sf001
        ).iloc[0]
        row = found[step]
        day = lambda value: value if type(value) is dt.date else pd.Timestamp(value).date()
        assert (row.n_rows, row.n_securities, row.first_date, row.last_date) == (want.n, want.k, day(want.a), day(want.b)), step
        assert math.isclose(row.securities_per_month, want.per_month, rel_tol=1e-9)
    share = duckdb_result(f"SELECT avg((gvkey IS NOT NULL)::int) AS share FROM ({matched})", sf001).share[0]
    assert math.isclose(found[5].share_matched, share, rel_tol=1e-9)

"""Statement lines from CSV files with differing headers."""

from __future__ import annotations

import pytest

from creditlens.sources.statement_csv import read_statement_csv


def test_columns_are_joined_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('value,ticker,period,account\nNaN,ABC, 2020Q1,"Cash, ""net""\nof debt"\n,NA,2020Q2,""\n')
    (tmp_path / "b.csv").write_text("ticker,account,loaded_at,line_id\nabc ,Revenue,2021-02-03 04:05:06.123456,7\nabc ,Revenue,2021-02-03 04:05:06.123456,7\n")
    (tmp_path / "notes.txt").write_text("not a table\n")
    rows = read_statement_csv(spark, str(tmp_path)).collect()
    assert {(r.ticker, r.period, r.account, r.value, r.line_id, str(r.loaded_at)) for r in rows} == {
        ("ABC", " 2020Q1", 'Cash, "net"\nof debt', None, None, "None"),
        ("NA", "2020Q2", None, None, None, "None"),
        ("abc ", None, "Revenue", None, 7, "2021-02-03 04:05:06.123456"),
    }
    assert len(rows) == 4
    assert read_statement_csv(spark, f"{tmp_path}/a.csv").count() == 2


def test_missing_columns_and_files_are_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_statement_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("ticker,account\nABC,Cash\n")
    with pytest.raises(ValueError, match="period, value"):
        read_statement_csv(spark, str(tmp_path))

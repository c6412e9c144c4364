"""Null profile and domain checks against pandas over the same file."""

from __future__ import annotations

import os

import pandas as pd

from orderdeck import jobs
from orderdeck import schema as S


def _frame(src: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(src, "order_lines.parquet"))


def test_null_profile_matches_pandas(spark, odd):
    df = _frame(odd)
    latest = (df.sort_values("extracted_at", ascending=False, kind="stable")
                .drop_duplicates("OrderItemId"))
    text = {c for c, t in S.STAGING_FIELDS if t.simpleString() == "string"} | {"extract_file"}
    got = {r["ColumnName"]: r for r in jobs.null_profile(spark, odd).collect()}
    assert list(got) == list(df.columns)
    for c in df.columns:
        r = got[c]
        assert r["Rows"] == len(df)
        assert r["NullRows"] == int(df[c].isna().sum())
        assert r["NullLines"] == int(latest[c].isna().sum())
        if c in text:
            blank = df[c].dropna().map(lambda v: v.strip(" \t\r") == "").sum()
            assert r["EmptyText"] == int(blank)
        else:
            assert r["EmptyText"] == 0


def test_check_domains_matches_pandas(spark, odd):
    df = _frame(odd)
    got = {r["ColumnName"]: r for r in jobs.check_domains(spark, odd).collect()}
    for c, t in S.STAGING_FIELDS:
        if t.simpleString() != "string":
            continue
        width = S.TEXT_WIDTHS.get(c, S.DEFAULT_TEXT_WIDTH)
        lengths = df[c].dropna().map(len)
        assert got[c]["Width"] == width
        assert got[c]["TooLong"] == int((lengths > width).sum())
        assert got[c]["MaxLength"] == (int(lengths.max()) if len(lengths) else None)

"""Order-free comparison of two result frames, with a relative tolerance on doubles."""

from __future__ import annotations

import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and s.notna().any() and type(s.dropna().iloc[0]).__name__ == "date":
            s = pd.to_datetime(s)
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Same columns, same multiset of rows; doubles equal within ``rel`` relative error."""
    a, e = _normalise(actual), _normalise(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), (len(a), len(e))
    cols = list(a.columns)
    if not ordered:
        a = a.sort_values(cols, na_position="first", kind="mergesort")
        e = e.sort_values(cols, na_position="first", kind="mergesort")
    a, e = a.reset_index(drop=True), e.reset_index(drop=True)
    for c in cols:
        x, y = a[c], e[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xx, yy = x.astype(float), y.astype(float)
            scale = pd.concat([xx.abs(), yy.abs()], axis=1).max(axis=1)
            ok = ((xx - yy).abs() <= rel * scale) | (xx.isna() & yy.isna())
        else:
            ok = (x.astype(object) == y.astype(object)) | (x.isna() & y.isna())
        assert bool(ok.all()), f"column {c}: {x[~ok].head(3).tolist()} != {y[~ok].head(3).tolist()}"

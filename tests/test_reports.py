"""Reports and audits against pandas statements over the plain-Python consolidation."""

import math
from datetime import timedelta

import brute
import duckdb
import numpy as np
import pandas as pd
import pytest

from recordfold.plans import consolidation as C
from recordfold.plans import reports as P


@pytest.fixture(scope="module")
def raw_rows(small):
    return duckdb.sql(f"select file_name, line_no, line from '{small}/co2_hits.parquet'").fetchall()


@pytest.fixture(scope="module")
def merged(raw_rows):
    return pd.DataFrame(list(brute.consolidate(raw_rows).values()))


@pytest.fixture(scope="module")
def normalized(raw_rows):
    return pd.DataFrame([{"file_name": f, "line_no": n, **r} for f, n, r in brute.normalized(raw_rows)])


def frame(df, cols=None):
    pdf = pd.DataFrame([r.asDict() for r in df.collect()])
    return pdf[cols] if cols else pdf


def _missing(v):
    return v is None or (not isinstance(v, (list, tuple, str)) and bool(pd.isna(v)))


def close(a, b):
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, keys):
    got = got.set_index(keys).sort_index()
    exp = exp.set_index(keys).sort_index()
    assert list(got.index) == list(exp.index)
    for c in exp.columns:
        for k, a, b in zip(exp.index, got[c].tolist(), exp[c].tolist()):
            assert close(a, b), (c, k, a, b)


def finite(s):
    return s.where(np.isfinite(s.astype(float)))


def test_room_daily_stats(spark, small, merged):
    m = merged.copy()
    m["day"] = m["JPtime"].dt.date
    rows = []
    for (num, day), g in m.groupby(["number", "day"]):
        row = {"number": num, "day": day, "n_readings": len(g)}
        for c, p in (("TEMP", "temp"), ("RH", "rh"), ("PPM", "ppm")):
            v = finite(g[c]).dropna().astype(float)
            row[f"{p}_mean"] = v.mean() if len(v) else None
            row[f"{p}_min"] = v.min() if len(v) else None
            row[f"{p}_max"] = v.max() if len(v) else None
        rows.append(row)
    assert_same(frame(P.room_daily_stats(spark, small)), pd.DataFrame(rows), ["number", "day"])


def _ordered_pairs(merged):
    out = []
    for num, g in merged.sort_values("JPtime").groupby("number"):
        t = list(g["JPtime"])
        out += [(num, a, b, (b - a) / timedelta(seconds=1)) for a, b in zip(t, t[1:])]
    return out


def test_coverage_gaps(spark, small, merged):
    exp = pd.DataFrame(
        [dict(number=n, gap_start=a, gap_end=b, gap_seconds=s) for n, a, b, s in _ordered_pairs(merged) if s > 6 * 3600]
    )
    assert_same(frame(P.room_coverage_gaps(spark, small)), exp, ["number", "gap_start"])


def test_reading_cadence(spark, small, merged):
    pairs = pd.DataFrame(_ordered_pairs(merged), columns=["number", "a", "b", "s"])
    rows = []
    for num, g in merged.groupby("number"):
        iv = pairs[pairs.number == num]["s"]
        rows.append(
            dict(
                number=num,
                n_readings=len(g),
                first_time=g.JPtime.min(),
                last_time=g.JPtime.max(),
                median_seconds=float(iv.median()) if len(iv) else None,
            )
        )
    assert_same(frame(P.reading_cadence(spark, small)), pd.DataFrame(rows), ["number"])


def test_busiest_and_latest(spark, small, merged):
    counts = merged.groupby("number").size().reset_index(name="n_readings")
    counts = counts.sort_values(["n_readings", "number"], ascending=[False, True]).head(10)
    counts["rank"] = range(1, len(counts) + 1)
    counts["share"] = counts.n_readings / len(merged)
    assert_same(frame(P.busiest_rooms(spark, small)), counts, ["rank"])
    latest = merged.sort_values("JPtime").groupby("number").tail(1)
    got = frame(P.latest_reading_per_room(spark, small))
    assert_same(got, latest[got.columns], ["number"])


def test_daily_top_and_exceedance(spark, small, merged):
    m = merged[np.isfinite(merged.PPM.astype(float))].copy()
    m["day"] = m.JPtime.dt.date
    means = m.groupby(["day", "number"]).PPM.mean().reset_index(name="mean_ppm")
    means = means.sort_values(["day", "mean_ppm", "number"], ascending=[True, False, True])
    means["rank"] = means.groupby("day").cumcount() + 1
    assert_same(frame(P.daily_top_ppm_rooms(spark, small)), means[means["rank"] <= 3], ["day", "rank"])
    m["hour_start"] = m.JPtime.dt.floor("h")
    g = m.groupby(["number", "hour_start"]).agg(
        n_over=("PPM", lambda s: int((s > 1000).sum())), n_readings=("PPM", "size"), ppm_max=("PPM", "max")
    )
    g = g[g.n_over > 0].reset_index()
    assert_same(frame(P.ppm_exceedance_hours(spark, small)), g, ["number", "hour_start"])


def test_addresses_and_quantiles(spark, small, merged):
    m = merged[merged.ip.notna() & (merged.ip != "")]
    g = m.groupby(["number", "ip"]).agg(
        n_readings=("JPtime", "size"), first_seen=("JPtime", "min"), last_seen=("JPtime", "max")
    ).reset_index()
    assert_same(frame(P.room_addresses(spark, small)), g, ["number", "ip"])
    got = frame(P.approx_ppm_quantiles(spark, small)).set_index("number")
    for num, grp in merged[np.isfinite(merged.PPM.astype(float))].groupby("number"):
        v = sorted(grp.PPM.astype(float))
        n = len(v)
        assert got.loc[num, "n_readings"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got.loc[num, col] <= v[hi - 1]


def test_file_volume_and_estimates(spark, small, normalized):
    n = normalized.copy()
    n["month"] = n.JPtime.dt.to_period("M").dt.start_time.dt.date
    g = n.groupby(["file_name", "month"]).apply(
        lambda x: pd.Series(
            dict(n_rows=len(x), n_keys=len(set(zip(x.number, x.JPtime))), n_rooms=x.number.nunique())
        ),
        include_groups=False,
    ).reset_index()
    assert_same(frame(P.file_monthly_volume(spark, small)), g, ["file_name", "month"])
    est = frame(P.approx_keys_per_file(spark, small)).set_index("file_name")
    for f, x in n.groupby("file_name"):
        exact = len(set(zip(x.number, x.JPtime)))
        assert abs(est.loc[f, "keys_estimate"] - exact) <= 0.05 * exact
    rooms = frame(P.approx_rooms_per_day(spark, small)).set_index("day")
    for d, x in n.groupby(n.JPtime.dt.date):
        assert abs(rooms.loc[d, "rooms_estimate"] - x.number.nunique()) <= 0.05 * x.number.nunique()


def test_late_lines_and_conflicts(spark, small, normalized):
    rows = []
    for f, g in normalized.sort_values(["file_name", "line_no"]).groupby("file_name"):
        ahead = g.JPtime.cummax().shift(1)
        late = (ahead - g.JPtime) / timedelta(seconds=1)
        for (_, r), a, s in zip(g.iterrows(), ahead, late):
            if pd.notna(a) and s > 3600:
                rows.append(dict(file_name=f, line_no=r.line_no, number=r.number, JPtime=r.JPtime, lateness_seconds=s))
    assert_same(frame(P.late_lines(spark, small)), pd.DataFrame(rows), ["file_name", "line_no"])
    conflicts = []
    for (num, jp), g in normalized.groupby(["number", "JPtime"]):
        for c in brute.VALUES:
            vals = [v for v in g[c].tolist() if not _missing(v)]
            if len(set(vals)) >= 2:
                conflicts.append(dict(number=num, JPtime=jp, column_name=c, n_rows=len(vals), n_values=len(set(vals))))
    assert_same(frame(P.key_conflicts(spark, small)), pd.DataFrame(conflicts), ["number", "JPtime", "column_name"])


def test_line_audits(spark, small, raw_rows):
    per_file = {}
    measures = {f: dict(n_present=0, n_empty=0, n_nan=0, n_zero=0, n_bad=0, n_ok=0) for f in ("TEMP", "Temperature", "RH", "PPM")}
    variants = {}
    fallback = {}
    disagree = []
    for fn, ln, line in raw_rows:
        status, src = brute.classify(line)
        c = per_file.setdefault(fn, dict(n_lines=0, n_blank=0, n_documents=0, n_with_source=0))
        c["n_lines"] += 1
        c["n_blank"] += status == "blank"
        c["n_documents"] += status not in ("blank", "bad_json")
        c["n_with_source"] += status not in ("blank", "bad_json", "no_source")
        if src is not None:
            for f, m in measures.items():
                text = brute.text_of(src.get(f))
                if text is None:
                    continue
                m["n_present"] += 1
                empty = text.strip(" \t\n\r\x0b\x0c") == ""
                nan = text.strip(" \t\n\r\x0b\x0c").lower() == "nan"
                v = brute.to_float(text)
                m["n_empty"] += empty
                m["n_nan"] += nan
                m["n_ok"] += v is not None
                m["n_zero"] += v == 0
                m["n_bad"] += (not empty) and (not nan) and v is None
        if status == "accepted":
            raw = brute.text_of(src["number"])
            variants[(raw.upper(), raw)] = variants.get((raw.upper(), raw), 0) + 1
            t = brute.to_float(brute.text_of(src.get("TEMP")))
            u = brute.to_float(brute.text_of(src.get("Temperature")))
            fb = fallback.setdefault(raw.upper(), dict(n_rows=0, n_temp=0, n_from_temperature=0, n_zero_lost=0, n_none=0))
            fb["n_rows"] += 1
            own = t is not None and t != 0
            fb["n_temp"] += own
            fb["n_from_temperature"] += (not own) and u is not None
            fb["n_zero_lost"] += t == 0 and u is None
            fb["n_none"] += t is None and u is None
            jp, utc = brute.text_of(src.get("JPtime")), brute.text_of(src.get("utctime"))
            if jp and utc:
                r = brute.normalize(src)
                diff = (r["JPtime"] - r["utctime"]) / timedelta(seconds=1)
                if diff != 9 * 3600:
                    disagree.append(dict(file_name=fn, line_no=ln, number=r["number"], JPtime=r["JPtime"], utctime=r["utctime"], diff_seconds=diff))
    exp = pd.DataFrame([dict(file_name=f, **c) for f, c in per_file.items()])
    assert_same(frame(P.count_per_file(spark, small)), exp, ["file_name"])
    exp = pd.DataFrame([dict(field=f, **m) for f, m in measures.items()])
    assert_same(frame(P.audit_measures(spark, small)), exp, ["field"])
    multi = {k for k in {n for n, _ in variants} if sum(1 for n, _ in variants if n == k) >= 2}
    exp = pd.DataFrame([dict(number=n, raw_number=r, n_lines=c) for (n, r), c in variants.items() if n in multi])
    assert_same(frame(P.room_key_variants(spark, small)), exp, ["number", "raw_number"])
    exp = pd.DataFrame([dict(number=n, **c) for n, c in fallback.items()])
    assert_same(frame(P.temp_fallback_audit(spark, small)), exp, ["number"])
    assert_same(frame(P.time_disagreement(spark, small)), pd.DataFrame(disagree), ["file_name", "line_no"])


def test_parse_instants(spark, small, raw_rows):
    exp = []
    for fn, ln, line in raw_rows:
        status, src = brute.classify(line)
        if src is None:
            continue
        out = {}
        for field, default, col in (("JPtime", 9 * 3600, "jp_utc"), ("utctime", 0, "utc_utc")):
            p = brute.parse_time(brute.text_of(src.get(field)))
            out[col] = None if p is None else p[0] - timedelta(seconds=p[1] if p[1] is not None else default)
        exp.append(dict(file_name=fn, line_no=ln, **out))
    got = frame(C.parsed_instants(spark, small))
    got = got.astype(object).where(got.notna(), None)
    exp = pd.DataFrame(exp)
    exp = exp.astype(object).where(exp.notna(), None)
    assert_same(got, exp, ["file_name", "line_no"])


def test_exact_median_with_ties_and_a_hot_group(spark):
    from recordfold.operators.quantiles import exact_median

    rng = np.random.default_rng(7)
    # A made-up hot group with many ties, a small group with an even count, and singletons.
    hot = rng.integers(0, 50, size=20000).astype(float)
    rows = [("hot", float(v)) for v in hot] + [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0)]
    rows += [("one", 3.5), ("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=100).collect()}
    assert got == {"hot": float(np.median(hot)), "even": 3.0, "one": 3.5, "nulls": 2.0}


def test_room_daily_completeness(spark, small, merged):
    pairs = pd.DataFrame(_ordered_pairs(merged), columns=["number", "a", "b", "s"])
    med = pairs.groupby("number").s.median()
    m = merged.copy()
    m["day"] = m.JPtime.dt.date
    rows = []
    for (num, day), g in m.groupby(["number", "day"]):
        md = med.get(num)
        md = None if md is None or pd.isna(md) else float(md)
        exp = 86400.0 / md if md and md > 0 else None
        rows.append(dict(number=num, day=day, n_readings=len(g), median_seconds=md, expected_readings=exp,
                         completeness=len(g) / exp if exp else None))
    assert_same(frame(P.room_daily_completeness(spark, small)), pd.DataFrame(rows), ["number", "day"])
